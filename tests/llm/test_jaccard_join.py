"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import itertools
import random
import string

import pytest

from celltally.llm import queries
from celltally.llm.components import connected_components
from celltally.llm.jaccard_join import _build_prefix_keys, find_near_duplicate_groups
from celltally.llm.set_similarity import Jaccard
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    load_generated_rows,
    generate_words,
    meets_jaccard_threshold,
    reference_connected_components,
    split_words,
)
from tests.support import to_multiset

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force(rows: list[tuple], width: int, threshold: float) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = split_words((text or "").translate(LOWER))
        shingles[doc_id] = {
            " ".join(words[i : i + width])
            for i in range(max(len(words) - width, 0) + bool(words))
        }
    pairs = (
        (a, b)
        for a, b in itertools.combinations(shingles, 2)
        if not shingles[a].isdisjoint(shingles[b])
    )
    edges = [
        (a, b)
        for a, b in pairs
        if meets_jaccard_threshold(shingles[a], shingles[b], threshold)
    ]
    component_ids = reference_connected_components(shingles, edges)
    return [
        (doc_id, len(doc_shingles), component_ids[doc_id])
        for doc_id, doc_shingles in shingles.items()
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "class_limits"), [(4, 0.85, (32, 4096)), (2, 0.8, (2, 8))]
)
def test_groups_match_brute_force(spark, width, threshold, class_limits):
    rng = random.Random(width)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "One",
        "É",
        "é",
        "two  words",
        "TWO\nWORDS",
        "words two",
        "again " * 9,
        "again " * 5,
    ]
    for length, copies in [(6, 20), (15, 40), (60, 80), (140, 600), (30_000, 2)]:
        original = generate_words(rng, length)
        texts += [
            " ".join(apply_random_edits(rng, original, rng.randrange(7)))
            for _ in range(copies)
        ]
    chain_words = generate_words(rng, 200)
    texts += [
        " ".join(chain_words[offset : offset + 100]) for offset in range(0, 100, 6)
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -5))
    result = find_near_duplicate_groups(
        make_documents(spark, [*rows, *rows[:9], (None, "one")]),
        width,
        threshold,
        class_limits,
    )
    assert to_multiset(result) == to_multiset(brute_force(rows, width, threshold))


def test_threshold_is_inclusive_and_doc_ids_are_deduplicated(spark):
    words = generate_words(random.Random(0), 40)
    texts = [words[:20], words[:17], words[20:], words[20:36]]
    rows = [
        *((doc_id, " ".join(text)) for doc_id, text in enumerate(texts)),
        (7, "either"),
        (7, "or"),
    ]
    expected = [(0, 20, 0), (1, 17, 0), (2, 20, 2), (3, 16, 3), (7, 1, 7)]
    assert to_multiset(
        find_near_duplicate_groups(make_documents(spark, rows), 1, 0.85)
    ) == to_multiset(expected)


def test_similar_sets_share_prefix_key_within_size_bounds():
    rng = random.Random(3)
    jaccard = Jaccard.at_least(0.8)
    for _ in range(3000):
        arities = sorted(
            rng.choices(
                [1, 2, 3],
                [rng.random() ** 4, 0.2, 1],
                k=rng.choice([2, 5, 9, 17, 20, 70, 280]),
            )
        )
        universe = [(rng.getrandbits(63), arity) for arity in arities]
        left, right = (
            [token for i, token in enumerate(universe) if rng.random() > 0.4 * 0.9**i]
            for _ in range(2)
        )
        if meets_jaccard_threshold(set(left), set(right), 0.8):
            left_keys, right_keys = (
                _build_prefix_keys(tokens, len(tokens), jaccard, 3)
                for tokens in (left, right)
            )
            assert any(
                left_keys[key] >= len(right) and right_keys[key] >= len(left)
                for key in left_keys.keys() & right_keys
            )


def test_prefix_key_count_scales_linearly_for_frequent_tokens():
    rng = random.Random(4)
    assert (
        len(
            _build_prefix_keys(
                [(rng.getrandbits(63), 3) for _ in range(60_000)],
                60_000,
                Jaccard(17, 20),
                3,
            )
        )
        < 180_000
    )


def test_connected_components_merge_across_tasks(spark):
    edges = (
        [(node, node + 1) for node in range(150)]
        + [(1000, leaf) for leaf in range(500, 600)]
        + [(-3, -4)]
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert (
        dict(
            connected_components(
                spark.createDataFrame(edges, "a long, b long"), links_per_task=60
            ).collect()
        )
        == expected
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).collect() == []


def test_near_duplicates_query_matches_brute_force(spark, generated_tables):
    rows = [(row["doc_id"], row["text"]) for row in load_generated_rows("documents")]
    assert to_multiset(queries.near_duplicates(spark, generated_tables)) == to_multiset(
        brute_force(rows, 4, 0.85)
    )
