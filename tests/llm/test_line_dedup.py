"""Tests for fuzzy line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
import re
from functools import reduce
from operator import xor

import pytest

from celltally.llm.expressions import array_xor
from celltally.llm.line_dedup import (
    _compute_line_signatures,
    _find_candidate_postings,
    find_duplicate_lines,
    remove_repeated_lines,
)
from celltally.llm.set_similarity import Jaccard
from celltally.storage.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    generate_words,
    meets_jaccard_threshold,
    uses_python,
    split_words,
)
from tests.support import to_multiset


def brute_force(rows: list[tuple], threshold: float) -> list[tuple]:
    seen_word_sets, expected = [], []
    for doc_id, text in rows:
        lines = [] if text is None else text.split("\n")
        retained_lines = []
        for line in lines:
            words = set(split_words(line))
            if not any(
                meets_jaccard_threshold(words, seen, threshold)
                for seen in seen_word_sets
                if not words.isdisjoint(seen)
            ):
                retained_lines.append(line)
            seen_word_sets.append(words)
        expected.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return expected


@pytest.mark.parametrize(
    ("threshold", "slots", "crowded"),
    [(0.8, 1 << 14, 50_000), (0.5, 1, 50_000), (0.8, 1 << 10, 20)],
)
def test_line_dedup_matches_brute_force(spark, threshold, slots, crowded):
    rng = random.Random(slots)
    lines = [" ".join(rng.choices("abcdefgh", k=rng.randrange(9))) for _ in range(150)]
    for length, copies in [
        (5, 30),
        (9, 60),
        (16, 600),
        (33, 60),
        (64, 40),
        (150, 20),
        (400, 10),
        (20_000, 3),
    ]:
        original = generate_words(rng, length)
        lines += [
            " ".join(apply_random_edits(rng, original, rng.randrange(length // 4 + 3)))
            for _ in range(copies)
        ]
    rng.shuffle(lines)
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)),
        *EDGE_CASE_TEXTS,
    ]
    rows = list(enumerate(texts, -3))
    result = remove_repeated_lines(
        make_documents(spark, rows), threshold, slots, crowded
    )
    assert to_multiset(result) == to_multiset(brute_force(rows, threshold))


def test_handles_threshold_ties_duplicate_rows_and_null_ids(spark):
    first = (1, "a b c d e")
    second = (2, "d c\tb a\na b c x y")
    docs = make_documents(spark, [first, first, second, second, (None, "a b c d e")])
    result = remove_repeated_lines(docs, rarity_slots=8)
    assert to_multiset(result) == to_multiset(
        [(*first, 1, 0), (2, "a b c x y", 2, 1)] * 2 + [(None, "a b c d e", 1, 0)]
    )


def test_keeps_first_occurrence_within_and_across_documents(spark):
    docs = make_documents(spark, [(1, "x\na b\nb a\ny z\ny z\na b"), (2, "a b\nw")])
    assert to_multiset(remove_repeated_lines(docs, rarity_slots=8)) == to_multiset(
        [(1, "x\na b\ny z", 6, 3), (2, "w", 2, 1)]
    )


@pytest.mark.parametrize("compiled", [0, 20])
def test_array_xor_covers_elements_within_and_beyond_compiled_prefix(spark, compiled):
    arrays = spark.range(50).selectExpr(
        "slice(transform(sequence(1, 50), n -> xxhash64(n)), 1, int(id)) AS numbers"
    )
    for numbers, actual in arrays.withColumn(
        "folded", array_xor("numbers", "~{0}", compiled)
    ).collect():
        assert actual == reduce(xor, (~number for number in numbers), 0)


def test_empty_input_returns_no_rows(spark):
    assert (
        remove_repeated_lines(make_documents(spark, []), rarity_slots=8).collect() == []
    )


def test_rarity_lookup_runs_in_jvm_without_copying_table_into_rows(spark, capsys):
    signatures = _compute_line_signatures(
        make_documents(spark, [(1, "a b")]).select("doc_id", "text"), Jaccard(4, 5), 8
    )
    signatures.explain()
    assert "AS rarity" not in capsys.readouterr().out
    assert not uses_python(signatures)


def test_scans_input_twice_without_leaking_cache_or_config(spark):
    sc = spark.sparkContext
    rows = [(1, "a b c d e\nx y"), (2, "z\nd c\tb a")]
    rows_read = sc.accumulator(0)
    docs = (
        sc.parallelize(rows, 2)
        .map(lambda row: rows_read.add(1) or row)
        .toDF("doc_id long, text string")
    )
    cached_before = set(sc._jsc.getPersistentRDDs())
    conf_before = spark.conf.getAll
    assert to_multiset(find_duplicate_lines(docs, rarity_slots=8)) == to_multiset(
        [(2, 1)]
    )
    assert rows_read.value == 2 * len(rows)
    assert set(sc._jsc.getPersistentRDDs()) <= cached_before
    assert spark.conf.getAll == conf_before


def test_postings_shuffle_few_columns_and_join_earliest_line_without_extra_shuffle(
    spark, capsys
):
    docs = make_documents(spark, [(1, "a b"), (2, "x y\nb a"), (3, "a b")]).select(
        "doc_id", "text"
    )
    candidates = _find_candidate_postings(
        materialize(_compute_line_signatures(docs, Jaccard(4, 5), 8)),
        Jaccard(4, 5),
        50_000,
    )
    candidates.explain("formatted")
    # Expect one exchange per side of the short-line join, then one per side of the long-line join.
    assert re.findall(r"\) Exchange\nInput \[(\d+)\]", capsys.readouterr().out) == [
        "5",
        "5",
        "7",
        "7",
    ]
    assert to_multiset(
        candidates.select("id.*", "earliest.id.doc_id", "n_postings")
    ) == to_multiset([(2, 1, 1, 3), (3, 0, 1, 3)])


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1])
def test_finds_shortest_match_at_every_line_length(spark, threshold):
    rng = random.Random(0)
    jaccard = Jaccard.at_least(threshold)
    rows = []
    for length in range(1, 240):
        for n_missing in jaccard.max_missed(length), jaccard.max_missed(length) + 1:
            words = generate_words(rng, length)
            rows.append(
                (
                    len(rows),
                    "\n".join(
                        rng.sample([" ".join(words), "  ".join(words[n_missing:])], 2)
                    ),
                )
            )
    result = remove_repeated_lines(
        make_documents(spark, rows), threshold, rarity_slots=1 << 16
    )
    assert to_multiset(result) == to_multiset(brute_force(rows, threshold))
