"""Tests for hierarchical token budget allocation and per-source sampling."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from celltally.llm.mixing import MixRecipe, sample_mix, allocate_leaf_budgets
from tests.llm.support import make_documents
from tests.support import to_multiset


def make_corpus(spark, rows):
    return make_documents(spark, rows, lang=pa.string(), source=pa.string())


@pytest.mark.parametrize(
    ("total", "expected"),
    [
        (80, {"small": 10, "sibling": 10, "cousin": 20, "far": 40}),
        (200, {"small": 10, "sibling": 40, "cousin": 50, "far": 100}),
        (600, {"small": 10, "sibling": 100, "cousin": 190, "far": 300}),
        (1000, {"small": 10, "sibling": 100, "cousin": 200, "far": 690}),
        (10**6, {"small": 10, "sibling": 100, "cousin": 200, "far": 5000}),
    ],
)
def test_unused_budget_is_reallocated_to_siblings_first(spark, total, expected):
    token_counts = [
        ("a", "en", "small", 5),
        ("a", "en", "sibling", 50),
        ("a", "de", "cousin", 100),
    ]
    token_counts += [("b", "en", "far", 2500), ("a", "xx", "unwanted", 99)]
    leaves = spark.createDataFrame(token_counts, ["domain", "lang", "source", "supply"])
    budgets = allocate_leaf_budgets(
        leaves, MixRecipe(weights={"lang": {"xx": 0}}, max_epochs=2), total
    )
    assert dict(budgets.select("source", "budget").collect()) == expected


def test_sampling_fills_exact_source_budgets_in_epoch_and_shuffle_order(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, "w " * rng.randint(1, 9), "en", "rare" if doc_id < 60 else "hot")
        for doc_id in range(900)
    ]
    settings = {
        "domains": {"rare": "books"},
        "weights": {"domain": {"other": 3}},
        "max_epochs": 3,
        "seed": 5,
    }
    full_sample = sample_mix(
        make_corpus(spark, rows), MixRecipe(corpus_share=9, **settings)
    ).collect()
    assert Counter(row.doc_id for row in full_sample) == dict.fromkeys(range(900), 3)

    remaining_budget = {"rare": 700, "hot": 2100}
    expected = []
    for row in sorted(full_sample, key=lambda row: (row.epoch, row.shuffle_key)):
        if tokens_taken := min(row.n_tokens, remaining_budget[row.source]):
            remaining_budget[row.source] -= tokens_taken
            expected.append((row.doc_id, row.epoch, tokens_taken))
    sampled = sample_mix(
        make_corpus(spark, rows[::-1]), MixRecipe(total_tokens=2800, **settings)
    )
    assert to_multiset(
        sampled.select("doc_id", "epoch", "tokens_taken")
    ) == to_multiset(expected)
    reseeded = sample_mix(
        make_corpus(spark, rows), MixRecipe(total_tokens=2800, **settings | {"seed": 6})
    )
    assert to_multiset(
        reseeded.select("doc_id", "epoch", "tokens_taken")
    ) != to_multiset(expected)


def test_sampling_handles_edge_case_rows_and_empty_input(spark):
    duplicate_row = (4, "a b", "en", "s")
    rows = [(1, None, "en", "s"), (2, " ", "en", "s"), (3, "a " * 10**6, None, None)]
    rows += [duplicate_row, duplicate_row, (None, "a", "en", "s")]
    sampled = sample_mix(make_corpus(spark, rows), MixRecipe()).select(
        "doc_id", "domain", "lang", "source", "tokens_taken"
    )
    assert to_multiset(sampled) == to_multiset(
        [(3, "other", "", "", 10**6), *[(4, "other", "en", "s", 2)] * 2]
    )
    assert (
        sample_mix(
            make_corpus(spark, []), MixRecipe(), tokens=F.length("text")
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "settings",
    [{"max_epochs": 0}, {"weights": {"host": {}}}, {"weights": {"lang": {"en": -1}}}],
)
def test_invalid_recipe_raises_value_error(settings):
    with pytest.raises(ValueError):
        MixRecipe(**settings)
