"""Tests for substring deduplication and the count-min sketch that prefilters n-grams."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from celltally import duckdb_sql
from celltally.llm import queries
from celltally.llm.count_min import CountMin
from celltally.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    generate_words,
    split_words,
)
from tests.support import assert_matches_sql, to_multiset


def brute_force(rows: list[tuple], width: int) -> Counter:
    def extract_ngrams(words: list[str]) -> list[tuple]:
        return [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]

    ngram_counts = Counter(
        ngram for _, text in rows for ngram in extract_ngrams(split_words(text))
    )
    expected = Counter()
    for doc_id, text in rows:
        words = split_words(text)
        duplicate_starts = [
            start
            for start, ngram in enumerate(extract_ngrams(words))
            if ngram_counts[ngram] > 1
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        expected[
            doc_id,
            tuple(word for i, word in enumerate(words) if i not in removed_positions),
            len(words),
            len(removed_positions),
        ] += 1
    return expected


@pytest.mark.parametrize(
    ("width", "sketch"),
    [(35, None), (4, CountMin(3, 1, counters_per_item=0.01)), (1, None)],
)
def test_substring_dedup_matches_brute_force_despite_sketch_collisions(
    spark, width, sketch
):
    rng = random.Random(1)
    passage = generate_words(rng, 80)
    repeated_phrase = generate_words(rng, 35)
    texts = [
        " ".join(
            generate_words(rng, rng.randrange(50))
            + apply_random_edits(rng, passage, i % 4)
        )
        for i in range(40)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "echo " * 36,
        "lone " * 35,
        " ".join(repeated_phrase + generate_words(rng, 200_000) + repeated_phrase),
    ]
    duplicate_row = (99, " ".join(generate_words(rng, 40)))
    rows = [*enumerate(texts), duplicate_row, duplicate_row, (None, "\t".join(passage))]
    result = remove_repeated_passages(
        make_documents(spark, rows), width, sketch
    ).collect()
    assert to_multiset(
        [(row.doc_id, tuple(split_words(row.text)), *row[2:]) for row in result]
    ) == brute_force(rows, width)


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, " Title\n\nsame three words\tend\n"), (2, "same  three\nwords ")]
    cleaned = remove_repeated_passages(make_documents(spark, rows), 3)
    assert to_multiset(cleaned) == to_multiset(
        [(1, " Title\n\nend\n", 5, 3), (2, "", 3, 3)]
    )


def test_handles_empty_input_and_null_text(spark):
    assert remove_repeated_passages(make_documents(spark, [])).collect() == []
    assert to_multiset(
        remove_repeated_passages(make_documents(spark, [(1, None)]))
    ) == to_multiset([(1, "", 0, 0)])


def test_sketch_never_underestimates_and_has_low_false_positive_rate(spark):
    items = spark.range(30_000).select(
        F.expr("id % 7 AS block"), F.xxhash64(F.col("id") % 25_000).alias("item")
    )
    estimates = (
        CountMin(shards=5)
        .estimate(items, lambda block: block["item"].to_numpy().view("u8"))
        .toArrow()
    )
    items_pdf = items.toPandas()
    items_pdf["count"] = items_pdf.groupby("item")["item"].transform("size")
    for block_id, block_items in items_pdf.groupby("block"):
        block_estimates = estimates.filter(np.equal(estimates["block"], block_id))
        magnitudes = CountMin.look_up(
            block_items["item"].to_numpy().view("u8"), block_estimates
        )
        assert (magnitudes >= block_items["count"]).all()
        assert (magnitudes[block_items["count"] == 1] > 1).mean() < 0.02


def test_repeated_passages_query_matches_reference_sql(spark, generated_tables):
    statement = duckdb_sql.load_statement("celltally.llm", "repeated_passages")
    assert_matches_sql(
        queries.repeated_passages(spark, generated_tables), statement, generated_tables
    )
