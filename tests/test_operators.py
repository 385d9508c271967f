"""Tests for the generic operators against brute-force results."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from celltally.operators import distribution, sequences
from tests.support import to_multiset, make_df


@pytest.mark.parametrize("size", [1, 7, 1003])
def test_ntiles_split_tied_values_across_tiles(spark, size):
    rng = random.Random(size)
    values = [
        rng.choice([0.0, rng.uniform(-1e9, 1e9), 5000 + rng.random()])
        for _ in range(size)
    ]
    expected = Counter(
        (value, 1 + 10 * index // size)
        for index, value in enumerate(sorted(values, reverse=True))
    )
    tiles_df = distribution.compute_ntiles(
        make_df(spark, [(v,) for v in values], {"v": "double"}), "v", 10
    )
    assert to_multiset(tiles_df) == to_multiset(
        [(*key, count) for key, count in expected.items()]
    )


def test_previous_value_crosses_bucket_boundaries(spark):
    df = make_df(
        spark,
        [("a", 1), ("a", 2), ("a", 35), ("a", 71), ("a", 72), ("b", 36)],
        {"k": "string", "v": "int"},
    )
    lagged_df = sequences.with_previous_value(
        df, "k", "v", F.floor(F.col("v") / 10), "before"
    )
    assert dict(lagged_df.select("v", "before").collect()) == {
        1: None,
        2: 1,
        35: 2,
        71: 35,
        72: 71,
        36: None,
    }


def test_nested_interval_does_not_shorten_merged_interval(spark):
    def make_timestamp(hour):
        return datetime(2025, 1, 1, hour)

    columns = {
        "k": "string",
        "begin": "timestamp_ntz",
        "end": "timestamp_ntz",
        "n": "int",
    }
    df = make_df(
        spark,
        [
            ("a", make_timestamp(b), make_timestamp(e), 1)
            for b, e in ((0, 10), (1, 2), (12, 13), (16, 17))
        ],
        columns,
    )
    merged_df = sequences.merge_intervals(
        df, "k", "begin", "end", timedelta(hours=2), ["n"]
    )
    assert to_multiset(merged_df) == to_multiset(
        [
            ("a", make_timestamp(0), make_timestamp(13), 3),
            ("a", make_timestamp(16), make_timestamp(17), 1),
        ]
    )
