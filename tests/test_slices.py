"""Tests for splitting a DataFrame into ordered slices of bounded size."""

import pytest

from celltally.operators.slices import iter_ordered_slices
from celltally.session import forced_settings


@pytest.mark.parametrize("count", [0, 23])
def test_slices_preserve_sort_order_across_partitions(spark, count):
    df = spark.range(count).selectExpr(f"{count - 1} - id AS rank")
    with forced_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        slices = list(iter_ordered_slices(df, ["rank"], 5))
    actual = [
        (sorted(rank for (rank,) in slice_df.collect()), row_count)
        for slice_df, row_count in slices
    ]
    expected = [list(range(count))[start : start + 5] for start in range(0, count, 5)]
    assert actual == [(ranks, len(ranks)) for ranks in expected]
