"""Reconcile two datasets that have no primary key and may contain duplicates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def match_copies(rows: DataFrame, columns: Sequence[str], is_left: Column) -> DataFrame:
    """Match left and right rows one-to-one using null-safe equality.

    Returns ``matched``, ``only_left`` and ``only_right`` counts for each distinct value of ``columns``.
    Uses a single aggregation instead of a join, so any number of duplicates is combined map-side
    before the shuffle.
    """
    counts = rows.groupBy(*columns).agg(
        F.count_if(is_left).alias("on_left"), F.count_if(~is_left).alias("on_right")
    )
    matched = F.least("on_left", "on_right")
    return counts.select(
        *columns,
        matched.alias("matched"),
        (F.col("on_left") - matched).alias("only_left"),
        (F.col("on_right") - matched).alias("only_right"),
    )


def union_with_side_flag(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union two DataFrames, adding an ``is_left`` column that identifies each row's source."""
    return left.withColumn("is_left", F.lit(True)).unionByName(
        right.withColumn("is_left", F.lit(False))
    )
