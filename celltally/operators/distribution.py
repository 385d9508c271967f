"""Exact order statistics computed from histograms, which avoids sorting duplicate values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Each bucket spans about 0.1% of its values' magnitude; 1.5 million buckets cover the full double range.
_BUCKETS_PER_LOG_UNIT = 1024


def build_cumulative_histogram(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Build a cumulative histogram per group for a low-cardinality column, such as whole seconds.

    Returns one row per group and value. ``occurrences`` is the value's row count, ``last_position`` is
    the cumulative count in ascending value order, and ``group_size`` is the group's row count.
    """
    group_window = Window.partitionBy(*group_cols)
    return (
        df.groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("occurrences"))
        .withColumn(
            "last_position", F.sum("occurrences").over(group_window.orderBy(value_col))
        )
        .withColumn("group_size", F.sum("occurrences").over(group_window))
    )


def percentile_of(value_col: str, percent: int) -> Column:
    """Aggregate :func:`build_cumulative_histogram` output to the value at rank ``ceil(percent * n / 100)``."""
    return F.min(
        F.when(
            F.col("last_position") * 100 >= F.col("group_size") * percent,
            F.col(value_col),
        )
    )


def with_running_total(
    histogram: DataFrame, value_col: str, weight_col: str
) -> DataFrame:
    """Add ``weight_above`` (the total weight of all greater values) and ``weight_total``.

    Values must be distinct and non-null. A global running sum would move every row to one partition,
    so narrow log-scale buckets are summed in parallel and only their totals go through a single task.
    """
    bucket = F.floor(
        F.signum(value_col) * F.log1p(F.abs(value_col)) * _BUCKETS_PER_LOG_UNIT
    )
    bucketed = histogram.withColumn("band", bucket)
    preceding_frame = (Window.unboundedPreceding, -1)
    offset_window = Window.orderBy(F.desc("whole_band")).rowsBetween(*preceding_frame)
    total_window = offset_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        bucketed.groupBy(F.col("band").alias("whole_band"))
        .agg(F.sum(weight_col).alias("band_weight"))
        .select(
            "whole_band",
            F.coalesce(F.sum("band_weight").over(offset_window), F.lit(0)).alias(
                "band_offset"
            ),
            F.sum("band_weight").over(total_window).alias("weight_total"),
        )
    )
    bucket_window = (
        Window.partitionBy("band")
        .orderBy(F.desc(value_col))
        .rowsBetween(*preceding_frame)
    )
    weight_above = F.col("band_offset") + F.coalesce(
        F.sum(weight_col).over(bucket_window), F.lit(0)
    )
    return bucketed.join(
        F.broadcast(offsets), F.col("band").eqNullSafe(F.col("whole_band"))
    ).select(*histogram.columns, weight_above.alias("weight_above"), "weight_total")


def compute_ntiles(df: DataFrame, value_col: str, n_tiles: int) -> DataFrame:
    """Split the rows into equal-sized n-tiles in descending value order.

    For n rows, the row at zero-based position i is in tile ``1 + floor(n_tiles * i / n)``. Returns
    ``occurrences`` per value and ``tile``; a frequent value may span several tiles.
    """
    histogram = df.groupBy(value_col).agg(F.count("*").alias("occurrences"))
    start = "weight_above"
    end = "(weight_above + occurrences)"

    def build_tile_expr(position: str) -> str:
        return f"CAST(1 + {n_tiles} * {position} DIV weight_total AS INT)"

    def build_boundary_expr(tile: str) -> str:
        return f"({tile} * weight_total + {n_tiles - 1}) DIV {n_tiles}"

    overlap = f"least({end}, {build_boundary_expr('tile')}) - greatest({start}, {build_boundary_expr('(tile - 1)')})"
    return (
        with_running_total(histogram, value_col, "occurrences")
        .withColumn(
            "tile",
            F.expr(
                f"explode(sequence({build_tile_expr(start)}, {build_tile_expr(f'({end} - 1)')}))"
            ),
        )
        .select(value_col, "tile", F.expr(overlap).alias("occurrences"))
        .where("occurrences > 0")
    )
