"""Operators for time-ordered data."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous_value(
    df: DataFrame, key_col: str, value_col: str, bucket: Column, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the previous ``value_col``, in ascending order, for each non-null key.

    This is a skew-tolerant ``lag``. ``bucket`` must be non-decreasing as the value increases. Rows are
    sorted only within a bucket; each bucket's first row gets the last value of the previous bucket.
    """
    bucketed = df.withColumn("bucket", bucket)
    previous_bucket_max = (
        bucketed.groupBy(key_col, "bucket")
        .agg(F.max(value_col).alias("last"))
        .select(
            key_col,
            "bucket",
            F.lag("last")
            .over(Window.partitionBy(key_col).orderBy("bucket"))
            .alias("carried"),
        )
    )
    lag_in_bucket = F.lag(value_col).over(
        Window.partitionBy(key_col, "bucket").orderBy(value_col)
    )
    return bucketed.join(previous_bucket_max, [key_col, "bucket"]).select(
        *df.columns, F.coalesce(lag_in_bucket, "carried").alias(output_col)
    )


def explode_trailing_window(daily_df: DataFrame, window_days: int) -> DataFrame:
    """Expand a small materialized table with one row per ``event_date`` for rolling aggregation.

    Each row is replicated across ``window_days`` dates starting from its own, with ``age`` as the offset
    in days. Every date in the input range appears, with nulls where no row covers it. Grouping by
    ``event_date`` is then equivalent to a trailing window but avoids a global sort.
    """
    calendar = daily_df.agg(
        F.sequence(F.min("event_date"), F.max("event_date")).alias("dates")
    ).select(F.explode("dates").alias("event_date"))
    exploded = daily_df.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
    ).withColumn("event_date", F.date_add("event_date", "age"))
    return calendar.join(exploded, "event_date", "left")


def merge_intervals(
    df: DataFrame,
    key_col: str,
    start_col: str,
    end_col: str,
    max_gap: timedelta,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``max_gap`` apart, summing ``sum_cols``."""
    window = Window.partitionBy(key_col).orderBy(start_col, end_col)
    previous_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.withColumn("opens", F.col(start_col) > previous_max_end + F.lit(max_gap))
        .withColumn("interval_no", F.count_if("opens").over(window))
        .groupBy(key_col, "interval_no")
        .agg(
            F.min(start_col).alias(start_col),
            F.max(end_col).alias(end_col),
            *(F.sum(name).alias(name) for name in sum_cols)
        )
        .drop("interval_no")
    )
