"""Checks that published reports are complete and consistent with the lake."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from celltally.analytics.metrics import revenue
from celltally.functions.measures import sum_money, coalesce_zero
from celltally.operators.reconcile import union_with_side_flag


def compute_month_close_curve(dated_raw: DataFrame) -> DataFrame:
    """Track each month's completeness as late files arrive, to show how long to wait before reporting.

    Returns one row per month and load day. ``days_after`` is the number of days since month end,
    or 0 for all records loaded by then. The ``known_*`` columns are cumulative.
    """
    days_after = F.datediff(F.col("loaded_at").cast("date"), F.last_day("event_date"))
    arrivals = dated_raw.withColumn("days_after", F.greatest(days_after, F.lit(0)))
    month_window = Window.partitionBy("report_month")
    cumulative_window = month_window.orderBy("days_after")
    return revenue(arrivals, ["report_month", "days_after"]).select(
        "report_month",
        "days_after",
        F.col("total_records").alias("arrived_records"),
        F.sum("total_records").over(cumulative_window).alias("known_records"),
        coalesce_zero(sum_money("total_revenue", over=cumulative_window)).alias(
            "known_revenue"
        ),
        (
            F.sum("total_records").over(cumulative_window)
            / F.sum("total_records").over(month_window)
        ).alias("known_share"),
    )


def audit_station_reports(reports: DataFrame, dated_records: DataFrame) -> DataFrame:
    """Reconcile the station revenue report with the records to find months that need re-exporting.

    The ``verdict`` for each month and station is the first that applies: ``missing`` (no report row),
    ``repeated`` (multiple report rows), ``unverifiable`` (no records for the month), ``orphan`` (no
    records for the station that month), ``wrong`` (totals differ) or ``right`` (totals match).
    """
    group_keys = ["report_month", "station_id"]
    is_stored = F.col("is_left")
    comparison = (
        union_with_side_flag(reports, revenue(dated_records, group_keys))
        .groupBy(*group_keys)
        .agg(
            F.count_if(is_stored).alias("stored_rows"),
            F.sum(F.when(is_stored, F.col("total_records"))).alias("stored_records"),
            F.sum(F.when(~is_stored, F.col("total_records"))).alias("actual_records"),
            sum_money(F.when(is_stored, F.col("total_revenue"))).alias(
                "stored_revenue"
            ),
            sum_money(F.when(~is_stored, F.col("total_revenue"))).alias(
                "actual_revenue"
            ),
        )
    )
    verdict = (
        F.when(F.col("stored_rows") == 0, "missing")
        .when(F.col("stored_rows") > 1, "repeated")
        .when(
            F.count("actual_records").over(Window.partitionBy("report_month")) == 0,
            "unverifiable",
        )
        .when(F.col("actual_records").isNull(), "orphan")
        .when(
            F.expr(
                "stored_records <=> actual_records AND stored_revenue <=> actual_revenue"
            ),
            "right",
        )
        .otherwise("wrong")
    )
    return comparison.withColumn("verdict", verdict)
