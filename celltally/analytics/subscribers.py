"""Subscriber usage, spend and retention analytics. Map-side aggregation limits skew from high-volume callers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from celltally.analytics.metrics import in_year
from celltally.analytics.stations import station_caller_counts
from celltally.functions.measures import (
    is_service,
    sum_money,
    coalesce_zero,
    service_seconds,
)
from celltally.functions.periods import to_month_index
from celltally.operators.distribution import compute_ntiles
from celltally.schema import SERVICES


def monthly_statements(dated_records: DataFrame) -> DataFrame:
    """Return usage and charges by service for each caller and active month."""
    filters = {f"{service.lower()}_cost": is_service(service) for service in SERVICES}
    filters["other_cost"] = F.col("service_type").isNull() | ~F.col(
        "service_type"
    ).isin(*SERVICES)
    return (
        dated_records.where("caller_prefix IS NOT NULL")
        .groupBy("caller_prefix", "report_month")
        .agg(
            F.count("*").alias("total_records"),
            service_seconds("Call").alias("call_seconds"),
            service_seconds("Data").alias("data_seconds"),
            F.count_if(is_service("SMS")).alias("sms_count"),
            *(
                coalesce_zero(sum_money(F.when(cond, F.col("cost")))).alias(name)
                for name, cond in filters.items()
            ),
            coalesce_zero(sum_money()).alias("total_cost"),
        )
    )


def revenue_deciles(dated_records: DataFrame, year: str) -> DataFrame:
    """Return revenue by caller spend decile for ``year``, with the highest spenders in the first decile."""
    caller_spend_df = (
        dated_records.where(in_year(year) & F.col("caller_prefix").isNotNull())
        .groupBy("caller_prefix")
        .agg(F.round(coalesce_zero(sum_money()), 2).alias("spend"))
    )
    return (
        compute_ntiles(caller_spend_df, "spend", 10)
        .groupBy(F.col("tile").alias("decile"))
        .agg(
            F.sum("occurrences").alias("callers"),
            F.min("spend").alias("min_spend"),
            F.max("spend").alias("max_spend"),
            sum_money("spend", times=F.col("occurrences")).alias("total_revenue"),
        )
        .withColumn("whole", sum_money("total_revenue", over=Window.partitionBy()))
        .withColumn("revenue_share", F.try_divide("total_revenue", "whole"))
        .drop("whole")
    )


def retention_cohorts(dated_records: DataFrame) -> DataFrame:
    """Return monthly retention and revenue per cohort, grouping callers by their first active month."""
    cohort_month = F.min("report_month").over(Window.partitionBy("caller_prefix"))
    # The whole cohort is active in its first month, so the maximum active count equals the cohort size.
    cohort_size = F.max("active_callers").over(Window.partitionBy("cohort_month"))
    return (
        dated_records.where("caller_prefix IS NOT NULL")
        .groupBy("caller_prefix", "report_month")
        .agg(sum_money().alias("spend"))
        .withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", "report_month")
        .agg(
            F.count("*").alias("active_callers"),
            sum_money("spend").alias("total_revenue"),
        )
        .withColumn("cohort_size", cohort_size)
        .select(
            "cohort_month",
            "report_month",
            (to_month_index("report_month") - to_month_index("cohort_month")).alias(
                "months_since"
            ),
            "cohort_size",
            "active_callers",
            (F.col("active_callers") / F.col("cohort_size")).alias("retention"),
            "total_revenue",
        )
    )


def home_stations(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each caller's most-used station, its share of their records and the number of stations used.

    Ties resolve to the lowest station ID.
    """
    top_station = F.min(F.struct(-F.col("total_transactions"), "station_id"))
    return (
        station_caller_counts(records, by)
        .groupBy("caller_prefix", *by)
        .agg(
            top_station["station_id"].alias("home_station"),
            F.sum("total_transactions").alias("total_records"),
            F.count("*").alias("stations_used"),
            (F.max("total_transactions") / F.sum("total_transactions")).alias(
                "home_share"
            ),
        )
    )


def count_home_station_changes(
    dated_records: DataFrame, min_records: int = 5
) -> DataFrame:
    """Count callers whose home station changed from the previous month, per month and station pair.

    To filter out noise, a caller is assigned a home station only in months with at least ``min_records`` records,
    more than half of them at one station. ``moved_records`` is those callers' record count in the month of the change.
    """
    caller_window = Window.partitionBy("caller_prefix").orderBy("report_month")
    is_consecutive = (
        to_month_index("report_month")
        - to_month_index(F.lag("report_month").over(caller_window))
        == 1
    )
    return (
        home_stations(dated_records, by=["report_month"])
        .where((F.col("total_records") >= min_records) & (F.col("home_share") > 0.5))
        .withColumn(
            "from_station",
            F.when(is_consecutive, F.lag("home_station").over(caller_window)),
        )
        .where("from_station <> home_station")
        .groupBy(
            "report_month", "from_station", F.col("home_station").alias("to_station")
        )
        .agg(
            F.count("*").alias("moved_callers"),
            F.sum("total_records").alias("moved_records"),
        )
    )
