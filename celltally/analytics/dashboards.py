"""Dashboard datasets covering all periods. Every function expects records with date columns.

Window functions run only over aggregates per period and service or station, optionally split by caller,
never over raw records.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from celltally.analytics import metrics
from celltally.functions.measures import is_service, sum_money, coalesce_zero
from celltally.operators.sequences import explode_trailing_window
from celltally.schema import SERVICES
from celltally.storage.scratch import materialize, materialize_and_measure

_ROLLUP_KEYS = ("report_year", "report_month", "station_id", "service_type")
_RECORDS_PER_TASK = 500_000


def monthly_traffic(records: DataFrame) -> DataFrame:
    """Return the record count, call minutes and share of monthly records per month and service."""
    monthly_record_count = F.sum("total_records").over(
        Window.partitionBy("report_month")
    )
    return (
        metrics.traffic(records, by=["report_month"])
        .drop("total_call_seconds")
        .withColumn("record_share", F.col("total_records") / monthly_record_count)
    )


def service_revenue(records: DataFrame) -> DataFrame:
    """Return revenue per year and service, with each service's share of annual revenue."""
    totals_df = metrics.revenue(
        records.withColumnRenamed("year", "report_year"),
        ["report_year", "service_type"],
    )
    annual_revenue = sum_money("total_revenue", over=Window.partitionBy("report_year"))
    return totals_df.withColumn(
        "revenue_share", F.try_divide("total_revenue", annual_revenue)
    )


def station_revenue(records: DataFrame) -> DataFrame:
    """Return revenue per month and station, ranked to show revenue concentration.

    ``revenue_rank`` ranks stations within a month, and ``cumulative_share`` is the running share of monthly
    revenue through that rank. Both are equal for tied stations and null for stations with no cost values.
    """
    month_window = Window.partitionBy("report_month")
    rank_window = month_window.orderBy(F.desc_nulls_last("total_revenue"))
    share = F.try_divide(
        sum_money("total_revenue", over=rank_window),
        sum_money("total_revenue", over=month_window),
    )
    has_revenue = F.col("total_revenue").isNotNull()
    return metrics.revenue(records, ["report_month", "station_id"]).withColumns(
        {
            "revenue_rank": F.when(has_revenue, F.rank().over(rank_window)).cast(
                "bigint"
            ),
            "cumulative_share": F.when(has_revenue, share),
        }
    )


def revenue_rollup(records: DataFrame) -> DataFrame:
    """Roll up record count, revenue and exact distinct callers by year, month, station and service.

    ``depth`` is the number of grouping keys in use (0 for the grand total) and distinguishes a null key
    from a subtotal. Each caller is counted only in their first leaf group under each subtotal. This makes
    the distinct counts additive, so only leaf aggregates are expanded across the five rollup levels.
    """
    totals_df, num_rows = materialize_and_measure(
        metrics.revenue(records, _ROLLUP_KEYS[1:]), F.sum("total_records")
    )
    num_partitions = max(
        records.sparkSession.sparkContext.defaultParallelism,
        num_rows // _RECORDS_PER_TASK + 1,
    )
    depths = range(len(_ROLLUP_KEYS) + 1)
    caller_counts = [
        coalesce_zero(F.sum(F.when(F.col("new_from") <= depth, F.col("callers"))))
        for depth in depths
    ]
    return (
        totals_df.unionByName(
            _count_first_seen_callers(records, num_partitions), allowMissingColumns=True
        )
        .withColumn("report_year", F.substring("report_month", 1, 4))
        .rollup(*_ROLLUP_KEYS)
        .agg(
            (len(_ROLLUP_KEYS) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("total_records").alias("total_records"),
            sum_money("total_revenue").alias("total_revenue"),
            F.array(*caller_counts).alias("callers"),
        )
        .selectExpr(
            "depth",
            *_ROLLUP_KEYS,
            "total_records",
            "total_revenue",
            "callers[depth] AS distinct_callers",
        )
    )


def _count_first_seen_callers(records: DataFrame, num_partitions: int) -> DataFrame:
    """Count callers per leaf group and ``new_from``.

    ``new_from`` is the minimum rollup depth at which the leaf is the caller's first within its group.
    """
    leaf_keys = _ROLLUP_KEYS[1:]
    caller_window = Window.partitionBy("caller_prefix").orderBy(*leaf_keys)
    first_seen_depth = F.when(F.lag("caller_prefix").over(caller_window).isNull(), 0)
    for depth, key in enumerate(_ROLLUP_KEYS[:-1], 1):
        first_seen_depth = first_seen_depth.when(
            ~F.lag(key).over(caller_window).eqNullSafe(F.col(key)), depth
        )
    return (
        records.where("caller_prefix IS NOT NULL")
        .select("caller_prefix", *leaf_keys)
        # Deduplicate before partitioning by caller to limit skew: each caller contributes at most one row per leaf.
        .repartition(num_partitions, "caller_prefix", *leaf_keys)
        .distinct()
        .repartition(num_partitions, "caller_prefix")
        .withColumn("report_year", F.substring("report_month", 1, 4))
        .withColumn("new_from", first_seen_depth.otherwise(len(_ROLLUP_KEYS)))
        .groupBy(*leaf_keys, "new_from")
        .agg(F.count("*").alias("callers"))
    )


def weekday_hour_traffic(hourly_records: DataFrame) -> DataFrame:
    """Return heat map data for all 168 hours of the week (Monday is 1): record counts per service and revenue."""
    counts = {
        f"{service.lower()}_records": F.count_if(is_service(service))
        for service in SERVICES
    }
    agg_exprs = counts | {
        "other_records": F.count("*") - sum(counts.values()),
        "total_revenue": sum_money(),
    }
    hour_of_week = (F.weekday("event_date") * 24 + F.col("event_hour")).cast("bigint")
    totals_df = hourly_records.groupBy(hour_of_week.alias("id")).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    hour_spine_df = hourly_records.sparkSession.range(7 * 24, numPartitions=1)
    return hour_spine_df.join(
        totals_df, hour_spine_df["id"].eqNullSafe(totals_df["id"]), "left"
    ).select(
        (hour_spine_df["id"] / 24 + 1).cast("int").alias("weekday"),
        (hour_spine_df["id"] % 24).cast("int").alias("hour_of_day"),
        *(coalesce_zero(name).alias(name) for name in agg_exprs),
    )


def daily_trend(records: DataFrame) -> DataFrame:
    """Return zero-filled daily record counts and revenue, with a 7-day moving average and month-to-date revenue."""
    daily_df = materialize(metrics.revenue(records, ["event_date"]))
    is_current_day = F.col("age") == 0
    days_elapsed = (
        F.datediff("event_date", daily_df.agg(F.min("event_date")).scalar()) + 1
    )
    month_to_date_window = Window.partitionBy(F.trunc("event_date", "month")).orderBy(
        "event_date"
    )
    return (
        explode_trailing_window(daily_df, 7)
        .groupBy("event_date")
        .agg(
            coalesce_zero(F.max(F.when(is_current_day, F.col("total_records")))).alias(
                "total_records"
            ),
            coalesce_zero(F.max(F.when(is_current_day, F.col("total_revenue")))).alias(
                "total_revenue"
            ),
            coalesce_zero(F.sum("total_records")).alias("week_records"),
        )
        .select(
            "event_date",
            "total_records",
            "total_revenue",
            (F.col("week_records") / F.least(days_elapsed, F.lit(7))).alias(
                "mean_records_7d"
            ),
            sum_money("total_revenue", over=month_to_date_window).alias(
                "month_to_date_revenue"
            ),
        )
    )
