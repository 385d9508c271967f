"""Station load, revenue and outage analytics.

Window functions run over per-station aggregates by day, month or value. This limits skew: partition
size depends on the number of periods or distinct values, not on the station's record count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from celltally.functions.measures import sum_money, coalesce_zero
from celltally.functions.periods import format_month_index, to_month_index
from celltally.operators.distribution import percentile_of, build_cumulative_histogram
from celltally.operators.ranking import top_k_per_group
from celltally.parameters import validate_positive_int
from celltally.storage.scratch import materialize

_OUTAGE_COLUMNS = ("station_id", "first_date", "last_date", "silent_days", "ongoing")


def count_daily_records(dated_records: DataFrame) -> DataFrame:
    """Count records per station and date. Dates with no records are omitted."""
    return dated_records.groupBy("station_id", "event_date").agg(
        F.count("*").alias("total_records")
    )


def detect_outages(dated_records: DataFrame) -> DataFrame:
    """Detect outages: consecutive dates with no records after a station's first active date.

    An outage is ``ongoing`` if it extends to the latest date across all stations.
    """
    return _find_activity_gaps(
        count_daily_records(dated_records).drop("total_records")
    ).select(*_OUTAGE_COLUMNS)


def estimate_outage_losses(
    dated_records: DataFrame, baseline_days: int = 28
) -> DataFrame:
    """Estimate lost revenue per outage (see :func:`detect_outages`) to prioritize repairs.

    ``usual_daily_revenue`` averages only the station's active dates in the ``baseline_days`` before the
    outage, so an earlier outage does not lower it. ``sends_files`` indicates whether the station ID ever
    appeared in one of that station's own files. If not, the ID is a typo and there is nothing to repair.
    """
    date_window = Window.partitionBy("station_id").orderBy(F.unix_date("event_date"))
    baseline_revenue = F.avg(coalesce_zero("total_revenue")).over(
        date_window.rangeBetween(
            1 - validate_positive_int(baseline_days, "baseline_days"), 0
        )
    )
    sender_id = F.expr(
        "'BTS-' || lpad(string(file_station), greatest(length(string(file_station)), 3), '0')"
    )
    sends_files = F.bool_or("own_file").over(Window.partitionBy("station_id"))
    daily_df = (
        dated_records.groupBy("station_id", "event_date")
        .agg(
            sum_money().alias("total_revenue"),
            F.bool_or(F.col("station_id").eqNullSafe(sender_id)).alias("own_file"),
        )
        .withColumns(
            {"usual_daily_revenue": baseline_revenue, "sends_files": sends_files}
        )
    )
    return _find_activity_gaps(daily_df).selectExpr(
        *_OUTAGE_COLUMNS,
        "usual_daily_revenue",
        "usual_daily_revenue * silent_days AS lost_revenue",
        "sends_files",
    )


def detect_traffic_anomalies(
    dated_records: DataFrame, threshold: float = 4.0
) -> DataFrame:
    """Detect dates on which a station's record count deviates sharply from its baseline for that weekday.

    ``baseline`` is the median for that weekday over the previous four weeks, with missing dates counted as 0.
    ``score`` is the deviation divided by ``sqrt(baseline + 1)``, the approximate Poisson standard deviation.
    A date with no records scores 0 if its four baseline dates also have none, so no date spine is needed.
    """
    week_lags = range(5)
    station_window = Window.partitionBy("station_id")
    lagged_counts_df = (
        count_daily_records(dated_records.dropna(subset="station_id"))
        .withColumn(
            "judged_from", F.date_add(F.min("event_date").over(station_window), 28)
        )
        .withColumn("judged_until", F.max("event_date").over(station_window))
        .withColumn("weeks_ago", F.explode(F.lit(list(week_lags))))
        .withColumn("event_date", F.date_add("event_date", F.col("weeks_ago") * 7))
        .where("event_date BETWEEN judged_from AND judged_until")
    )
    current_count, *prior_counts = (
        coalesce_zero(F.max(F.when(F.col("weeks_ago") == lag, F.col("total_records"))))
        for lag in week_lags
    )
    median = (
        sum(prior_counts) - F.least(*prior_counts) - F.greatest(*prior_counts)
    ) / 2
    return (
        lagged_counts_df.groupBy("station_id", "event_date")
        .agg(current_count.alias("total_records"), median.alias("baseline"))
        .withColumn("score", F.expr("(total_records - baseline) / sqrt(baseline + 1)"))
        .where(F.abs("score") > threshold)
    )


def monthly_revenue_change(dated_records: DataFrame) -> DataFrame:
    """Return month-over-month revenue change per station, from its first month to the latest month in the data."""
    monthly_df = materialize(
        dated_records.groupBy("station_id", "report_month")
        .agg(coalesce_zero(sum_money()).alias("earned"))
        .select(
            "station_id", to_month_index("report_month").alias("active_month"), "earned"
        )
    )
    max_month = monthly_df.agg(F.max("active_month")).scalar()
    window = Window.partitionBy("station_id")
    return (
        monthly_df.dropna(subset="station_id")
        .withColumn(
            "until",
            F.coalesce(
                F.lead("active_month").over(window.orderBy("active_month")) - 1,
                max_month,
            ),
        )
        .withColumn("month", F.explode(F.sequence("active_month", "until")))
        .withColumn("total_revenue", F.expr("if(month = active_month, earned, 0)"))
        .select(
            "station_id",
            format_month_index(F.col("month")).alias("report_month"),
            "total_revenue",
            F.lag("total_revenue")
            .over(window.orderBy("month"))
            .alias("previous_revenue"),
        )
        .withColumn(
            "growth_factor",
            F.expr("if(previous_revenue > 0, total_revenue / previous_revenue, NULL)"),
        )
    )


def busy_hours(hourly_records: DataFrame) -> DataFrame:
    """Return the busy hour per station and month, with its load in erlangs.

    The busy hour has the highest total call duration. Ties resolve to the earliest hour.
    """
    hourly_df = (
        hourly_records.where(
            "service_type = 'Call' AND duration > 0 AND station_id IS NOT NULL"
        )
        .groupBy("station_id", "event_date", "event_hour")
        .agg(F.count("*").alias("calls"), F.sum("duration").alias("seconds"))
    )
    busy_hour = F.min(
        F.struct(-F.col("seconds"), "event_date", "event_hour", "calls", "seconds")
    )
    return (
        hourly_df.groupBy(
            "station_id", F.date_format("event_date", "yyyy-MM").alias("report_month")
        )
        .agg(busy_hour.alias("busy"), F.sum("seconds").alias("month_seconds"))
        .selectExpr(
            "station_id",
            "report_month",
            "busy.event_date AS busy_date",
            "busy.event_hour AS busy_hour",
            "busy.calls",
            "busy.seconds / 3600 AS erlangs",
            "busy.seconds / month_seconds AS month_share",
        )
    )


def call_duration_percentiles(records: DataFrame) -> DataFrame:
    """Return the exact mean, median, p90, p99 and maximum call duration per station."""
    calls_df = records.where("service_type = 'Call' AND duration IS NOT NULL")
    return (
        build_cumulative_histogram(calls_df, ["station_id"], "duration")
        .groupBy("station_id")
        .agg(
            F.sum("occurrences").alias("calls"),
            F.expr("sum(duration * occurrences) / sum(occurrences)").alias("mean_sec"),
            *(
                percentile_of("duration", percentile).alias(f"p{percentile}_sec")
                for percentile in (50, 90, 99)
            ),
            F.max("duration").alias("max_sec"),
        )
    )


def station_caller_counts(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count records per station and caller, excluding rows where either is null."""
    return (
        records.where("station_id IS NOT NULL AND caller_prefix IS NOT NULL")
        .groupBy("station_id", "caller_prefix", *by)
        .agg(F.count("*").alias("total_transactions"))
    )


def top_callers_per_station(records: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` callers per station by record count, with their share of the station's records."""
    usage_df = station_caller_counts(records)
    totals_df = usage_df.groupBy("station_id").agg(
        F.sum("total_transactions").alias("station_records")
    )
    top_callers_df = top_k_per_group(
        usage_df,
        ["station_id"],
        k,
        "total_transactions",
        "caller_prefix",
        "caller_rank",
    )
    return top_callers_df.join(totals_df, "station_id").selectExpr(
        "station_id",
        "caller_rank",
        "caller_prefix",
        "total_transactions",
        "total_transactions / station_records AS station_share",
    )


def _find_activity_gaps(active_days_df: DataFrame) -> DataFrame:
    """Return the last active day before each gap in a station's activity, with the outage columns added."""
    daily_df = materialize(active_days_df)
    max_date = daily_df.agg(F.max("event_date")).scalar()
    next_active_date = F.lead("event_date").over(
        Window.partitionBy("station_id").orderBy("event_date")
    )
    gap_columns = {
        "first_date": F.date_add("event_date", 1),
        "last_date": F.coalesce(F.date_sub(next_active_date, 1), max_date),
        "ongoing": next_active_date.isNull(),
    }
    return (
        daily_df.dropna(subset="station_id")
        .withColumns(gap_columns)
        .withColumn("silent_days", F.datediff("last_date", "first_date") + 1)
        .where("silent_days > 0")
    )
