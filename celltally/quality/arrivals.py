"""Completeness and timeliness checks for the stations' hourly files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltally.functions.file_names import hour_start, parse_hourly_file_names
from celltally.functions.periods import DELIVERY_INTERVAL, HOUR
from celltally.operators.distribution import percentile_of, build_cumulative_histogram
from celltally.parameters import validate_positive_int


def check_batch_completeness(
    files: DataFrame, stations_expected: int | None = None
) -> DataFrame:
    """Compare actual and expected station counts for each hour of every date that has files.

    ``files`` only needs a ``file_name`` column. By default, every station that ever delivered is expected.
    """
    if stations_expected is None:
        n_expected = (
            parse_hourly_file_names(files)
            .agg(F.count_distinct("file_station"))
            .scalar()
        )
    else:
        n_expected = F.lit(
            validate_positive_int(stations_expected, "stations_expected")
        ).cast("bigint")
    return (
        _build_expected_hours(files)
        .groupBy(
            F.col("event_date").alias("batch_date"), F.col("hour").alias("batch_hour")
        )
        .agg(F.expr("sum(getbit(delivered, hour))").alias("stations_present"))
        .withColumn("stations_expected", n_expected)
        .selectExpr(
            "*",
            "stations_expected - stations_present AS stations_missing",
            "stations_present / stations_expected AS completeness",
        )
    )


def find_missing_files(files: DataFrame) -> DataFrame:
    """Return ranges of missing hourly files to re-request. A station with any file on a date should have all 24."""
    missing_hours = _build_expected_hours(files).where("getbit(delivered, hour) = 0")
    # Consecutive missing hours are followed by the same number of delivered hours, which identifies the gap.
    gap_id = F.expr("bit_count(shiftright(delivered, hour))")
    return (
        missing_hours.groupBy(
            "file_station", F.col("event_date").alias("file_date"), gap_id.alias("run")
        )
        .agg(
            F.min("hour").alias("first_hour"),
            F.max("hour").alias("last_hour"),
            F.count("*").cast("int").alias("missing_files"),
        )
        .drop("run")
    )


def summarize_delivery_delays(deliveries: DataFrame) -> DataFrame:
    """Summarize delays per station, measured in whole seconds from the end of each hour to its first delivery."""
    delay_interval = F.col("first_arrival") - (hour_start() + F.lit(HOUR))
    delays = (
        parse_hourly_file_names(deliveries)
        .groupBy("file_station", "event_date", "event_hour")
        .agg(F.min("arrived_at").alias("first_arrival"))
        .withColumn(
            "delay", F.floor(delay_interval.cast("decimal(20, 6)")).cast("bigint")
        )
    )
    is_early = F.col("delay") < 0
    is_late = F.col("delay") > DELIVERY_INTERVAL.total_seconds()
    return (
        build_cumulative_histogram(delays, ["file_station"], "delay")
        .groupBy("file_station")
        .agg(
            F.sum("occurrences").alias("hours_delivered"),
            F.sum(F.when(is_early, F.col("occurrences")).otherwise(0)).alias(
                "early_files"
            ),
            F.sum(F.when(is_late, F.col("occurrences")).otherwise(0)).alias(
                "late_files"
            ),
            percentile_of("delay", 50).alias("median_delay_sec"),
            F.max("delay").alias("max_delay_sec"),
        )
    )


def _build_expected_hours(files: DataFrame) -> DataFrame:
    """Return a row per ``hour`` for each station and date with files; ``delivered`` is a bitmask of hours received."""
    return (
        parse_hourly_file_names(files)
        .groupBy("file_station", "event_date")
        .agg(F.expr("bit_or(shiftleft(1, event_hour))").alias("delivered"))
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    )
