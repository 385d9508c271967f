"""Entry points that run the data quality audits on the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from celltally.functions.file_names import parse_file_names, parse_hourly_file_names
from celltally.quality import arrivals, files, numbers, records, reports, tariffs
from celltally.sources.deliveries import (
    explode_delivery_lines,
    get_latest_deliveries,
    list_latest_files,
)
from celltally.sources.tables import read_table


def hourly_batch_completeness(
    spark: SparkSession, data_dir: str, stations_expected: int | None = None
) -> DataFrame:
    """Compare the stations that delivered with the stations expected for each hourly batch."""
    return arrivals.check_batch_completeness(
        read_table(spark, data_dir, "landing_files"), stations_expected
    )


def missing_station_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive missing hourly files for each station."""
    return arrivals.find_missing_files(read_table(spark, data_dir, "landing_files"))


def delivery_delay_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize hourly file delivery delays by station."""
    return arrivals.summarize_delivery_delays(
        read_table(spark, data_dir, "landing_files")
    )


def file_name_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every lake file with its station, date and hour, including files with unparsable names."""
    return files.build_file_name_catalog(read_table(spark, data_dir, "cdr_raw"))


def small_file_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize file counts and sizes by month and grain to show where small files accumulate."""
    return files.summarize_file_sizes(
        list_latest_files(read_table(spark, data_dir, "landing_files"))
    )


def mixed_grain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each merged daily file contains every line of its hourly files."""
    deliveries = read_table(spark, data_dir, "landing_files")
    return files.reconcile_daily_and_hourly_files(
        deliveries.select("file_name").distinct(),
        explode_delivery_lines(parse_file_names(get_latest_deliveries(deliveries))),
    )


def resent_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each redelivered file against the version it replaces."""
    return files.diff_redeliveries(read_table(spark, data_dir, "landing_files"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the seven record fields for nulls, distinct values, ranges and format violations."""
    return records.profile_columns(read_table(spark, data_dir, "cdr_raw"))


def repeated_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize exact duplicate records by station to detect possible double billing."""
    return records.summarize_duplicates(read_table(spark, data_dir, "cdr_raw"))


def station_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue attributed to a station other than the one that sent the file."""
    return records.find_station_mismatches(
        parse_hourly_file_names(read_table(spark, data_dir, "cdr_raw"))
    )


def curated_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for drift between the curated and raw tables by month and station."""
    raw = read_table(spark, data_dir, "cdr_raw")
    curated = read_table(spark, data_dir, "cdr")
    return records.detect_curated_drift(parse_file_names(raw), curated)


def tariff_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize charges that match no tariff, by station and service."""
    raw = read_table(spark, data_dir, "cdr_raw")
    rate_card = read_table(spark, data_dir, "tariffs")
    return tariffs.summarize_violations_by_station(raw, rate_card)


def caller_billing_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subscriber's monthly overcharges and undercharges for refunds."""
    raw = read_table(spark, data_dir, "cdr_raw")
    rate_card = read_table(spark, data_dir, "tariffs")
    return tariffs.compute_billing_corrections(parse_file_names(raw), rate_card)


def number_repair_map(
    spark: SparkSession, data_dir: str, home_code: int = numbers.HOME_COUNTRY_CODE
) -> DataFrame:
    """Map malformed phone numbers to their normalized form so a subscriber's records can be linked."""
    return numbers.build_number_repair_map(
        read_table(spark, data_dir, "cdr_raw"), home_code
    )


def month_close_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's data completeness by number of days after month end."""
    return reports.compute_month_close_curve(
        parse_file_names(read_table(spark, data_dir, "cdr_raw"))
    )


def station_report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag station revenue report rows that are missing, duplicated or inconsistent with the records."""
    station_reports = read_table(spark, data_dir, "station_reports")
    raw = read_table(spark, data_dir, "cdr_raw")
    return reports.audit_station_reports(station_reports, parse_file_names(raw))
