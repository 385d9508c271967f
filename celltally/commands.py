"""CLI entry points for the jobs. Each takes paths and plain values and writes its results to storage."""

import logging
from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from celltally.functions.lines import get_malformed_lines
from celltally.plans import (
    compaction,
    corrections,
    curated,
    daily_merge,
    export,
    full_run,
    lake_load,
    reports,
)
from celltally.plans.catalog_chain import run_catalog_chain
from celltally.plans.cross_check import cross_check as compare_reports
from celltally.plans.cross_check import cross_check_month
from celltally.plans.lake_archive import LakeArchive
from celltally.plans.quarantine import quarantine_lines
from celltally.quality import arrivals, files
from celltally.sinks.database import ReportDatabase
from celltally.sinks.parquet_table import write_parquet
from celltally.sinks.rejects import counted, write_rejects
from celltally.sources.raw_table import RawTable
from celltally.sources.station_files import StationFiles
from celltally.sources.tables import read_raw_by_month, read_table, stream_table
from celltally.storage.folder import resolve_distinct_folders
from celltally.streaming import deliveries, records
from celltally.streaming.ingest import ingest_files

log = logging.getLogger(__name__)


def run(
    spark: SparkSession,
    landing: str,
    root: str,
    month: str,
    year: str,
    jdbc_url: str,
    k: int = 10,
    run_date: date | None = None,
    archive: str | None = None,
    jdbc_properties: Path | None = None,
) -> None:
    """Run the full pipeline from the landing folder to the report tables.

    Each stage writes its output to a subfolder of ROOT.
    """
    folders = full_run.Folders.under(
        root, landing=landing, archive=archive or f"{root}/archive"
    )
    full_run.run_all(
        _build_report_database(spark, jdbc_url, jdbc_properties),
        folders,
        month,
        year,
        k,
        run_date,
    )


def load_lake(spark: SparkSession, landing: str, lake: str, archive: str) -> None:
    """Move new station files from the landing folder to the lake and archive them."""
    log.info(
        "the lake holds %d files",
        lake_load.load_lake(spark, landing, lake, archive).lake_files,
    )


def load_partitioned_lake(
    spark: SparkSession, landing: str, lake: str, archive: str, rejects: str
) -> None:
    """Move new station files into the lake's year and month partitions and archive them."""
    lake_load.load_partitioned_lake(spark, landing, lake, archive, rejects)


def pack_lake(
    spark: SparkSession, lake: str, archive: str, months: Sequence[str] = ()
) -> None:
    """Pack a folder's new and changed files into a few large archive files per month."""
    resolve_distinct_folders(spark, lake=lake, archive=archive)
    source = StationFiles(spark, lake, months or None)
    log.info("packed %d files", LakeArchive(spark, archive).pack(source))


def restore_lake(
    spark: SparkSession,
    archive: str,
    target: str,
    month: str | None = None,
    name: str | None = None,
) -> DataFrame:
    """Restore one file, one month or all files from an archive, and verify them against the index."""
    return LakeArchive(spark, archive).restore(target, month, name)


def catalog_chain(
    spark: SparkSession, lake: str, database: str, rejects: str, year: str, k: int = 10
) -> DataFrame:
    """Load the lake into a partitioned catalog table and run the standard SQL queries on it."""
    return run_catalog_chain(spark, lake, database, rejects, year, k)


def merge_days(
    spark: SparkSession,
    source: str,
    target: str,
    months: Sequence[str] = (),
    verify: bool = False,
) -> DataFrame:
    """Merge each day's hourly files into one daily file.

    MONTHS limits the merge to the given months. With --verify the merged files are read back and counted.
    """
    merged_df = daily_merge.merge_by_day(spark, source, target, months=months or None)
    return daily_merge.verify_merge(spark, target, merged_df) if verify else merged_df


def declare_raw_table(
    spark: SparkSession, lake: str, database: str, name: str = "cdr_raw"
) -> DataFrame:
    """Register the lake as an external table and list the files that SQL queries would skip or misread."""
    table = RawTable(spark, lake, database, name)
    table.declare()
    return table.misread_files()


def quarantine(spark: SparkSession, source: str, accepted: str, rejected: str) -> None:
    """Split a folder's lines into typed records and rejected lines with their location and reject reason."""
    quarantine_lines(spark, source, accepted, rejected)


def audit_lake(
    spark: SparkSession,
    lake: str,
    output: str,
    stations_expected: int | None = None,
    checksums: bool = False,
) -> None:
    """Audit station files for completeness, missing files, sizes and days with both daily and hourly files.

    With --checksums it also lists each file's SHA-256, to compare the folder with a copy.
    """
    source = StationFiles(spark, lake)
    listing_df = source.listing()
    write_parquet(
        arrivals.check_batch_completeness(listing_df, stations_expected),
        f"{output}/completeness",
    )
    write_parquet(arrivals.find_missing_files(listing_df), f"{output}/missing_files")
    write_parquet(files.summarize_file_sizes(listing_df), f"{output}/sizes")
    write_parquet(
        files.reconcile_daily_and_hourly_files(listing_df, source.lines()),
        f"{output}/mixed_grain",
    )
    if checksums:
        write_parquet(source.digests(), f"{output}/checksums")


def curate_files(
    spark: SparkSession,
    lake: str,
    table: str,
    rejects: str,
    register_as: str | None = None,
) -> None:
    """Load a folder of station files into the curated table, overwriting the months present in the source."""
    resolve_distinct_folders(spark, lake=lake, table=table, rejects=rejects)
    source = StationFiles(spark, lake)
    target = curated.curated_table(spark, table)
    write_rejects(
        source.listing(), counted(get_malformed_lines(source.standing_lines())), rejects
    )
    curated.load_files(target, source)
    if register_as:
        target.register(register_as)


def curate_raw_table(
    spark: SparkSession,
    raw_table: str,
    table: str,
    rejects: str,
    register_as: str | None = None,
) -> None:
    """Load a raw catalog table into the curated table, overwriting the months present in the source."""
    target = curated.curated_table(spark, table)
    declared_table = RawTable.named(spark, raw_table)
    curated.load_raw(
        target,
        declared_table.read() if declared_table else spark.table(raw_table),
        rejects,
    )
    if register_as:
        target.register(register_as)


def reload_months(
    spark: SparkSession, data_dir: str, table: str, until: datetime | None = None
) -> None:
    """Rewrite only the months of the curated table that received raw records since the last run."""
    curated.reload_changed_months(
        curated.curated_table(spark, table), read_raw_by_month(spark, data_dir), until
    )


def compact(
    spark: SparkSession,
    data_dir: str,
    table: str,
    rejects: str,
    rows_per_file: int = 2_000_000,
) -> None:
    """Compact the raw records into a Parquet table with a few large files per day."""
    raw_df = read_table(spark, data_dir, "cdr_raw")
    compaction.compact_by_day(
        compaction.get_or_create_daily_table(spark, table),
        raw_df,
        rejects,
        rows_per_file,
    )


def fill_store(spark: SparkSession, data_dir: str, store: str) -> None:
    """Initialize the record store used by apply-deliveries with a copy of the raw records."""
    corrections.initialize_store(
        corrections.get_or_create_record_store(spark, store),
        read_table(spark, data_dir, "cdr_raw"),
    )


def apply_deliveries(
    spark: SparkSession, data_dir: str, store: str, rejects: str
) -> None:
    """Apply new and corrected files from the delivery log to the stored records."""
    delivery_log_df = read_table(spark, data_dir, "landing_files")
    corrections.apply_deliveries(
        corrections.get_or_create_record_store(spark, store), delivery_log_df, rejects
    )


def report_top(
    spark: SparkSession, lake: str, output: str, k: int = 10, preview: bool = False
) -> None:
    """Report the top K callers and top K stations by record count."""
    reports.report_top_lists(spark, lake, output, k, preview)


def report_traffic(
    spark: SparkSession, lake: str, output: str, month: str, preview: bool = False
) -> None:
    """Report one month's record count and call minutes per service."""
    reports.report_traffic(spark, lake, output, month, preview)


def report_service_revenue(
    spark: SparkSession, lake: str, output: str, year: str, preview: bool = False
) -> None:
    """Report one year's revenue per service."""
    reports.report_service_revenue(spark, lake, output, year, preview)


def report_station_revenue(
    spark: SparkSession, lake: str, output: str, month: str, preview: bool = False
) -> None:
    """Report one month's revenue per station."""
    reports.report_station_revenue(spark, lake, output, month, preview)


def cross_check(
    spark: SparkSession,
    lake: str,
    table: str,
    year: str,
    month: str | None = None,
    k: int = 10,
) -> DataFrame:
    """Reconcile the reports from the files with those from the curated table; fail if they differ.

    The top-K lists and annual revenue are always compared. MONTH also includes the monthly reports.
    """
    source = StationFiles(spark, lake)
    curated_df = curated.curated_table(spark, table).read()
    comparison_df = compare_reports(source, curated_df, year, k)
    return (
        comparison_df.unionByName(cross_check_month(source, curated_df, month))
        if month
        else comparison_df
    )


def export_result(
    spark: SparkSession,
    result: str,
    table: str,
    jdbc_url: str,
    period: str | None = None,
    rejects: str | None = None,
    jdbc_properties: Path | None = None,
) -> None:
    """Load a CSV result folder into a report table, replacing that period's rows.

    PERIOD is the table's month, year or run date; the run date defaults to today.
    """
    export.export_folder(
        _build_report_database(spark, jdbc_url, jdbc_properties),
        result,
        table,
        period,
        rejects,
    )


def ingest(
    spark: SparkSession,
    landing: str,
    table: str,
    rejects: str,
    archive: str | None = None,
    max_files: int = 10_000,
    interval_seconds: float | None = None,
    append_only: bool = False,
) -> None:
    """Stream the landing folder into a table of records with date columns.

    With a trigger interval it runs until stopped; otherwise it stops once the backlog is processed.
    A redelivered file replaces its existing rows, or is rejected with --append-only.
    """
    ingest_files(
        spark,
        landing,
        table,
        rejects,
        archive,
        max_files,
        interval_seconds,
        append_only,
    ).wait()


def keep_current(
    spark: SparkSession,
    what: str,
    data_dir: str,
    table: str,
    max_files: int = 1000,
    interval_seconds: float | None = None,
) -> None:
    """Update a live table from the stream of raw records or deliveries.

    WHAT is hourly-traffic, station-revenue, top-callers, uptime-spells, tariff-alerts, daily-revenue
    or batch-status. With a trigger interval it runs until stopped; otherwise it stops once the backlog
    is processed.
    """
    streams = {
        "hourly-traffic": (records.hourly_station_traffic, "cdr_raw"),
        "station-revenue": (records.station_revenue, "cdr_raw"),
        "top-callers": (records.top_callers, "cdr_raw"),
        "uptime-spells": (records.uptime_spells, "cdr_raw"),
        "tariff-alerts": (records.tariff_alerts, "cdr_raw", "tariffs"),
        "daily-revenue": (deliveries.corrected_daily_revenue, "landing_files"),
        "batch-status": (deliveries.batch_status, "landing_files"),
    }
    if what not in streams:
        raise ValueError(f"no live table {what!r}; choose from {', '.join(streams)}")
    job, source, *lookup_tables = streams[what]
    lookup_dfs = [read_table(spark, data_dir, name) for name in lookup_tables]
    job(
        stream_table(spark, data_dir, source, max_files),
        *lookup_dfs,
        table,
        interval_seconds=interval_seconds,
    ).wait()


def _build_report_database(
    spark: SparkSession, url: str, properties_file: Path | None
) -> ReportDatabase:
    """Build a ``ReportDatabase``, reading credentials from a ``key=value`` file to keep them out of process lists."""
    lines = properties_file.read_text().splitlines() if properties_file else []
    pairs = (
        line.split("=", 1) for line in lines if "=" in line and not line.startswith("#")
    )
    return ReportDatabase(
        spark, url, {key.strip(): value.strip() for key, value in pairs}
    )
