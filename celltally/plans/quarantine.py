"""Split input lines into typed records and quarantined lines, so that nothing is dropped silently."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from celltally.functions.file_names import is_valid
from celltally.functions.lines import parse_lines, parse_records
from celltally.schema import CURATED_RECORD, DATED_RECORD
from celltally.sinks.parquet_table import ParquetTable, write_parquet
from celltally.sources.station_files import StationFiles
from celltally.storage.folder import resolve_distinct_folders
from celltally.storage.scratch import materialize


def get_or_create_accepted_table(spark: SparkSession, location: str) -> ParquetTable:
    """Return the accepted records table partitioned by year and month, creating it if it does not exist."""
    return ParquetTable(
        spark, location, DATED_RECORD | CURATED_RECORD, partition_by=("year", "month")
    )


def quarantine_lines(
    spark: SparkSession, source_path: str, accepted_path: str, quarantine_path: str
) -> DataFrame:
    """Route each non-empty source line to the accepted or quarantine table, and return the quarantined lines.

    Validates both hourly and daily files. Both tables are fully overwritten.
    """
    resolve_distinct_folders(
        spark, source=source_path, accepted=accepted_path, quarantine=quarantine_path
    )
    files = StationFiles(spark, source_path)
    get_or_create_accepted_table(spark, accepted_path).overwrite(
        parse_records(files.lines())
    )
    return write_parquet(find_rejected_lines(files), quarantine_path)


def find_rejected_lines(files: StationFiles) -> DataFrame:
    """Return each rejected line with its ``line_no`` (counting empty lines) and rejection ``reason``.

    Avoids reading or sorting any file as a whole. A single pass keeps the rejected lines and aggregates the
    rest to a count per block. A line's number is its position in its block plus the lines in preceding blocks.
    """
    block_keys = ["file_name", "block_start"]
    reason = (
        F.when(F.col("line") == "", None)
        .when(~is_valid(), "file_name")
        .otherwise(F.col("reason"))
    )
    rejected_line = F.when(
        F.col("reason").isNotNull(), F.struct("position", "line", "reason")
    )
    line_groups = materialize(
        parse_lines(files.placed_lines())
        .withColumn("reason", reason)
        .groupBy(*block_keys, rejected_line.alias("bad"))
        .agg(F.min("position").alias("first_position"), F.count("*").alias("lines"))
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block_start")
    )
    block_offsets = (
        line_groups.groupBy(*block_keys)
        .agg(
            F.min("first_position").alias("first_position"),
            F.sum("lines").alias("lines"),
        )
        .select(
            *block_keys,
            (cumulative_lines - F.col("lines") - F.col("first_position") + 1).alias(
                "offset"
            )
        )
    )
    return (
        line_groups.where("bad IS NOT NULL")
        .join(block_offsets, block_keys)
        .selectExpr(
            "file_name", "bad.position + `offset` AS line_no", "bad.line", "bad.reason"
        )
    )
