"""File-level audits: file names, file sizes and content differences between versions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltally.functions.file_names import (
    classify_file_names,
    is_daily,
    parse_file_names,
)
from celltally.functions.lines import split_non_empty_lines
from celltally.functions.measures import coalesce_zero
from celltally.operators.reconcile import match_copies
from celltally.operators.sequences import with_previous_value
from celltally.sources.deliveries import delivery_version
from celltally.storage.scratch import materialize


def build_file_name_catalog(records: DataFrame) -> DataFrame:
    """Return each distinct file name with its record count and, if parsable, its station, date and hour."""
    file_counts = records.groupBy("file_name").agg(F.count("*").alias("record_count"))
    return classify_file_names(file_counts).selectExpr(
        "file_name",
        "grain",
        "file_station",
        "event_date AS file_date",
        "event_hour AS file_hour",
        "year",
        "month",
        "record_count",
    )


def summarize_file_sizes(files: DataFrame) -> DataFrame:
    """Aggregate file counts and sizes by month and grain to locate small-file problems in the lake."""
    return (
        classify_file_names(files)
        .groupBy("report_month", "grain")
        .agg(
            F.count("*").alias("files"),
            F.count_if(F.col("size_bytes") == 0).alias("empty_files"),
            F.sum("size_bytes").alias("total_bytes"),
            F.max("size_bytes").alias("max_bytes"),
            F.avg("size_bytes").alias("mean_bytes"),
        )
    )


def reconcile_daily_and_hourly_files(
    files: DataFrame, dated_lines: DataFrame
) -> DataFrame:
    """Count the matched and unmatched lines between each date's daily file and its hourly files.

    A date's hourly files can be dropped once it has a daily file and ``only_hourly`` is 0.
    Lines are shuffled only for dates that have both grains; for other dates they are just counted.
    """
    files_by_date = (
        parse_file_names(files)
        .groupBy(F.col("event_date").alias("file_date"))
        .agg(
            F.count_if(~is_daily()).alias("hourly_files"),
            F.bool_or(is_daily()).alias("has_daily_file"),
        )
    )
    same_date = F.expr("file_date <=> event_date")
    # Safe to broadcast: there is at most one row per calendar date, regardless of data volume.
    lines_to_compare = dated_lines.join(
        F.broadcast(files_by_date), same_date
    ).withColumn("line", F.expr("if(has_daily_file AND hourly_files > 0, line, NULL)"))
    count_columns = {
        "shared_lines": "matched",
        "only_daily": "only_left",
        "only_hourly": "only_right",
    }
    line_counts = (
        match_copies(lines_to_compare, ["event_date", "line"], is_left=is_daily())
        .groupBy("event_date")
        .agg(
            *(
                F.sum(source_column).alias(name)
                for name, source_column in count_columns.items()
            )
        )
    )
    return files_by_date.join(line_counts, same_date, "left").select(
        *files_by_date.columns,
        *(coalesce_zero(name).alias(name) for name in count_columns)
    )


def diff_redeliveries(deliveries: DataFrame) -> DataFrame:
    """Count the lines each redelivery added and removed relative to the file's previous version.

    Versions are paired using only IDs and arrival times. Content is split into lines only if it changed.
    """
    versions = deliveries.select(
        "delivery_id", "file_name", delivery_version().alias("version")
    )
    arrived_at = F.col("version.arrived_at")
    arrival_hour = F.unix_date(arrived_at.cast("date")) * 24 + F.hour(arrived_at)
    redeliveries = materialize(
        with_previous_value(versions, "file_name", "version", arrival_hour, "previous")
        .selectExpr(
            "delivery_id", "file_name", "previous.delivery_id AS previous_delivery_id"
        )
        .where("previous_delivery_id IS NOT NULL")
    )
    previous_deliveries = deliveries.selectExpr(
        "delivery_id AS previous_delivery_id", "content AS previous_content"
    )
    group_keys = [*redeliveries.columns, "identical"]
    lines = (
        redeliveries.join(deliveries.select("delivery_id", "content"), "delivery_id")
        .join(previous_deliveries, "previous_delivery_id")
        .withColumn("identical", F.col("content") == F.col("previous_content"))
        .selectExpr(
            *group_keys,
            "stack(2, true, content, false, previous_content) AS (is_new, text)"
        )
        .withColumn(
            "line",
            F.explode_outer(F.when(~F.col("identical"), split_non_empty_lines("text"))),
        )
    )
    return (
        match_copies(
            lines,
            [*group_keys, "line"],
            is_left=F.when(F.col("line").isNotNull(), F.col("is_new")),
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("only_left").alias("lines_added"),
            F.sum("only_right").alias("lines_removed"),
        )
    )
