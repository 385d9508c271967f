"""Upsert new and redelivered files into the record store. Records have no key, so whole files are replaced."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltally.functions.file_names import (
    classify_file_names,
    parse_file_names,
    is_valid,
)
from celltally.functions.lines import parse_lines
from celltally.functions.measures import sum_money
from celltally.schema import RAW_RECORD
from celltally.sinks.parquet_table import ParquetTable
from celltally.sinks.rejects import counted, rejects_by_day, replace_rejects
from celltally.sources.deliveries import explode_delivery_lines, get_latest_deliveries
from celltally.storage.folder import resolve_distinct_folders
from celltally.storage.scratch import materialize, materialize_and_count, release


def get_or_create_record_store(spark: SparkSession, location: str) -> ParquetTable:
    """Return the table of raw records and their file names, partitioned by ``event_date``, creating it if needed."""
    return ParquetTable(
        spark,
        location,
        RAW_RECORD | {"event_date": "date"},
        partition_by=("event_date",),
    )


def initialize_store(store: ParquetTable, raw_df: DataFrame) -> None:
    """Overwrite the store with raw records. Rows with no valid date in their file name get a null ``event_date``."""
    store.overwrite(classify_file_names(raw_df))


def apply_deliveries(
    store: ParquetTable, deliveries: DataFrame, rejects_path: str
) -> int:
    """Replace the stored rows of each validly named file with its latest delivery, even if that is empty.

    The store tracks applied deliveries, so only pending ones are parsed and only their date partitions
    are rewritten. Malformed lines and invalid file names go to ``rejects_path``. Returns the number of
    deliveries processed.
    """
    spark = store.spark
    resolve_distinct_folders(spark, store=store.folder.uri, rejects=rejects_path)
    applied_table = ParquetTable(
        spark, store.folder.child("_derived/applied").uri, {"delivery_id": "bigint"}, ()
    )
    latest = get_latest_deliveries(deliveries).select("delivery_id", "file_name")
    pending, n_pending = materialize_and_count(
        latest.join(applied_table.read(), "delivery_id", "left_anti")
    )
    if not n_pending:
        return 0
    lines = parse_lines(
        explode_delivery_lines(
            parse_file_names(deliveries.join(pending, "delivery_id", "left_semi"))
        )
    )
    lines = materialize(
        lines.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
    )
    files = pending.where(is_valid()).union(latest.where(~is_valid()))
    replace_rejects(
        rejects_by_day(spark, rejects_path),
        files,
        counted(lines.where("reason IS NOT NULL")),
    )
    incoming = (
        lines.where("reason IS NULL")
        .withColumnRenamed("arrived_at", "loaded_at")
        .select(*store.columns)
    )
    store.update(
        store.partitions_of(parse_file_names(pending)),
        lambda existing: existing.join(pending, "file_name", "left_anti").unionByName(
            incoming
        ),
    )
    pending.select("delivery_id").write.mode("append").parquet(applied_table.folder.uri)
    release(pending, lines)
    return n_pending


def summarize_changes_by_file(
    before: DataFrame, deliveries: DataFrame, after: DataFrame
) -> DataFrame:
    """Label each file ``kept``, ``added`` or ``replaced``, with before/after record counts and final revenue."""

    def tag_origin(df: DataFrame, origin: str, *columns: str) -> DataFrame:
        return df.select("file_name", F.lit(origin).alias("origin"), *columns)

    combined = (
        tag_origin(after, "after", "cost")
        .unionByName(tag_origin(before, "before"), allowMissingColumns=True)
        .unionByName(
            tag_origin(deliveries.where(is_valid()), "applied"),
            allowMissingColumns=True,
        )
    )
    n_before, n_applied, n_after = (
        F.count_if(F.col("origin") == tag) for tag in ("before", "applied", "after")
    )
    return combined.groupBy("file_name").agg(
        F.when(n_applied == 0, "kept")
        .when(n_before == 0, "added")
        .otherwise("replaced")
        .alias("action"),
        n_before.alias("records_before"),
        n_after.alias("records_after"),
        sum_money().alias("revenue_after"),
    )
