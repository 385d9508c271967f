"""Compact small files into a date-partitioned Parquet table with a few large files per day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltally.functions.file_names import parse_file_names, is_valid
from celltally.functions.measures import sum_money
from celltally.parameters import validate_positive_int
from celltally.schema import DATED_RECORD
from celltally.sinks.parquet_table import ParquetTable, write_parquet
from celltally.storage.folder import resolve_distinct_folders
from celltally.storage.scratch import materialize_and_measure, release

# Days are split below ``rows_per_file`` to avoid straggler tasks, unless they have fewer rows than this.
_MIN_ROWS_TO_SPLIT = 100_000


def get_or_create_daily_table(spark: SparkSession, location: str) -> ParquetTable:
    """Return the records table partitioned by ``event_date``, creating it if it does not exist."""
    return ParquetTable(spark, location, DATED_RECORD, partition_by=("event_date",))


def compact_by_day(
    table: ParquetTable,
    raw_df: DataFrame,
    rejects_path: str,
    rows_per_file: int = 2_000_000,
) -> None:
    """Overwrite each date partition present in ``raw_df`` with files of up to roughly ``rows_per_file`` rows.

    A first pass reads only the file names to count rows per day. A small day is then written as exactly
    one file, and a large day is salted across as many files and tasks as needed. Rows with no valid date
    in their file name go to ``rejects_path``, in an extra pass that runs only if there are any.
    """
    validate_positive_int(rows_per_file, "rows_per_file")
    resolve_distinct_folders(table.spark, table=table.folder.uri, rejects=rejects_path)
    counts_by_file, n_invalid = materialize_and_measure(
        raw_df.groupBy("file_name").count(), F.count_if(~is_valid())
    )
    write_parquet(
        raw_df.where(~is_valid()) if n_invalid else raw_df.limit(0), rejects_path
    )
    records = parse_file_names(raw_df)
    counts_by_day, total_rows = materialize_and_measure(
        parse_file_names(counts_by_file)
        .groupBy(F.col("event_date").alias("day"))
        .agg(F.sum("count").alias("day_rows")),
        F.sum("day_rows"),
    )
    # The salt is deterministic across task retries; including the input partition ID spreads out duplicate records.
    salted = records.withColumn(
        "salt", F.xxhash64(*DATED_RECORD, F.spark_partition_id())
    )
    # Safe to broadcast: at most one row per calendar date, regardless of data volume.
    with_counts = salted.join(
        F.broadcast(counts_by_day), F.col("event_date") == F.col("day"), "left"
    )
    parallelism = table.spark.sparkContext.defaultParallelism
    target_rows = min(
        rows_per_file, max(total_rows // (4 * parallelism), _MIN_ROWS_TO_SPLIT)
    )
    file_index = F.pmod("salt", F.ceil(F.col("day_rows") / target_rows))
    table.write_as_distributed(
        with_counts.repartition(
            max(total_rows // target_rows, parallelism), "event_date", file_index
        )
    )
    release(counts_by_file, counts_by_day)


def summarize_daily_partitions(table: ParquetTable) -> DataFrame:
    """Return the source file, record and data file counts, total duration and revenue for each date partition."""
    return (
        table.read()
        .groupBy(
            "event_date", "file_name", F.col("_metadata.file_name").alias("data_file")
        )
        .agg(
            F.count("*").alias("records"),
            F.sum("duration").alias("duration"),
            sum_money().alias("cost"),
        )
        .groupBy("event_date")
        .agg(
            F.count_distinct("file_name").alias("source_files"),
            F.sum("records").alias("total_records"),
            F.sum("duration").alias("total_duration_sec"),
            sum_money().alias("total_revenue"),
            F.count_distinct("data_file").alias("data_files"),
        )
    )
