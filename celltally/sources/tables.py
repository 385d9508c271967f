"""Batch and streaming readers for the network's tables, stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from celltally import schema
from celltally.parameters import validate_positive_int

TABLES = {
    "cdr_raw": schema.RAW_RECORD,
    "cdr": schema.CURATED_RECORD,
    "landing_files": schema.DELIVERY,
    "station_reports": schema.STATION_REPORT,
    "caller_reviews": schema.CALLER_REVIEW,
    "tariffs": schema.TARIFF,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of :data:`TABLES` with an explicit schema to avoid inferring it from the file footers."""
    columns = TABLES[name]
    return (
        spark.read.schema(schema.to_ddl(columns))
        .parquet(f"{data_dir}/{name}.parquet")
        .select(*columns)
    )


def read_raw_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``cdr_raw`` for a job that filters by month.

    If the table is partitioned by year and month, as written by the ingest job, these are exposed as ``stored_year``
    and ``stored_month`` so that :func:`~celltally.functions.file_names.parse_file_names` can prune partitions.
    """
    df = spark.read.schema(schema.to_ddl(schema.RAW_RECORD)).parquet(
        f"{data_dir}/cdr_raw.parquet"
    )
    partition_exprs = [
        "string(year) AS stored_year",
        "lpad(string(month), 2, '0') AS stored_month",
    ]
    return df.selectExpr(
        *schema.RAW_RECORD,
        *(partition_exprs if {"year", "month"} <= set(df.columns) else ()),
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files: int = 1000
) -> DataFrame:
    """Read one of :data:`TABLES` as a stream, with at most ``max_files`` files per micro-batch.

    Subfolders are read recursively, without inferring partition columns from their names.
    """
    # The file stream source rejects a path to a single file but accepts a glob that matches it.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(schema.to_ddl(TABLES[name]))
        .options(**file_stream_options(max_files), recursiveFileLookup=True)
        .parquet(pattern)
    )


def file_stream_options(max_files: int) -> dict[str, str]:
    """Return options for a rate-limited file stream that does not skip old files."""
    return {
        "maxFilesPerTrigger": str(validate_positive_int(max_files, "max_files")),
        "maxFileAge": "36500d",
    }
