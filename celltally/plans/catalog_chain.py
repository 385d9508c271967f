"""SQL-only pipeline from the data lake to an external raw table, a managed curated table and the standard reports."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltally import schema
from celltally.analytics import curated_sql
from celltally.functions.file_names import parse_file_names, is_valid
from celltally.parameters import validate_positive_int, validate_year
from celltally.session import forced_settings
from celltally.sinks.parquet_table import write_parquet
from celltally.sinks.rejects import counted
from celltally.sources.raw_table import RawTable
from celltally.sources.station_files import StationFiles
from celltally.storage.folder import resolve_distinct_folders

CREATE_CURATED = f"""
    CREATE TABLE IF NOT EXISTS IDENTIFIER(:table) ({schema.to_ddl(schema.CURATED_RECORD)})
    USING parquet PARTITIONED BY (year, month)
"""

LOAD_CURATED = f"""
    INSERT OVERWRITE IDENTIFIER(:table) PARTITION (year, month)
    SELECT /*+ REBALANCE(year, month) */ {", ".join(schema.CURATED_RECORD)} FROM IDENTIFIER(:dated_raw)
"""

_DYNAMIC_OVERWRITE_CONF = {"spark.sql.sources.partitionOverwriteMode": "dynamic"}


def run_catalog_chain(
    spark: SparkSession,
    lake_path: str,
    database: str,
    rejects_path: str,
    year: str,
    k: int = 10,
    database_location: str | None = None,
) -> DataFrame:
    """Load ``<database>.cdr`` from the lake's raw table and return the result of :func:`build_summary_report`.

    Creates the database and both tables if they do not exist. Only the month partitions present in the lake
    are overwritten, so the job is idempotent. Lines from files with invalid names go to ``rejects_path``.
    """
    year = validate_year(year)
    k = validate_positive_int(k, "k")
    resolve_distinct_folders(spark, lake=lake_path, rejects=rejects_path)
    raw_table = RawTable(spark, lake_path, database)
    curated_table = f"{database}.cdr"
    rejected_lines = (
        StationFiles(spark, lake_path)
        .where(~is_valid())
        .placed_lines()
        .where("line <> ''")
    )
    write_parquet(
        counted(rejected_lines.withColumn("reason", F.lit("file_name"))), rejects_path
    )
    raw_table.declare(database_location)
    spark.sql(CREATE_CURATED, args={"table": curated_table})
    with curated_sql.named_view(
        parse_file_names(raw_table.read())
    ) as view, forced_settings(spark, _DYNAMIC_OVERWRITE_CONF):
        spark.sql(LOAD_CURATED, args={"table": curated_table, "dated_raw": view})
    return build_summary_report(spark, curated_table, year, k)


def build_summary_report(
    spark: SparkSession, table: str, year: str, k: int = 10
) -> DataFrame:
    """Union a table's monthly totals, top-k rankings and revenue by service for ``year``, labelled by ``question``."""
    null_revenue = {"total_revenue": F.lit(None).cast("double")}
    reports = {
        "partitions": curated_sql.monthly_totals(spark, table),
        "top_stations": curated_sql.top_stations(spark, table, k).withColumns(
            null_revenue
        ),
        "top_callers": curated_sql.top_callers(spark, table, k).withColumns(
            null_revenue
        ),
        "revenue_by_service": curated_sql.revenue_by_service(spark, table, year).select(
            "service_type", "total_records", "total_revenue"
        ),
    }
    labelled_reports = (
        df.select(F.lit(report_name), "*") for report_name, df in reports.items()
    )
    return reduce(DataFrame.union, labelled_reports).toDF(
        "question", "group_key", "total_records", "total_revenue"
    )
