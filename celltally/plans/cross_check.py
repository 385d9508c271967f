"""Reconcile report metrics computed from the source files (DataFrame API) and the curated table (SQL)."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltally.analytics import curated_sql, metrics
from celltally.sources.station_files import StationFiles
from celltally.storage.scratch import materialize, materialize_and_measure


class ReportsDisagree(RuntimeError):
    """Raised when metrics differ between the files and the curated table; ``comparison`` holds the details."""

    def __init__(self, comparison: DataFrame, n_mismatches: int):
        super().__init__(
            f"{n_mismatches} figures differ between the files and the curated table"
        )
        self.comparison = comparison


def cross_check(
    files: StationFiles, curated_df: DataFrame, year: str, k: int = 10
) -> DataFrame:
    """Compare the top stations, the top callers and a year's revenue per service, key by key.

    Returns ``check_name``, ``group_key``, ``file_value``, ``table_value`` and ``agrees``. Raises
    :class:`ReportsDisagree` if a key is missing on either side or its values differ at two decimal places.
    """
    spark, records = files.spark, files.records()
    revenue = metrics.revenue(
        files.where(metrics.in_year(year)).records(), ["service_type"], exact=True
    )
    callers, stations = metrics.get_top_k_rankings(
        materialize(metrics.usage_totals(records)), k
    )
    with curated_sql.named_view(curated_df) as view:
        table_revenue = curated_sql.revenue_by_service(spark, view, year, exact=True)
        return _compare_checks(
            _build_metric_check(
                "top_stations",
                "total_records",
                stations,
                curated_sql.top_stations(spark, view, k),
            ),
            _build_metric_check(
                "top_callers",
                "total_transactions",
                callers,
                curated_sql.top_callers(spark, view, k),
            ),
            _build_metric_check(
                "revenue_by_service", "total_revenue", revenue, table_revenue
            ),
        )


def cross_check_month(
    files: StationFiles, curated_df: DataFrame, month: str
) -> DataFrame:
    """Like :func:`cross_check`, for one month's traffic per service and revenue per station."""
    spark = files.spark
    records = files.where(metrics.in_month(month)).records()
    traffic = materialize(metrics.traffic(records))
    revenue = metrics.revenue(records, ["station_id"], exact=True)
    with curated_sql.named_view(curated_df) as view:
        table_traffic = curated_sql.traffic_by_service(spark, view, month)
        table_revenue = curated_sql.revenue_by_station(spark, view, month, exact=True)
        return _compare_checks(
            _build_metric_check(
                "traffic_records", "total_records", traffic, table_traffic
            ),
            _build_metric_check(
                "traffic_minutes", "total_call_minutes", traffic, table_traffic
            ),
            _build_metric_check(
                "revenue_by_station", "total_revenue", revenue, table_revenue
            ),
        )


def _build_metric_check(
    check_name: str, metric_col: str, file_report: DataFrame, table_report: DataFrame
) -> DataFrame:
    """Union one metric from the file and table reports, using each report's first column as its key.

    Doubles lose cent precision on very large sums, so revenue is also compared as a decimal.
    """

    def select_metric(df: DataFrame, origin: str) -> DataFrame:
        exact_revenue = (
            df["exact_revenue"] if "exact_revenue" in df.columns else F.lit(None)
        )
        return df.select(
            df[0].alias("group_key"),
            df[metric_col].cast("double").alias(f"{origin}_value"),
            exact_revenue.cast("decimal(38, 2)").alias(f"{origin}_exact"),
        )

    combined = select_metric(file_report, "file").unionByName(
        select_metric(table_report, "table"), allowMissingColumns=True
    )
    return combined.withColumn("check_name", F.lit(check_name))


def _compare_checks(*checks: DataFrame) -> DataFrame:
    file_value = F.max("file_value")
    table_value = F.max("table_value")
    values_match = F.round(file_value, 2).eqNullSafe(F.round(table_value, 2)) & F.expr(
        "max(file_exact) <=> max(table_exact)"
    )
    comparison, n_mismatches = materialize_and_measure(
        reduce(DataFrame.unionByName, checks)
        .groupBy("check_name", "group_key")
        .agg(
            file_value.alias("file_value"),
            table_value.alias("table_value"),
            ((F.count("*") == 2) & values_match).alias("agrees"),
        ),
        F.count_if(~F.col("agrees")),
    )
    if n_mismatches:
        raise ReportsDisagree(comparison, n_mismatches)
    return comparison
