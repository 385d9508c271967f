"""Spark SQL implementations of the standard reports over a curated table or view.

These queries share no code with :mod:`celltally.analytics.metrics`, so the two can be reconciled against each other.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from celltally.parameters import validate_positive_int, validate_month, validate_year

TOP_STATIONS_SQL = """
    SELECT station_id, count(*) AS total_records
    FROM IDENTIFIER(:table)
    GROUP BY ALL
    ORDER BY total_records DESC, station_id NULLS LAST
    LIMIT :k
"""

TOP_CALLERS_SQL = """
    SELECT caller_prefix, count(*) AS total_transactions
    FROM IDENTIFIER(:table)
    GROUP BY ALL
    ORDER BY total_transactions DESC, caller_prefix NULLS LAST
    LIMIT :k
"""

# Decimal sums are exact and order-independent. Outliers that overflow the decimal type are summed as doubles.
_EXACT = "sum(try_cast(cost AS DECIMAL(28, 10)))"
_STRAY = "sum(if(abs(cost) >= 1e18, cost, NULL))"
_TOTAL_REVENUE_SQL = (
    f"coalesce({_EXACT} + {_STRAY}, {_EXACT}, {_STRAY}) AS total_revenue"
)

MONTHLY_TOTALS_SQL = f"""
    SELECT concat(year, '-', month) AS report_month, count(*) AS total_records, {_TOTAL_REVENUE_SQL}
    FROM IDENTIFIER(:table)
    GROUP BY year, month
"""

REVENUE_BY_SERVICE_SQL = f"""
    SELECT service_type, {_TOTAL_REVENUE_SQL}, count(*) AS total_records, {_EXACT} AS exact_revenue
    FROM IDENTIFIER(:table)
    WHERE year = :year
    GROUP BY ALL
    ORDER BY total_revenue DESC NULLS LAST, service_type NULLS LAST
"""

REVENUE_BY_STATION_SQL = f"""
    SELECT station_id, {_TOTAL_REVENUE_SQL}, count(*) AS total_records, {_EXACT} AS exact_revenue
    FROM IDENTIFIER(:table)
    WHERE year = :year AND month = :month
    GROUP BY ALL
    ORDER BY total_revenue DESC NULLS LAST, station_id NULLS LAST
"""

TRAFFIC_BY_SERVICE_SQL = """
    SELECT service_type,
           count(*) AS total_records,
           round(sum(if(service_type = 'Call', duration, 0)) / 60, 2) AS total_call_minutes
    FROM IDENTIFIER(:table)
    WHERE year = :year AND month = :month
    GROUP BY ALL
    ORDER BY total_records DESC, service_type NULLS LAST
"""


def monthly_totals(spark: SparkSession, table: str) -> DataFrame:
    """Return the record count and revenue per month."""
    return spark.sql(MONTHLY_TOTALS_SQL, args={"table": table})


def top_stations(spark: SparkSession, table: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` stations by record count."""
    return spark.sql(
        TOP_STATIONS_SQL, args={"table": table, "k": validate_positive_int(k, "k")}
    )


def top_callers(spark: SparkSession, table: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` callers by record count."""
    return spark.sql(
        TOP_CALLERS_SQL, args={"table": table, "k": validate_positive_int(k, "k")}
    )


def revenue_by_service(
    spark: SparkSession, table: str, year: str, exact: bool = False
) -> DataFrame:
    """Return revenue per service for ``year``, descending. ``exact`` adds the decimal ``exact_revenue`` column."""
    revenue_df = spark.sql(
        REVENUE_BY_SERVICE_SQL, args={"table": table, "year": validate_year(year)}
    )
    return revenue_df if exact else revenue_df.drop("exact_revenue")


def revenue_by_station(
    spark: SparkSession, table: str, month: str, exact: bool = False
) -> DataFrame:
    """Return revenue per station for ``month``, descending. ``exact`` adds the decimal ``exact_revenue`` column."""
    revenue_df = spark.sql(
        REVENUE_BY_STATION_SQL, args=_build_month_params(table, month)
    )
    return revenue_df if exact else revenue_df.drop("exact_revenue")


def traffic_by_service(spark: SparkSession, table: str, month: str) -> DataFrame:
    """Return the record count and call minutes per service for ``month``, by descending record count."""
    return spark.sql(TRAFFIC_BY_SERVICE_SQL, args=_build_month_params(table, month))


@contextmanager
def named_view(curated: DataFrame) -> Iterator[str]:
    """Register ``curated`` as a temp view and yield its name.

    The view is dropped on exit, but DataFrames built from it remain usable.
    """
    view_name = f"cdr_{uuid.uuid4().hex}"
    curated.createTempView(view_name)
    try:
        yield view_name
    finally:
        curated.sparkSession.catalog.dropTempView(view_name)


def _build_month_params(table: str, month: str) -> dict[str, str]:
    year, month = validate_month(month).split("-")
    return {"table": table, "year": year, "month": month}
