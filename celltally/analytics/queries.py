"""Entry points for analytics queries over the tables stored in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from celltally.analytics import (
    curated_sql,
    dashboards,
    estimates,
    prefixes,
    stations,
    subscribers,
)
from celltally.functions.file_names import parse_file_names, parse_hourly_file_names
from celltally.sources.tables import read_raw_by_month, read_table


def sql_top_stations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Query the curated table with SQL for the top ``k`` stations by record count."""
    with curated_sql.named_view(read_table(spark, data_dir, "cdr")) as view:
        return curated_sql.top_stations(spark, view, k)


def sql_top_callers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Query the curated table with SQL for the top ``k`` callers by record count."""
    with curated_sql.named_view(read_table(spark, data_dir, "cdr")) as view:
        return curated_sql.top_callers(spark, view, k)


def sql_revenue_by_service(
    spark: SparkSession, data_dir: str, year: str = "2025"
) -> DataFrame:
    """Query the curated table with SQL for revenue per service in ``year``."""
    with curated_sql.named_view(read_table(spark, data_dir, "cdr")) as view:
        return curated_sql.revenue_by_service(spark, view, year)


def sql_revenue_by_station(
    spark: SparkSession, data_dir: str, month: str = "2025-01"
) -> DataFrame:
    """Query the curated table with SQL for revenue per station in ``month``."""
    with curated_sql.named_view(read_table(spark, data_dir, "cdr")) as view:
        return curated_sql.revenue_by_station(spark, view, month)


def sql_traffic_by_service(
    spark: SparkSession, data_dir: str, month: str = "2025-01"
) -> DataFrame:
    """Query the curated table with SQL for the record count and call minutes per service in ``month``."""
    with curated_sql.named_view(read_table(spark, data_dir, "cdr")) as view:
        return curated_sql.traffic_by_service(spark, view, month)


def dashboard_monthly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly record counts and call minutes per service, for the traffic chart."""
    return dashboards.monthly_traffic(
        parse_file_names(read_table(spark, data_dir, "cdr_raw"))
    )


def dashboard_service_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual revenue and revenue share per service, for the revenue pie chart."""
    return dashboards.service_revenue(
        parse_file_names(read_table(spark, data_dir, "cdr_raw"))
    )


def dashboard_station_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by revenue within each month to guide investment."""
    return dashboards.station_revenue(
        parse_file_names(read_table(spark, data_dir, "cdr_raw"))
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue and distinct callers by year, month, station and service, with subtotals for drill-down."""
    return dashboards.revenue_rollup(
        parse_file_names(read_table(spark, data_dir, "cdr_raw"))
    )


def weekday_hour_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return network load by weekday and hour, for a heat map."""
    return dashboards.weekday_hour_traffic(
        parse_hourly_file_names(read_table(spark, data_dir, "cdr_raw"))
    )


def daily_traffic_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily record counts and revenue, with a 7-day moving average and month-to-date revenue."""
    return dashboards.daily_trend(
        parse_file_names(read_table(spark, data_dir, "cdr_raw"))
    )


def station_silent_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages: consecutive days on which a station has no records."""
    return stations.detect_outages(
        parse_file_names(read_table(spark, data_dir, "cdr_raw"))
    )


def station_outage_losses(
    spark: SparkSession, data_dir: str, baseline_days: int = 28
) -> DataFrame:
    """Estimate lost revenue per outage to prioritize repairs."""
    return stations.estimate_outage_losses(
        parse_file_names(read_table(spark, data_dir, "cdr_raw")), baseline_days
    )


def station_traffic_anomalies(
    spark: SparkSession, data_dir: str, threshold: float = 4.0
) -> DataFrame:
    """Detect days on which a station's traffic deviates sharply from its baseline for that weekday."""
    return stations.detect_traffic_anomalies(
        parse_file_names(read_table(spark, data_dir, "cdr_raw")), threshold
    )


def station_revenue_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month revenue change per station to identify growing and declining sites."""
    return stations.monthly_revenue_change(
        parse_file_names(read_table(spark, data_dir, "cdr_raw"))
    )


def station_busy_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the busy hour and its voice load per station and month, for capacity planning."""
    return stations.busy_hours(
        parse_hourly_file_names(read_table(spark, data_dir, "cdr_raw"))
    )


def call_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact call duration percentiles per station."""
    return stations.call_duration_percentiles(read_table(spark, data_dir, "cdr_raw"))


def top_callers_per_station(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the top ``k`` callers per station, with their share of the station's records."""
    return stations.top_callers_per_station(read_table(spark, data_dir, "cdr_raw"), k)


def top_caller_prefixes(
    spark: SparkSession, data_dir: str, k: int = 10, length: int = 3
) -> DataFrame:
    """Return the top ``k`` originating prefixes by record count."""
    return prefixes.top_prefixes(read_table(spark, data_dir, "cdr_raw"), k, length)


def prefix_traffic_matrix(
    spark: SparkSession, data_dir: str, length: int = 3
) -> DataFrame:
    """Return traffic and revenue between number prefixes, for interconnect settlement."""
    return prefixes.traffic_matrix(read_table(spark, data_dir, "cdr_raw"), length)


def caller_monthly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's monthly usage and charges by service."""
    return subscribers.monthly_statements(
        parse_file_names(read_table(spark, data_dir, "cdr_raw"))
    )


def caller_revenue_deciles(
    spark: SparkSession, data_dir: str, year: str = "2025"
) -> DataFrame:
    """Return revenue by subscriber spend decile for ``year``."""
    return subscribers.revenue_deciles(
        parse_file_names(read_raw_by_month(spark, data_dir)), year
    )


def caller_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention and revenue for each monthly cohort of new callers."""
    return subscribers.retention_cohorts(
        parse_file_names(read_table(spark, data_dir, "cdr_raw"))
    )


def caller_home_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's most-used station and the number of stations they use."""
    return subscribers.home_stations(read_table(spark, data_dir, "cdr_raw"))


def home_station_moves(
    spark: SparkSession, data_dir: str, min_records: int = 5
) -> DataFrame:
    """Count monthly subscriber moves between home stations to track shifts in load."""
    return subscribers.count_home_station_changes(
        parse_file_names(read_table(spark, data_dir, "cdr_raw")), min_records
    )


def approx_distinct_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct subscribers per station and month."""
    return estimates.estimate_distinct_callers(
        parse_file_names(read_table(spark, data_dir, "cdr_raw"))
    )


def approx_rolling_active_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active subscribers for each date."""
    return estimates.estimate_rolling_active_callers(
        parse_file_names(read_table(spark, data_dir, "cdr_raw"))
    )


def approx_heavy_callers(
    spark: SparkSession, data_dir: str, one_in: int = 1000
) -> DataFrame:
    """Find heavy-hitter callers with more than about ``1 / one_in`` of all records, using bounded memory."""
    return estimates.find_heavy_hitter_callers(
        read_table(spark, data_dir, "cdr_raw"), one_in
    )


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, p90 and p99 cost per service and month."""
    return estimates.estimate_cost_quantiles(
        parse_file_names(read_table(spark, data_dir, "cdr_raw"))
    )


def approx_busy_station_overlap(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Estimate subscriber overlap between the busiest stations to find candidates for traffic offload."""
    return estimates.estimate_top_station_overlap(
        read_table(spark, data_dir, "cdr_raw"), k
    )
