"""Queries that fit the models to the tables in ``data_dir``. Metrics are written to the ``quality`` folder."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from celltally.functions.file_names import parse_file_names, parse_hourly_file_names
from celltally.models import (
    churn,
    clustering,
    forecast,
    imputation,
    nuisance,
    rates,
    unusual_days,
)
from celltally.sources.tables import read_table
from celltally.storage.scratch import new_scratch_path


def tariff_rate_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's effective per-minute rate for calls and data."""
    return rates.fit_rates(read_table(spark, data_dir, "cdr_raw"))


def station_traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: str = "2025-07-01",
    days: int = 28,
    quality: str | None = None,
) -> DataFrame:
    """Forecast daily record counts per station and return them alongside the actual counts."""
    records = parse_file_names(read_table(spark, data_dir, "cdr_raw"))
    return forecast.forecast_traffic(
        records, date.fromisoformat(first_day), days
    ).store_quality(quality)


def station_profile_clusters(
    spark: SparkSession, data_dir: str, centres: str | None = None
) -> DataFrame:
    """Cluster stations by hourly traffic profile and write the cluster centres to ``centres``."""
    records = parse_hourly_file_names(read_table(spark, data_dir, "cdr_raw"))
    return clustering.cluster_station_profiles(
        records, centres or new_scratch_path(spark, "station-centres")
    )


def caller_usage_segments(
    spark: SparkSession, data_dir: str, centres: str | None = None
) -> DataFrame:
    """Segment subscribers by service mix and volume and write the cluster centres to ``centres``."""
    records = read_table(spark, data_dir, "cdr_raw")
    return clustering.segment_callers_by_usage(
        records, centres or new_scratch_path(spark, "caller-centres")
    )


def service_type_imputation(
    spark: SparkSession,
    data_dir: str,
    learn_before: str = "2025-07-01",
    quality: str | None = None,
) -> DataFrame:
    """Predict the service type of recent and mislabelled records from their duration and cost."""
    raw_records = read_table(spark, data_dir, "cdr_raw")
    return imputation.impute_services(
        raw_records, datetime.fromisoformat(learn_before)
    ).store_quality(quality)


def caller_churn_scores(
    spark: SparkSession,
    data_dir: str,
    month: str = "2025-06",
    quality: str | None = None,
) -> DataFrame:
    """Predict the next-month churn probability of each caller active in ``month``."""
    scores = churn.score_churn(
        parse_file_names(read_table(spark, data_dir, "cdr_raw")), month
    ).store_quality(quality)
    return scores.withColumnRenamed(
        "month_records", f"{date.fromisoformat(f'{month}-01'):%B}_records".lower()
    )


def nuisance_caller_scores(
    spark: SparkSession,
    data_dir: str,
    test_from: str = "2025-06-01",
    quality: str | None = None,
) -> DataFrame:
    """Score how closely each caller's behaviour matches that of confirmed nuisance callers."""
    raw_records = read_table(spark, data_dir, "cdr_raw")
    reviews = read_table(spark, data_dir, "caller_reviews")
    return nuisance.score_nuisance_callers(
        raw_records, reviews, date.fromisoformat(test_from)
    ).store_quality(quality)


def unusual_caller_days(
    spark: SparkSession, data_dir: str, threshold: float = 3.0
) -> DataFrame:
    """Detect days on which a subscriber's usage is anomalous relative to their own baseline."""
    return unusual_days.detect_anomalous_days(
        parse_file_names(read_table(spark, data_dir, "cdr_raw")), threshold
    )
