"""Metrics for the five standard reports, computed from any records with ``year`` and ``month`` columns."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltally.functions.measures import call_count, is_service, to_money, sum_money
from celltally.operators.ranking import rank_order, top_k
from celltally.parameters import validate_month, validate_year


class TopKRankings(NamedTuple):
    """Top callers and stations by record count, each in rank order."""

    callers: DataFrame
    stations: DataFrame


def in_year(year: str) -> Column:
    """Return a filter for ``year`` that enables partition pruning on the curated table or the lake."""
    return F.col("year") == validate_year(year)


def in_month(month: str) -> Column:
    """Return a filter for a ``YYYY-MM`` month that enables partition pruning on the curated table or the lake."""
    return in_year(validate_month(month)[:4]) & (F.col("month") == month[5:])


def caller_totals(records: DataFrame) -> DataFrame:
    """Count total records and voice calls per caller."""
    return records.groupBy(F.col("caller_prefix").alias("caller_prefix_full")).agg(
        F.count("*").alias("total_transactions"), call_count().alias("total_calls")
    )


def top_stations(records: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` stations by record count, with their total duration."""
    totals_df = records.groupBy("station_id").agg(
        F.count("*").alias("total_records"),
        F.sum("duration").alias("total_duration_sec"),
    )
    return top_k(totals_df, k, "total_records", "station_id")


def usage_totals(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate usage per caller and per station in a single pass. ``is_caller`` identifies the grouping set."""
    keys = ("caller_prefix", "station_id")
    totals_df = records.groupingSets([[*by, key] for key in keys], *by, *keys).agg(
        (F.grouping("caller_prefix") == 0).alias("is_caller"),
        F.count("*").alias("total_records"),
        call_count().alias("total_calls"),
        F.sum("duration").alias("total_duration_sec"),
    )
    return totals_df.withColumn("key", F.coalesce(*keys)).drop(*keys)


def get_top_k_rankings(totals_df: DataFrame, k: int = 10) -> TopKRankings:
    """Return the top ``k`` callers and stations by record count, without a full sort.

    ``totals_df`` is the materialized output of :func:`usage_totals`.
    """
    callers_df = totals_df.where("is_caller").selectExpr(
        "key AS caller_prefix_full",
        "total_records AS total_transactions",
        "total_calls",
    )
    stations_df = totals_df.where("NOT is_caller").selectExpr(
        "key AS station_id", "total_records", "total_duration_sec"
    )
    return TopKRankings(
        top_k(callers_df, k, "total_transactions", "caller_prefix_full"),
        top_k(stations_df, k, "total_records", "station_id"),
    )


def traffic(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the record count and call duration per service. Services other than ``Call`` report zero duration."""
    call_duration = F.when(is_service("Call"), F.col("duration")).otherwise(0)
    return (
        records.groupBy(*by, "service_type")
        .agg(
            F.count("*").alias("total_records"),
            F.sum(call_duration).alias("total_call_seconds"),
        )
        .selectExpr("*", "round(total_call_seconds / 60, 2) AS total_call_minutes")
    )


def revenue(records: DataFrame, by: Sequence[str], exact: bool = False) -> DataFrame:
    """Return revenue and record count per group. ``exact`` adds the decimal ``exact_revenue`` column."""
    totals_df = records.groupBy(*by).agg(
        sum_money().alias("total_revenue"),
        F.count("*").alias("total_records"),
        F.sum(to_money("cost")).alias("exact_revenue"),
    )
    return totals_df if exact else totals_df.drop("exact_revenue")


def traffic_in_month(records: DataFrame, month: str) -> DataFrame:
    """Return the record count and call duration per service for ``month``."""
    return traffic(records.where(in_month(month)))


def revenue_by_service(records: DataFrame, year: str) -> DataFrame:
    """Return revenue per service for ``year``, in descending order."""
    totals_df = revenue(records.where(in_year(year)), ["service_type"])
    return totals_df.orderBy(*rank_order("total_revenue", "service_type"))


def revenue_by_station(records: DataFrame, month: str) -> DataFrame:
    """Return revenue per station for ``month``, in descending order."""
    totals_df = revenue(records.where(in_month(month)), ["station_id"])
    return totals_df.orderBy(*rank_order("total_revenue", "station_id"))
