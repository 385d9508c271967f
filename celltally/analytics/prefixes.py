"""Traffic metrics by phone number prefix, which identifies the operator."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from celltally.analytics.metrics import caller_totals
from celltally.functions.measures import sum_money, coalesce_zero, service_seconds
from celltally.operators.ranking import top_k
from celltally.parameters import validate_positive_int


def top_prefixes(records: DataFrame, k: int = 10, length: int = 3) -> DataFrame:
    """Return the top ``k`` originating prefixes by record count, with exact distinct caller counts."""
    totals_df = (
        caller_totals(records.where("caller_prefix IS NOT NULL"))
        .groupBy(_extract_prefix("caller_prefix_full", length).alias("prefix"))
        .agg(
            F.sum("total_transactions").alias("total_transactions"),
            F.sum("total_calls").alias("total_calls"),
            F.count("*").alias("distinct_callers"),
        )
    )
    return top_k(totals_df, k, "total_transactions", "prefix")


def traffic_matrix(records: DataFrame, length: int = 3) -> DataFrame:
    """Return the record count, call duration and revenue per prefix pair, for interconnect settlement."""
    outgoing_count = F.sum("total_records").over(Window.partitionBy("from_prefix"))
    return (
        records.where("caller_prefix IS NOT NULL AND receiver_prefix IS NOT NULL")
        .groupBy(
            _extract_prefix("caller_prefix", length).alias("from_prefix"),
            _extract_prefix("receiver_prefix", length).alias("to_prefix"),
        )
        .agg(
            F.count("*").alias("total_records"),
            service_seconds("Call").alias("call_seconds"),
            coalesce_zero(sum_money()).alias("total_revenue"),
        )
        .withColumn("outgoing_share", F.col("total_records") / outgoing_count)
    )


def _extract_prefix(number_col: str, length: int) -> Column:
    return F.substring(number_col, 1, validate_positive_int(length, "length"))
