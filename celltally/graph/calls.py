"""Build call graph edges from records. Only voice calls between two different numbers are included."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def build_contact_edges(records_df: DataFrame) -> DataFrame:
    """Build an edge in each direction for every pair of numbers with at least one call.

    The columns are ``number``, ``contact``, and the number's ``calls_out`` to and ``calls_in`` from
    that contact. Both directions of a pair are counted in one aggregation, so no self-join is needed.
    """
    endpoints = ("caller_prefix", "receiver_prefix")
    is_low_to_high = F.col("caller_prefix") < F.col("receiver_prefix")
    return (
        records_df.where("service_type = 'Call' AND caller_prefix <> receiver_prefix")
        .groupBy(F.least(*endpoints).alias("low"), F.greatest(*endpoints).alias("high"))
        .agg(
            F.count_if(is_low_to_high).alias("up"),
            F.count_if(~is_low_to_high).alias("down"),
        )
        .selectExpr(
            "stack(2, low, high, up, down, high, low, down, up) AS (number, contact, calls_out, calls_in)"
        )
    )


def build_reciprocal_edges(records_df: DataFrame) -> DataFrame:
    """Filter :func:`build_contact_edges` to pairs with calls in both directions, as ``number`` and ``contact``."""
    return (
        build_contact_edges(records_df)
        .where("calls_out > 0 AND calls_in > 0")
        .select("number", "contact")
    )


def call_balance(records_df: DataFrame) -> DataFrame:
    """Count each number's outgoing and incoming calls and contacts, to detect one-way traffic."""
    has_outgoing = F.col("calls_out") > 0
    has_incoming = F.col("calls_in") > 0
    return (
        build_contact_edges(records_df)
        .groupBy(F.col("number").alias("phone_number"))
        .agg(
            F.sum("calls_out").alias("calls_out"),
            F.sum("calls_in").alias("calls_in"),
            F.count_if(has_outgoing).alias("numbers_called"),
            F.count_if(has_incoming).alias("numbers_calling"),
            F.count_if(has_outgoing & has_incoming).alias("mutual_contacts"),
        )
    )
