"""Call-graph queries over the tables stored in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from celltally.graph import calls, circles, communities, influence, proximity
from celltally.sources.tables import read_table


def number_call_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each number's outgoing and incoming calls and contacts to identify one-way traffic."""
    return calls.call_balance(read_table(spark, data_dir, "cdr_raw"))


def calling_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the reciprocal call graph."""
    return circles.find_calling_circles(read_table(spark, data_dir, "cdr_raw"))


def number_influence_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Compute each number's PageRank to measure influence beyond raw call counts."""
    return influence.compute_pagerank(
        read_table(spark, data_dir, "cdr_raw"), iterations
    )


def hops_from_nuisance_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hop counts to the nearest known nuisance caller to help identify accomplices."""
    records = read_table(spark, data_dir, "cdr_raw")
    reviews = read_table(spark, data_dir, "caller_reviews")
    return proximity.hops_from_nuisance(records, reviews)


def calling_communities(
    spark: SparkSession,
    data_dir: str,
    levels: int | None = None,
    min_gain: float = 0.005,
) -> DataFrame:
    """Detect communities of numbers that mostly call each other, for group plans and offers."""
    return communities.detect_communities(
        read_table(spark, data_dir, "cdr_raw"), levels, min_gain
    )
