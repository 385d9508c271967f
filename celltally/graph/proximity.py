"""Shortest-path distances to known nuisance callers in the reciprocal call graph."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltally.graph.adjacency import adjacency
from celltally.graph.calls import build_reciprocal_edges
from celltally.storage.scratch import materialize, materialize_and_count, release

# Compact completed levels into one table above this count to keep the final query plan small.
_LEVELS_PER_COMPACTION = 64


def hops_from_nuisance(records: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the nearest source and hop count for each number reachable over reciprocal edges.

    The sources are all numbers that any review has flagged as a nuisance.
    """
    sources = reviews.where("is_nuisance AND phone_number IS NOT NULL").selectExpr(
        "phone_number AS number"
    )
    return find_nearest_sources(
        build_reciprocal_edges(records), sources
    ).withColumnRenamed("number", "phone_number")


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable number's ``nearest_source`` and ``hops``, breaking ties by the smallest source.

    ``edges`` must contain both directions. Runs a multi-source breadth-first search until the frontier is
    empty. A visited neighbour of the frontier can only be in the current or previous level, so only those
    two levels are checked, regardless of how many numbers have been visited.
    """
    frontier, frontier_size = materialize_and_count(
        sources.distinct().selectExpr("number", "0 AS hops", "number AS nearest_source")
    )
    levels = [frontier]
    with adjacency(materialize(edges)) as graph:
        while frontier_size:
            candidates = graph.send(frontier).selectExpr(
                "contact AS number", "hops + 1 AS hops", "nearest_source", "true AS new"
            )
            frontier, frontier_size = materialize_and_count(
                candidates.unionByName(
                    _union_levels(levels[-2:]).withColumn("new", F.lit(False))
                )
                .groupBy("number")
                .agg(
                    *(
                        F.min(name).alias(name)
                        for name in ("hops", "nearest_source", "new")
                    )
                )
                .where("new")
                .drop("new")
            )
            levels.append(frontier)
            if len(levels) > _LEVELS_PER_COMPACTION:
                old_levels, levels[:-2] = levels[:-2], [
                    materialize(_union_levels(levels[:-2]))
                ]
                release(*old_levels)
    return _union_levels(levels)


def _union_levels(levels: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, levels)
