"""Influence scores for numbers in the call graph, using PageRank weighted by call count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltally.graph.adjacency import adjacency
from celltally.graph.calls import build_contact_edges
from celltally.storage.scratch import (
    materialize,
    materialize_and_count,
    materialize_and_measure,
    release,
)


def compute_pagerank(
    records_df: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each number's PageRank, as ``influence``, over a fixed number of iterations. Scores sum to 1.

    A node distributes its score along its outgoing edges in proportion to call count. The mass lost to
    damping and to dangling nodes (those with no outgoing calls) is redistributed uniformly. Only the mass
    each node ``received`` along edges is stored; the uniform term is derived from its sum, which is
    measured during the write, so each iteration takes a single pass.
    """
    edges = materialize(build_contact_edges(records_df).drop("calls_in"))
    nodes_df, num_nodes = materialize_and_count(
        edges.groupBy("number").agg(
            F.sum("calls_out").alias("all_calls"), F.lit(0.0).alias("received")
        )
    )

    def compute_score(propagated_mass: float) -> Column:
        return (1 - damping * propagated_mass) / max(num_nodes, 1) + damping * F.col(
            "received"
        )

    state_df, propagated_mass = nodes_df, 0.0
    with adjacency(edges.where("calls_out > 0")) as graph:
        for _ in range(iterations if num_nodes else 0):
            score_per_call = (
                compute_score(propagated_mass) / F.col("all_calls")
            ).alias("per_call")
            contributions_df = graph.send(
                state_df.where("all_calls > 0").select("number", score_per_call)
            ).selectExpr(
                "contact AS number",
                "0 AS all_calls",
                "per_call * calls_out AS received",
            )
            previous_state_df = state_df
            state_df, propagated_mass = materialize_and_measure(
                contributions_df.unionByName(nodes_df)
                .groupBy("number")
                .agg(
                    F.sum("all_calls").alias("all_calls"),
                    F.sum("received").alias("received"),
                ),
                F.sum("received"),
            )
            if previous_state_df is not nodes_df:
                release(previous_state_df)
    release(edges)
    return state_df.select(
        F.col("number").alias("phone_number"),
        compute_score(propagated_mass).alias("influence"),
    )
