"""Calling circles: the connected components of the reciprocal call graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltally.graph.adjacency import join_endpoint_groups
from celltally.graph.calls import build_reciprocal_edges
from celltally.storage.scratch import materialize, materialize_and_count, release


def find_calling_circles(records_df: DataFrame) -> DataFrame:
    """Return the ``circle_id`` (smallest member) and ``circle_size`` for each number with a reciprocal edge."""
    members_df = connected_components(build_reciprocal_edges(records_df))
    circles_df = materialize(
        members_df.groupBy("component").agg(
            F.min("number").alias("circle_id"), F.count("*").alias("circle_size")
        )
    )
    return members_df.join(circles_df, "component").selectExpr(
        "number AS phone_number", "circle_id", "circle_size"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``number`` with its connected ``component``. ``edges`` must contain both directions.

    The graph is contracted until no edges remain: each step merges every node into a group with
    some of its neighbours, and the groups become the next step's nodes. Priorities are rehashed
    in each step, so the graph shrinks by a constant factor regardless of topology, and even a long chain
    needs only O(log n) steps. Both sides of each join are materialized, which lets adaptive query
    execution (AQE) split partitions skewed by a hub or a giant component.
    """
    groupings = []
    edges, num_edges = materialize_and_count(edges)
    while num_edges:
        groups_df = _assign_contraction_groups(edges, step=len(groupings))
        previous_edges = edges
        groupings.append(groups_df)
        edges, num_edges = materialize_and_count(
            join_endpoint_groups(edges, groups_df)
            .where("own <> other")
            .selectExpr("own AS number", "other AS contact")
            .distinct()
        )
        release(previous_edges)

    members_df = groupings.pop() if groupings else edges.toDF("number", "component")
    for groups_df in reversed(groupings):
        members_df = groups_df.join(
            members_df.toDF("component", "merged"), "component", "left"
        ).select("number", F.coalesce("merged", "component").alias("component"))
    return materialize(members_df)


def _assign_contraction_groups(edges: DataFrame, step: int) -> DataFrame:
    """Assign each node to a group for one contraction step.

    Each node picks the neighbour with the lowest hash as its parent, and is labelled with its parent
    or grandparent, whichever has the lower hash.
    """

    def build_priority_key(name: str) -> Column:
        return F.struct(
            F.xxhash64(name, F.lit(str(step))).alias("priority"),
            F.col(name).alias("name"),
        )

    parents_df = materialize(
        edges.groupBy("number").agg(
            F.min(build_priority_key("contact"))["name"].alias("choice")
        )
    )
    component = F.least(build_priority_key("choice"), build_priority_key("onward"))[
        "name"
    ].alias("component")
    groups_df = materialize(
        parents_df.join(parents_df.toDF("choice", "onward"), "choice").select(
            "number", component
        )
    )
    release(parents_df)
    return groups_df
