"""Community detection: find groups of numbers that call each other far more than their call volumes predict."""

import itertools
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltally.graph.adjacency import join_endpoint_groups
from celltally.graph.calls import build_contact_edges
from celltally.graph.neighbourhoods import neighbourhoods
from celltally.parameters import validate_positive_int
from celltally.storage.scratch import (
    materialize,
    materialize_and_measure,
    materialize_and_observe,
    release,
)

# Scale weights to fixed-point integers so that their sums do not depend on row order.
_CALL_WEIGHT_SCALE = 1 << 20


def detect_communities(
    records_df: DataFrame, max_levels: int | None = None, min_gain: float = 0.005
) -> DataFrame:
    """Assign every number in the call graph to a community, for group plans and offers.

    Uses the Louvain method (Blondel et al., 2008). Nodes start in singleton communities and, in each sweep,
    move to the neighbouring community with the highest modularity gain. Each community then becomes a single
    node on the next level. Sweeps and levels stop when the modularity gain falls below ``min_gain``.
    Lower ``max_levels`` for smaller groups: the first level finds households and the second groups of friends.

    All edges are included. An edge's weight is its call count divided by the higher degree of its endpoints,
    so a service number that calls everybody does not merge unrelated families into one community.

    The columns are ``phone_number``, ``community_id`` (its smallest number), ``community_size``,
    ``total_calls`` (made and received), the share of intra-community calls for the number
    (``internal_share``) and the whole community (``community_cohesion``), and the final weighted ``modularity``.
    """
    if min_gain <= 0:
        raise ValueError(f"min_gain must be above zero, got {min_gain!r}")
    level_indices = (
        itertools.count()
        if max_levels is None
        else range(validate_positive_int(max_levels, "levels"))
    )
    edges = materialize(
        build_contact_edges(records_df).selectExpr(
            "number", "contact", "calls_out + calls_in AS calls"
        )
    )
    weighted_edges, all_calls = materialize_and_measure(
        _build_weighted_edges(edges), F.sum("calls")
    )
    members_df, modularity = None, -1.0
    for _ in level_indices:
        groups_df, level_modularity = _run_louvain_level(
            weighted_edges, max(all_calls, 1), min_gain
        )
        updated_members_df = (
            groups_df
            if members_df is None
            else members_df.toDF("member", "number")
            .join(groups_df, "number")
            .drop("number")
        )
        previous_members_df = members_df
        members_df = materialize(updated_members_df)
        gain = level_modularity - modularity
        modularity = level_modularity
        if gain < min_gain:
            break
        coarsened_edges = materialize(
            join_endpoint_groups(weighted_edges, groups_df)
            .groupBy(F.col("own").alias("number"), F.col("other").alias("contact"))
            .agg(F.sum("calls").alias("calls"))
        )
        release(weighted_edges, *filter(None, [previous_members_df]))
        weighted_edges = coarsened_edges
    return _summarise_communities(edges, members_df).withColumn(
        "modularity", F.lit(round(float(modularity), 9))
    )


def _hash_node_id(column_name: str) -> Column:
    """Hash a phone number to 64 bits for cheaper joins. A rare collision puts two numbers in one community."""
    return F.xxhash64(column_name)


def _build_weighted_edges(edges: DataFrame) -> DataFrame:
    """Hash the endpoints to node IDs and replace ``calls`` with the degree-normalized edge weight."""
    hashed_edges = edges.withColumns(
        {endpoint: _hash_node_id(endpoint) for endpoint in ("number", "contact")}
    )
    weight = F.ceil(F.col("calls") * _CALL_WEIGHT_SCALE / F.greatest("own", "other"))
    degrees_df = materialize(hashed_edges.groupBy("number").count())
    return join_endpoint_groups(hashed_edges, degrees_df).select(
        "number", "contact", weight.alias("calls")
    )


def _run_louvain_level(
    edges: DataFrame, all_calls: int, min_gain: float
) -> tuple[DataFrame, float]:
    """Run one Louvain level and return the ``community`` of each ``number`` and the resulting modularity.

    Each sweep measures the modularity of its input assignment. A self-loop is always internal to its
    node's community, and otherwise only adds to the node's strength (weighted degree).
    """
    has_distinct_endpoints = F.col("number") != F.col("contact")
    node_stats_df = edges.groupBy("number").agg(
        F.sum("calls").alias("strength"),
        F.sum(F.when(~has_distinct_endpoints, F.col("calls"))).alias("inside"),
        F.count_if(has_distinct_endpoints).alias("contacts"),
    )
    nodes_df, self_loop_weight = materialize_and_measure(node_stats_df, F.sum("inside"))
    members_df = nodes_df.withColumn("community", F.col("number"))
    state_df = members_df.withColumn("volume", F.col("strength"))
    best_df, best_modularity, sweep_dfs = members_df, -1.0, []
    with neighbourhoods(nodes_df, edges.where(has_distinct_endpoints)) as graph:
        for sweep in itertools.count():
            run_sweep = partial(_run_local_move_sweep, all_calls=all_calls, sweep=sweep)
            updated_df, metrics = materialize_and_observe(
                graph.gather(
                    state_df.select("number", "community", "volume"), run_sweep
                ),
                restless=F.count_if("restless"),
                surplus=F.sum("surplus"),
            )
            sweep_dfs.append(updated_df)
            gain = (metrics["surplus"] + self_loop_weight) / all_calls - best_modularity
            if gain > 0:
                best_df, best_modularity = members_df, best_modularity + gain
            if gain < min_gain or not metrics["restless"]:
                break
            volumes_df = updated_df.groupBy("community").agg(
                F.sum("strength").alias("volume")
            )
            # The hint separates the join from the aggregation, so AQE can split a giant community's skewed partition.
            members_df, state_df = updated_df, updated_df.join(
                volumes_df.hint("rebalance"), "community"
            )
    unused_dfs = [df for df in sweep_dfs if df is not best_df]
    release(*unused_dfs, *([nodes_df] if len(unused_dfs) < len(sweep_dfs) else []))
    return best_df.select("number", "community"), best_modularity


def _run_local_move_sweep(
    edges: DataFrame, keys: list[str], all_calls: int, sweep: int
) -> DataFrame:
    """Choose each node's next community from its neighbours' ``community`` and ``volume``.

    ``restless`` flags nodes whose best community differs from their current one. ``surplus`` is a node's
    edge weight to its current community minus the expected weight under the null model. Each edge makes
    the neighbour's community a candidate; the zero-weight edge represents the node's current community.
    """
    candidates_df = edges.groupBy(*keys, "strength", "community", "volume").agg(
        F.sum("calls").alias("calls"), F.expr("min(calls) = 0").alias("stays")
    )
    gain_sql = f"calls - strength / {all_calls} * (volume - if(stays, strength, 0))"
    # Break ties in favour of the current community, then the larger label, which is a hash below 1e19.
    score_sql = f"({gain_sql}) / strength + if(stays, 1e-9, community * 1e-28)"
    # Updates are synchronous, so two neighbours could swap communities forever. To prevent oscillation, always
    # accept a move to a larger community, but to a smaller one only pseudo-randomly and never in the first sweep.
    is_larger_sql = "struct(best_volume, best) > struct(home_volume, home)"
    random_accept_sql = f"{sweep} > 0 AND xxhash64(number, '{sweep}') > 0"
    return (
        candidates_df.withColumn("merit", F.expr(score_sql))
        .groupBy(*keys, "strength")
        .agg(
            F.max_by("community", "merit").alias("best"),
            F.max_by("volume", "merit").alias("best_volume"),
            F.max_by("community", "stays").alias("home"),
            F.max_by("volume", "stays").alias("home_volume"),
            F.max_by("calls", "stays").alias("home_calls"),
        )
        .selectExpr(
            "number",
            "strength",
            "best <> home AS restless",
            f"home_calls - strength / {all_calls} * home_volume AS surplus",
            f"if({is_larger_sql} OR {random_accept_sql}, best, home) AS community",
        )
    )


def _summarise_communities(edges: DataFrame, members_df: DataFrame) -> DataFrame:
    """Compute the call and community metrics for each phone number from the community assignments."""
    hashed_edges = edges.withColumns(
        {"phone_number": F.col("number")}
        | {endpoint: _hash_node_id(endpoint) for endpoint in ("number", "contact")}
    )
    number_stats_df = materialize(
        join_endpoint_groups(hashed_edges, members_df)
        .groupBy("phone_number", F.col("own").alias("community"))
        .agg(
            F.sum("calls").alias("total_calls"),
            F.expr("sum(if(own = other, calls, 0))").alias("internal"),
        )
    )
    community_stats_df = materialize(
        number_stats_df.groupBy("community").agg(
            F.min("phone_number").alias("community_id"),
            F.count("*").alias("community_size"),
            (F.sum("internal") / F.sum("total_calls")).alias("community_cohesion"),
        )
    )
    return number_stats_df.join(community_stats_df, "community").selectExpr(
        "phone_number",
        "community_id",
        "community_size",
        "total_calls",
        "internal / total_calls AS internal_share",
        "community_cohesion",
    )
