"""Partition and cache edges once for iterative algorithms that aggregate over each number's neighbours.

Messages from contacts cannot be combined map-side, so sending them along the edges would shuffle one row
per edge in every iteration. Instead, a number's edges are co-located in one partition (``part``), and a
contact's state is sent once to each partition that needs it, as with the routing tables of
Gonzalez et al. (2014).
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_MIN_EDGES_PER_PARTITION = 50_000
_MAX_EDGES_PER_PART = 2_000_000


@dataclass(frozen=True)
class PartitionedNeighbourhoods:
    """Edges cached in ``parts`` partitions, with a contact-to-partition routing table (``routes``).

    Only the edges of ``hubs`` (high-degree numbers) span multiple partitions.
    """

    edges: DataFrame
    routes: DataFrame
    hubs: list[int]
    parts: int

    def gather(
        self,
        state: DataFrame,
        aggregate_fn: Callable[[DataFrame, list[str]], DataFrame],
    ) -> DataFrame:
        """Join each edge to its contact's state and apply ``aggregate_fn(edges, keys)``.

        ``state`` has one row per number, and the keys identify a number. Grouping by the keys, plus any
        other columns, shuffles only hub rows, after partial aggregation within each partition.
        """
        routed_state = self.routes.join(
            state.withColumnRenamed("number", "contact").hint("merge"), "contact"
        )
        messages = self.edges.join(
            routed_state.repartitionById(self.parts, "part").hint("merge"),
            ["part", "contact"],
        )
        is_hub = F.col("number").isin(self.hubs)
        non_hub_agg = aggregate_fn(messages.where(~is_hub), ["part", "number"])
        return (
            non_hub_agg.unionByName(aggregate_fn(messages.where(is_hub), ["number"]))
            if self.hubs
            else non_hub_agg
        )


@contextmanager
def neighbourhoods(
    nodes: DataFrame, edges: DataFrame
) -> Iterator[PartitionedNeighbourhoods]:
    """Partition and cache materialized edges (``number``, ``contact``, ``calls``) until the context exits.

    ``nodes`` holds each number's ``strength`` and degree (``contacts``). Each edge is annotated with its
    number's strength, and each number gets a self-loop with zero calls. A number with more edges than half
    the average partition size is a hub, and its edges are partitioned by contact to avoid skew. There are at
    most twice as many hubs as partitions. Cached blocks lost with an executor are recomputed from the
    materialized tables.
    """
    num_edges = nodes.agg(F.sum(F.col("contacts") + 1)).first()[0] or 0
    cores = nodes.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(num_edges // _MIN_EDGES_PER_PARTITION + 1, cores),
        num_edges // _MAX_EDGES_PER_PART + 1,
    )
    hub_strengths = {}
    if num_partitions > 1:
        hub_strengths = dict(
            nodes.where(F.col("contacts") * 2 * num_partitions > num_edges)
            .select("number", "strength")
            .collect()
        )
    partition_key = F.when(
        F.col("number").isin(list(hub_strengths)), F.col("contact")
    ).otherwise(F.col("number"))
    strength = F.coalesce(
        F.max("strength").over(Window.partitionBy("part", "number")),
        *(
            F.when(F.col("number") == hub, hub_strength)
            for hub, hub_strength in hub_strengths.items()
        ),
    )
    self_loops = nodes.selectExpr(
        "number", "number AS contact", "0 AS calls", "strength"
    )
    partitioned_edges = (
        edges.unionByName(self_loops, allowMissingColumns=True)
        .withColumn("part", F.pmod(F.hash(partition_key), F.lit(num_partitions)))
        .repartitionById(num_partitions, "part")
        .withColumn("strength", strength)
        .sortWithinPartitions("part", "contact")
        .persist()
    )
    routes = (
        partitioned_edges.select("part", "contact")
        .distinct()
        .repartition(num_partitions, "contact")
    )
    routes = routes.sortWithinPartitions("contact").persist()
    try:
        # Populate the caches: the planner only uses their partitioning and sort order once they are loaded.
        routes.count()
        yield PartitionedNeighbourhoods(
            partitioned_edges, routes, list(hub_strengths), num_partitions
        )
    finally:
        routes.unpersist()
        partitioned_edges.unpersist()
