"""Edges partitioned and cached once for iterative message-passing algorithms."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MIN_EDGES_PER_TASK = 50_000
_MAX_EDGES_PER_TASK = 4_000_000


@dataclass(frozen=True)
class Adjacency:
    """Cached edges, partitioned and sorted by ``number`` and ``shard``. Only ``hubs`` have more than one shard."""

    edges: DataFrame
    hubs: list[str]
    shards: int

    def send(self, state_df: DataFrame) -> DataFrame:
        """Join node state (one row per ``number``) to each node's edges without reshuffling the edges."""
        num_shards = F.when(F.col("number").isin(self.hubs), self.shards).otherwise(1)
        salted_state_df = state_df.withColumn(
            "shard", F.explode(F.sequence(F.lit(0), num_shards - 1))
        )
        return self.edges.join(salted_state_df, ["number", "shard"]).drop("shard")


@contextmanager
def adjacency(
    edges: DataFrame, min_edges_per_task: int = _MIN_EDGES_PER_TASK
) -> Iterator[Adjacency]:
    """Partition and cache materialized edges, from ``number`` to ``contact``, for the duration of the block.

    A node with more than half the average edge count per task is a hub, and its edges are salted across
    all tasks to reduce skew. There can thus be at most twice as many hubs as tasks. If an executor is
    lost, its cached blocks are recomputed from the materialized edges.
    """
    num_edges = edges.count()
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(num_edges // min_edges_per_task + 1, parallelism),
        num_edges // _MAX_EDGES_PER_TASK,
    )
    hubs = []
    if num_partitions > 1:
        degrees_df = edges.groupBy("number").count()
        hubs = [
            hub.number
            for hub in degrees_df.where(
                F.col("count") * 2 * num_partitions > num_edges
            ).collect()
        ]
    num_shards = 4 * num_partitions
    shard = F.when(
        F.col("number").isin(hubs), F.pmod(F.xxhash64("contact"), F.lit(num_shards))
    ).otherwise(0)
    partitioned_df = edges.withColumn("shard", shard.cast("int")).repartition(
        num_partitions, "number", "shard"
    )
    partitioned_df = partitioned_df.sortWithinPartitions("number", "shard").persist()
    try:
        yield Adjacency(partitioned_df, hubs, num_shards)
    finally:
        partitioned_df.unpersist()


def join_endpoint_groups(edges: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Add the groups of both endpoints, as ``own`` and ``other``, from a (number, group) mapping.

    Both inputs should be materialized so that adaptive query execution (AQE) can split partitions skewed by hubs.
    """
    return edges.join(groups_df.toDF("number", "own"), "number").join(
        groups_df.toDF("contact", "other"), "contact"
    )
