"""Connected components of a document graph, computed by graph contraction.

Each task runs union-find in memory on a bounded subset of the edges. Local components that share a
document are linked in a smaller graph, which is processed recursively. Edges are partitioned
round-robin, so neither high-degree nodes nor giant components cause task skew.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltally.llm.words import mix64
from celltally.storage.scratch import (
    materialize_join_side,
    materialize,
    materialize_and_count,
    release,
)


def connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Label each ``id`` in a two-column edge list with its ``component``, the smallest reachable id."""
    roots = _find_component_roots(edges, links_per_task, depth=0)
    labels = materialize_join_side(
        roots.groupBy("root").agg(F.min("id").alias("component"))
    )
    return roots.join(labels, "root").select("id", "component")


def _find_component_roots(
    edges: DataFrame, links_per_task: int, depth: int
) -> DataFrame:
    """Return a materialized table mapping each ``id`` to the ``root`` that represents its component."""

    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if edge_arrays := [np.column_stack(batch.columns) for batch in batches]:
            yield pa.record_batch(
                list(_union_find(np.concatenate(edge_arrays), depth)), ["id", "root"]
            )

    edges, num_edges = materialize_and_count(edges)
    num_partitions = max(math.ceil(num_edges / links_per_task), 1)
    local_roots = materialize(
        edges.repartition(num_partitions).mapInArrow(
            find_local_roots, "id long, root long"
        )
    )
    release(edges)
    if num_partitions == 1:
        return local_roots
    min_roots = materialize(
        local_roots.groupBy("id").agg(F.min("root").alias("chosen"))
    )
    root_edges = (
        local_roots.join(min_roots, "id")
        .where("root <> chosen")
        .select("root", "chosen")
        .distinct()
    )
    merged_roots = _find_component_roots(root_edges, links_per_task, depth + 1)
    global_roots = materialize(
        min_roots.join(
            merged_roots.toDF("chosen", "root"), "chosen", "left"
        ).selectExpr("id", "coalesce(root, chosen) AS root")
    )
    release(local_roots, min_roots, merged_roots)
    return global_roots


def _union_find(edges: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return node ids and their roots, using union-find with hooking and pointer jumping.

    Roots are chosen by hash, so even a chain of sorted ids contracts quickly.
    """
    endpoints = edges.ravel()
    _, first_indices, nodes = np.unique(
        mix64(endpoints.view(np.uint64) + np.uint64(seed << 48)), True, True
    )
    parent = np.arange(len(first_indices))
    left, right = nodes[0::2], nodes[1::2]
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
        left, right = left[left != right], right[left != right]
    return endpoints[first_indices], endpoints[first_indices[parent]]
