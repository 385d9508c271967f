"""A sharded count-min sketch (Cormode and Muthukrishnan, 2005) that scales with the corpus.

A fixed-size sketch saturates, and one that grows with the corpus cannot be broadcast. The hash range is
therefore split into shards, each with its own counters. Each block of documents builds a sparse sketch
with a four-byte key per distinct item. One task per shard merges these sketches and returns the
estimates for each block's items. A block shuffles each distinct item once, regardless of its frequency.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from celltally.llm.corpus import compute_num_partitions
from celltally.llm.words import mix64, lengths_to_offsets, find_runs, argsort_hashes

# Bytes of input text per shard: about one million words.
_SHARD_BYTES = 6 << 20


@dataclass(frozen=True)
class CountMin:
    """A count-min sketch that estimates magnitudes (the bit lengths of counts).

    It never underestimates, so a magnitude of 1 guarantees that an item is unique.
    """

    shards: int
    depth: int = 3
    counters_per_item: float = 4

    @classmethod
    def for_corpus(cls, spark: SparkSession, size_bytes: int) -> "CountMin":
        """Create a sketch sized for one item per word in ``size_bytes`` of text.

        About 1% of unique items are falsely reported as duplicates.
        """
        return cls(compute_num_partitions(spark, size_bytes, _SHARD_BYTES))

    def estimate(
        self, df: DataFrame, extract_hashes: Callable[[pa.Table], np.ndarray]
    ) -> DataFrame:
        """Estimate the frequencies of the 64-bit hashes that ``extract_hashes`` returns for each ``block``.

        Returns each block's estimates, for use with :meth:`look_up`.
        """

        def sketch_block(block: pa.Table) -> pa.Table:
            return self._sketch(block["block"][0], extract_hashes(block))

        def merge_sketches(sketches: pa.Table) -> pa.Table:
            return self._merge(sketches)

        return (
            df.groupBy("block")
            .applyInArrow(
                sketch_block,
                "block long, shard long, keys array<int>, counts array<int>",
            )
            .groupBy("shard")
            .applyInArrow(
                merge_sketches, "block long, shard long, magnitudes array<tinyint>"
            )
        )

    @staticmethod
    def look_up(hashes: np.ndarray, estimates: pa.Table) -> np.ndarray:
        """Return the estimated magnitude for each of a block's hashes, which may be given in any order."""
        order = argsort_hashes(hashes)
        _, counts = find_runs(hashes[order])
        magnitudes = np.empty(len(hashes), np.int8)
        magnitudes[order] = np.repeat(
            _flatten_to_numpy(estimates.sort_by("shard")["magnitudes"]), counts
        )
        return magnitudes

    def _sketch(self, block_id: pa.Scalar, hashes: np.ndarray) -> pa.Table:
        """Build a block's sparse sketch. A hash's upper 32 bits select the shard; its lower 32 bits are the key."""
        hashes = np.sort(hashes)
        run_starts, counts = find_runs(hashes)
        distinct_hashes = hashes[run_starts]
        shard_ids = ((distinct_hashes >> 32) * np.uint64(self.shards) >> 32).view(
            np.int64
        )
        shard_starts, sizes = find_runs(shard_ids)
        return pa.table(
            {
                "block": pa.repeat(block_id, len(shard_starts)),
                "shard": shard_ids[shard_starts],
                "keys": _to_list_array(distinct_hashes.astype(np.int32), sizes),
                "counts": _to_list_array(counts.astype(np.int32), sizes),
            }
        )

    def _merge(self, sketches: pa.Table) -> pa.Table:
        keys = _flatten_to_numpy(sketches["keys"]).astype(np.uint64)
        counts = _flatten_to_numpy(sketches["counts"])
        width = int(self.counters_per_item * len(keys)) + 1
        min_counts = np.full(len(keys), np.inf)
        for row in range(self.depth):
            columns = (
                (mix64(keys + np.uint64(row << 32)) >> 32) * np.uint64(width) >> 32
            ).view(np.int64)
            np.minimum(
                min_counts, np.bincount(columns, counts)[columns], out=min_counts
            )
        magnitudes = np.frexp(min_counts)[1].astype(np.int8)
        sizes = pc.list_value_length(sketches["keys"]).to_numpy()
        return sketches.select(["block", "shard"]).append_column(
            "magnitudes", _to_list_array(magnitudes, sizes)
        )


def _to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(lengths_to_offsets(sizes), values)


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy()
