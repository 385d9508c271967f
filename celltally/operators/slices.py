"""Iterate over a large DataFrame in sorted slices of bounded size."""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltally.storage.scratch import materialize


def iter_ordered_slices(
    df: DataFrame, order_by: Sequence[Column | str], slice_size: int
) -> Iterator[tuple[DataFrame, int]]:
    """Yield consecutive slices of the sorted rows with their row counts: ``slice_size``, or fewer for the last.

    The input is sorted and materialized once. Each slice is a range filter on a monotonically
    increasing ID, which enables data skipping.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"run": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
        )
    )
    partitions = sorted(
        sorted_df.groupBy("run")
        .agg(F.min("place").alias("first"), F.count("*").alias("length"))
        .collect()
    )
    *offsets, total_rows = accumulate(
        (partition.length for partition in partitions), initial=0
    )

    def get_row_id(position: int) -> int:
        index = bisect_right(offsets, position) - 1
        return partitions[index].first + position - offsets[index]

    for start in range(0, total_rows, slice_size):
        length = min(slice_size, total_rows - start)
        in_slice = F.col("place").between(
            get_row_id(start), get_row_id(start + length - 1)
        )
        yield sorted_df.where(in_slice).drop("run", "place"), length
