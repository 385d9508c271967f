"""Shared expression helpers implemented with built-in Spark functions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_XOR_BLOCK_SIZE = 16


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``; inlined in a lambda, it would be evaluated per element."""
    return F.transform(F.array(value), body)[0]


def array_xor(array_col: str, term_sql: str, unroll_count: int) -> Column:
    """XOR ``term_sql`` over an array column. ``term_sql`` evaluates to a long and uses ``{0}`` for the element.

    Spark interprets lambdas and boxes every value in them. To limit this overhead, roughly the first
    ``unroll_count`` elements are unrolled, in blocks that shorter arrays skip, and only the remainder uses a
    lambda. ``term_sql`` must return null for a null element, which is treated as 0.
    """
    block_starts = range(0, unroll_count, _XOR_BLOCK_SIZE)
    block_exprs = {
        start: " ^ ".join(
            f"coalesce({term_sql.format(f'get({array_col}, {start + offset})')}, 0L)"
            for offset in range(_XOR_BLOCK_SIZE)
        )
        for start in block_starts
    }
    num_unrolled = len(block_starts) * _XOR_BLOCK_SIZE
    tail_sql = (
        f"slice({array_col}, {num_unrolled + 1}, size({array_col}))"
        if num_unrolled
        else array_col
    )
    block_exprs[num_unrolled] = (
        f"aggregate({tail_sql}, 0L, (bits, element) -> bits ^ coalesce({term_sql.format('element')}, 0L))"
    )
    return F.expr(
        " ^ ".join(
            f"if(size({array_col}) > {start}, {expr}, 0L)"
            for start, expr in block_exprs.items()
        )
    )


def array_prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums of a non-empty array by recursive doubling; appending one at a time would be quadratic."""

    def add_shifted_sums(sums: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            sums,
            lambda total, index: total
            + F.coalesce(F.get(sums, index - stride), F.lit(0)),
        )

    return let(
        numbers,
        lambda arr: F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(arr)))), arr, add_shifted_sums
        ),
    )


def add_exclusive_prefix_sum(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    partition_col: str,
    order_cols: Sequence[str],
) -> DataFrame:
    """Add ``total_before``, the sum of ``value_col`` over the preceding rows in each group.

    Rows are ordered by ``partition_col``, then ``order_cols``. To avoid sorting a whole group in one task,
    its partitions are summed in parallel and only their totals are combined.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    preceding_partitions = (
        Window.partitionBy(*group_cols)
        .orderBy(partition_col)
        .rowsBetween(*preceding_frame)
    )
    preceding_rows = (
        Window.partitionBy(*group_cols, partition_col)
        .orderBy(*order_cols)
        .rowsBetween(*preceding_frame)
    )
    offsets = (
        df.groupBy(*group_cols, partition_col)
        .agg(F.sum(value_col).alias("part_total"))
        .select(
            *group_cols,
            partition_col,
            F.zeroifnull(F.sum("part_total").over(preceding_partitions)).alias(
                "part_offset"
            ),
        )
    )
    prefix_sum = F.col("part_offset") + F.zeroifnull(
        F.sum(value_col).over(preceding_rows)
    )
    return df.join(offsets, [*group_cols, partition_col]).select(
        *df.columns, prefix_sum.alias("total_before")
    )
