"""Detect skewed keys that have too many rows for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BUCKETS_PER_TASK = 16


def crowded_keys(df: DataFrame, key_cols: Sequence[str]) -> Column:
    """Return a non-null predicate that matches the rows that would skew a shuffle on ``key_cols``.

    A single scan of the keys counts rows per hash bucket. The number of buckets scales with the shuffle
    partitions, not the data size. A key is skewed if its bucket exceeds twice the mean size, so all rows
    of a key are classified together, and the remaining rows give no task more than twice the average load.
    """
    n_buckets = _BUCKETS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucket = F.pmod(F.hash(*key_cols), F.lit(n_buckets))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    skew_threshold = 2 * sum(bucket_sizes.values()) / n_buckets
    return bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold]
    )
