"""Shared helpers for exact Jaccard joins: integer-arithmetic filters, the final candidate join and verification.

A posting is an inverted index row that lists a set under a ``key`` from the set's prefix. It includes the
set's ``size`` and ``max_partner``, the maximum size of a matching set if this key is the first they share.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_POSTINGS_PER_TILE = 500


@dataclass(frozen=True)
class Jaccard:
    """A Jaccard threshold stored as the ratio ``shared / whole``. Methods accept integers or NumPy arrays."""

    shared: int
    whole: int

    @classmethod
    def at_least(cls, threshold: float) -> "Jaccard":
        """Parse the threshold as an exact decimal fraction, so that a similarity equal to it counts as a match."""
        if not 0 < threshold <= 1:
            raise ValueError(
                f"threshold must be above 0 and at most 1, got {threshold!r}"
            )
        return cls(*Fraction(str(threshold)).as_integer_ratio())

    def max_missed(self, size: int) -> int:
        """Return the maximum number of a set's tokens that can be missing from a matching set."""
        return size * (self.whole - self.shared) // self.whole

    def max_partner(self, size: int, n_missing: int) -> int:
        """Return the maximum size of a matching set that lacks ``n_missing`` of a set's ``size`` tokens."""
        return (size - n_missing) * (self.whole + self.shared) // self.shared - size


def passes_size_filters() -> Column:
    """Build the predicate that applies the positional and length filters to postings ``a`` and ``b``."""
    return F.expr("a.size <= b.max_partner AND b.size <= a.max_partner")


def join_postings_tiled(probes: DataFrame, postings: DataFrame) -> DataFrame:
    """Join probes (alias ``a``) to postings (alias ``b``) on ``key``, applying the size filters.

    Both inputs must include ``n_postings`` for their key. To mitigate skew, long posting lists are salted
    into tiles that are spread across tasks.
    """
    n_tiles = F.ceil(F.col("n_postings") / _POSTINGS_PER_TILE)
    a = probes.withColumn("tile", F.explode(F.sequence(F.lit(0), n_tiles - 1))).alias(
        "a"
    )
    b = postings.withColumn("tile", F.pmod(F.xxhash64("id"), n_tiles)).alias("b")
    return a.join(
        b, F.expr("a.key = b.key AND a.tile = b.tile") & passes_size_filters()
    )


def verify_candidates(
    candidates: DataFrame, sets: DataFrame, jaccard: Jaccard
) -> DataFrame:
    """Return the distinct (``id``, ``other``) pairs from joined postings ``a`` and ``b`` that meet the threshold.

    ``sets`` has columns ``id``, ``size`` and ``tokens``. Tokens unique to one set may be omitted from ``tokens``.
    """
    overlap = F.size(F.array_intersect("tokens", "other_tokens")).cast("long")
    total_size = F.col("size").cast("long") + F.col("other_size")
    sets = sets.select("id", "size", "tokens")
    return (
        candidates.selectExpr("a.id AS id", "b.id AS other")
        .distinct()
        .join(sets, "id")
        .join(sets.toDF("other", "other_size", "other_tokens"), "other")
        .where(
            overlap * (jaccard.whole + jaccard.shared) >= total_size * jaccard.shared
        )
        .select("id", "other")
    )
