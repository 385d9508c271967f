"""Sample a weighted training mix by allocating a token budget over a hierarchy of domains, languages and sources.

Each node splits its budget among its children by weight. Budget that exceeds a child's capacity is
redistributed to its siblings, and goes to the parent's siblings only once all children are exhausted.
Each source then fills its budget from consecutive epochs, each a seeded shuffle of its documents.
"""

import itertools
from collections.abc import Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from celltally.llm.corpus import keep_docs, per_text, text_or_empty
from celltally.llm.expressions import add_exclusive_prefix_sum
from celltally.llm.words import Words
from celltally.parameters import validate_positive_int
from celltally.storage.scratch import (
    materialize_join_side,
    materialize,
    materialize_and_measure,
)

LEVELS = ("domain", "lang", "source")
OTHER_DOMAIN = "other"

_MAX_KEY = (1 << 63) - 1


@dataclass(frozen=True)
class MixRecipe:
    """Configuration for a training mix.

    ``domains`` maps each source to its domain; unlisted sources default to ``other``. ``weights`` maps
    each of :data:`LEVELS` to the weights of its nodes relative to their siblings; the default is 1, and
    0 excludes a node. The token budget is ``total_tokens`` if set, otherwise ``corpus_share`` times the
    corpus token count. Each document is sampled at most ``max_epochs`` times.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        validate_positive_int(self.max_epochs, "max_epochs")
        if unknown_levels := set(self.weights) - set(LEVELS):
            raise ValueError(
                f"weights are given for {LEVELS}, not for {sorted(unknown_levels)}"
            )
        weights = [
            weight
            for level_weights in self.weights.values()
            for weight in level_weights.values()
        ]
        if min(self.total_tokens or 0, self.corpus_share, *weights) < 0:
            raise ValueError("budgets and weights must not be negative")


def sample_mix(
    docs: DataFrame, recipe: MixRecipe, tokens: Column | None = None
) -> DataFrame:
    """Sample documents according to ``recipe``, returning one row per sampled document per epoch.

    Each row has ``doc_id``, the :data:`LEVELS` columns, ``epoch``, ``n_tokens``, ``tokens_taken`` and
    ``shuffle_key``. ``tokens`` gives a document's token count and defaults to its word count. Only the
    last document of each source may be partially used. Sorting by ``shuffle_key``, then id, gives the
    seeded order within an epoch. If the budget exceeds total capacity, every document is sampled
    ``max_epochs`` times.

    A null language or source is treated as an empty string. Documents with no tokens or a null id are
    never sampled. Duplicate rows are sampled separately, and each text is one document regardless of length.
    """
    source = text_or_empty("source")
    doc_sizes, corpus_tokens = materialize_and_measure(
        docs.where(F.col("doc_id").isNotNull()).select(
            F.col("doc_id").cast("long").alias("doc_id"),
            _lookup_or_default(source, recipe.domains, OTHER_DOMAIN).alias("domain"),
            text_or_empty("lang").alias("lang"),
            source.alias("source"),
            F.greatest(
                (_word_count() if tokens is None else tokens).cast("long"), F.lit(0)
            ).alias("n_tokens"),
        ),
        F.sum("n_tokens"),
    )
    doc_sizes = doc_sizes.where("n_tokens > 0")
    leaves = materialize(
        doc_sizes.groupBy(*LEVELS).agg(
            F.sum("n_tokens").alias("supply"), F.count("*").alias("n_docs")
        )
    )
    total_budget = (
        round(recipe.corpus_share * corpus_tokens)
        if recipe.total_tokens is None
        else recipe.total_tokens
    )
    return _token_prefixes(
        doc_sizes.join(
            materialize_join_side(allocate_leaf_budgets(leaves, recipe, total_budget)),
            list(LEVELS),
        ),
        recipe.seed,
    )


def keep_sampled(docs: DataFrame, recipe: MixRecipe) -> DataFrame:
    """Return each document selected by :func:`sample_mix` once, untruncated and with all columns."""
    return keep_docs(docs, sample_mix(docs, recipe))


def allocate_leaf_budgets(
    leaves: DataFrame, recipe: MixRecipe, total_budget: int
) -> DataFrame:
    """Add a ``budget``, rounded to the nearest token, to leaf rows with the :data:`LEVELS` columns and ``supply``."""

    def get_weight(level: str) -> Column:
        return _lookup_or_default(
            F.col(level),
            {name: float(w) for name, w in recipe.weights.get(level, {}).items()},
            1.0,
        )

    included_leaves = leaves.where(F.least(*map(get_weight, LEVELS)) > 0)
    budgets = None
    for depth, level in enumerate(LEVELS):
        parent_cols = list(LEVELS[:depth])
        nodes = included_leaves.groupBy(*parent_cols, level).agg(
            (F.sum("supply") * recipe.max_epochs).alias("capacity")
        )
        nodes = (
            nodes.join(budgets, parent_cols)
            if parent_cols
            else nodes.withColumn("budget", F.lit(total_budget))
        )
        budgets = _allocate_sibling_budgets(
            nodes.withColumn("weight", get_weight(level)), parent_cols, level
        )
    return included_leaves.join(budgets, list(LEVELS))


def _allocate_sibling_budgets(
    nodes: DataFrame, parent_cols: list[str], level: str
) -> DataFrame:
    """Allocate budgets by water-filling: siblings get equal tokens per unit weight, capped at their capacity.

    Siblings are sorted by capacity per unit weight, the order in which they saturate. Each yields a
    candidate rate: the budget left after filling the earlier siblings, divided by the remaining weight.
    The maximum of these rates uses the parent's entire budget.
    """
    sibling_window = Window.partitionBy(*parent_cols)
    ordered_window = sibling_window.orderBy(F.col("capacity") / F.col("weight"), level)
    preceding_capacity = F.zeroifnull(
        F.sum("capacity").over(
            ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        )
    )
    remaining_weight = F.sum("weight").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    remaining_weight -= F.zeroifnull(
        F.sum("weight").over(ordered_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    allocation = F.least(
        F.col("capacity"), F.round(F.max("rate").over(sibling_window) * F.col("weight"))
    )
    nodes_with_rate = nodes.withColumn(
        "rate",
        (F.col("budget") - preceding_capacity)
        / F.greatest(remaining_weight, F.col("weight")),
    )
    return nodes_with_rate.select(
        *parent_cols, level, allocation.cast("long").alias("budget")
    )


def _token_prefixes(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Take documents in shuffled order until each leaf's token budget is reached.

    Full epochs need no sorting. The final epoch is range-partitioned into about ``sqrt(n_docs)`` key ranges.
    """

    def shuffle_key(epoch_col: str) -> Column:
        return F.shiftrightunsigned(
            F.xxhash64(F.lit(seed).cast("long"), epoch_col, "doc_id"), 1
        )

    last_epoch = (
        doc_sizes.withColumn("whole_epochs", F.expr("budget DIV supply"))
        .withColumn("key", shuffle_key("whole_epochs"))
        .withColumn("key_range", F.expr(f"key DIV ({_MAX_KEY} DIV ceil(sqrt(n_docs)))"))
    )
    tokens_taken_expr = "if(epoch < whole_epochs, n_tokens, least(n_tokens, budget % supply - total_before)) AS tokens_taken"
    return (
        add_exclusive_prefix_sum(
            last_epoch, "n_tokens", LEVELS, "key_range", ["key", "doc_id", "n_tokens"]
        )
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), "whole_epochs")))
        .select(
            "doc_id",
            *LEVELS,
            "epoch",
            "n_tokens",
            F.expr(tokens_taken_expr),
            shuffle_key("epoch").alias("shuffle_key"),
        )
        .where("tokens_taken > 0")
    )


def _lookup_or_default(key: Column, mapping: Mapping, default: str | float) -> Column:
    if not mapping:
        return F.lit(default)
    lookup_map = F.create_map(
        *map(F.lit, itertools.chain.from_iterable(mapping.items()))
    )
    return F.coalesce(F.try_element_at(lookup_map, key), F.lit(default))


def _word_count() -> Column:
    def count_words(texts: pa.Array) -> dict:
        return {"n_words": Words(texts).counts}

    return per_text(count_words, "n_words long")["n_words"]
