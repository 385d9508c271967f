"""Shared helpers for reading corpus tables and selecting, filtering and partitioning documents."""

import math
from collections.abc import Callable, Mapping

import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from celltally.llm.words import to_string_array, iter_text_chunks
from celltally.storage.scratch import materialize_join_side

BLOCK_BYTES = 4 << 20

# Estimated row size excluding text, so large numbers of empty documents are still split into many blocks.
_ROW_OVERHEAD_BYTES = 64


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with the empty string."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Apply :func:`select_texts` and drop rows with a null ``doc_id``, which cannot be referenced."""
    return select_texts(docs).where(F.col("doc_id").isNotNull())


def keep_docs(docs: DataFrame, included_ids: DataFrame) -> DataFrame:
    """Return documents whose ``doc_id`` is in ``included_ids``, preserving all columns."""
    return _join_on_doc_id(docs, included_ids, "left_semi")


def exclude_docs(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Return documents whose ``doc_id`` is non-null and not in ``excluded_ids``, preserving all columns."""
    return _join_on_doc_id(
        docs.where(F.col("doc_id").isNotNull()), excluded_ids, "left_anti"
    )


def _join_on_doc_id(docs: DataFrame, filter_ids: DataFrame, how: str) -> DataFrame:
    ids = materialize_join_side(filter_ids.select("doc_id"))
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], how)


def estimate_row_bytes() -> Column:
    """Estimate the size in bytes of a row from :func:`select_texts`."""
    return F.octet_length("text").cast("long") + _ROW_OVERHEAD_BYTES


def estimate_total_bytes(texts: DataFrame) -> int:
    """Estimate the total size in bytes of the rows from :func:`select_texts`."""
    return texts.agg(F.sum(estimate_row_bytes())).first()[0] or 0


def compute_num_partitions(
    spark: SparkSession, total_size: int, partition_size: int
) -> int:
    """Return the partition count needed to stay within ``partition_size``, at least the shuffle partition count."""
    return max(
        math.ceil(total_size / partition_size),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def assign_block(num_blocks: int, *keys: str) -> Column:
    """Assign a row to a block by hashing ``keys``. Including the id distributes duplicates and sources evenly."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_blocks))


def per_text(
    compute_fn: Callable[[pa.Array], Mapping[str, ArrayLike]], schema: str
) -> Column:
    """Build a struct column by applying ``compute_fn`` to ``text`` in chunks of about 1 MB of whole texts."""

    def apply(texts: pa.Array) -> pa.Array:
        batches = (
            pa.record_batch(dict(compute_fn(chunk)))
            for chunk in iter_text_chunks(to_string_array(texts))
        )
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    return F.arrow_udf(apply, schema)(text_or_empty())
