"""Store a corpus as grammar-compressed token ids, and read it back in full or by document.

The output folder contains shard files under ``shards`` and a Parquet ``manifest`` that lists them in order. The
manifest is written last and readers only open the files it lists, so orphan files from failed tasks are ignored.

A shard file is little-endian: an eight-byte magic number, a header of 64-bit integers (the bytes per symbol
and the lengths of seven arrays), then the arrays. These are the document ids, the per-document token
offsets, and the marks, terminals, expansion lengths, rules and sequence of a :class:`Grammar`.
"""

import hashlib
import math
import os
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltally.llm.corpus import (
    select_texts_with_id,
    estimate_row_bytes,
    estimate_total_bytes,
)
from celltally.llm.expressions import add_exclusive_prefix_sum
from celltally.llm.grammar import Grammar
from celltally.llm.tokenizing import Encoder
from celltally.llm.words import (
    to_string_array,
    from_bytes,
    lengths_to_offsets,
    find_runs,
)
from celltally.parameters import validate_positive_int
from celltally.session import default_settings
from celltally.storage.folder import folder_at
from celltally.storage.scratch import materialize, release

_MAGIC = b"REPAIR01"
_TASK_BYTES = 256 << 20
# A shard keeps every Arrow batch it references in memory, so batches should be much smaller than shards.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}
_DECODE_BATCH_TOKENS = 1 << 17
_SHARDS_PER_READER = 16
_MANIFEST_SCHEMA = (
    "file_name string, first_doc_id long, last_doc_id long, n_documents long, n_tokens long, n_rules long, "
    "size_bytes long, sha256 string"
)


@dataclass(frozen=True)
class Shard:
    """A block of consecutive documents; document ``i`` spans tokens ``offsets[i]:offsets[i + 1]``."""

    doc_ids: np.ndarray
    offsets: np.ndarray
    grammar: Grammar

    def to_bytes(self) -> bytes:
        """Serialize the shard to its binary file format."""
        grammar = self.grammar
        symbol_bytes = self.grammar.sequence.itemsize
        arrays = [self.doc_ids, self.offsets, *vars(grammar).values()]
        header = np.array([symbol_bytes, *(array.size for array in arrays)], "<i8")
        buffers = (
            array.astype(dtype).tobytes()
            for array, dtype in zip(
                arrays, _get_array_dtypes(symbol_bytes), strict=True
            )
        )
        return b"".join([_MAGIC, header.tobytes(), *buffers])

    @classmethod
    def from_bytes(cls, content: bytes) -> "Shard":
        """Deserialize a shard as a zero-copy view. With a memory map, only the decoded parts are read."""
        if content[: len(_MAGIC)] != _MAGIC:
            raise ValueError("not a token shard")
        header = np.frombuffer(content, "<i8", 8, len(_MAGIC))
        arrays, position = [], len(_MAGIC) + header.nbytes
        for dtype, size in zip(_get_array_dtypes(header[0]), header[1:], strict=True):
            arrays.append(np.frombuffer(content, dtype, size, position))
            position += arrays[-1].nbytes
        doc_ids, offsets, marks, terminals, lengths, rules, sequence = arrays
        return cls(
            doc_ids,
            offsets,
            Grammar(marks, terminals, lengths, rules.reshape(-1, 2), sequence),
        )


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_token_id: int,
    shard_text_bytes: int = 8 << 20,
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id``, write shards in ascending id order, and return the manifest.

    The manifest records each shard's ``file_name``, id range, counts, checksum and ``start``, its global
    token offset. Raises ``FileExistsError`` if the folder already has a manifest.

    A null text is treated as empty and yields only the EOS token. A text longer than ``shard_text_bytes``
    is stored unsplit, in an oversized shard. Rows with a null id are dropped; rows with duplicate ids are
    all stored, ordered by text. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    shard_bytes = validate_positive_int(shard_text_bytes, "shard_text_bytes")
    output_dir = folder_at(spark, folder)
    if output_dir.child("manifest").has("_SUCCESS"):
        raise FileExistsError(f"{output_dir.uri} already holds token shards")
    shards_dir = output_dir.child("shards").create()
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = None
        for shard_index, rows in enumerate(_rebatch_by_size(batches, shard_bytes)):
            encoder = encoder or Encoder(tokenizer_json)
            token_ids, offsets = encoder.encode(to_string_array(rows["text"]))
            grammar = Grammar.of(np.insert(token_ids, offsets[1:], eos_token_id))
            shard = Shard(
                rows["doc_id"].to_numpy(), offsets + np.arange(len(offsets)), grammar
            )
            content = shard.to_bytes()
            entry = _build_manifest_entry(shard, content)
            with shards_dir.replace(entry["file_name"]) as output:
                output.write(content)
            yield pa.RecordBatch.from_pylist(
                [entry | {"part": rows["part"][0].as_py(), "number": shard_index}]
            )

    texts = select_texts_with_id(docs)
    total_bytes = estimate_total_bytes(texts)
    # Large tasks get a high token cache hit rate, which avoids most of the encoding work.
    num_partitions = max(
        math.ceil(total_bytes / _TASK_BYTES),
        min(spark.sparkContext.defaultParallelism, 4 * total_bytes // shard_bytes + 1),
    )
    with default_settings(spark, _SMALL_BATCH_CONF):
        entries = materialize(
            texts.repartitionByRange(num_partitions, "doc_id")
            .sortWithinPartitions("doc_id", "text")
            .withColumns({"size": estimate_row_bytes(), "part": F.spark_partition_id()})
            .mapInArrow(write_partition, f"{_MANIFEST_SCHEMA}, part long, number long")
        )
    manifest = add_exclusive_prefix_sum(
        entries, "n_tokens", [], "part", ["number"]
    ).withColumnRenamed("total_before", "start")
    manifest.drop("part", "number").write.mode("append").parquet(
        output_dir.child("manifest").uri
    )
    release(entries)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the shard manifest written by :func:`write_token_shards`."""
    return spark.read.schema(f"{_MANIFEST_SCHEMA}, start long").parquet(
        folder_at(spark, folder).child("manifest").uri
    )


def read_token_shards(
    spark: SparkSession, folder: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start``, ``n_tokens``, and ``ids`` packed as little-endian uint32.

    If ``doc_ids`` is given, only the matching shards are opened and only those documents are decoded.
    The read fails on a checksum mismatch.
    """
    shards_dir = folder_at(spark, folder).child("shards")
    manifest = read_manifest(spark, folder)
    requested_ids = None if doc_ids is None else sorted(doc_ids)
    if requested_ids is not None:
        id_array = F.lit(requested_ids).cast("array<long>")
        id_bounds = (F.col("first_doc_id"), F.col("last_doc_id"))
        manifest = manifest.where(
            F.exists(id_array, lambda doc_id: doc_id.between(*id_bounds))
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with shards_dir.open(entry["file_name"]) as source:
                content = source.read()
            if hashlib.sha256(content).hexdigest() != entry["sha256"]:
                raise ValueError(f"{entry['file_name']} does not match its checksum")
            shard = Shard.from_bytes(content)
            if requested_ids is None:
                spans = zip(*find_runs(shard.offsets[:-1] // _DECODE_BATCH_TOKENS))
            else:
                spans = (
                    (row, 1)
                    for row in np.flatnonzero(np.isin(shard.doc_ids, requested_ids))
                )
            yield from (
                _decode_batch(shard, start_row, num_rows, entry["start"])
                for start_row, num_rows in spans
            )

    num_shards = manifest.count()
    num_partitions = max(
        min(num_shards, spark.sparkContext.defaultParallelism),
        num_shards // _SHARDS_PER_READER,
        1,
    )
    return manifest.repartition(num_partitions).mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _get_array_dtypes(symbol_bytes: int) -> list[str]:
    return ["<i8", "<i8", "<i8", "<u4", "<u4", f"<u{symbol_bytes}", f"<u{symbol_bytes}"]


def _rebatch_by_size(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Regroup rows into tables, emitting each one once its cumulative ``size`` reaches ``target_bytes``."""
    buffered, remaining_bytes = [], target_bytes
    for batch in batches:
        while len(batch):
            split_index = np.searchsorted(
                lengths_to_offsets(batch["size"].to_numpy())[:-1], remaining_bytes
            )
            buffered.append(batch[:split_index])
            remaining_bytes -= pc.sum(buffered[-1]["size"]).as_py()
            batch = batch[split_index:]
            if remaining_bytes <= 0:
                yield pa.Table.from_batches(buffered)
                buffered, remaining_bytes = [], target_bytes
    if buffered:
        yield pa.Table.from_batches(buffered)


def _build_manifest_entry(shard: Shard, content: bytes) -> dict:
    """Build a shard's manifest entry. File names are content-addressed, so task retries are idempotent."""
    checksum = hashlib.sha256(content).hexdigest()
    return {
        "file_name": f"shard-{shard.doc_ids[0]:020d}-{checksum[:16]}.repair",
        "first_doc_id": int(shard.doc_ids[0]),
        "last_doc_id": int(shard.doc_ids[-1]),
        "n_documents": len(shard.doc_ids),
        "n_tokens": int(shard.offsets[-1]),
        "n_rules": len(shard.grammar.rules),
        "size_bytes": len(content),
        "sha256": checksum,
    }


def _decode_batch(
    shard: Shard, start_row: int, num_rows: int, shard_start: int
) -> pa.RecordBatch:
    offsets = shard.offsets[start_row : start_row + num_rows + 1]
    token_ids = shard.grammar.decode(offsets[0], offsets[-1]).astype("<u4", copy=False)
    return pa.record_batch(
        {
            "doc_id": shard.doc_ids[start_row : start_row + num_rows],
            "start": shard_start + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": from_bytes(token_ids, 4 * (offsets - offsets[0])).cast(pa.binary()),
        }
    )
