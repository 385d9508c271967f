"""Pack conversations into prefix trees so that shared leading turns are processed once in training.

Sorting conversations by their turns gives a depth-first traversal of a single prefix tree. The sorted rows
are split into packs of bounded size, so even a first turn shared by a third of all conversations is
distributed across many tasks and appears only once per pack.

A pack has one entry per token in ``token_ids``, ``position_ids`` (the token's position within its
conversations), ``loss_mask`` (true for assistant text) and ``loss_weights`` (the number of conversations
sharing the token). ``nodes`` lists the turns depth-first: a token attends to the earlier tokens of its
node, which spans ``[start, end)``, and to the intervals in the node's ``ancestors``. ``conversations`` maps
each ``conv_id`` and ``segment`` to the ``node`` of its last turn.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from celltally.llm.chat_template import ASSISTANT, ChatCodec, unescape
from celltally.llm.corpus import text_or_empty
from celltally.parameters import validate_positive_int

_PACK_SCHEMA = """token_ids array<int>, position_ids array<int>, loss_mask array<boolean>, loss_weights array<int>,
    nodes array<struct<start int, end int, ancestors array<struct<start int, end int>>>>,
    conversations array<struct<conv_id long, segment long, node int>>"""
_UNPACKED_SCHEMA = """conv_id long, segment long, turns array<struct<role string, text string>>,
    loss_text string, formatted string"""

# Duplicate conversations add no tokens, so conversations per pack need a separate limit.
_MAX_CONVERSATIONS = 4096


def pack_prefix_trees(
    conversations: DataFrame,
    ranks_file: str,
    max_tokens: int = 16_384,
    segment_turns: int | None = None,
) -> DataFrame:
    """Tokenize rows of ``conv_id``, ``turn``, ``role`` and ``text`` into packs of at most ``max_tokens`` tokens.

    ``ranks_file`` is a byte-level tiktoken vocabulary. Each conversation is one training sequence: if it
    exceeds ``max_tokens``, it gets an oversized pack and is never truncated. To split very long conversations,
    set ``segment_turns``: each multiple of that turn number starts a new sequence with the next ``segment``.

    Rows are ordered by turn (nulls last), then by role and text; duplicate rows are kept as repeated turns.
    A null role or text is treated as an empty string. Rows with a null ``conv_id`` are dropped.
    """
    ranks = Path(ranks_file).read_bytes()
    token_limit = validate_positive_int(max_tokens, "max_tokens")
    schema = to_arrow_schema(StructType.fromDDL(_PACK_SCHEMA))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = None
        for row in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            tree = tree or _PrefixTree(ChatCodec(ranks), token_limit)
            turns = [(turn["role"], turn["text"]) for turn in row["turns"]]
            while not tree.add(row["conv_id"], row["segment"], turns):
                yield pa.RecordBatch.from_pylist([tree.to_row()], schema)
                tree = _PrefixTree(tree.codec, token_limit)
        if tree:
            yield pa.RecordBatch.from_pylist([tree.to_row()], schema)

    segment_sql = (
        "0L"
        if segment_turns is None
        else f"bigint(turn) DIV {validate_positive_int(segment_turns, 'segment_turns')}"
    )
    message_cols = [text_or_empty(name).alias(name) for name in ("role", "text")]
    turn = F.struct(F.col("turn").isNull(), F.col("turn").cast("long"), *message_cols)
    sort_keys = ["path", "conv_id", "segment"]
    return (
        conversations.where(F.col("conv_id").isNotNull())
        .select(
            F.col("conv_id").cast("long"),
            F.expr(segment_sql).alias("segment"),
            turn.alias("turn"),
        )
        .groupBy("conv_id", "segment")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
        .withColumn(
            "path",
            F.transform("turns", lambda turn: F.xxhash64(turn["role"], turn["text"])),
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("path")
        .mapInArrow(pack_partition, _PACK_SCHEMA)
    )


def unpack_conversations(packs: DataFrame, ranks_file: str) -> DataFrame:
    """Reconstruct each conversation from the tokens that its last token attends to.

    The result has ``conv_id``, ``segment``, ``turns`` (role and text), ``loss_text`` (all text selected by the
    loss mask, unescaped) and ``formatted`` (the sequence with the chat template applied).
    """
    ranks = Path(ranks_file).read_bytes()
    schema = to_arrow_schema(StructType.fromDDL(_UNPACKED_SCHEMA))

    def unpack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = None
        for pack in (pack for batch in batches for pack in batch.to_struct_array()):
            codec = codec or ChatCodec(ranks)
            yield pa.RecordBatch.from_pylist(list(_decode_pack(pack, codec)), schema)

    return packs.select("token_ids", "loss_mask", "nodes", "conversations").mapInArrow(
        unpack_partition, _UNPACKED_SCHEMA
    )


def _decode_pack(pack: pa.StructScalar, codec: ChatCodec) -> Iterator[dict]:
    ids, loss_mask = (
        pack[name].values.to_numpy(zero_copy_only=False)
        for name in ("token_ids", "loss_mask")
    )
    nodes = pack["nodes"].as_py()
    for conversation in pack["conversations"].as_py():
        last_node = nodes[conversation["node"]]
        indices = np.concatenate(
            [
                np.arange(span["start"], span["end"])
                for span in [*last_node["ancestors"], last_node]
            ]
        )
        yield conversation | {
            "turns": list(codec.turns(ids[indices])),
            "loss_text": unescape(codec.formatted(ids[indices[loss_mask[indices]]])),
            "formatted": codec.formatted(ids[indices]),
        }


@dataclass
class _PrefixTreeNode:
    turn: tuple[str, str]
    ids: list[int]
    index: int
    start: int
    ancestors: list[tuple[int, int]]
    uses: int = 0

    @property
    def end(self) -> int:
        return self.start + len(self.ids)

    def lineage(self) -> list[tuple[int, int]]:
        """Return the token intervals of the ancestors and this node, merging adjacent intervals."""
        if self.ancestors and self.ancestors[-1][1] == self.start:
            return [*self.ancestors[:-1], (self.ancestors[-1][0], self.end)]
        return [*self.ancestors, (self.start, self.end)]


class _PrefixTree:
    """Builder for one pack. Input is sorted, so a new conversation shares its longest prefix with the previous one."""

    def __init__(self, codec: ChatCodec, max_tokens: int):
        self.codec = codec
        self._max_tokens = max_tokens
        self._size = 0
        self._nodes: list[_PrefixTreeNode] = []
        self._path: list[_PrefixTreeNode] = []
        self._conversations: list[tuple[int, int, int]] = []

    def add(self, conv_id: int, segment: int, turns: list[tuple[str, str]]) -> bool:
        """Add a conversation if it fits and return whether it was added. An empty tree accepts any size."""
        prefix_len = 0
        while (
            prefix_len < min(len(turns), len(self._path))
            and self._path[prefix_len].turn == turns[prefix_len]
        ):
            prefix_len += 1
        encoded_suffix = [self.codec.encode(*turn) for turn in turns[prefix_len:]]
        exceeds_token_limit = (
            encoded_suffix
            and self._size + sum(map(len, encoded_suffix)) > self._max_tokens
        )
        if self._conversations and (
            exceeds_token_limit or len(self._conversations) == _MAX_CONVERSATIONS
        ):
            return False
        del self._path[prefix_len:]
        for turn, ids in zip(turns[prefix_len:], encoded_suffix):
            node = _PrefixTreeNode(
                turn,
                ids,
                len(self._nodes),
                self._size,
                self._path[-1].lineage() if self._path else [],
            )
            self._nodes.append(node)
            self._path.append(node)
            self._size = node.end
        for node in self._path:
            node.uses += 1
        self._conversations.append((conv_id, segment, self._path[-1].index))
        return True

    def to_row(self) -> dict:
        ids, positions, weights = (np.zeros(self._size, np.int32) for _ in range(3))
        for node in self._nodes:
            ids[node.start : node.end] = node.ids
            position_offset = sum(end - start for start, end in node.ancestors)
            positions[node.start : node.end] = position_offset + np.arange(
                len(node.ids)
            )
            if node.turn[0] == ASSISTANT:
                weights[node.start + 1 : node.end - 1] = node.uses
        return {
            "token_ids": ids,
            "position_ids": positions,
            "loss_mask": weights > 0,
            "loss_weights": weights,
            "nodes": [(node.start, node.end, node.ancestors) for node in self._nodes],
            "conversations": self._conversations,
        }
