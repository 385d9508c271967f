"""Synthetic test documents and pure-Python reference implementations of the operators."""

import random
import re
from fractions import Fraction

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import data_dir

# Column names the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "block digest id key size words lines numbers line_number tokens rarity n_words n_tokens kept verdict "
    "spans part domain epoch form position path turns segment quality_score item_id"
).split()

# Null, empty and blank texts, every kind of whitespace, and UTF-8 characters of one to four bytes.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "a\x0bb\x0cc\rd\te\nf",
    "no\u00a0break \x00 \x1c é 漢字 😀",
    "\n\nlate start\n",
]


def make_documents(
    spark: SparkSession, rows: list[tuple], **extra_columns: pa.DataType
) -> DataFrame:
    """Build a multi-partition DataFrame with ``doc_id``, ``text``, any extra columns and :data:`CONFLICTING_COLUMNS`."""
    return table(
        spark, rows, {"doc_id": pa.int64(), "text": pa.string()} | extra_columns
    )


def table(
    spark: SparkSession, rows: list[tuple], schema: dict[str, pa.DataType]
) -> DataFrame:
    """Build a DataFrame like :func:`make_documents`, but with an arbitrary schema."""
    arrays = {
        name: pa.array([row[index] for row in rows], dtype)
        for index, (name, dtype) in enumerate(schema.items())
    }
    conflicting_arrays = {
        name: pa.array(["extra"] * len(rows), pa.string())
        for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(arrays | conflicting_arrays)).repartition(3)


def load_generated_rows(table_name: str) -> list[dict]:
    """Load a generated table as a list of dicts."""
    return pq.read_table(f"{data_dir('sf0.01')}/{table_name}.parquet").to_pylist()


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng: random.Random, count: int) -> list[str]:
    """Generate random pronounceable pseudo-words."""
    return [
        "".join(rng.choice("bdfgklmnprstvz") + rng.choice("aeiou") for _ in range(3))
        for _ in range(count)
    ]


def generate_prose(rng: random.Random, sentence_count: int) -> str:
    """Generate English-like sentences filled with random pseudo-words."""
    return " ".join(
        "The {} of {} and {} is {} in a {}.".format(*generate_words(rng, 5))
        for _ in range(sentence_count)
    )


def apply_random_edits(
    rng: random.Random, words: list[str], edit_count: int
) -> list[str]:
    """Return a copy of ``words`` with up to ``edit_count`` random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(edit_count):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randrange(2)] = generate_words(rng, rng.randrange(2))
    return words


def meets_jaccard_threshold(left: set, right: set, threshold: float) -> bool:
    """Return whether the sets are non-empty and their Jaccard similarity is at least ``threshold``."""
    return bool(left) and len(left & right) >= Fraction(str(threshold)) * len(
        left | right
    )


def reference_connected_components(nodes, edges) -> dict:
    """Compute connected components by minimum label propagation."""
    labels = {node: node for node in nodes}
    while mismatched_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in mismatched_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def uses_python(df: DataFrame) -> bool:
    """Return whether the physical plan runs Python code on the executors."""
    return bool(
        re.search(
            "Python|InArrow|InPandas",
            df._jdf.queryExecution().executedPlan().toString(),
        )
    )
