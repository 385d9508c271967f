"""Remove passages that occur more than once in the corpus.

Most word windows are unique, and shuffling a fingerprint for each would move several times the corpus
size. A count-min sketch first filters out windows that are definitely unique. It never underestimates,
so there are no false negatives. The remaining candidates are grouped exactly by 128-bit fingerprint
to eliminate the sketch's false positives.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltally.llm.corpus import (
    BLOCK_BYTES,
    assign_block,
    compute_num_partitions,
    select_texts,
    estimate_total_bytes,
)
from celltally.llm.count_min import CountMin
from celltally.llm.words import Words, to_string_array, from_bytes, lengths_to_offsets
from celltally.parameters import validate_positive_int


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 35, sketch: CountMin | None = None
) -> DataFrame:
    """Remove every word covered by a window that is duplicated within or across documents.

    All occurrences are removed, including the first, and duplicates are detected on the original input.
    Returns one row per input row: ``doc_id``, ``text`` (without the removed words and their trailing
    whitespace), ``n_words`` (before removal) and ``n_removed``. ``sketch`` affects only performance.

    Null text is treated as empty, and texts shorter than a window are unchanged. Texts are never truncated.
    Ids are passed through and may be null; duplicate rows count as repeats of each other.
    """
    window_size = validate_positive_int(window_words, "window_words")
    texts = select_texts(docs)
    total_bytes = estimate_total_bytes(texts)
    sketch = sketch or CountMin.for_corpus(docs.sparkSession, total_bytes)
    # All three passes group the texts by the same key, so they share one shuffle.
    texts = texts.withColumn(
        "block",
        assign_block(
            compute_num_partitions(docs.sparkSession, total_bytes, BLOCK_BYTES),
            "doc_id",
            "text",
        ),
    )

    def hash_windows(block: pa.Table) -> np.ndarray:
        return Words(to_string_array(block["text"])).windows(window_size)[1]

    def fingerprint_candidates(block: pa.Table, block_estimates: pa.Table) -> pa.Table:
        words = Words(to_string_array(block["text"]))
        high = words.windows(window_size)[1]
        low = words.windows(window_size, seed=1)[1]
        candidates = np.flatnonzero(sketch.look_up(high, block_estimates) > 1)
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(candidates)),
                "high": high[candidates].view(np.int64),
                "low": low[candidates].view(np.int64),
            }
        )

    def deduplicate_block(block: pa.Table, lookup_table: pa.Table) -> pa.Table:
        words = Words(to_string_array(block["text"]))
        window_starts, hashes = words.windows(window_size)
        candidates = np.flatnonzero(sketch.look_up(hashes, lookup_table) > 1)
        is_false_positive = np.isin(
            hashes[candidates].view(np.int64),
            lookup_table["high"].drop_null().to_numpy(),
        )
        removal_mask = words.covered(
            window_starts[candidates[~is_false_positive]], window_size
        )
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "text": _remove_words(words, removal_mask),
                "n_words": words.counts,
                "n_removed": words.per_text(removal_mask),
            }
        )

    estimates = sketch.estimate(texts, hash_windows)
    # Shuffle only the few false positives back to their blocks, so a very frequent passage is never a join key.
    false_positives = (
        texts.groupBy("block")
        .cogroup(estimates.groupBy("block"))
        .applyInArrow(fingerprint_candidates, "block long, high long, low long")
        .groupBy("high", "low")
        .agg(F.count("*").alias("occurrences"), F.min("block").alias("block"))
        .where("occurrences = 1")
        .select("block", "high")
    )
    return (
        texts.groupBy("block")
        .cogroup(
            estimates.unionByName(false_positives, allowMissingColumns=True).groupBy(
                "block"
            )
        )
        .applyInArrow(
            deduplicate_block, "doc_id long, text string, n_words long, n_removed long"
        )
    )


def _remove_words(words: Words, removal_mask: np.ndarray) -> pa.StringArray:
    """Return the texts with each masked word removed, up to the start of the next word or the end of its text."""
    removed_indices = np.flatnonzero(removal_mask)
    starts = words.starts[removed_indices]
    text_indices = words.owner[removed_indices]
    ends = np.minimum(
        np.append(words.starts, len(words.data))[removed_indices + 1],
        words.text_offsets[text_indices + 1],
    )
    deltas = np.zeros(len(words.data) + 1, np.int8)
    deltas[starts] = 1
    deltas[ends] -= 1
    offset_shifts = lengths_to_offsets(ends - starts)[
        np.searchsorted(starts, words.text_offsets)
    ]
    remaining_bytes = words.data[np.cumsum(deltas[:-1], dtype=np.int8) == 0]
    return from_bytes(remaining_bytes, words.text_offsets - offset_shifts).cast(
        pa.string()
    )
