"""Vectorized word splitting and hashing over the UTF-8 bytes of a batch of texts.

A word is a maximal run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return.
"""

import itertools
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CHUNK_BYTES = 1 << 20


def to_string_array(column: pa.Array | pa.ChunkedArray) -> pa.LargeStringArray:
    """Convert a column to a contiguous string array, replacing nulls with empty strings."""
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    return texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts


def get_bytes_and_offsets(
    values: pa.LargeStringArray | pa.LargeBinaryArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of each value, including the final end offset."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from bytes and offsets; the inverse of :func:`get_bytes_and_offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_text_chunks(texts: pa.LargeStringArray) -> Iterator[pa.LargeStringArray]:
    """Yield chunks of about 1 MiB without splitting any text, so intermediate arrays fit in the CPU cache."""
    starts = get_bytes_and_offsets(texts)[1][:-1]
    boundaries = [0, *(np.flatnonzero(np.diff(starts // _CHUNK_BYTES)) + 1), len(texts)]
    return (texts[start:end] for start, end in itertools.pairwise(boundaries))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the sort indices of hashes, several times faster than ``argsort`` by packing them into the low bits."""
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    approx_order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    return approx_order[np.argsort(hashes[approx_order], kind="stable")]


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


class Words:
    """Flattened words of a batch of texts: ``starts`` and ``ends`` are byte offsets, ``owner`` is the text index."""

    def __init__(self, texts: pa.LargeStringArray):
        self.data, self.text_offsets = get_bytes_and_offsets(texts)
        is_word_byte = (self.data != 0x20) & (self.data - np.uint8(0x09) > 4)
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
        is_boundary[self.text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_segments = np.flatnonzero(is_word_byte[boundaries[:-1]])
        self.starts = boundaries[word_segments]
        self.ends = boundaries[word_segments + 1]
        self.counts = np.diff(np.searchsorted(self.starts, self.text_offsets))
        self.owner = np.repeat(np.arange(len(texts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed by summing the hashes of its 8-byte chunks."""
        lengths = self.ends - self.starts
        chunk_counts = (lengths + 7) >> 3
        chunk_offsets = lengths_to_offsets(chunk_counts)
        byte_offsets = np.repeat(
            self.starts - 8 * chunk_offsets[:-1], chunk_counts
        ) + 8 * np.arange(chunk_offsets[-1])
        remaining = (np.repeat(self.ends, chunk_counts) - byte_offsets).view(np.uint64)
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        chunk_values = uint64_view[byte_offsets] << (64 - 8 * np.minimum(remaining, 8))
        return np.add.reduceat(
            mix64(mix64(chunk_values) + remaining), chunk_offsets[:-1]
        )

    def windows(self, ngram_size: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and hash of every word n-gram that lies within a single text."""
        hashes, span = self.hashes + np.uint64(seed), 1
        while span < ngram_size:
            step = min(span, ngram_size - span)
            hashes = mix64(hashes[:-step]) + hashes[step:]
            span += step
        ngram_starts = np.flatnonzero(
            self.owner[: len(hashes)] == self.owner[ngram_size - 1 :]
        )
        return ngram_starts, hashes[ngram_starts]

    def within_text(self, ngram_starts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Salt n-gram hashes with their text index, so that equal n-grams only match within the same text."""
        return (
            hashes
            + mix64(np.arange(len(self.counts), dtype=np.uint64))[
                self.owner[ngram_starts]
            ]
        )

    def covered(self, ngram_starts: np.ndarray, ngram_size: int) -> np.ndarray:
        """Return a mask of the words covered by the given n-grams. ``ngram_starts`` must be distinct."""
        deltas = np.zeros(len(self.starts) + 1, np.int32)
        deltas[ngram_starts] = 1
        deltas[ngram_starts + ngram_size] -= 1
        return np.cumsum(deltas[:-1], dtype=np.int32) > 0

    def per_text(self, selection: np.ndarray) -> np.ndarray:
        """Count the selected words in each text. ``selection`` is a boolean mask or an index array."""
        return np.bincount(self.owner[selection], minlength=len(self.counts))
