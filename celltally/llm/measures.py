"""Text quality metrics for a batch of texts. Each metric is computed lazily and cached."""

import string
from collections.abc import Iterable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from celltally.llm.vocabulary import FUNCTION_WORDS
from celltally.llm.words import (
    Words,
    to_string_array,
    get_bytes_and_offsets,
    find_runs,
    argsort_hashes,
)

_REPEAT_WINDOW = 5
_SYMBOLS = b"#*$%&|<>"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


class Measures:
    """Quality metrics for a batch. Each public metric is an integer array with one element per text."""

    def __init__(self, texts: pa.LargeStringArray):
        self.texts = texts

    def subset(self, mask: np.ndarray) -> "Measures":
        """Return the measures for the texts selected by ``mask``, reusing any cached metrics."""
        filtered = Measures(self.texts.filter(mask))
        vars(filtered).update(
            {
                name: cached[mask]
                for name, cached in vars(self).items()
                if isinstance(cached, np.ndarray)
            }
        )
        return filtered

    def count_words(self, vocabulary: Iterable[str]) -> np.ndarray:
        """Count the words found in a lowercase ``vocabulary``, ignoring case and leading or trailing punctuation."""
        words, text_indices = self._bare_words
        in_vocabulary = pc.is_in(
            words, to_string_array(pa.array(vocabulary, pa.string()))
        ).to_numpy(zero_copy_only=False)
        return np.bincount(text_indices[in_vocabulary], minlength=len(self.texts))

    @cached_property
    def n_words(self) -> np.ndarray:
        """Number of words."""
        return self._words.counts

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Total number of Unicode code points in words."""
        return np.diff(get_bytes_and_offsets(self.texts)[1]) - self._count_bytes(
            string.whitespace.encode() + _CONTINUATION_BYTES
        )

    @cached_property
    def n_symbols(self) -> np.ndarray:
        """Number of markup and decorative symbols."""
        return self._count_bytes(_SYMBOLS)

    @cached_property
    def n_punctuation(self) -> np.ndarray:
        """Number of ASCII punctuation characters, including symbols."""
        return self._count_bytes(string.punctuation.encode())

    @cached_property
    def n_capitals(self) -> np.ndarray:
        """Number of uppercase ASCII letters."""
        return self._count_bytes(string.ascii_uppercase.encode())

    @cached_property
    def n_function_words(self) -> np.ndarray:
        """Number of function words, such as articles and prepositions."""
        return self.count_words(FUNCTION_WORDS)

    @cached_property
    def n_sentences(self) -> np.ndarray:
        """Number of sentences, counted as words ending in a full stop or question mark."""
        words = self._words
        return words.per_text(np.isin(words.data[words.ends - 1], list(b".?")))

    @cached_property
    def n_distinct_words(self) -> np.ndarray:
        """Number of distinct words."""
        words = self._words
        text_scoped_hashes = words.within_text(*words.windows(1))
        order = argsort_hashes(text_scoped_hashes)
        return words.per_text(order[find_runs(text_scoped_hashes[order])[0]])

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Number of words covered by 5-grams that repeat within the text, including the first occurrence."""
        words = self._words
        window_starts, hashes = words.windows(_REPEAT_WINDOW)
        text_scoped_hashes = words.within_text(window_starts, hashes)
        order = argsort_hashes(text_scoped_hashes)
        _, run_lengths = find_runs(text_scoped_hashes[order])
        repeated_indices = order[np.repeat(run_lengths > 1, run_lengths)]
        return words.per_text(
            words.covered(window_starts[repeated_indices], _REPEAT_WINDOW)
        )

    @cached_property
    def n_lines(self) -> np.ndarray:
        """Number of non-blank lines, split on line feeds."""
        return np.bincount(self._lines >> 32, minlength=len(self.texts))

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Number of non-blank lines that exactly duplicate an earlier line in the same text."""
        lines = np.sort(self._lines)
        return np.bincount(
            lines[1:][lines[1:] == lines[:-1]] >> 32, minlength=len(self.texts)
        )

    @cached_property
    def _words(self) -> Words:
        return Words(self.texts)

    @cached_property
    def _bare_words(self) -> tuple[pa.Array, np.ndarray]:
        words = pc.ascii_split_whitespace(pc.utf8_lower(self.texts))
        return (
            pc.ascii_trim(words.flatten(), string.punctuation),
            pc.list_parent_indices(words).to_numpy(),
        )

    @property
    def _lines(self) -> np.ndarray:
        """One integer per non-blank line: text index in the high 32 bits, dictionary-encoded content in the low 32."""
        lines = pc.split_pattern(self.texts, "\n")
        has_word = (
            pc.binary_length(pc.ascii_trim_whitespace(lines.flatten())).to_numpy() > 0
        )
        content_codes = pc.dictionary_encode(lines.flatten()).indices.to_numpy()
        return (pc.list_parent_indices(lines).to_numpy() << 32 | content_codes)[
            has_word
        ]

    def _count_bytes(self, target_bytes: bytes) -> np.ndarray:
        data, offsets = get_bytes_and_offsets(self.texts)
        mask = data.tobytes().translate(
            bytes(value in target_bytes for value in range(256))
        )
        return np.diff(
            np.searchsorted(np.flatnonzero(np.frombuffer(mask, bool)), offsets)
        )
