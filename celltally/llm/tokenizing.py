"""Batch tokenization with a ``tokenizers`` file, caching the token ids of each distinct word."""

import os
import string
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from celltally.llm.words import to_string_array, get_bytes_and_offsets, from_bytes

# Latin-1 letters. They are unchanged by Unicode composition, and each has a single lowercase form.
_PLAIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
# Synthetic text covering the edge cases on which tokenizers differ.
_PROBE_TEXT = f" The  quick,\tbrown\r\nFOX's den... isn't 1,234 (five!) Straße École ΟΔΟΣ 漢字 é {_PLAIN_LETTERS}. "
_MEMORY_BYTES = 32 << 20
_ENCODE_BATCH_SIZE = 1024


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"name the folder of {name}, as an argument or in TOKENIZER_DIR"
        )
    return os.path.join(folder, name)


class Encoder:
    """Batch encoder matching ``Tokenizer.encode(text, add_special_tokens=False)``, without padding or truncation.

    A tokenizer that discards whitespace encodes each word independently of its context, so token ids can be
    cached per word. If it also lowercases and splits on punctuation, words of Latin-1 letters go directly
    to the model, skipping the expensive normalization step. If these optimizations change the token ids of
    a probe text, the encoder falls back to encoding full texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        model_only = Tokenizer(self._tokenizer.model)
        model_only.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        self._stems, self._others = _TokenCache(model_only), _TokenCache(
            self._tokenizer
        )
        added_token_probes = [
            f"a{token} {token}."
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probes = to_string_array(pa.array([_PROBE_TEXT, *added_token_probes]))
        self.by_word = self._by_word(probes).equals(_encode(self._tokenizer, probes))

    def encode(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets of each text, including the final end offset."""
        data, offsets = get_bytes_and_offsets(
            self._by_word(texts) if self.by_word else _encode(self._tokenizer, texts)
        )
        # Arrow's memory pool would otherwise retain memory that later steps cannot use.
        pa.default_memory_pool().release_unused()
        return data.view(np.uint32), offsets // 4

    def _by_word(self, texts: pa.LargeStringArray) -> pa.LargeBinaryArray:
        words, text_offsets = _dictionary_encode_words(texts)
        stems = pc.ascii_rtrim(words.dictionary, string.punctuation)
        is_plain = pc.equal(pc.binary_length(pc.utf8_ltrim(stems, _PLAIN_LETTERS)), 0)
        stem_ids = self._stems.ids(
            pc.if_else(is_plain, pc.utf8_lower(stems), pa.scalar("", pa.large_string()))
        )
        remainder_ids = self._others.ids(
            pc.if_else(
                is_plain,
                pc.utf8_ltrim(words.dictionary, _PLAIN_LETTERS),
                words.dictionary,
            )
        )
        token_ids = pc.binary_join_element_wise(
            stem_ids, remainder_ids, pa.scalar(b"", pa.large_binary())
        )
        data, offsets = get_bytes_and_offsets(token_ids.take(words.indices))
        return from_bytes(data, offsets[text_offsets])


class _TokenCache:
    """Cache of token ids per text piece. Stops growing once full, as frequent pieces are cached by then."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._chunks: list[tuple[pa.LargeStringArray, pa.LargeBinaryArray]] = []

    def ids(self, pieces: pa.LargeStringArray) -> pa.LargeBinaryArray:
        """Return token ids per piece. Cache keys are looked up in the input to avoid a cache-sized hash table."""
        requested = pc.dictionary_encode(pieces)
        cached_pieces = pa.chunked_array(
            [chunk for chunk, _ in self._chunks], pa.large_string()
        )
        cached_ids = pa.chunked_array(
            [chunk for _, chunk in self._chunks], pa.large_binary()
        )
        match_indices = pc.index_in(cached_pieces, requested.dictionary)
        hits = match_indices.drop_null().to_numpy()
        take_indices = np.full(len(requested.dictionary), -1)
        take_indices[hits] = np.arange(len(hits))
        misses = np.flatnonzero(take_indices < 0)
        take_indices[misses] = len(hits) + np.arange(len(misses))

        new_pieces = requested.dictionary.take(misses)
        new_ids = _encode(self._tokenizer, new_pieces)
        if len(new_pieces) and cached_pieces.nbytes + cached_ids.nbytes < _MEMORY_BYTES:
            self._chunks.append((new_pieces, new_ids))
        return pa.concat_arrays(
            [*cached_ids.filter(match_indices.is_valid()).chunks, new_ids]
        ).take(take_indices[requested.indices])


def _dictionary_encode_words(
    texts: pa.LargeStringArray,
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split on whitespace and return the dictionary-encoded words and each text's offset into them."""
    words = pc.ascii_split_whitespace(texts)
    return pc.dictionary_encode(words.flatten()), words.offsets.to_numpy()


def _encode(tokenizer: Tokenizer, texts: pa.LargeStringArray) -> pa.LargeBinaryArray:
    """Return the token ids of each text, packed as uint32."""
    encoded = []
    for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
        encodings = tokenizer.encode_batch_fast(
            texts[start : start + _ENCODE_BATCH_SIZE].to_pylist(),
            add_special_tokens=False,
        )
        encoded.append(
            pa.array(
                [array("I", encoding.ids).tobytes() for encoding in encodings],
                pa.large_binary(),
            )
        )
    return pa.chunked_array(encoded, pa.large_binary()).combine_chunks()
