"""Tests that tokenization, grammar compression and shard files reproduce the `tokenizers` library's IDs exactly."""

import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from celltally.llm import queries
from celltally.llm.grammar import Grammar
from celltally.llm.token_shards import Shard, read_token_shards, write_token_shards
from celltally.llm.tokenizing import Encoder, resolve_vocabulary_path
from celltally.llm.words import to_string_array
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    load_generated_rows,
    generate_prose,
)
from tests.support import to_multiset


def reference_stored_rows(rows: list[tuple]) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(queries.TEXT_VOCABULARY))
    rows = sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    expected, offset = [], 0
    encodings = tokenizer.encode_batch(
        [text for _, text in rows], add_special_tokens=False
    )
    for (doc_id, _), encoding in zip(rows, encodings):
        ids = np.array([*encoding.ids, 1], "<u4")
        expected.append((doc_id, offset, len(ids), ids.tobytes()))
        offset += len(ids)
    return expected


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 4), max_size=6), st.integers(1, 300)),
        max_size=12,
    ),
    st.data(),
)
def test_grammar_decodes_any_range_to_original_ids(phrases, data):
    ids = np.array(
        [token for phrase, repeats in phrases for token in phrase * repeats], np.uint32
    )
    start, end = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    grammar = Grammar.of(ids)
    assert np.array_equal(grammar.decode(0, len(ids)), ids)
    assert np.array_equal(grammar.decode(start, end), ids[start:end])


@pytest.mark.parametrize(("vocabulary", "symbol_bytes"), [(500, 2), (50_000, 4)])
def test_repeated_sequences_compress_and_round_trip_through_shard_format(
    vocabulary, symbol_bytes
):
    rng = np.random.default_rng(0)
    ids = np.concatenate(
        [rng.permutation(vocabulary), np.tile(rng.integers(vocabulary, size=700), 300)]
    ).astype("u4")
    shard = Shard.from_bytes(
        Shard(np.array([7]), np.array([0, len(ids)]), Grammar.of(ids)).to_bytes()
    )
    assert shard.grammar.sequence.itemsize == symbol_bytes
    assert len(shard.grammar.sequence) < vocabulary + 4000
    for start in rng.integers(len(ids) - 900, size=30):
        assert np.array_equal(
            shard.grammar.decode(start, start + 900), ids[start : start + 900]
        )


@pytest.mark.parametrize(
    ("name", "by_word"), [(queries.TEXT_VOCABULARY, True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_tokenizer(name, by_word, monkeypatch):
    monkeypatch.setattr("celltally.llm.tokenizing._MEMORY_BYTES", 100_000)
    rng = random.Random(1)
    path = resolve_vocabulary_path(name)
    parts = [
        *"aZßÉÿ×İΣσµ9٣.,'!<|> \t\n\x00\x1c\x85\xa0\u0301\u2028漢😀",
        " ",
        " ",
        "'s",
        "'ll",
        "word",
        "<|endoftext|>",
    ]
    encoder = Encoder(Path(path).read_text())
    tokenizer = Tokenizer.from_file(path)
    assert encoder.by_word == by_word
    for _ in range(4):
        texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(800)]
        ids, offsets = encoder.encode(to_string_array(pa.array(texts)))
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_shards_round_trip_in_order_support_lookup_and_detect_corruption(
    spark, tmp_path
):
    rng = random.Random(2)
    tokenizer_file = resolve_vocabulary_path(queries.TEXT_VOCABULARY)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(rng, rng.randrange(20)) for _ in range(150)),
        generate_prose(rng, 8000),
    ]
    rows = [
        *zip(rng.sample(range(-500, 500), len(texts)), texts),
        (900, "b"),
        (900, "a"),
        (900, "a"),
        (None, "x"),
    ]
    manifest = write_token_shards(
        make_documents(spark, rows),
        str(tmp_path),
        tokenizer_file,
        1,
        shard_text_bytes=5000,
    )
    expected = reference_stored_rows(rows)
    assert manifest.count() > 10
    assert to_multiset(read_token_shards(spark, str(tmp_path))) == to_multiset(expected)
    lookup_ids = {rows[20][0], 900, 12345}
    assert to_multiset(
        read_token_shards(spark, str(tmp_path), lookup_ids)
    ) == to_multiset([row for row in expected if row[0] in lookup_ids])
    with pytest.raises(FileExistsError):
        write_token_shards(
            make_documents(spark, rows), str(tmp_path), tokenizer_file, 1
        )

    corrupt_shard = next((tmp_path / "shards").iterdir())
    corrupt_shard.write_bytes(corrupt_shard.read_bytes()[:-1])
    with pytest.raises(PythonException, match="checksum"):
        read_token_shards(spark, str(tmp_path)).collect()


def test_empty_input_produces_no_shards(spark):
    assert queries.token_digests(make_documents(spark, [])).collect() == []


def test_stored_tokens_query_matches_reference_checksums(spark, generated_tables):
    expected = reference_stored_rows(
        [(row["doc_id"], row["text"]) for row in load_generated_rows("documents")]
    )
    digests = [(*row[:3], zlib.crc32(row[3])) for row in expected]
    assert to_multiset(queries.stored_tokens(spark, generated_tables)) == to_multiset(
        digests
    )
