"""Tests for secret detection. All credentials here are fake, and most are randomly generated."""

import hashlib
import random
import re
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from celltally.llm import queries
from celltally.llm.secret_scan import find_secrets, measure_randomness
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    load_generated_rows,
    uses_python,
)
from tests.support import to_multiset

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
BASE62 = string.digits + string.ascii_letters
ALPHABETS = {
    "upper hex": "0123456789ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "base62": BASE62,
}


def find_pattern_spans(text: str | None, whole: bool = False) -> tuple:
    spans = []
    for kind, pattern, group, min_length in SECRET_PATTERNS:
        matches = re.finditer(pattern, text or "")
        spans += [
            (kind, *match.span(0 if whole else group))
            for match in matches
            if len(match[group]) >= min_length
        ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def find_random_spans(spark, texts: list[str]) -> list[list[tuple]]:
    rows = (
        find_secrets(make_documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    return [[span[1:] for span in row.spans if span.kind == "random"] for row in rows]


def test_pattern_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    parts = [
        "token",
        "API_key",
        "PassWD",
        "ſecret",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "\n",
        "😀",
    ]
    parts += ["AKIA", "X7" * 8, "0af" * 4, "."]
    texts = [
        *EDGE_CASE_TEXTS,
        "token=token = abcdefgh",
        *("".join(rng.choices(parts, k=60)) for _ in range(400)),
    ]
    rows = [
        *enumerate([*texts, "😀 token=abcdef " * 20_000 + "a" * 100_000]),
        (None, texts[9]),
        (9, texts[9]),
    ]
    result = find_secrets(make_documents(spark, rows)).collect()
    actual = [
        (row.doc_id, tuple(tuple(span) for span in row.spans if span.kind != "random"))
        for row in result
    ]
    assert to_multiset(actual) == to_multiset(
        [(doc_id, find_pattern_spans(text)) for doc_id, text in rows]
    )


@pytest.mark.parametrize("encoding", ALPHABETS)
def test_random_string_statistics_are_standard_normal(spark, encoding):
    rng = random.Random(1)
    rows = [
        (doc_id, "".join(rng.choices(ALPHABETS[encoding], k=64)))
        for doc_id in range(1000)
    ]
    stats = (
        make_documents(spark, rows)
        .select(measure_randomness(F.col("text")).alias("tests"))
        .select("tests.*")
        .toPandas()
    )
    assert set(stats.pop("encoding")) == {encoding}
    assert [*stats.mean(), *stats.std()] == pytest.approx([0, 0, 0, 1, 1, 1], abs=0.12)


def test_random_key_recall_meets_minimum_for_key_length(spark):
    rng = random.Random(2)
    alphabets = [*ALPHABETS.values(), BASE62 + "+/", BASE62 + "-_"] * 60
    for length, min_recall in [(24, 0.85), (40, 0.98)]:
        spans = find_random_spans(
            spark,
            [
                f"é {''.join(rng.choices(alphabet, k=length))}."
                for alphabet in alphabets
            ],
        )
        assert (
            np.mean([doc_spans == [(2, 2 + length)] for doc_spans in spans])
            > min_recall
        )


def test_long_words_identifiers_and_patterns_are_not_flagged(spark):
    non_secrets = """
        Donaudampfschifffahrtsgesellschaft antidisestablishmentarianism INTERNATIONALISATIONS getElementsByClassName
        AbstractSingletonProxyFactoryBean ArrayIndexOutOfBoundsException test_that_utf8_names_survive_a_copy
        /usr/local/share/doc/python3 00000000000000000000000 2025-06-01-2025-06-30 ---------------------------
        X1X1X1X1X1X1X1X1X1X1X1X1X1X1 abcdefghijklmnopqrstuvwxyz0123456789 MAX_CONNECTIONS_PER_HOST
    """.split()
    assert [
        text
        for text, spans in zip(non_secrets, find_random_spans(spark, non_secrets))
        if spans
    ] == []


def test_many_non_secret_candidates_raise_detection_threshold_for_short_keys(spark):
    rng = random.Random(3)
    keys = ["".join(rng.choices(BASE62, k=20)) for _ in range(60)]
    isolated_spans = find_random_spans(spark, keys)
    padded_spans = find_random_spans(
        spark, [key + " antidisestablishmentarianism" * 50 for key in keys]
    )
    assert all(
        isolated or not padded for isolated, padded in zip(isolated_spans, padded_spans)
    )
    assert sum(map(len, padded_spans)) < sum(map(len, isolated_spans))


def test_empty_input_returns_no_secrets(spark):
    assert find_secrets(make_documents(spark, [])).collect() == []


def test_secret_spans_query_matches_reference_without_python_udfs(
    spark, generated_tables
):
    expected = []
    for row in load_generated_rows("documents"):
        spans = find_pattern_spans(row["text"], whole=True)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    result = queries.secret_spans(spark, generated_tables)
    assert to_multiset(result) == to_multiset(expected)
    assert not uses_python(result)


def test_secret_spans_query_reports_full_assignment_but_filters_by_value_length(
    spark, tmp_path
):
    rows = [(1, f'😀 Token = "{"a" * 24}" password=short api_key:abcdef'), (2, None)]
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = queries.secret_spans(spark, str(tmp_path)).drop("base_sha256")
    assert to_multiset(result) == to_multiset(
        [(1, 2, 0, 1, "assign:2:35,hex:11:35,assign:52:66"), (2, 0, 0, 0, "")]
    )
