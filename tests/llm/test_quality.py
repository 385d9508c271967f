"""Tests for the quality rule cascade, the weakly supervised classifier and their shared text statistics."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from celltally.llm import queries
from celltally.llm.measures import Measures
from celltally.llm.quality_classifier import LabelModel, train
from celltally.llm.quality_rules import (
    QualityRule,
    find_first_rejection,
    apply_rules,
    keep_passing,
    order_rules,
)
from celltally.llm.words import to_string_array
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    load_generated_rows,
    generate_words,
    generate_prose,
    split_words,
)
from tests.support import to_multiset

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_for_edge_case_long_and_duplicate_rows(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(
            rng.choices(["a", "b", "é#", " ", " ", "\n", "\r\n"], k=rng.randrange(300))
        )
        for _ in range(200)
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *random_texts, generate_prose(rng, 50_000)]),
        (None, "x\nx\n \n \nx "),
        (3, "one"),
    ]
    result = apply_rules(make_documents(spark, rows), report=COUNT_COLUMNS).select(
        "doc_id", *COUNT_COLUMNS
    )
    assert to_multiset(result) == to_multiset(
        [(doc_id, *reference_counts(text)) for doc_id, text in rows]
    )


def test_rules_reject_low_quality_text_and_preserve_passing_rows(spark):
    rng = random.Random(1)
    repeated_phrase = generate_words(rng, 5)
    # Synthetic low-quality texts, keyed by the rule that should reject each one.
    texts_by_rule = {
        "too_short": "Only these few words.",
        "repeated_words": " ".join(
            repeated_phrase + generate_words(rng, 39) + repeated_phrase
        ),
        "repeated_lines": generate_prose(rng, 20) + "\nmenu" * 7,
        "short_words": " ".join("abcdefghijklmnop"),
        "long_words": " ".join(word * 3 for word in generate_words(rng, 20)),
        "symbols": " | ".join(generate_words(rng, 20)),
        "punctuation": "!!!! ".join(generate_words(rng, 20)),
        "shouting": generate_prose(rng, 5).upper(),
        "insults": generate_prose(rng, 5) + " Stupid, pathetic loser!",
    }
    text_at_threshold = " ".join(
        repeated_phrase + generate_words(rng, 40) + repeated_phrase
    )
    docs = make_documents(
        spark,
        [
            *enumerate(texts_by_rule.values()),
            (100, generate_prose(rng, 1)),
            (101, text_at_threshold),
        ],
    )
    assert dict(
        apply_rules(docs).where("NOT kept").select("doc_id", "rejected_by").collect()
    ) == dict(enumerate(texts_by_rule))
    assert to_multiset(keep_passing(docs)) == to_multiset(docs.where("doc_id >= 100"))


def test_rules_are_ordered_by_marginal_rejections_per_cost(spark):
    def with_cpu_cost(iterations: int, predicate):
        return lambda measures: predicate(measures) & (sum(range(iterations)) >= 0)

    rules = [
        QualityRule(
            "idle", with_cpu_cost(2_000_000, lambda measures: measures.n_words < 0)
        ),
        QualityRule(
            "slow", with_cpu_cost(2_000_000, lambda measures: measures.n_words > 40)
        ),
        QualityRule(
            "covered", with_cpu_cost(100_000, lambda measures: measures.n_words < 5)
        ),
        QualityRule(
            "quick", with_cpu_cost(100_000, lambda measures: measures.n_words < 40)
        ),
    ]
    docs = make_documents(
        spark, [(n_words, "word " * n_words) for n_words in range(100)]
    )
    assert [rule.name for rule in order_rules(docs, rules)] == [
        "quick",
        "slow",
        "covered",
        "idle",
    ]


def test_later_rules_skip_already_rejected_texts():
    seen_texts = []

    def spy_predicate(measures: Measures) -> np.ndarray:
        seen_texts.extend(measures.texts.to_pylist())
        return measures.n_words > 2

    rules = [
        QualityRule("short", lambda measures: measures.n_words < 2),
        QualityRule("long", spy_predicate),
    ]
    rejected_by = find_first_rejection(
        Measures(to_string_array(pa.array(["a b c", "a", "a b"]))), rules
    )
    assert (rejected_by.to_pylist(), seen_texts) == (
        ["long", "short", None],
        ["a b c", "a b"],
    )


def test_quality_query_agrees_with_reference_counts_and_labels(spark, generated_tables):
    result = {
        row.doc_id: row
        for row in queries.quality_verdicts(spark, generated_tables).collect()
    }
    assert {doc_id: row[1:6] for doc_id, row in result.items()} == {
        row["doc_id"]: reference_counts(row["text"])
        for row in load_generated_rows("documents")
    }
    assert not any(row.kept and row.base_failed for row in result.values())
    labels = load_generated_rows("labels")
    assert (
        np.mean(
            [
                result[row["doc_id"]].kept
                for row in labels
                if row["quality"] and not row["toxic"]
            ]
        )
        > 0.95
    )
    assert (
        np.mean([result[row["doc_id"]].kept for row in labels if not row["quality"]])
        < 0.05
    )


def test_expectation_maximisation_recovers_simulated_labeller_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.35])
    true_labels = np.where(rng.random(50_000) < 0.7, 1, -1)[:, None]
    votes = np.where(
        rng.random((50_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((50_000, 5)) < 0.6)
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert [model.prior, *model.accuracies] == pytest.approx(
        [0.7, *accuracies], abs=0.02
    )


def test_classifier_agrees_with_labels_on_held_out_documents(spark, generated_tables):
    docs = spark.read.parquet(f"{generated_tables}/documents.parquet")
    labels = spark.read.parquet(f"{generated_tables}/labels.parquet")
    predictions = (
        train(docs.join(labels, "doc_id", "left_anti"))
        .score(docs)
        .join(labels, "doc_id")
        .collect()
    )
    assert np.mean([row.kept for row in predictions if row.quality]) > 0.97
    assert np.mean([row.kept for row in predictions if not row.quality]) < 0.1


def test_classifier_scores_all_edge_case_rows(spark):
    rng = random.Random(2)
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(generate_prose(rng, 8) for _ in range(30)),
                generate_prose(rng, 30_000),
            ]
        )
    ]
    docs = make_documents(spark, [*rows, rows[10], (None, rows[10][1])])
    scores = train(docs, max_training_docs=20).score(docs).collect()
    assert len(scores) == len(rows) + 2
    assert {row.quality_score for row in scores if row.doc_id in (0, 1, 2)} == {0}
    assert len({row.quality_score for row in scores if row.doc_id in (10, None)}) == 1
    assert all(
        row.kept
        for row in scores
        if row.doc_id is None or row.doc_id >= len(EDGE_CASE_TEXTS)
    )


def test_empty_input_returns_no_rows(spark):
    docs = make_documents(spark, [])
    assert apply_rules(docs).collect() == train(docs).score(docs).collect() == []
