"""Tests for detecting benchmark contamination in documents. All questions are synthetic."""

import random

import pyarrow as pa

from celltally.llm import queries
from celltally.llm.decontamination import find_benchmark_matches, contamination_report
from celltally.storage import scratch
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    load_generated_rows,
    generate_prose,
    table,
    uses_python,
)

QUESTION_TEMPLATE = (
    "{0} walks {3} {5} to the market and {1} walks {4} {5} to the mill. Later {0} carries {3} baskets "
    "back for {1}. How far does {2} walk if {2} follows both paths?"
)
ORIGINAL = QUESTION_TEMPLATE.format("Anna", "Bert", "Cleo", 3, 12, "miles")
NUMBERS = " ".join(map(str, range(100, 120)))


def make_benchmark(spark, rows):
    return table(spark, rows, {"item_id": pa.int64(), "text": pa.string()})


def test_detects_copies_and_consistent_variants_with_and_without_broadcast(
    spark, monkeypatch
):
    rng = random.Random(0)
    inconsistent_variant = (
        "Ida walks 1 mile to the market and Ida walks 1 km to the mill. Later Jon carries 7 baskets "
        "back for Kim. How far does Lou walk if Max follows both paths?"
    )
    copies = [
        ORIGINAL,
        ORIGINAL.upper(),
        ORIGINAL.title(),
        ORIGINAL.lower().replace(".", "\n"),
        ORIGINAL[:80],
        NUMBERS,
    ]
    variants = [
        QUESTION_TEMPLATE.format("Émile", "Yusuf", "Zoe", "seven", "1,250.5", "meters")
    ]
    uncontaminated = [
        inconsistent_variant,
        " ".join(map(str, range(500, 520))),
        ORIGINAL[:42],
    ]
    texts = [
        f"{generate_prose(rng, 3)} {text} {generate_prose(rng, 2)}"
        for text in copies + variants + uncontaminated
    ]
    texts[0] = f"{generate_prose(rng, 20_000)} {ORIGINAL}"
    rows = [*enumerate([*texts, *EDGE_CASE_TEXTS]), (1, texts[1]), (None, ORIGINAL)]
    items = make_benchmark(
        spark,
        [(1, ORIGINAL), (1, ORIGINAL), (None, NUMBERS), (3, None), (4, ""), (5, "one")],
    )
    expected = [
        (doc_id, doc_id == len(copies)) for doc_id in range(len(copies + variants))
    ]
    for broadcast_limit in (scratch.MAX_BROADCAST_VALUES, 0):
        monkeypatch.setattr(scratch, "MAX_BROADCAST_VALUES", broadcast_limit)
        matches = find_benchmark_matches(make_documents(spark, rows), items).collect()
        assert sorted((row.doc_id, row.reparameterised) for row in matches) == expected


def test_empty_inputs_report_no_contamination(spark):
    assert (
        contamination_report(
            make_documents(spark, []), make_benchmark(spark, [(1, ORIGINAL)])
        ).collect()
        == []
    )
    (row,) = contamination_report(
        make_documents(spark, [(1, ORIGINAL)]), make_benchmark(spark, [])
    ).collect()
    assert tuple(row) == (1, False, [], 0, False)


def test_query_flags_exactly_the_generated_documents_containing_benchmark_items(
    spark, generated_tables
):
    items = [
        (row["item_id"], row["text"].lower())
        for row in load_generated_rows("benchmark")
    ]
    texts = {
        row["doc_id"]: row["text"].lower() for row in load_generated_rows("documents")
    }
    report = queries.benchmark_contamination(spark, generated_tables)
    assert {row.doc_id: row.item_ids for row in report.collect()} == {
        doc_id: [item_id for item_id, item in items if item in text]
        for doc_id, text in texts.items()
    }
    assert not uses_python(report)
