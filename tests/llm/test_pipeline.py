"""End-to-end pipeline tests on synthetic documents, with a test case targeting each stage."""

import random
from pathlib import Path

import pyarrow as pa

import corpus_pipeline
from celltally.llm.token_shards import read_token_shards
from celltally.storage.folder import folder_at
from celltally.storage.scratch import materialize, new_scratch_path
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, generate_prose, table
from tests.support import to_multiset


def write_tables(
    spark, data_dir, doc_rows: list[tuple], benchmark_rows: list[tuple]
) -> str:
    make_documents(spark, doc_rows, lang=pa.string(), source=pa.string()).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(
        spark, benchmark_rows, {"item_id": pa.int64(), "text": pa.string()}
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, tmp_path):
    rng = random.Random(0)
    question = generate_prose(rng, 3)
    languages = ["en", "de", None]
    sources = ["src0", "src12", None]
    clean = [
        (doc_id, generate_prose(rng, 12), rng.choice(languages), rng.choice(sources))
        for doc_id in range(60)
    ]
    low_quality = [
        (100 + i, text, "en", "src0")
        for i, text in enumerate([*EDGE_CASE_TEXTS, "spam " * 50])
    ]
    duplicates = [
        (200, *clean[0][1:]),
        (201, clean[1][1] + " More.", "fr", "src3"),
        (None, generate_prose(rng, 9), "en", "src0"),
    ]
    contaminated = [(300, f"{generate_prose(rng, 10_000)} {question}", "en", "src0")]
    data_dir = write_tables(
        spark,
        tmp_path,
        [*clean, clean[5], *low_quality, *duplicates, *contaminated],
        [(1, question)],
    )

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_docs.dtypes
        assert to_multiset(docs) <= to_multiset(input_docs)
        dropped_ids.append(
            {row[0] for row in to_multiset(input_docs) - to_multiset(docs)}
        )
    assert dropped_ids[:3] == [
        {row[0] for row in rows} for rows in (low_quality, duplicates, contaminated)
    ]
    assert 0 < len(dropped_ids[3]) <= 13

    scratch_dir = Path(folder_at(spark, new_scratch_path(spark, "x")).path).parent
    tables_before = set(scratch_dir.iterdir())
    result = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/tokens")
    assert set(scratch_dir.iterdir()) == tables_before
    assert to_multiset(result.select("doc_id")) == to_multiset(docs.select("doc_id"))
    assert read_token_shards(spark, f"{tmp_path}/tokens").count() == docs.count()


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).collect()
        == []
    )
