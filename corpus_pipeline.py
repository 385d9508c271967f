"""From raw documents to token shards: filter, deduplicate, decontaminate, mix and encode.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes the Spark session, the previous stage's output and the input table directory.
Every stage except the last is a filter that returns input rows unchanged, including any extra columns.
The first stage drops null and empty texts, and the second drops rows with a null ID. From then on, rows
with the same ID are kept or dropped together. Texts are never truncated, and empty input gives empty output.
"""

import argparse
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from celltally.llm import decontamination, jaccard_join, mixing, quality_rules, queries
from celltally.llm.corpus import read_table
from celltally.session import build_session
from celltally.storage.scratch import materialize_job_result, release

# Limit to one epoch so that mixing does not reintroduce duplicates after deduplication.
RECIPE = replace(queries.RECIPE, corpus_share=0.8, max_epochs=1)


def apply_quality_rules(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return quality_rules.keep_passing(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return jaccard_join.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, data_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents to best match the domain, language and source weights in :data:`RECIPE`."""
    return mixing.keep_sampled(docs, RECIPE)


def write_tokens(
    spark: SparkSession, docs: DataFrame, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the token shards, then read them back and return each document's location, length and checksum."""
    return queries.token_digests(docs, output)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
    ("token_shards", write_tokens),
]


def run(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table. Without ``output``, the shards are deleted when the process exits.

    Each stage's output is written as Parquet to the shared checkpoint folder and read back by the next
    stage, so losing an executor never recomputes an earlier stage. A stage's input and intermediate tables
    are released as soon as it finishes, so the folder holds them for only one stage at a time.
    """
    docs = read_table(spark, data_dir, "documents")
    *filter_stages, (_, write_stage) = STAGES
    for _, stage in filter_stages:
        stage_input = docs
        docs = materialize_job_result(partial(stage, spark, docs, data_dir))
        release(stage_input)
    digests = write_stage(spark, docs, data_dir, output)
    release(docs)
    return digests


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token shards")
    args = parser.parse_args()
    digests = run(build_session("corpus pipeline"), args.data_dir, args.output)
    digests.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
