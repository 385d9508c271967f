"""Queries that run each operator on the stored corpus tables with production settings.

For operators with large outputs, the query returns counts and digests that can be compared across runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from celltally.llm import (
    chat_trees,
    decontamination,
    jaccard_join,
    line_dedup,
    mixing,
    quality_classifier,
    quality_rules,
    secret_scan,
    substring_dedup,
    token_shards,
)
from celltally.llm.corpus import read_table
from celltally.llm.tokenizing import resolve_vocabulary_path
from celltally.storage.scratch import new_scratch_path

TEXT_VOCABULARY, END_ID = "word_bpe_49k.json", 1
CHAT_VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

# Numeric source ids for each domain.
_SOURCES_BY_DOMAIN = {
    "web": range(0, 10),
    "books": range(10, 16),
    "science": range(16, 20),
}
RECIPE = mixing.MixRecipe(
    domains={
        f"src{source_id}": domain
        for domain, source_ids in _SOURCES_BY_DOMAIN.items()
        for source_id in source_ids
    },
    weights={
        "domain": {"web": 9, "books": 6, "science": 5},
        "lang": {"en": 8, "de": 4, "fr": 4, "es": 4},
    },
    max_epochs=2,
)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a model trained on weak labels from the same corpus."""
    docs = read_table(spark, data_dir, "documents")
    return quality_classifier.train(docs).score(docs)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that share at least 80% of their words with an earlier line."""
    return line_dedup.remove_repeated_lines(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents according to :data:`RECIPE` to build a data mix the same size as the corpus."""
    return mixing.sample_mix(read_table(spark, data_dir, "documents"), RECIPE)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 35-word windows and return per-document word counts and a digest of the remaining text."""
    deduplicated = substring_dedup.remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window_words=35
    )
    normalized_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items found in each document, either verbatim or with substituted values."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.contamination_report(docs, benchmark)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of regex-matched secrets, plus the spans of all secrets, for each document."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return secret_scan.find_secrets(
        read_table(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.SECRET_PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*secret_scan.SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute :func:`token_digests` for all documents."""
    return token_digests(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, a length or repetition failure flag, and the full cascade's result."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality_rules.apply_rules(
        read_table(spark, data_dir, "documents"), report=count_cols
    ).selectExpr(
        "doc_id",
        *count_cols,
        "n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed",
        "kept",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard threshold of 0.85 on four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard_join.find_near_duplicate_groups(
        docs, shingle_words=4, threshold=0.85
    )


def token_digests(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token shards (to scratch space by default) and read back each document's offset, length and checksum."""
    spark = docs.sparkSession
    output_dir = output_dir or new_scratch_path(spark, "tokens")
    token_shards.write_token_shards(
        docs,
        output_dir,
        resolve_vocabulary_path(TEXT_VOCABULARY, tokenizer_dir),
        END_ID,
    )
    tokenized_docs = token_shards.read_token_shards(spark, output_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def chat_digests(
    conversations: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip conversations through prefix tree packing and return sizes and digests of turns and loss text."""
    ranks_file = resolve_vocabulary_path(CHAT_VOCABULARY_FILE, tokenizer_dir)
    packs = chat_trees.pack_prefix_trees(conversations, ranks_file)
    return chat_trees.unpack_conversations(packs, ranks_file).selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        r"sha2(array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), ''), 256) AS turns_sha256",
        "bigint(length(loss_text)) AS loss_chars",
        "sha2(loss_text, 256) AS loss_sha256",
        "bigint(length(formatted)) AS formatted_chars",
    )
