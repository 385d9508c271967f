"""Detect benchmark contamination with built-in Spark functions, even when numbers, names and units differ.

Each text is normalised to a template: lowercase words with a typed placeholder for each number, name
and unit. Sliding windows (n-grams) over document and benchmark templates are joined by hash. Matches
with the same relative offset form a passage, which counts only if its slots are substituted consistently:
if the item repeats a name, the passage must repeat its replacement. Windows of the plain lowercase words
are also joined, so verbatim copies are detected regardless of case.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltally.llm.corpus import select_texts_with_id, text_or_empty, exclude_docs
from celltally.llm.vocabulary import FUNCTION_WORDS, NUMBER_WORDS, UNITS
from celltally.parameters import validate_positive_int
from celltally.storage.scratch import materialize_join_side

_WORD_PATTERN = r"\p{L}[\p{L}\p{M}]*+|[0-9]++(?:[.,][0-9]++){0,8}"
_NUMBER, _NAME, _UNIT = _PLACEHOLDERS = ("<number>", "<name>", "<unit>")


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 8,
    min_words: int = 13,
    min_consistency: float = 0.75,
) -> DataFrame:
    """Return matching ``doc_id`` and ``item_id`` pairs with ``matched_words`` and a ``reparameterised`` flag.

    An item matches if consistent passages cover at least ``min_words`` or half of its words. A passage's
    consistency is the fraction of its distinct (item value, document value) pairs that a one-to-one
    substitution could produce, and must be at least ``min_consistency``. Case and punctuation are
    ignored. Windows that are mostly placeholders are too generic and must match verbatim.

    Null texts, and texts or items shorter than a window, never match. Long texts are not truncated.
    Rows with a null ``doc_id`` are dropped, and duplicate rows count once.
    """
    window_size = validate_positive_int(window_words, "window_words")
    item_windows = _build_word_windows(
        benchmark.select("item_id", text_or_empty().alias("text")),
        "item_id",
        window_size,
    ).select(
        "key",
        "item_id",
        F.col("n_words").alias("item_words"),
        F.col("position").alias("item_position"),
        F.zip_with(
            "form",
            "words",
            lambda token, word: F.when(token.isin(*_PLACEHOLDERS), word),
        ).alias("slots"),
    )
    item_windows = materialize_join_side(
        item_windows.where(
            2 * F.size(F.array_compact("slots")) <= window_size
        ).distinct()
    )

    substitutions = F.filter(
        F.arrays_zip("slots", "words"), lambda pair: pair["slots"].isNotNull()
    )
    covered_positions = F.flatten(
        F.transform(
            F.collect_set("item_position"),
            lambda start: F.sequence(start, start + window_size - 1),
        )
    )
    passages = (
        _build_word_windows(select_texts_with_id(docs), "doc_id", window_size)
        .join(item_windows, "key")
        .groupBy(
            "doc_id",
            "item_id",
            "item_words",
            F.col("position") - F.col("item_position"),
        )
        .agg(
            F.array_distinct(covered_positions).alias("covered"),
            F.array_distinct(F.flatten(F.collect_set(substitutions))).alias("fillings"),
        )
    )
    num_consistent = F.least(
        *(F.size(F.array_distinct(f"fillings.{field}")) for field in ("slots", "words"))
    )
    return (
        passages.where(num_consistent >= min_consistency * F.size("fillings"))
        .groupBy("doc_id", "item_id", "item_words")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_set("covered"))))
            .cast("long")
            .alias("matched_words"),
            F.bool_or(
                F.exists("fillings", lambda pair: pair["slots"] != pair["words"])
            ).alias("reparameterised"),
        )
        .where(
            (F.col("matched_words") >= min_words)
            | (2 * F.col("matched_words") >= F.col("item_words"))
        )
        .drop("item_words")
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Summarise :func:`find_benchmark_matches` for each row with a non-null ``doc_id``.

    Reports a ``contaminated`` flag, the matched ``item_ids``, total ``matched_words`` and ``reparameterised``.
    """
    matches_by_doc = (
        find_benchmark_matches(docs, benchmark, **options)
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.sum("matched_words").alias("matched_words"),
            F.bool_or("reparameterised").alias("reparameterised"),
        )
    )
    return (
        select_texts_with_id(docs)
        .join(matches_by_doc, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "item_ids IS NOT NULL AS contaminated",
            "coalesce(item_ids, array()) AS item_ids",
            "coalesce(matched_words, 0) AS matched_words",
            "coalesce(reparameterised, false) AS reparameterised",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop documents matched by :func:`find_benchmark_matches`, preserving all columns."""
    return exclude_docs(docs, find_benchmark_matches(docs, benchmark, **options))


def _to_template_token(written: Column, word: Column) -> Column:
    """Replace a number, unit or name with its placeholder.

    Any capitalised word other than a function word may be a name, even at the start of a sentence.
    """
    is_name = (
        (written != word)
        & ~word.isin(*FUNCTION_WORDS)
        & written.rlike(r"^\p{Lu}\p{Ll}")
    )
    starts_with_digit = word < ":"
    return (
        F.when(starts_with_digit | word.isin(*NUMBER_WORDS), _NUMBER)
        .when(word.isin(*UNITS), _UNIT)
        .when(is_name, _NAME)
        .otherwise(word)
    )


def _build_word_windows(texts: DataFrame, id_col: str, window_size: int) -> DataFrame:
    """Build sliding windows in plain and template form, each with its hash ``key`` and the plain ``words``."""
    positions = F.when(
        F.size("words") >= window_size,
        F.sequence(F.lit(1), F.size("words") - window_size + 1),
    )
    return (
        texts.select(
            id_col,
            F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0).alias("written"),
        )
        .withColumn("words", F.transform("written", lambda word: F.lower(word)))
        .withColumn(
            "form",
            F.explode(
                F.array("words", F.zip_with("written", "words", _to_template_token))
            ),
        )
        .withColumn("position", F.explode(positions))
        .select(
            id_col,
            "position",
            F.size("words").alias("n_words"),
            F.xxhash64(F.slice("form", "position", window_size)).alias("key"),
            F.slice("form", "position", window_size).alias("form"),
            F.slice("words", "position", window_size).alias("words"),
        )
    )
