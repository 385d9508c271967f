"""Remove near-duplicate lines with an exact set-similarity join built on native Spark functions.

The join follows PPJoin (Xiao et al., 2008). Each line's distinct words are sorted by ascending
frequency, and two lines can match only if their prefixes share a word and they pass the length and
positional filters. Parity bitmaps (Sandes et al., 2020) prune most remaining pairs in the join
condition. The rest are verified against the full sets.

The job only needs to know whether a line has an earlier match, so it avoids enumerating all pairs of
similar lines. Identical sets are deduplicated first. A semi-join then finds the lines with at least one
candidate match. These are compared with the earliest line for each of their keys, and only lines that
are still unmatched are compared with all their earlier candidates. The semi-join processes each key in
a single task, so hot keys bypass it: all their lines go to the later steps, which split a key across tasks.
"""

from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from celltally.llm.corpus import select_texts_with_id
from celltally.llm.expressions import let, array_xor
from celltally.llm.set_similarity import (
    Jaccard,
    join_postings_tiled,
    passes_size_filters,
)
from celltally.parameters import validate_positive_int
from celltally.session import default_settings
from celltally.storage.scratch import (
    cached_on_disk,
    materialize_join_side,
    materialize,
    release,
)

_OTHER_WHITESPACE = "\t\v\f\r"

# Line length doubles with each size band. In band 0 the threshold tolerates at least this many differing words.
_BAND_ZERO_DIFFERING_WORDS = 10
# Lowest band that needs each parity bitmap after the first. Postings in lower bands set it to 0.
_PARITY_MIN_BAND = {"parity_1": 0, "parity_2": 2, "parity_3": 2}
_PARITY_COLUMNS = ["parity_0", *_PARITY_MIN_BAND]
# Number of tokens per line handled by codegen for each parity bitmap; the last two are needed too rarely to benefit.
_COMPILED_TOKENS = (128, 128, 0, 0)

_LOW_32_BITS_MASK = (1 << 32) - 1

# Expected number of sampled rows for a key that is right at the hot-key threshold.
_SAMPLES_PER_HOT_KEY = 50

# Spark's fast aggregation hash map holds only 2**16 keys by default, and Parquet dictionary encoding is wasted on hashes.
_HIGH_CARDINALITY_CONF = {
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "19",
    "parquet.enable.dictionary": "false",
}


def remove_repeated_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    rarity_slots: int = 1 << 19,
    crowded_lines: int = 50_000,
) -> DataFrame:
    """Remove the lines found by :func:`find_duplicate_lines` from each text.

    Returns ``doc_id``, ``text``, ``n_lines`` and ``n_removed`` for each input row. A null text stays
    null and has zero lines. Rows with a null id are returned unchanged. Rows that share an id are
    treated as one document and have the same line numbers removed.
    """
    duplicates_by_doc = _group_lines_by_document(
        find_duplicate_lines(docs, threshold, rarity_slots, crowded_lines)
    )
    is_unchanged = F.col("numbers").isNull() | F.col("text").isNull()

    def drop_duplicate_lines(lines: Column) -> Column:
        return F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "numbers"),
            lambda i: lines[i],
        )

    n_line_feeds = F.octet_length("text") - F.octet_length(
        F.replace("text", F.lit("\n"))
    )
    return (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .join(duplicates_by_doc, "doc_id", "left")
        .withColumn("n_lines", F.zeroifnull(n_line_feeds + 1).cast("long"))
        .withColumn(
            "kept",
            F.when(~is_unchanged, let(F.split("text", "\n"), drop_duplicate_lines)),
        )
        .select(
            "doc_id",
            F.coalesce(F.array_join("kept", "\n"), "text").alias("text"),
            "n_lines",
            F.zeroifnull(F.col("n_lines") - F.array_size("kept")).alias("n_removed"),
        )
    )


def find_duplicate_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    rarity_slots: int = 1 << 19,
    crowded_lines: int = 50_000,
) -> DataFrame:
    """Return the ``doc_id`` and zero-based ``line_number`` of each line that matches an earlier line in the corpus.

    Lines are split on line feeds and ordered by document id, then line number. Two lines match if the
    Jaccard similarity of their unnormalised word sets is greater than or equal to ``threshold``. The
    earlier line may itself be a duplicate. Lines of any length are compared; blank lines, null texts
    and rows with a null id never match.

    Word frequencies are counted in ``rarity_slots`` hash slots (ideally a power of two), which are sent
    to every task. The result does not depend on the word ordering; more slots distinguish rare words
    better. A word in the prefixes of roughly ``crowded_lines`` or more lines is treated as a hot key
    and split across tasks, which also does not affect the result.
    """
    jaccard = Jaccard.at_least(threshold)
    texts = select_texts_with_id(docs)
    with default_settings(docs.sparkSession, _HIGH_CARDINALITY_CONF):
        # Both the word count and the sort read the hashed lines; cache them so the texts are tokenised only once.
        with cached_on_disk(_hash_lines(texts)):
            lines = materialize(
                _compute_line_signatures(
                    texts, jaccard, validate_positive_int(rarity_slots, "rarity_slots")
                )
            )
        remaining_lines, exact_duplicates = _split_exact_duplicates(lines)
        candidates = materialize(
            _find_candidate_postings(
                remaining_lines,
                jaccard,
                validate_positive_int(crowded_lines, "crowded_lines"),
            )
        )
        line_ids = candidates.select(F.inline(F.array("id", "earliest.id"))).distinct()
        line_texts = materialize(_get_line_texts(texts, line_ids))
        near_duplicates = _find_ids_with_earlier_match(
            candidates, line_texts, jaccard
        ).select("id.*")
        duplicates = materialize(
            exact_duplicates.select("doc_id", "line_number")
            .union(near_duplicates)
            .distinct()
        )
    release(lines, candidates, line_texts)
    return duplicates


def _line_id() -> Column:
    return F.struct("doc_id", "line_number")


def _normalise_whitespace() -> Column:
    """Replace whitespace other than line feeds with spaces, so lines can be split on a single literal delimiter."""
    text_bytes = F.col("text").cast("binary")
    has_other_whitespace = reduce(
        or_,
        (
            F.contains(text_bytes, F.lit(character.encode()))
            for character in _OTHER_WHITESPACE
        ),
    )
    return F.when(
        has_other_whitespace, F.regexp_replace("text", f"[{_OTHER_WHITESPACE}]", " ")
    ).otherwise(F.col("text"))


def _hash_words(line_col: str) -> Column:
    """Return the distinct 64-bit word hashes of a line processed by :func:`_normalise_whitespace`."""
    hashes = F.transform(F.split(line_col, " "), lambda word: F.xxhash64(word))
    return F.array_except(hashes, F.array(F.xxhash64(F.lit(""))))


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Return one row per non-blank line with its distinct word ``hashes``."""
    return (
        texts.select(
            "doc_id",
            F.posexplode(F.split(_normalise_whitespace(), "\n")).alias(
                "line_number", "line"
            ),
        )
        .where(F.trim("line") != "")
        .select("doc_id", "line_number", _hash_words("line").alias("hashes"))
    )


def _build_log_frequency_table(hashed_lines: DataFrame, n_slots: int) -> Column:
    """Build an array of log-scaled counts, using one byte per slot so that it fits in the CPU cache."""
    spark = hashed_lines.sparkSession
    counts = (
        # Each task emits a partial count for almost every slot, so coalesce to one task per core.
        hashed_lines.coalesce(spark.sparkContext.defaultParallelism)
        .select(F.explode("hashes").alias("hash"))
        .select(F.col("hash").bitwiseAND(n_slots - 1).alias("slot"))
        .groupBy("slot")
        .count()
    )
    all_slots = spark.range(n_slots).toDF("slot").join(counts, "slot", "left")
    sorted_entries = "sort_array(collect_list(shiftleft(slot, 8) + least(floor(8 * log2(1 + coalesce(count, 0))), 255)))"
    return all_slots.selectExpr(
        f"transform({sorted_entries}, entry -> tinyint((entry & 255) - 128))"
    ).scalar()


def _band_zero_min_size(jaccard: Jaccard) -> int:
    """Return the minimum set size in band 0."""
    return (
        _BAND_ZERO_DIFFERING_WORDS
        * (jaccard.whole + jaccard.shared)
        // max(2 * (jaccard.whole - jaccard.shared), 1)
    )


def _compute_line_signatures(
    texts: DataFrame, jaccard: Jaccard, n_slots: int
) -> DataFrame:
    """Compute the ``size``, ``digest``, ``prefix`` and parity bitmaps of each non-blank line's word set."""
    distance_numerator = jaccard.whole - jaccard.shared
    denominator = jaccard.whole
    # A token is a word hash with its log frequency in the top byte, so an ascending sort puts the rarest first.
    token_expr = f"shiftleft(coalesce(rarity[hash & {n_slots - 1}L], 0L), 56) | shiftrightunsigned(hash, 8)"

    def build_parity_bitmap(index: int) -> Column:
        """XOR one bit per token. A token's two lowest bits determine whether it contributes to this bitmap."""
        include_expr = (
            "1L",
            "{0} & 1L",
            "shiftright({0}, 1) & 1L",
            "shiftright(({0} & 3L) + 1L, 2)",
        )[index]
        bit_expr = f"shiftleft({include_expr}, int(shiftright({{0}}, 48) & 63L))"
        name = _PARITY_COLUMNS[index]
        bitmap = array_xor("tokens", bit_expr, _COMPILED_TOKENS[index])
        min_size = (
            _band_zero_min_size(jaccard) << _PARITY_MIN_BAND[name] if index else 0
        )
        return F.when(F.col("size") >= min_size, bitmap).alias(name)

    prefix_expr = f"slice(tokens, 1, int(size * {distance_numerator} DIV {denominator}) + 1) AS prefix"
    hashed_lines = _hash_lines(texts)
    return (
        hashed_lines.withColumns(
            {
                "size": F.size("hashes").cast("long"),
                "rarity": _build_log_frequency_table(hashed_lines, n_slots),
            }
        )
        .selectExpr(
            "doc_id",
            "line_number",
            "size",
            f"sort_array(transform(hashes, hash -> {token_expr})) AS tokens",
        )
        .withColumn("digest", F.xxhash64("tokens"))
        .select(
            "doc_id",
            "line_number",
            "size",
            "digest",
            F.expr(prefix_expr),
            *map(build_parity_bitmap, range(len(_PARITY_COLUMNS))),
        )
    )


def _split_exact_duplicates(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines into those that need the similarity join and exact duplicates of an earlier line's word set.

    A set is identified by its digest and first parity bitmap. Taking the minimum of numeric columns avoids
    a sort, but for a set that occurs in several documents it identifies only the first document.
    Duplicates within that document are left to the similarity join.
    """
    dedup_keys = ["digest", _PARITY_COLUMNS[0]]
    is_single_doc = F.min("doc_id") == F.max("doc_id")
    set_stats = lines.groupBy(*dedup_keys).agg(
        F.min("doc_id").alias("first_doc"),
        F.when(is_single_doc, F.min("line_number")).alias("first_line"),
        F.count("*").alias("copies"),
    )
    joined = lines.join(
        materialize_join_side(set_stats.where("copies > 1").drop("copies")),
        dedup_keys,
        "left",
    )
    is_duplicate = F.expr(
        "coalesce(first_doc < doc_id OR first_line < line_number, false)"
    )
    return joined.where(~is_duplicate), joined.where(is_duplicate)


def _build_postings(lines: DataFrame, jaccard: Jaccard) -> DataFrame:
    """Build postings for each line's prefix words. Keys include the size ``band`` of the shorter line in a pair."""
    numerator = jaccard.shared
    denominator = jaccard.whole
    base_size = _band_zero_min_size(jaccard)
    min_size_expr = f"(size - size * {denominator - numerator} DIV {denominator})"
    bands_expr = f"sequence(floor(log2(({min_size_expr} + 0.5D) / {base_size})), floor(log2((size + 0.5D) / {base_size})))"
    band_parities = {
        name: F.expr(f"if(band >= {min_band}, {name}, 0L)")
        for name, min_band in _PARITY_MIN_BAND.items()
    }
    return (
        lines.withColumn("band", F.explode(F.expr(bands_expr)))
        .withColumns(
            band_parities
            | {"min_partner": F.expr(f"floor({base_size} * pow(2, band))")}
        )
        .select("*", F.posexplode("prefix").alias("missed", "word"))
        .withColumn(
            "max_partner",
            F.expr(
                f"(size - missed) * {denominator + numerator} DIV {numerator} - size"
            ),
        )
        .where("max_partner >= min_partner")
        # Unsigned keys take half as many passes to sort.
        .withColumn("key", F.shiftrightunsigned(F.xxhash64("word", "band"), 32))
        .select(
            "key",
            "band",
            "doc_id",
            "line_number",
            "size",
            "max_partner",
            *_PARITY_COLUMNS,
        )
    )


def _passes_bitmap_filter(
    jaccard: Jaccard, total_size: Column, parity_cols: list[str]
) -> Column:
    """Check postings ``a`` and ``b`` against the bitmap filter: each differing bit implies a word in only one line.

    ``total_size`` is the sum of their set sizes. ``parity_cols`` lists the first two or all four parity columns.
    """

    def hamming_distance(indices: tuple[int, ...]) -> Column:
        return F.bit_count(
            F.expr(
                " ^ ".join(f"a.{parity_cols[i]} ^ b.{parity_cols[i]}" for i in indices)
            )
        )

    # XORing each combination of bitmaps isolates one class of tokens with the same low bits.
    token_classes = (
        [(1,), (0, 1)]
        if len(parity_cols) == 2
        else [(3,), (1, 3), (2, 3), (0, 1, 2, 3)]
    )
    differing_bits = reduce(add, map(hamming_distance, token_classes))
    return differing_bits * (jaccard.whole + jaccard.shared) <= total_size * (
        jaccard.whole - jaccard.shared
    )


def _filter_candidate_postings(
    postings: DataFrame, jaccard: Jaccard, parity_cols: list[str]
) -> DataFrame:
    """Keep postings that pass all filters against another line. The semi-join stops at the first match.

    Each column takes eight bytes in the shuffle and is read in every comparison, so small integers are
    bit-packed into shared columns. All columns are non-nullable to avoid null checks in the join condition.
    """
    packed = postings.selectExpr(
        "coalesce(shiftleft(key, 32) | line_number, 0L) AS place",
        "coalesce(doc_id, 0L) AS doc_id",
        f"coalesce(shiftleft(least(max_partner, {_LOW_32_BITS_MASK}), 32) | size, 0L) AS sizes",
        *(f"coalesce({name}, 0L) AS {name}" for name in parity_cols),
    )

    def unpack(name: str) -> tuple[Column, Column]:
        return F.shiftrightunsigned(name, 32), F.col(name).bitwiseAND(_LOW_32_BITS_MASK)

    (key, line_number), (other_key, _) = unpack("a.place"), unpack("b.place")
    (max_partner, size), (other_max_partner, other_size) = unpack("a.sizes"), unpack(
        "b.sizes"
    )
    sizes_compatible = (size <= other_max_partner) & (other_size <= max_partner)
    is_different_line = F.expr("a.doc_id <> b.doc_id OR a.place <> b.place")
    join_condition = (
        (key == other_key)
        & _passes_bitmap_filter(jaccard, size + other_size, parity_cols)
        & sizes_compatible
        & is_different_line
    )
    unpacked = {
        "key": key,
        "line_number": line_number.cast("int"),
        "size": size,
        "max_partner": max_partner,
    }
    return (
        packed.alias("a")
        .join(packed.alias("b").hint("merge"), join_condition, "left_semi")
        .withColumns(
            unpacked
            | {
                name: F.lit(0).cast("long")
                for name in _PARITY_COLUMNS[len(parity_cols) :]
            }
        )
    )


def _find_candidate_postings(
    lines: DataFrame, jaccard: Jaccard, hot_key_threshold: int
) -> DataFrame:
    """Return postings that have a candidate match, plus all postings of hot keys.

    Sampling determines only which code path handles a key. Of a key's ``n_postings`` candidates, the first
    has no row of its own and is instead attached to the others as ``earliest``.
    """
    sample_modulus = max(hot_key_threshold // _SAMPLES_PER_HOT_KEY, 1)
    # Unlike random sampling, a hash-based filter is pushed down below the joins.
    sample = lines.where(F.xxhash64("doc_id", "line_number") % sample_modulus == 0)
    sample_counts = _build_postings(sample, jaccard).groupBy("key").count()
    hot_keys = materialize_join_side(
        sample_counts.where(
            F.col("count") * sample_modulus >= hot_key_threshold
        ).select("key")
    )
    posting = F.struct(_line_id().alias("id"), "size", "max_partner")
    key_aggs = {"earliest": F.min(posting), "n_postings": F.count("*")}
    postings = _build_postings(lines, jaccard)
    candidate_dfs = []
    if not hot_keys.isEmpty():
        hot_postings = postings.join(hot_keys, "key", "left_semi")
        postings = postings.join(hot_keys, "key", "left_anti")
        key_stats = hot_postings.groupBy("key").agg(
            *(agg.alias(name) for name, agg in key_aggs.items())
        )
        candidate_dfs.append(hot_postings.join(materialize_join_side(key_stats), "key"))
    # Join the few long lines separately, so that only they carry all parity columns.
    min_long_band = _PARITY_MIN_BAND["parity_2"]
    key_window = Window.partitionBy("key")
    short_postings = postings.where(F.col("band") < min_long_band)
    long_postings = postings.where(
        F.col("size") >= _band_zero_min_size(jaccard) << min_long_band
    ).where(F.col("band") >= min_long_band)
    for subset, parity_cols in (short_postings, _PARITY_COLUMNS[:2]), (
        long_postings,
        _PARITY_COLUMNS,
    ):
        candidates = _filter_candidate_postings(subset, jaccard, parity_cols)
        # The join output is already partitioned by key, so this window needs no shuffle.
        candidate_dfs.append(
            candidates.withColumns(
                {name: agg.over(key_window) for name, agg in key_aggs.items()}
            )
        )
    columns = [
        "key",
        _line_id().alias("id"),
        "size",
        "max_partner",
        *_PARITY_COLUMNS,
        *key_aggs,
    ]
    return reduce(
        DataFrame.union,
        (
            df.where(posting != F.col("earliest")).select(*columns)
            for df in candidate_dfs
        ),
    )


def _group_lines_by_document(lines: DataFrame) -> DataFrame:
    """Collect line ``numbers`` per document and materialize them for joining to the texts."""
    line_numbers = lines.groupBy("doc_id").agg(
        F.collect_set("line_number").alias("numbers")
    )
    return materialize_join_side(line_numbers, F.sum(F.size("numbers")))


def _get_line_texts(texts: DataFrame, line_ids: DataFrame) -> DataFrame:
    """Return the ``id`` and ``line`` text for each of ``line_ids``, after :func:`_normalise_whitespace`."""

    def extract_lines(lines: Column) -> Column:
        return F.transform(
            "numbers",
            lambda i: F.struct(i.alias("line_number"), F.get(lines, i).alias("line")),
        )

    return (
        texts.join(_group_lines_by_document(line_ids), "doc_id")
        .select(
            "doc_id",
            F.inline(let(F.split(_normalise_whitespace(), "\n"), extract_lines)),
        )
        .where(F.trim("line") != "")
        .select(_line_id().alias("id"), "line")
    )


def _verify_candidates(
    candidates: DataFrame, line_texts: DataFrame, jaccard: Jaccard
) -> DataFrame:
    """Return the ``id`` of ``a`` for each pair of postings ``a`` and ``b`` that meets the Jaccard threshold.

    Lines pass through the joins as strings, which are copied as a single block, and are tokenised only afterwards.
    """
    pairs = materialize_join_side(
        candidates.selectExpr("a.id AS id", "b.id AS other").distinct()
    )
    word_cols = (
        F.array_remove(F.split(f"{side}line", " "), "").alias(f"{side}words")
        for side in ("", "other_")
    )
    intersection_size, union_size = (
        F.size(set_op("words", "other_words")).cast("long")
        for set_op in (F.array_intersect, F.array_union)
    )
    return (
        pairs.join(line_texts, "id")
        .join(line_texts.toDF("other", "other_line"), "other")
        # The generator blocks predicate pushdown, which would repeat the split for every column reference.
        .select("id", F.inline(F.array(F.struct(*word_cols))))
        .where(intersection_size * jaccard.whole >= union_size * jaccard.shared)
        .select("id")
    )


def _find_ids_with_earlier_match(
    candidates: DataFrame, line_texts: DataFrame, jaccard: Jaccard
) -> DataFrame:
    """Return the ``id`` of each candidate line that matches an earlier line. Ids may appear more than once."""
    is_later = F.expr("a.id > b.id")
    earliest_pairs = candidates.select(
        F.struct("id", "size", "max_partner").alias("a"), F.col("earliest").alias("b")
    )
    matched_ids = materialize_join_side(
        _verify_candidates(
            earliest_pairs.where(is_later & passes_size_filters()), line_texts, jaccard
        )
    )
    postings = candidates.where("n_postings > 2")
    unmatched = postings.join(matched_ids, "id", "left_anti")
    is_candidate = is_later & _passes_bitmap_filter(
        jaccard, F.expr("a.size + b.size"), _PARITY_COLUMNS
    )
    return matched_ids.union(
        _verify_candidates(
            join_postings_tiled(unmatched, postings).where(is_candidate),
            line_texts,
            jaccard,
        )
    )
