"""Group near-duplicate documents with an exact Jaccard similarity join on their word shingles.

Candidate pairs are generated from token-combination prefixes (Wang et al., "Local Similarity Search
for Unstructured Text", 2016). Shingles are sorted by ascending frequency. Rare shingles are indexed
individually; frequent ones would produce long posting lists, so they are indexed in pairs or triples,
and the prefix is extended until matching sets are guaranteed to share a key. Every edge is verified
against the full sets.

To avoid enumerating all pairs in a group, each document is first compared with the leader of each of
its keys, which connects most of the group. The remaining candidate pairs are verified only if they
span different components, since no other edge could change the result.
"""

import itertools
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltally.llm.components import connected_components
from celltally.llm.corpus import (
    BLOCK_BYTES,
    assign_block,
    compute_num_partitions,
    select_texts_with_id,
    estimate_row_bytes,
    exclude_docs,
)
from celltally.llm.count_min import CountMin
from celltally.llm.set_similarity import (
    Jaccard,
    join_postings_tiled,
    passes_size_filters,
    verify_candidates,
)
from celltally.llm.words import (
    Words,
    to_string_array,
    mix64,
    lengths_to_offsets,
    find_runs,
    argsort_hashes,
)
from celltally.parameters import validate_positive_int
from celltally.storage.scratch import (
    materialize_join_side,
    materialize,
    materialize_and_count,
    materialize_and_measure,
)

_SET_SCHEMA = "id long, size long, tokens array<long>, keys map<long, long>"


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    frequency_cutoffs: tuple[int, ...] = (32, 4096),
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Each document is represented by its set of ``shingle_words``-word shingles after ASCII lowercasing;
    a shorter text is a single shingle. Two documents are connected if their Jaccard similarity is
    greater than or equal to ``threshold``. Shingles that occur in at least ``frequency_cutoffs[i]``
    distinct texts (a power of two) are indexed in combinations of ``i + 2``. The cutoffs affect only
    performance.

    Null texts and texts with no words have an empty set and never match. Texts are never truncated.
    Rows with a null id are dropped. Rows that share an id are treated as one document, using the text
    with the smallest digest.
    """
    width = validate_positive_int(shingle_words, "shingle_words")
    jaccard = Jaccard.at_least(threshold)
    texts = select_texts_with_id(docs).withColumn(
        "digest", F.unhex(F.sha2("text", 256))
    )
    doc_digests, total_bytes = materialize_and_measure(
        texts.select("doc_id", "digest", estimate_row_bytes().alias("size"))
        .groupBy("doc_id")
        .agg(F.min("digest").alias("digest"), F.sum("size").alias("size")),
        F.sum("size"),
    )
    canonical_ids = _assign_canonical_ids(doc_digests)
    unique_texts = _deduplicate_texts_by_block(
        texts,
        canonical_ids,
        compute_num_partitions(docs.sparkSession, total_bytes, BLOCK_BYTES),
    )
    sketch = CountMin.for_corpus(docs.sparkSession, total_bytes)
    sets = materialize(
        _build_indexed_sets(unique_texts, sketch, width, jaccard, frequency_cutoffs)
    )
    components = _find_match_components(
        sets.where(F.col("tokens").isNotNull()), jaccard
    )
    return (
        canonical_ids.join(sets.select("id", "size"), "id")
        .join(components, "id", "left")
        .selectExpr(
            "doc_id",
            "size AS n_shingles",
            "if(size = 0, doc_id, coalesce(component, id)) AS component_id",
        )
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each group from :func:`find_near_duplicate_groups`, with all columns."""
    return exclude_docs(
        docs,
        find_near_duplicate_groups(docs, shingle_words, threshold).where(
            "doc_id <> component_id"
        ),
    )


def _assign_canonical_ids(doc_digests: DataFrame) -> DataFrame:
    """Map each ``doc_id`` to a canonical ``id``, the smallest id among documents with identical text."""
    duplicate_groups = doc_digests.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("copies")
    )
    duplicate_groups = materialize_join_side(
        duplicate_groups.where("copies > 1").drop("copies")
    )
    return doc_digests.join(duplicate_groups, "digest", "left").selectExpr(
        "doc_id", "coalesce(first, doc_id) AS id"
    )


def _deduplicate_texts_by_block(
    texts: DataFrame, canonical_ids: DataFrame, n_blocks: int
) -> DataFrame:
    """Drop exact duplicates of canonical documents. Joining on block lets all later passes reuse this shuffle."""
    block = assign_block(n_blocks, "doc_id")
    duplicates = (
        canonical_ids.where("doc_id <> id")
        .groupBy(block.alias("copy_block"))
        .agg(F.collect_list("doc_id").alias("ids"))
    )
    is_duplicate = F.expr("block = copy_block AND array_contains(ids, doc_id)")
    return texts.withColumn("block", block).join(
        materialize(duplicates).hint("shuffle_hash"), is_duplicate, "left_anti"
    )


def _build_indexed_sets(
    unique_texts: DataFrame,
    sketch: CountMin,
    width: int,
    jaccard: Jaccard,
    frequency_cutoffs: tuple[int, ...],
) -> DataFrame:
    """Return each set's ``id`` and ``size``, plus ``tokens`` and ``keys`` (key to ``max_partner``) if it could match.

    Approximate counts are sufficient, because prefix filtering is correct for any global token order.
    """
    magnitude_cutoffs = [cutoff.bit_length() for cutoff in frequency_cutoffs]

    def get_shingle_hashes(block: pa.Table) -> np.ndarray:
        return _hash_shingles(block, width)[2]

    def index_block(block: pa.Table, block_estimates: pa.Table) -> pa.Table:
        ids, sizes, hashes = _hash_shingles(block, width)
        magnitudes = sketch.look_up(hashes, block_estimates)
        shared_indices = np.flatnonzero(magnitudes > 1)
        bounds = np.searchsorted(shared_indices, lengths_to_offsets(sizes))
        tokens = [None] * len(ids)
        keys = [None] * len(ids)
        for row in np.flatnonzero(
            (sizes > 0) & (sizes - np.diff(bounds) <= jaccard.max_missed(sizes))
        ):
            token_indices = shared_indices[bounds[row] : bounds[row + 1]]
            token_indices = token_indices[
                np.lexsort((hashes[token_indices], magnitudes[token_indices]))
            ]
            arities = 1 + np.searchsorted(
                magnitude_cutoffs, magnitudes[token_indices], side="right"
            )
            tokens[row] = hashes[token_indices].view(np.int64)
            sorted_tokens = list(zip(tokens[row].tolist(), arities.tolist()))
            keys[row] = list(
                _build_prefix_keys(
                    sorted_tokens, int(sizes[row]), jaccard, len(frequency_cutoffs) + 1
                ).items()
            )
        return pa.table(
            {
                "id": ids,
                "size": sizes,
                "tokens": pa.array(tokens, pa.list_(pa.int64())),
                "keys": pa.array(keys, pa.map_(pa.int64(), pa.int64())),
            }
        )

    estimates = sketch.estimate(unique_texts, get_shingle_hashes)
    return (
        unique_texts.groupBy("block")
        .cogroup(estimates.groupBy("block"))
        .applyInArrow(index_block, _SET_SCHEMA)
    )


def _hash_shingles(
    block: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document ids, shingle set sizes and concatenated shingle hashes for a block."""
    block = block.sort_by([("doc_id", "ascending"), ("digest", "ascending")])
    block = block.take(find_runs(block["doc_id"].to_numpy())[0])
    words = Words(pc.ascii_lower(to_string_array(block["text"])))
    window_starts, hashes = words.windows(width)
    text_scoped_hashes = words.within_text(window_starts, hashes)
    order = argsort_hashes(text_scoped_hashes)
    shingle_hashes = np.zeros(len(words.starts), np.uint64)
    is_distinct = np.zeros(len(words.starts), bool)
    shingle_hashes[window_starts] = hashes
    is_distinct[window_starts[order[find_runs(text_scoped_hashes[order])[0]]]] = True
    text_starts = lengths_to_offsets(words.counts)[:-1]
    for offset in range(width - 1):
        short_text_starts = text_starts[
            (offset < words.counts) & (words.counts < width)
        ]
        shingle_hashes[short_text_starts] = mix64(
            shingle_hashes[short_text_starts] + words.hashes[short_text_starts + offset]
        )
        is_distinct[short_text_starts] = True
    return (
        block["doc_id"].to_numpy(),
        words.per_text(is_distinct),
        shingle_hashes[is_distinct],
    )


def _build_prefix_keys(
    tokens: list[tuple[int, int]], size: int, jaccard: Jaccard, max_arity: int
) -> dict[int, int]:
    """Map a set's prefix keys to ``max_partner``, given its shared tokens and their arities, rarest first.

    Tokens are combined only within a hash bucket, which keeps the key count linear in the prefix length.
    The bucket count depends on the size band of the larger set in a pair, so a set near the top of its
    band is also indexed for the next band. If two sets have no key in common, their overlap in each
    bucket is less than its arity. Each further token in the bucket therefore adds one to the number
    missing from the other set, and the prefix ends once that number exceeds the allowed maximum. Sets
    too small to guarantee a complete combination in some bucket are indexed by single tokens.
    """
    keys: dict[int, int] = {}
    max_missed = jaccard.max_missed(size)
    for band in range(
        _get_size_band(size), _get_size_band(jaccard.max_partner(size, 0)) + 1
    ):
        band_max_missed = jaccard.max_missed(4**band)
        n_buckets = min(
            band_max_missed + 1,
            (4**band - band_max_missed - 1) // max(sum(range(max_arity)), 1),
        )
        buckets = defaultdict(list)
        missed = size - len(tokens)
        for token, arity in tokens:
            if missed > max_missed:
                break
            bucket, n_other_tokens = (
                (buckets[arity, token % n_buckets], arity - 1)
                if n_buckets and arity > 1
                else ([], 0)
            )
            for other_tokens in itertools.combinations(bucket, n_other_tokens):
                key = (token + sum(other_tokens)) % (1 << 63)
                keys[key] = max(keys.get(key, 0), jaccard.max_partner(size, missed))
            missed += len(bucket) >= n_other_tokens
            bucket.append(token)
    return keys


def _get_size_band(size: int) -> int:
    """Return the band ``b`` such that ``4**b <= size < 4**(b + 1)``."""
    return (size.bit_length() - 1) // 2


def _find_match_components(sets: DataFrame, jaccard: Jaccard) -> DataFrame:
    """Return the connected ``component`` of each ``id`` that has at least one match."""
    components = materialize_join_side(
        connected_components(
            verify_candidates(_find_leader_candidates(sets), sets, jaccard)
        )
    )
    cross_edges, n_edges = materialize_and_count(
        verify_candidates(
            _find_cross_component_candidates(sets, components), sets, jaccard
        )
    )
    return (
        materialize_join_side(connected_components(cross_edges.union(components)))
        if n_edges
        else components
    )


def _build_postings(sets: DataFrame, *extra_cols: Column) -> DataFrame:
    return sets.select(
        "id", "size", *extra_cols, F.explode("keys").alias("key", "max_partner")
    )


def _select_leader(*extra_cols: str) -> Column:
    """Select the posting with the largest ``max_partner - size``; among near duplicates, the closest to the original."""
    return F.max(
        F.struct(F.expr("max_partner - size AS room"), "id", *extra_cols)
    ).alias("leader")


def _find_leader_candidates(sets: DataFrame) -> DataFrame:
    postings = _build_postings(sets)
    key_stats = postings.groupBy("key").agg(
        _select_leader("size", "max_partner"), F.count("*").alias("n_postings")
    )
    leaders = materialize_join_side(
        key_stats.where("n_postings > 1").select("key", "leader.*")
    )
    return postings.alias("a").join(
        leaders.alias("b"),
        F.expr("a.key = b.key AND a.id <> b.id") & passes_size_filters(),
    )


def _find_cross_component_candidates(
    sets: DataFrame, components: DataFrame
) -> DataFrame:
    """Return unchecked candidate pairs that span components. At least one side is outside the leader's component."""
    postings = _build_postings(
        sets.join(components, "id", "left"),
        F.coalesce("component", "id").alias("component"),
    )
    key_stats = postings.groupBy("key").agg(
        _select_leader("component"),
        F.count("*").alias("n_postings"),
        F.min("size").alias("smallest"),
        (F.min("component") < F.max("component")).alias("divided"),
    )
    candidates = postings.join(
        materialize_join_side(key_stats.where("divided")), "key"
    ).where("id <> leader.id AND smallest <= max_partner")
    return join_postings_tiled(
        candidates.where("component <> leader.component"), candidates
    ).where("b.component = b.leader.component OR a.component < b.component")
