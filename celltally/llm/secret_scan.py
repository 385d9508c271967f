"""Detect credentials in text using built-in Spark functions, without a shuffle.

Regex patterns match secrets with a known format or context. All other long sequences of token
characters are candidates for randomness testing: their encoding is inferred, and chi-squared
uniformity, character class runs and serial correlation are measured against random strings in that
encoding. Words and identifiers deviate further from randomness as they get longer, so a candidate is
flagged when its deviation is too small for its length. The weighted Benjamini-Hochberg procedure
(Genovese et al., 2006) controls the false discovery rate within each document.
"""

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltally.llm.corpus import select_texts
from celltally.llm.expressions import let, array_prefix_sums
from celltally.parameters import validate_positive_int

# Maps each secret kind to a regex whose capture group is the secret, and the secret's minimum length.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
RANDOM_KIND = "random"
SECRET_KINDS = (*SECRET_PATTERNS, RANDOM_KIND)

# Character classes for each encoding, most restrictive encoding first.
_ENCODINGS = {
    "hex": (string.digits, "abcdef"),
    "upper hex": (string.digits, "ABCDEF"),
    "base32": ("234567", string.ascii_uppercase),
    "base36": (string.digits, string.ascii_lowercase),
    "upper base36": (string.digits, string.ascii_uppercase),
    "base62": (string.digits, string.ascii_uppercase, string.ascii_lowercase),
    "base64": (string.digits, string.ascii_uppercase, string.ascii_lowercase, "+/"),
}
_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"

# Null hypothesis: for n characters of ordinary text, deviation from randomness is normal with this mean (scaled by
# sqrt(n)) and standard deviation. The values describe mixed-case identifiers, the most random-looking ordinary text.
_TEXT_DEPARTURE, _TEXT_SPREAD = 0.85, 1.2


def find_secrets(
    docs: DataFrame,
    false_discovery_rate: float = 0.02,
    min_length: int = 20,
    whole_matches: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` (the ``kind``, ``start`` and ``end`` of each secret) for each input row.

    Offsets are zero-based code points, with an exclusive end. A span covers only the secret value;
    with ``whole_matches`` it starts at the name the value is assigned to. Spans are sorted by start,
    then by :data:`SECRET_KINDS` order. Each pattern yields its leftmost non-overlapping matches.
    Randomness tests run on candidates of at least ``min_length`` characters and add those that no
    pattern matched; they never remove a pattern's span.

    Null text is treated as empty and has no spans. Texts are never truncated. Rows are scanned
    independently, so ids may be null or duplicated.
    """
    candidate_pattern = f"(?<!{_TOKEN_CHARACTER})({_TOKEN_CHARACTER}{{{max(validate_positive_int(min_length, 'min_length'), 2)},}})"
    matches_by_kind = [
        _find_min_length_matches(pattern, min_chars, whole_matches)
        for pattern, min_chars in SECRET_PATTERNS.values()
    ]
    matches_by_kind.append(
        _filter_significant_runs(_find_matches(candidate_pattern), false_discovery_rate)
    )
    sorted_spans = F.sort_array(
        F.concat(
            *(
                _to_ranked_spans(matches, rank)
                for rank, matches in enumerate(matches_by_kind)
            )
        )
    )
    return select_texts(docs).select(
        "doc_id",
        F.transform(
            let(sorted_spans, _drop_already_matched_runs), _label_span_kind
        ).alias("spans"),
    )


def measure_randomness(value: Column) -> Column:
    """Return the inferred ``encoding`` and three randomness test statistics for a string of token characters.

    ``uniformity``, ``runs`` and ``correlation`` are approximately standard normal for random strings. They
    are positive for ordinary text, which has skewed letter frequencies and long runs of characters from
    the same class and range.
    """
    base64 = F.translate(value, "-_", "+/")
    return let(
        base64,
        lambda normalized: let(
            _encoding(normalized),
            lambda encoding: _compute_randomness_stats(normalized, encoding),
        ),
    )


def _find_matches(pattern: str) -> Column:
    """Return the ``start``, ``end`` and ``value`` of each match's capture group, which must end the match."""
    segments = F.regexp_extract_all("text", F.lit(rf"(?s)\G.*?{pattern}"), 0)
    ends = array_prefix_sums(F.transform(segments, lambda segment: F.length(segment)))

    def build_match(value: Column, end: Column) -> Column:
        return F.struct(
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
        )

    return let(
        F.regexp_extract_all("text", F.lit(pattern), 1),
        lambda values: F.when(
            F.size(values) > 0, F.zip_with(values, ends, build_match)
        ).otherwise(F.array()),
    )


def _find_min_length_matches(
    pattern: str, min_length: int, whole_matches: bool
) -> Column:
    """Filter :func:`_find_matches` by minimum value length. With ``whole_matches``, spans cover the full match."""

    def extend_to_full_match(match: Column, matched_text: Column) -> Column:
        return match.withField("start", match["end"] - F.length(matched_text))

    matches = _find_matches(pattern)
    if whole_matches:
        matches = F.zip_with(
            matches,
            F.regexp_extract_all("text", F.lit(pattern), 0),
            extend_to_full_match,
        )
    return F.filter(matches, lambda match: F.length(match["value"]) >= min_length)


def _match_length(match: Column) -> Column:
    return match["end"] - match["start"]


def _to_ranked_spans(matches: Column, rank: int) -> Column:
    return F.transform(
        matches,
        lambda match: F.struct(
            match["start"].alias("start"),
            F.lit(rank).alias("rank"),
            match["end"].alias("end"),
        ),
    )


def _drop_already_matched_runs(spans: Column) -> Column:
    def should_keep(span: Column, index: Column) -> Column:
        return (span["rank"] < SECRET_KINDS.index(RANDOM_KIND)) | (
            F.zeroifnull(F.get(spans, index - 1)["end"]) < span["end"]
        )

    return F.filter(spans, should_keep)


def _label_span_kind(span: Column) -> Column:
    kind = F.lit(list(SECRET_KINDS))[span["rank"]]
    return F.struct(
        kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
    )


def _encoding(value: Column) -> Column:
    """Infer the most restrictive encoding that fits the value. Single-case encodings require at least one digit."""
    branches = []
    for name, classes in _ENCODINGS.items():
        alphabet = "".join(classes)
        class_probs = [len(chars) / len(alphabet) for chars in classes]
        digit_lookahead = "(?=[^0-9]*[0-9])" if len(classes) == 2 else ""
        encoding = F.struct(
            F.lit(name).alias("name"),
            F.lit(alphabet).alias("alphabet"),
            F.lit("".join(chars[0] * len(chars) for chars in classes)).alias("classes"),
            F.lit(sum(prob**2 for prob in class_probs)).alias("two_alike"),
            F.lit(sum(prob**3 for prob in class_probs)).alias("three_alike"),
        )
        branches.append(
            F.when(value.rlike(f"^{digit_lookahead}[{alphabet}]++$"), encoding)
        )
    return F.coalesce(*branches)


def _compute_randomness_stats(value: Column, encoding: Column) -> Column:
    n = F.length(value).cast("double")
    k = F.length(encoding["alphabet"]).cast("double")

    def chi_squared_z_score() -> Column:
        """Return the chi-squared statistic as a z-score, using the Wilson-Hilferty transformation."""
        sum_squares = _array_sum(
            F.split(encoding["alphabet"], ""),
            lambda char: (n - F.length(F.replace(value, char))) ** 2,
        )
        variance = 2 / (9 * (k - 1))
        return (F.cbrt((k * sum_squares / n - n) / (k - 1)) - 1 + variance) / F.sqrt(
            variance
        )

    def runs_z_score(symbols: Column) -> Column:
        classes = F.transform(
            symbols, lambda symbol: F.substring(encoding["classes"], symbol, 1)
        )
        n_same_class_pairs = let(
            classes,
            lambda values: _sum_adjacent_pairs(
                values, lambda x, y: (x == y).cast("int")
            ),
        )
        p2 = encoding["two_alike"]
        p3 = encoding["three_alike"]
        return (n_same_class_pairs - (n - 1) * p2) / F.sqrt(
            (n - 1) * p2 * (1 - p2) + 2 * (n - 2) * (p3 - p2 * p2)
        )

    def correlation_z_score(symbols: Column) -> Column:
        mean = (k + 1) / 2
        sum_products = _sum_adjacent_pairs(
            symbols, lambda x, y: (x - mean) * (y - mean)
        )
        return sum_products / ((k * k - 1) / 12 * F.sqrt(n - 1))

    return let(
        F.transform(
            F.split(value, ""), lambda char: F.instr(encoding["alphabet"], char)
        ),
        lambda symbols: F.struct(
            encoding["name"].alias("encoding"),
            chi_squared_z_score().alias("uniformity"),
            runs_z_score(symbols).alias("runs"),
            correlation_z_score(symbols).alias("correlation"),
        ),
    )


def _array_sum(values: Column, func) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + func(value))


def _sum_adjacent_pairs(values: Column, func) -> Column:
    return _array_sum(
        F.sequence(F.lit(1), F.size(values) - 1),
        lambda index: func(values[index - 1], values[index]),
    )


def _p_value(candidate: Column) -> Column:
    """Return the probability that ordinary text of the same length looks at least as random as the candidate."""

    def combine_stats(stats: Column) -> Column:
        deviation = (
            stats["uniformity"] + stats["runs"] + stats["correlation"]
        ) / math.sqrt(3)
        # An extreme statistic, in either direction, must not be cancelled out by the other two.
        max_abs_z = F.greatest(
            *(F.abs(stats[name]) for name in ("uniformity", "runs", "correlation"))
        )
        z_score = (
            F.greatest(deviation, max_abs_z - 1.5)
            - _TEXT_DEPARTURE * F.sqrt(_match_length(candidate))
        ) / _TEXT_SPREAD
        # Logistic approximation of the normal CDF (Bowling et al., 2009).
        return let(z_score, lambda z: 1 / (1 + F.exp(-1.5976 * z - 0.07056 * z**3)))

    return let(measure_randomness(candidate["value"]), combine_stats)


def _filter_significant_runs(candidates: Column, fdr: float) -> Column:
    """Keep the candidates that are significant under the Benjamini-Hochberg procedure, weighted by length."""

    def sort_by_weighted_p(matches: Column) -> Column:
        def score_match(match: Column, total_length: Column) -> Column:
            weighted_p = _p_value(match) * total_length / _match_length(match)
            return F.struct(
                weighted_p.alias("needed"),
                match["start"].alias("start"),
                match["end"].alias("end"),
            )

        return let(
            _array_sum(matches, _match_length),
            lambda total: F.sort_array(
                F.transform(matches, lambda match: score_match(match, total))
            ),
        )

    def apply_step_up(ranked: Column) -> Column:
        passing_ranks = F.transform(
            ranked,
            lambda match, index: F.when(
                match["needed"] <= fdr * (index + 1), index + 1
            ),
        )
        return F.slice(ranked, 1, F.zeroifnull(F.array_max(passing_ranks)))

    return let(let(candidates, sort_by_weighted_p), apply_step_up)
