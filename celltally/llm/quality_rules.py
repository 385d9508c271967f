"""Filter low-quality documents with a short-circuiting cascade of rules.

Evaluation stops at the first rule that rejects a document, so later rules process fewer texts.
Each rule's cost and rejection count are profiled on a sample, and rules are ordered by rejections
per second. The order affects performance, but never which documents are kept.
"""

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltally.llm.corpus import per_text, select_texts
from celltally.llm.measures import Measures
from celltally.llm.vocabulary import INSULTS
from celltally.llm.words import to_string_array, iter_text_chunks
from celltally.parameters import validate_positive_int

_MIN_SECONDS = 1e-9


@dataclass(frozen=True)
class QualityRule:
    """A named predicate that flags texts to reject. It must evaluate each text independently of the others."""

    name: str
    rejects: Callable[[Measures], np.ndarray]


def make_blocklist_rule(
    name: str, words: Sequence[str], min_hits: int = 3
) -> QualityRule:
    """Create a rule that rejects texts with at least ``min_hits`` occurrences of the given words."""
    return QualityRule(name, lambda m: m.count_words(words) >= min_hits)


STANDARD_RULES = (
    QualityRule("too_short", lambda m: m.n_words < 10),
    QualityRule("repeated_words", lambda m: 100 * m.n_repeat_words > 20 * m.n_words),
    QualityRule(
        "repeated_lines",
        lambda m: (m.n_dup_lines >= 5) & (2 * m.n_dup_lines > m.n_lines),
    ),
    QualityRule("short_words", lambda m: m.word_chars < 2 * m.n_words),
    QualityRule("long_words", lambda m: m.word_chars > 15 * m.n_words),
    QualityRule("symbols", lambda m: 4 * m.n_symbols > m.n_words),
    QualityRule("punctuation", lambda m: 3 * m.n_punctuation > m.word_chars),
    QualityRule("shouting", lambda m: 2 * m.n_capitals > m.word_chars),
    make_blocklist_rule("insults", INSULTS),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = STANDARD_RULES,
    report: Sequence[str] = (),
    sample_docs: int = 2000,
) -> DataFrame:
    """Return ``doc_id``, the :class:`Measures` counts named in ``report``, ``kept`` and ``rejected_by`` per row.

    ``rejected_by`` names the first rule that rejected the document. If several rules would reject it, the
    value depends on the profiled rule order. Null text is treated as empty, and texts are never truncated.
    Rows are evaluated independently, so ids may be null or duplicated.
    """
    result = _build_rule_cascade(order_rules(docs, rules, report, sample_docs), report)
    return (
        select_texts(docs)
        .select("doc_id", result.alias("verdict"))
        .select("doc_id", "verdict.*")
        .withColumn("kept", F.col("rejected_by").isNull())
    )


def keep_passing(
    docs: DataFrame,
    rules: Sequence[QualityRule] = STANDARD_RULES,
    sample_docs: int = 2000,
) -> DataFrame:
    """Filter to the rows that pass :func:`apply_rules`, preserving all input columns."""
    return docs.where(
        _build_rule_cascade(order_rules(docs, rules, (), sample_docs), ())[
            "rejected_by"
        ].isNull()
    )


def order_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule],
    report: Sequence[str] = (),
    sample_docs: int = 2000,
) -> list[QualityRule]:
    """Order rules by descending rejections per second on a random sample of about ``sample_docs`` documents.

    A rule's rejection count includes only documents that pass all earlier rules. Its cost excludes the
    measures in ``report``, which are computed regardless. Ties are broken in favour of the cheaper rule.
    """

    def profile_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk
            for batch in batches
            for chunk in iter_text_chunks(to_string_array(batch["text"]))
        ):
            measures = Measures(chunk)
            _get_report_measures(measures, report)
            rejected, seconds = [], []
            for rule in rules:
                measures_copy = measures.subset(np.ones(len(chunk), bool))
                start_time = time.thread_time()
                rejected.append(rule.rejects(measures_copy))
                seconds.append(time.thread_time() - start_time)
            patterns, counts = np.unique(
                np.column_stack(rejected), axis=0, return_counts=True
            )
            prorated_seconds = np.outer(counts / len(chunk), seconds)
            yield pa.record_batch(
                {
                    "rejected": list(patterns),
                    "n_docs": counts,
                    "seconds": list(prorated_seconds),
                }
            )

    fraction = min(
        1.0, validate_positive_int(sample_docs, "sample_docs") / max(docs.count(), 1)
    )
    sample = select_texts(docs).sample(fraction, seed=0).where(F.lit(bool(rules)))
    pattern_stats = (
        sample.mapInArrow(
            profile_rules, "rejected array<boolean>, n_docs long, seconds array<double>"
        )
        .groupBy("rejected")
        .agg(
            F.sum("n_docs").alias("n_docs"),
            F.array(
                *(F.sum(F.col("seconds")[index]) for index in range(len(rules)))
            ).alias("seconds"),
        )
        .collect()
    )
    costs = {
        index: sum(row.seconds[index] for row in pattern_stats) + _MIN_SECONDS
        for index in range(len(rules))
    }
    ordered_rules = []
    while costs:
        rejection_counts = {
            index: sum(row.n_docs for row in pattern_stats if row.rejected[index])
            for index in costs
        }
        best_index = max(
            costs,
            key=lambda index: (rejection_counts[index] / costs[index], -costs[index]),
        )
        ordered_rules.append(rules[best_index])
        del costs[best_index]
        pattern_stats = [row for row in pattern_stats if not row.rejected[best_index]]
    return ordered_rules


def find_first_rejection(
    measures: Measures, rules: Sequence[QualityRule]
) -> pa.StringArray:
    """Return the name of the first rule that rejects each text, or null. Rejected texts skip later rules."""
    rejected_by = np.full(len(measures.texts), None)
    remaining = np.arange(len(rejected_by))
    for rule in rules:
        if len(remaining) and (rejected := rule.rejects(measures)).any():
            rejected_by[remaining[rejected]] = rule.name
            remaining = remaining[~rejected]
            measures = measures.subset(~rejected)
    return pa.array(rejected_by, pa.string())


def _get_report_measures(
    measures: Measures, report: Sequence[str]
) -> dict[str, np.ndarray]:
    return {name: getattr(measures, name) for name in report}


def _build_rule_cascade(rules: Sequence[QualityRule], report: Sequence[str]) -> Column:
    def evaluate_batch(texts: pa.Array) -> dict:
        measures = Measures(texts)
        return _get_report_measures(measures, report) | {
            "rejected_by": find_first_rejection(measures, rules)
        }

    return per_text(
        evaluate_batch,
        "".join(f"{name} long, " for name in report) + "rejected_by string",
    )
