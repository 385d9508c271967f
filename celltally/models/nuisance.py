"""Detect nuisance callers with a classifier trained on abuse desk reviews."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltally.functions.measures import call_count, is_service, coalesce_zero
from celltally.models.scoring import (
    ScoringResult,
    area_under_roc,
    fit_logistic_regression,
    log_model_metrics,
)
from celltally.storage.scratch import materialize

SHORT_CALL_SECONDS = 30
TYPICAL_CALL_SECONDS = 120


def score_nuisance_callers(
    records: DataFrame, reviews: DataFrame, test_from: date
) -> ScoringResult:
    """Compute a ``nuisance_score`` for every caller, training on callers last reviewed before ``test_from``.

    A caller's ``label`` comes from its latest review, and ``split`` is ``train``, ``test`` or
    ``unreviewed``. The metric is the ROC AUC on the held-out test split.
    """
    latest_reviews = (
        reviews.where("is_nuisance IS NOT NULL")
        .groupBy(F.col("phone_number").alias("caller_prefix"))
        .agg(F.max(F.struct("reviewed_on", "review_id", "is_nuisance")).alias("latest"))
    )
    reviewed_on = F.col("latest.reviewed_on")
    split = (
        F.when(reviewed_on < test_from, "train")
        .when(reviewed_on >= test_from, "test")
        .otherwise("unreviewed")
    )
    callers = materialize(
        _aggregate_caller_behaviour(records)
        .join(latest_reviews, "caller_prefix", "left")
        .withColumns({"label": F.col("latest.is_nuisance"), "split": split})
        .drop("latest")
    )
    probability = fit_logistic_regression(
        callers.where("split = 'train'"), _build_features(), "label"
    )
    scores = callers.select(
        "caller_prefix",
        "total_records",
        "label",
        "split",
        probability.alias("nuisance_score"),
    )
    test_auc = area_under_roc(
        scores.where("split = 'test'"), F.col("nuisance_score"), "label"
    )
    return log_model_metrics("nuisance", scores, test_auc=test_auc)


def _aggregate_caller_behaviour(records: DataFrame) -> DataFrame:
    """Aggregate distinct receivers, call counts and call duration statistics per caller."""
    call_seconds = F.when(
        is_service("Call") & (F.col("duration") > 0), F.col("duration")
    )
    aggregations = {
        "total_records": F.count("*"),
        "calls": call_count(),
        "timed_calls": F.count(call_seconds),
        "short_calls": F.count_if(call_seconds <= SHORT_CALL_SECONDS),
        "log_seconds": coalesce_zero(F.sum(F.log(call_seconds))),
    }
    return (
        records.where("caller_prefix IS NOT NULL")
        .groupBy("caller_prefix", "receiver_prefix")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .groupBy("caller_prefix")
        .agg(
            F.count("receiver_prefix").alias("receivers"),
            *(F.sum(name).alias(name) for name in aggregations)
        )
    )


def _build_features() -> list[Column]:
    """Build the features, smoothing each ratio with two pseudo-observations so one short call has little effect."""

    def smoothed_ratio(numerator: str, denominator: str, prior: float) -> Column:
        return (F.col(numerator) + 2 * prior) / (F.col(denominator) + 2)

    return [
        F.log("total_records"),
        smoothed_ratio("receivers", "total_records", 0.5),
        smoothed_ratio("calls", "total_records", 0.5),
        smoothed_ratio("short_calls", "timed_calls", 0.25),
        smoothed_ratio("log_seconds", "timed_calls", math.log(TYPICAL_CALL_SECONDS)),
    ]
