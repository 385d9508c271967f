"""Predict which of a month's active callers will be inactive in the following month."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from celltally.functions.measures import coalesce_zero
from celltally.functions.periods import to_month_index
from celltally.models.scoring import (
    ScoringResult,
    area_under_roc,
    fit_logistic_regression,
    log_model_metrics,
)
from celltally.parameters import validate_positive_int, validate_month
from celltally.storage.scratch import materialize


def score_churn(
    dated_records: DataFrame, month: str, training_months: int = 3
) -> ScoringResult:
    """Return ``month_records``, the ``churned`` label and a ``churn_score`` for each caller active in ``month``.

    The model is trained on the preceding months, whose labels are known by the end of ``month``;
    later records are only used to populate ``churned``. Metrics are the ROC AUC of the model and
    of a baseline that ranks callers by fewest records.
    """
    month_offset = to_month_index("report_month") - to_month_index(
        F.lit(validate_month(month))
    )
    snapshots = materialize(
        _build_monthly_snapshots(
            dated_records.withColumn("month_offset", month_offset)
        ).where(
            F.col("month_offset").between(
                -validate_positive_int(training_months, "training_months"), 0
            )
        )
    )
    probability = fit_logistic_regression(
        snapshots.where("month_offset < 0"), _build_features(), "churned"
    )
    scores = snapshots.where("month_offset = 0").select(
        "caller_prefix", "month_records", "churned", probability.alias("churn_score")
    )
    return log_model_metrics(
        "churn",
        scores,
        model_auc=area_under_roc(scores, F.col("churn_score"), "churned"),
        fewest_records_auc=area_under_roc(scores, -F.col("month_records"), "churned"),
    )


def _build_monthly_snapshots(records: DataFrame) -> DataFrame:
    """Build one row per caller and active month, with its usage history and next-month churn label."""
    caller_window = Window.partitionBy("caller_prefix").orderBy("month_offset")

    def rolling_sum(column: str, start: int, end: int) -> Column:
        return coalesce_zero(F.sum(column).over(caller_window.rangeBetween(start, end)))

    return (
        records.where("caller_prefix IS NOT NULL AND month_offset <= 1")
        .groupBy("caller_prefix", "month_offset")
        .agg(
            F.count("*").alias("month_records"),
            F.expr("bit_count(bit_or(shiftleft(1L, day(event_date))))").alias(
                "active_days"
            ),
            F.expr("datediff(last_day(max(event_date)), max(event_date))").alias(
                "idle_days"
            ),
        )
        .withColumns(
            {
                "last_month_records": rolling_sum("month_records", -1, -1),
                "month_before_records": rolling_sum("month_records", -2, -2),
                "quarter_days": rolling_sum("active_days", -2, 0),
                "is_new": F.row_number().over(caller_window) == 1,
                "churned": rolling_sum("month_records", 1, 1) == 0,
            }
        )
    )


def _build_features() -> list[Column]:
    """Build volume, frequency and recency features, including idle time relative to the caller's usual activity."""
    return [
        F.log("month_records"),
        F.log("active_days"),
        F.log1p("last_month_records"),
        F.log1p("month_before_records"),
        F.log("quarter_days"),
        F.col("idle_days") / 30,
        F.log1p(F.col("idle_days") * F.col("quarter_days") / 90),
        F.col("is_new").cast("double"),
    ]
