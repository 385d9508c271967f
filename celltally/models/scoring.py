"""Shared utilities for predictive models: logistic regression and evaluation metrics."""

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltally.operators.distribution import with_running_total
from celltally.storage.folder import folder_at
from celltally.storage.scratch import materialize_and_measure, new_scratch_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScoringResult:
    """A model's predictions and its evaluation metrics on held-out data. Undefined metrics are None."""

    rows: DataFrame
    quality: dict[str, float | None]

    def store_quality(self, location: str | None = None) -> DataFrame:
        """Write the figures as ``quality.json`` into a folder, by default in scratch space, and return the rows."""
        spark = self.rows.sparkSession
        folder = folder_at(
            spark, location or new_scratch_path(spark, "model-quality")
        ).create()
        with folder.replace("quality.json") as file:
            file.write(json.dumps(self.quality, indent=2).encode())
        return self.rows


def log_model_metrics(
    model_name: str, predictions: DataFrame, **quality: float | None
) -> ScoringResult:
    """Log a model's evaluation metrics and return them with its predictions."""
    log.info(
        "%s: %s",
        model_name,
        ", ".join(f"{name} = {value}" for name, value in quality.items()),
    )
    return ScoringResult(predictions, quality)


def fit_logistic_regression(
    train_df: DataFrame,
    features: Sequence[Column],
    label_col: str,
    reg_param: float = 1e-3,
) -> Column:
    """Fit a logistic regression and return the predicted probability as an expression over ``features``.

    Uses iteratively reweighted least squares, which converges in a few passes. Fitting is skipped if
    the training set has a single class (returns that label) or is empty (returns 0.5).
    """
    examples, centered_label_mean = materialize_and_measure(
        train_df.select(
            F.array(*features).alias("values"),
            F.col(label_col).cast("double").alias("label"),
        ),
        F.avg(F.col("label") - 0.5),
    )
    if abs(centered_label_mean) == 0.5 or (
        centered_label_mean == 0 and examples.isEmpty()
    ):
        return F.lit(0.5 + centered_label_mean)
    model = GeneralizedLinearRegression(
        family="binomial", regParam=reg_param, tol=1e-3
    ).fit(examples.withColumn("features", array_to_vector("values")))
    margin = sum(
        (float(weight) * x for weight, x in zip(model.coefficients, features)),
        F.lit(model.intercept),
    )
    return 1 / (1 + F.exp(-margin))


def area_under_roc(df: DataFrame, score: Column, label_col: str) -> float | None:
    """Compute the ROC AUC, counting tied scores as half. Return None if either class is missing."""
    histogram = df.groupBy(score.cast("double").alias("score")).agg(
        F.count_if(label_col).alias("positives"),
        F.count_if(~F.col(label_col)).cast("double").alias("negatives"),
    )
    auc_expr = "try_divide(sum(negatives * (weight_above + positives / 2)), sum(negatives * weight_total))"
    return (
        with_running_total(histogram, "score", "positives")
        .selectExpr(auc_expr)
        .first()[0]
    )
