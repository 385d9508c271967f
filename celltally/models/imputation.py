"""Impute missing or misspelled service types from duration and cost, for revenue attribution."""

from datetime import datetime

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltally.functions.periods import loaded_before
from celltally.models.scoring import ScoringResult, log_model_metrics
from celltally.schema import SERVICES
from celltally.storage.scratch import materialize_and_measure


def impute_services(raw_records: DataFrame, training_cutoff: datetime) -> ScoringResult:
    """Train on rows with a valid service type loaded before ``training_cutoff``, and predict all other rows.

    A decision tree uses duration, cost and cost per second, since tariffs are simple ranges of these features.
    Identical rows are aggregated into one weighted example, and the result has one row per duration,
    cost and original service type. The metric is accuracy on the predicted rows that have a valid label.
    """
    label = F.array_position(F.lit(list(SERVICES)), F.col("service_type")) - 1
    is_training = F.coalesce(label >= 0, F.lit(False)) & loaded_before(training_cutoff)
    examples, training_count = materialize_and_measure(
        raw_records.where("duration IS NOT NULL AND cost IS NOT NULL")
        .groupBy("duration", "cost", "service_type", is_training.alias("for_learning"))
        .agg(F.count("*").alias("record_count")),
        F.count_if("for_learning"),
    )
    cost_per_second = F.col("cost") / F.greatest("duration", F.lit(1))
    examples = examples.withColumn(
        "features", array_to_vector(F.array("duration", "cost", cost_per_second))
    )
    inference_examples = examples.where("NOT for_learning")
    if training_count:
        tree = DecisionTreeClassifier(
            weightCol="record_count", maxDepth=8, maxBins=256, seed=0
        )
        predictions = tree.fit(
            examples.where("for_learning").withColumn("label", label)
        ).transform(inference_examples)
    else:
        predictions = inference_examples.withColumn("prediction", F.lit(0))

    service = F.lit(list(SERVICES))[F.col("prediction").cast("int")]
    imputed = predictions.select(
        "duration",
        "cost",
        "service_type",
        "record_count",
        service.alias("predicted_service"),
    )
    correct_count = F.when(
        F.col("predicted_service") == F.col("service_type"), F.col("record_count")
    ).otherwise(0)
    accuracy = (
        imputed.where(label >= 0)
        .agg(F.sum(correct_count) / F.sum("record_count"))
        .first()[0]
    )
    return log_model_metrics("service imputation", imputed, accuracy=accuracy)
