"""Forecast daily record counts per station several weeks ahead, for capacity planning."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from celltally.analytics.stations import count_daily_records
from celltally.functions.measures import coalesce_zero
from celltally.models.scoring import ScoringResult, log_model_metrics
from celltally.parameters import validate_positive_int
from celltally.storage.scratch import materialize

# Half-life of the exponentially decaying weights used to estimate a station's level.
HALF_LIFE_DAYS = 21
# Pseudo-count that shrinks each weekday factor towards 1, stabilizing the seasonality of low-traffic stations.
WEEKDAY_PRIOR = 20
# A station is treated as closed after this many inactive days, if at least as many records were expected in them.
CLOSED_AFTER = 10


def forecast_traffic(
    dated_records: DataFrame, first_day: date, days: int = 28
) -> ScoringResult:
    """Forecast ``days`` days starting at ``first_day`` using only earlier records, and join the actual counts.

    The expected count is the station's recent level times its day-of-week seasonal factor. Metrics are the
    total absolute error of the model and of a seasonal naive baseline that repeats the last week of history.
    """
    daily_counts = materialize(
        count_daily_records(dated_records.where("station_id IS NOT NULL")).select(
            "station_id",
            F.datediff("event_date", F.lit(first_day)).alias("day"),
            "total_records",
        )
    )
    day_offset = F.explode(
        F.sequence("weekday", F.lit(validate_positive_int(days, "days") + 6), F.lit(7))
    )
    predictions = materialize(
        _forecast_by_weekday(daily_counts.where("day < 0"))
        .withColumn("day", day_offset)
        .where(F.col("day") < days)
        .join(daily_counts, ["station_id", "day"], "left")
        .select(
            "station_id",
            F.date_add(F.lit(first_day), "day").alias("forecast_date"),
            coalesce_zero("total_records").alias("actual_records"),
            "predicted_records",
            "last_week",
        )
    )
    errors = predictions.selectExpr(
        "sum(abs(predicted_records - actual_records)) AS model_error",
        "sum(abs(last_week - actual_records)) AS last_week_error",
    )
    return log_model_metrics(
        "traffic forecast", predictions.drop("last_week"), **errors.first().asDict()
    )


def _forecast_by_weekday(history: DataFrame) -> DataFrame:
    """Return ``predicted_records`` and the ``last_week`` count for each station and ``weekday``."""
    decay = 0.5 ** (1 / HALF_LIFE_DAYS)
    record_count = F.col("total_records")
    weekday_totals = history.groupBy(
        "station_id", F.pmod("day", F.lit(7)).alias("weekday")
    ).agg(
        F.sum(record_count).alias("records"),
        F.sum(record_count * F.pow(decay, -F.col("day"))).alias("recent_records"),
        F.sum(F.when(F.col("day") >= -7, record_count)).alias("last_week"),
    )
    # Occurrences of each weekday since the station's first day, and the geometric sum of their decay weights.
    occurrences = F.floor((F.col("weekday") - F.col("first_day")) / 7)
    latest_weight = F.pow(decay, 7 - F.col("weekday"))
    weight_sum = latest_weight * (1 - F.pow(decay**7, occurrences)) / (1 - decay**7)

    station_window = Window.partitionBy("station_id")
    daily_mean = F.col("all_records") / -F.col("first_day")
    seasonality = (F.col("records") + WEEKDAY_PRIOR) / (
        daily_mean * occurrences + WEEKDAY_PRIOR
    )
    level = F.sum("recent_records").over(station_window) / F.sum(
        seasonality * weight_sum
    ).over(station_window)
    inactive_days = -1 - F.col("last_day")
    is_closed = F.least(inactive_days, inactive_days * level) >= CLOSED_AFTER
    # The median minimizes absolute error; floor(mean + 1/3) approximates it for a Poisson count.
    median = F.floor(level * seasonality + 1 / 3).cast("double")
    return (
        history.groupBy("station_id")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.sum(record_count).alias("all_records"),
        )
        .withColumn("weekday", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .join(weekday_totals, ["station_id", "weekday"], "left")
        .fillna(0)
        .select(
            "station_id",
            "weekday",
            F.when(is_closed, 0.0).otherwise(median).alias("predicted_records"),
            "last_week",
        )
    )
