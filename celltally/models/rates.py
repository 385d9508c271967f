"""Estimate the effective per-minute rate that each station charges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltally.schema import NORMAL_DURATION_RANGE


def fit_rates(records: DataFrame) -> DataFrame:
    """Fit ``cost = rate * minutes`` by least squares for each station's calls and data sessions.

    The closed-form solution needs only three sums per group, so all groups are fitted in one aggregation.
    ``explained_share`` is the uncentred R-squared: the fraction of the sum of squared costs explained by the fit.
    """
    seconds = F.col("duration").cast("double")
    cost = F.col("cost")
    sum_xy = F.sum(seconds * cost)
    sum_xx = F.sum(seconds * seconds)
    sum_yy = F.sum(cost * cost)
    return (
        records.where(F.col("service_type").isin("Call", "Data") & cost.isNotNull())
        .where(F.col("duration").between(*NORMAL_DURATION_RANGE))
        .groupBy("station_id", "service_type")
        .agg(
            F.count("*").alias("fitted_records"),
            (60 * sum_xy / sum_xx).alias("rate_per_minute"),
            F.try_divide(sum_xy / sum_xx * sum_xy, sum_yy).alias("explained_share"),
        )
    )
