"""Detect days when a caller's usage far exceeds their baseline, which may indicate theft or misuse."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from celltally.functions.measures import sum_money, coalesce_zero
from celltally.storage.scratch import materialize, materialize_and_observe

# Lower bound on the standard deviation, on the log scale.
MIN_SPREAD = 0.25

_SIGNALS = {"records": "total_records", "cost": "total_cost", "receivers": "receivers"}


def detect_anomalous_days(
    dated_records: DataFrame, threshold: float = 3.0
) -> DataFrame:
    """Return the caller-days with an anomaly score above ``threshold``, highest score first.

    Each day has three signals: record count, total cost and distinct receivers. A signal's baseline is
    the mean and standard deviation of its log over the caller's *other* active days (leave-one-out),
    so a spike cannot mask itself. The standard deviation is floored at the network's pooled
    within-caller value; otherwise a single data session could flag a low-variance caller. ``score``
    is the largest z-score, ``main_signal`` is the signal that produced it, and the ``usual_*`` columns
    hold the leave-one-out means converted back from the log scale.

    Every caller-day is scored. Baselines are shrunk towards the network mean (empirical Bayes), more so
    for short histories and low between-caller variance. Days with no history use the network baseline alone.
    """
    caller_window = Window.partitionBy("caller_prefix")
    log_signals = {
        f"{signal}_level": F.log1p(F.greatest(name, F.lit(0)))
        for signal, name in _SIGNALS.items()
    }
    other_days = F.col("other_days")
    caller_stats = {"other_days": F.count("*").over(caller_window) - 1}
    network_aggs = {}
    for signal in _SIGNALS:
        caller_stats[f"{signal}_mean"] = F.avg(f"{signal}_level").over(caller_window)
        caller_stats[f"{signal}_variance"] = F.var_pop(f"{signal}_level").over(
            caller_window
        )
        network_aggs |= {
            f"{signal}_mean": F.avg(f"{signal}_level"),
            f"{signal}_overall": F.var_pop(f"{signal}_level"),
            f"{signal}_within": F.try_divide(
                F.sum(f"{signal}_variance"), F.sum(other_days / (other_days + 1))
            ),
        }
    daily_usage, network_stats = materialize_and_observe(
        _aggregate_daily_usage(dated_records)
        .withColumns(log_signals)
        .withColumns(caller_stats),
        **network_aggs,
    )

    signal_scores, baseline_cols = [], []
    for signal in _SIGNALS:
        within_var = max(network_stats[f"{signal}_within"], MIN_SPREAD**2)
        prior_days = within_var / max(
            network_stats[f"{signal}_overall"] - within_var, MIN_SPREAD**2
        )
        log_value = F.col(f"{signal}_level")
        mean = F.col(f"{signal}_mean")
        baseline = (
            mean * (other_days + 1)
            - log_value
            + prior_days * network_stats[f"{signal}_mean"]
        ) / (other_days + prior_days)
        sum_squares = (other_days + 1) * (
            F.col(f"{signal}_variance")
            - F.try_divide((log_value - mean) ** 2, other_days)
        )
        stddev = F.sqrt(
            F.greatest(F.try_divide(sum_squares, other_days), F.lit(within_var))
            * (1 + 1 / (other_days + prior_days))
        )
        signal_scores.append(
            _signal_score_struct((log_value - baseline) / stddev, signal)
        )
        baseline_cols.append(
            F.expm1(
                F.coalesce(mean - F.try_divide(log_value - mean, other_days), baseline)
            ).alias(f"usual_{signal}")
        )
    anomalies = materialize(
        daily_usage.withColumn("worst", F.greatest(*signal_scores))
        .select(
            "caller_prefix", "event_date", *_SIGNALS.values(), *baseline_cols, "worst.*"
        )
        .where(F.col("score") > threshold)
    )
    return anomalies.orderBy(F.desc("score"), "caller_prefix", "event_date")


def _signal_score_struct(z_score: Column, signal: str) -> Column:
    return F.struct(z_score.alias("score"), F.lit(signal).alias("main_signal"))


def _aggregate_daily_usage(dated_records: DataFrame) -> DataFrame:
    return (
        dated_records.where("caller_prefix IS NOT NULL")
        .groupBy("caller_prefix", "event_date")
        .agg(
            F.count("*").alias("total_records"),
            coalesce_zero(sum_money()).alias("total_cost"),
            F.count_distinct("receiver_prefix").alias("receivers"),
        )
    )
