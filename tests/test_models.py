"""Tests for the models: held-out accuracy, invariants and absence of data leakage."""

import json
import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from celltally.functions.file_names import parse_file_names, parse_hourly_file_names
from celltally.models import (
    churn,
    forecast,
    imputation,
    nuisance,
    queries,
    scoring,
    unusual_days,
)
from celltally.schema import SERVICES
from celltally.sources.tables import read_table
from tests.support import to_multiset, make_df, make_record

JUNE, JULY = date(2025, 6, 1), date(2025, 7, 1)


@pytest.fixture
def raw(spark, generated_tables):
    return read_table(spark, generated_tables, "cdr_raw")


def make_record_on(day, **fields):
    return make_record(file_name=f"Telecom-ALL-{day:%Y%m%d}.csv", **fields)


def reference_area_under_roc(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def distances_to_assigned_centroids(points, labels):
    """Return each point's distance to its assigned centroid, asserting that no other centroid is closer."""
    points, labels = np.array(points), np.array(labels)
    centroids = {label: points[labels == label].mean(axis=0) for label in set(labels)}
    distances = np.array(
        [
            np.linalg.norm(point - centroids[label])
            for point, label in zip(points, labels)
        ]
    )
    assert centroids.keys() <= {0, 1, 2, 3}
    for centroid in centroids.values():
        assert (distances <= np.linalg.norm(points - centroid, axis=1) + 1e-9).all()
    return distances


def test_area_under_roc_gives_ties_half_weight(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice([0.5, -3.0, rng.random()]), rng.random() < 0.3) for _ in range(500)
    ]
    scored_df = make_df(spark, rows, {"p": "double", "truth": "boolean"})
    assert scoring.area_under_roc(scored_df, F.col("p"), "truth") == pytest.approx(
        reference_area_under_roc(*zip(*rows))
    )
    assert scoring.area_under_roc(scored_df.where("truth"), F.col("p"), "truth") is None


@pytest.mark.parametrize(
    ("labels", "ends"),
    [
        ([], (0.5, 0.5)),
        ([True, True], (1, 1)),
        ([False], (0, 0)),
        ([False, True], (0, 1)),
    ],
)
def test_logistic_regression_handles_degenerate_training_data(spark, labels, ends):
    train_df = make_df(
        spark,
        [(10.0 * n, label) for n, label in enumerate(labels)],
        {"x": "double", "y": "boolean"},
    )
    probability = scoring.fit_logistic_regression(
        train_df, [F.col("x"), F.lit(1.0)], "y"
    )
    predictions = (
        make_df(spark, [(0.0,), (10.0,)], {"x": "double"}).select(probability).collect()
    )
    assert [row[0] for row in predictions] == pytest.approx(ends, abs=0.01)


def test_forecast_beats_seasonal_naive_baseline_without_leakage(raw):
    records_df = parse_file_names(raw)
    counts = to_multiset(records_df.select("station_id", "event_date").dropna())
    result = forecast.forecast_traffic(records_df, JULY)
    rows = result.rows.collect()
    stations = {station for station, day in counts if day < JULY}
    days = [JULY + timedelta(n) for n in range(28)]
    assert to_multiset([row[:3] for row in rows]) == to_multiset(
        [(s, day, counts[s, day]) for s in stations for day in days]
    )
    baseline_days = {day: JULY + timedelta(n % 7 - 7) for n, day in enumerate(days)}
    assert result.quality == {
        "model_error": sum(abs(actual - predicted) for _, _, actual, predicted in rows),
        "last_week_error": sum(
            abs(n - counts[s, baseline_days[day]]) for s, day, n, _ in rows
        ),
    }
    assert result.quality["model_error"] < 0.85 * result.quality["last_week_error"]
    history_only_df = forecast.forecast_traffic(
        records_df.where(F.col("event_date") < JULY), JULY
    ).rows
    assert to_multiset(history_only_df.drop("actual_records")) == to_multiset(
        result.rows.drop("actual_records")
    )


def test_forecast_handles_weekly_seasonality_and_new_or_closed_stations(spark):
    history = [JULY - timedelta(n) for n in range(1, 57)]
    rows = [
        make_record_on(day, station_id="office")
        for day in history
        for _ in range(60 if day.weekday() < 5 else 20)
    ]
    rows += [make_record_on(day, station_id="new") for day in history[:2]] * 30
    rows += [make_record_on(day, station_id="closed") for day in history[14:]] * 10
    rows += [
        make_record_on(JULY, station_id="not yet open"),
        make_record_on(JUNE, station_id=None),
        make_record_on(date(1900, 1, 1), station_id=""),
    ]
    result = forecast.forecast_traffic(
        parse_file_names(make_df(spark, rows)), JULY, days=10
    ).rows.collect()
    assert len(result) == 4 * 10
    for station, day, _, predicted in result:
        expected = {
            "office": 60 if day.weekday() < 5 else 20,
            "new": 30,
            "closed": 0,
            "": 0,
        }[station]
        assert predicted == pytest.approx(expected, rel=0.1)


def test_stations_are_assigned_to_nearest_cluster_centroid(spark, tables, tmp_path):
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for station, hour in (
        parse_hourly_file_names(read_table(spark, tables, "cdr_raw"))
        .select("station_id", "event_hour")
        .collect()
    ):
        hourly_counts[station][hour] += 1
    rows = queries.station_profile_clusters(
        spark, tables, str(tmp_path / "centres")
    ).collect()
    hourly_counts.pop(None, None)
    expected = [
        (station, counts.sum(), counts.argmax())
        for station, counts in hourly_counts.items()
        if counts.sum() >= 100
    ]
    assert to_multiset([row[:3] for row in rows]) == to_multiset(expected)
    profiles = [hourly_counts[row.station_id] / row.total_records for row in rows]
    distances = distances_to_assigned_centroids(
        profiles, [row.cluster_id for row in rows]
    )
    assert [row.distance for row in rows] == pytest.approx(distances.tolist())
    saved_centroids = dict(spark.read.parquet(str(tmp_path / "centres")).collect())
    assert [
        math.dist(p, saved_centroids[row.cluster_id]) for p, row in zip(profiles, rows)
    ] == pytest.approx(distances.tolist())
    assert not rows or np.mean(distances**2) <= np.var(profiles, axis=0).sum() / 2


def test_callers_are_assigned_to_nearest_segment_centroid(spark, tables):
    usage = defaultdict(Counter)
    for caller, service in (
        read_table(spark, tables, "cdr_raw")
        .select("caller_prefix", "service_type")
        .collect()
    ):
        if caller is not None and service in SERVICES:
            usage[caller][service] += 1
    rows = queries.caller_usage_segments(spark, tables).collect()
    assert {row[0]: row[1:5] for row in rows} == {
        caller: pytest.approx(
            (
                *(counts[service] / counts.total() for service in SERVICES),
                math.log10(counts.total()),
            )
        )
        for caller, counts in usage.items()
    }
    points = [row[1:5] for row in rows]
    distances = distances_to_assigned_centroids(
        points, [row.segment_id for row in rows]
    )
    assert not rows or np.mean(distances**2) <= np.var(points, axis=0).sum() / 2


def test_service_type_is_imputed_from_duration_and_cost(raw):
    result = imputation.impute_services(raw, datetime(2025, 7, 1))
    rows = result.rows.collect()
    assert {row[:3]: row.record_count for row in rows} == Counter(
        (row.duration, row.cost, row.service_type)
        for row in raw.dropna(subset=["duration", "cost"]).collect()
        if row.service_type not in SERVICES or row.loaded_at >= datetime(2025, 7, 1)
    )
    labelled = [row for row in rows if row.service_type in SERVICES]
    accuracy = np.average(
        [r.service_type == r.predicted_service for r in labelled],
        weights=[r[3] for r in labelled],
    )
    assert result.quality["accuracy"] == pytest.approx(accuracy)
    assert accuracy > 0.98


def test_churn_scores_beat_volume_baseline_without_leakage(raw):
    records_df = parse_file_names(raw)
    monthly_counts = to_multiset(
        records_df.select("caller_prefix", "report_month").dropna()
    )
    result = churn.score_churn(records_df, "2025-06")
    callers, counts, churned, scores = zip(*result.rows.collect())
    assert to_multiset(list(zip(callers, counts, churned))) == to_multiset(
        [
            (caller, n, not monthly_counts[caller, "2025-07"])
            for (caller, month), n in monthly_counts.items()
            if month == "2025-06"
        ]
    )
    model_auc = reference_area_under_roc(scores, churned)
    baseline_auc = reference_area_under_roc(np.negative(counts), churned)
    assert result.quality == pytest.approx(
        {"model_auc": model_auc, "fewest_records_auc": baseline_auc}
    )
    assert model_auc > baseline_auc + 0.02
    history_only_df = churn.score_churn(
        records_df.where(F.col("event_date") < JULY), "2025-06"
    ).rows
    assert dict(
        history_only_df.select("caller_prefix", "churn_score").collect()
    ) == pytest.approx(dict(zip(callers, scores)))


def test_nuisance_scores_generalize_to_test_set_without_label_leakage(
    spark, raw, generated_tables
):
    reviews_df = read_table(spark, generated_tables, "caller_reviews")
    result = nuisance.score_nuisance_callers(raw, reviews_df, JUNE)
    held_out = (
        result.rows.where("split = 'test'").select("nuisance_score", "label").collect()
    )
    assert result.quality["test_auc"] == pytest.approx(
        reference_area_under_roc(*zip(*held_out))
    )
    assert result.quality["test_auc"] > 0.9

    flipped_df = reviews_df.withColumn(
        "is_nuisance", F.col("is_nuisance") != (F.col("reviewed_on") >= JUNE)
    )
    original_scores, flipped_label_scores = (
        dict(scored.rows.select("caller_prefix", "nuisance_score").collect())
        for scored in (result, nuisance.score_nuisance_callers(raw, flipped_df, JUNE))
    )
    assert flipped_label_scores == pytest.approx(original_scores)


def test_every_caller_is_scored_and_labelled_from_latest_review(spark, tables):
    reviews = read_table(spark, tables, "caller_reviews").collect()
    latest_labels = {}
    for row in sorted(reviews, key=lambda r: (r.reviewed_on, r.review_id)):
        if row.is_nuisance is not None:
            latest_labels[row.phone_number] = (
                row.is_nuisance,
                "train" if row.reviewed_on < JUNE else "test",
            )
    caller_counts = to_multiset(
        read_table(spark, tables, "cdr_raw").select("caller_prefix").dropna()
    )
    rows = queries.nuisance_caller_scores(spark, tables).collect()
    assert to_multiset([row[:4] for row in rows]) == to_multiset(
        [
            (caller, n, *latest_labels.get(caller, (None, "unreviewed")))
            for (caller,), n in caller_counts.items()
        ]
    )
    assert all(0 <= row.nuisance_score <= 1 for row in rows)


@pytest.mark.parametrize("tables", ["odd", "empty"], indirect=True)
@pytest.mark.parametrize(
    ("query", "sound"),
    [
        (queries.station_traffic_forecast, "predicted_records BETWEEN 0 AND 1000"),
        (
            queries.service_type_imputation,
            "predicted_service IN ('Call', 'SMS', 'Data')",
        ),
        (
            queries.caller_churn_scores,
            "churn_score BETWEEN 0 AND 1 AND june_records > 0",
        ),
        (queries.unusual_caller_days, "score BETWEEN 0 AND 1000"),
    ],
)
def test_predictions_are_valid_on_degenerate_data(spark, tables, query, sound):
    assert all(row[0] for row in query(spark, tables).selectExpr(sound).collect())


def test_anomaly_detection_uses_per_caller_baseline(spark):
    days = [JUNE + timedelta(n) for n in range(20)]
    rows = [
        make_record_on(day, caller_prefix=caller)
        for day in days
        for caller in ("stolen", "spammer", "steady")
    ]
    rows += [
        make_record_on(day, caller_prefix="busy", receiver_prefix=str(n))
        for day in days
        for n in range(50 + day.day)
    ]
    rows += [make_record_on(days[5], caller_prefix="stolen", cost=900_000.0)]
    rows += [make_record_on(days[9], caller_prefix="spammer", cost=0.0)] * 40
    rows += [make_record_on(JUNE, caller_prefix=None)] * 99 + [
        make_record_on(JUNE, caller_prefix="steady", cost=None)
    ]
    anomalies = unusual_days.detect_anomalous_days(
        parse_file_names(make_df(spark, rows))
    ).collect()
    assert [
        (row.caller_prefix, row.event_date, row.main_signal) for row in anomalies
    ] == [
        ("stolen", days[5], "cost"),
        ("spammer", days[9], "records"),
    ]
    assert (anomalies[0].usual_records, anomalies[0].usual_cost) == pytest.approx(
        (1, 200)
    )


def test_burst_is_flagged_with_little_or_no_history(spark):
    rows = [
        make_record_on(JUNE + timedelta(day), caller_prefix=str(caller))
        for day in range(10)
        for caller in range(30)
    ]
    rows += [
        make_record_on(JUNE + timedelta(day), caller_prefix=caller)
        for day in (0, 1)
        for caller in ("third day", "modest")
    ]
    rows += [
        make_record_on(JUNE + timedelta(2), caller_prefix=caller, cost=9000.0)
        for caller in ("third day", "first day")
    ] * 2000
    anomalies_df = unusual_days.detect_anomalous_days(
        parse_file_names(make_df(spark, rows))
    ).select("caller_prefix", "event_date")
    assert sorted(anomalies_df.collect()) == [
        (caller, JUNE + timedelta(2)) for caller in ("first day", "third day")
    ]


def test_query_writes_model_quality_metrics(spark, generated_tables, tmp_path):
    queries.station_traffic_forecast(spark, generated_tables, quality=str(tmp_path))
    assert min(json.loads((tmp_path / "quality.json").read_text()).values()) > 0
