"""Check approximate aggregations against exact results, including inputs that exceed sketch capacity."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest

from celltally import duckdb_sql
from celltally.analytics import estimates, queries
from tests.support import to_multiset, connect_duckdb


def fetch_dated_rows(tables, columns):
    records_sql = duckdb_sql.load_statement("celltally.sources", "dated_records")
    return (
        connect_duckdb(tables).sql(f"SELECT {columns} FROM ({records_sql})").fetchall()
    )


def group_by_key(rows):
    groups = defaultdict(list)
    for *key, value in rows:
        groups[tuple(key)].append(value)
    return groups


def approx_distinct_callers(callers):
    return pytest.approx(len(set(callers) - {None}), rel=0.03)


def test_distinct_callers(spark, tables):
    groups = group_by_key(
        fetch_dated_rows(tables, "report_month, station_id, caller_prefix")
    )
    actual = {
        row[:2]: row[2:]
        for row in queries.approx_distinct_callers(spark, tables).collect()
    }
    assert actual == {
        key: (len(callers), approx_distinct_callers(callers))
        for key, callers in groups.items()
    }


def test_distinct_callers_unaffected_by_duplicates_and_row_order(spark):
    records_df = spark.range(50_000, numPartitions=1).selectExpr(
        "'2025-06' AS report_month",
        "string(id % 5) AS station_id",
        "string(id) AS caller_prefix",
    )
    baseline = to_multiset(
        estimates.estimate_distinct_callers(records_df).drop("total_records")
    )
    assert (
        to_multiset(
            estimates.estimate_distinct_callers(
                records_df.union(records_df).repartition(7)
            ).drop("total_records")
        )
        == baseline
    )
    assert [estimate for *_, estimate in baseline] == pytest.approx(
        [10_000] * 5, rel=0.03
    )


def test_rolling_active_callers(spark, tables):
    callers_by_day = {
        day: callers
        for (day,), callers in group_by_key(
            fetch_dated_rows(tables, "event_date, caller_prefix")
        ).items()
    }

    def approx_active_callers(day, window_days):
        return approx_distinct_callers(
            caller
            for offset in range(window_days)
            for caller in callers_by_day.get(day - timedelta(offset), [])
        )

    date_range = (
        [
            min(callers_by_day) + timedelta(n)
            for n in range((max(callers_by_day) - min(callers_by_day)).days + 1)
        ]
        if callers_by_day
        else []
    )
    actual = {
        row[0]: row[1:]
        for row in queries.approx_rolling_active_callers(spark, tables).collect()
    }
    assert actual == {
        day: (
            len(callers_by_day.get(day, [])),
            *(approx_active_callers(day, window_days) for window_days in (1, 7, 30)),
        )
        for day in date_range
    }


def assert_heavy_callers(actual, exact_counts):
    total = exact_counts.total()
    assert {row.caller_prefix for row in actual} >= {
        caller for caller, n in exact_counts.items() if n > total / 1000
    }
    for caller, estimate, all_transactions in actual:
        assert exact_counts[caller] >= total / 2000
        assert abs(estimate - exact_counts[caller]) <= total / 2000
        assert all_transactions == total


def test_heavy_callers(spark, tables):
    callers = (
        connect_duckdb(tables)
        .sql("SELECT caller_prefix FROM cdr_raw WHERE caller_prefix IS NOT NULL")
        .fetchall()
    )
    assert_heavy_callers(
        queries.approx_heavy_callers(spark, tables).collect(),
        Counter(c for (c,) in callers),
    )


def test_finds_heavy_hitters_near_threshold_when_cardinality_exceeds_sketch_capacity(
    spark,
):
    caller_expr = """CASE WHEN id % 997 = 0 THEN 'scattered' WHEN id < 405 THEN 'early' WHEN id > 399590 THEN 'late'
                     WHEN id % 2100 = 1 THEN 'light' ELSE string(id) END AS caller_prefix"""
    records_df = spark.range(400_000, numPartitions=5).selectExpr(caller_expr)
    exact_counts = Counter(records_df.toArrow()["caller_prefix"].to_pylist())
    actual = estimates.find_heavy_hitter_callers(records_df).collect()
    assert_heavy_callers(actual, exact_counts)
    assert {row.caller_prefix for row in actual} == {"scattered", "early", "late"}


def test_cost_quantiles(spark, tables):
    groups = group_by_key(
        row
        for row in fetch_dated_rows(tables, "report_month, service_type, cost")
        if row[2] is not None
    )
    actual = {
        row[:2]: row[2:]
        for row in queries.approx_cost_quantiles(spark, tables).collect()
    }
    assert actual.keys() == groups.keys()
    for key, (count, *quantiles) in actual.items():
        costs = sorted(groups[key])
        assert count == len(costs) and quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.005) * count), 1)
            max_rank = math.ceil((probability + 0.005) * count)
            assert estimate in costs[min_rank - 1 : max_rank]


def test_busy_station_overlap(spark, tables):
    rows = (
        connect_duckdb(tables)
        .sql("SELECT station_id, caller_prefix FROM cdr_raw")
        .fetchall()
    )
    callers_by_station = {
        station: callers
        for (station,), callers in group_by_key(
            row for row in rows if None not in row
        ).items()
    }
    top_stations = sorted(
        callers_by_station,
        key=lambda station: (-len(callers_by_station[station]), station),
    )[:10]
    actual = {
        row[:2]: row[2:]
        for row in queries.approx_busy_station_overlap(spark, tables).collect()
    }
    assert actual == {
        (a, b): (
            approx_distinct_callers(callers_by_station[a] + callers_by_station[b]),
            approx_distinct_callers(
                set(callers_by_station[a]) & set(callers_by_station[b])
            ),
        )
        for a, b in combinations(sorted(top_stations), 2)
    }


def test_station_overlap_when_cardinality_exceeds_sketch_capacity(spark):
    records_df = spark.range(300_000).selectExpr(
        "if(id < 150000, 'A', 'B') AS station_id",
        "string(id % 200000) AS caller_prefix",
    )
    ((_, _, union_size, intersection_size),) = estimates.estimate_top_station_overlap(
        records_df
    ).collect()
    assert (union_size, intersection_size) == pytest.approx(
        (200_000, 100_000), abs=6000
    )
