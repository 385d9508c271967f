"""Tests for the physical plan properties that the jobs rely on at scale."""

import inspect
import re

import pytest

from celltally.analytics import metrics
from celltally.analytics import queries as analytics
from celltally.functions.file_names import parse_file_names
from celltally.plans import queries as plans
from celltally.quality import queries as quality
from celltally.session import default_settings
from celltally.sources.station_files import StationFiles
from tests.support import to_multiset, make_line, write_files

DISABLE_AUTO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
QUERIES = [
    pytest.param(query, id=name)
    for module in (analytics, quality)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__
]


@pytest.fixture
def plan_of(spark, capsys):
    """Return a function that captures a physical plan with auto-broadcast disabled, to simulate large tables."""

    def explain(df):
        with default_settings(spark, DISABLE_AUTO_BROADCAST):
            df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", QUERIES)
def test_queries_avoid_cartesian_joins_and_python_udfs(
    spark, odd_tables, plan_of, query
):
    plan = plan_of(query(spark, odd_tables))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )


def test_top_k_queries_apply_limit_before_shuffle(spark, odd_tables, plan_of):
    assert "TakeOrderedAndProject" in plan_of(
        analytics.sql_top_callers(spark, odd_tables)
    )
    assert "row_number(), 10, Partial" in plan_of(
        analytics.top_callers_per_station(spark, odd_tables)
    )


def test_file_arrival_audits_prune_content_column(spark, odd_tables, plan_of):
    for query in (
        quality.hourly_batch_completeness,
        quality.missing_station_files,
        quality.delivery_delay_by_station,
    ):
        assert "content" not in plan_of(query(spark, odd_tables))


def test_rate_card_join_broadcasts_instead_of_shuffling_records(
    spark, odd_tables, plan_of
):
    plan = plan_of(quality.tariff_violations(spark, odd_tables))
    assert "BroadcastHashJoin" in plan and plan.count("hashpartitioning") == 1


def test_month_filter_skips_files_from_other_months(spark, tmp_path):
    may_file = "Telecom-1-20250501-00.csv"
    june_file = "Telecom-1-20250601-00.csv"
    files = StationFiles(
        spark, write_files(tmp_path, {may_file: make_line(), june_file: make_line()})
    )
    (tmp_path / may_file).unlink()

    def compute_revenue(month):
        return to_multiset(
            metrics.revenue(
                files.where(metrics.in_month(month)).records(), ["station_id"]
            )
        )

    assert compute_revenue("2025-06") == to_multiset([("BTS-001", 200.0, 1)])
    with pytest.raises(Exception, match="FileNotFound"):
        compute_revenue("2025-05")


def test_top_k_rankings_from_files_avoid_full_sort(spark, tmp_path, plan_of):
    records_df = StationFiles(
        spark, write_files(tmp_path, {"Telecom-1-20250601-00.csv": make_line()})
    ).records()
    for ranking_df in metrics.get_top_k_rankings(metrics.usage_totals(records_df)):
        plan = plan_of(ranking_df)
        assert "TakeOrderedAndProject" in plan and not re.search("Sort|Window", plan)
