"""Tests for the revenue rollup: exact distinct caller counts at every level, with sufficient parallelism."""

import random
import re

from celltally import duckdb_sql, schema
from celltally.analytics import queries
from tests.support import assert_matches_sql, make_record, write_rows


def test_rollup_counts_distinct_callers_without_expanding_them_per_level(
    spark, tmp_path, monkeypatch, capsys
):
    rng = random.Random(0)
    rows = [
        make_record(
            caller_prefix=rng.choice([None, "", *"abcdefghijklmnopqrstuvwxyz"]),
            station_id=rng.choice([None, "BTS-001", "BTS-002"]),
            service_type=rng.choice([None, "Call", "SMS"]),
            file_name=f"Telecom-ALL-{rng.choice(['202412', '202501', '202512'])}01.csv",
        )
        for _ in range(200)
    ]
    write_rows(
        tmp_path / "cdr_raw.parquet",
        [*rows, make_record(caller_prefix=None, cost=None)],
        schema.RAW_RECORD,
    )
    monkeypatch.setattr(
        "celltally.analytics.dashboards._RECORDS_PER_TASK", 20, raising=False
    )
    rollup_df = queries.revenue_rollup(spark, str(tmp_path))
    rollup_df.explain()
    plan = capsys.readouterr().out
    assert not re.search(r"Expand .*caller_prefix", plan)
    assert re.search(r"hashpartitioning\(caller_prefix#\d+, 11\)", plan)
    assert_matches_sql(
        rollup_df,
        duckdb_sql.load_statement("celltally.analytics", "revenue_rollup"),
        str(tmp_path),
    )
