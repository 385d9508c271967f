"""Tests for the duplicate record audit. All rows are synthetic."""

import re
from unittest import mock

import pytest
from pyspark.sql import functions as F

from celltally import schema
from celltally.operators.skew import crowded_keys
from celltally.quality import records
from tests.support import to_multiset, make_df, make_record

UNIQUE_RECORDS = [make_record(call_id=str(n)) for n in range(4000)]


def test_unskewed_records_are_shuffled_and_sorted_once(spark, capsys):
    records.summarize_duplicates(make_df(spark, UNIQUE_RECORDS)).explain()
    plan = capsys.readouterr().out
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == [
        "station_id",
        "call_id",
    ]
    assert plan.count("Sort [") == 1


@pytest.mark.parametrize("crowded", ["false", "true", "call_id <=> '1'"])
def test_null_and_edge_case_counts_are_unaffected_by_skew_handling(spark, crowded):
    null_fields = dict.fromkeys(schema.RECORD)
    rows = [
        make_record(**null_fields, file_name=name)
        for name in ("a", "a", None, None, "")
    ]
    rows += [
        make_record(station_id="no id", call_id=None, duration=duration)
        for duration in (1, 2, None)
    ]
    rows += [
        make_record(station_id="copies", call_id="1", cost=0.1, file_name=name)
        for name in "abab"
    ]
    rows += [
        make_record(station_id="copies", call_id="1", cost=None),
        make_record(station_id="copies", call_id="2"),
    ]
    rows += [
        make_record(station_id="zeros", cost=cost, file_name=name)
        for cost, name in zip((0.0, -0.0, 0.0), "aab")
    ]
    rows += [
        make_record(station_id="texts", call_id="", service_type=name)
        for name in ("SMS", "sms", "SMS ", "", None)
    ]
    rows += [make_record(station_id="huge", call_id="1", cost=1e19)] * 3
    with mock.patch.object(records, "crowded_keys", return_value=F.expr(crowded)):
        audit_df = records.summarize_duplicates(make_df(spark, rows))
    assert to_multiset(audit_df) == to_multiset(
        [
            (None, 5, 2, 2, 0, 0),
            ("no id", 3, 0, 0, 0, 0),
            ("copies", 6, 2, 1, 0.3, 1),
            ("zeros", 3, 1, 1, 0, 0),
            ("texts", 5, 0, 0, 0, 1),
            ("huge", 3, 2, 0, 2e19, 0),
        ]
    )


@pytest.mark.parametrize("call_id", ["placeholder", None])
def test_skewed_call_id_is_detected_and_fully_counted(spark, call_id):
    df = make_df(
        spark,
        UNIQUE_RECORDS
        + [make_record(call_id=call_id, duration=n % 500) for n in range(1000)],
    )
    unskewed_ids = to_multiset(
        df.where(~crowded_keys(df, ["call_id", "station_id"])).select("call_id")
    )
    assert (call_id,) not in unskewed_ids and len(unskewed_ids) > 0.9 * len(
        UNIQUE_RECORDS
    )
    assert to_multiset(records.summarize_duplicates(df)) == to_multiset(
        [("BTS-001", 5000, 500, 0, 100_000, int(call_id is not None))]
    )


def test_empty_input_returns_empty_summary(spark):
    assert records.summarize_duplicates(make_df(spark, [])).isEmpty()
