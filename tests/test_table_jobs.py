"""Tests for the jobs that maintain the curated, compacted and corrected tables."""

from datetime import datetime
from pathlib import Path

import pytest

from celltally import schema
from celltally.plans import compaction, corrections
from celltally.sinks.parquet_table import ParquetTable
from tests.support import (
    SimulatedCrash,
    to_multiset,
    make_df,
    make_line,
    make_record,
    stop_after,
)

JANUARY, FEBRUARY, MARCH = (f"Telecom-1-2025{month:02}01-00.csv" for month in (1, 2, 3))


def get_file_mtimes(table, partition):
    return {
        path.name: path.stat().st_mtime_ns
        for path in Path(table.folder.path, partition).iterdir()
    }


def read_costs(table):
    return to_multiset(table.read().select("month", "cost"))


def test_compaction_splits_large_partition_of_duplicates_and_writes_small_partition_as_one_file(
    spark, tmp_path
):
    rows = [make_record(file_name=JANUARY)] * 1000 + [
        make_record(file_name=FEBRUARY, duration=n) for n in range(90)
    ]
    make_df(spark, [*rows, make_record(file_name="undated.csv")]).repartition(
        8
    ).write.parquet(str(tmp_path / "raw"))
    raw_df = spark.read.parquet(str(tmp_path / "raw"))
    table = compaction.get_or_create_daily_table(spark, str(tmp_path / "days"))
    for _ in range(2):
        compaction.compact_by_day(
            table, raw_df, str(tmp_path / "rejects"), rows_per_file=100
        )
    large_partition, small_partition = (
        compaction.summarize_daily_partitions(table).orderBy("event_date").collect()
    )
    assert (
        large_partition.total_records,
        small_partition.total_records,
        small_partition.data_files,
    ) == (1000, 90, 1)
    assert 1 < large_partition.data_files <= 10
    assert spark.read.parquet(str(tmp_path / "rejects")).count() == 1


def test_compaction_with_valid_file_names_writes_readable_empty_rejects_table(
    spark, tmp_path
):
    table = compaction.get_or_create_daily_table(spark, str(tmp_path / "days"))
    compaction.compact_by_day(
        table,
        make_df(spark, [make_record(file_name=JANUARY)] * 3),
        str(tmp_path / "rejects"),
    )
    assert (
        table.read().count(),
        spark.read.parquet(str(tmp_path / "rejects")).count(),
    ) == (3, 0)


def test_resent_files_replace_rows_by_file_name_exactly_once_despite_crashes(
    spark, tmp_path
):
    other_station_file = "Telecom-2-20250101-00.csv"
    delivered_at = datetime(2025, 4, 1, 12)
    store = corrections.get_or_create_record_store(spark, str(tmp_path / "store"))
    rejects_dir = str(tmp_path / "rejects")
    corrections.initialize_store(
        store,
        make_df(
            spark,
            [
                make_record(file_name=name)
                for name in (JANUARY, other_station_file, FEBRUARY, "x")
            ],
        ),
    )
    # The malformed line is synthetic test data.
    resent_deliveries = [
        (1, JANUARY, delivered_at, make_line(cost=9)),
        (2, JANUARY, delivered_at, make_line(cost=1) + "junk"),
        (3, FEBRUARY, delivered_at, ""),
    ]
    deliveries_df = make_df(
        spark,
        [
            *resent_deliveries,
            (4, MARCH, delivered_at, make_line(cost=3)),
            (5, "x", delivered_at, make_line()),
        ],
        schema.DELIVERY,
    )
    for write_count in (1, 4):
        with stop_after(
            ParquetTable, "write_as_distributed", write_count
        ), pytest.raises(SimulatedCrash):
            corrections.apply_deliveries(store, deliveries_df, rejects_dir)
    assert corrections.apply_deliveries(store, deliveries_df, rejects_dir) == 4
    mtimes_before_rerun = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")
    }
    assert corrections.apply_deliveries(store, deliveries_df, rejects_dir) == 0
    assert {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")
    } == mtimes_before_rerun
    assert to_multiset(store.read().select("file_name", "cost")) == to_multiset(
        [(JANUARY, 1.0), (other_station_file, 200.0), (MARCH, 3.0), ("x", 200.0)]
    )
    rejected_df = spark.read.parquet(rejects_dir).drop("event_date")
    assert to_multiset(rejected_df) == to_multiset(
        [(JANUARY, "junk", "field_count", 1), ("x", None, "file_name", 1)]
    )
