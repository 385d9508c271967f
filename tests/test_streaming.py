"""Streaming jobs must produce the same table regardless of batch boundaries and restarts."""

import os
import random
from datetime import date, datetime
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from celltally import duckdb_sql, schema
from celltally.sinks.parquet_table import ParquetTable
from celltally.sources.station_files import StationFiles
from celltally.sources.tables import TABLES, read_table, stream_table
from celltally.streaming import deliveries, records
from celltally.streaming.ingest import summarize_ingested_files, ingest_files
from tests.support import (
    assert_matches_sql,
    to_multiset,
    read_folder_contents,
    make_df,
    make_line,
    make_record,
    stop_after,
    write_files,
    write_rows,
)


class StreamFeeder:
    """Streaming test source that appends one Parquet file per micro-batch."""

    def __init__(self, spark, base_dir, name):
        self.spark = spark
        self.folder = base_dir
        self.name = name
        self.batches = 0
        self.target = str(base_dir / "live")

    def add(self, rows):
        self.batches += 1
        path = self.folder / f"{self.name}.parquet" / f"{self.batches}.parquet"
        write_rows(path, rows, TABLES[self.name])
        os.utime(path, (self.batches, self.batches))

    def stream(self):
        return stream_table(self.spark, str(self.folder), self.name, max_files=1)


@pytest.mark.parametrize(
    ("job", "source", "statement", "layout_column"),
    [
        (
            records.hourly_station_traffic,
            "cdr_raw",
            "stream_hourly_station_traffic",
            "",
        ),
        (records.top_callers, "cdr_raw", "stream_top_callers", ""),
        (records.uptime_spells, "cdr_raw", "stream_station_uptime_spells", "end_date"),
        (
            deliveries.corrected_daily_revenue,
            "landing_files",
            "stream_resend_corrections",
            "",
        ),
        (deliveries.batch_status, "landing_files", "stream_batch_completeness", ""),
    ],
)
def test_out_of_order_batches_and_restarts_do_not_change_result(
    spark, odd_tables, tmp_path, job, source, statement, layout_column
):
    rows = pq.read_table(f"{odd_tables}/{source}.parquet").to_pylist()
    random.Random(1).shuffle(rows)
    feeder = StreamFeeder(spark, tmp_path, source)
    for offset in range(3):
        feeder.add(rows[offset::3])
    for method_name, call_count in (("update", 2), ("write_as_distributed", 1)):
        with stop_after(ParquetTable, method_name, call_count), pytest.raises(
            StreamingQueryException
        ):
            job(feeder.stream(), feeder.target).result()
    result_df = job(feeder.stream(), feeder.target).result().drop(layout_column)
    assert_matches_sql(
        result_df,
        duckdb_sql.load_statement("celltally.streaming", statement),
        odd_tables,
    )


def test_late_record_merges_uptime_intervals_across_month_boundary(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, "cdr_raw")

    def process_hours(*hours):
        feeder.add([make_record(file_name=f"Telecom-1-{hour}.csv") for hour in hours])
        return to_multiset(
            records.uptime_spells(feeder.stream(), feeder.target)
            .result()
            .drop("station_id", "end_date")
        )

    assert len(process_hours("20250531-21", "20250601-03")) == 2
    merged_interval = (datetime(2025, 5, 31, 21), datetime(2025, 6, 1, 4), 3, 4)
    assert process_hours("20250601-00", "20250601-03") == to_multiset([merged_interval])
    assert process_hours("20250601-99") == to_multiset([merged_interval])


def test_uptime_interval_extended_into_next_month_survives_restart(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, "cdr_raw")
    for hour in ("20250531-21", "20250601-00"):
        feeder.add([make_record(file_name=f"Telecom-1-{hour}.csv")])
    with stop_after(ParquetTable, "replace_partitions", 3), pytest.raises(
        StreamingQueryException
    ):
        records.uptime_spells(feeder.stream(), feeder.target).result()
    intervals_df = (
        records.uptime_spells(feeder.stream(), feeder.target)
        .result()
        .drop("station_id", "end_date")
    )
    assert to_multiset(intervals_df) == to_multiset(
        [(datetime(2025, 5, 31, 21), datetime(2025, 6, 1, 1), 2, 2)]
    )


def test_newer_deliveries_retract_superseded_revenue(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, "landing_files")
    name = "Telecom-1-20250601-00.csv"

    def process_delivery(delivery_id, file_name, content):
        feeder.add([(delivery_id, file_name, datetime(2025, 6, 2), content)])
        revenue_df = deliveries.corrected_daily_revenue(
            feeder.stream(), feeder.target
        ).result()
        return dict(revenue_df.select("service_type", "total_revenue").collect())

    assert process_delivery(2, name, make_line(cost=5)) == {"Call": 5}
    assert process_delivery(1, name, make_line(service_type="SMS")) == {"Call": 5}
    assert process_delivery(3, name, make_line(service_type="Data", cost=7)) == {
        "Data": 7
    }
    assert process_delivery(0, "Telecom-ALL-20250601.csv", "") == {}


def test_station_revenue_upserts_incoming_keys_and_preserves_other_rows(
    spark, tmp_path
):
    feeder = StreamFeeder(spark, tmp_path, "cdr_raw")
    unchanged_rows = [("2025-06", "BTS-002", 1.0, 1)] * 2 + [
        (None, None, 1.0, 1),
        ("", "BTS-001", 1.0, 1),
    ]
    stale_rows = [("2025-06", "BTS-001", 9.0, 9)] * 2 + [("2025-06", None, 9.0, 9)]
    records.bootstrap_station_reports(
        make_df(spark, unchanged_rows + stale_rows, schema.STATION_REPORT),
        feeder.target,
    )
    feeder.add([make_record(), make_record(station_id=None, cost=None)])
    feeder.add([make_record(cost=0.5)])
    with stop_after(ParquetTable, "update", 2), pytest.raises(StreamingQueryException):
        records.station_revenue(feeder.stream(), feeder.target).result()
    revenue_df = (
        records.station_revenue(feeder.stream(), feeder.target)
        .result()
        .select(*schema.STATION_REPORT)
    )
    assert to_multiset(revenue_df) == to_multiset(
        [*unchanged_rows, ("2025-06", "BTS-001", 200.5, 2), ("2025-06", None, None, 1)]
    )


def test_running_stream_emits_one_alert_per_incorrect_charge_including_duplicates(
    spark, odd_tables, tmp_path
):
    feeder = StreamFeeder(spark, tmp_path, "cdr_raw")
    tariffs_df = read_table(spark, odd_tables, "tariffs")
    feeder.add([make_record(cost=1.0), make_record(cost=1.0), make_record()])
    stream = records.tariff_alerts(
        feeder.stream(), tariffs_df, feeder.target, interval_seconds=0.1
    )
    stream.query.processAllAvailable()
    assert stream.query.isActive and stream.table.read().count() == 2
    stream.query.stop()
    feeder.add([make_record(cost=2.0)])
    alerts_df = records.tariff_alerts(
        feeder.stream(), tariffs_df, feeder.target
    ).result()
    assert to_multiset(alerts_df.select("cost")) == to_multiset(
        [(1.0,), (1.0,), (2.0,)]
    )


def test_files_are_ingested_once_and_archived_only_when_loaded(spark, tmp_path):
    landing_dir, table_dir, rejects_dir, archive_dir = (
        str(tmp_path / name) for name in ("in", "table", "rejects", "archive")
    )
    first_file, second_file, backdated_file = (
        f"Telecom-1-2025060{day}-03.csv" for day in (1, 2, 3)
    )

    def write_landing_file(name, content, mtime):
        write_files(Path(landing_dir), {name: content})
        os.utime(Path(landing_dir, name), (mtime, mtime))

    def run_ingest():
        return to_multiset(
            ingest_files(
                spark, landing_dir, table_dir, rejects_dir, archive_dir, max_files=1
            )
            .result()
            .select("event_date")
        )

    # The malformed line is synthetic test data.
    contents = {
        first_file: make_line() * 2,
        second_file: make_line() + "junk",
        "Telecom-a: b.csv": "x",
        "other.csv": make_line(),
    }
    for mtime_offset, (name, content) in enumerate(contents.items()):
        write_landing_file(name, content, 1_700_000_000 + mtime_offset)
    with stop_after(ParquetTable, "replace_partitions", 4), pytest.raises(
        StreamingQueryException
    ):
        run_ingest()
    with stop_after(ParquetTable, "write_note"), pytest.raises(StreamingQueryException):
        run_ingest()
    assert list(read_folder_contents(archive_dir)) == [first_file]

    expected = {(date(2025, 6, 1),): 2, (date(2025, 6, 2),): 1}
    assert run_ingest() == run_ingest() == expected
    write_landing_file(backdated_file, make_line(), 1_000_000_000)
    assert run_ingest() == expected | {(date(2025, 6, 3),): 1}
    assert to_multiset(spark.read.parquet(rejects_dir).drop("batch_id")) == to_multiset(
        [
            (second_file, "junk", "field_count", 1),
            ("Telecom-a: b.csv", None, "file_name", 1),
        ]
    )
    assert list(read_folder_contents(landing_dir)) == ["other.csv"]
    assert read_folder_contents(archive_dir).keys() == {
        first_file,
        second_file,
        backdated_file,
        "Telecom-a: b.csv",
    }


def test_rejects_invalid_file_names_including_glob_characters_and_empty_files(
    spark, tmp_path
):
    invalid_files = {
        f"Telecom-1-20250601-03 {char}.csv": make_line() for char in "[]{}*?\\"
    }
    invalid_files |= {f"Telecom-{'x' * 243}.csv": make_line(), "Telecom-empty.csv": ""}
    landing_dir = write_files(
        tmp_path / "in", invalid_files | {"Telecom-1-20250601-03.csv": make_line()}
    )
    assert (
        ingest_files(
            spark, landing_dir, str(tmp_path / "table"), str(tmp_path / "rejects")
        )
        .result()
        .count()
        == 1
    )
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "rejects")).select("file_name")
    ) == to_multiset([(name,) for name in invalid_files])
    assert read_folder_contents(landing_dir) == {}


@pytest.mark.parametrize("append_only", [False, True])
def test_resent_file_replaces_its_rows_or_is_rejected_when_append_only(
    spark, tmp_path, append_only
):
    may_file, corrected_file, emptied_file, unchanged_file = (
        f"Telecom-1-2025{hour}.csv"
        for hour in ("0501-00", "0601-00", "0601-01", "0601-02")
    )

    def ingest_and_summarize(contents):
        landing_dir = write_files(tmp_path / "in", contents)
        stream = ingest_files(
            spark,
            landing_dir,
            str(tmp_path / "table"),
            str(tmp_path / "rejects"),
            append_only=append_only,
        )
        stream.wait()
        return {
            row.file_name: row[2:]
            for row in summarize_ingested_files(stream.table).collect()
        }

    ingest_and_summarize(
        dict.fromkeys(
            (may_file, corrected_file, emptied_file, unchanged_file), make_line()
        )
    )
    may_partition_files = set(tmp_path.glob("table/year=2025/month=05/*/*"))
    summary = ingest_and_summarize(
        {corrected_file: make_line(cost=1) * 2, emptied_file: ""}
    )
    assert summary[may_file] == summary[unchanged_file] == (1, 1, 1, 200)
    assert may_partition_files == set(tmp_path.glob("table/year=2025/month=05/*/*"))
    if append_only:
        assert summary[corrected_file] == summary[emptied_file] == (2, 1, 1, 200)
        assert to_multiset(
            spark.read.parquet(str(tmp_path / "rejects")).select("reason")
        ) == {("resent",): 2}
    else:
        assert (summary[corrected_file], summary[emptied_file]) == (
            (2, 1, 2, 2),
            (2, 1, 0, None),
        )


def test_backlog_is_listed_once_and_processed_oldest_first(spark, tmp_path):
    file_names = [f"Telecom-{station}-20250601-00.csv" for station in (5, 3, 4, 1, 2)]
    landing_dir = write_files(tmp_path / "in", dict.fromkeys(file_names, make_line()))
    for mtime, name in enumerate(file_names, 1):
        os.utime(Path(landing_dir, name), (mtime, mtime))
    with mock.patch(
        "celltally.streaming.ingest.StationFiles", wraps=StationFiles
    ) as listing_spy:
        ingested_df = ingest_files(
            spark,
            landing_dir,
            str(tmp_path / "table"),
            str(tmp_path / "rejects"),
            max_files=2,
        ).result()
    assert to_multiset(ingested_df.select("file_name", "batch_id")) == to_multiset(
        [(name, i // 2) for i, name in enumerate(file_names)]
    )
    # The second listing confirms that no new files have arrived.
    assert sum(call.args[1].endswith("/in") for call in listing_spy.call_args_list) == 2


def test_interleaved_resent_files_rewrite_each_batch_partition_once(spark, tmp_path):
    def write_and_ingest(stations, cost):
        for mtime, station in enumerate(stations, 1):
            name = f"Telecom-{station}-20250601-00.csv"
            landing_dir = write_files(tmp_path / "in", {name: make_line(cost=cost)})
            os.utime(Path(landing_dir, name), (mtime, mtime))
        return ingest_files(
            spark,
            landing_dir,
            str(tmp_path / "table"),
            str(tmp_path / "rejects"),
            max_files=2,
        ).result()

    write_and_ingest([1, 2, 3, 4], cost=1)
    with mock.patch.object(
        ParquetTable, "update", autospec=True, side_effect=ParquetTable.update
    ) as update_spy:
        ingested_df = write_and_ingest([1, 3, 5, 2, 4], cost=7)
    assert to_multiset(ingested_df.select("file_name", "cost")) == to_multiset(
        [(f"Telecom-{station}-20250601-00.csv", 7) for station in range(1, 6)]
    )
    rewritten_partitions = [
        partition for call in update_spy.call_args_list for partition in call.args[1]
    ]
    assert rewritten_partitions == [
        f"year=2025/month=06/batch_id={batch_id}" for batch_id in (0, 1)
    ]


def test_batch_moves_one_staged_file_per_month_into_table(spark, tmp_path):
    file_names = [
        f"Telecom-{station}-2025{month}01-00.csv"
        for station in range(6)
        for month in ("05", "06")
    ]
    # The line with a non-numeric cost is synthetic test data.
    landing_dir = write_files(
        tmp_path / "in", dict.fromkeys(file_names, make_line() + make_line(cost="free"))
    )
    written_files_by_dir = {}
    original_write = ParquetTable.write_as_distributed

    def write_and_track_files(table, df):
        original_write(table, df)
        if "call_id" in table.columns:
            written_files_by_dir[table.folder.path] = {
                file.name for file in Path(table.folder.path).rglob("*.parquet")
            }

    with mock.patch.object(ParquetTable, "write_as_distributed", write_and_track_files):
        ingested_df = ingest_files(
            spark, landing_dir, str(tmp_path / "table"), str(tmp_path / "rejects")
        ).result()
    ((staging_dir, staged_file_names),) = written_files_by_dir.items()
    data_files = list(tmp_path.glob("table/year=*/*/*/*.parquet"))
    assert (
        len(data_files) == 2
        and {file.name for file in data_files} == staged_file_names
        and not Path(staging_dir).exists()
    )
    assert to_multiset(ingested_df.select("file_name", "call_id")) == to_multiset(
        [(name, make_record()["call_id"]) for name in file_names]
    )
    assert set(spark.read.parquet(str(tmp_path / "table")).columns) == set(
        ingested_df.columns
    )
    rejected_df = spark.read.parquet(str(tmp_path / "rejects")).drop("batch_id")
    assert to_multiset(rejected_df) == to_multiset(
        [(name, make_line(cost="free").strip(), "cost", 1) for name in file_names]
    )


def test_crash_between_month_partition_moves_does_not_duplicate_records(
    spark, tmp_path
):
    file_names = [f"Telecom-1-2025{month}01-00.csv" for month in ("05", "06")]
    landing_dir = write_files(tmp_path / "in", dict.fromkeys(file_names, make_line()))

    def run_ingest():
        return ingest_files(
            spark, landing_dir, str(tmp_path / "table"), str(tmp_path / "rejects")
        ).result()

    with stop_after(ParquetTable, "move_in"), pytest.raises(StreamingQueryException):
        run_ingest()
    assert to_multiset(run_ingest().select("file_name")) == to_multiset(
        [(name,) for name in file_names]
    )


def test_running_stream_ingests_files_as_they_arrive(spark, tmp_path):
    landing_dir = write_files(tmp_path / "in", {})
    name = "Telecom-1-20250601-00.csv"
    stream = ingest_files(
        spark,
        landing_dir,
        str(tmp_path / "raw"),
        str(tmp_path / "rejects"),
        interval_seconds=0.5,
    )
    try:
        Path(write_files(tmp_path / "upload", {name: make_line()}), name).rename(
            Path(landing_dir, name)
        )
        for _ in range(600):
            if Path(
                landing_dir, "_archived", name
            ).exists() or stream.query.awaitTermination(0.2):
                break
        assert stream.query.isActive and stream.table.read().count() == 1
    finally:
        stream.query.stop()


@pytest.mark.parametrize(
    ("job", "source"),
    [
        (records.hourly_station_traffic, "cdr_raw"),
        (records.uptime_spells, "cdr_raw"),
        (deliveries.corrected_daily_revenue, "landing_files"),
        (deliveries.batch_status, "landing_files"),
    ],
)
def test_single_hour_batch_does_not_rewrite_other_days_in_same_month(
    spark, tmp_path, job, source
):
    feeder = StreamFeeder(spark, tmp_path, source)

    def process_and_list_files(day):
        name = f"Telecom-1-202506{day}-00.csv"
        feeder.add(
            [
                (
                    make_record(file_name=name)
                    if source == "cdr_raw"
                    else (day, name, datetime(2025, 7, 1), make_line())
                )
            ]
        )
        job(feeder.stream(), feeder.target).wait()
        return set(Path(feeder.target).rglob("part-*.parquet"))

    assert process_and_list_files(20) < process_and_list_files(10)
