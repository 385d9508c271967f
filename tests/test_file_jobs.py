"""Tests for jobs that process folders of station files. All files are synthetic, including the malformed ones."""

import zlib
from datetime import date

import pytest
from celltally.plans.quarantine import (
    get_or_create_accepted_table,
    find_rejected_lines,
    quarantine_lines,
)
from celltally.sources.raw_table import RawTable
from celltally.sources.station_files import StationFiles
from tests.support import to_multiset, read_folder_contents, make_line, write_files

FIRST = "Telecom-1-20250601-00.csv"
SECOND = "Telecom-2-20250601-05.csv"
DAILY = "Telecom-ALL-20250601.csv"


def test_raw_table_reads_files_in_place_and_preserves_them_on_drop(spark, tmp_path):
    contents = {"a b+c.csv": "007,08\n\n1,2,3,x,Call,1.5,S,extra", "_stray": "9"}
    table = RawTable(
        spark, write_files(tmp_path / "it's a lake", contents), "lake_in_place"
    )
    table.declare()
    table.declare()
    visible_rows = [
        ("007", "08", *[None] * 5, "a b+c.csv"),
        ("1", "2", "3", None, "Call", 1.5, "S", "a b+c.csv"),
    ]
    assert to_multiset(spark.sql("SELECT * FROM lake_in_place.cdr_raw")) == to_multiset(
        visible_rows
    )
    assert to_multiset(table.read()) == to_multiset(
        [*visible_rows, ("9", *[None] * 6, "_stray")]
    )

    write_files(tmp_path / "it's a lake", {FIRST: make_line()})
    assert table.read().count() == 4
    table.drop()
    assert spark.catalog.listTables("lake_in_place") == []
    assert read_folder_contents(table.lake) == contents | {FIRST: make_line()}


def test_empty_daily_file_overrides_hourly_files(spark, tmp_path):
    lake_dir = write_files(
        tmp_path,
        {FIRST: make_line(), DAILY: "", "Telecom-1-20250602-00.csv": make_line()},
    )
    assert to_multiset(
        StationFiles(spark, lake_dir).records().select("event_date")
    ) == to_multiset([(date(2025, 6, 2),)])


def test_line_numbers_are_continuous_across_file_blocks(spark, tmp_path):
    lines = [
        "\r\n" if n % 7 == 0 else f"junk {n}\n" if n % 5 == 0 else make_line()
        for n in range(1, 1001)
    ]
    source_dir = write_files(
        tmp_path / "in", {DAILY: "".join(lines), ".stray": "\n\rthird"}
    )
    small_block_reader = StationFiles(spark, source_dir, block_bytes=37)
    assert (
        small_block_reader.placed_lines().select("block_start").distinct().count() > 5
    )
    rejected_df = quarantine_lines(
        spark, source_dir, str(tmp_path / "good"), str(tmp_path / "bad")
    )
    expected = [
        (DAILY, n, f"junk {n}", "field_count") for n in range(5, 1001, 5) if n % 7
    ]
    assert (
        to_multiset(rejected_df)
        == to_multiset(find_rejected_lines(small_block_reader))
        == to_multiset([*expected, (".stray", 3, "third", "file_name")])
    )
    assert get_or_create_accepted_table(
        spark, str(tmp_path / "good")
    ).read().count() == lines.count(make_line())


def test_day_fingerprint_changes_only_when_its_files_change(spark, tmp_path):
    lake_dir = write_files(
        tmp_path, {"Telecom-1-20250602-00.csv": "a", FIRST: "b", "undated.csv": "c"}
    )
    before = StationFiles(spark, lake_dir).day_fingerprints()
    assert StationFiles(spark, lake_dir).day_fingerprints() == before
    write_files(tmp_path, {FIRST: "d"})
    after = StationFiles(spark, lake_dir).day_fingerprints()
    assert {day: after[day] == before[day] for day in after} == {
        "2025-06-02": True,
        "2025-06-01": False,
    }
