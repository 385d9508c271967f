"""Tests for the partitioned lake, its archive and its catalog tables. All data, including malformed data, is synthetic."""

from pathlib import Path

import pytest
from celltally.plans.catalog_chain import run_catalog_chain
from celltally.plans.lake_archive import ArchiveDamaged, LakeArchive
from celltally.sinks.parquet_table import ParquetTable
from celltally.sources.station_files import StationFiles
from tests.support import (
    SimulatedCrash,
    to_multiset,
    read_folder_contents,
    make_line,
    stop_after,
    write_files,
)

MAY = "Telecom-1-20250501-00.csv"
HOURLY = "Telecom-1-20250601-00.csv"
DAILY = "Telecom-ALL-20250601.csv"
FILES = {
    MAY: make_line(cost=5) + "junk",
    HOURLY: make_line(),
    DAILY: make_line(),
    "notes.txt": "x",
}


def test_listing_prunes_by_month_and_rejects_invalid_partitions(spark, tmp_path):
    write_files(tmp_path / "year=2025/month=05", {"would be listed as misnamed": ""})
    write_files(tmp_path / "year=2025/month=06", {HOURLY: make_line()})
    assert to_multiset(
        StationFiles(spark, str(tmp_path), ["2025-06"]).listing().select("file_name")
    ) == to_multiset([(HOURLY,)])
    assert StationFiles(spark, str(tmp_path), ["2024"]).records().count() == 0
    write_files(tmp_path / "year=2025/month=7", {})
    with pytest.raises(ValueError, match="month=7"):
        StationFiles(spark, str(tmp_path))


def test_archive_is_idempotent_and_restores_files_byte_for_byte(spark, tmp_path):
    contents = FILES | {
        "Telecom-2-20250601-00.csv": "",
        "_é [1]: b": "\ufeff\r\r\n\n" * 40,
    }
    source = write_files(tmp_path / "lake", contents)
    archive = LakeArchive(spark, str(tmp_path / "archive"))

    def pack():
        return archive.pack(StationFiles(spark, source, block_bytes=50))

    with stop_after(ParquetTable, "write_as_distributed"), pytest.raises(
        SimulatedCrash
    ):
        pack()
    assert (pack(), pack()) == (len(contents), 0)
    restored_df = archive.restore(str(tmp_path / "all"))
    assert (
        read_folder_contents(tmp_path / "all")
        == read_folder_contents(source)
        == contents
    )
    assert dict(restored_df.select("archive_month", "archive_files").collect()) == {
        "2025-05": 1,
        "2025-06": 1,
        None: 1,
    }

    write_files(Path(source), {HOURLY: "corrected"})
    assert pack() == 1
    for part_file in tmp_path.glob("archive/data/archive_month=2025-05/*/part-*"):
        part_file.write_text("deliberately unreadable")
    archive.restore(str(tmp_path / "one"), name=HOURLY)
    assert read_folder_contents(tmp_path / "one") == {HOURLY: "corrected"}
    assert archive.restore(str(tmp_path / "june"), month="2025-06").count() == 3


def test_restore_raises_on_missing_archive_data(spark, tmp_path):
    archive = LakeArchive(spark, str(tmp_path / "archive"))
    archive.pack(StationFiles(spark, write_files(tmp_path / "lake", FILES)))
    next(tmp_path.glob("archive/data/archive_month=2025-05/*/part-*")).unlink()
    with pytest.raises(ArchiveDamaged, match="1 restored") as exc_info:
        archive.restore(str(tmp_path / "back"))
    assert exc_info.value.differences.first().file_name == MAY
    with pytest.raises(ValueError, match="holds no file"):
        archive.restore(str(tmp_path / "back"), name="absent")


def test_catalog_table_retains_months_deleted_from_lake(spark, tmp_path):
    lake_path = write_files(tmp_path / "lake", FILES)
    rejects_path = str(tmp_path / "rejects")
    first_result = to_multiset(
        run_catalog_chain(spark, lake_path, "chained", rejects_path, "2025", k=1)
    )
    assert first_result == to_multiset(
        [
            ("partitions", "2025-05", 2, 5.0),
            ("partitions", "2025-06", 2, 400.0),
            ("top_stations", "BTS-001", 3, None),
            ("top_callers", "0100000001", 3, None),
            ("revenue_by_service", "Call", 3, 405.0),
            ("revenue_by_service", None, 1, None),
        ]
    )
    Path(lake_path, MAY).unlink()
    assert (
        to_multiset(
            run_catalog_chain(spark, lake_path, "chained", rejects_path, "2025", k=1)
        )
        == first_result
    )
    assert to_multiset(spark.read.parquet(rejects_path)) == to_multiset(
        [("notes.txt", "x", "file_name", 1)]
    )
