"""Tests for the standard reports, their reconciliation and the full pipeline. All data, including malformed lines, is synthetic."""

from pathlib import Path

import pytest
from celltally.plans.cross_check import ReportsDisagree, cross_check_month
from celltally.schema import CURATED_RECORD
from celltally.sources.station_files import StationFiles
from tests.support import make_df, make_line, make_record, write_files

JUNE = "Telecom-1-20250601-00.csv"
FILES = {
    JUNE: make_line(duration=100) * 2
    + make_line(caller_prefix=None, service_type="SMS", duration=0, cost=250)
    + "junk\njunk",
    "Telecom-ALL-20250602.csv": make_line(
        caller_prefix="0300", station_id="BTS-002", service_type="Data", cost=1200.5
    ),
    "Telecom-2-20250602-07.csv": make_line(cost=999),
    "Telecom-1-20250501-00.csv": make_line(
        caller_prefix="0300", service_type="Data-Roaming-Partner", cost=None
    ),
    "Telecom-1-20240601-00.csv": make_line(
        caller_prefix="0400", station_id=None, duration=None
    ),
    "Telecom-1-2025-06.csv": make_line(),
}
REJECTS = [
    (JUNE, "junk", "field_count", 2),
    ("Telecom-1-2025-06.csv", None, "file_name", 1),
]
OVERVIEW = [
    ("top_callers", None, "0100000001", 2, 2.0),
    ("top_callers", None, "0300", 2, 0.0),
    ("top_stations", None, "BTS-001", 4, 260.0),
    ("top_stations", None, "BTS-002", 1, 60.0),
    ("traffic_by_date", "2025-06", "Call", 2, 3.33),
    ("traffic_by_date", "2025-06", "SMS", 1, 0.0),
    ("traffic_by_date", "2025-06", "Data", 1, 0.0),
    ("revenue_by_service", "2025", "Call", 2, 400.0),
    ("revenue_by_service", "2025", "SMS", 1, 250.0),
    ("revenue_by_service", "2025", "Data", 1, 1200.5),
    ("revenue_by_station", "2025-06", "BTS-001", 3, 650.0),
    ("revenue_by_station", "2025-06", "BTS-002", 1, 1200.5),
]


@pytest.fixture
def lake(tmp_path):
    return write_files(tmp_path / "files", FILES)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def read_result_text(output_path, folder):
    return "".join(
        part_file.read_text()
        for part_file in sorted(Path(output_path, folder).glob("part-*"))
    )


def test_cross_check_detects_one_cent_mismatch_beyond_double_precision(spark, tmp_path):
    files = StationFiles(
        spark,
        write_files(tmp_path, {JUNE: make_line(cost=10**15) + make_line(cost=0.01)}),
    )

    def run_cross_check(small_cost):
        rows = [
            make_record(cost=cost, year="2025", month="06")
            for cost in (1e15, small_cost)
        ]
        return cross_check_month(files, make_df(spark, rows, CURATED_RECORD), "2025-06")

    run_cross_check(0.01)
    with pytest.raises(ReportsDisagree):
        run_cross_check(0.02)
