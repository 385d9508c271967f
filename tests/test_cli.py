"""End-to-end tests for every CLI command. All input is synthetic, including the malformed line."""

import hashlib
import re
import shlex
from datetime import datetime
from pathlib import Path

import pytest

from celltally import cli, schema
from tests.support import (
    to_multiset,
    read_folder_contents,
    make_line,
    make_record,
    write_files,
    write_rows,
)

FIRST = "Telecom-1-20250601-00.csv"
SECOND = "Telecom-2-20250601-01.csv"
FILES = {FIRST: make_line() + "junk", SECOND: make_line(station_id="BTS-002", cost=1.5)}


@pytest.fixture
def celltally(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to the test's temporary directory and asserts the exit code."""
    write_files(tmp_path / "in", FILES)

    def run(command, exit_code=0):
        assert (
            cli.main(shlex.split(command.replace("@", f"{tmp_path}/")), spark)
            == exit_code
        )

    return run


@pytest.fixture
def stored(spark, tmp_path):
    """Return a function that reads a column's sorted values from a Parquet output under ``tmp_path``."""
    return lambda folder, column: sorted(
        row[column] for row in spark.read.parquet(str(tmp_path / folder)).collect()
    )


@pytest.fixture
def small_tables(tmp_path):
    tables_dir = tmp_path / "tables"
    write_rows(
        tables_dir / "cdr_raw.parquet",
        [make_record(), make_record(file_name=SECOND, cost=1.0)],
        schema.RAW_RECORD,
    )
    write_rows(
        tables_dir / "landing_files.parquet",
        [(1, FIRST, datetime(2025, 6, 2), make_line(cost=7))],
        schema.DELIVERY,
    )
    write_rows(
        tables_dir / "tariffs.parquet", [(1, "Call", 60, 150.0, 400.0)], schema.TARIFF
    )


def test_individual_stages_produce_table_that_passes_cross_check(
    celltally, stored, spark, tmp_path
):
    celltally("load-lake --landing @in --lake @lake --archive @archive")
    celltally(
        "merge-days --source @lake --target @daily --months 2025-05 2025-06 --verify"
    )
    assert list(read_folder_contents(tmp_path / "daily")) == [
        "Telecom-ALL-20250601.csv"
    ]
    celltally(
        "curate-files --lake @daily --table @cdr --rejects @rejects --register-as cdr_by_command"
    )
    assert stored("rejects", "line") == ["junk"]
    assert to_multiset(
        spark.sql("SELECT month, sum(cost) FROM cdr_by_command GROUP BY ALL")
    ) == to_multiset([("06", 201.5)])
    celltally("cross-check --lake @lake --table @cdr --year 2025 --month 2025-06")
    write_files(tmp_path / "lake", {SECOND: ""})
    celltally("cross-check --lake @lake --table @cdr --year 2025", exit_code=1)


def test_full_pipeline_and_standalone_export_write_to_database(
    celltally, spark, tmp_path
):
    (tmp_path / "db.properties").write_text("# made up for the test\nuser = reporter\n")
    url = "jdbc:derby:memory:by_command;create=true"
    jdbc_args = f"--jdbc-url {url} --jdbc-properties @db.properties"
    celltally(
        f"run --landing @in --root @site --month 2025-06 --year 2025 --k 1 --run-date 2025-07-01 {jdbc_args}"
    )
    result_path = "@site/results/5a_top_stations"
    celltally(
        f"export-result --result {result_path} --table top_stations --period 2025-07-02 {jdbc_args}"
    )
    history_df = spark.read.jdbc(url, "reporter.top_stations").selectExpr(
        "station_id", "day(run_date)"
    )
    assert to_multiset(history_df) == to_multiset([("BTS-001", 1), ("BTS-001", 2)])


def test_report_commands_write_result_folders(celltally, tmp_path):
    celltally("report-top --lake @in --output @out --k 1")
    celltally("report-traffic --lake @in --output @out --month 2025-06 --preview")
    celltally("report-service-revenue --lake @in --output @out --year 2025")
    celltally("report-station-revenue --lake @in --output @out --month 2025-06")
    assert sorted(
        part_file.parent.name for part_file in tmp_path.glob("out/*/part-*.csv")
    ) == [
        "5a_top_callers",
        "5a_top_stations",
        "5b_traffic_202506",
        "5c_revenue_by_service_2025",
        "5d_revenue_by_station_202506",
    ]


def test_declare_audit_quarantine_and_ingest_folder(celltally, stored):
    celltally("declare-raw-table --lake @in --database by_command")
    celltally(
        "curate-raw-table --raw-table by_command.cdr_raw --table @cdr --rejects @undated"
    )
    assert stored("cdr", "year") == [2025] * 3
    celltally("audit-lake --lake @in --output @audit --stations-expected 4 --checksums")
    assert stored("audit/completeness", "stations_missing") == [3] * 2 + [4] * 22
    assert hashlib.sha256(FILES[FIRST].encode()).hexdigest() in stored(
        "audit/checksums", "content_sha256"
    )
    celltally("quarantine --source @in --accepted @good --rejected @bad")
    assert (stored("good", "cost"), stored("bad", "line_no")) == ([1.5, 200], [2])
    celltally("ingest --landing @in --table @tables/cdr_raw.parquet --rejects @rejects")
    assert stored("tables/cdr_raw.parquet", "cost") == [1.5, 200]
    celltally("query month-close-curve --data-dir @tables --save-to @curve")
    assert (
        max(stored("curve", "known_revenue")) == 201.5
        and min(stored("curve", "days_after")) > 0
    )
    celltally("keep-current --what hourly-traffic --data-dir @tables --table @traffic")
    assert stored("traffic", "total_revenue") == [1.5, 200]


def test_curate_raw_table_rejects_lines_from_hidden_files(
    celltally, stored, tmp_path, capsys
):
    write_files(tmp_path / "in", {"_hidden.csv": make_line()})
    celltally("declare-raw-table --lake @in --database with_hidden")
    assert "_hidden.csv" in capsys.readouterr().out
    celltally(
        "curate-raw-table --raw-table with_hidden.cdr_raw --table @cdr --rejects @undated --register-as new.cdr"
    )
    assert stored("undated", "file_name") == ["_hidden.csv"]


def test_pack_restore_and_query_partitioned_lake(celltally, spark, tmp_path):
    celltally(
        "load-partitioned-lake --landing @in --lake @lake --archive @done --rejects @rejects"
    )
    celltally("pack-lake --lake @lake --archive @packed")
    celltally("restore-lake --archive @packed --target @back --month 2025-06")
    assert read_folder_contents(tmp_path / "back") == FILES
    celltally(
        "catalog-chain --lake @lake --database by_month --rejects @undated --year 2025"
    )
    assert spark.table("by_month.cdr").count() == 3


def test_batch_and_streaming_jobs_run_on_stored_tables(celltally, stored, small_tables):
    celltally("reload-months --data-dir @tables --table @cdr --until 2025-07-01T00:00")
    celltally("compact --data-dir @tables --table @days --rejects @undated")
    assert stored("cdr", "cost") == stored("days", "cost") == [1, 200]
    celltally("fill-store --data-dir @tables --store @store")
    celltally("apply-deliveries --data-dir @tables --store @store --rejects @rejects")
    assert stored("store", "cost") == [1, 7]
    celltally("keep-current --what tariff-alerts --data-dir @tables --table @alerts")
    assert stored("alerts", "cost") == [1]


def test_query_prints_or_saves_result(celltally, stored, small_tables, capsys):
    celltally("query top-caller-prefixes --data-dir @tables --length 4")
    assert "|0100 " in capsys.readouterr().out
    celltally("query top-caller-prefixes --data-dir @tables --save-to @prefixes")
    assert stored("prefixes", "prefix") == ["010"]


@pytest.mark.parametrize(
    "command",
    [
        "report-traffic --lake @in --output @out --month 2025-6",
        "report-top --lake @absent --output @out",
        "quarantine --source @in --accepted @out --rejected @in/",
        "keep-current --what nothing --data-dir @tables --table @out",
    ],
)
def test_invalid_argument_exits_with_code_2_and_writes_no_output(
    celltally, tmp_path, command
):
    celltally(command, exit_code=2)
    assert not (tmp_path / "out").exists()
    assert read_folder_contents(tmp_path / "in") == FILES


@pytest.mark.parametrize(
    ("command", "mentioned"),
    [("", "load-lake"), ("run", "--k"), ("query", "calling-circles")],
)
def test_help_does_not_require_spark_session(capsys, command, mentioned):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*command.split(), "--help"])
    assert mentioned in capsys.readouterr().out


def test_readme_commands_parse():
    readme = (
        (Path(__file__).parents[1] / "README.md")
        .read_text(encoding="utf-8")
        .replace("\\\n", "")
    )
    examples = re.findall(
        r"(?m)(?:^celltally|__main__\.py) ([a-z-]+ .*--[a-z-]+ \S.*)$", readme
    )
    assert len(examples) >= 4
    for example in examples:
        cli.build_parser().parse_args(shlex.split(example))
