"""Helpers for building small test inputs and comparing results."""

import itertools
import math
import os
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from celltally import schema

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def start_session(base_dir: Path) -> SparkSession:
    """Start a local Spark session in a time zone with daylight saving, which must not affect any result."""
    # The tests run many tiny jobs, so tune the JVM for fast JIT compilation and cheap subprocess launches.
    java_options = (
        f"-Dderby.stream.error.file={base_dir}/derby.log -Djdk.lang.Process.launchMechanism=VFORK "
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    spark = (
        SparkSession.builder.master("local[4]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", java_options)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def data_dir(scale: str) -> str:
    """Return the directory of the generated tables for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_record(**overrides) -> dict:
    """Build a synthetic raw record from valid defaults and the given overrides."""
    return {
        "call_id": "001174873600000001",
        "caller_prefix": "0100000001",
        "receiver_prefix": "0200000002",
        "duration": 60,
        "service_type": "Call",
        "cost": 200.0,
        "station_id": "BTS-001",
        "file_name": "Telecom-1-20250601-00.csv",
        "loaded_at": datetime(2025, 6, 1, 1, 5),
    } | overrides


def make_line(**overrides) -> str:
    """Format a :func:`make_record` record as a CRLF-terminated station file line."""
    record = make_record(**overrides)
    return (
        ",".join(
            "" if record[name] is None else str(record[name]) for name in schema.RECORD
        )
        + "\r\n"
    )


def make_arrow_table(rows: list, columns: schema.Columns) -> pa.Table:
    """Build an Arrow table from dicts or from tuples in column order."""
    rows = [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        rows, pa.schema({name: ARROW_TYPES[dtype] for name, dtype in columns.items()})
    )


def make_df(
    spark: SparkSession, rows: list, columns: schema.Columns = schema.RAW_RECORD
) -> DataFrame:
    """Build a DataFrame from rows with the given schema."""
    return spark.createDataFrame(
        make_arrow_table(rows, columns), schema.to_ddl(columns)
    )


def write_rows(path: Path, rows: list, columns: schema.Columns) -> None:
    """Write rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, columns), path)


def write_files(folder: Path, contents: dict[str, str]) -> str:
    """Write files to a folder without newline translation and return the folder's path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in contents.items():
        (folder / name).write_bytes(content.encode())
    return str(folder)


def read_folder_contents(folder: Path | str) -> dict[str, str]:
    """Return the text of each file in a folder, keyed by file name and ignoring subfolders."""
    return {
        path.name: path.read_bytes().decode()
        for path in Path(folder).iterdir()
        if path.is_file()
    }


def to_multiset(rows: DataFrame | list) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_after(owner, name: str, calls: int = 1):
    """Patch a function to raise :class:`SimulatedCrash` once it has completed the given number of calls."""
    original = getattr(owner, name)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(call_counter) == calls:
            raise SimulatedCrash
        return result

    with mock.patch.object(owner, name, wrapper):
        yield


def connect_duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect(config={"threads": 2})
    for path in Path(tables_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, tables_dir: str) -> None:
    """Assert that schema and rows match the DuckDB result, including row order if the query has an ORDER BY."""
    relation = connect_duckdb(tables_dir).sql(sql)
    expected_types = [
        DUCKDB_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
    ]
    assert result_df.dtypes == list(zip(relation.columns, expected_types))
    actual = [tuple(row) for row in result_df.collect()]
    expected = relation.fetchall()
    if "\nORDER BY" not in sql:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _sort_key(row: tuple) -> list:
    return [
        (value is None, f"{value + 0:.4f}" if isinstance(value, float) else str(value))
        for value in row
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-9)
    return got == wanted
