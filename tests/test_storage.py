"""Tests for file storage, scratch space and partitioned tables, including crash recovery."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from celltally.session import default_settings
from celltally.sinks.parquet_table import ParquetTable
from celltally.storage import scratch
from celltally.storage.folder import Folder, folder_at
from tests.support import (
    SimulatedCrash,
    to_multiset,
    read_folder_contents,
    make_df,
    stop_after,
    write_files,
)

COLUMNS = {"n": "bigint", "month": "string"}


def test_paths_resolve_with_and_without_uri_scheme(spark):
    assert (
        folder_at(spark, "/data/lake/")
        == folder_at(spark, "file:/data/lake")
        == Folder("file", "", "/data/lake")
    )
    assert (
        folder_at(spark, "hdfs://host:8020/lake").child("a").uri
        == "hdfs://host:8020/lake/a"
    )


def test_interrupted_write_keeps_original_and_retry_leaves_no_temp_files(
    spark, tmp_path
):
    folder = folder_at(spark, write_files(tmp_path, {"a.csv": "old"}))
    with pytest.raises(SimulatedCrash), folder.replace("a.csv") as file:
        file.write(b"ha")
        raise SimulatedCrash
    assert folder.file_names() == ["a.csv"]
    assert folder.listing()["size_bytes"].to_pylist() == [3]
    with folder.replace("a.csv") as file:
        file.write(b"whole")
    assert read_folder_contents(tmp_path) == {"a.csv": "whole"}


@pytest.mark.parametrize("name", ["../a.csv", "..", ""])
def test_replace_rejects_path_traversal_and_empty_names(spark, tmp_path, name):
    with pytest.raises(ValueError, match="plain file name"), folder_at(
        spark, str(tmp_path)
    ).replace(name):
        pass


def make_stub_session(master, checkpoint_dir=None):
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_scratch_path_is_under_shared_checkpoint_dir(tmp_path):
    assert scratch.new_scratch_path(
        make_stub_session("yarn", f"file://{tmp_path}"), "x"
    ).startswith(f"file://{tmp_path}/")


def test_scratch_path_supports_spark_only_file_systems():
    assert scratch.new_scratch_path(
        make_stub_session("yarn", "other://host/shared"), "x"
    ).startswith("other://host/shared/")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(make_stub_session(master), "x")


def test_only_scratch_tables_are_released(spark, tmp_path):
    def exists(rows):
        return Path(rows.inputFiles()[0].removeprefix("file://")).exists()

    spark.range(3).write.parquet(str(tmp_path / "given"))
    external_df = spark.read.parquet(str(tmp_path / "given"))
    scratch_df = scratch.materialize(spark.range(3))
    with scratch.released_after():
        scoped_df = scratch.materialize(external_df)
    assert (exists(scratch_df), exists(scoped_df)) == (True, False)
    scratch.release(external_df, scratch_df)
    assert (exists(external_df), exists(scratch_df)) == (True, False)


def test_materialized_job_result_outlives_intermediate_tables(spark):
    input_df = scratch.materialize(spark.range(5))
    scratch_dir = Path(
        folder_at(spark, scratch.new_scratch_path(spark, "x")).path
    ).parent
    initial_paths = set(scratch_dir.iterdir())
    with scratch.released_after():
        result_df = scratch.materialize_job_result(
            lambda: input_df.join(scratch.materialize_join_side(spark.range(3)), "id")
        )
        assert (result_df.count(), len(set(scratch_dir.iterdir()) - initial_paths)) == (
            3,
            1,
        )
    assert set(scratch_dir.iterdir()) == initial_paths


@pytest.mark.parametrize(("limit", "broadcast"), [(10, True), (9, False)])
def test_join_side_is_broadcast_only_within_size_limit(
    spark, monkeypatch, capsys, limit, broadcast
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_VALUES", limit)
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        spark.range(100).join(
            scratch.materialize_join_side(spark.range(10)), "id"
        ).explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == broadcast


@pytest.fixture
def table(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path / "table"), COLUMNS, ["month"])
    table.overwrite(
        make_df(spark, [(1, "01"), (2, "02"), (3, "03"), (4, None)], COLUMNS)
    )
    return table


def add_ten(rows):
    return rows.withColumn("n", F.col("n") + 10)


def test_update_can_empty_partition_without_rewriting_others(table):
    original_files = sorted(Path(table.folder.path, "month=03").iterdir())
    table.update(["month=01", "month=02"], lambda rows: add_ten(rows.where("n = 2")))
    assert to_multiset(table.read()) == to_multiset([(12, "02"), (3, "03"), (4, None)])
    assert sorted(Path(table.folder.path, "month=03").iterdir()) == original_files


def test_replaying_last_update_id_is_idempotent(table):
    for update_id in (0, 0, 1):
        table.update(["month=01"], add_ten, update_id)
    assert to_multiset(table.read(["month=01"])) == to_multiset([(21, "01")])


@pytest.mark.parametrize("month", ["01", "09"], ids=["stored month", "new month"])
def test_update_retried_after_post_write_crash_is_applied_once(spark, table, month):
    def append_row(rows):
        return rows.union(make_df(spark, [(7, month)], COLUMNS))

    with stop_after(ParquetTable, "replace_partitions"), pytest.raises(SimulatedCrash):
        table.update([f"month={month}"], append_row, 0)
    table.update([f"month={month}"], append_row, 0)
    assert to_multiset(table.read()) == to_multiset(
        [(1, "01"), (2, "02"), (3, "03"), (4, None), (7, month)]
    )


def test_interrupted_update_is_rolled_back_by_next_update(table):
    with stop_after(ParquetTable, "replace_partitions"), pytest.raises(SimulatedCrash):
        table.update(["month=01"], lambda rows: rows.limit(0))
    table.update(["month=02"], add_ten)
    assert to_multiset(table.read()) == to_multiset(
        [(1, "01"), (12, "02"), (3, "03"), (4, None)]
    )


def test_registered_table_preserves_leading_zeros_in_partition_values(spark, table):
    table.register("registered_months")
    table.replace_partitions(make_df(spark, [(5, "05")], COLUMNS))
    table.register("registered_months")
    assert to_multiset(spark.sql("SELECT * FROM registered_months")) == to_multiset(
        table.read()
    )
