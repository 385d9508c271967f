"""Partitioned Parquet tables with partition-level updates."""

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from celltally.schema import Columns, to_ddl
from celltally.session import limit_listing_parallelism
from celltally.storage.folder import Folder, folder_at

_UPDATE_METADATA_KEY = "last_update"


class ParquetTable:
    """A partitioned Parquet table stored in a folder, which is created if it does not exist.

    Tables are partitioned by calendar period, so partition lists stay small regardless of data volume.
    A partition is identified by its relative path, such as ``year=2025/month=01``. The explicit schema
    prevents partition type inference from reading the month ``01`` as the integer 1.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        columns: Columns,
        partition_by: Sequence[str],
    ):
        self.spark = spark
        self.folder = folder_at(spark, location).create()
        self.columns = columns
        self.partition_by = tuple(partition_by)

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table, or read only the given partitions without listing the others."""
        if partitions is None:
            return self._read(self.folder)
        existing_folders = [
            folder for folder in map(self.folder.child, partitions) if folder.exists()
        ]
        return (
            self._read(self.folder, existing_folders)
            if existing_folders
            else self._no_rows()
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the sorted, distinct partition paths for the rows in ``df``."""
        return sorted(
            name for (name,) in df.select(self._partition_name()).distinct().collect()
        )

    def files(self, partition: str) -> list[str]:
        """List a partition's file names, which change on every write."""
        return self.folder.child(partition).file_names()

    def register(self, name: str) -> None:
        """Register the table and its current partitions in the catalog for SQL access."""
        if database := name.rpartition(".")[0]:
            self.spark.sql(
                "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database)",
                args={"database": database},
            )
        if not self.spark.catalog.tableExists(name):
            self.spark.sql(
                f"CREATE TABLE IDENTIFIER(:name) ({to_ddl(self.columns)}) USING parquet "
                f"PARTITIONED BY ({', '.join(self.partition_by)}) LOCATION :location",
                args={"name": name, "location": self.folder.uri},
            )
        self.spark.catalog.recoverPartitions(name)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        self._writer(self._balanced(df), "static").parquet(self.folder.uri)

    def write_as_distributed(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df`` without rebalancing, writing one file per task and partition."""
        self._writer(df, "dynamic").parquet(self.folder.uri)

    def replace_partitions(
        self, df: DataFrame, partitions: Sequence[str] = (), rebalance: bool = True
    ) -> None:
        """Overwrite the partitions present in ``df`` and truncate any of ``partitions`` that receive no rows."""
        previous_files = {partition: self.files(partition) for partition in partitions}
        self.write_as_distributed(self._balanced(df) if rebalance else df)
        for partition, files in previous_files.items():
            if files and files == self.files(partition):
                empty_df = self._no_rows().drop(*self.partition_by)
                empty_df.write.mode("overwrite").parquet(
                    self.folder.child(partition).uri
                )

    def move_in(self, partition: str, source: Folder) -> None:
        """Replace a partition with the Parquet files in ``source``, which must be on the same file system.

        If the partition is empty, the files are simply renamed to avoid rewriting the data.
        """
        target = self.folder.child(partition).create()
        if target.file_names():
            self.spark.read.parquet(source.uri).write.mode("overwrite").parquet(
                target.uri
            )
        else:
            for name in source.file_names():
                source.move(name, target)

    def update(
        self,
        partitions: Sequence[str],
        transform: Callable[[DataFrame], DataFrame],
        update_id: int | None = None,
        rebalance: bool = True,
    ) -> None:
        """Rewrite the partitions by applying ``transform`` to their rows. A crash at any point is recoverable.

        Spark commits partitions one at a time, so the existing rows are backed up first for
        :meth:`recover`. An update whose ``update_id`` matches the last finished one is skipped, which
        makes micro-batch replays idempotent. Concurrent writers are not supported. A transform that only
        removes rows keeps each partition's rows colocated, so it can skip the ``rebalance`` shuffle.
        """
        self.recover()
        last_update = self.read_note(_UPDATE_METADATA_KEY)
        already_applied = (
            last_update
            and last_update["status"] == "finished"
            and update_id is not None
            and last_update["id"] == update_id
        )
        if already_applied or not partitions:
            return

        metadata = {
            "id": update_id,
            "partitions": list(partitions),
            "copied": any(map(self.files, partitions)),
        }
        if metadata["copied"]:
            self.read(partitions).write.mode("overwrite").parquet(self._copy.uri)
        self.write_note(_UPDATE_METADATA_KEY, metadata | {"status": "started"})
        self.replace_partitions(
            transform(self._old_rows(metadata)), partitions, rebalance
        )
        self.write_note(_UPDATE_METADATA_KEY, metadata | {"status": "finished"})

    def recover(self) -> None:
        """Roll back the last :meth:`update` from its backup if it was interrupted."""
        last_update = self.read_note(_UPDATE_METADATA_KEY)
        if last_update and last_update["status"] == "started":
            self.replace_partitions(
                self._old_rows(last_update), last_update["partitions"]
            )
            self.write_note(_UPDATE_METADATA_KEY, last_update | {"status": "undone"})

    def read_note(self, name: str) -> dict | None:
        """Return the metadata that :meth:`write_note` last stored under ``name``, or ``None`` if absent."""
        if not self.folder.has(f"_{name}.json"):
            return None
        with self.folder.open(f"_{name}.json") as metadata_file:
            return json.loads(metadata_file.read())

    def write_note(self, name: str, metadata: dict) -> None:
        """Persist metadata for the next run in a JSON sidecar file that table readers ignore."""
        with self.folder.replace(f"_{name}.json") as metadata_file:
            metadata_file.write(json.dumps(metadata).encode())

    @property
    def _copy(self) -> Folder:
        return self.folder.child("_before_update/rows")

    def _old_rows(self, metadata: dict) -> DataFrame:
        return self._read(self._copy) if metadata["copied"] else self._no_rows()

    def _no_rows(self) -> DataFrame:
        null_exprs = [
            f"CAST(NULL AS {sql_type}) AS {name}"
            for name, sql_type in self.columns.items()
        ]
        return self.spark.range(0).selectExpr(*null_exprs).limit(0)

    def _read(self, root: Folder, partitions: Sequence[Folder] = ()) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(self.columns)).option(
            "basePath", root.uri
        )
        with limit_listing_parallelism(self.spark):
            return reader.parquet(
                *(folder.uri for folder in partitions or [root])
            ).select(*self.columns)

    def _partition_name(self) -> Column:
        path_segments = [
            F.concat(F.lit(f"{name}="), F.col(name).cast("string"))
            for name in self.partition_by
        ]
        return F.concat_ws("/", *path_segments)

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Add a rebalance hint to avoid small files: AQE coalesces small partitions and splits large ones."""
        return df.select(*self.columns).hint("rebalance", *self.partition_by)

    def _writer(self, df: DataFrame, overwrite_mode: str) -> DataFrameWriter:
        return (
            df.select(*self.columns)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", overwrite_mode)
            .partitionBy(*self.partition_by)
        )


def write_parquet(df: DataFrame, location: str) -> DataFrame:
    """Overwrite an unpartitioned output, such as a run's rejected records, and read it back."""
    df.hint("rebalance").write.mode("overwrite").parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)
