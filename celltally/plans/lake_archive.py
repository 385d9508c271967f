"""Archive many small files into a few large files per month, from which each can be restored byte for byte.

An archive consists of two Parquet tables: ``data`` holds the file contents in chunks, and ``index`` holds
their names, sizes and checksums. Each run adds one numbered pack of new or changed files. The index is
updated last, so a pack left by an interrupted run is never read and is overwritten by the next run.
"""

import itertools
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from celltally.functions.file_names import classify_file_names
from celltally.parameters import validate_positive_int, validate_month
from celltally.sinks.parquet_table import ParquetTable
from celltally.sources.station_files import StationFiles
from celltally.storage.folder import folder_at, resolve_distinct_folders
from celltally.storage.scratch import (
    materialize,
    materialize_and_count,
    materialize_and_measure,
)

# Partition value for files with no valid month in their name.
UNDATED = "undated"

_DIGEST_SCHEMA = {
    "file_name": "string",
    "size_bytes": "bigint",
    "content_sha256": "string",
}
_PACK_LOCATION_SCHEMA = {"pack": "int", "archive_month": "string"}
_CHUNK_SCHEMA = {"file_name": "string", "block_start": "bigint", "content": "binary"}


class ArchiveDamaged(RuntimeError):
    """Raised when restored files are missing or differ from the index; ``differences`` holds their index entries."""

    def __init__(self, differences: DataFrame, n_mismatches: int):
        super().__init__(
            f"{n_mismatches} restored files are missing or differ from the index"
        )
        self.differences = differences


class LakeArchive:
    """A file archive at ``location``, created if it does not exist."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = folder_at(spark, location)
        self.index = ParquetTable(
            spark,
            self.folder.child("index").uri,
            _DIGEST_SCHEMA | _PACK_LOCATION_SCHEMA,
            ["archive_month"],
        )
        self.data = ParquetTable(
            spark,
            self.folder.child("data").uri,
            _CHUNK_SCHEMA | _PACK_LOCATION_SCHEMA,
            ["archive_month", "pack"],
        )

    def pack(self, files: StationFiles, file_bytes: int = 256 << 20) -> int:
        """Archive new or changed files and return their count.

        Each month gets one data file per ``file_bytes`` of content. Source files are not modified.
        """
        self.index.recover()
        digests = materialize(_with_archive_month(files.digests()))
        archived_files = self.index.read(self.index.partitions_of(digests))
        pending, n_pending = materialize_and_count(
            digests.join(archived_files, list(_DIGEST_SCHEMA), "left_anti")
        )
        if not n_pending:
            return 0
        pack_id = F.lit((archived_files.agg(F.max("pack")).first()[0] or 0) + 1)
        n_files = (
            F.floor(
                F.sum("size_bytes") / validate_positive_int(file_bytes, "file_bytes")
            )
            + 1
        )
        files_per_month, total_files = materialize_and_measure(
            pending.groupBy("archive_month").agg(n_files.alias("n_files")),
            F.sum("n_files"),
        )
        # Safe to broadcast: at most one row per calendar month, regardless of data volume.
        chunks = _with_archive_month(files.among(pending).chunks()).join(
            F.broadcast(files_per_month), "archive_month"
        )
        file_index = F.pmod(F.xxhash64("file_name", "block_start"), "n_files")
        repartitioned = chunks.repartition(total_files, "archive_month", file_index)
        self.data.write_as_distributed(repartitioned.withColumn("pack", pack_id))
        self.index.update(
            self.index.partitions_of(pending),
            lambda existing: existing.join(
                pending, "file_name", "left_anti"
            ).unionByName(pending.withColumn("pack", pack_id)),
        )
        return n_pending

    def restore(
        self, target_path: str, month: str | None = None, name: str | None = None
    ) -> DataFrame:
        """Restore one file, one month or the whole archive to ``target_path``, reading only the required partitions.

        Returns each file's ``archive_month`` (null if undated), its restored size and checksum, and its month's
        ``archive_files`` count. Raises :class:`ArchiveDamaged` on any mismatch with the index.
        """
        _, folder = resolve_distinct_folders(
            self.spark, archive=self.folder.uri, target=target_path
        )
        entries = self._entries(month, name)
        folder.create()

        def write_partition(chunks: Iterator[Row]) -> None:
            for file_name, file_chunks in itertools.groupby(
                chunks, lambda chunk: chunk.file_name
            ):
                with folder.replace(file_name) as output:
                    for chunk in file_chunks:
                        output.write(chunk.content)

        data = self.data.read(self.index.partitions_of(entries))
        chunks = data.where(_file_name_filter(name)).join(
            entries, ["file_name", "pack"], "left_semi"
        )
        chunks.repartition("file_name").sortWithinPartitions(
            "file_name", "block_start"
        ).foreachPartition(write_partition)

        restored = materialize(
            _with_archive_month(
                StationFiles(self.spark, folder.uri).among(entries).digests()
            )
        )
        differences, n_mismatches = materialize_and_count(
            entries.join(restored, list(_DIGEST_SCHEMA), "left_anti")
        )
        if n_mismatches:
            raise ArchiveDamaged(differences, n_mismatches)
        files_per_month = (
            data.select("archive_month", F.input_file_name().alias("data_file"))
            .groupBy("archive_month")
            .agg(F.count_distinct("data_file").alias("archive_files"))
        )
        month_or_null = F.nullif("archive_month", F.lit(UNDATED)).alias("archive_month")
        return restored.join(files_per_month, "archive_month").select(
            "file_name", month_or_null, "size_bytes", "content_sha256", "archive_files"
        )

    def _entries(self, month: str | None, name: str | None) -> DataFrame:
        self.index.recover()
        if name is None:
            partitions = month and [
                f"archive_month={month if month == UNDATED else validate_month(month)}"
            ]
            return self.index.read(partitions)
        partitions = self.index.partitions_of(
            _with_archive_month(
                self.spark.range(1).select(F.lit(name).alias("file_name"))
            )
        )
        entries = self.index.read(partitions).where(_file_name_filter(name))
        if entries.isEmpty():
            raise ValueError(f"the archive holds no file {name!r}")
        return entries


def _with_archive_month(files: DataFrame) -> DataFrame:
    return classify_file_names(files).select(
        *files.columns,
        F.coalesce("report_month", F.lit(UNDATED)).alias("archive_month"),
    )


def _file_name_filter(name: str | None) -> Column:
    return F.lit(True) if name is None else F.col("file_name") == name
