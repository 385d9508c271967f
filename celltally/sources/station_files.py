"""Read a folder of station files, flat or partitioned as ``year=YYYY/month=MM``, into DataFrames.

Tasks list the folders, and that single listing determines which files are read, overridden or rejected.
Spark's built-in file scan would list every file again in one process, hide some names and drop byte order
marks. Instead, tasks read the listed files in blocks, and Spark handles all processing of the resulting lines.
"""

import math
import re
from collections.abc import Iterator, Sequence
from copy import copy
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from celltally.functions import file_names
from celltally.functions.lines import parse_records
from celltally.parameters import validate_positive_int, valid_period
from celltally.storage.folder import BUFFER_BYTES, Folder, folder_at
from celltally.storage.scratch import materialize_and_observe

_FILE_COLUMNS = ("file_name", "size_bytes", "modified_ns", "subfolder")
_MONTH_FOLDER = re.compile(r"year=([0-9]{4})/month=([0-9]{2})")

_FILES_PER_TASK = 2000
_BYTES_PER_TASK = 256 << 20


class StationFiles:
    """A snapshot of the file listing of a folder.

    If ``periods`` (each ``YYYY`` or ``YYYY-MM``) is given, partitions for other months are not listed and
    their files are not opened. Files with an invalid name belong to no period and are always included.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        periods: Sequence[str] | None = None,
        block_bytes: int = 8 << 20,
    ):
        self.spark = spark
        self.folder = folder_at(spark, location)
        self._block_bytes = validate_positive_int(block_bytes, "block_bytes")
        self._packed_cores = 0
        self._month_task_bytes = 0
        prefixes = ("",) if periods is None else tuple(map(valid_period, periods))
        if not self.folder.exists():
            raise ValueError(f"there is no folder {location!r}")
        self._files, self._facts = self._list([""], prefixes)
        if subfolders := self._facts["subfolders"]:
            matches = {name: _MONTH_FOLDER.fullmatch(name) for name in subfolders}
            if invalid := [name for name, match in matches.items() if not match]:
                raise ValueError(
                    f"{location!r} has a partition other than year=YYYY/month=MM: {invalid[0]!r}"
                )
            selected = [
                name
                for name, match in matches.items()
                if "-".join(match.groups()).startswith(prefixes)
            ]
            self._files, self._facts = self._list(
                [""] * bool(self._facts["files"]) + selected, prefixes
            )

    def where(self, condition: Column) -> "StationFiles":
        """Filter the files by a condition on their listing columns, ``grain`` or parsed file name fields."""
        return self._narrowed(
            file_names.classify_file_names(self._files).where(condition)
        )

    def among(self, names_df: DataFrame) -> "StationFiles":
        """Keep only the files whose ``file_name`` appears in ``names_df``."""
        return self._narrowed(
            self._files.join(names_df.select("file_name"), "file_name", "left_semi")
        )

    def portion(self, listing_df: DataFrame, file_count: int) -> "StationFiles":
        """Return the subset in ``listing_df``, with the task count scaled to its ``file_count`` files."""
        subset = self._narrowed(listing_df)
        estimated_bytes = (
            self._facts["size_bytes"] * file_count // max(self._facts["files"], 1)
        )
        subset._facts = self._facts | {
            "files": file_count,
            "size_bytes": estimated_bytes,
        }
        return subset

    def packed(self, cores: int) -> "StationFiles":
        """Return a copy limited to roughly ``cores`` cores, for jobs that share the cluster.

        Each task gets a large partition covering few months, so it writes few files without a shuffle.
        """
        configured = copy(self)
        configured._packed_cores = validate_positive_int(cores, "cores")
        return configured

    def by_month(self, task_bytes: int) -> "StationFiles":
        """Return a copy in which each task reads up to roughly ``task_bytes`` from a single month.

        Each task can then write its records as one file of a month-partitioned table, without a shuffle.
        """
        configured = copy(self)
        configured._month_task_bytes = validate_positive_int(task_bytes, "task_bytes")
        return configured

    def standing(self) -> "StationFiles":
        """Exclude hourly files that are overridden by a daily file, even an empty one."""
        has_daily_file = file_names.daily_file_name().isin(
            self._facts["daily_names"] or []
        )
        return self.where(~(file_names.is_hourly() & has_daily_file))

    def count(self) -> int:
        """Return the number of files."""
        return self._facts["files"] and self._files.count()

    def listed_months(self) -> list[str]:
        """Return the sorted ``YYYY-MM`` months that had files when the folder was listed."""
        return sorted(self._facts["months"] or [])

    def listing(self) -> DataFrame:
        """Return ``file_name``, ``size_bytes``, ``modified_ns`` and ``subfolder`` for every file, even if empty."""
        return self._files

    def work_list(self) -> DataFrame:
        """Return the listing, repartitioned for per-file processing."""
        return self._files.repartition(self._tasks, "file_name")

    def move_to(self, target: Folder) -> None:
        """Move the files in parallel to a folder on the same file system. Task retries skip files already moved."""
        folder = self.folder

        def move_file(file: Row) -> None:
            if (source := folder.child(file.subfolder)).has(file.file_name):
                source.move(file.file_name, target)

        if self._facts["files"]:
            self.work_list().foreach(move_file)

    def day_fingerprints(self) -> dict[str, int]:
        """Return a hash per ``YYYY-MM-DD`` date that changes when one of its files is added, removed or modified."""
        fingerprint = F.bit_xor(F.xxhash64(*_FILE_COLUMNS))
        by_date = file_names.parse_file_names(self._files).groupBy(
            F.col("event_date").cast("string")
        )
        return dict(by_date.agg(fingerprint).collect())

    def lines(self) -> DataFrame:
        """Read each non-empty ``line`` of the validly named files, with ``file_name`` and its parsed fields."""
        blocks = file_names.parse_file_names(
            self.where(file_names.is_valid())._line_blocks()
        )
        lines = blocks.withColumn("line", F.explode_outer("lines")).drop(
            "lines", "block_start"
        )
        return lines.withColumn("line", F.col("line").cast("string")).where(
            F.col("line") != ""
        )

    def standing_lines(self) -> DataFrame:
        """Read the :meth:`lines` of the files that are not overridden (see :meth:`standing`)."""
        return self.standing().lines()

    def records(self) -> DataFrame:
        """Parse the well-formed :meth:`standing_lines` into typed records with their dates."""
        return parse_records(self.standing_lines())

    def placed_lines(self) -> DataFrame:
        """Read every ``line`` with its position, including empty lines and files with invalid names.

        ``block_start`` is the byte offset of the line's block, and ``position`` is the index of the
        line within that block.
        """
        lines = self._line_blocks().select(
            "file_name", "block_start", F.posexplode("lines").alias("position", "line")
        )
        return lines.withColumn("line", F.col("line").cast("string"))

    def chunks(self) -> DataFrame:
        """Read every file as binary ``content``, one row per ``block_start``. An empty file yields one empty chunk."""
        folder = self.folder
        block_bytes = self._block_bytes

        def read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in (block for batch in batches for block in batch.to_pylist()):
                source = folder.child(block.pop("subfolder"))
                content = source.read_range(
                    block["file_name"], block["block_start"], block_bytes
                )
                yield pa.RecordBatch.from_pylist([block | {"content": content}])

        return self._blocks().mapInArrow(
            read_chunks, "file_name string, block_start bigint, content binary"
        )

    def digests(self) -> DataFrame:
        """Return ``file_name``, ``size_bytes`` and ``content_sha256`` for each file, to verify copies."""
        folder = self.folder

        def add_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                digests = [
                    folder.child(file["subfolder"]).sha256(file["file_name"])
                    for file in batch.to_pylist()
                ]
                metadata = batch.select(["file_name", "size_bytes"])
                yield metadata.append_column(
                    "content_sha256", pa.array(digests, pa.string())
                )

        return self.work_list().mapInArrow(
            add_digests, "file_name string, size_bytes bigint, content_sha256 string"
        )

    def starting_with(self, prefix: bytes) -> DataFrame:
        """Return the ``file_name`` of each file whose content starts with ``prefix``."""
        folder = self.folder

        def filter_by_prefix(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                files = batch.to_pylist()
                headers = (
                    folder.child(f["subfolder"]).read_range(
                        f["file_name"], 0, len(prefix)
                    )
                    for f in files
                )
                yield batch.select(["file_name"]).filter(
                    [header == prefix for header in headers]
                )

        return self.work_list().mapInArrow(filter_by_prefix, "file_name string")

    def _narrowed(self, files: DataFrame) -> "StationFiles":
        subset = copy(self)
        subset._files = files.select(*_FILE_COLUMNS)
        return subset

    def _list(
        self, subfolders: list[str], prefixes: tuple[str, ...]
    ) -> tuple[DataFrame, dict]:
        """Materialize the listing, one task per folder, and collect statistics (small, as they grow only by date)."""
        folder = self.folder

        def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for index in (
                index for batch in batches for index in batch["id"].to_pylist()
            ):
                entries = folder.child(subfolders[index]).listing()
                entries = entries.append_column(
                    "subfolder", pa.repeat(subfolders[index], len(entries))
                )
                yield from entries.to_batches(_FILES_PER_TASK)

        entries = self.spark.range(
            0, len(subfolders), 1, max(len(subfolders), 1)
        ).mapInArrow(
            list_files,
            "file_name string, size_bytes bigint, modified_ns bigint, subfolder string",
        )
        in_period = F.col("grain") == "invalid"
        for prefix in prefixes:
            in_period |= F.col("report_month").startswith(prefix)
        is_file = F.col("size_bytes").isNotNull()
        listing_df, stats = materialize_and_observe(
            file_names.classify_file_names(entries)
            .where(in_period)
            .select(*_FILE_COLUMNS, "grain", "report_month"),
            months=F.collect_set("report_month"),
            files=F.count_if(is_file),
            size_bytes=F.sum("size_bytes"),
            daily_names=F.collect_set(
                F.when(F.col("grain") == "daily", F.col("file_name"))
            ),
            subfolders=F.collect_set(F.when(~is_file, F.col("file_name"))),
        )
        return listing_df.where(is_file).select(*_FILE_COLUMNS), stats

    @property
    def _tasks(self) -> int:
        file_count = self._facts["files"]
        total_bytes = self._facts["size_bytes"]
        if self._packed_cores:
            full_tasks = max(
                file_count // _FILES_PER_TASK + 1, total_bytes // self._block_bytes
            )
            return max(
                min(full_tasks, self._packed_cores), total_bytes // _BYTES_PER_TASK
            )
        usable_cores = min(
            file_count + total_bytes // self._block_bytes,
            self.spark.sparkContext.defaultParallelism,
        )
        return max(
            usable_cores,
            file_count // _FILES_PER_TASK + 1,
            total_bytes // _BYTES_PER_TASK,
        )

    def _tasks_by_month(self) -> dict[str, int]:
        """Compute each month's task count from its size, adding tasks if many small files would leave cores idle."""
        by_month = file_names.parse_file_names(self._files).groupBy("report_month")
        stats = by_month.agg(F.count("*").alias("files"), F.sum("size_bytes")).collect()
        files_per_core = (
            sum(row.files for row in stats) / self.spark.sparkContext.defaultParallelism
        )
        files_per_task = max(files_per_core, _FILES_PER_TASK)
        return {
            month: math.ceil(max(size / self._month_task_bytes, count / files_per_task))
            for month, count, size in stats
        }

    def _blocks(self) -> DataFrame:
        """Split files into blocks so that multiple tasks can read a large file."""
        offsets = F.sequence(
            F.lit(0),
            F.greatest(F.col("size_bytes") - 1, F.lit(0)),
            F.lit(self._block_bytes),
        )
        blocks = self._files.select(
            "subfolder", "file_name", F.explode(offsets).alias("block_start")
        )
        if self._month_task_bytes and (task_counts := self._tasks_by_month()):
            return _repartition_by_month(blocks, task_counts)
        if not self._packed_cores:
            return blocks.repartition(self._tasks, "file_name", "block_start")
        return (
            file_names.classify_file_names(blocks)
            .repartitionByRange(
                self._tasks, "report_month", F.xxhash64("file_name", "block_start")
            )
            .sortWithinPartitions("report_month")
            .select(*blocks.columns)
        )

    def _line_blocks(self) -> DataFrame:
        """Read the ``lines`` that start in each block, as bytes."""
        folder = self.folder
        block_bytes = self._block_bytes

        def split_lines(blocks: list[dict]) -> pa.RecordBatch:
            batch = pa.RecordBatch.from_pylist(blocks)
            return batch.drop_columns("text").append_column(
                "lines", pc.split_pattern(batch["text"], "\n")
            )

        def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            buffer, buffered_bytes = [], 0
            for block in (block for batch in batches for block in batch.to_pylist()):
                source = folder.child(block.pop("subfolder"))
                if text := source.read_lines(
                    block["file_name"], block["block_start"], block_bytes
                ):
                    text = text.replace(b"\r\n", b"\n").replace(b"\r", b"\n")
                    buffer.append(block | {"text": text.removesuffix(b"\n")})
                    buffered_bytes += len(text)
                if buffered_bytes >= BUFFER_BYTES:
                    yield split_lines(buffer)
                    buffer, buffered_bytes = [], 0
            if buffer:
                yield split_lines(buffer)

        return self._blocks().mapInArrow(
            read_blocks, "file_name string, block_start bigint, lines array<binary>"
        )


def _repartition_by_month(blocks: DataFrame, task_counts: dict[str, int]) -> DataFrame:
    """Hash-partition the blocks of each ``YYYY-MM`` month into ``task_counts[month]`` dedicated partitions."""
    *offsets, num_partitions = accumulate(task_counts.values(), initial=0)

    def lookup(values: list[int]) -> Column:
        return F.map_from_arrays(F.lit(list(task_counts)), F.lit(values))[
            F.col("report_month")
        ]

    partition_id = lookup(offsets) + F.pmod(
        F.hash("file_name", "block_start"), lookup(list(task_counts.values()))
    )
    return (
        file_names.classify_file_names(blocks)
        .repartitionById(num_partitions, partition_id)
        .select(*blocks.columns)
    )
