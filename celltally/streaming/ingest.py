"""Rate-limited streaming ingestion of files from the landing folder into a date-partitioned table.

Spark's file source tracks files by path, so it would skip redelivered files. It also ignores empty files
and archives a batch only when the next one starts. Instead, each batch here claims its files by moving
them into ``<landing>/_ingesting``, loads that folder and archives it. Progress is recorded in the table's
metadata and every stage is idempotent, so a restart neither loses nor duplicates data.

When there is a backlog, later batches claim and parse their files in separate folders while the current
batch commits. Parsing writes the final Parquet files, so the commit is a rename and no records are shuffled.
Batches are always committed and archived in order.
"""

from collections import deque
from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import asdict, dataclass, replace
from itertools import islice

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltally.functions import file_names
from celltally.functions.lines import get_malformed_lines, parse_lines
from celltally.functions.measures import sum_money, coalesce_zero
from celltally.operators.slices import iter_ordered_slices
from celltally.parameters import validate_positive_int
from celltally.schema import CURATED_RECORD, DATED_RECORD, RAW_RECORD, REJECT
from celltally.sinks.parquet_table import ParquetTable
from celltally.sinks.rejects import counted, misnamed, unread
from celltally.sources.station_files import StationFiles
from celltally.storage.folder import (
    Folder,
    require_same_file_system,
    resolve_distinct_folders,
)
from celltally.storage.scratch import (
    materialize_join_side,
    materialize_and_count,
    released_after,
)
from celltally.streaming.runner import LiveTable, start

_BATCH_SCHEMA = {"batch_id": "bigint"}
_PARTITION_COLUMNS = ("year", "month", "batch_id")
_FILE_LEDGER_SCHEMA = {
    "file_name": "string",
    "records": "bigint",
    "year": "string",
    "month": "string",
} | _BATCH_SCHEMA
_PROGRESS_METADATA_KEY = "last_batch"
_CLAIM_FOLDERS = ("_ingesting", *(f"_ingesting_{index}" for index in range(1, 6)))
INGESTED_RECORD = DATED_RECORD | RAW_RECORD | CURATED_RECORD | _BATCH_SCHEMA
_STAGED_RECORD = {
    name: dtype
    for name, dtype in INGESTED_RECORD.items()
    if name not in _PARTITION_COLUMNS
} | {"period": "int"}


def ingest_files(
    spark: SparkSession,
    landing: str,
    table: str,
    rejects: str,
    archive: str | None = None,
    max_files: int = 10_000,
    interval_seconds: float | None = None,
    append_only: bool = False,
) -> LiveTable:
    """Load and archive each delivery of a ``Telecom-*.csv`` file exactly once, regardless of modification time.

    A batch takes at most ``max_files`` files, oldest first, and writes their records to its own ``batch_id``
    partition under each year and month. With ``interval_seconds``, one batch runs per trigger; otherwise batches
    run until the folder is drained. The table can be used as ``cdr_raw``; ``loaded_at`` is the batch timestamp.

    A redelivered file replaces all rows with the same file name, which rewrites the batch that contained them.
    Redeliveries are processed before new files and grouped by that batch, so a backlog does not rewrite it
    repeatedly. If downstream streams read the table, set ``append_only`` to reject redeliveries as ``resent``
    instead. Malformed lines and invalid file names are also written to ``rejects``. The archive defaults to
    ``<landing>/_archived`` and must be on the same file system as the landing folder.
    """
    landing_folder, archive_folder, *_ = resolve_distinct_folders(
        spark,
        landing=landing,
        archive=archive or f"{landing}/_archived",
        table=table,
        rejects=rejects,
    )
    require_same_file_system(landing_folder, archive_folder)
    if not landing_folder.exists():
        raise ValueError(f"there is no folder {landing!r}")
    ingestor = _FileIngestor(
        landing=landing_folder,
        archive=archive_folder.create(),
        max_files=validate_positive_int(max_files, "max_files"),
        append_only=append_only,
        records=ParquetTable(spark, table, INGESTED_RECORD, _PARTITION_COLUMNS),
        rejects=ParquetTable(spark, rejects, REJECT | _BATCH_SCHEMA, ("batch_id",)),
    )

    def on_trigger(_trigger_df: DataFrame, _trigger_id: int) -> None:
        drain = interval_seconds is None
        while ingestor.finish_stopped_batch():
            if not drain:
                return
        while ingestor.work_off(None if drain else 1) and drain:
            pass

    trigger_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return start(
        trigger_stream.writeStream.foreachBatch(on_trigger),
        ingestor.records,
        interval_seconds,
        resume=False,
    )


def summarize_ingested_files(records: ParquetTable) -> DataFrame:
    """Return the status, ingestion count, initial and current record counts, and revenue for each file name."""
    history = (
        _get_file_ledger(records)
        .read()
        .groupBy("file_name")
        .agg(
            F.when(file_names.is_valid(), "loaded")
            .otherwise("rejected")
            .alias("status"),
            F.count("*").cast("int").alias("pickups"),
            F.min_by("records", "batch_id").alias("first_records"),
        )
    )
    totals = records.read().groupBy("file_name")
    totals = totals.agg(
        F.count("*").alias("total_records"), sum_money().alias("total_revenue")
    )
    return history.join(totals, "file_name", "left").withColumn(
        "total_records", coalesce_zero("total_records")
    )


def _get_file_ledger(records: ParquetTable) -> ParquetTable:
    """Return the hidden ledger table that tracks the files ingested by each batch."""
    return ParquetTable(
        records.spark,
        records.folder.child("_stream/pickups").uri,
        _FILE_LEDGER_SCHEMA,
        _PARTITION_COLUMNS,
    )


@dataclass(frozen=True)
class _Batch:
    """Batch progress: ``claim`` is the claim folder index, and ``loaded`` means only archiving remains."""

    batch_id: int = 0
    claim: int = 0
    loaded: bool = False

    def following(self) -> "_Batch":
        return _Batch(self.batch_id + 1, (self.claim + 1) % len(_CLAIM_FOLDERS))


@dataclass(frozen=True)
class _FileIngestor:
    landing: Folder
    archive: Folder
    max_files: int
    append_only: bool
    records: ParquetTable
    rejects: ParquetTable

    def finish_stopped_batch(self) -> bool:
        """Complete the earliest interrupted batch. Return False if there is none."""
        batch = self._due_batch()
        if not batch.loaded and not any(
            self.landing.child(name).file_names() for name in _CLAIM_FOLDERS
        ):
            return False
        with released_after():
            self._finish(
                batch, self._last_pickups(self._claimed_files(batch).listing())
            )
        return True

    def work_off(self, max_batches: int | None) -> bool:
        """Process the currently pending files in batches. Return False if there are none.

        The folder listing and the ledger lookup run once for all batches, so the cost of a batch
        is independent of the backlog size and the number of earlier batches.
        """
        spark = self.records.spark
        with released_after():
            pending = StationFiles(spark, self.landing.uri).where(
                file_names.is_station_file()
            )
            if not pending.count():
                return False
            # Defer duplicate file names in other subfolders to the next listing, which treats them as redeliveries.
            oldest = F.min(F.struct("modified_ns", "subfolder", "size_bytes")).alias(
                "oldest"
            )
            backlog = (
                pending.listing()
                .groupBy("file_name")
                .agg(oldest)
                .select("file_name", "oldest.*")
            )
            prior_loads, resent_count = materialize_and_count(
                self._last_pickups(pending.listing())
            )
            sort_keys = (F.asc_nulls_last("batch_id"), "modified_ns", "file_name")
            slices = iter_ordered_slices(
                backlog.join(prior_loads, "file_name", "left"),
                sort_keys,
                self.max_files,
            )
            self._run_batches(pending, islice(slices, max_batches), resent_count)
        return True

    def _run_batches(
        self,
        pending: StationFiles,
        slices: Iterable[tuple[DataFrame, int]],
        resent_count: int,
    ) -> None:
        """Run one batch per slice of the pending files. The first ``resent_count`` files are redeliveries."""
        batch, futures = self._due_batch(), deque()
        with ThreadPoolExecutor(len(_CLAIM_FOLDERS)) as pool:
            for listing, file_count in slices:
                if len(futures) == len(_CLAIM_FOLDERS):
                    futures.popleft().result()
                pending.portion(listing, file_count).packed(
                    self._cores_per_batch
                ).move_to(self._claim_folder(batch))
                prior_loads = (
                    listing.where("batch_id IS NOT NULL") if resent_count > 0 else None
                )
                finish_batch = inheritable_thread_target(self.records.spark)(
                    self._finish
                )
                futures.append(
                    pool.submit(
                        finish_batch,
                        batch,
                        prior_loads,
                        futures[-1] if futures else None,
                    )
                )
                batch, resent_count = batch.following(), resent_count - file_count
        for future in futures:
            future.result()

    @property
    def _cores_per_batch(self) -> int:
        """Cores per batch, given that about half the in-flight batches run tasks while the rest plan or wait."""
        return max(
            2
            * self.records.spark.sparkContext.defaultParallelism
            // len(_CLAIM_FOLDERS),
            1,
        )

    def _due_batch(self) -> _Batch:
        return _Batch(**self.records.read_note(_PROGRESS_METADATA_KEY) or {})

    def _claim_folder(self, batch: _Batch) -> Folder:
        return self.landing.child(_CLAIM_FOLDERS[batch.claim]).create()

    def _claimed_files(self, batch: _Batch) -> StationFiles:
        return StationFiles(self.records.spark, self._claim_folder(batch).uri).packed(
            self._cores_per_batch
        )

    def _last_pickups(self, listing: DataFrame) -> DataFrame:
        """Return the valid file names already ingested by a completed batch, with the latest such batch's partition."""
        ledger = _get_file_ledger(self.records)
        months = (
            file_names.parse_file_names(listing)
            .select("year", "month")
            .distinct()
            .collect()
        )
        return (
            ledger.read([f"year={year}/month={month}" for year, month in months])
            .where(F.col("batch_id") < self._due_batch().batch_id)
            .join(listing, "file_name", "left_semi")
            .groupBy("file_name", "year", "month")
            .agg(F.max("batch_id").alias("batch_id"))
        )

    def _finish(
        self,
        batch: _Batch,
        prior_loads: DataFrame | None,
        previous_batch: Future | None = None,
    ) -> None:
        """Load and archive the claimed files.

        ``prior_loads`` is their :meth:`_last_pickups` result, or None if the batch has no redeliveries.
        Nothing is committed until ``previous_batch`` completes, or at all if it fails.
        """
        with released_after():
            files = self._claimed_files(batch)
            if not batch.loaded:
                self._load(files, prior_loads, batch.batch_id, previous_batch)
                self.records.write_note(
                    _PROGRESS_METADATA_KEY, asdict(replace(batch, loaded=True))
                )
            files.move_to(self.archive)
        self.records.write_note(_PROGRESS_METADATA_KEY, asdict(batch.following()))

    def _load(
        self,
        files: StationFiles,
        prior_loads: DataFrame | None,
        batch_id: int,
        previous_batch: Future | None,
    ) -> None:
        batch_id_col = F.lit(batch_id).alias("batch_id")
        names = files.listing().select("file_name")
        rejected_files = misnamed(names)
        stale_partitions = []
        if prior_loads is not None:
            prior_loads = prior_loads.join(names, "file_name", "left_semi")
            if self.append_only:
                rejected_files = rejected_files.union(unread(prior_loads, "resent"))
                files = files.among(names.join(prior_loads, "file_name", "left_anti"))
            else:
                prior_loads = materialize_join_side(prior_loads)
                stale_partitions = self.records.partitions_of(prior_loads)

        with self.records.folder.child("_stream").temporary_child(
            "staged"
        ) as staging_folder:
            month_folders, valid_rows, malformed_lines = _stage_files(
                files, staging_folder
            )
            increments = valid_rows.select(
                "file_name", F.lit(1).alias("records")
            ).union(names.select("file_name", F.lit(0)))
            record_counts = increments.groupBy("file_name").agg(
                F.sum("records").alias("records")
            )
            ledger_entries = file_names.classify_file_names(record_counts).select(
                "*", batch_id_col
            )
            rejected_rows = (
                counted(malformed_lines)
                .unionByName(rejected_files)
                .select("*", batch_id_col)
            )
            if previous_batch:
                previous_batch.result()
            self.records.update(
                stale_partitions,
                lambda existing: existing.join(prior_loads, "file_name", "left_anti"),
                batch_id,
                rebalance=False,
            )
            _write_concurrently(
                (self.rejects, rejected_rows),
                (_get_file_ledger(self.records), ledger_entries),
            )
            for partition, folder in month_folders.items():
                self.records.move_in(f"{partition}/batch_id={batch_id}", folder)


def _stage_files(
    files: StationFiles, staging_folder: Folder
) -> tuple[dict[str, Folder], DataFrame, DataFrame]:
    """Parse files into the staging folder and return the per-month subfolders, valid records and malformed lines.

    Records are written in the target table's format but partitioned by the integer ``YYYYMM``, which sorts faster
    than two strings. Malformed lines are written to partition 0 in the same pass, with the raw line in ``call_id``.
    """
    spark = files.spark
    is_valid = F.col("reason").isNull()
    staging_table = ParquetTable(spark, staging_folder.uri, _STAGED_RECORD, ("period",))
    # A literal timestamp would be inlined in the parser's generated code, forcing a recompile for every batch.
    load_time = spark.range(1, numPartitions=1).select(
        F.localtimestamp().alias("loaded_at")
    )
    staging_table.write_as_distributed(
        parse_lines(files.lines())
        .withColumn(
            "period",
            F.when(is_valid, F.concat("year", "month").cast("int")).otherwise(0),
        )
        .withColumn(
            "call_id", F.when(is_valid, F.col("call_id")).otherwise(F.col("line"))
        )
        .crossJoin(F.broadcast(load_time))
    )
    year_months = (month.split("-") for month in files.listed_months())
    month_folders = {
        f"year={year}/month={month}": staging_folder.child(f"period={year}{month}")
        for year, month in year_months
    }
    staged_rows = staging_table.read()
    return (
        {
            partition: folder
            for partition, folder in month_folders.items()
            if folder.exists()
        },
        staged_rows.where("period > 0"),
        get_malformed_lines(
            staged_rows.where("period = 0").select(
                "file_name", F.col("call_id").alias("line")
            )
        ),
    )


def _write_concurrently(*writes: tuple[ParquetTable, DataFrame]) -> None:
    """Overwrite partitions of several tables concurrently, since no single write saturates the cluster.

    Failures are raised only after all writes have finished.
    """
    with ThreadPoolExecutor(len(writes)) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(table.spark)(table.replace_partitions), df
            )
            for table, df in writes
        ]
    for future in futures:
        future.result()
