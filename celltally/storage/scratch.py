"""Scratch space for intermediate results in the cluster's shared checkpoint folder.

Results written there survive executor loss. Each process uses its own subfolder, which it
deletes on exit.
"""

import atexit
import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache
from weakref import WeakKeyDictionary

from pyarrow import ArrowException
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from celltally.session import default_settings, is_local
from celltally.storage.folder import Folder, folder_at

log = logging.getLogger(__name__)

_exit_stack = ExitStack()
atexit.register(_exit_stack.close)

# The folder and name of each table written by materialize() and not yet deleted by release().
_materialized_tables: WeakKeyDictionary[DataFrame, tuple[Folder, str]] = (
    WeakKeyDictionary()
)
_scope: ContextVar[list[tuple[Folder, str]]] = ContextVar("scope")

# Shuffle files are not needed after materialization, so delete them without waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

MAX_BROADCAST_VALUES = 1_000_000


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage that remains valid until the process exits."""
    return (
        _get_process_folder(_get_shared_folder(spark))
        .child(f"{label}-{uuid.uuid4().hex}")
        .uri
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage like ``checkpoint()``, and also gives the planner accurate size
    statistics and enables column pruning in downstream steps.
    """
    spark = rows.sparkSession
    process_folder = _get_process_folder(_get_shared_folder(spark))
    name = f"step-{uuid.uuid4().hex}"
    with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(process_folder.child(name).uri)
    materialized_df = spark.read.schema(rows.schema).parquet(
        process_folder.child(name).uri
    )
    _materialized_tables[materialized_df] = process_folder, name
    _scope.get([]).append((process_folder, name))
    return materialized_df


def release(*tables: DataFrame) -> None:
    """Delete scratch tables returned by :func:`materialize`. Other DataFrames are ignored."""
    _remove_scratch_tables(
        _materialized_tables.pop(table)
        for table in tables
        if table in _materialized_tables
    )


@contextmanager
def released_after() -> Iterator[None]:
    """On exit, delete every table this thread materialized within the context. Required for long-running jobs."""
    scoped_tables = []
    token = _scope.set(scoped_tables)
    try:
        yield
    finally:
        _scope.reset(token)
        _remove_scratch_tables(scoped_tables)


def materialize_job_result(job: Callable[[], DataFrame]) -> DataFrame:
    """Run a job, :func:`materialize` its result and delete its intermediate scratch tables."""
    with released_after():
        materialized_df = materialize(job())
        _scope.get().remove(_materialized_tables[materialized_df])
    _scope.get([]).append(_materialized_tables[materialized_df])
    return materialized_df


def materialize_and_observe(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, float]]:
    """Like :func:`materialize`, but also compute aggregates during the write. Each is 0 for empty input."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in measures.items())
        )
    )
    return materialized_df, {
        name: value or 0 for name, value in observation.get.items()
    }


def materialize_and_measure(
    rows: DataFrame, measure: Column
) -> tuple[DataFrame, float]:
    """Like :func:`materialize_and_observe`, for a single aggregate."""
    materialized_df, metrics = materialize_and_observe(rows, measure=measure)
    return materialized_df, metrics["measure"]


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also count the rows during the write."""
    return materialize_and_measure(rows, F.count("*"))


def materialize_join_side(rows: DataFrame, size: Column | None = None) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if it is small enough.

    ``size`` is an aggregate that measures variable-width rows; it defaults to the row count.
    A larger side is shuffled, and because it is materialized, adaptive query execution can split skewed join keys.
    """
    materialized_df, observed_size = materialize_and_measure(
        rows, F.count("*") if size is None else size
    )
    return (
        F.broadcast(materialized_df)
        if observed_size <= MAX_BROADCAST_VALUES
        else materialized_df
    )


@contextmanager
def cached_on_disk(rows: DataFrame) -> Iterator[None]:
    """Persist the rows on executor disks for all queries that use them within the context.

    For long arrays this is much cheaper than a scratch table, which encodes each element. Partitions
    lost with an executor are recomputed.
    """
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield
    finally:
        rows.unpersist(blocking=True)


def _remove_scratch_tables(tables: Iterable[tuple[Folder, str]]) -> None:
    for process_folder, name in tables:
        try:
            process_folder.remove_child(name)
        except (OSError, ArrowException) as error:
            log.warning(
                "%s could not be removed: %s", process_folder.child(name).uri, error
            )


def _get_shared_folder(spark: SparkSession) -> Folder:
    location = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not location:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        location = f"file://{tempfile.gettempdir()}"
    return folder_at(spark, location)


@cache
def _get_process_folder(shared: Folder) -> Folder:
    try:
        return _exit_stack.enter_context(shared.temporary_child("celltally"))
    except (OSError, ArrowException) as error:
        # Spark supports more file systems than Arrow and creates the folder on its first write.
        process_folder = shared.child(f"celltally-{uuid.uuid4().hex}")
        log.warning("%s will not be removed at exit: %s", process_folder.uri, error)
        return process_folder
