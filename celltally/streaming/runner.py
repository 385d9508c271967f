"""Helpers for starting streaming queries that write to a table.

A query's checkpoint is stored inside the table's folder, hidden from readers, so the two stay in sync
when moved or restored. With ``interval_seconds``, a query runs until it is stopped. Otherwise it
processes all available data and terminates, which suits scheduled jobs.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from celltally.schema import Columns
from celltally.session import limit_listing_parallelism
from celltally.sinks.parquet_table import ParquetTable
from celltally.storage.scratch import new_scratch_path


@dataclass(frozen=True)
class LiveTable:
    """A table and the streaming query that writes to it."""

    table: ParquetTable
    query: StreamingQuery

    def wait(self) -> None:
        """Block until the query terminates, raising its exception if it failed."""
        with limit_listing_parallelism(self.table.spark):
            self.query.awaitTermination()

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return the table's rows."""
        self.wait()
        return self.table.read()


def start(
    writer: DataStreamWriter,
    table: ParquetTable,
    interval_seconds: float | None,
    resume: bool = True,
) -> LiveTable:
    """Start the streaming query that writes to the table.

    Queries that track their own progress can pass ``resume=False`` to use a temporary checkpoint.
    """
    if interval_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{int(interval_seconds * 1000)} milliseconds"
        )
    checkpoint = (
        table.folder.child("_stream/checkpoint").uri
        if resume
        else new_scratch_path(table.spark, "stream")
    )
    return LiveTable(table, writer.option("checkpointLocation", checkpoint).start())


def start_foreach_batch(
    stream: DataFrame,
    table: ParquetTable,
    transform_batch: Callable[[DataFrame], DataFrame],
    write_batch: Callable[[DataFrame, int], None],
    interval_seconds: float | None,
) -> LiveTable:
    """Call ``write_batch(transform_batch(batch), batch_id)`` for each micro-batch, reading the batch only once.

    After a restart Spark replays the last batch with the same ID, so ``write_batch`` must be idempotent. It
    never sees a partially updated table.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        transformed = transform_batch(batch).persist()
        try:
            write_batch(transformed, batch_id)
        finally:
            transformed.unpersist()

    table.recover()
    return start(
        stream.writeStream.outputMode("update").foreachBatch(process_batch),
        table,
        interval_seconds,
    )


def get_or_create_ledger(table: ParquetTable, columns: Columns) -> ParquetTable:
    """Return a hidden auxiliary table, partitioned by ``event_date``, for a stream's fine-grained state."""
    location = table.folder.child("_stream/ledger").uri
    return ParquetTable(
        table.spark, location, columns | {"event_date": "date"}, ("event_date",)
    )
