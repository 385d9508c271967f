"""Live tables built from a stream of deliveries, which may arrive out of order and arbitrarily late.

Each job maintains a ledger of per-file aggregates and, after each micro-batch, recomputes the affected
date partitions of its table from that ledger. File contents are never stored or read twice.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from celltally.functions.file_names import (
    is_daily,
    parse_file_names,
    parse_hourly_file_names,
)
from celltally.functions.lines import split_non_empty_lines, parse_lines
from celltally.functions.measures import sum_money
from celltally.functions.periods import delivery_deadline
from celltally.sinks.parquet_table import ParquetTable
from celltally.sources.deliveries import get_latest_deliveries
from celltally.streaming.runner import (
    LiveTable,
    get_or_create_ledger,
    start_foreach_batch,
)

DAILY_REVENUE = {
    "event_date": "date",
    "service_type": "string",
    "total_records": "bigint",
    "total_revenue": "double",
}
BATCH_STATUS = {
    "batch_date": "date",
    "batch_hour": "int",
    "deliveries": "bigint",
    "stations_on_time": "bigint",
    "stations_late": "bigint",
    "completed_at": "timestamp_ntz",
}


def corrected_daily_revenue(
    deliveries: DataFrame, location: str, interval_seconds: float | None = None
) -> LiveTable:
    """Maintain record counts and revenue per date and service, correcting them when files are redelivered.

    Only the latest delivery of each file name counts, even if it is empty or processed first. A date's
    daily file overrides the totals from its hourly files.
    """
    table = ParquetTable(
        deliveries.sparkSession, location, DAILY_REVENUE, ("event_date",)
    )
    key_columns = {
        "file_name": "string",
        "arrived_at": "timestamp_ntz",
        "delivery_id": "bigint",
    }
    ledger = get_or_create_ledger(table, key_columns | DAILY_REVENUE)

    def aggregate_by_delivery(batch: DataFrame) -> DataFrame:
        """Aggregate per delivery and service. Empty deliveries keep a zero-count row to override older ones."""
        lines = parse_lines(
            parse_file_names(batch).withColumn(
                "line", F.explode_outer(split_non_empty_lines("content"))
            )
        )
        is_valid = F.col("reason").isNull()
        service = F.when(is_valid, F.col("service_type")).alias("service_type")
        return lines.groupBy(*key_columns, "event_date", service).agg(
            F.count_if(is_valid).alias("total_records"),
            sum_money(F.when(is_valid, F.col("cost"))).alias("total_revenue"),
        )

    def upsert_revenue(totals_df: DataFrame, batch_id: int) -> None:
        partitions = ledger.partitions_of(totals_df)
        ledger.update(
            partitions,
            lambda ledger_df: get_latest_deliveries(ledger_df.unionByName(totals_df)),
            batch_id,
        )
        table.replace_partitions(
            _aggregate_current_revenue(ledger.read(partitions)), partitions
        )

    return start_foreach_batch(
        deliveries, table, aggregate_by_delivery, upsert_revenue, interval_seconds
    )


def batch_status(
    deliveries: DataFrame, location: str, interval_seconds: float | None = None
) -> LiveTable:
    """Track how many stations met each hourly batch's deadline and when the last station delivered."""
    table = ParquetTable(
        deliveries.sparkSession, location, BATCH_STATUS, ("batch_date",)
    )
    key_columns = {"event_date": "date", "event_hour": "int", "file_station": "int"}
    ledger = get_or_create_ledger(
        table, key_columns | {"deliveries": "bigint", "arrived_at": "timestamp_ntz"}
    )

    def aggregate_arrivals(df: DataFrame) -> DataFrame:
        return df.groupBy(*key_columns).agg(
            F.sum("deliveries").alias("deliveries"),
            F.min("arrived_at").alias("arrived_at"),
        )

    def upsert_status(arrivals_df: DataFrame, batch_id: int) -> None:
        partitions = ledger.partitions_of(arrivals_df)
        ledger.update(
            partitions,
            lambda ledger_df: aggregate_arrivals(ledger_df.unionByName(arrivals_df)),
            batch_id,
        )
        table.replace_partitions(_aggregate_status_by_hour(ledger.read(partitions)))

    hourly_df = parse_hourly_file_names(deliveries).select(
        *key_columns, F.lit(1).alias("deliveries"), "arrived_at"
    )
    return start_foreach_batch(
        hourly_df, table, aggregate_arrivals, upsert_status, interval_seconds
    )


def _aggregate_current_revenue(ledger_df: DataFrame) -> DataFrame:
    date_has_daily_file = F.max("daily").over(Window.partitionBy("event_date"))
    return (
        ledger_df.groupBy("event_date", "service_type", is_daily().alias("daily"))
        .agg(
            F.sum("total_records").alias("total_records"),
            sum_money("total_revenue").alias("total_revenue"),
        )
        .withColumn("stands", F.col("daily") == date_has_daily_file)
        .where("stands AND total_records > 0")
    )


def _aggregate_status_by_hour(ledger_df: DataFrame) -> DataFrame:
    is_late = F.col("arrived_at") > delivery_deadline()
    return ledger_df.groupBy(
        F.col("event_date").alias("batch_date"), F.col("event_hour").alias("batch_hour")
    ).agg(
        F.sum("deliveries").alias("deliveries"),
        F.count_if(~is_late).alias("stations_on_time"),
        F.count_if(is_late).alias("stations_late"),
        F.max("arrived_at").alias("completed_at"),
    )
