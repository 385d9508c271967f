"""Live tables maintained incrementally from a stream of raw records.

Late rows are never dropped, so there are no watermarks to expire state. Monthly aggregates are kept
in Spark's state store. Hourly aggregates would grow that state without bound, so they are kept in the
output tables instead, and each batch rewrites only the affected date partitions.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltally.analytics import metrics
from celltally.functions.file_names import (
    parse_file_names,
    hour_start,
    parse_hourly_file_names,
)
from celltally.functions.measures import (
    call_count,
    sum_money,
    coalesce_zero,
    service_seconds,
)
from celltally.functions.periods import HOUR, delivery_deadline
from celltally.operators.ranking import top_k_per_group
from celltally.operators.sequences import merge_intervals
from celltally.parameters import validate_positive_int
from celltally.quality.tariffs import with_violation_flag
from celltally.schema import RECORD, STATION_REPORT
from celltally.session import default_settings
from celltally.sinks.parquet_table import ParquetTable
from celltally.streaming.runner import (
    LiveTable,
    get_or_create_ledger,
    start,
    start_foreach_batch,
)

HOURLY_TRAFFIC = {
    "station_id": "string",
    "event_date": "date",
    "event_hour": "int",
    "total_records": "bigint",
    "call_seconds": "bigint",
    "total_revenue": "double",
    "late_records": "bigint",
}
TOP_CALLERS = {
    "report_month": "string",
    "caller_rank": "int",
    "caller_prefix": "string",
    "total_transactions": "bigint",
    "total_calls": "bigint",
}
UPTIME_SPELL = {
    "station_id": "string",
    "spell_start": "timestamp_ntz",
    "spell_end": "timestamp_ntz",
    "active_hours": "bigint",
    "total_records": "bigint",
    "end_date": "date",
}

# State has one entry per caller and month, which is too large for the heap, so store it on disk in RocksDB.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def hourly_station_traffic(
    raw: DataFrame, location: str, interval_seconds: float | None = None
) -> LiveTable:
    """Maintain the record count, call duration, revenue and late record count per station and hour."""
    table = ParquetTable(raw.sparkSession, location, HOURLY_TRAFFIC, ("event_date",))
    keys = ["station_id", "event_date", "event_hour"]

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        return batch.groupBy(*keys).agg(
            F.count("*").alias("total_records"),
            service_seconds("Call").alias("call_seconds"),
            coalesce_zero(sum_money()).alias("total_revenue"),
            F.count_if("late").alias("late_records"),
        )

    def merge_totals(delta: DataFrame, batch_id: int) -> None:
        sum_exprs = [
            F.sum(name).alias(name)
            for name in ("total_records", "call_seconds", "late_records")
        ]
        sum_exprs.append(sum_money("total_revenue").alias("total_revenue"))
        table.update(
            table.partitions_of(delta),
            lambda existing: delta.unionByName(existing).groupBy(*keys).agg(*sum_exprs),
            batch_id,
        )

    is_late = (F.col("loaded_at") > delivery_deadline()).alias("late")
    records = parse_hourly_file_names(raw).select(
        *keys, "service_type", "duration", "cost", is_late
    )
    return start_foreach_batch(
        records, table, aggregate_batch, merge_totals, interval_seconds
    )


def bootstrap_station_reports(reports: DataFrame, location: str) -> None:
    """Initialize the table maintained by :func:`station_revenue` with historical station reports."""
    _get_or_create_revenue_table(reports.sparkSession, location).overwrite(
        _with_report_year(reports)
    )


def station_revenue(
    raw: DataFrame, location: str, interval_seconds: float | None = None
) -> LiveTable:
    """Upsert each station's monthly revenue into a table that may already contain historical reports.

    The stream's running totals replace all existing rows for the same month and station. Other rows are unchanged.
    """
    table = _get_or_create_revenue_table(raw.sparkSession, location)

    def upsert(updates: DataFrame, batch_id: int) -> None:
        updated_keys = updates.selectExpr(
            "report_month AS changed_month", "station_id AS changed_station"
        )
        join_condition = F.expr(
            "report_month = changed_month AND station_id <=> changed_station"
        )
        table.update(
            table.partitions_of(updates),
            lambda existing: existing.join(
                updated_keys, join_condition, "left_anti"
            ).unionByName(updates),
            batch_id,
        )

    totals = metrics.revenue(parse_file_names(raw), ["report_month", "station_id"])
    return start_foreach_batch(
        totals, table, _with_report_year, upsert, interval_seconds
    )


def top_callers(
    raw: DataFrame, location: str, k: int = 10, interval_seconds: float | None = None
) -> LiveTable:
    """Maintain the exact top ``k`` callers per month by record count.

    Counts only increase, so a month's new top ``k`` can be computed from its previous top ``k`` and the
    callers updated in the batch. All other callers stay in the state store and are never sorted.
    """
    validate_positive_int(k, "k")
    table = ParquetTable(raw.sparkSession, location, TOP_CALLERS, ("report_month",))
    keys = ["report_month", "caller_prefix"]

    def select_top_k(callers: DataFrame) -> DataFrame:
        return top_k_per_group(
            callers,
            ["report_month"],
            k,
            "total_transactions",
            "caller_prefix",
            "caller_rank",
        )

    def merge_top_k(updates: DataFrame, batch_id: int) -> None:
        latest_counts = [
            F.max(name).alias(name) for name in ("total_transactions", "total_calls")
        ]
        table.update(
            table.partitions_of(updates),
            lambda existing: select_top_k(
                existing.unionByName(updates).groupBy(*keys).agg(*latest_counts)
            ),
            batch_id,
        )

    totals = (
        parse_file_names(raw)
        .where("caller_prefix IS NOT NULL")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("total_transactions"), call_count().alias("total_calls")
        )
    )
    with default_settings(raw.sparkSession, _ROCKSDB_STATE_CONF):
        return start_foreach_batch(
            totals, table, select_top_k, merge_top_k, interval_seconds
        )


def tariff_alerts(
    raw: DataFrame,
    tariffs: DataFrame,
    location: str,
    interval_seconds: float | None = None,
) -> LiveTable:
    """Append each record whose charge matches no tariff to an alerts table, exactly once."""
    table = ParquetTable(
        raw.sparkSession, location, RECORD | {"file_name": "string"}, ()
    )
    alerts = with_violation_flag(raw, tariffs).where("violation").select(*table.columns)
    return start(
        alerts.writeStream.format("parquet").option("path", table.folder.uri),
        table,
        interval_seconds,
    )


def uptime_spells(
    raw: DataFrame,
    location: str,
    max_idle_hours: int = 2,
    interval_seconds: float | None = None,
) -> LiveTable:
    """Sessionize each station's activity into uptime intervals, split at gaps longer than ``max_idle_hours``.

    A batch's active hours are merged with existing intervals within that gap, so a late file can merge two
    intervals into one. A ledger of processed hours prevents an active hour from being counted twice.
    """
    table = ParquetTable(raw.sparkSession, location, UPTIME_SPELL, ("end_date",))
    ledger = get_or_create_ledger(
        table, {"station_id": "string", "spell_start": "timestamp_ntz"}
    )
    hour_key = list(ledger.columns)
    max_idle = timedelta(hours=max_idle_hours)
    end_date = F.col("spell_end").cast("date").alias("end_date")

    def aggregate_active_hours(batch: DataFrame) -> DataFrame:
        hourly_counts = batch.groupBy(*hour_key).agg(
            F.count("*").alias("total_records")
        )
        return hourly_counts.withColumn("spell_end", F.col("spell_start") + F.lit(HOUR))

    def update_intervals(hours: DataFrame, batch_id: int) -> None:
        ledger_partitions = ledger.partitions_of(hours)
        seen_hours = ledger.read(ledger_partitions).withColumn("active_hours", F.lit(0))
        new_intervals = (
            hours.join(seen_hours, hour_key, "left")
            .fillna({"active_hours": 1})
            .drop("event_date")
        )
        merge_bounds = hours.groupBy(F.col("station_id").alias("station")).agg(
            (F.min("spell_start") - F.lit(max_idle)).alias("since"),
            (F.max("spell_end") + F.lit(max_idle)).alias("till"),
        )
        recent_intervals = table.read().where(
            F.col("end_date") >= merge_bounds.agg(F.min("since").cast("date")).scalar()
        )
        overlaps_bounds = F.expr(
            "station_id = station AND spell_end >= since AND spell_start <= till"
        )
        affected_dates = recent_intervals.join(
            merge_bounds, overlaps_bounds, "left_semi"
        ).select("end_date")

        def merge_with_existing(existing: DataFrame) -> DataFrame:
            intervals = existing.drop("end_date").unionByName(new_intervals)
            sum_columns = ["active_hours", "total_records"]
            merged = merge_intervals(
                intervals,
                "station_id",
                "spell_start",
                "spell_end",
                max_idle,
                sum_columns,
            )
            return merged.select("*", end_date)

        table.update(
            table.partitions_of(affected_dates.union(hours.select(end_date))),
            merge_with_existing,
            batch_id,
        )
        ledger.update(
            ledger_partitions,
            lambda existing: existing.union(hours.select(*hour_key)).distinct(),
            batch_id,
        )

    records = (
        parse_hourly_file_names(raw)
        .where("station_id IS NOT NULL")
        .withColumn("spell_start", hour_start())
    )
    return start_foreach_batch(
        records.select(*hour_key),
        table,
        aggregate_active_hours,
        update_intervals,
        interval_seconds,
    )


def _get_or_create_revenue_table(spark: SparkSession, location: str) -> ParquetTable:
    return ParquetTable(
        spark, location, STATION_REPORT | {"report_year": "string"}, ("report_year",)
    )


def _with_report_year(reports: DataFrame) -> DataFrame:
    """Add ``report_year`` as the partition column, so that malformed ``report_month`` values are stored unchanged."""
    return reports.withColumn(
        "report_year", F.regexp_extract("report_month", "^[0-9]{4}", 0)
    )
