"""One-off runs of the streaming jobs. Each streams a table in ``data_dir`` to completion into a scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from celltally.sources.tables import read_table, stream_table
from celltally.storage.scratch import new_scratch_path
from celltally.streaming import deliveries, records


def stream_hourly_station_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly traffic and late record counts per station from the record stream."""
    raw = stream_table(spark, data_dir, "cdr_raw")
    return records.hourly_station_traffic(
        raw, new_scratch_path(spark, "traffic")
    ).result()


def stream_top_callers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Compute the top ``k`` callers per month from the record stream."""
    raw = stream_table(spark, data_dir, "cdr_raw")
    return records.top_callers(raw, new_scratch_path(spark, "top-callers"), k).result()


def stream_tariff_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each tariff violation in the record stream."""
    raw = stream_table(spark, data_dir, "cdr_raw")
    tariffs = read_table(spark, data_dir, "tariffs")
    return records.tariff_alerts(
        raw, tariffs, new_scratch_path(spark, "alerts")
    ).result()


def stream_station_uptime_spells(
    spark: SparkSession, data_dir: str, max_idle_hours: int = 2
) -> DataFrame:
    """Sessionize the record stream into uptime intervals per station."""
    raw = stream_table(spark, data_dir, "cdr_raw")
    return (
        records.uptime_spells(raw, new_scratch_path(spark, "spells"), max_idle_hours)
        .result()
        .drop("end_date")
    )


def stream_resend_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per service from the delivery stream, corrected for redelivered files."""
    delivery_log = stream_table(spark, data_dir, "landing_files")
    return deliveries.corrected_daily_revenue(
        delivery_log, new_scratch_path(spark, "revenue")
    ).result()


def stream_batch_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stations in the delivery stream that met each hourly deadline."""
    delivery_log = stream_table(spark, data_dir, "landing_files")
    return deliveries.batch_status(
        delivery_log, new_scratch_path(spark, "batches")
    ).result()
