"""Helpers for the delivery log, which has one row per file sent by a station, including its full content."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltally.functions.lines import split_non_empty_lines


def delivery_version() -> Column:
    """Return the sort key for deliveries of the same file: arrival time, then delivery ID."""
    return F.struct("arrived_at", "delivery_id")


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery for each file name, identified without reading the content column."""
    latest_ids = deliveries.groupBy("file_name").agg(
        F.max(delivery_version())["delivery_id"].alias("delivery_id")
    )
    return deliveries.join(latest_ids.select("delivery_id"), "delivery_id", "left_semi")


def list_latest_files(deliveries: DataFrame) -> DataFrame:
    """Return ``file_name`` and ``size_bytes`` for each file's latest delivery, as in a folder listing."""
    size_bytes = F.octet_length("content").cast("bigint")
    delivery_sizes = deliveries.select(
        "file_name", delivery_version().alias("version"), size_bytes.alias("size_bytes")
    )
    return delivery_sizes.groupBy("file_name").agg(
        F.max_by("size_bytes", "version").alias("size_bytes")
    )


def explode_delivery_lines(deliveries: DataFrame) -> DataFrame:
    """Explode each delivery into one row per non-empty ``line`` and drop ``content``."""
    return deliveries.withColumn(
        "line", F.explode(split_non_empty_lines("content"))
    ).drop("content")
