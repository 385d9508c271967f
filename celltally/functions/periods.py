"""Date arithmetic for report months and delivery hours."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from celltally.functions.file_names import hour_start
from celltally.parameters import validate_month

HOUR = timedelta(hours=1)

# Stations deliver hourly; a file is late if it arrives more than one interval after its hour ends.
DELIVERY_INTERVAL = HOUR


def in_months(months: Sequence[str] | None) -> Column:
    """Return whether ``report_month`` is one of the ``YYYY-MM`` months; always true if ``months`` is None."""
    return (
        F.lit(True)
        if months is None
        else F.col("report_month").isin([validate_month(month) for month in months])
    )


def to_month_index(report_month: Column | str) -> Column:
    """Convert a ``YYYY-MM`` month to an integer index in which consecutive months differ by one."""
    year = F.substring(report_month, 1, 4)
    month = F.substring(report_month, 6, 2)
    return year.try_cast("int") * 12 + month.try_cast("int") - 1


def format_month_index(month_index: Column) -> Column:
    """Format a month index as ``YYYY-MM``; the inverse of :func:`to_month_index`."""
    return F.format_string("%04d-%02d", F.floor(month_index / 12), month_index % 12 + 1)


def delivery_deadline() -> Column:
    """Return the latest on-time arrival timestamp for the file covering ``event_date`` and ``event_hour``."""
    return hour_start() + F.lit(HOUR + DELIVERY_INTERVAL)


def loaded_before(cutoff: datetime) -> Column:
    """Return whether a raw row was loaded into the lake before ``cutoff``, a naive datetime in network-local time."""
    return F.col("loaded_at") < F.lit(cutoff.isoformat()).cast("timestamp_ntz")
