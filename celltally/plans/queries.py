"""Run the jobs against the tables in ``data_dir`` with temporary outputs.

Each function runs the actual job, writing to scratch folders or an in-process database, and returns its
output. Nothing persists after the process exits; use the job modules to write to your own locations.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltally.analytics import metrics
from celltally.functions.file_names import parse_file_names
from celltally.functions.measures import coalesce_zero
from celltally.plans import compaction
from celltally.sources.tables import read_raw_by_month, read_table
from celltally.storage.scratch import materialize, new_scratch_path


def compact_table_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw records into a few large files per day and return a summary of each date partition."""
    table = compaction.get_or_create_daily_table(
        spark, new_scratch_path(spark, "daily")
    )
    compaction.compact_by_day(
        table,
        read_table(spark, data_dir, "cdr_raw"),
        new_scratch_path(spark, "rejects"),
    )
    return compaction.summarize_daily_partitions(table)
