"""Record-level audits. Records have no primary key, so they are compared on all seven fields."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from celltally.functions.measures import sum_money, coalesce_zero
from celltally.operators.reconcile import match_copies, union_with_side_flag
from celltally.operators.skew import crowded_keys
from celltally.schema import CURATED_RECORD, RECORD, SERVICES, NORMAL_DURATION_RANGE
from celltally.storage.scratch import materialize

# The regex that each text field must match in a valid record.
TEXT_FORMATS = {
    "call_id": "[0-9]{18,}",
    "caller_prefix": "0[0-9]{9}",
    "receiver_prefix": "0[0-9]{9}",
    "service_type": "|".join(SERVICES),
    "station_id": "BTS-[0-9]{3,}",
}

_CALL_KEY = ("call_id", "station_id")


def profile_columns(records: DataFrame) -> DataFrame:
    """Profile each field: null count, exact distinct count, min/max (length for text) and format violations.

    Values of all fields are counted in a single scan, then formats are validated once per distinct value.
    """
    field_names = list(RECORD)

    def to_value_struct(name: str) -> Column:
        text, number = (
            (F.col(name), F.lit(None))
            if name in TEXT_FORMATS
            else (F.lit(None), F.col(name))
        )
        return F.struct(
            F.lit(field_names.index(name)).alias("field"),
            text.cast("string").alias("text"),
            number.cast("double").alias("number"),
        )

    value_counts = (
        records.select(F.inline(F.array(*map(to_value_struct, field_names))))
        .groupBy("field", "text", "number")
        .agg(F.count("*").alias("rows"))
    )
    all_fields = records.sparkSession.range(
        len(field_names), numPartitions=1
    ).selectExpr("int(id) AS field")
    value_or_length = F.coalesce("number", F.length("text").cast("double"))
    is_valid = F.coalesce(
        *(
            F.when(F.col("field") == index, _matches_format(name))
            for index, name in enumerate(field_names)
        )
    )
    return (
        value_counts.unionByName(all_fields, allowMissingColumns=True)
        .groupBy(F.lit(field_names)[F.col("field")].alias("column_name"))
        .agg(
            coalesce_zero(F.sum(F.when(value_or_length.isNull(), F.col("rows")))).alias(
                "null_count"
            ),
            F.count(value_or_length).alias("distinct_count"),
            F.min(value_or_length).alias("min_value"),
            F.max(value_or_length).alias("max_value"),
            coalesce_zero(F.sum(F.when(~is_valid, F.col("rows")))).alias(
                "off_format_count"
            ),
        )
    )


def summarize_duplicates(records: DataFrame) -> DataFrame:
    """Count exact duplicates per station, within and across files, to detect possible double billing.

    ``shared_call_ids`` counts IDs shared by distinct records, which are not duplicates. Records are
    shuffled once, by call ID and station. Only skewed keys, such as a placeholder ID or the ID of a heavily
    duplicated record, use multi-stage aggregation, so that no single task has to hold a large group.
    """
    is_skewed = crowded_keys(records, _CALL_KEY)
    return (
        _aggregate_calls_single_shuffle(records.where(~is_skewed))
        .unionByName(_aggregate_calls_multistage(records.where(is_skewed)))
        .groupBy("station_id")
        .agg(
            F.sum("copies").alias("total_records"),
            F.expr("sum(copies - files)").alias("repeats_in_file"),
            F.expr("sum(files - different)").alias("repeats_across_files"),
            coalesce_zero(sum_money("surplus_revenue")).alias("repeated_revenue"),
            F.expr("count_if(call_id IS NOT NULL AND different > 1)").alias(
                "shared_call_ids"
            ),
        )
    )


def find_station_mismatches(hourly_records: DataFrame) -> DataFrame:
    """Summarize records and revenue attributed to a station other than the one that sent the file."""
    station_number = F.col("file_station").cast("string")
    expected_station_id = F.concat(
        F.lit("BTS-"),
        F.when(F.length(station_number) < 3, F.lpad(station_number, 3, "0")).otherwise(
            station_number
        ),
    )
    return (
        hourly_records.where(~F.col("station_id").eqNullSafe(expected_station_id))
        .groupBy("file_station", "station_id")
        .agg(
            F.count("*").alias("total_records"),
            F.count_distinct("file_name").alias("files"),
            sum_money().alias("total_revenue"),
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
        )
    )


def detect_curated_drift(dated_raw: DataFrame, curated: DataFrame) -> DataFrame:
    """Count missing and extra curated records relative to the raw table, by month and station.

    Counts and revenue are aggregated first, which shuffles no individual records. A month present in
    only one table cannot have matches, so its records are excluded from the record-level shuffle.
    """
    combined = union_with_side_flag(
        dated_raw.select(*CURATED_RECORD),
        curated.where("year IS NOT NULL AND month IS NOT NULL").select(*CURATED_RECORD),
    )
    group_keys = ("year", "month", "station_id")
    is_raw = F.col("is_left")
    totals = materialize(
        combined.groupBy(*group_keys, is_raw).agg(
            F.count("*").alias("records"), sum_money().alias("revenue")
        )
    )
    match_counts = match_copies(
        combined.where(~_in_unmatched_month(totals)), list(CURATED_RECORD), is_raw
    )

    def get_side_total(column_name: str, side_filter: Column) -> Column:
        return F.max(F.when(side_filter, F.col(column_name)))

    raw_count = coalesce_zero(get_side_total("records", is_raw))
    curated_count = coalesce_zero(get_side_total("records", ~is_raw))
    matched_count = coalesce_zero(F.sum("matched"))
    return (
        totals.unionByName(
            match_counts.select(*group_keys, "matched"), allowMissingColumns=True
        )
        .groupBy(*group_keys)
        .agg(
            raw_count.alias("raw_records"),
            curated_count.alias("curated_records"),
            get_side_total("revenue", is_raw).alias("raw_revenue"),
            get_side_total("revenue", ~is_raw).alias("curated_revenue"),
            (raw_count - matched_count).alias("missing_records"),
            (curated_count - matched_count).alias("extra_records"),
        )
        .withColumn("in_sync", F.expr("missing_records = 0 AND extra_records = 0"))
    )


def _in_unmatched_month(totals: DataFrame) -> Column:
    """Build a predicate for months present on only one side. Malformed periods are skipped to bound the IN list."""
    period = F.concat_ws("-", "year", "month")
    months = (
        totals.where(period.rlike(r"\A\d{4}-\d\d\z"))
        .groupBy(period.alias("period"))
        .agg((F.min("is_left") == F.max("is_left")).alias("one_sided"))
    )
    return period.isin([month.period for month in months.where("one_sided").collect()])


def _aggregate_calls_multistage(records: DataFrame) -> DataFrame:
    """Aggregate by call ID and station in successive stages, which scales to groups of any size.

    Returns the row count (``copies``), distinct record/file pairs (``files``), distinct records
    (``different``), and the revenue from duplicates beyond each record's first occurrence (``surplus_revenue``).
    """
    return (
        records.groupBy(*RECORD, "file_name")
        .agg(F.count("*").alias("copies"))
        .groupBy(*RECORD)
        .agg(F.sum("copies").alias("copies"), F.count("*").alias("files"))
        .groupBy(*_CALL_KEY)
        .agg(
            F.sum("copies").alias("copies"),
            F.sum("files").alias("files"),
            F.count("*").alias("different"),
            sum_money(times=F.col("copies") - 1).alias("surplus_revenue"),
        )
    )


def _aggregate_calls_single_shuffle(records: DataFrame) -> DataFrame:
    """Aggregate like :func:`_aggregate_calls_multistage` in one shuffle, for call IDs whose rows fit in one task.

    The two windows share one sort, whereas each aggregation would hold nearly all of the task's rows.
    """
    non_key_columns = [name for name in RECORD if name not in _CALL_KEY]
    unbounded_frame = Window.unboundedPreceding, Window.unboundedFollowing
    record_window = Window.partitionBy(*_CALL_KEY, *non_key_columns).orderBy(
        "file_name"
    )
    call_window = Window.partitionBy(*_CALL_KEY).orderBy(non_key_columns[0])
    full_record_window = record_window.rowsBetween(*unbounded_frame)
    full_call_window = call_window.rowsBetween(*unbounded_frame)
    return (
        records.repartition(*_CALL_KEY)
        .select(
            *RECORD,
            F.row_number().over(record_window).alias("copy_no"),
            F.count("*").over(full_record_window).alias("copies"),
            F.dense_rank().over(record_window).alias("file_no"),
        )
        .where("copy_no = copies")
        .select(
            *_CALL_KEY,
            F.row_number().over(call_window).alias("record_no"),
            F.sum("copies").over(full_call_window).alias("copies"),
            F.sum("file_no").over(full_call_window).alias("files"),
            F.count("*").over(full_call_window).alias("different"),
            sum_money(times=F.col("copies") - 1, over=full_call_window).alias(
                "surplus_revenue"
            ),
        )
        .where("record_no = different")
        .drop("record_no")
    )


def _matches_format(field: str) -> Column:
    number = F.col("number")
    if field == "duration":
        return (number == 0) | number.between(*NORMAL_DURATION_RANGE)
    if field == "cost":
        return (number > 0) & (number == F.rint(number))
    return F.col("text").rlike(rf"\A(?:{TEXT_FORMATS[field]})\z")
