"""Approximate aggregations using mergeable sketches, which shuffle a few kilobytes per group instead of caller IDs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltally.functions.measures import coalesce_zero
from celltally.operators.ranking import top_k
from celltally.operators.sequences import explode_trailing_window
from celltally.parameters import validate_positive_int
from celltally.storage.scratch import materialize

# 2**14 registers or samples give distinct counts a standard error of about 0.8%.
_SKETCH_LG_K = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# Number of intermediate groups that per-task sketches are merged into before the final merge.
_MERGE_GROUPS = 256


def estimate_distinct_callers(
    dated_records: DataFrame, sketch_lg_k: int = 12
) -> DataFrame:
    """Estimate distinct callers per station and month.

    The Theta sketch retains the ``2 ** sketch_lg_k`` smallest hashes. It is exact up to that cardinality, has
    about 1.6% error beyond it at the default size, and is unaffected by duplicates and row order.
    """
    return dated_records.groupBy("report_month", "station_id").agg(
        F.count("*").alias("total_records"),
        F.theta_sketch_estimate(F.theta_sketch_agg(_hash_caller(), sketch_lg_k)).alias(
            "approx_callers"
        ),
    )


def estimate_rolling_active_callers(
    dated_records: DataFrame, window_sizes: tuple[int, ...] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct active callers for each date over trailing windows (1, 7 and 30 days by default).

    Records are scanned once to build one HyperLogLog sketch per date. Each window is a union of those sketches.
    """
    daily_df = materialize(
        dated_records.groupBy("event_date").agg(
            F.count("*").alias("records"),
            F.hll_sketch_agg(_hash_caller(), _SKETCH_LG_K).alias("callers"),
        )
    )

    def estimate_active(window_days: int) -> Column:
        union = F.hll_union_agg(
            F.when(F.col("age") < window_days, F.col("callers")),
            allowDifferentLgConfigK=True,
        )
        return coalesce_zero(F.hll_sketch_estimate(union)).alias(
            f"active_{window_days}d"
        )

    daily_count = coalesce_zero(F.max(F.when(F.col("age") == 0, F.col("records"))))
    return (
        explode_trailing_window(daily_df, max(window_sizes))
        .groupBy("event_date")
        .agg(daily_count.alias("total_records"), *map(estimate_active, window_sizes))
    )


def find_heavy_hitter_callers(
    records: DataFrame, share_denominator: int = 1000
) -> DataFrame:
    """Find callers with more than ``1 / share_denominator`` of all records, without counting every caller.

    A frequent-items sketch with ``12 * share_denominator`` counters never underestimates, and overestimates
    by less than half the threshold regardless of row order. There are therefore no false negatives, and no
    caller below half the threshold is reported.
    """
    num_counters = 12 * validate_positive_int(share_denominator, "one_in")
    merged_sketch_sql = f"approx_top_k_combine(sketch, {num_counters})"
    return (
        records.where("caller_prefix IS NOT NULL")
        .select(
            "caller_prefix",
            (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
        )
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(caller_prefix, {num_counters})").alias(
                "sketch"
            ),
            F.count("*").alias("records"),
        )
        .groupBy(F.lit("all").alias("scope"))
        .agg(
            F.expr(
                f"approx_top_k_estimate({merged_sketch_sql}, {2 * share_denominator})"
            ).alias("leaders"),
            F.sum("records").alias("all_transactions"),
        )
        .select(
            F.inline("leaders").alias("caller_prefix", "approx_transactions"),
            "all_transactions",
        )
        .where(
            F.col("approx_transactions") * share_denominator > F.col("all_transactions")
        )
    )


def estimate_cost_quantiles(
    dated_records: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate cost percentiles per month and service. Each estimate is an observed value, not an interpolation."""
    quantiles = F.percentile_approx(
        "cost", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        dated_records.where("cost IS NOT NULL")
        .groupBy("report_month", "service_type")
        .agg(
            F.count("*").alias("priced_records"),
            *(
                quantiles[index].alias(f"p{percentile}_cost")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def estimate_top_station_overlap(records: DataFrame, k: int = 10) -> DataFrame:
    """Estimate the caller union and intersection sizes for each pair of the ``k`` busiest stations.

    The top stations are selected first, so only ``k`` sketches are built, shuffled and paired.
    """
    valid_df = records.where("station_id IS NOT NULL AND caller_prefix IS NOT NULL")
    top_stations_df = top_k(
        valid_df.groupBy("station_id").count(), k, "count", "station_id"
    )
    sketches_df = (
        valid_df.join(F.broadcast(top_stations_df), "station_id", "left_semi")
        .groupBy("station_id")
        .agg(F.theta_sketch_agg(_hash_caller(), _SKETCH_LG_K).alias("callers"))
        .agg(
            F.sort_array(F.collect_list(F.struct("station_id", "callers"))).alias(
                "stations"
            )
        )
    )
    pairs_df = sketches_df.selectExpr(
        "stations", "posexplode(stations) AS (at, a)"
    ).selectExpr("a", f"explode(slice(stations, at + 2, {k})) AS b")
    union_size = F.theta_sketch_estimate(
        F.theta_union("a.callers", "b.callers", _SKETCH_LG_K)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("a.callers", "b.callers")
    )
    return pairs_df.select(
        F.col("a.station_id").alias("station_a"),
        F.col("b.station_id").alias("station_b"),
        union_size.alias("approx_either"),
        F.least(intersection_size, union_size).alias("approx_both"),
    )


def _hash_caller() -> Column:
    """Hash non-null callers to a number, because the sketches would otherwise skip empty strings."""
    return F.when(F.col("caller_prefix").isNotNull(), F.xxhash64("caller_prefix"))
