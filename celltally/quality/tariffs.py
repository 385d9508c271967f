"""Validation of charges against the rate card."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltally.functions.measures import sum_money, coalesce_zero

# Charges are rounded to whole currency units, so a valid charge may fall this far outside its price band.
TOLERANCE = 0.5
# Rate cards with up to this many bands are broadcast; larger ones use a shuffle join.
_MAX_BROADCAST_BANDS = 10_000


def with_violation_flag(records: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Add a ``violation`` flag for costs outside every price band of their service. Supports streaming input.

    The flag is null if the cost, duration or tariff is missing. Multiple bands never duplicate a record.
    """
    service_bands = _build_rate_card(tariffs).where(
        F.col("priced_service") == F.col("record.service_type").outer()
    )
    min_cost, max_cost = _price_range(F.col("record.duration").outer())
    matching_bands = service_bands.where(
        F.col("record.cost").outer().between(min_cost - TOLERANCE, max_cost + TOLERANCE)
    )
    is_checkable = (
        F.col("cost").isNotNull()
        & F.col("duration").isNotNull()
        & service_bands.exists()
    )
    return records.alias("record").withColumn(
        "violation", F.when(is_checkable, ~matching_bands.exists())
    )


def summarize_violations_by_station(
    records: DataFrame, tariffs: DataFrame
) -> DataFrame:
    """Summarize total records, unchecked records and tariff violations by station and service."""
    return (
        with_violation_flag(records, tariffs)
        .groupBy("station_id", "service_type")
        .agg(
            F.count("*").alias("total_records"),
            F.count_if(F.col("violation").isNull()).alias("unchecked_records"),
            F.count_if("violation").alias("violations"),
            coalesce_zero(sum_money(F.when(F.col("violation"), F.col("cost")))).alias(
                "violation_revenue"
            ),
        )
    )


def compute_billing_corrections(
    dated_records: DataFrame, tariffs: DataFrame
) -> DataFrame:
    """Compute the ``overcharged`` and ``undercharged`` totals for each caller and month with violations.

    Each invalid charge is compared with the nearest price that a band allows, rounded to whole currency
    units. Ties go to the lower price. Negative durations are treated as zero.
    """
    charge_keys = ["caller_prefix", "report_month", "service_type", "duration", "cost"]
    min_cost, max_cost = _price_range(F.greatest("duration", F.lit(0)))
    clamped_cost = F.round(F.greatest(min_cost, F.least(max_cost, "cost")))
    cost_diff = F.col("cost") - F.col("fair_cost")
    return (
        with_violation_flag(dated_records, tariffs)
        .where("violation AND caller_prefix IS NOT NULL")
        .groupBy(*charge_keys)
        .agg(F.count("*").alias("copies"))
        .join(
            _build_rate_card(tariffs), F.col("priced_service") == F.col("service_type")
        )
        .groupBy(*charge_keys, "copies")
        .agg(
            F.min_by(
                clamped_cost,
                F.struct(F.abs(clamped_cost - F.col("cost")), clamped_cost),
            ).alias("fair_cost")
        )
        .groupBy("caller_prefix", "report_month")
        .agg(
            F.sum("copies").alias("wrong_charges"),
            F.round(F.sum(F.greatest(cost_diff, F.lit(0)) * F.col("copies")), 2).alias(
                "overcharged"
            ),
            F.round(F.sum(F.greatest(-cost_diff, F.lit(0)) * F.col("copies")), 2).alias(
                "undercharged"
            ),
        )
    )


def _build_rate_card(tariffs: DataFrame) -> DataFrame:
    bands = tariffs.selectExpr(
        "service_type AS priced_service", "unit_seconds", "min_price", "max_price"
    )
    return F.broadcast(bands) if bands.count() <= _MAX_BROADCAST_BANDS else bands


def _price_range(duration: Column) -> tuple[Column, Column]:
    """Return a band's minimum and maximum cost for a duration. Bands with no billing unit charge per record."""
    units = F.when(
        F.col("unit_seconds") > 0, duration / F.col("unit_seconds")
    ).otherwise(1.0)
    return F.col("min_price") * units, F.col("max_price") * units
