"""Shared measure definitions that keep the reports consistent."""

from decimal import Decimal

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Ten decimal places, with headroom to sum ten billion maximum-size amounts without overflow.
MONEY_TYPE = "decimal(28, 10)"


def is_service(service: str) -> Column:
    """Return whether ``service_type`` exactly matches ``service``. A null service type yields false."""
    return F.col("service_type").eqNullSafe(service)


def call_count() -> Column:
    """Count the voice calls in a group."""
    return F.count_if(is_service("Call"))


def service_seconds(service: str) -> Column:
    """Sum the duration of a group's records for one service, defaulting to 0."""
    return coalesce_zero(F.sum(F.when(is_service(service), F.col("duration"))))


def to_money(amount: Column | str) -> Column:
    """Cast an amount to a decimal, or to null if it has more than 18 integer digits.

    Casting a double to a decimal goes through a string. Nearly all amounts are whole cents, which
    take a fast path to the same result.
    """
    amount = _to_column(amount)
    cents = F.rint(amount * 100)
    amount_from_cents = cents.cast("bigint").cast("decimal(15, 0)") * F.lit(
        Decimal("0.01")
    )
    is_whole_cents = (cents / 100 == amount) & (F.abs(cents) < 1e15)
    return F.when(is_whole_cents, amount_from_cents.cast(MONEY_TYPE)).otherwise(
        amount.try_cast(MONEY_TYPE)
    )


def sum_money(
    amount: Column | str = "cost",
    times: Column | None = None,
    over: WindowSpec | None = None,
) -> Column:
    """Sum amounts in a group or ``over`` a window, optionally weighted by ``times``; null if there are no values.

    The sum is computed in decimal and cast to double once, so the result does not depend on row order
    or data volume. Outliers that overflow :func:`to_money` are summed as doubles and added to the total.
    """

    def sum_as_double(values: Column) -> Column:
        total = F.sum(
            values if times is None else values * times.cast("decimal(12, 0)")
        )
        return (total if over is None else total.over(over)).cast("double")

    exact = sum_as_double(to_money(amount))
    overflow = sum_as_double(F.when(F.abs(amount) >= 1e18, _to_column(amount)))
    return F.coalesce(exact + overflow, exact, overflow)


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
