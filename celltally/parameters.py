"""Job parameter validation. A malformed period must fail rather than silently produce an empty report."""

import re


def validate_month(month: str) -> str:
    """Validate and return a month string in ``YYYY-MM`` format."""
    if not isinstance(month, str) or not re.fullmatch(
        r"[0-9]{4}-(0[1-9]|1[0-2])", month
    ):
        raise ValueError(f"month must be written YYYY-MM, got {month!r}")
    return month


def validate_year(year: str) -> str:
    """Validate and return a year string in ``YYYY`` format."""
    if not isinstance(year, str) or not re.fullmatch(r"[0-9]{4}", year):
        raise ValueError(f"year must be written YYYY, got {year!r}")
    return year


def valid_period(period: str) -> str:
    """Validate and return a period string in ``YYYY`` or ``YYYY-MM`` format."""
    return validate_month(period) if "-" in str(period) else validate_year(period)


def validate_positive_int(value: int, name: str) -> int:
    """Validate and return a positive integer."""
    if isinstance(value, bool) or not isinstance(value, int) or value < 1:
        raise ValueError(f"{name} must be a positive whole number, got {value!r}")
    return value
