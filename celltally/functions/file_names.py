"""Parse the station, date and hour from a ``file_name`` column.

A name is *hourly*, ``Telecom-<station>-<YYYYMMDD>-<hh>.csv``, or *daily*,
``Telecom-ALL-<YYYYMMDD>.csv``. The date must be a valid calendar date in the years 1900 to 9999. Every
other name is invalid. The regex encodes the calendar rules, so one match per row validates the name
and the fields are then extracted by position. Catalyst prunes the fields that a query does not use.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAILY_PREFIX = "Telecom-ALL-"

_YEAR_PATTERN = r"(?:[2-9]\d|19)\d\d"
_LEAP_YEAR_ENDINGS = "0[48]|[2468][048]|[13579][26]|[2468][048]00|[3579][26]00"
_DAY_PATTERNS = (
    r"(?:0[1-9]|1[0-2])(?:1\d|0[1-9]|2[0-8])",
    "(?:0[13-9]|1[0-2])(?:29|30)",
    "(?:0[13578]|1[02])31",
    f"(?<={_LEAP_YEAR_ENDINGS})0229",
)
_DATE_PATTERN = f"{_YEAR_PATTERN}(?:{'|'.join(_DAY_PATTERNS)})"
_HOURLY_NAME_PATTERN = rf"\ATelecom-\d{{1,9}}+-{_DATE_PATTERN}-(?:[01]\d|2[0-3])\.csv\z"
_DAILY_NAME_PATTERN = rf"\A{DAILY_PREFIX}{_DATE_PATTERN}\.csv\z"

_IS_DAILY_SQL = f"startswith(file_name, '{DAILY_PREFIX}')"


def _date_substring_sql(offset: int, length: int) -> str:
    """Build SQL for a substring of a valid name, offset from its date. Slicing bytes avoids decoding the text."""
    return f"string(substr(binary(file_name), if({_IS_DAILY_SQL}, {offset - 12}, {offset - 15}), {length}))"


_DATE = _date_substring_sql(0, 8)
_YEAR = _date_substring_sql(0, 4)
_MONTH = _date_substring_sql(4, 2)
_DAY = _date_substring_sql(6, 2)
_HOUR = _date_substring_sql(9, 2)
_DATE_PART_EXPRS = {
    "year": _YEAR,
    "month": _MONTH,
    "report_month": f"concat({_YEAR}, '-', {_MONTH})",
    "event_date": f"try_cast(concat({_YEAR}, '-', {_MONTH}, '-', {_DAY}) AS date)",
    "event_hour": f"if({_IS_DAILY_SQL}, NULL, try_cast({_HOUR} AS int))",
    "file_station": f"if({_IS_DAILY_SQL}, NULL, try_cast(substring_index(substr(file_name, 9, 10), '-', 1) AS int))",
}
_PARTITION_EXPRS = {
    "year": "stored_year",
    "month": "stored_month",
    "report_month": "stored_year || '-' || stored_month",
}


def is_station_file() -> Column:
    """Return whether the name, valid or not, matches the pattern for files ingested from a landing folder."""
    return F.col("file_name").rlike(r"(?s)\ATelecom-.*\.csv\z")


def is_valid() -> Column:
    """Return whether the name is a valid hourly or daily file name."""
    return is_hourly() | F.col("file_name").rlike(_DAILY_NAME_PATTERN)


def is_hourly() -> Column:
    """Return whether the name is a valid hourly file name."""
    return F.col("file_name").rlike(_HOURLY_NAME_PATTERN)


def is_daily() -> Column:
    """Return whether the name is a daily file name. Assumes the name is valid."""
    return F.expr(_IS_DAILY_SQL)


def daily_file_name() -> Column:
    """Return the daily file name for the date in a valid name."""
    return F.expr(f"concat('{DAILY_PREFIX}', {_DATE}, '.csv')")


def hour_start() -> Column:
    """Return the start of ``event_hour`` on ``event_date`` as ``timestamp_ntz``, regardless of session time zone."""
    return F.col("event_date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.col("event_hour")
    )


def parse_file_names(df: DataFrame, period_filter: Column | None = None) -> DataFrame:
    """Filter to rows with a valid file name and add the columns parsed from it.

    Adds ``year``, ``month`` and ``report_month`` as zero-padded strings, ``event_date``, and
    ``event_hour`` and ``file_station``, which are null for daily files. ``period_filter`` is an extra
    predicate that may reference these columns. It is evaluated first, so excluded rows skip the more
    expensive regex match.
    """
    return _add_date_parts(df).where(
        is_valid() if period_filter is None else period_filter & is_valid()
    )


def parse_hourly_file_names(df: DataFrame) -> DataFrame:
    """Like :func:`parse_file_names`, for hourly names only."""
    return _add_date_parts(df.where(is_hourly()))


def classify_file_names(df: DataFrame) -> DataFrame:
    """Add ``grain`` (hourly, daily or invalid) and the parsed columns (null if invalid) to every row."""
    grain = F.when(~is_valid(), "invalid").when(is_daily(), "daily").otherwise("hourly")
    parsed_columns = {
        name: F.expr(f"if(grain = 'invalid', NULL, {sql})")
        for name, sql in _DATE_PART_EXPRS.items()
    }
    return df.withColumn("grain", grain).withColumns(parsed_columns)


def _add_date_parts(df: DataFrame) -> DataFrame:
    """Add the parsed columns, using partition columns where available so period filters can prune partitions."""
    exprs = _DATE_PART_EXPRS | (
        _PARTITION_EXPRS if "stored_month" in df.columns else {}
    )
    return df.withColumns({name: F.expr(sql) for name, sql in exprs.items()})
