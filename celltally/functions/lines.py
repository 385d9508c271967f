"""Parse the text of station files into typed records.

Fields are comma-delimited, quotes are ordinary characters, nothing is trimmed and an empty field is
null. Spark's CSV reader is more lenient (it accepts ``+5``, ``1e3`` and ``NaN`` as numbers
and skips blank lines), so files are read as text and the fixed schema is applied here.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltally.schema import RECORD

# Key columns that identify a rejected line in the rejects output.
REJECT_KEY = ("file_name", "line", "reason")

_NUMERIC_PATTERNS = {"int": r"\A-?\d+\z", "double": r"\A-?\d+(?:\.\d+)?\z"}


def build_field_exprs(array_sql: str) -> dict[str, str]:
    """Build SQL for each record field, given SQL for a line's array of raw values. Unparseable values become null."""
    field_exprs = {}
    for position, (name, sql_type) in enumerate(RECORD.items()):
        value_sql = f"get({array_sql}, {position})"
        if pattern := _NUMERIC_PATTERNS.get(sql_type):
            field_exprs[name] = (
                f"CASE WHEN {value_sql} RLIKE r'{pattern}' THEN try_cast({value_sql} AS {sql_type}) END"
            )
        else:
            field_exprs[name] = f"CASE WHEN {value_sql} <> '' THEN {value_sql} END"
    return field_exprs


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``line`` into the seven typed fields and add a ``reason`` column with the first validation failure.

    The reason is ``field_count``, ``duration`` or ``cost``, or null for a well-formed line.
    """

    def is_unparseable(name: str) -> Column:
        return F.col(name).isNull() & (F.get("texts", list(RECORD).index(name)) != "")

    reason = (
        F.when(~F.array_size("texts").eqNullSafe(len(RECORD)), "field_count")
        .when(is_unparseable("duration"), "duration")
        .when(is_unparseable("cost"), "cost")
    )
    return (
        lines_df.withColumn("texts", F.split("line", ","))
        .withColumns(
            {name: F.expr(sql) for name, sql in build_field_exprs("texts").items()}
        )
        # The explode blocks predicate pushdown, which would otherwise split each line several times.
        .withColumn("reason", F.explode(F.array(reason)))
        .drop("texts")
    )


def parse_records(lines_df: DataFrame) -> DataFrame:
    """Filter to well-formed lines and replace ``line`` with the seven typed fields."""
    return parse_lines(lines_df).where("reason IS NULL").drop("line", "reason")


def get_malformed_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines that :func:`parse_records` drops, as ``file_name``, ``line`` and ``reason``."""
    return parse_lines(lines_df).where("reason IS NOT NULL").select(*REJECT_KEY)


def parse_records_with_rejects(lines_df: DataFrame) -> DataFrame:
    """Populate the record fields for valid lines and :data:`REJECT_KEY` for rejected lines, leaving the rest null.

    An aggregation that also groups by the reject key yields its totals and the rejects in one scan.
    """
    is_valid = F.col("reason").isNull()
    return parse_lines(lines_df).select(
        *(F.when(is_valid, F.col(name)).alias(name) for name in RECORD),
        *(F.when(~is_valid, F.col(name)).alias(name) for name in REJECT_KEY),
    )


def split_non_empty_lines(text: Column | str) -> Column:
    """Split a file's text on CRLF, LF or CR and drop empty lines."""
    return F.array_remove(F.split(F.replace(text, F.lit("\r"), F.lit("\n")), "\n"), "")
