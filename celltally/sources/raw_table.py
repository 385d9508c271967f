"""An external table over the lake's CSV folder, for querying the raw files with SQL."""

import codecs
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltally.functions.lines import build_field_exprs
from celltally.sources.station_files import StationFiles
from celltally.storage.folder import folder_at
from celltally.storage.scratch import materialize_join_side

# Spark percent-encodes file names but leaves plus signs unescaped.
_SOURCE_NAME_SQL = (
    "if(contains(_metadata.file_name, '%'), "
    "url_decode(replace(_metadata.file_name, '+', '%2B')), _metadata.file_name)"
)

# File names that Spark's file scan skips as hidden, cannot resolve, or treats as compressed.
_UNSCANNABLE_NAME = (
    r"^[_.]|:|(?i:[.](_COPYING_|bz2|deflate|gz|gzip|lz4|snappy|zst|zstd))$"
)


@dataclass(frozen=True)
class RawTable:
    """Exposes the seven typed fields and ``file_name`` of every non-empty line as ``<database>.<name>``.

    No lines are rejected: missing or unparsable fields become null. The catalog holds an
    external text table, ``<name>_lines``, that reads the files in place, and a view that applies
    the record schema to the lines.
    """

    spark: SparkSession
    lake: str
    database: str
    name: str = "cdr_raw"

    def __post_init__(self) -> None:
        for identifier in (self.database, self.name):
            if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", identifier):
                raise ValueError(f"not a plain SQL name: {identifier!r}")

    @classmethod
    def named(cls, spark: SparkSession, name: str) -> "RawTable | None":
        """Look up a raw table in the catalog, returning ``None`` if ``name`` is another kind of table."""
        properties = dict(
            spark.sql(
                "SHOW TBLPROPERTIES IDENTIFIER(:name)", args={"name": name}
            ).collect()
        )
        table = spark.catalog.getTable(name)
        return (
            cls(spark, properties["lake"], table.database, table.name)
            if "lake" in properties
            else None
        )

    def declare(self, database_location: str | None = None) -> None:
        """Create the database, external table and view if they do not exist."""
        location_clause = (
            f"LOCATION {_quote_sql_string(database_location)}"
            if database_location
            else ""
        )
        location = _quote_sql_string(folder_at(self.spark, self.lake).uri)
        has_subfolders = (
            not StationFiles(self.spark, self.lake)
            .listing()
            .where("subfolder <> ''")
            .isEmpty()
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} {location_clause}"
        )
        self.spark.sql(
            f"CREATE EXTERNAL TABLE IF NOT EXISTS {self._table} (line STRING) USING text "
            f"OPTIONS (recursiveFileLookup '{has_subfolders}') LOCATION {location}"
        )
        self.spark.sql(f"""
            CREATE VIEW IF NOT EXISTS {self._view} TBLPROPERTIES (lake = {location}) AS
            SELECT {", ".join(_typed_field_expressions())}, {_SOURCE_NAME_SQL} AS file_name
            FROM {self._table}
            WHERE line <> '' AND _metadata.file_name NOT RLIKE r'{_UNSCANNABLE_NAME}'
            """)

    def misread_files(self) -> DataFrame:
        """Return the ``file_name`` of each file that SQL queries skip by name or whose byte order mark they strip."""
        return _find_unscannable_files(StationFiles(self.spark, self.lake))

    def read(self) -> DataFrame:
        """Refresh and read the table, loading the :meth:`misread_files` separately so their rows are correct."""
        self.spark.catalog.refreshTable(self._table)
        files = StationFiles(self.spark, self.lake)
        unscannable_files = materialize_join_side(_find_unscannable_files(files))
        recovered_records = (
            files.among(unscannable_files)
            .placed_lines()
            .where("line <> ''")
            .selectExpr(*_typed_field_expressions(), "file_name")
        )
        return recovered_records.unionByName(
            self.spark.table(self._view).join(
                unscannable_files, "file_name", "left_anti"
            )
        )

    def drop(self) -> None:
        """Drop the table and its view from the catalog without deleting the files."""
        self.spark.sql(f"DROP VIEW IF EXISTS {self._view}")
        self.spark.sql(f"DROP TABLE IF EXISTS {self._table}")

    @property
    def _view(self) -> str:
        return f"{self.database}.{self.name}"

    @property
    def _table(self) -> str:
        return f"{self._view}_lines"


def _find_unscannable_files(files: StationFiles) -> DataFrame:
    skipped_files = (
        files.listing()
        .select("file_name")
        .where(F.col("file_name").rlike(_UNSCANNABLE_NAME))
    )
    return skipped_files.union(files.starting_with(codecs.BOM_UTF8)).distinct()


def _typed_field_expressions() -> list[str]:
    return [
        f"{sql} AS {name}"
        for name, sql in build_field_exprs("split(line, ',')").items()
    ]


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
