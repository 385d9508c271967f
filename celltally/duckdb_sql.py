"""Reference SQL for the queries, in DuckDB's dialect, to test the Spark jobs against.

Each statement is stored in the ``sql`` folder of the package that defines the job. A ``$name``
placeholder expands to the shared fragment ``celltally/sources/sql/<name>.sql``.
"""

import re
from importlib.resources import files


def load_statement(package: str, name: str) -> str:
    """Load ``<package>/sql/<name>.sql`` and recursively expand its placeholders."""
    sql = files(package).joinpath(f"sql/{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$([a-z_]+)", lambda match: load_statement("celltally.sources", match[1]), sql
    )


def has_statement(package: str, name: str) -> bool:
    """Return whether the query has reference SQL. Estimates and trained models have no SQL equivalent."""
    return files(package).joinpath(f"sql/{name}.sql").is_file()
