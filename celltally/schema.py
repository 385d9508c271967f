"""Table schemas, each defined as a mapping from column name to Spark SQL type.

IDs and phone numbers are strings to preserve leading zeros. Records have no primary key or event
timestamp: distinct records can share a ``call_id``, and the date and hour appear only in the file name.
"""

from collections.abc import Mapping

Columns = Mapping[str, str]

RECORD = {
    "call_id": "string",
    "caller_prefix": "string",
    "receiver_prefix": "string",
    "duration": "int",
    "service_type": "string",
    "cost": "double",
    "station_id": "string",
}
RAW_RECORD = RECORD | {"file_name": "string", "loaded_at": "timestamp_ntz"}
CURATED_RECORD = RECORD | {"year": "string", "month": "string"}
DATED_RECORD = RECORD | {
    "file_name": "string",
    "event_date": "date",
    "event_hour": "int",
}

DELIVERY = {
    "delivery_id": "bigint",
    "file_name": "string",
    "arrived_at": "timestamp_ntz",
    "content": "string",
}
REJECT = {
    "file_name": "string",
    "line": "string",
    "reason": "string",
    "copies": "bigint",
}
STATION_REPORT = {
    "report_month": "string",
    "station_id": "string",
    "total_revenue": "double",
    "total_records": "bigint",
}
CALLER_REVIEW = {
    "review_id": "bigint",
    "phone_number": "string",
    "reviewed_on": "date",
    "is_nuisance": "boolean",
}
TARIFF = {
    "tariff_id": "bigint",
    "service_type": "string",
    "unit_seconds": "int",
    "min_price": "double",
    "max_price": "double",
}

# Billable service types, and the expected duration range in seconds for a call or data session.
SERVICES = ("Call", "SMS", "Data")
NORMAL_DURATION_RANGE = (5, 1800)


def to_ddl(columns: Columns) -> str:
    """Convert a column mapping to a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())
