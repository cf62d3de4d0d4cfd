"""Load raw input into typed tables. Malformed values become null and never fail a load."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, trim

from kerbflow.functions.values import all_not_null, parse_utc_timestamp
from kerbflow.schema import (
    ENVELOPE,
    MESSAGE_KEY,
    NUMBER_FIELDS,
    RECORD_FIELDS,
    SEND_TIME_FIELD,
    TYPED_RECORD,
)
from kerbflow.sinks.tables import AppendTable, FileTable
from kerbflow.sources.exports import HEADER_LINE, parse_lines
from kerbflow.sources.messages import parse_messages


def land_messages(messages: DataFrame, path: str) -> DataFrame:
    """Parse and append messages not yet in the table at ``path``, and return the table."""
    schema = f"{ENVELOPE}, readable boolean, {TYPED_RECORD}, {SEND_TIME_FIELD} bigint"
    table = AppendTable(messages.sparkSession, path, schema, "ingest_time")
    parsed = parse_messages(
        table.unseen(messages, MESSAGE_KEY), [*RECORD_FIELDS, SEND_TIME_FIELD]
    )
    table.write(parsed.withColumn("event_time", parse_utc_timestamp("time_text")))
    return table.read()


def load_exports(lines: DataFrame, path: str) -> DataFrame:
    """Load whole CSV files into the table at ``path``, and return the table.

    Reloading a file replaces its existing rows. Headers and blank lines are stored but not
    returned, so the rows are replaced even if the file no longer contains any records.
    """
    schema = f"file_id bigint, line_no bigint, {TYPED_RECORD}, complete boolean, skipped boolean"
    table = FileTable(lines.sparkSession, path, schema)
    flags = {
        "complete": all_not_null(
            "event_time", "vehicle_id", "vehicle_type", *NUMBER_FIELDS
        ),
        "skipped": (col("line_no") == HEADER_LINE) | (trim("line_text") == ""),
    }
    parsed = parse_lines(lines).withColumn(
        "event_time", parse_utc_timestamp("time_text")
    )
    table.write(parsed.withColumns(flags))
    return table.read().filter(~col("skipped")).drop("skipped")
