"""Jobs that publish CSV exports to the topic and route its messages to output tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbflow.functions.times import MINUTE
from kerbflow.loads.imports import import_exports
from kerbflow.operators.quality import message_health
from kerbflow.schema import EXPORT_LINES
from kerbflow.sinks.tables import AppendTable, KeyedTable
from kerbflow.sources.exports import select_messages, select_rejects, route_lines
from kerbflow.sources.messages import complete_records, rejected_messages
from kerbflow.sources.tables import stream_parquet
from kerbflow.sources.topics import Topic
from kerbflow.streaming.jobs import (
    StreamJob,
    start_appending,
    start_batches,
    start_merging,
)
from kerbflow.streaming.passes import PeriodicQueryRunner
from kerbflow.workspace import SharedPath, cached


def start_feed(
    lines: DataFrame, topic: Topic, folder: str, interval: str | None = None
) -> StreamJob:
    """Publish valid export lines to ``topic`` and write invalid ones to ``rejected_lines``."""
    spark = lines.sparkSession
    publish = topic.publisher(spark)
    rejected_table = _open_rejected_lines_table(spark, folder)

    def process_batch(routed_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with cached(routed_df):
            publish(select_messages(routed_df), f"{query_id}-{batch_id}")
            rejected_table.write(select_rejects(routed_df), batch_id)

    query = start_batches(route_lines(lines), process_batch, folder, interval)
    return StreamJob([query], {"rejected_lines": rejected_table.read})


def start_file_feed(
    spark: SparkSession,
    files: str,
    topic: Topic,
    folder: str,
    interval: str | None = None,
    batch_bytes: int | None = None,
    settle_seconds: int = 5 * MINUTE,
) -> StreamJob:
    """Publish the CSV ``files``, polling every ``interval`` for new, appended or replaced data.

    Lines are first staged in the ``lines`` table in ``folder``; see ``import_exports``.
    A run without an ``interval`` reads each file only once, so it ignores ``settle_seconds``.
    """
    SharedPath(spark, folder).make_folder("lines")
    lines = stream_parquet(spark, f"{folder}/lines", EXPORT_LINES, batch_bytes)

    def start_pass() -> StreamingQuery:
        import_exports(
            spark, files, f"{folder}/lines", settle_seconds if interval else 0
        )
        return start_feed(lines, topic, folder).queries[0]

    results = {"rejected_lines": _open_rejected_lines_table(spark, folder).read}
    return StreamJob([PeriodicQueryRunner(start_pass, interval)], results)


def start_record_table(
    messages: DataFrame, folder: str, interval: str | None = None
) -> StreamJob:
    """Append every complete record in a message stream to the ``records`` table."""
    return start_appending(complete_records(messages), folder, "records", interval)


def start_quarantine(
    messages: DataFrame, folder: str, interval: str | None = None
) -> StreamJob:
    """Append rejected messages, with their payload and reason, to the ``quarantine`` table."""
    return start_appending(rejected_messages(messages), folder, "quarantine", interval)


def start_health_table(
    messages: DataFrame, folder: str, interval: str | None = None
) -> StreamJob:
    """Maintain the ``health`` table with the per-minute counts from ``message_health``."""
    schema = message_health(messages).schema
    time_col = "window_start"
    table = KeyedTable(
        messages.sparkSession, f"{folder}/health", schema, [time_col], time_col
    )
    sum_aggs = [F.sum(name).alias(name) for name in schema.names if name != time_col]
    query = start_merging(messages, message_health, table, sum_aggs, folder, interval)
    return StreamJob([query], {"health": table.read})


def _open_rejected_lines_table(spark: SparkSession, folder: str) -> AppendTable:
    schema = f"{EXPORT_LINES}, reason string, field_name string"
    return AppendTable(spark, f"{folder}/rejected_lines", schema)
