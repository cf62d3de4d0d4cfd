"""Ingestion queries: feed publishing, typed loads, deduplication and archive backfill."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbflow.loads.archive import Archive
from kerbflow.loads.landing import land_messages, load_exports
from kerbflow.plans import sql_terms as sql
from kerbflow.schema import RECORD_FIELDS
from kerbflow.sources.messages import parse_messages
from kerbflow.sources.tables import (
    read_export_lines,
    read_messages,
    read_readings,
    stream_export_lines,
    stream_readings,
)
from kerbflow.sources.topics import FolderTopic, stored_topic
from kerbflow.streaming.deduplication import start_deduplication
from kerbflow.streaming.feed import start_feed, start_record_table
from kerbflow.workspace import new_folder


def feed_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the CSV exports as JSON, quarantine invalid lines, and return the topic's messages."""
    output_dir = new_folder(spark, "feed")
    topic = FolderTopic(f"{output_dir}/topic")
    start_feed(stream_export_lines(spark, data_dir), topic, output_dir).wait()
    return parse_messages(topic.read(spark)).select(
        col("topic_partition").alias("file_id"),
        col("topic_offset").alias("line_no"),
        col("payload").cast("string").alias("message"),
        *RECORD_FIELDS.values(),
    )


# The output of ``feed_publish`` without ``message``, whose send timestamp varies between runs.
PUBLISHED_RECORDS_SQL = f"""
SELECT file_id, line_no, time_text, vehicle_id, vehicle_type, {sql.NUMBER_COLUMNS}
FROM {sql.PARSED_LINES} WHERE line_no <> 1 AND {sql.HAS_ALL_NUMBERS}
"""


def messages_parse_permissive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every message into a typed landing table, setting unparseable fields to null."""
    return land_messages(
        read_messages(spark, data_dir), new_folder(spark, "landed-messages")
    )


LANDED_MESSAGES_SQL = f"""
SELECT topic_partition, topic_offset, ingest_time, readable,
       {sql.parse_timestamp("time_text")} AS event_time, vehicle_id, vehicle_type, {sql.NUMBER_COLUMNS},
       CASE WHEN sent = floor(sent) THEN TRY_CAST(sent AS BIGINT) END AS ts
FROM (SELECT *, {sql.parse_number("(body ->> 'ts')")} AS sent FROM {sql.PARSED_MESSAGES})
"""


def messages_parse_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a table, keeping only messages that contain all ten fields."""
    output_dir = new_folder(spark, "records")
    messages = stored_topic(data_dir).subscribe(spark, output_dir)
    return start_record_table(messages, output_dir).wait().read("records")


COMPLETE_RECORDS_SQL = f"""
SELECT topic_partition, topic_offset, ingest_time, time_text, vehicle_id, vehicle_type,
       {sql.NUMBER_COLUMNS}
FROM {sql.PARSED_MESSAGES} WHERE {sql.COMPLETE}
"""


def csv_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports into a typed table by column position, setting invalid values to null."""
    return load_exports(
        read_export_lines(spark, data_dir), new_folder(spark, "typed-exports")
    )


TYPED_EXPORTS_SQL = f"""
SELECT file_id, line_no, event_time, vehicle_id, vehicle_type, {sql.NUMBER_COLUMNS},
       event_time IS NOT NULL AND {sql.COMPLETE} AS complete
FROM {sql.PARSED_LINES} WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
"""


def readings_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent and replayed records, keeping the first delivery and a delivery count."""
    job = start_deduplication(
        stream_readings(spark, data_dir), new_folder(spark, "deduplication")
    )
    return job.wait().read("records")


DEDUPLICATED_READINGS_SQL = f"""
SELECT *, count(*) OVER copies AS deliveries
FROM (SELECT DISTINCT * FROM vehicle_readings)
WINDOW copies AS (PARTITION BY event_time, vehicle_id, vehicle_type, {sql.NUMBER_COLUMNS})
QUALIFY row_number() OVER (copies ORDER BY ingest_time, reading_id) = 1
"""


def archive_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the CSV exports into the archived readings to backfill gaps and apply corrections."""
    archive = Archive(spark, new_folder(spark, "archive"))
    archive.store_readings(read_readings(spark, data_dir))
    archive.merge_exports(read_export_lines(spark, data_dir))
    return archive.read()


MERGED_ARCHIVE_SQL = f"""
WITH target AS (
    SELECT vehicle_id, event_time, struct_pack(latitude, longitude, speed_kmh) AS stored
    FROM {sql.track_points("true")}
), source AS (
    SELECT vehicle_id, event_time,
           last(struct_pack(latitude, longitude, speed_kmh) ORDER BY file_id, line_no) AS exported
    FROM {sql.DATED_EXPORTS} GROUP BY ALL
)
SELECT vehicle_id, event_time, unnest(coalesce(exported, stored)),
       CASE WHEN stored IS NULL THEN 'inserted'
            WHEN exported IS NULL THEN 'kept'
            WHEN exported IS DISTINCT FROM stored THEN 'updated'
            ELSE 'unchanged' END AS action
FROM target FULL JOIN source USING (vehicle_id, event_time)
"""
