"""Data quality queries for rejected, missing and late records in the feed."""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.operators.offsets import audit_offsets
from kerbflow.operators.quality import (
    profile_ingest_delay,
    profile_message_fields,
    evaluate_grace_periods,
    profile_numeric_fields,
)
from kerbflow.operators.units import clock_offsets, find_shared_ids
from kerbflow.plans import sql_terms as sql
from kerbflow.sources.exports import rejected_lines
from kerbflow.sources.tables import read_export_lines, read_messages, read_readings
from kerbflow.sources.topics import stored_topic
from kerbflow.streaming.feed import start_health_table, start_quarantine
from kerbflow.workspace import new_folder


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages dropped by the vehicle monitor, recording the rejection reason."""
    folder = new_folder(spark, "quarantine")
    messages = stored_topic(data_dir).subscribe(spark, folder)
    return start_quarantine(messages, folder).wait().read("quarantine").drop("payload")


_FIRST_MISSING_FIELD = sql.first_null_name(
    {name: f"body ->> '{name}'" for name in ("timestamp", "id", "type", *sql.NUMBERS)}
)

REJECTED_MESSAGES_SQL = f"""
SELECT topic_partition, topic_offset, ingest_time,
       CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
            WHEN NOT readable THEN 'not_object'
            WHEN missing IS NOT NULL THEN 'missing_field'
            ELSE 'bad_number' END AS reason,
       CASE WHEN readable THEN coalesce(missing, {sql.FIRST_BAD_NUMBER}) END AS field_name,
       octet_length(payload) AS payload_bytes
FROM (SELECT *, {_FIRST_MISSING_FIELD} AS missing FROM {sql.PARSED_MESSAGES})
WHERE NOT ({sql.COMPLETE})
"""


def feed_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CSV lines rejected by the feed, with the reason and first invalid numeric field."""
    return rejected_lines(read_export_lines(spark, data_dir))


REJECTED_LINES_SQL = f"""
SELECT file_id, line_no, line_text,
       CASE WHEN trim(line_text, ' ') = '' THEN 'blank'
            WHEN len(fields) < 10 THEN 'too_few_fields'
            ELSE 'bad_number' END AS reason,
       {sql.FIRST_BAD_NUMBER} AS field_name
FROM {sql.PARSED_LINES} WHERE line_no <> 1 AND NOT ({sql.HAS_ALL_NUMBERS})
"""


def csv_numeric_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the CSV exports' numeric fields and report the first bad line per file and field."""
    return profile_numeric_fields(read_export_lines(spark, data_dir))


NUMBER_FIELD_REPORT_SQL = f"""
SELECT file_id, field_name,
       count(*) FILTER (checked) AS checked_lines,
       count(number) FILTER (checked) AS numeric_lines,
       count(*) FILTER (checked AND lacking) AS absent_lines,
       count(*) FILTER (checked AND NOT lacking AND number IS NULL) AS not_numeric_lines,
       min(line_no) FILTER (checked AND number IS NULL) AS first_bad_line
FROM (SELECT file_id, line_no, line_no <> 1 AS checked, unnest({list(sql.NUMBERS)}) AS field_name,
             unnest([{sql.NUMBER_COLUMNS}]) AS number, unnest(range(4, 11)) > len(fields) AS lacking
      FROM {sql.PARSED_LINES})
GROUP BY ALL
"""


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many messages each monitor accepts per minute and why their counts differ."""
    folder = new_folder(spark, "health")
    messages = stored_topic(data_dir).subscribe(spark, folder)
    return start_health_table(messages, folder).wait().read("health")


MESSAGE_HEALTH_SQL = f"""
SELECT {sql.start(60)} AS window_start, count(*) AS messages,
       count(*) FILTER (NOT readable) AS unreadable,
       count(*) FILTER (readable AND speed_kmh IS NULL) AS no_speed,
       count(*) FILTER (speed_kmh > 120) AS over_ceiling,
       count(*) FILTER (speed_kmh <= 120) AS within_ceiling,
       count(*) FILTER ({sql.COMPLETE}) AS complete,
       count(*) FILTER ({sql.COMPLETE} AND speed_kmh <= 120) AS complete_within_ceiling
FROM {sql.PARSED_MESSAGES} GROUP BY ALL
"""


def message_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile message field names per hour to detect schema drift and misspelled fields."""
    return profile_message_fields(read_messages(spark, data_dir))


_DECLARED_NAMES = ("timestamp", "id", "type", *sql.NUMBERS, "ts")

FIELD_CENSUS_SQL = f"""
SELECT *, count(*) AS messages,
       CASE WHEN field_name IN {_DECLARED_NAMES} THEN 'declared'
            WHEN lower(field_name) IN {_DECLARED_NAMES} THEN 'wrong_case'
            ELSE 'unknown' END AS status
FROM (SELECT {sql.start(3600)} AS window_start, unnest(list_distinct(json_keys(body))) AS field_name
      FROM {sql.PARSED_MESSAGES})
GROUP BY ALL
"""


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each topic partition for missing offsets and out-of-order timestamps."""
    return audit_offsets(read_messages(spark, data_dir))


OFFSET_AUDIT_SQL = f"""
WITH ordered AS (
    SELECT *, topic_offset - max(topic_offset) OVER earlier - 1 AS skipped,
           greatest({sql.elapsed_seconds("ingest_time", "max(ingest_time) OVER earlier")}, 0) AS behind
    FROM vehicle_messages
    WINDOW earlier AS (PARTITION BY topic_partition ORDER BY topic_offset
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT topic_partition, count(*) AS messages, min(topic_offset) AS first_offset,
       max(topic_offset) AS last_offset, coalesce(sum(skipped), 0)::BIGINT AS missing_offsets,
       count(*) FILTER (skipped > 0) AS gaps, count(*) FILTER (behind > 0) AS out_of_order,
       max(behind) AS max_lag_seconds
FROM ordered GROUP BY ALL
"""


def ingest_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the delay from event time to ingest time, to help choose the allowed lateness."""
    return profile_ingest_delay(read_readings(spark, data_dir)).select(
        *("window_start", "window_end", "readings", "without_time", "ahead", "late"),
        *("median_delay", "p99_delay", "max_delay"),
    )


DELAY_PROFILE_SQL = f"""
WITH delays AS (
    SELECT {sql.window(600)}, {sql.elapsed_seconds("event_time", "ingest_time")} AS delay
    FROM vehicle_readings
), counted AS (
    SELECT *, count(delay) OVER (PARTITION BY window_start ORDER BY delay NULLS LAST) AS reached,
           count(delay) OVER (PARTITION BY window_start) AS timed
    FROM delays
)
SELECT window_start, window_end, count(*) AS readings, count(*) - count(delay) AS without_time,
       count(*) FILTER (delay < 0) AS ahead, count(*) FILTER (delay > 10) AS late,
       min(delay) FILTER (reached * 100 >= timed * 50) AS median_delay,
       min(delay) FILTER (reached * 100 >= timed * 99) AS p99_delay, max(delay) AS max_delay
FROM counted GROUP BY ALL
"""


def lateness_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late readings and affected windows for grace periods from zero to one hour."""
    return evaluate_grace_periods(read_readings(spark, data_dir))


LATENESS_COSTS_SQL = f"""
WITH windows AS (
    SELECT grace_seconds, vehicle_id, {sql.end(10, "event_time")} AS window_end, count(*) AS total,
           count(*) FILTER (
               {sql.elapsed_seconds(sql.end(10, "event_time"), "ingest_time")} >= grace_seconds) AS late
    FROM (SELECT *, unnest([0, 2, 5, 10, 30, 60, 300, 3600]) AS grace_seconds FROM vehicle_readings)
    WHERE {sql.HAS_VEHICLE} AND event_time IS NOT NULL AND {sql.HAS_SPEED} GROUP BY ALL
)
SELECT grace_seconds, sum(total)::BIGINT AS readings, sum(late)::BIGINT AS late_readings,
       count(*) AS windows, count(*) FILTER (late > 0) AS spoiled_windows
FROM windows GROUP BY ALL
"""


def vehicle_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate clock skew per vehicle and hour to check if event time is reliable for windowing."""
    return clock_offsets(read_readings(spark, data_dir))


CLOCK_OFFSETS_SQL = f"""
WITH delays AS (
    SELECT vehicle_id, {sql.start(3600)} AS window_start, count(*) AS readings,
           min({sql.elapsed_seconds("event_time", "ingest_time")}) AS least_delay,
           max({sql.elapsed_seconds("event_time", "ingest_time")}) AS greatest_delay
    FROM vehicle_readings WHERE {sql.HAS_VEHICLE} AND event_time IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN abs(least_delay) <= 5 THEN 'right'
               WHEN least_delay < 0 THEN 'ahead'
               ELSE 'behind_or_late' END AS clock
FROM delays
"""


def shared_vehicle_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs used by several devices at once, which mixes their data in per-vehicle results."""
    return find_shared_ids(read_readings(spark, data_dir))


_DIAGONAL = sql.distance_metres(
    "min(latitude)", "min(longitude)", "max(latitude)", "max(longitude)"
)

SHARED_IDS_SQL = f"""
WITH instants AS (
    SELECT vehicle_id, event_time, {_DIAGONAL} > 200 AS apart
    FROM vehicle_readings WHERE {sql.HAS_VEHICLE} AND event_time IS NOT NULL AND {sql.VALID_COORDINATES}
    GROUP BY vehicle_id, event_time
)
SELECT vehicle_id, count(*) AS instants, count(*) FILTER (apart) AS conflicts,
       min(event_time) FILTER (apart) AS first_conflict,
       max(event_time) FILTER (apart) AS last_conflict
FROM instants GROUP BY ALL HAVING conflicts > 0
"""
