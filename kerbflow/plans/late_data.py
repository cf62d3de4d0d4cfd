"""Queries that handle late-arriving data: revisions, watermarks and incremental loads."""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.functions.values import all_not_null
from kerbflow.loads.hourly import HourlyStatistics
from kerbflow.operators.filters import within_speed_cap
from kerbflow.operators.locations import snap_to_fine_grid
from kerbflow.plans import columns
from kerbflow.plans import sql_terms as sql
from kerbflow.plans.city import HUB
from kerbflow.sources.tables import read_readings, stream_readings
from kerbflow.sources.topics import stored_topic
from kerbflow.streaming.history import start_leader_history, start_revision_log
from kerbflow.streaming.lateness import start_area_deadline, start_vehicle_deadline
from kerbflow.workspace import new_folder

_DATED_SPEEDS = f"""
vehicle_readings WHERE {sql.HAS_VEHICLE} AND event_time IS NOT NULL AND {sql.HAS_SPEED}
"""


def area_stats_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change log of hub statistics, with a new revision when late data updates a window."""
    output_dir = new_folder(spark, "revisions")
    is_valid_hub_reading = all_not_null("event_time") & within_speed_cap() & HUB.holds()
    job = start_revision_log(
        stream_readings(spark, data_dir).filter(is_valid_hub_reading), output_dir
    ).wait()
    return job.read("revisions").select(
        *columns.WINDOW, "revision", "batch_start", *columns.AREA_SPEEDS, "is_current"
    )


AREA_REVISIONS_SQL = f"""
WITH used AS (
    SELECT {sql.window(10, "event_time")}, {sql.start(1800)} AS batch_start, speed_kmh
    FROM vehicle_readings WHERE event_time IS NOT NULL AND {sql.WITHIN_CEILING} AND {sql.IN_HUB}
), revisions AS (
    SELECT changed.*, {sql.speed_aggregates()}
    FROM (SELECT DISTINCT window_start, window_end, batch_start FROM used) AS changed
    JOIN used ON used.window_start = changed.window_start
             AND used.batch_start <= changed.batch_start
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY batch_start)::INTEGER AS revision,
       batch_start = max(batch_start) OVER (PARTITION BY window_start) AS is_current
FROM revisions
"""


def top_locations_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the running top five locations every 30 minutes to track ranking changes."""
    output_dir = new_folder(spark, "leader-history")
    job = start_leader_history(
        snap_to_fine_grid(stream_readings(spark, data_dir)), output_dir
    )
    return job.wait().read("history")


LEADER_HISTORY_SQL = f"""
WITH counts AS (
    SELECT {sql.start(1800)} AS arrived, {sql.window(10)}, {sql.FINE_LOCATION}, count(*) AS freq
    FROM vehicle_readings WHERE {sql.HAS_POSITION} AND {sql.WITHIN_CEILING} GROUP BY ALL
), so_far AS (
    SELECT * EXCLUDE (arrived)
    FROM (SELECT DISTINCT arrived AS batch_start FROM counts) JOIN counts ON arrived <= batch_start
) {sql.top_n_per_group("FROM so_far", "batch_start", sql.FREQUENCY_ORDER, 5)}
"""


def area_stats_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hub statistics with a watermark that closes each window 10 seconds after it ends."""
    output_dir = new_folder(spark, "area-deadline")
    messages = stored_topic(data_dir).subscribe(spark, output_dir)
    statistics = (
        start_area_deadline(messages, HUB, output_dir).wait().read("statistics")
    )
    return statistics.select(*columns.AREA_STATISTICS, "late_count")


AREA_STATISTICS_WITH_DEADLINE_SQL = f"""
WITH judged AS (
    SELECT *, coalesce({sql.elapsed_seconds(sql.end(10), "max(ingest_time) OVER earlier")} >= 10,
                       false) AS late
    FROM {sql.PARSED_MESSAGES}
    WINDOW earlier AS (PARTITION BY topic_partition ORDER BY topic_offset
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT {sql.window(10)}, {sql.speed_aggregates("NOT late")}, count(*) FILTER (late) AS late_count
FROM judged WHERE {sql.WITHIN_CEILING} AND {sql.IN_HUB} GROUP BY ALL
"""


def vehicle_stats_allowed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event-time speed statistics per vehicle from readings within the allowed lateness."""
    output_dir = new_folder(spark, "vehicle-deadline")
    job = start_vehicle_deadline(stream_readings(spark, data_dir), output_dir)
    return (
        job.wait().read("statistics").select(*columns.VEHICLE_STATISTICS, "late_count")
    )


VEHICLE_STATISTICS_WITH_DEADLINE_SQL = f"""
SELECT vehicle_id, {sql.window(10, "event_time")}, {sql.speed_aggregates("NOT late")},
       count(*) FILTER (late) AS late_count
FROM (SELECT *, {sql.elapsed_seconds(sql.end(10, "event_time"), "ingest_time")} >= 10 AS late
      FROM {_DATED_SPEEDS})
GROUP BY ALL
"""


def vehicle_stats_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build speed statistics in hourly incremental loads, merging late data into stored windows."""
    statistics = HourlyStatistics(spark, new_folder(spark, "hourly"))
    statistics.catch_up(read_readings(spark, data_dir))
    return statistics.read().select(*columns.VEHICLE_STATISTICS, "loads", "last_load")


HOURLY_LOADED_STATISTICS_SQL = f"""
SELECT vehicle_id, {sql.window(10, "event_time")}, {sql.speed_aggregates()},
       count(DISTINCT {sql.start(3600)}) AS loads, max({sql.start(3600)}) AS last_load
FROM {_DATED_SPEEDS} GROUP BY ALL
"""
