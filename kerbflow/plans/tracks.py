"""Queries on individual vehicle trajectories."""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.operators import runs
from kerbflow.operators.movement import (
    summarize_driving,
    find_impossible_moves,
    aggregate_trip_flows,
)
from kerbflow.operators.spacing import nearest_vehicles
from kerbflow.operators.trips import simplify_trips, travel_times_between_boxes
from kerbflow.plans import sql_terms as sql
from kerbflow.plans.city import HUB, LONGITUDE_SCALE
from kerbflow.schema import LOCATION
from kerbflow.sources.tables import read_boxes, read_readings, stream_readings
from kerbflow.streaming.fleet import start_last_positions
from kerbflow.streaming.runs import start_runs
from kerbflow.streaming.silences import start_silence_alerts
from kerbflow.workspace import new_folder


def _run_members_sql(usable: str, member: str, max_gap_seconds: int) -> str:
    """Build a subquery that sessionizes points, adding a per-vehicle ``run`` ID and ``next_time``."""
    return f"""(
    SELECT * FROM (
        SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER {sql.TRACK_WINDOW} AS run
        FROM (SELECT *, lead(event_time) OVER {sql.TRACK_WINDOW} AS next_time,
                     lag({member}) OVER {sql.TRACK_WINDOW}
                     AND {sql.GAP_SECONDS} <= {max_gap_seconds} AS goes_on
              FROM {sql.track_points(usable)}))
    WHERE {member})"""


def vehicle_last_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each vehicle's last known position, tolerating late and replayed readings."""
    job = start_last_positions(
        stream_readings(spark, data_dir), new_folder(spark, "positions")
    )
    positions = job.wait().read("positions")
    return positions.select(
        "vehicle_id", "reading_id", "event_time", "vehicle_type", *LOCATION, "speed_kmh"
    )


LAST_POSITIONS_SQL = f"""
SELECT vehicle_id, reading_id, event_time, vehicle_type, latitude, longitude,
       CASE WHEN {sql.HAS_SPEED} THEN speed_kmh END AS speed_kmh
FROM {sql.track_points(sql.HAS_POSITION)}
QUALIFY event_time = max(event_time) OVER (PARTITION BY vehicle_id)
"""


def vehicle_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever the broker receives no readings from a vehicle for five minutes."""
    job = start_silence_alerts(
        stream_readings(spark, data_dir), new_folder(spark, "silences")
    )
    return job.wait().read("alerts")


SILENCE_ALERTS_SQL = f"""
WITH heard AS (
    SELECT vehicle_id, ingest_time, max(ingest_time) OVER () AS present,
           {sql.elapsed_seconds("lag(ingest_time) OVER arrivals", "ingest_time")} > 300 AS anew
    FROM vehicle_readings WHERE {sql.HAS_VEHICLE}
    WINDOW arrivals AS (PARTITION BY vehicle_id ORDER BY ingest_time)
), spells AS (
    SELECT *, count(*) FILTER (anew) OVER (PARTITION BY vehicle_id ORDER BY ingest_time) AS spell
    FROM heard
)
SELECT vehicle_id, min(ingest_time) AS heard_since, max(ingest_time) AS last_heard_at,
       count(*) AS readings
FROM spells GROUP BY vehicle_id, spell
HAVING {sql.elapsed_seconds("max(ingest_time)", "max(present)")} >= 360
"""


def vehicle_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vehicle's readings by inactivity gap and compute speed statistics per trip."""
    return _run_streaming_run_detection(spark, data_dir, runs.trips())


TRIPS_SQL = f"""
SELECT vehicle_id, min(event_time) AS trip_start, max(event_time) AS trip_end, {sql.speed_aggregates()}
FROM {_run_members_sql(sql.HAS_SPEED, "true", 60)} GROUP BY vehicle_id, run
"""


def area_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each vehicle's hub visits, with the entry time, last time inside and exit time."""
    return _run_streaming_run_detection(spark, data_dir, runs.visits(HUB))


VISITS_SQL = f"""
SELECT vehicle_id, min(event_time) AS entered_at, max(event_time) AS last_inside_at,
       last(CASE WHEN {sql.elapsed_seconds("event_time", "next_time")} <= 60 THEN next_time END
            ORDER BY event_time) AS left_at,
       count(*) AS readings
FROM {_run_members_sql(sql.HAS_POSITION, sql.IN_HUB, 60)} GROUP BY vehicle_id, run
"""


def speeding_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each continuous period in which a vehicle exceeded 120 km/h."""
    return _run_streaming_run_detection(spark, data_dir, runs.speeding())


SPEEDING_EPISODES_SQL = f"""
SELECT vehicle_id, min(event_time) AS started_at, max(event_time) AS ended_at,
       max(speed_kmh) AS max_speed, avg(speed_kmh) AS mean_speed, count(*) AS count_speed
FROM {_run_members_sql(sql.HAS_SPEED, "speed_kmh > 120", 10)} GROUP BY vehicle_id, run
"""


def vehicle_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect vehicle stops of at least 30 seconds, with their location and start and end times."""
    return _run_streaming_run_detection(spark, data_dir, runs.stops())


_STOP_POINTS = _run_members_sql(
    f"{sql.HAS_POSITION} AND {sql.HAS_SPEED} AND speed_kmh >= 0", "speed_kmh < 1", 10
)

STOPS_SQL = f"""
SELECT vehicle_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS readings,
       arg_min({sql.round_fine("latitude")}, event_time) AS latitude,
       arg_min({sql.round_fine("longitude")}, event_time) AS longitude
FROM {_STOP_POINTS} GROUP BY vehicle_id, run
HAVING {sql.elapsed_seconds("min(event_time)", "max(event_time)")} >= 30
"""


def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per hour for each origin-destination pair of coarse locations."""
    return aggregate_trip_flows(read_readings(spark, data_dir))


TRIP_FLOWS_SQL = f"""
WITH trips AS (
    SELECT vehicle_id, {sql.start(3600, "min(event_time)")} AS window_start,
           arg_min({sql.round_coarse("latitude")}, event_time) AS from_latitude,
           arg_min({sql.round_coarse("longitude")}, event_time) AS from_longitude,
           arg_max({sql.round_coarse("latitude")}, event_time) AS to_latitude,
           arg_max({sql.round_coarse("longitude")}, event_time) AS to_longitude,
           {sql.elapsed_seconds("min(event_time)", "max(event_time)")} AS duration
    FROM {_run_members_sql(sql.HAS_POSITION, "true", 60)}
    GROUP BY vehicle_id, run HAVING count(*) > 1
)
SELECT * EXCLUDE (vehicle_id, duration), count(*) AS trips,
       count(DISTINCT vehicle_id) AS vehicles, avg(duration) AS mean_seconds
FROM trips GROUP BY ALL
"""


def vehicle_driving_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize distance and harsh driving per vehicle and hour, handling odometer resets."""
    return summarize_driving(read_readings(spark, data_dir))


DRIVING_SUMMARY_SQL = f"""
WITH points AS {sql.track_points("true")}, steps AS (
    SELECT vehicle_id, event_time, odometer - lag(odometer) OVER {sql.TRACK_WINDOW} AS step,
           step BETWEEN 0 AND 70 * {sql.GAP_SECONDS} AS good
    FROM points WHERE isfinite(odometer)
)
SELECT vehicle_id, {sql.start(3600, "event_time")} AS window_start, count(*) AS readings,
       coalesce(sum(step) FILTER (good), 0) AS metres, count(*) FILTER (NOT good) AS bad_steps,
       count(*) FILTER (isfinite(acceleration) AND acceleration > 3) AS harsh_starts,
       count(*) FILTER (isfinite(acceleration) AND acceleration < -3) AS harsh_brakes
FROM points LEFT JOIN steps USING (vehicle_id, event_time) GROUP BY ALL
"""


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find impossible jumps between consecutive readings, indicating bad GPS fixes or shared IDs."""
    return find_impossible_moves(read_readings(spark, data_dir)).select(
        "vehicle_id", "event_time", "previous_time", *LOCATION, "metres", "implied_kmh"
    )


POSITION_JUMPS_SQL = f"""
WITH steps AS (
    SELECT vehicle_id, event_time, lag(event_time) OVER along AS previous_time, latitude, longitude,
           lag(latitude) OVER along AS north, lag(longitude) OVER along AS east
    FROM {sql.track_points(sql.VALID_COORDINATES)}
    WINDOW along AS {sql.TRACK_WINDOW}
)
SELECT * EXCLUDE (north, east), {sql.distance_metres("north", "east", "latitude", "longitude")} AS metres,
       metres / {sql.elapsed_seconds("previous_time", "event_time")} * 3.6 AS implied_kmh
FROM steps WHERE implied_kmh > 300
"""


def _run_streaming_run_detection(
    spark: SparkSession, data_dir: str, rule: runs.RunRule
) -> DataFrame:
    job = start_runs(stream_readings(spark, data_dir), rule, new_folder(spark, "runs"))
    return job.wait().read("runs")


def area_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly mean, median and p95 travel times between monitored bounding boxes."""
    return travel_times_between_boxes(
        read_readings(spark, data_dir), read_boxes(spark, data_dir)
    )


BOX_TRAVEL_TIMES_SQL = f"""
WITH arrivals AS (
    SELECT vehicle_id, run, box_id, min(event_time) AS reached
    FROM {_run_members_sql(sql.HAS_POSITION, "true", 60)}, area_boxes
    WHERE isfinite(lat_min) AND isfinite(lat_max) AND isfinite(lon_min) AND isfinite(lon_max)
      AND latitude > lat_min AND latitude < lat_max AND longitude > lon_min AND longitude < lon_max
    GROUP BY ALL
), routes AS (
    SELECT {sql.start(3600, "a.reached")} AS window_start,
           a.box_id AS from_box_id, b.box_id AS to_box_id,
           list_sort(list({sql.elapsed_seconds("a.reached", "b.reached")})) AS times
    FROM arrivals a JOIN arrivals b USING (vehicle_id, run) WHERE a.reached < b.reached GROUP BY ALL
)
SELECT * EXCLUDE (times), len(times) AS trips, list_avg(times) AS mean_seconds,
       times[(trips + 1) // 2] AS median_seconds, times[(95 * trips + 99) // 100] AS p95_seconds
FROM routes
"""


def trip_tracks_simplified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each trip's trajectory, preserving route and timing within a 10-metre tolerance."""
    simplified = simplify_trips(read_readings(spark, data_dir), LONGITUDE_SCALE)
    return simplified.select(
        "vehicle_id", "event_time", "trip_start", "trip_readings", *LOCATION
    )


def vehicle_spacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest other vehicle at the time of each reading, to identify traffic queues."""
    return nearest_vehicles(read_readings(spark, data_dir))
