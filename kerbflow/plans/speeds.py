"""Speed statistics by vehicle and vehicle type."""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.loads.summaries import roll_up_speeds, write_speed_summaries
from kerbflow.operators.locations import join_speeds_with_top_location
from kerbflow.operators.speeds import (
    fastest_vehicles,
    speeds_against_area,
    speeds_by_vehicle_type,
    vehicle_speed_statistics,
)
from kerbflow.plans import columns
from kerbflow.plans import sql_terms as sql
from kerbflow.plans.city import HUB
from kerbflow.sources.tables import read_readings, stream_readings
from kerbflow.streaming.fleet import start_latest_statistics
from kerbflow.workspace import new_folder

_VEHICLE_SPEEDS = f"vehicle_readings WHERE {sql.HAS_VEHICLE} AND {sql.HAS_SPEED}"
_VEHICLE_WINDOWS = f"""
SELECT vehicle_id, {sql.window(10)}, {sql.speed_aggregates()} FROM {_VEHICLE_SPEEDS} GROUP BY ALL
"""


def vehicle_speed_stats_in_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute speed statistics per vehicle and 10-second window for readings inside the hub."""
    statistics = vehicle_speed_statistics(read_readings(spark, data_dir), HUB)
    return statistics.select(*columns.VEHICLE_STATISTICS)


VEHICLE_STATISTICS_IN_HUB_SQL = f"""
SELECT vehicle_id, {sql.window(10)}, {sql.speed_aggregates()}
FROM {_VEHICLE_SPEEDS} AND {sql.IN_HUB} GROUP BY ALL
"""


def vehicle_speed_stats_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 10-second speed summaries per vehicle and roll them up to minute and hour windows."""
    path = new_folder(spark, "speed-summaries")
    rollups = roll_up_speeds(
        write_speed_summaries(read_readings(spark, data_dir), path)
    )
    return rollups.select(
        "vehicle_id",
        "window_seconds",
        *columns.WINDOW,
        *columns.VEHICLE_SPEEDS,
        "base_windows",
    )


ROLLED_UP_SPEEDS_SQL = f"""
SELECT vehicle_id, window_seconds, {sql.window("window_seconds")}, {sql.speed_aggregates()},
       count(DISTINCT {sql.start(10)}) AS base_windows
FROM (SELECT *, unnest([60, 3600]) AS window_seconds FROM {_VEHICLE_SPEEDS}) GROUP BY ALL
"""


def vehicle_latest_stats_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one row per vehicle with the speed statistics of its latest 10-second window."""
    job = start_latest_statistics(
        stream_readings(spark, data_dir), new_folder(spark, "latest")
    )
    return job.wait().read("statistics").select(*columns.VEHICLE_STATISTICS)


LATEST_STATISTICS_SQL = f"""
FROM ({_VEHICLE_WINDOWS}) QUALIFY window_start = max(window_start) OVER (PARTITION BY vehicle_id)
"""


def vehicle_type_speed_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate speeds by vehicle type and minute, with totals and counts above the speed cap."""
    return speeds_by_vehicle_type(read_readings(spark, data_dir)).select(
        "window_start",
        "is_total",
        "vehicle_type",
        *columns.AREA_SPEEDS,
        "over_ceiling",
        "vehicles",
    )


SPEEDS_BY_TYPE_SQL = f"""
SELECT window_start, grouping(kind) = 1 AS is_total, coalesce(kind, 'all') AS vehicle_type,
       {sql.speed_aggregates("speed_kmh <= 120")}, count(*) FILTER (speed_kmh > 120) AS over_ceiling,
       count(DISTINCT vehicle_id) AS vehicles
FROM (SELECT vehicle_id, speed_kmh, {sql.start(60)} AS window_start,
             coalesce(nullif(lower(trim(vehicle_type, ' ')), ''), 'unknown') AS kind
      FROM vehicle_readings WHERE {sql.HAS_SPEED})
GROUP BY GROUPING SETS ((window_start, kind), (window_start))
"""


def fastest_vehicles_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three fastest vehicles in each 10-second window."""
    fastest = fastest_vehicles(vehicle_speed_statistics(read_readings(spark, data_dir)))
    return fastest.select(
        *columns.WINDOW, "place", "vehicle_id", "max_speed", "mean_speed", "count_speed"
    )


FASTEST_VEHICLES_SQL = sql.top_n_per_group(
    f"SELECT * EXCLUDE (min_speed) FROM ({_VEHICLE_WINDOWS})",
    "window_start",
    "max_speed DESC, count_speed DESC, vehicle_id",
    3,
)


def vehicle_window_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each vehicle's 10-second speed statistics with its most frequent location at the time."""
    profile = join_speeds_with_top_location(read_readings(spark, data_dir))
    return profile.select(*columns.VEHICLE_STATISTICS, *columns.LOCATION_COUNT)


SPEEDS_WITH_MAIN_LOCATION_SQL = f"""
WITH speeds AS ({_VEHICLE_WINDOWS}), counts AS (
    SELECT vehicle_id, {sql.start(30)} AS window_start, {sql.COARSE_LOCATION}, count(*) AS freq
    FROM vehicle_readings WHERE {sql.HAS_POSITION} GROUP BY ALL
), leaders AS ({sql.top_n_per_group("FROM counts", "vehicle_id, window_start", sql.FREQUENCY_ORDER, 1)})
SELECT speeds.*, latitude, longitude, freq
FROM speeds LEFT JOIN leaders ON leaders.vehicle_id = speeds.vehicle_id
                             AND leaders.window_start = {sql.start(30, "speeds.window_start")}
"""


def vehicle_versus_area_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each vehicle's mean speed in the hub with the hub-wide mean per 10-second window."""
    return speeds_against_area(read_readings(spark, data_dir), HUB).select(
        *("vehicle_id", *columns.WINDOW, "mean_speed", "count_speed"),
        *("area_mean_speed", "area_count", "speed_ratio"),
    )


SPEEDS_AGAINST_AREA_SQL = f"""
WITH inside AS (
    SELECT vehicle_id, {sql.window(10)}, speed_kmh
    FROM vehicle_readings WHERE {sql.PLAUSIBLE_SPEED} AND {sql.IN_HUB}
), area AS (
    SELECT window_start, avg(speed_kmh) AS area_mean_speed, count(*) AS area_count
    FROM inside GROUP BY ALL
), vehicles AS (
    SELECT vehicle_id, window_start, window_end, avg(speed_kmh) AS mean_speed,
           count(*) AS count_speed
    FROM inside WHERE {sql.HAS_VEHICLE} GROUP BY ALL
)
SELECT *, mean_speed / nullif(area_mean_speed, 0) AS speed_ratio
FROM vehicles JOIN area USING (window_start)
"""
