"""Queries that aggregate traffic by location."""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.functions.times import Windows
from kerbflow.loads.summaries import (
    estimate_distinct_vehicles,
    get_all_time_top_locations,
    write_location_counts,
    write_vehicle_sketches,
)
from kerbflow.operators.locations import (
    find_congested_minutes,
    build_grid_crosswalk,
    count_by_location,
    snap_to_fine_grid,
    build_speed_map,
    vehicle_top_locations,
    window_top_locations,
)
from kerbflow.plans import columns
from kerbflow.plans import sql_terms as sql
from kerbflow.schema import LOCATION
from kerbflow.sources.tables import read_readings, stream_readings
from kerbflow.streaming.frequent import start_frequent_locations
from kerbflow.workspace import new_folder

_VALID_POSITION_READINGS = (
    f"vehicle_readings WHERE {sql.HAS_POSITION} AND {sql.WITHIN_CEILING}"
)
_VEHICLE_POSITIONS = f"{sql.HAS_VEHICLE} AND {sql.HAS_POSITION}"


def location_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per 10-second window and fine grid cell."""
    counts = count_by_location(snap_to_fine_grid(read_readings(spark, data_dir)))
    return counts.select(*columns.WINDOW, *columns.LOCATION_COUNT)


LOCATION_COUNTS_SQL = f"""
SELECT {sql.window(10)}, {sql.FINE_LOCATION}, count(*) AS freq FROM {_VALID_POSITION_READINGS} GROUP BY ALL
"""


def location_grid_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a crosswalk between the two monitors' grids so that their results can be compared."""
    return build_grid_crosswalk(read_readings(spark, data_dir))


GRID_CROSSWALK_SQL = f"""
SELECT {sql.round_fine("north")} AS latitude, {sql.round_fine("east")} AS longitude,
       concat({sql.round_coarse("north")}, ' ', {sql.round_coarse("east")}) AS cell_key, count(*) AS freq
FROM (SELECT coalesce(latitude, 0) AS north, coalesce(longitude, 0) AS east FROM vehicle_readings)
WHERE isfinite(north) AND isfinite(east) GROUP BY ALL
"""


def top_locations_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent locations per 10-second window, with vehicle count and mean speed."""
    return window_top_locations(read_readings(spark, data_dir)).select(
        *columns.WINDOW, "place", *columns.LOCATION_COUNT, "vehicles", "mean_speed"
    )


WINDOW_TOP_LOCATIONS_SQL = f"""
WITH counts AS (
    SELECT {sql.window(10)}, {sql.FINE_LOCATION}, count(*) AS freq,
           count(DISTINCT vehicle_id) AS vehicles, avg(speed_kmh) AS mean_speed
    FROM {_VALID_POSITION_READINGS} GROUP BY ALL
) {sql.top_n_per_group("FROM counts", "window_start", sql.FREQUENCY_ORDER, 5)}
"""


def vehicle_top_locations_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's three most frequent locations per 30-second window, sliding by 10 seconds."""
    ranked = vehicle_top_locations(
        read_readings(spark, data_dir), Windows(30, slide=10)
    )
    return ranked.select(
        "vehicle_id", *columns.WINDOW, "place", *columns.LOCATION_COUNT
    )


SLIDING_TOP_LOCATIONS_SQL = f"""
WITH counts AS (
    SELECT vehicle_id, window_start, window_end, {sql.COARSE_LOCATION}, count(*) AS freq
    FROM {sql.SLIDING_READINGS} WHERE {_VEHICLE_POSITIONS} GROUP BY ALL
) {sql.top_n_per_group("FROM counts", "vehicle_id, window_start", sql.FREQUENCY_ORDER, 3)}
"""


def vehicle_top_locations_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 30-second location counts and roll them up into each vehicle's all-time top three."""
    output_dir = new_folder(spark, "location-counts")
    top_locations = get_all_time_top_locations(
        write_location_counts(read_readings(spark, data_dir), output_dir)
    )
    return top_locations.select(
        "vehicle_id", "place", *columns.LOCATION_COUNT, "base_windows", "share"
    )


FAVOURITE_LOCATIONS_SQL = f"""
WITH counts AS (
    SELECT vehicle_id, {sql.COARSE_LOCATION}, count(*) AS freq,
           count(DISTINCT {sql.start(30)}) AS base_windows
    FROM vehicle_readings WHERE {_VEHICLE_POSITIONS} GROUP BY ALL
), shares AS (
    SELECT *, freq / sum(freq) OVER (PARTITION BY vehicle_id) AS share FROM counts
) {sql.top_n_per_group("FROM shares", "vehicle_id", "freq DESC, latitude, longitude", 3)}
"""


def location_speed_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an hourly map of traffic volume and speed at three grid resolutions."""
    return build_speed_map(read_readings(spark, data_dir)).select(
        "decimals", "window_start", *LOCATION, *columns.AREA_SPEEDS, "vehicles"
    )


SPEED_MAP_SQL = " UNION ALL ".join(f"""
    SELECT {decimals} AS decimals, {sql.start(3600)} AS window_start,
           {sql.round_fine("latitude", decimals)} AS latitude,
           {sql.round_fine("longitude", decimals)} AS longitude,
           {sql.speed_aggregates()}, count(DISTINCT vehicle_id) AS vehicles
    FROM {_VALID_POSITION_READINGS} GROUP BY ALL""" for decimals in (1, 2, 3))


def congested_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minutes in which a location's mean speed was below half its baseline speed."""
    return find_congested_minutes(read_readings(spark, data_dir)).select(
        "window_start",
        *LOCATION,
        "mean_speed",
        "usual_speed",
        "count_speed",
        "vehicles",
    )


CONGESTED_MINUTES_SQL = f"""
WITH used AS (
    SELECT {sql.start(60, "event_time")} AS window_start, {sql.FINE_LOCATION}, speed_kmh, vehicle_id
    FROM vehicle_readings
    WHERE event_time IS NOT NULL AND {sql.HAS_POSITION} AND {sql.PLAUSIBLE_SPEED}
), usual AS (
    SELECT latitude, longitude, avg(speed_kmh) AS usual_speed FROM used GROUP BY ALL
), minutes AS (
    SELECT window_start, latitude, longitude, avg(speed_kmh) AS mean_speed,
           count(*) AS count_speed, count(DISTINCT vehicle_id) AS vehicles
    FROM used GROUP BY ALL
)
FROM minutes JOIN usual USING (latitude, longitude)
WHERE count_speed >= 10 AND mean_speed < usual_speed / 2
"""


def approx_top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track heavy-hitter locations (at least 0.2% of an unbounded stream) using bounded state."""
    snapped_readings = snap_to_fine_grid(stream_readings(spark, data_dir))
    return (
        start_frequent_locations(snapped_readings, new_folder(spark, "frequent"))
        .wait()
        .read("frequent")
    )


# The exact counts that ``approx_top_locations`` estimates.
LOCATION_TOTALS_SQL = f"SELECT {sql.FINE_LOCATION}, count(*) AS freq FROM {_VALID_POSITION_READINGS} GROUP BY ALL"


def approx_distinct_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vehicles per location in 10-minute and hourly windows from stored sketches."""
    output_dir = new_folder(spark, "vehicle-sketches")
    return estimate_distinct_vehicles(
        write_vehicle_sketches(read_readings(spark, data_dir), output_dir)
    )


# The exact counts that ``approx_distinct_vehicles`` estimates.
DISTINCT_VEHICLES_SQL = f"""
SELECT window_seconds, {sql.start("window_seconds")} AS window_start, {sql.COARSE_LOCATION},
       count(*) AS freq, count(DISTINCT vehicle_id) AS vehicles
FROM (SELECT *, unnest([600, 3600]) AS window_seconds FROM vehicle_readings)
WHERE {_VEHICLE_POSITIONS} GROUP BY ALL
"""
