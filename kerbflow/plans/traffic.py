"""Traffic planning metrics: traffic load, turning movements, occupancy and congestion episodes."""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.operators import runs
from kerbflow.operators.locations import find_congested_minutes
from kerbflow.operators.traffic import (
    merge_congested_minutes,
    occupancy,
    traffic_load,
    turning_movements,
)
from kerbflow.plans import sql_terms as sql
from kerbflow.plans.city import HUB
from kerbflow.plans.locations import CONGESTED_MINUTES_SQL
from kerbflow.plans.tracks import VISITS_SQL
from kerbflow.schema import LOCATION
from kerbflow.sources.tables import read_readings


def location_traffic_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum travel time and distance per location and hour, independent of reporting frequency."""
    return traffic_load(read_readings(spark, data_dir))


TRAFFIC_LOAD_SQL = f"""
WITH steps AS (
    SELECT {sql.start(3600, "event_time")} AS window_start, latitude, longitude,
           lead(latitude) OVER along AS north, lead(longitude) OVER along AS east,
           {sql.elapsed_seconds("event_time", "lead(event_time) OVER along")} AS duration
    FROM {sql.track_points(sql.VALID_COORDINATES)}
    WINDOW along AS {sql.TRACK_WINDOW}
)
SELECT window_start, {sql.COARSE_LOCATION}, sum(duration) AS vehicle_seconds,
       sum(metres) AS vehicle_metres, sum(duration) / 3600 AS mean_vehicles,
       sum(metres) / sum(duration) * 3.6 AS travel_speed
FROM (SELECT *, {sql.distance_metres("latitude", "longitude", "north", "east")} AS metres FROM steps)
WHERE duration <= 10 AND metres / duration * 3.6 <= 300 GROUP BY ALL
"""


def location_turning_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute passage count and mean duration per location, by previous and next location."""
    return turning_movements(read_readings(spark, data_dir))


TURNING_MOVEMENTS_SQL = f"""
WITH points AS (
    SELECT vehicle_id, event_time, {sql.COARSE_LOCATION} FROM {sql.track_points(sql.HAS_POSITION)}
), stays AS (
    SELECT *, coalesce({sql.GAP_SECONDS} <= 10, false) AS followed
    FROM points WINDOW along AS {sql.TRACK_WINDOW}
    QUALIFY NOT followed OR latitude <> lag(latitude) OVER along
                         OR longitude <> lag(longitude) OVER along
), passages AS (
    SELECT latitude, longitude,
           lag(latitude) OVER along AS from_latitude, lag(longitude) OVER along AS from_longitude,
           lead(latitude) OVER along AS to_latitude, lead(longitude) OVER along AS to_longitude,
           {sql.elapsed_seconds("event_time", "lead(event_time) OVER along")} AS duration
    FROM stays WINDOW along AS {sql.TRACK_WINDOW}
    QUALIFY followed AND lead(followed) OVER along
)
SELECT * EXCLUDE (duration), count(*) AS passages, avg(duration) AS mean_seconds
FROM passages
WHERE {sql.is_neighbour("from_latitude", "from_longitude")}
  AND {sql.is_neighbour("to_latitude", "to_longitude")}
GROUP BY ALL
"""


def area_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hub's arrivals, departures and vehicles present per minute."""
    return occupancy(runs.find_runs(read_readings(spark, data_dir), runs.visits(HUB)))


HUB_OCCUPANCY_SQL = f"""
WITH visits AS (
    SELECT vehicle_id, epoch_us(entered_at) AS entered, epoch_us(last_inside_at) AS ended,
           unnest(generate_series(epoch_us({sql.start(60, "entered_at")}),
                                  epoch_us(last_inside_at), 60000000)) AS opening
    FROM ({VISITS_SQL})
)
SELECT to_timestamp(opening / 1e6) AS window_start,
       count(*) FILTER (entered >= opening) AS arrivals,
       count(*) FILTER (ended < opening + 60000000) AS departures,
       count(DISTINCT vehicle_id) AS vehicles,
       sum(least(ended, opening + 60000000) - greatest(entered, opening)) / 6e7 AS mean_vehicles
FROM visits GROUP BY ALL
"""


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each location's consecutive congested minutes into episodes with a start and end."""
    return merge_congested_minutes(
        find_congested_minutes(read_readings(spark, data_dir))
    ).select(
        *(*LOCATION, "started_at", "ended_at", "minutes"),
        *("mean_speed", "usual_speed", "count_speed", "peak_vehicles"),
    )


CONGESTION_EPISODES_SQL = f"""
WITH marked AS (
    SELECT *, {sql.elapsed_seconds("lag(window_start) OVER here", "window_start")} > 60 AS anew
    FROM ({CONGESTED_MINUTES_SQL})
    WINDOW here AS (PARTITION BY latitude, longitude ORDER BY window_start)
), numbered AS (
    SELECT *, count(*) FILTER (anew) OVER here AS episode
    FROM marked WINDOW here AS (PARTITION BY latitude, longitude ORDER BY window_start)
)
SELECT latitude, longitude, min(window_start) AS started_at,
       {sql.end(60, "max(window_start)")} AS ended_at, count(*) AS minutes,
       sum(mean_speed * count_speed) / sum(count_speed) AS mean_speed,
       max(usual_speed) AS usual_speed, sum(count_speed)::BIGINT AS count_speed,
       max(vehicles) AS peak_vehicles
FROM numbered GROUP BY latitude, longitude, episode
"""
