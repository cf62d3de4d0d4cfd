"""Driving metrics derived from consecutive readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, lit, when

from kerbflow.functions.grid import great_circle_metres, round_half_up
from kerbflow.functions.times import HOUR, floor_time, seconds_between
from kerbflow.functions.values import finite_or_null
from kerbflow.operators.filters import has_position, has_valid_coordinates
from kerbflow.operators.runs import TRIP_GAP_SECONDS, RunRule, find_runs
from kerbflow.operators.tracks import track_points, with_previous
from kerbflow.schema import LOCATION, PREVIOUS_LOCATION

KMH_PER_METRE_PER_SECOND = 3.6

# No vehicle is faster, so a higher implied speed means a bad GPS fix or devices sharing an ID.
MAX_POSSIBLE_KMH = 300.0


def with_step_metrics(steps: DataFrame) -> DataFrame:
    """Add ``metres``, ``seconds`` and ``implied_kmh``, measured from the previous point."""
    deltas = {
        "metres": great_circle_metres(*PREVIOUS_LOCATION, *LOCATION),
        "seconds": seconds_between("previous_time", "event_time"),
    }
    speed = col("metres") / col("seconds") * KMH_PER_METRE_PER_SECOND
    return steps.withColumns(deltas).withColumn("implied_kmh", speed)


def find_impossible_moves(
    readings: DataFrame, max_kmh: float = MAX_POSSIBLE_KMH
) -> DataFrame:
    """Return points whose implied speed from the vehicle's previous point exceeds ``max_kmh``."""
    points = track_points(readings.filter(has_valid_coordinates()), LOCATION).drop(
        "reading_id"
    )
    return with_step_metrics(with_previous(points, LOCATION)).filter(
        col("implied_kmh") > max_kmh
    )


def summarize_driving(
    readings: DataFrame,
    seconds: int = HOUR,
    max_metres_per_second: float = 70.0,
    harsh_acceleration: float = 3.0,
) -> DataFrame:
    """Aggregate distance and harsh driving events per vehicle and event-time window.

    An odometer delta that is negative or too large for the elapsed time indicates a reset or a
    jump: it is counted in ``bad_steps`` and excluded from the distance.
    """
    sensor_cols = ["odometer", "acceleration"]
    cleaned = readings.withColumns({name: finite_or_null(name) for name in sensor_cols})
    points = with_previous(
        track_points(cleaned, sensor_cols).drop("reading_id"), ["odometer"]
    )
    delta = col("odometer") - col("previous_odometer")
    is_valid = delta.between(
        0, max_metres_per_second * seconds_between("previous_time", "event_time")
    )
    return points.groupBy(
        "vehicle_id", floor_time("event_time", seconds).alias("window_start")
    ).agg(
        count("*").alias("readings"),
        F.sum(when(is_valid, delta).otherwise(0.0)).alias("metres"),
        count_if(~is_valid).alias("bad_steps"),
        count_if(col("acceleration") > harsh_acceleration).alias("harsh_starts"),
        count_if(col("acceleration") < -harsh_acceleration).alias("harsh_brakes"),
    )


def aggregate_trip_flows(
    readings: DataFrame, seconds: int = HOUR, max_gap_seconds: int = TRIP_GAP_SECONDS
) -> DataFrame:
    """Aggregate trips of two or more readings by departure window and coarse origin/destination."""
    endpoint_cols = {
        f"{prefix}_{name}": round_half_up(f"{measure}_{name}")
        for prefix, measure in (("from", "first"), ("to", "last"))
        for name in LOCATION
    }
    trip_rule = RunRule(
        usable=has_position(),
        values=LOCATION,
        measures=["first", "last"],
        member=lit(True),
        max_gap_seconds=max_gap_seconds,
        report=[
            floor_time("started_at", seconds).alias("window_start"),
            seconds_between("started_at", "ended_at").alias("seconds"),
            *(column.alias(name) for name, column in endpoint_cols.items()),
        ],
        reported=col("readings") > 1,
    )
    return (
        find_runs(readings, trip_rule)
        .groupBy("window_start", *endpoint_cols)
        .agg(
            count("*").alias("trips"),
            count_distinct("vehicle_id").alias("vehicles"),
            avg("seconds").alias("mean_seconds"),
        )
    )
