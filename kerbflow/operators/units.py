"""Detect misconfigured telemetry units that distort per-vehicle results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from kerbflow.functions.grid import great_circle_metres
from kerbflow.functions.times import HOUR, floor_time, seconds_between
from kerbflow.operators.filters import has_vehicle_and_time, has_valid_coordinates


def find_shared_ids(readings: DataFrame, max_metres: float = 200.0) -> DataFrame:
    """Find vehicle IDs shared by multiple units, based on conflicting simultaneous positions.

    ``instants`` counts an ID's distinct event times. ``conflicts`` counts those at which the
    bounding box of its positions has a diagonal longer than ``max_metres``.
    """
    bounding_boxes = (
        readings.filter(has_vehicle_and_time() & has_valid_coordinates())
        .groupBy("vehicle_id", "event_time")
        .agg(
            F.min("latitude").alias("south"),
            F.min("longitude").alias("west"),
            F.max("latitude").alias("north"),
            F.max("longitude").alias("east"),
        )
    )
    is_conflict = great_circle_metres("south", "west", "north", "east") > max_metres
    return (
        bounding_boxes.withColumn("conflict_time", when(is_conflict, col("event_time")))
        .groupBy("vehicle_id")
        .agg(
            count("*").alias("instants"),
            count("conflict_time").alias("conflicts"),
            F.min("conflict_time").alias("first_conflict"),
            F.max("conflict_time").alias("last_conflict"),
        )
        .filter(col("conflicts") > 0)
    )


def clock_offsets(
    readings: DataFrame, seconds: int = HOUR, tolerance_seconds: float = 5.0
) -> DataFrame:
    """Classify clock skew relative to the broker per vehicle and ``ingest_time`` window.

    True latency is never negative and is near zero for some readings, so ``least_delay`` estimates
    the clock offset. A slow clock is indistinguishable from a unit whose readings all arrive late.
    """
    delay = seconds_between("event_time", "ingest_time")
    min_delay = col("least_delay")
    clock_status = (
        when(min_delay < -tolerance_seconds, "ahead")
        .when(min_delay > tolerance_seconds, "behind_or_late")
        .otherwise("right")
    )
    return (
        readings.filter(has_vehicle_and_time())
        .groupBy("vehicle_id", floor_time("ingest_time", seconds).alias("window_start"))
        .agg(
            count("*").alias("readings"),
            F.min(delay).alias("least_delay"),
            F.max(delay).alias("greatest_delay"),
        )
        .withColumn("clock", clock_status)
    )
