"""Filter predicates for valid readings. All can be pushed down to a Parquet scan."""

from pyspark.sql import Column
from pyspark.sql.functions import col

from kerbflow.functions.values import all_not_null, is_finite

# Readings above this speed are treated as sensor errors and excluded from area statistics.
SPEED_CAP_KMH = 120.0
STANDSTILL_KMH = 1.0


def has_vehicle() -> Column:
    return all_not_null("vehicle_id")


def has_vehicle_and_time() -> Column:
    return all_not_null("vehicle_id", "event_time")


def has_position() -> Column:
    return is_finite("latitude") & is_finite("longitude")


def has_valid_coordinates() -> Column:
    return col("latitude").between(-90.0, 90.0) & col("longitude").between(
        -180.0, 180.0
    )


def has_speed() -> Column:
    return is_finite("speed_kmh")


def within_speed_cap(max_speed: float = SPEED_CAP_KMH) -> Column:
    """Match finite speeds up to ``max_speed``, including the -1 reported by faulty sensors."""
    return has_speed() & (col("speed_kmh") <= max_speed)


def has_plausible_speed(max_speed: float = SPEED_CAP_KMH) -> Column:
    return col("speed_kmh").between(0.0, max_speed)
