"""Speed anomaly detection using per-location baselines."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, stddev_samp

from kerbflow.functions.grid import coarse_location
from kerbflow.operators.filters import has_plausible_speed, has_position, has_speed
from kerbflow.operators.joins import broadcast_if_small
from kerbflow.schema import LOCATION
from kerbflow.sinks.plain import replace_table


def fit_baselines(
    readings: DataFrame,
    cutoff: datetime,
    path: str,
    min_readings: int = 30,
    min_stddev: float = 1.0,
) -> DataFrame:
    """Write and return speed baselines per coarse location, fitted on readings before ``cutoff``.

    ``usual_speed`` is the mean and ``speed_spread`` the sample standard deviation. Locations with
    too few readings or too little variance for reliable scoring get no baseline.
    """
    training = (
        readings.filter(
            (col("ingest_time") < cutoff) & has_position() & has_plausible_speed()
        )
        .withColumns(coarse_location())
        .select("reading_id", *LOCATION, "speed_kmh")
        .distinct()
    )
    baselines = training.groupBy(*LOCATION).agg(
        count("*").alias("readings"),
        avg("speed_kmh").alias("usual_speed"),
        stddev_samp("speed_kmh").alias("speed_spread"),
    )
    is_reliable = (col("readings") >= min_readings) & (
        col("speed_spread") >= min_stddev
    )
    return replace_table(baselines.filter(is_reliable), path)


def flag_anomalies(
    readings: DataFrame,
    cutoff: datetime,
    baselines: DataFrame,
    max_z_score: float = 3.0,
) -> DataFrame:
    """Return readings at or after ``cutoff`` whose absolute z-score exceeds ``max_z_score``."""
    scored = (
        readings.filter((col("ingest_time") >= cutoff) & has_position() & has_speed())
        .withColumns(coarse_location())
        .select("reading_id", "vehicle_id", "ingest_time", *LOCATION, "speed_kmh")
        .join(
            broadcast_if_small(baselines.drop("readings"), baselines.count()),
            list(LOCATION),
        )
        .withColumn(
            "z_score", (col("speed_kmh") - col("usual_speed")) / col("speed_spread")
        )
    )
    # Duplicates get the same score, so only the few flagged rows need to be deduplicated.
    return scored.filter(F.abs("z_score") > max_z_score).distinct()
