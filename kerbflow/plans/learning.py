"""Queries that train a model on the readings and apply it."""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.models.anomalies import flag_anomalies, fit_baselines
from kerbflow.models.forecast import forecast_speeds
from kerbflow.models.standstills import cluster_positions, get_standstill_positions
from kerbflow.models.vehicle_types import predict_vehicle_types
from kerbflow.plans import sql_terms as sql
from kerbflow.plans.city import LONGITUDE_SCALE, REGION, TRAINING_CUTOFF
from kerbflow.schema import LOCATION
from kerbflow.sources.tables import read_readings
from kerbflow.workspace import new_folder


def standstill_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five cluster centres of standstill positions, independent of grid cell boundaries."""
    positions = get_standstill_positions(read_readings(spark, data_dir), REGION)
    return cluster_positions(positions, LONGITUDE_SCALE)


def vehicle_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each vehicle's type from its movement features and log the accuracy."""
    return predict_vehicle_types(
        read_readings(spark, data_dir), TRAINING_CUTOFF
    ).vehicles


def location_speed_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next minute's mean speed at each location and log the forecast error."""
    return forecast_speeds(read_readings(spark, data_dir), TRAINING_CUTOFF).minutes


def speed_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a speed baseline per location and flag outliers in later readings by z-score."""
    readings = read_readings(spark, data_dir)
    baselines = fit_baselines(readings, TRAINING_CUTOFF, new_folder(spark, "baselines"))
    return flag_anomalies(readings, TRAINING_CUTOFF, baselines).select(
        *("reading_id", "vehicle_id", "ingest_time", *LOCATION),
        *("speed_kmh", "usual_speed", "speed_spread", "z_score"),
    )


SPEED_ANOMALIES_SQL = f"""
WITH used AS (
    SELECT DISTINCT reading_id, vehicle_id, ingest_time, {sql.COARSE_LOCATION}, speed_kmh
    FROM vehicle_readings WHERE {sql.HAS_POSITION} AND {sql.HAS_SPEED}
), baselines AS (
    SELECT latitude, longitude, avg(speed_kmh) AS usual_speed,
           stddev_samp(speed_kmh) AS speed_spread
    FROM used WHERE {sql.BEFORE_CUTOFF} AND {sql.PLAUSIBLE_SPEED}
    GROUP BY ALL HAVING count(*) >= 30 AND speed_spread >= 1
)
SELECT *, (speed_kmh - usual_speed) / speed_spread AS z_score
FROM used JOIN baselines USING (latitude, longitude)
WHERE NOT {sql.BEFORE_CUTOFF} AND abs(z_score) > 3
"""
