"""Forecast the next minute's mean speed at each coarse location with ridge regression."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    lead,
    lit,
    sqrt,
    unix_seconds,
    when,
)

from kerbflow.functions.grid import coarse_location
from kerbflow.functions.times import MINUTE, add_seconds, floor_time, seconds_between
from kerbflow.functions.values import clamp
from kerbflow.operators.filters import (
    SPEED_CAP_KMH,
    STANDSTILL_KMH,
    has_plausible_speed,
    has_position,
)
from kerbflow.schema import LOCATION
from kerbflow.workspace import checkpointed

log = logging.getLogger(__name__)

RECENT_SECONDS = 10 * MINUTE

# Weight, in minutes of data, of the global mean used to smooth each location's historical mean.
PRIOR_MINUTES = 3


@dataclass(frozen=True)
class SpeedForecast:
    """Speed predictions with the fitted model and its evaluation metrics.

    ``minutes`` has a ``predicted_speed`` for each location and minute at or after the cutoff.
    ``error`` is the RMSE against ``next_mean_speed``, and ``naive_error`` is the RMSE of a baseline
    that repeats ``mean_speed``. Both are None if there are no consecutive minutes to evaluate.
    """

    minutes: DataFrame
    model: LinearRegressionModel | None
    error: float | None
    naive_error: float | None


def forecast_speeds(readings: DataFrame, cutoff: datetime) -> SpeedForecast:
    """Train on the minutes that end by ``cutoff`` and forecast from there on, without lookahead.

    If there are no consecutive minutes to train on, fit no model and repeat the last mean speed.
    """
    minute_stats = checkpointed(_with_history(_aggregate_by_minute(readings)))
    is_training = (add_seconds("window_start", 2 * MINUTE) <= cutoff) & col(
        "next_mean_speed"
    ).isNotNull()
    training_count, global_mean = (
        minute_stats.filter(is_training).agg(count("*"), avg("mean_speed")).first()
    )
    if not training_count:
        model = None
        predictions = minute_stats.withColumn("prediction", col("mean_speed"))
    else:
        features = _build_features(global_mean)
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        vectors = assembler.transform(minute_stats.withColumns(features))
        ridge = LinearRegression(
            labelCol="next_mean_speed", regParam=0.5, solver="normal"
        )
        model = ridge.fit(vectors.filter(is_training))
        predictions = model.transform(vectors)

    forecasts = predictions.filter(col("window_start") >= cutoff).select(
        "window_start",
        *LOCATION,
        "mean_speed",
        "next_mean_speed",
        clamp("prediction", 0.0, SPEED_CAP_KMH).alias("predicted_speed"),
    )
    rmse, naive_rmse = forecasts.agg(
        _error("predicted_speed"), _error("mean_speed")
    ).first()
    log.info(
        "speed forecast: error %s km/h, repeating the last mean %s km/h",
        rmse,
        naive_rmse,
    )
    return SpeedForecast(forecasts, model, rmse, naive_rmse)


def _aggregate_by_minute(readings: DataFrame) -> DataFrame:
    speed = col("speed_kmh")
    elapsed_fraction = seconds_between("window_start", "ingest_time") / MINUTE
    recency_weight = exp(4 * elapsed_fraction)
    return (
        readings.filter(has_position() & has_plausible_speed())
        .withColumns(
            {**coarse_location(), "window_start": floor_time("ingest_time", MINUTE)}
        )
        .groupBy(*LOCATION, "window_start")
        .agg(
            count("*").alias("readings"),
            avg(speed).alias("mean_speed"),
            F.max(speed).alias("max_speed"),
            (F.sum(speed * recency_weight) / F.sum(recency_weight)).alias(
                "closing_speed"
            ),
            avg((speed < STANDSTILL_KMH).cast("double")).alias("standing_share"),
            F.max(elapsed_fraction).alias("last_seen"),
        )
    )


def _with_history(minute_stats: DataFrame) -> DataFrame:
    """Add per-location historical aggregates and the ``next_mean_speed`` label.

    A location has at most one row per minute, so high traffic does not inflate its partition.
    """
    location_window = Window.partitionBy(*LOCATION).orderBy("second")
    history_window = location_window.rowsBetween(Window.unboundedPreceding, -1)
    has_next_minute = lead("second").over(location_window) == col("second") + MINUTE
    return minute_stats.withColumn("second", unix_seconds("window_start")).withColumns(
        {
            "earlier_minutes": count("*").over(history_window),
            "earlier_sum": coalesce(F.sum("mean_speed").over(history_window), lit(0.0)),
            "recent_speed": avg("mean_speed").over(
                location_window.rangeBetween(-RECENT_SECONDS, 0)
            ),
            "next_mean_speed": when(
                has_next_minute, lead("mean_speed").over(location_window)
            ),
        }
    )


def _build_features(global_mean: float) -> dict[str, Column]:
    smoothed_mean = (col("earlier_sum") + PRIOR_MINUTES * global_mean) / (
        col("earlier_minutes") + PRIOR_MINUTES
    )
    base_features = (
        "mean_speed",
        "max_speed",
        "closing_speed",
        "recent_speed",
        "standing_share",
    )
    return {
        **{name: col(name) for name in base_features},
        "usual_speed": smoothed_mean,
        "volume": F.log("readings"),
        # A deviation is less predictive with few readings, and more so if seen late in the minute.
        "thin_deviation": (col("mean_speed") - smoothed_mean) / sqrt("readings"),
        "lasting_deviation": (col("closing_speed") - smoothed_mean) * col("last_seen"),
    }


def _error(prediction_col: str) -> Column:
    return sqrt(avg(F.pow(col(prediction_col) - col("next_mean_speed"), 2)))
