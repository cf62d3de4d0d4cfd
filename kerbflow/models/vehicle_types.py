"""Classify vehicle types from speed, acceleration and braking features."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    lit,
    try_divide,
    when,
)

from kerbflow.functions.values import clamp, is_finite
from kerbflow.operators.filters import STANDSTILL_KMH, has_speed, has_vehicle
from kerbflow.workspace import checkpointed

log = logging.getLogger(__name__)

# Types an on-board unit can be configured with. The first is the fallback without training data.
VEHICLE_TYPES = ("passenger", "truck", "bus", "motorcycle", "bicycle")


@dataclass(frozen=True)
class TypePredictions:
    """Vehicle type predictions with the fitted model and its evaluation metrics.

    ``vehicles`` has the ``reported_type`` and ``predicted_type`` of each scored vehicle.
    ``accuracy`` is measured on the labelled vehicles, and ``majority_share`` is the accuracy of a
    majority-class baseline. Both are None if no scored vehicle has a label.
    """

    vehicles: DataFrame
    model: DecisionTreeClassificationModel | None
    accuracy: float | None
    majority_share: float | None


def predict_vehicle_types(readings: DataFrame, cutoff: datetime) -> TypePredictions:
    """Train on labelled vehicles before ``cutoff`` and score every vehicle seen at or after it.

    Within each split, a vehicle is labelled if it reports exactly one of the known types.
    """
    features = _movement_features()
    label = coalesce(
        *(
            when(col("vehicle_type") == name, index)
            for index, name in enumerate(VEHICLE_TYPES)
        )
    )
    profiles = checkpointed(
        readings.filter(has_vehicle() & has_speed() & is_finite("acceleration"))
        .withColumn("label", label)
        .groupBy("vehicle_id", (col("ingest_time") < cutoff).alias("trains"))
        .agg(
            count("*").alias("readings"),
            when(F.min("label") == F.max("label"), F.min("label")).alias("label"),
            *(
                coalesce(value, lit(0.0)).alias(name)
                for name, value in features.items()
            ),
        )
    )
    assembler = VectorAssembler(inputCols=[*features, "readings"], outputCol="features")
    vectors = assembler.transform(profiles)
    training = vectors.filter(col("trains") & col("label").isNotNull())
    holdout = vectors.filter(~col("trains"))
    if training.isEmpty():
        model = None
        predictions = holdout.withColumn("prediction", lit(0.0))
    else:
        tree = DecisionTreeClassifier(
            maxDepth=6, maxBins=64, minInstancesPerNode=3, seed=0
        )
        model = tree.fit(training)
        predictions = model.transform(holdout)

    accuracy, majority_share = _evaluate_predictions(predictions)
    log.info("vehicle types: accuracy %s, commonest label %s", accuracy, majority_share)
    type_names = lit(list(VEHICLE_TYPES))
    vehicles = predictions.select(
        "vehicle_id",
        "readings",
        get(type_names, col("label")).alias("reported_type"),
        get(type_names, col("prediction").cast("int")).alias("predicted_type"),
    )
    return TypePredictions(vehicles, model, accuracy, majority_share)


def _movement_features() -> dict[str, Column]:
    """Return per-vehicle feature aggregations. Inputs are clipped so outliers cannot dominate."""
    speed = clamp("speed_kmh", 0.0, 200.0)
    acceleration = clamp("acceleration", -15.0, 15.0)
    positive_accel = greatest(acceleration, lit(0.0))
    deceleration = greatest(-acceleration, lit(0.0))
    is_moving = speed >= STANDSTILL_KMH
    return {
        "top_speed": F.max(speed),
        "cruising_speed": avg(when(is_moving, speed)),
        "moving_share": avg(is_moving.cast("double")),
        "hardest_start": F.max(positive_accel),
        "hardest_brake": F.max(deceleration),
        # Weight each value by itself so the many near-zero readings do not dilute the mean.
        "typical_start": try_divide(
            F.sum(positive_accel * positive_accel), F.sum(positive_accel)
        ),
        "typical_brake": try_divide(
            F.sum(deceleration * deceleration), F.sum(deceleration)
        ),
    }


def _evaluate_predictions(predictions: DataFrame) -> tuple[float | None, float | None]:
    is_correct = col("prediction") == col("label")
    label_counts = (
        predictions.filter(col("label").isNotNull())
        .groupBy("label")
        .agg(count("*").alias("all"), count_if(is_correct).alias("hits"))
        .collect()
    )
    labelled_count = sum(row.all for row in label_counts)
    if not labelled_count:
        return None, None
    correct_count = sum(row.hits for row in label_counts)
    majority_count = max(row.all for row in label_counts)
    return correct_count / labelled_count, majority_count / labelled_count
