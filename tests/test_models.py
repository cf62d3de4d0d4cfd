import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, reverse

from kerbflow.models.forecast import forecast_speeds
from kerbflow.models.vehicle_types import VEHICLE_TYPES, predict_vehicle_types
from kerbflow.plans import learning
from kerbflow.plans import sql_terms as sql
from kerbflow.plans.city import LONGITUDE_SCALE, TRAINING_CUTOFF
from kerbflow.sources.tables import read_readings
from tests.building import timestamp_at, make_dataframe, make_reading, write_tables
from tests.comparing import (
    assert_same_rows,
    to_records,
    run_duckdb_query,
    to_sorted_tuples,
)

STATIONARY_READINGS_SQL = f"""
SELECT latitude, longitude, {sql.round_fine("latitude", 2)} AS north, {sql.round_fine("longitude", 2)} AS east
FROM vehicle_readings
WHERE speed_kmh >= 0 AND speed_kmh < 1 AND latitude > 39 AND latitude < 41
  AND longitude > -106 AND longitude < -104
"""

LOCATION_MINUTES_SQL = f"""
WITH minutes AS (
    SELECT {sql.start(60)} AS window_start, {sql.COARSE_LOCATION}, avg(speed_kmh) AS mean_speed
    FROM vehicle_readings
    WHERE {sql.HAS_POSITION} AND {sql.PLAUSIBLE_SPEED} AND NOT {sql.BEFORE_CUTOFF} GROUP BY ALL
)
SELECT own.*, later.mean_speed AS next_mean_speed
FROM minutes AS own LEFT JOIN minutes AS later
  ON (later.latitude, later.longitude) = (own.latitude, own.longitude)
 AND epoch(later.window_start) = epoch(own.window_start) + 60
"""


def compute_squared_distances(points: np.ndarray, centroids) -> np.ndarray:
    return (((points[:, None] - np.array(centroids)) * [1, LONGITUDE_SCALE]) ** 2).sum(
        axis=2
    )


def assert_valid_clusters(spark, data_dir):
    stationary_rows = to_records(run_duckdb_query(STATIONARY_READINGS_SQL, data_dir))
    points = np.array([(row["latitude"], row["longitude"]) for row in stationary_rows])
    clusters = to_sorted_tuples(learning.standstill_clusters(spark, data_dir))
    centroids = [cluster[1:3] for cluster in clusters]
    assert len(centroids) == min(
        5, len(np.unique(points, axis=0))
    ) and centroids == sorted(centroids)
    squared_distances = compute_squared_distances(points, centroids)
    for index, (cluster_id, *centroid, size, cost) in enumerate(clusters):
        cluster_mask = squared_distances.argmin(axis=1) == index
        assert cluster_id == index + 1 and size == cluster_mask.sum() > 0
        assert cost == pytest.approx(squared_distances[cluster_mask, index].sum())
        assert (
            compute_squared_distances(
                points[cluster_mask].mean(axis=0)[None], [centroid]
            )
            <= 0.0005**2
        )
    cell_counts = Counter((row["north"], row["east"]) for row in stationary_rows)
    top_cells = sorted(cell_counts, key=lambda cell: (-cell_counts[cell], cell))[:5]
    assert (
        squared_distances.min(axis=1).sum()
        <= compute_squared_distances(points, top_cells).min(axis=1).sum()
    )


def test_standstill_clusters(spark, any_data):
    assert_valid_clusters(spark, any_data)


@pytest.mark.parametrize(
    "latitudes",
    [
        [39.7521] * 3,
        [39.7, 39.7, 39.7, 39.8, 40.1, 40.1, 40.1],
        [39.7521, 39.7522, 39.7523],
        [39.75 + step * 1e-5 for step in range(9)],
        [39.7549, 39.755, 39.7551, 39.7649, 39.765, 40.5],
    ],
    ids=[
        "one position",
        "on the grid",
        "fewer than five",
        "one cell",
        "on cell borders",
    ],
)
def test_standstill_clusters_with_few_positions(spark, tmp_path, latitudes):
    rows = [make_reading(latitude=latitude, speed_kmh=0.0) for latitude in latitudes]
    assert_valid_clusters(spark, write_tables(tmp_path, vehicle_readings=rows))


@pytest.mark.parametrize(
    "data, margin", [("city_data", 0.0), ("large_city_data", 0.15)]
)
def test_classifier_beats_majority_class_baseline(spark, request, data, margin):
    readings_df = read_readings(spark, request.getfixturevalue(data))
    result = predict_vehicle_types(readings_df, TRAINING_CUTOFF)
    label_pairs = to_sorted_tuples(result.vehicles, "reported_type", "predicted_type")
    assert {predicted for _, predicted in label_pairs} <= set(VEHICLE_TYPES)
    label_counts = Counter(reported for reported, _ in label_pairs if reported)
    assert (
        result.accuracy
        == sum(reported == predicted for reported, predicted in label_pairs)
        / label_counts.total()
    )
    assert result.majority_share == max(label_counts.values()) / label_counts.total()
    assert result.accuracy > result.majority_share + margin


def test_predictions_ignore_ids_and_types_of_scored_rows(spark, city_data):
    def predict_types(readings_df):
        vehicles_df = predict_vehicle_types(readings_df, TRAINING_CUTOFF).vehicles
        return dict(to_sorted_tuples(vehicles_df, "vehicle_id", "predicted_type"))

    readings_df = read_readings(spark, city_data)
    is_training = col("ingest_time") < TRAINING_CUTOFF
    masked_columns = {"vehicle_id": reverse("vehicle_id"), "vehicle_type": lit("bus")}
    masked_df = readings_df.filter(is_training).union(
        readings_df.filter(~is_training).withColumns(masked_columns)
    )
    assert {
        masked_id[::-1]: label for masked_id, label in predict_types(masked_df).items()
    } == predict_types(readings_df)


@pytest.mark.parametrize("training", [[], [make_reading(-5, vehicle_type="passenger")]])
def test_label_requires_exactly_one_known_vehicle_type(spark, training):
    reported_types = {
        "one": ["bus", "Truck", None],
        "two": ["bus", "truck"],
        "none": ["bus "],
    }
    rows = [
        make_reading(vehicle_id=vehicle_id, vehicle_type=label)
        for vehicle_id in reported_types
        for label in reported_types[vehicle_id]
    ]
    rows.append(
        make_reading(vehicle_id="one", vehicle_type="truck", acceleration=math.nan)
    )
    vehicles_df = predict_vehicle_types(
        make_dataframe(spark, training + rows), TRAINING_CUTOFF
    ).vehicles
    assert to_sorted_tuples(vehicles_df) == [
        ("none", 1, None, "passenger"),
        ("one", 3, "bus", "passenger"),
        ("two", 2, None, "passenger"),
    ]


def test_every_location_and_minute_has_in_range_forecast(spark, any_data):
    forecast_df = learning.location_speed_forecast(spark, any_data)
    assert_same_rows(
        forecast_df.drop("predicted_speed"),
        run_duckdb_query(LOCATION_MINUTES_SQL, any_data),
    )
    assert all(
        0 <= speed <= 120
        for (speed,) in to_sorted_tuples(forecast_df, "predicted_speed")
    )


@pytest.mark.parametrize("data, ratio", [("city_data", 1.0), ("large_city_data", 0.95)])
def test_forecast_beats_naive_baseline(spark, request, data, ratio):
    result = forecast_speeds(
        read_readings(spark, request.getfixturevalue(data)), TRAINING_CUTOFF
    )
    evaluation_df = result.minutes.dropna()
    baseline, actual, predicted = np.array(
        to_sorted_tuples(evaluation_df, *evaluation_df.columns[-3:])
    ).T
    assert result.error == pytest.approx(np.sqrt(np.mean((predicted - actual) ** 2)))
    assert result.naive_error == pytest.approx(
        np.sqrt(np.mean((baseline - actual) ** 2))
    )
    assert result.error < ratio * result.naive_error


@pytest.mark.parametrize("pairs", [1, 20])
def test_forecast_fits_with_few_training_pairs(spark, pairs):
    minutes = range(-pairs - 1, 10)
    alternating_readings = [
        make_reading(60 * minute, speed_kmh=20.0 + 40 * (minute % 2))
        for minute in minutes
    ]
    result = forecast_speeds(
        make_dataframe(spark, alternating_readings), TRAINING_CUTOFF
    )
    assert result.model is not None and result.error < result.naive_error == 40
    assert pairs == 1 or result.error < 5


def test_forecast_does_not_leak_future_data(spark, city_data):
    def get_early_forecasts(readings_df):
        forecast_df = forecast_speeds(readings_df, TRAINING_CUTOFF).minutes
        return to_records(
            forecast_df.filter(col("window_start") < timestamp_at(1800)).drop(
                "next_mean_speed"
            )
        )

    readings_df = read_readings(spark, city_data)
    full_data_forecasts = get_early_forecasts(readings_df)
    assert full_data_forecasts
    early_readings_df = readings_df.filter(col("ingest_time") < timestamp_at(1800))
    assert_same_rows(get_early_forecasts(early_readings_df), full_data_forecasts)
