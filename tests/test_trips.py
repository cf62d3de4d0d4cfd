import math
import random
from collections import defaultdict
from itertools import pairwise

import pytest

from kerbflow.functions import neighbours
from kerbflow.operators import spacing
from kerbflow.operators.trips import travel_times_between_boxes
from kerbflow.plans import sql_terms as sql
from kerbflow.plans import tracks
from kerbflow.schema import BOXES
from tests.building import timestamp_at, make_dataframe, make_reading
from tests.comparing import to_records, run_duckdb_query, to_sorted_tuples

TRACK_POINTS_SQL = (
    f"FROM {sql.track_points(sql.VALID_COORDINATES)} ORDER BY vehicle_id, event_time"
)


def test_travel_times_are_measured_between_first_arrivals_within_a_trip(spark):
    lon_bounds = {"lon_min": -180.0, "lon_max": 180.0}
    boxes = [
        {"box_id": n, "lat_min": n - 0.5, "lat_max": n + 0.5, **lon_bounds}
        for n in (1, 2)
    ]
    routes = {
        "there and back": {0: 1, 5: 1, 10: 2, 20: 1},
        "by a detour": {0: 1, 60: 9, 90: 2},
        "direct": {0: 1, 20: 2},
        "after a silence": {0: 1, 61: 2},
        "the other way": {3599: 2, 3606: 1},
    }
    rows = [
        make_reading(second, vehicle_id=vehicle_id, latitude=float(latitude))
        for vehicle_id, route in routes.items()
        for second, latitude in route.items()
    ]
    travel_times_df = travel_times_between_boxes(
        make_dataframe(spark, rows), make_dataframe(spark, boxes, BOXES)
    )
    assert to_sorted_tuples(travel_times_df) == [
        (timestamp_at(0), 1, 2, 3, 40.0, 20.0, 90.0),
        (timestamp_at(0), 2, 1, 1, 7.0, 7.0, 7.0),
    ]


def compute_deviation_metres(point, start, end) -> float:
    time_fraction = (point["event_time"] - start["event_time"]) / (
        end["event_time"] - start["event_time"]
    )
    delta_lat, delta_lon = (
        point[column] - start[column] - time_fraction * (end[column] - start[column])
        for column in ("latitude", "longitude")
    )
    return 111_200 * math.hypot(delta_lat, 0.77 * delta_lon)


def count_required_interior_points(trip) -> int:
    deviations = [
        compute_deviation_metres(point, trip[0], trip[-1]) for point in trip[1:-1]
    ]
    if max(deviations, default=0) <= 10:
        return 0
    split_index = deviations.index(max(deviations)) + 1
    return (
        1
        + count_required_interior_points(trip[: split_index + 1])
        + count_required_interior_points(trip[split_index:])
    )


def test_simplified_trips_stay_within_tolerance_without_excess_points(spark, any_data):
    trips, previous_point = [], None
    for point in to_records(run_duckdb_query(TRACK_POINTS_SQL, any_data)):
        same_vehicle = (
            previous_point and previous_point["vehicle_id"] == point["vehicle_id"]
        )
        if (
            not same_vehicle
            or (point["event_time"] - previous_point["event_time"]).total_seconds() > 60
        ):
            trips.append([])
        trips[-1].append(previous_point := point)
    simplified_points = to_records(tracks.trip_tracks_simplified(spark, any_data))
    unmatched_points = {
        (row["vehicle_id"], row["event_time"]): row for row in simplified_points
    }
    for trip in trips:
        rows = [
            unmatched_points.pop((point["vehicle_id"], point["event_time"]), None)
            for point in trip
        ]
        retained_indices = [index for index, row in enumerate(rows) if row]
        trip_metadata = {
            "trip_start": trip[0]["event_time"],
            "trip_readings": len(trip),
        }
        assert rows[0] and rows[-1]
        assert all(
            rows[index].items() <= (trip[index] | trip_metadata).items()
            for index in retained_indices
        )
        for start, end in pairwise(retained_indices):
            assert all(
                compute_deviation_metres(p, trip[start], trip[end]) < 10.001
                for p in trip[start:end]
            )
    required_count = sum(
        min(len(trip), 2) + count_required_interior_points(trip) for trip in trips
    )
    assert not unmatched_points and len(simplified_points) <= 1.01 * required_count


def haversine_metres(point_a, point_b) -> float:
    lat_a, lat_b = (math.radians(point["latitude"]) for point in (point_a, point_b))
    delta_lon = math.radians(point_a["longitude"] - point_b["longitude"])
    haversine = (
        math.sin((lat_a - lat_b) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin(delta_lon / 2) ** 2
    )
    return 2 * 6_371_000 * math.asin(math.sqrt(min(haversine, 1)))


def assert_nearest_neighbours(actual_rows, points):
    points_by_time = defaultdict(list)
    for point in points:
        points_by_time[point["event_time"]].append(point)
    assert len(actual_rows) == sum(map(len, points_by_time.values()))
    for row in actual_rows:
        distances = {
            p["vehicle_id"]: haversine_metres(row, p)
            for p in points_by_time[row["event_time"]]
        }
        assert distances.pop(row["vehicle_id"]) == 0
        min_distance = min(distances.values(), default=math.inf)
        if min_distance > 100:
            assert row["metres"] is row["nearest_vehicle_id"] is None
        else:
            actual_distances = [row["metres"], distances[row["nearest_vehicle_id"]]]
            assert actual_distances == pytest.approx(
                [min_distance, min_distance], abs=5e-4
            )


def test_vehicle_spacing_finds_nearest_vehicle_for_every_reading(spark, any_data):
    actual_rows = to_records(tracks.vehicle_spacing(spark, any_data))
    valid_points_sql = sql.track_points(
        f"{sql.VALID_COORDINATES} AND (latitude <> 0 OR longitude <> 0)"
    )
    assert_nearest_neighbours(
        actual_rows, to_records(run_duckdb_query(f"FROM {valid_points_sql}", any_data))
    )


def test_nearest_vehicles_is_exact_for_dense_cells_poles_and_antimeridian(
    spark, monkeypatch
):
    monkeypatch.setattr(spacing, "CROWD", 40)
    rng, coordinates = random.Random(0), [(39.75, -104.97)] * 50 + [(0.0, 0.0)] * 2
    for stddev in (3e-5, 3e-3):
        coordinates += [
            (rng.gauss(39.75, stddev), rng.gauss(-104.97, stddev)) for _ in range(150)
        ]
    coordinates += [
        (90.0, 10.0),
        (90.0, -170.0),
        (89.9999, 5.0),
        (10.0, 179.9999),
        (10.0, -179.9999),
    ]
    rows = [
        make_reading(vehicle_id=str(n), latitude=lat, longitude=lon)
        for n, (lat, lon) in enumerate(coordinates)
    ]
    valid_rows = [row for row in rows if (row["latitude"], row["longitude"]) != (0, 0)]
    assert_nearest_neighbours(
        to_records(spacing.nearest_vehicles(make_dataframe(spark, rows))), valid_rows
    )


def make_traffic_jam(latitude: float, longitude: float, second: int) -> list[dict]:
    """Generate co-located readings, a dense grid with many distance ties, and sparse outliers."""
    rng = random.Random(second)
    coordinates = [
        [round(rng.gauss(centre, stddev), 4) for centre in (latitude, longitude)]
        for stddev in [0] * 70 + [6e-4] * 130 + [3e-3] * 40
    ]
    return [
        make_reading(second, vehicle_id=str(index or ""), latitude=lat, longitude=lon)
        for index, (lat, lon) in enumerate(coordinates)
    ]


def test_cells_can_span_arrow_batches(spark, monkeypatch, with_settings):
    monkeypatch.setattr(neighbours, "BATCH_ROWS", 20)
    # The equator is a cell boundary at every search radius.
    rows = [row for second in range(6) for row in make_traffic_jam(0.0, 30.0, second)]
    with with_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        assert_nearest_neighbours(
            to_records(spacing.nearest_vehicles(make_dataframe(spark, rows * 2))), rows
        )
    assert spacing.nearest_vehicles(make_dataframe(spark, [])).isEmpty()


def test_splitting_dense_cells_preserves_results(spark, monkeypatch):
    rows = (
        make_traffic_jam(0.0, 30.0, 0)
        + make_traffic_jam(39.75, -104.97, 1)
        + make_traffic_jam(39.75, -104.97, 2)[::4]
    )
    baseline_rows = to_records(spacing.nearest_vehicles(make_dataframe(spark, rows)))
    original_search, cell_sizes = spacing._search, []

    def search_and_record_sizes(cell_points_df, radius):
        cell_sizes.extend(
            cell[-1]
            for cell in cell_points_df.groupBy("event_time", "cell").count().collect()
        )
        return original_search(cell_points_df, radius)

    monkeypatch.setattr(spacing, "CROWD", 150)
    monkeypatch.setattr(spacing, "_search", search_and_record_sizes)
    actual_rows = to_records(spacing.nearest_vehicles(make_dataframe(spark, rows)))
    assert_nearest_neighbours(actual_rows, rows)
    assert {tuple(row.items()) for row in actual_rows} == {
        tuple(row.items()) for row in baseline_rows
    }
    assert max(cell_sizes) < 200
