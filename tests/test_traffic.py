"""Test traffic metrics on synthetic tracks whose expected values can be computed by hand."""

import pytest

from kerbflow.operators import runs
from kerbflow.operators.locations import find_congested_minutes
from kerbflow.operators.traffic import (
    merge_congested_minutes,
    occupancy,
    traffic_load,
    turning_movements,
)
from kerbflow.plans.city import HUB
from tests.building import timestamp_at, make_dataframe, make_reading
from tests.comparing import to_sorted_tuples


def test_traffic_load_is_independent_of_reporting_interval(spark):
    rows = [
        make_reading(
            second,
            vehicle_id=f"veh{interval}",
            latitude=second * 1e-4,
            longitude=float(interval),
        )
        for interval in (1, 5)
        for second in range(0, 31, interval)
    ]
    position_jump = make_reading(31, latitude=5.0)
    reading_after_gap = make_reading(99, latitude=5.0)
    load_df = traffic_load(
        make_dataframe(spark, [*rows, position_jump, reading_after_gap]), seconds=60
    )
    metrics = to_sorted_tuples(
        load_df, "vehicle_seconds", "mean_vehicles", "travel_speed"
    )
    assert metrics == [pytest.approx((30, 0.5, 40.03), abs=0.01)] * 2


def test_turning_movements_require_continuous_reporting_and_adjacent_cells(spark):
    tracks = {
        "straight": {590: 1.0, 595: 1.01, 600: 1.01, 610: 1.02},
        "turning back": {0: 1.0, 1: 1.01, 3: 1.0},
        "silent": {0: 1.0, 1: 1.01, 12: 1.01, 13: 1.02},
        "jumping": {0: 1.0, 1: 1.01, 2: 1.03},
    }
    rows = [
        make_reading(second, vehicle_id=vehicle_id, latitude=latitude)
        for vehicle_id, track in tracks.items()
        for second, latitude in track.items()
    ]
    movements_df = turning_movements(make_dataframe(spark, rows))
    assert to_sorted_tuples(
        movements_df, "from_latitude", "latitude", "to_latitude", "mean_seconds"
    ) == [
        (1.0, 1.01, 1.0, 2.0),
        (1.0, 1.01, 1.02, 15.0),
    ]


def test_occupancy_counts_visit_in_every_overlapping_minute(spark):
    rows = [make_reading(second) for second in (30, 90, 120)] + [
        make_reading(70, vehicle_id="veh2")
    ]
    occupancy_df = occupancy(
        runs.find_runs(make_dataframe(spark, rows), runs.visits(HUB))
    )
    assert to_sorted_tuples(occupancy_df) == [
        (timestamp_at(0), 1, 0, 1, 0.5),
        (timestamp_at(60), 1, 1, 2, 1.0),
        (timestamp_at(120), 0, 1, 1, 0.0),
    ]


def test_uncongested_or_empty_minute_ends_congestion_episode(spark):
    speed_by_minute = {0: 2.0, 1: 4.0, 2: 100.0, 3: 5.0, 5: 6.0}
    rows = [
        make_reading(minute * 60, speed_kmh=speed)
        for minute, speed in speed_by_minute.items()
    ]
    episodes_df = merge_congested_minutes(
        find_congested_minutes(make_dataframe(spark, rows), min_readings=1)
    )
    assert to_sorted_tuples(episodes_df, "started_at", "ended_at", "mean_speed") == [
        (timestamp_at(0), timestamp_at(120), 3.0),
        (timestamp_at(180), timestamp_at(240), 5.0),
        (timestamp_at(300), timestamp_at(360), 6.0),
    ]
