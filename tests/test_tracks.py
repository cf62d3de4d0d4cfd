"""Check that partitioned ordering gives the same results as a global sort."""

import math
import random

import pytest

from kerbflow.operators import offsets, runs
from kerbflow.operators.quantiles import exact_percentiles
from kerbflow.operators.tracks import (
    track_points,
    with_previous_within_gap,
    with_previous,
)
from kerbflow.plans import quality
from kerbflow.plans.city import HUB
from tests.building import OUTSIDE_HUB, timestamp_at, make_dataframe, make_reading
from tests.comparing import assert_same_rows, run_duckdb_query, to_sorted_tuples


def test_deduplication_keeps_latest_delivery_including_nulls(spark):
    rows = [
        make_reading(0, odometer=1.0),
        make_reading(0, odometer=None, speed_kmh=9.0),
    ]
    rows.append(make_reading(vehicle_id=None))
    points_df = track_points(
        make_dataframe(spark, rows + rows), ["odometer", "speed_kmh"]
    )
    assert to_sorted_tuples(points_df, "odometer", "speed_kmh") == [(None, 9.0)]


def test_with_previous_skips_empty_time_slices_and_null_values(spark):
    odometer_by_second = {
        0: 1.0,
        599: 2.0,
        600: None,
        1300: None,
        90_000: 3.0,
        90_001: 4.0,
    }
    rows = [
        make_reading(second, odometer=value)
        for second, value in odometer_by_second.items()
    ]
    lagged_df = with_previous(
        track_points(make_dataframe(spark, rows), ["odometer"]), ["odometer"]
    )
    assert to_sorted_tuples(
        lagged_df, "event_time", "previous_time", "previous_odometer"
    ) == [
        (timestamp_at(0), None, None),
        (timestamp_at(599), timestamp_at(0), 1.0),
        (timestamp_at(600), None, None),
        (timestamp_at(1300), None, None),
        (timestamp_at(90_000), timestamp_at(599), 2.0),
        (timestamp_at(90_001), timestamp_at(90_000), 3.0),
    ]


def test_points_within_gap_are_paired_once_across_slice_boundary(spark):
    rows = [make_reading(second) for second in (589, 590, 600, 611, 1195, 1199)]
    lagged_df = with_previous_within_gap(
        track_points(make_dataframe(spark, rows), ["pos"]), ["pos"], 10
    )
    previous_times = [
        timestamp
        for _, timestamp in to_sorted_tuples(lagged_df, "event_time", "previous_time")
    ]
    assert previous_times == [
        None,
        timestamp_at(589),
        timestamp_at(590),
        None,
        None,
        timestamp_at(1195),
    ]


def test_run_can_span_multiple_time_slices(spark):
    rows = [make_reading(second) for second in range(0, 86_401, 60)]
    trips_df = runs.find_runs(make_dataframe(spark, rows), runs.trips())
    assert to_sorted_tuples(trips_df, "trip_start", "trip_end", "count_speed") == [
        (timestamp_at(0), timestamp_at(86_400), 1441)
    ]


def test_point_outside_area_splits_visits_even_at_slice_boundary(spark):
    inside_rows = [make_reading(second) for second in (598, 600, 1199, 1201)]
    outside_rows = [make_reading(second, **OUTSIDE_HUB) for second in (599, 1200, 1262)]
    visits_df = runs.find_runs(
        make_dataframe(spark, inside_rows + outside_rows), runs.visits(HUB)
    )
    assert to_sorted_tuples(visits_df, "entered_at", "left_at") == [
        (timestamp_at(598), timestamp_at(599)),
        (timestamp_at(600), None),
        (timestamp_at(1199), timestamp_at(1200)),
        (timestamp_at(1201), None),
    ]


@pytest.mark.parametrize("block_bits", [0, 3])
def test_offset_audit_is_independent_of_block_size(
    spark, awkward_data, monkeypatch, block_bits
):
    monkeypatch.setattr(offsets, "BLOCK_BITS", block_bits)
    audit_df = quality.topic_offset_audit(spark, awkward_data)
    assert_same_rows(audit_df, run_duckdb_query(quality.OFFSET_AUDIT_SQL, awkward_data))


def test_exact_percentiles_match_nearest_rank_of_sorted_values(spark):
    rng = random.Random(3)
    percents = [0, 1, 50, 99, 100]
    histogram, expected = [], []
    group_specs = [(1, 5), (2, 63), (100, 3), (300, 22), (300, 42), (300, 63)]
    for group_id, (size, bits) in enumerate(group_specs):
        counts = {
            rng.randrange(-(2**bits), 2**bits): rng.choice([1, 1, 50])
            for _ in range(size)
        }
        histogram += [
            {"id": group_id, "value": value, "count": n} for value, n in counts.items()
        ]
        values = sorted(value for value, n in counts.items() for _ in range(n))
        ranks = [max(math.ceil(percent * len(values) / 100), 1) for percent in percents]
        expected += [
            (group_id, percent, values[rank - 1])
            for percent, rank in zip(percents, ranks)
        ]
    histogram_df = make_dataframe(
        spark, histogram, "id bigint, value bigint, count bigint"
    )
    assert (
        to_sorted_tuples(
            exact_percentiles(histogram_df, ["id"], percents), "id", "percent", "value"
        )
        == expected
    )
