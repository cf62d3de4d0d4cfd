"""Tests that approximate results stay within their stated error bounds."""

import random
from collections import Counter

from kerbflow.plans import locations
from kerbflow.streaming.frequent import start_frequent_locations
from kerbflow.streaming.jobs import ASAP_TRIGGER_INTERVAL
from tests.building import make_reading, run_batches, write_tables
from tests.comparing import to_records, run_duckdb_query, to_sorted_tuples


def index_by_key(rows, *key_columns):
    return {
        tuple(row[column] for column in key_columns): row for row in to_records(rows)
    }


def assert_heavy_hitters(estimates_df, exact_counts: dict, share: float, error: float):
    total = sum(exact_counts.values())
    estimates = index_by_key(estimates_df, "latitude", "longitude")
    heavy_hitters = {
        location for location, count in exact_counts.items() if count >= share * total
    }
    assert heavy_hitters and heavy_hitters <= set(estimates)
    for location, row in estimates.items():
        assert (
            row["total"] == total and exact_counts[location] >= (share - error) * total
        )
        assert (
            max(exact_counts[location] - error * total, 1)
            <= row["freq"]
            <= exact_counts[location]
        )


def test_approx_top_locations_within_error_bounds(spark, large_city_data):
    exact_rows = index_by_key(
        run_duckdb_query(locations.LOCATION_TOTALS_SQL, large_city_data),
        "latitude",
        "longitude",
    )
    exact_counts = {location: row["freq"] for location, row in exact_rows.items()}
    assert len(exact_counts) > 1 / 0.00025
    assert_heavy_hitters(
        locations.approx_top_locations(spark, large_city_data),
        exact_counts,
        0.002,
        0.00025,
    )


def run_heavy_hitters_job(spark, folder, batches, share, error):
    def start_job(stream_df):
        return start_frequent_locations(
            stream_df, folder, share, error, ASAP_TRIGGER_INTERVAL
        )

    reading_batches = [
        [make_reading(latitude=float(lat), longitude=0.0) for lat in batch]
        for batch in batches
    ]
    return run_batches(spark, reading_batches, start_job)


def test_summary_size_stays_bounded_as_heavy_hitters_change(spark, folder):
    rng = random.Random(2)
    batches = [
        [-1] * 45 + [batch_index] * 120 + [rng.randrange(10, 400) for _ in range(500)]
        for batch_index in range(5)
    ]
    job = run_heavy_hitters_job(spark, folder, batches, share=0.06, error=0.02)
    exact_counts = Counter((float(lat), 0.0) for batch in batches for lat in batch)
    assert_heavy_hitters(job.read("frequent"), exact_counts, 0.06, 0.02)
    assert job.read("summary").count() == 50


def test_total_is_preserved_when_batch_zeroes_all_counters(spark, folder):
    job = run_heavy_hitters_job(
        spark, folder, [range(10), [3] * 10], share=0.5, error=0.25
    )
    assert to_sorted_tuples(job.read("frequent"), "latitude", "total") == [(3.0, 20)]


def assert_vehicle_estimates(spark, data_dir):
    key_columns = ("window_seconds", "window_start", "latitude", "longitude")
    exact_rows = index_by_key(
        run_duckdb_query(locations.DISTINCT_VEHICLES_SQL, data_dir), *key_columns
    )
    estimates = index_by_key(
        locations.approx_distinct_vehicles(spark, data_dir), *key_columns
    )
    assert estimates.keys() == exact_rows.keys()
    for key, expected in exact_rows.items():
        assert estimates[key]["freq"] == expected["freq"]
        error = abs(estimates[key]["vehicles"] - expected["vehicles"])
        assert error <= (
            0.05 * expected["vehicles"] if expected["vehicles"] > 20 else 0
        )


def test_approx_distinct_vehicles_within_error_bounds(spark, any_data):
    assert_vehicle_estimates(spark, any_data)


def test_approx_distinct_vehicles_with_large_fleet_overlapping_across_windows(
    spark, tmp_path
):
    rows = [
        make_reading(window_index * 600, vehicle_id=f"veh{vehicle_index}")
        for window_index in range(4)
        for vehicle_index in range(window_index * 5_000, window_index * 5_000 + 20_000)
    ]
    assert_vehicle_estimates(spark, write_tables(tmp_path, vehicle_readings=rows))
