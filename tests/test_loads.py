"""Tests that loads are idempotent. The CSV lines are synthetic."""

import math

import pytest

from kerbflow.loads.archive import Archive
from kerbflow.loads.backfill import backfill_area_monitor, backfill_vehicle_monitor
from kerbflow.loads.hourly import HourlyStatistics
from kerbflow.loads.landing import land_messages, load_exports
from kerbflow.plans.city import HUB
from kerbflow.schema import EXPORT_LINES, MESSAGES
from kerbflow.sources.tables import read_export_lines
from tests.building import (
    timestamp_at,
    make_csv_lines,
    make_dataframe,
    make_message,
    make_payload,
    make_reading,
)
from tests.comparing import assert_same_rows, to_records, to_sorted_tuples


def line(second: int, speed: float = 30.0) -> str:
    return f"{timestamp_at(second):%Y-%m-%d %H:%M:%S},veh1,bus,39.752,-104.97,{speed},0,0,0,0"


def test_land_messages_rerun_adds_only_new_messages(spark, folder):
    messages = [
        make_message(make_payload(), offset * 700, offset=offset) for offset in range(4)
    ]
    land_messages(make_dataframe(spark, messages[:3], MESSAGES), folder)
    for _ in range(2):
        landed_df = land_messages(make_dataframe(spark, messages[1:], MESSAGES), folder)
        assert to_sorted_tuples(landed_df, "topic_offset") == [(0,), (1,), (2,), (3,)]


def test_reloading_file_overwrites_its_rows(spark, folder):
    def load_lines(lines):
        loaded_df = load_exports(make_dataframe(spark, lines, EXPORT_LINES), folder)
        return to_sorted_tuples(loaded_df, "file_id", "line_no", "speed_kmh")

    load_lines(
        make_csv_lines(1, line(0), line(1))
        + make_csv_lines(2, line(2))
        + make_csv_lines(3, line(3))
    )
    assert load_lines(make_csv_lines(1, line(0, speed=5.0)) + make_csv_lines(3)) == [
        (1, 2, 5.0),
        (2, 2, 30.0),
    ]


def test_merge_exports_is_idempotent(spark, folder):
    archive = Archive(spark, folder)
    initial_readings = [
        make_reading(0),
        make_reading(1),
        make_reading(2),
        make_reading(3, speed_kmh=math.nan),
    ]
    archive.store_readings(
        make_dataframe(spark, [*initial_readings, make_reading(4, latitude=None)])
    )
    lines = make_csv_lines(1, line(2, 99.0)) + make_csv_lines(
        2, line(2, 98.0), line(2, 5.0)
    )
    lines += make_csv_lines(3, *map(line, (1, 3, 4, 5)))
    for _ in range(2):
        archive.merge_exports(make_dataframe(spark, lines, EXPORT_LINES))
        assert to_sorted_tuples(
            archive.read(), "event_time", "speed_kmh", "action"
        ) == [
            (timestamp_at(0), 30.0, "kept"),
            (timestamp_at(1), 30.0, "unchanged"),
            (timestamp_at(2), 5.0, "updated"),
            (timestamp_at(3), 30.0, "updated"),
            (timestamp_at(4), 30.0, "updated"),
            (timestamp_at(5), 30.0, "inserted"),
        ]


def test_store_readings_rerun_preserves_corrections(spark, folder):
    archive = Archive(spark, folder)
    initial_readings = [make_reading(0), make_reading(1)]
    archive.store_readings(make_dataframe(spark, initial_readings))
    archive.merge_exports(
        make_dataframe(spark, make_csv_lines(1, line(1, 5.0)), EXPORT_LINES)
    )
    archive.store_readings(
        make_dataframe(
            spark, [*initial_readings, make_reading(0, speed_kmh=7.0), make_reading(2)]
        )
    )
    assert to_sorted_tuples(archive.read(), "event_time", "speed_kmh", "action") == [
        (timestamp_at(0), 7.0, "kept"),
        (timestamp_at(1), 5.0, "updated"),
        (timestamp_at(2), 30.0, "kept"),
    ]


@pytest.mark.parametrize(
    "backfill",
    [
        lambda lines_df, folder: backfill_area_monitor(lines_df, HUB, folder),
        backfill_vehicle_monitor,
    ],
    ids=["area", "vehicle"],
)
def test_backfill_is_idempotent(spark, awkward_data, folder, backfill):
    lines_df = read_export_lines(spark, awkward_data)
    initial_results = {
        name: to_records(df) for name, df in backfill(lines_df, folder).items()
    }
    for name, df in backfill(lines_df, folder).items():
        assert_same_rows(df, initial_results[name])


def test_hourly_loads_handle_out_of_order_partial_and_replayed_batches(spark, folder):
    def load_batch(*ingest_seconds):
        statistics = HourlyStatistics(spark, folder)
        batch = [
            make_reading(5, reading_id=second, ingest_time=timestamp_at(second))
            for second in ingest_seconds
        ]
        statistics.catch_up(make_dataframe(spark, batch))
        return to_sorted_tuples(statistics.read(), "count_speed", "loads", "last_load")

    assert load_batch(10, 3600) == [(2, 2, timestamp_at(3600))]
    assert load_batch(10, 3600) == load_batch(10) == [(2, 2, timestamp_at(3600))]
    assert load_batch(3600, 7199) == [(3, 2, timestamp_at(3600))]
    assert load_batch(7200) == [(4, 3, timestamp_at(7200))]
    # Load a second batch for the latest hour, then a new earliest hour and a duplicate row.
    assert load_batch(7201) == [(5, 3, timestamp_at(7200))]
    assert load_batch(-1, 10, 10) == [(7, 4, timestamp_at(7200))]
