"""Compare each named query with its reference SQL on city traffic and edge-case data."""

import json

import pytest

from kerbflow.plans import (
    ingest,
    monitors,
    network,
    speeds,
    traffic,
)
from kerbflow.plans.catalogue import QUERIES
from kerbflow.schema import RECORD_FIELDS
from tests.building import write_tables
from tests.comparing import assert_same_rows, to_records, run_duckdb_query


def run_query(spark, query, data_dir):
    return query(spark, data_dir).toArrow()


@pytest.fixture
def result_on(side_by_side):
    return lambda data_dir: side_by_side("query", run_query, data_dir)


def test_published_messages_match_source_line_values(spark, any_data):
    published_df = ingest.feed_publish(spark, any_data)
    assert_same_rows(
        published_df.drop("message"),
        run_duckdb_query(ingest.PUBLISHED_RECORDS_SQL, any_data),
    )
    for row in to_records(published_df):
        payload = json.loads(row["message"])
        assert isinstance(payload.pop("ts"), int)
        assert payload == {
            field: row[column] for field, column in RECORD_FIELDS.items()
        }


def test_wall_clock_windows_account_for_every_message(spark, any_data):
    totals_df = monitors.vehicle_speed_stats_wall_clock(spark, any_data)
    assert_same_rows(
        totals_df.drop("written_windows"),
        run_duckdb_query(monitors.VEHICLE_TOTALS_SQL, any_data),
    )
    assert all(
        1 <= row["written_windows"] <= row["count_speed"]
        for row in to_records(totals_df)
    )


def test_fire_once_windows_account_for_every_message(spark, awkward_data):
    totals = monitors.vehicle_monitor_fire_once(spark, awkward_data).toArrow()
    expected = run_duckdb_query(monitors.VEHICLE_TOTALS_SQL, awkward_data)
    assert_same_rows(totals.select(expected.column_names), expected)
    for row in to_records(totals):
        assert (row["located_records"], row["most_writes"]) == (row["count_speed"], 1)
        assert (
            1 <= row["location_windows"] <= row["speed_windows"] <= row["count_speed"]
        )


@pytest.fixture(scope="module")
def empty_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("query", QUERIES.values())
def test_query_handles_empty_tables(empty_data, query, result_on):
    returns_origin_row = query is network.travel_time_from_area
    assert result_on(empty_data).num_rows == (1 if returns_origin_row else 0)
