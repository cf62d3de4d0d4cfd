"""Test that a backlog spanning multiple micro-batches gives the same results in any file order."""

import pytest

from kerbflow.plans import late_data, monitors, tracks
from kerbflow.sources import tables
from tests.comparing import assert_same_rows, run_duckdb_query

# Queries whose results depend on time ordering, which a file backlog does not preserve.
ORDERED_QUERIES = {
    late_data.area_stats_watermark: late_data.AREA_STATISTICS_WITH_DEADLINE_SQL,
    late_data.area_stats_revisions: late_data.AREA_REVISIONS_SQL,
    late_data.top_locations_history: late_data.LEADER_HISTORY_SQL,
    monitors.vehicle_speed_stats_closed_windows: monitors.VEHICLE_STATISTICS_SQL,
    monitors.monitor_tables_serving: monitors.SERVED_ROWS_SQL,
    tracks.vehicle_silence_alerts: tracks.SILENCE_ALERTS_SQL,
}


@pytest.fixture(autouse=True, scope="module")
def one_file_per_batch():
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(tables, "BATCH_BYTES", 1)
        yield


def run_query(spark, query, data_dir):
    return query(spark, data_dir).toArrow()


@pytest.mark.parametrize("query", ORDERED_QUERIES)
def test_query_matches_reference_sql(awkward_data, side_by_side, query):
    result = side_by_side("query", run_query, awkward_data)
    assert_same_rows(result, run_duckdb_query(ORDERED_QUERIES[query], awkward_data))
