import math
import os
import queue
import re
import time
from collections import Counter, defaultdict
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from kerbflow.functions.times import Windows
from kerbflow.plans import ingest, monitors
from kerbflow.plans.city import HUB_BOUNDS
from kerbflow.schema import MESSAGES
from kerbflow.sources.messages import complete_records
from kerbflow.sources.tables import read_messages
from kerbflow.sources.topics import FolderTopic, stored_topic
from kerbflow.streaming.jobs import ASAP_TRIGGER_INTERVAL, start_jobs
from kerbflow.streaming.monitors import (
    MonitorOptions,
    area_records,
    read_results,
    start_area_monitor,
    start_results,
    start_vehicle_monitor,
    vehicle_results,
)
from kerbflow.streaming.results import BusiestLocations, SpeedStatistics
from tests.building import (
    OUTSIDE_HUB,
    make_arrow_table,
    timestamp_at,
    make_message,
    make_payload,
)
from tests.comparing import to_records, run_duckdb_query, to_sorted_tuples


@pytest.fixture
def topic(tmp_path) -> FolderTopic:
    (tmp_path / "topic").mkdir()
    return FolderTopic(str(tmp_path / "topic"))


def publish_messages(topic: FolderTopic, *messages: dict) -> None:
    path = f"{topic.path}/{len(os.listdir(topic.path))}.parquet"
    pq.write_table(make_arrow_table(list(messages), MESSAGES), path)


def make_location_messages(
    count: int, latitude: float, second: float = 0
) -> list[dict]:
    return [make_message(make_payload(latitude=latitude), second) for _ in range(count)]


def test_late_messages_update_their_window_and_speeds_compare_numerically(
    spark, topic, folder
):
    publish_messages(
        topic,
        make_message(make_payload(speed_kmh="9.5"), 1),
        make_message(make_payload(speed_kmh=120), 3600),
    )
    start_area_monitor(spark, topic, folder, HUB_BOUNDS).wait()
    boundary_payload = make_payload(latitude=HUB_BOUNDS[0])
    late_payloads = [
        make_payload(speed_kmh="100.0"),
        make_payload(speed_kmh=120.7),
        boundary_payload,
    ]
    publish_messages(topic, *(make_message(payload, 9) for payload in late_payloads))
    statistics_df = (
        start_area_monitor(spark, topic, folder, HUB_BOUNDS).wait().read("statistics")
    )
    assert to_sorted_tuples(
        statistics_df, "window_start", "min_speed", "max_speed", "mean_speed"
    ) == [
        (timestamp_at(0), 9.5, 100.0, 54.75),
        (timestamp_at(3600), 120.0, 120.0, 120.0),
    ]


def test_group_outside_top_n_keeps_its_count_and_can_enter_later(spark, topic, folder):
    def compute_top_locations():
        result = BusiestLocations(windows=Windows(60), places=2)
        job = start_results(
            area_records(topic.subscribe(spark, folder)), [result], folder
        )
        return to_sorted_tuples(
            job.wait().read(result.name), "place", "latitude", "freq"
        )

    publish_messages(
        topic,
        *make_location_messages(4, 1.0),
        *make_location_messages(3, 2.0),
        *make_location_messages(2, 3.0),
    )
    assert compute_top_locations() == [(1, 1.0, 4), (2, 2.0, 3)]
    publish_messages(topic, *make_location_messages(1, 3.0))
    assert compute_top_locations() == [(1, 1.0, 4), (2, 2.0, 3)]
    publish_messages(topic, *make_location_messages(2, 3.0))
    assert compute_top_locations() == [(1, 3.0, 5), (2, 1.0, 4)]


def test_vehicle_top_locations_are_merged_across_batches(spark, topic, folder):
    def compute_top_locations():
        job = start_vehicle_monitor(spark, topic, folder).wait()
        return to_sorted_tuples(
            job.read("top_locations"), "window_end", "latitude_longitude_count"
        )

    publish_messages(
        topic,
        *make_location_messages(3, 10.0),
        *make_location_messages(3, 9.0),
        *make_location_messages(2, -1.5),
        *make_location_messages(1, 0),
    )
    assert compute_top_locations() == [
        (timestamp_at(30), "[(9.0 -104.97,3), (10.0 -104.97,3), (-1.5 -104.97,2)]")
    ]
    publish_messages(
        topic,
        *make_location_messages(3, -0.001, second=29),
        *make_location_messages(1, 9.0, second=30),
    )
    assert compute_top_locations() == [
        (timestamp_at(30), "[(0.0 -104.97,4), (9.0 -104.97,3), (10.0 -104.97,3)]"),
        (timestamp_at(60), "[(9.0 -104.97,1)]"),
    ]
    stored_df = read_results(spark, vehicle_results(), folder)["top_locations"]
    assert to_sorted_tuples(stored_df, "window_end", "records") == [
        (timestamp_at(30), 12),
        (timestamp_at(60), 1),
    ]


def test_per_batch_state_and_output_stay_bounded(spark, topic, folder):
    for hour in range(20):
        publish_messages(
            topic,
            make_message(make_payload(), 3600 * hour),
            make_message(make_payload(), 0),
        )
    records_df = complete_records(
        FolderTopic(topic.path, batch_bytes=1).subscribe(spark, folder)
    )
    job = start_results(records_df, [SpeedStatistics(per_vehicle=True)], folder).wait()
    progress = job.queries[0].recentProgress
    assert [(batch.numInputRows, batch.stateOperators) for batch in progress] == [
        (2, [])
    ] * 20
    assert spark.read.parquet(f"{folder}/groups").count() == 2 * 20 - 1
    assert to_sorted_tuples(job.read("statistics"), "count_speed") == [(1,)] * 19 + [
        (21,)
    ]


def test_batch_is_counted_once_after_cache_loss(spark, topic, folder, monkeypatch):
    # Simulate executor loss: every use of a cached batch recomputes it.
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda df: df)
    for count in (2, 3):
        publish_messages(topic, *make_location_messages(count, 1.0))
        job = start_vehicle_monitor(spark, topic, folder).wait()
    assert to_sorted_tuples(job.read("statistics"), "count_speed") == [(5,)]
    assert to_sorted_tuples(job.read("top_locations"), "latitude_longitude_count") == [
        ("[(1.0 -104.97,5)]",)
    ]


def test_vehicle_monitor_bounding_box_filters_only_statistics(spark, topic, folder):
    hub_messages = [make_message(make_payload(speed_kmh=speed)) for speed in (-3, -1)]
    publish_messages(topic, *hub_messages, make_message(make_payload(**OUTSIDE_HUB)))
    job = start_vehicle_monitor(spark, topic, folder, HUB_BOUNDS).wait()
    assert to_sorted_tuples(job.read("statistics"), "max_speed", "count_speed") == [
        (-1.0, 2)
    ]
    assert len(job.read("top_locations").first().leaders) == 2


@pytest.mark.parametrize("start", [start_area_monitor, start_vehicle_monitor])
@pytest.mark.parametrize("bounds", [(1, 2, 3), (1, 2, 3, "east"), (2, 1, 3, 4)])
def test_invalid_bounds_are_rejected_before_startup(
    spark, topic, folder, start, bounds
):
    with pytest.raises(ValueError):
        start(spark, topic, folder, bounds)
    assert not spark.streams.active and not os.path.exists(folder)


def test_restart_rejects_changed_bounds_or_clock(spark, topic, folder):
    start_area_monitor(spark, topic, folder, HUB_BOUNDS).wait()
    start_area_monitor(
        spark, topic, folder, [str(bound) for bound in HUB_BOUNDS]
    ).wait()
    for bounds, wall_clock in [((1, 2, 3, 4), False), (HUB_BOUNDS, True)]:
        with pytest.raises(ValueError, match="set up differently"):
            start_area_monitor(
                spark, topic, folder, bounds, MonitorOptions(wall_clock=wall_clock)
            )
    assert not spark.streams.active


@pytest.mark.parametrize(
    "changed",
    [
        {},
        {"lateness_seconds": 5},
        {"lateness_seconds": 10, "closed_windows_only": True},
    ],
)
def test_restart_rejects_changed_lateness_or_output_mode(spark, topic, folder, changed):
    start_vehicle_monitor(
        spark, topic, folder, options=MonitorOptions(lateness_seconds=10)
    ).wait()
    with pytest.raises(ValueError, match="set up differently"):
        start_vehicle_monitor(spark, topic, folder, options=MonitorOptions(**changed))


def test_only_new_includes_messages_published_while_stopped(spark, topic, folder):
    def compute_window_starts():
        job = start_area_monitor(
            spark, topic, folder, HUB_BOUNDS, MonitorOptions(only_new=True)
        )
        return to_sorted_tuples(job.wait().read("statistics"), "window_start")

    publish_messages(topic, make_message(make_payload(), 0))
    time.sleep(0.05)
    assert compute_window_starts() == []
    publish_messages(topic, make_message(make_payload(), 10))
    assert compute_window_starts() == [(timestamp_at(10),)]


def test_closed_windows_are_written_once_and_stay_closed(spark, topic, folder):
    written_rows = []

    def record_write(table, df, batch_id):
        if table == "statistics":
            written_rows.extend(to_sorted_tuples(df, "window_start", "count_speed"))

    options = MonitorOptions(
        lateness_seconds=10, closed_windows_only=True, listeners=[record_write]
    )
    for seconds in ([1, 19], [2, 20], [3, 100]):
        publish_messages(
            topic, *(make_message(make_payload(), second) for second in seconds)
        )
        job = start_area_monitor(spark, topic, folder, HUB_BOUNDS, options).wait()
    # Closed windows, open windows and late records together account for every input row.
    assert written_rows == [
        (timestamp_at(0), 2),
        (timestamp_at(10), 1),
        (timestamp_at(20), 1),
    ]
    assert to_sorted_tuples(
        job.read("open_statistics"), "window_start", "count_speed"
    ) == [(timestamp_at(100), 1)]
    late_df = job.read("late").filter("result = 'statistics'")
    assert to_sorted_tuples(late_df, "record.ingest_time") == [(timestamp_at(3),)]
    start_area_monitor(
        spark, topic, folder, HUB_BOUNDS, replace(options, final=True)
    ).wait()
    assert written_rows[3:] == [(timestamp_at(100), 1)]


def test_failed_window_finalization_is_retried_on_restart(spark, topic, folder):
    notified_tables = []

    def fail_on_first_call(table, df, batch_id):
        notified_tables.append(table)
        if len(notified_tables) == 1:
            raise OSError("no room")

    publish_messages(
        topic, make_message(make_payload(), 0), make_message(make_payload(), 100)
    )
    options = MonitorOptions(
        lateness_seconds=0, closed_windows_only=True, listeners=[fail_on_first_call]
    )
    with pytest.raises(OSError, match="no room"):
        start_vehicle_monitor(spark, topic, folder, options=options).wait()
    start_vehicle_monitor(spark, topic, folder, options=options).wait()
    assert notified_tables == ["statistics", "statistics", "top_locations"]
    assert pq.read_table(f"{folder}/statistics").num_rows == 1


def test_restart_replays_only_the_uncommitted_batch(spark, awkward_data, folder):
    written_batches = []

    def fail_on_second_write(table, df, batch_id):
        if table == "statistics":
            written_batches.append(
                (batch_id, to_sorted_tuples(df, "window_start", "count_speed"))
            )
        if len(written_batches) == 2:
            raise OSError("lost")

    def run_monitor():
        topic = stored_topic(awkward_data, batch_bytes=1)
        options = MonitorOptions(listeners=[fail_on_second_write])
        return start_area_monitor(spark, topic, folder, HUB_BOUNDS, options).wait()

    with pytest.raises(StreamingQueryException, match="lost"):
        run_monitor()
    resumed_job = run_monitor()
    assert [batch_id for batch_id, _ in written_batches] == [0, 1, 1, 2]
    assert written_batches[1] == written_batches[2]
    # The replayed batch's aggregates were stored before the failure, so it rereads no messages.
    input_counts = [
        (progress.batchId, progress.numInputRows)
        for progress in resumed_job.queries[0].recentProgress
    ]
    assert input_counts == [
        (1, 0),
        (2, read_messages(spark, awkward_data).count() // 3),
    ]
    baseline_job = start_area_monitor(
        spark, stored_topic(awkward_data), f"{folder}-2", HUB_BOUNDS
    ).wait()
    for table_name, count_column in [
        ("statistics", "count_speed"),
        ("top_locations", "freq"),
    ]:
        expected = to_sorted_tuples(
            baseline_job.read(table_name), "window_start", count_column
        )
        assert (
            expected
            and to_sorted_tuples(
                resumed_job.read(table_name), "window_start", count_column
            )
            == expected
        )


def test_served_tables_expose_current_rows_without_duplicates(
    spark, topic, folder, tmp_path
):
    def read_served_column(table_name, column):
        return sorted(
            pq.read_table(tmp_path / "served" / table_name / "current")[
                column
            ].to_pylist()
        )

    options = MonitorOptions(serve_to=str(tmp_path / "served"))
    for seconds, expected_counts in [
        ([1, 11, 4000], [1, 1, 1]),
        ([2, 9000], [1, 1, 1, 2]),
    ]:
        publish_messages(
            topic, *(make_message(make_payload(), second) for second in seconds)
        )
        start_area_monitor(spark, topic, folder, HUB_BOUNDS, options).wait()
        assert (
            read_served_column("statistics", "count_speed")
            == read_served_column("top_locations", "freq")
            == expected_counts
        )


def test_wall_clock_windows_fire_once_even_on_idle_topic(spark, topic, folder):
    emitted_batches = queue.Queue()
    listeners = [
        lambda table, df, batch_id: emitted_batches.put((time.time(), to_records(df)))
    ]
    options = MonitorOptions("1 second", wall_clock=True, closed_windows_only=True)
    stream_df = complete_records(topic.subscribe(spark, folder))
    results = [SpeedStatistics(per_vehicle=True, windows=Windows(4))]
    with start_results(
        stream_df, results, folder, replace(options, listeners=listeners)
    ):
        for speed in (10, 20):
            publish_messages(topic, make_message(make_payload(speed_kmh=speed)))
            emitted_at, (row,) = emitted_batches.get(timeout=120)
            assert (
                row["max_speed"] == speed
                and row["window_end"].timestamp() <= emitted_at
            )
    publish_messages(topic, make_message(make_payload(speed_kmh=30)))
    start_results(stream_df, results, folder, replace(options, interval=None)).wait()
    appended_rows = to_sorted_tuples(
        spark.read.parquet(f"{folder}/statistics"), "window_start", "max_speed"
    )
    assert (
        list(dict(appended_rows).values()) == [10, 20, 30] and len(appended_rows) == 3
    )


def test_slow_batch_spans_multiple_wall_clock_windows(spark, topic, folder):
    publish_messages(topic, *make_location_messages(3, 1.0))
    sleep_predicate = expr("reflect('java.lang.Thread', 'sleep', 1000L) IS NOT NULL")
    throttled_df = complete_records(topic.subscribe(spark, folder)).filter(
        sleep_predicate
    )
    result = SpeedStatistics(windows=Windows(1))
    options = MonitorOptions(wall_clock=True)
    job = start_results(throttled_df, [result], folder, options).wait()
    assert to_sorted_tuples(job.read("statistics"), "count_speed") == [(1,)] * 3


def test_query_failure_stops_all_queries_in_job(spark, topic, folder):
    def fail_on_write(table, df, batch_id):
        raise OSError("no room")

    def make_monitor_starter(name, *listeners):
        options = MonitorOptions(ASAP_TRIGGER_INTERVAL, listeners=listeners)
        return lambda: start_area_monitor(
            spark, topic, f"{folder}/{name}", HUB_BOUNDS, options
        )

    publish_messages(topic, make_message(make_payload()))
    with pytest.raises(StreamingQueryException, match="no room"):
        start_jobs(
            make_monitor_starter("sound"),
            make_monitor_starter("failing", fail_on_write),
        ).wait()
    assert not spark.streams.active


def test_starting_a_job_preserves_session_config(spark, topic, folder):
    original_conf = spark.conf.getAll
    start_area_monitor(spark, topic, folder, HUB_BOUNDS).wait()
    assert spark.conf.getAll == original_conf


def test_wall_clock_top_locations_use_processing_time_windows(spark, awkward_data):
    run_started_at = time.time()
    top_locations = to_records(
        monitors.vehicle_top_locations_wall_clock(spark, awkward_data)
    )
    cell_counts_by_vehicle = defaultdict(Counter)
    for row in to_records(run_duckdb_query(ingest.COMPLETE_RECORDS_SQL, awkward_data)):
        cell = tuple(
            math.floor(row[column] * 100 + 0.5) / 100
            for column in ("latitude", "longitude")
        )
        cell_counts_by_vehicle[row["vehicle_id"]][cell] += 1
    record_counts = Counter()
    for row in top_locations:
        start = row["window_start"].timestamp()
        end = row["window_end"].timestamp()
        assert end - start == 30 and run_started_at < end and start <= time.time()
        cell_counts, locations_text = (
            cell_counts_by_vehicle[row["vehicle_id"]],
            row["latitude_longitude_count"],
        )
        record_counts[row["vehicle_id"]] += row["records"]
        if row["records"] == cell_counts.total():
            ranked_cells = sorted(
                cell_counts.items(), key=lambda item: (-item[1], item[0])
            )
            entries = (
                f"({lat} {lon},{count})" for (lat, lon), count in ranked_cells[:3]
            )
            assert locations_text == f"[{', '.join(entries)}]"
        # If the run crossed a window boundary, each window holds only a subset of the records.
        for lat, lon, count in re.findall(r"\((\S+) (\S+),(\d+)\)", locations_text):
            assert int(count) <= cell_counts[float(lat), float(lon)]
    assert record_counts == {
        vehicle_id: cell_counts.total()
        for vehicle_id, cell_counts in cell_counts_by_vehicle.items()
    }


def test_live_deployment_counts_every_published_record(spark, any_data):
    published_records = to_records(
        run_duckdb_query(ingest.PUBLISHED_RECORDS_SQL, any_data)
    )
    lat_min, lat_max, lon_min, lon_max = HUB_BOUNDS
    hub_records = [
        row
        for row in published_records
        if lat_min < row["latitude"] < lat_max and lon_min < row["longitude"] < lon_max
    ]
    results_df = monitors.live_feed_with_both_monitors(spark, any_data)
    assert results_df.select("monitor", "result_table").distinct().count() == 4
    counts_df = results_df.groupBy("vehicle_id").agg(F.sum("count_speed"))
    assert dict(to_sorted_tuples(counts_df)) == {
        None: sum(row["speed_kmh"] <= 120 for row in hub_records),
        **Counter(row["vehicle_id"] for row in published_records),
    }
    assert not spark.streams.active
