"""Check the physical plan properties that the jobs need to scale to large datasets."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from kerbflow.operators import joins
from kerbflow.operators.joins import join_lookup
from kerbflow.operators.spacing import nearest_vehicles
from kerbflow.operators.tracks import track_points, with_previous
from kerbflow.plans import locations, speeds, tracks
from kerbflow.schema import RECORD_FIELDS
from kerbflow.sources.exports import lines_to_messages
from kerbflow.sources.messages import complete_records, parse_messages
from kerbflow.sources.tables import (
    read_export_lines,
    read_messages,
    read_readings,
    stream_export_lines,
    stream_readings,
)
from kerbflow.sources.topics import FolderTopic
from kerbflow.streaming.feed import start_feed
from kerbflow.streaming.lateness import start_vehicle_deadline
from kerbflow.streaming.silences import start_silence_alerts
from kerbflow.workspace import shared_folder
from tests.building import make_reading, write_tables
from tests.comparing import to_sorted_tuples

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
JIT_LIMIT_BYTES = 8000


@pytest.fixture
def explain(capsys, with_settings):
    def get_plan(df, mode="formatted") -> str:
        capsys.readouterr()
        with with_settings({"spark.sql.debug.maxToStringFields": 1000}):
            df.explain(mode)
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def final_plan(explain):
    def get_final_plan(df) -> str:
        df.collect()
        return explain(df, "simple").split("== Initial Plan ==")[0]

    return get_final_plan


def test_scan_pushes_down_bounding_box_and_prunes_columns(spark, city_data, explain):
    plan = explain(speeds.vehicle_speed_stats_in_box(spark, city_data))
    pushed_filters = re.search("PushedFilters: .*", plan).group()
    assert (
        "GreaterThan(latitude,39.7507)" in pushed_filters
        and "LessThan(longitude,-104.9685)" in pushed_filters
    )
    assert "odometer" not in re.search("ReadSchema: .*", plan).group()


def test_parsing_is_not_repeated_for_each_filter(spark, city_data, explain):
    plan = explain(
        complete_records(read_messages(spark, city_data)).filter("speed_kmh > 5")
    )
    assert plan.count("from_json(") == 2
    assert (
        explain(lines_to_messages(read_export_lines(spark, city_data))).count("split(")
        == 1
    )


def test_parser_codegen_stays_below_jit_limit(spark, city_data, explain, with_settings):
    messages_df = read_messages(spark, city_data)
    lines_df = read_export_lines(spark, city_data)
    all_fields_df = parse_messages(messages_df, [*RECORD_FIELDS, "ts"])
    for df in (
        complete_records(messages_df),
        all_fields_df,
        lines_to_messages(lines_df),
    ):
        # Disable AQE because an adaptive plan has no generated code until it has run.
        with with_settings({"spark.sql.adaptive.enabled": False}):
            method_sizes = re.findall(
                r"maxMethodCodeSize:(\d+)", explain(df, "codegen")
            )
        assert 0 < max(map(int, method_sizes)) < JIT_LIMIT_BYTES


@pytest.mark.parametrize(
    "query",
    [
        locations.top_locations_per_window,
        locations.vehicle_top_locations_sliding,
        speeds.fastest_vehicles_per_window,
    ],
)
def test_top_n_applies_partial_limit_before_shuffle(spark, city_data, explain, query):
    plan = explain(query(spark, city_data), "simple")
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)


@pytest.mark.parametrize(
    "query",
    [
        tracks.position_jumps,
        tracks.vehicle_driving_summary,
        tracks.origin_destination_flows,
        locations.congested_locations,
        locations.location_speed_map,
    ],
)
def test_plan_scans_readings_once_and_avoids_unscalable_operators(
    spark, city_data, final_plan, query
):
    plan = final_plan(query(spark, city_data))
    assert len(re.findall(r"FileScan parquet \[(?!box_id)", plan)) == 1
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python", plan)


def test_shuffled_lookup_join_splits_skewed_partition(
    spark, monkeypatch, with_settings, final_plan
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    skew_settings = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
    }
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id)"
    )
    with with_settings(skew_settings):
        assert "skew=true" in final_plan(
            join_lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        )


def test_single_vehicle_track_is_distributed_across_partitions(spark, with_settings):
    readings_df = spark.range(200_000).selectExpr(
        "id AS reading_id",
        "'veh0' AS vehicle_id",
        "timestamp_seconds(id) AS event_time",
        "1d AS pos",
    )
    with with_settings({"spark.sql.adaptive.coalescePartitions.enabled": False}):
        lagged_df = with_previous(track_points(readings_df, ["pos"]), ["pos"])
        partition_counts = (
            lagged_df.groupBy(spark_partition_id())
            .agg(F.count("previous_time"))
            .collect()
        )
    assert sum(count for _, count in partition_counts) == 199_999
    assert max(count for _, count in partition_counts) < 200_000 / 3


def test_spacing_shuffles_dense_traffic_twice_without_checkpointing_it(
    spark, final_plan
):
    readings_df = spark.range(20_000).selectExpr(
        "id AS reading_id",
        "string(id DIV 10) AS vehicle_id",
        "timestamp_seconds(id % 10) AS event_time",
        "39.75d + pmod(hash(id, 1), 3000) / 1e6 AS latitude",
        "-104.97d + pmod(hash(id, 2), 3000) / 1e6 AS longitude",
    )
    shared_dir = Path(shared_folder(spark))
    existing_files = set(shared_dir.glob("*/rdd-*/part-*"))
    plan = final_plan(nearest_df := nearest_vehicles(readings_df))
    assert (
        sum(
            path.stat().st_size
            for path in set(shared_dir.glob("*/rdd-*/part-*")) - existing_files
        )
        < 1000
    )
    assert plan.count("Exchange ") == 2 and "Join" not in plan
    assert nearest_df.filter("metres <= 100").count() == 20_000


def test_shared_vehicle_id_readings_are_aggregated_before_sorting(
    spark, tmp_path, folder
):
    data_dir = write_tables(
        tmp_path, 3, vehicle_readings=[make_reading(n / 10) for n in range(6000)]
    )
    start_silence_alerts(stream_readings(spark, data_dir), folder).wait()
    assert to_sorted_tuples(spark.read.parquet(f"{folder}/heard"), "readings") == [
        (3000,),
        (3000,),
    ]


def test_feed_and_vehicle_deadline_jobs_read_input_once(spark, awkward_data, folder):
    lines_df = stream_export_lines(spark, awkward_data)
    readings_df = stream_readings(spark, awkward_data)
    jobs_by_reader = {
        read_export_lines: start_feed(
            lines_df, FolderTopic(f"{folder}/topic"), f"{folder}/feed"
        ),
        read_readings: start_vehicle_deadline(readings_df, f"{folder}/deadline"),
    }
    for read_input, job in jobs_by_reader.items():
        (query,) = job.wait().queries
        assert (
            0
            < query.lastProgress.numInputRows
            <= read_input(spark, awkward_data).count()
        )
