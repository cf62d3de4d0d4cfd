"""Kafka and Cassandra tests using a fake connector that captures options and written rows."""

import json
import uuid
from pathlib import Path

import pytest
from pyspark.sql import datasource

from kerbflow.cli import main
from kerbflow.sinks import listeners
from kerbflow.sources import topics
from kerbflow.sources.tables import table_path
from kerbflow.streaming.monitors import read_results, vehicle_results
from tests.building import (
    timestamp_at,
    make_csv_lines,
    make_message,
    make_payload,
    write_tables,
)
from tests.comparing import to_sorted_tuples


@pytest.fixture
def noted(spark, tmp_path, monkeypatch):
    """Register the fake connector and return a function listing captured calls with a given key."""
    calls_dir = tmp_path / "notes"
    records = [(2, 7, timestamp_at(1), make_payload(speed_kmh=12.5))]
    calls_dir.mkdir()

    def capture_call(options, **details):
        Path(calls_dir, uuid.uuid4().hex).write_text(
            json.dumps({**options, **details}, default=decode_bytes)
        )

    def decode_bytes(value):
        return bytes(value).decode()

    class FakeStreamReader(datasource.SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"read": 0}

        def read(self, start):
            return iter(records[start["read"] :]), {"read": len(records)}

        def readBetweenOffsets(self, start, end):
            return iter(records[start["read"] : end["read"]])

    class FakeWriter(datasource.DataSourceWriter):
        def __init__(self, options):
            self.options = options

        def write(self, rows):
            for row in rows:
                capture_call(self.options, row=row.asDict())
            return datasource.WriterCommitMessage()

    class FakeDataSource(datasource.DataSource):
        def schema(self):
            return "partition int, offset bigint, timestamp timestamp, value binary"

        def simpleStreamReader(self, schema):
            capture_call(self.options, reading=True)
            return FakeStreamReader()

        def writer(self, schema, overwrite):
            return FakeWriter(self.options)

    spark.dataSource.register(FakeDataSource)
    monkeypatch.setattr(topics, "KAFKA_FORMAT", FakeDataSource.name())
    monkeypatch.setattr(listeners, "CASSANDRA_FORMAT", FakeDataSource.name())

    def get_calls_with_key(key: str) -> list[dict]:
        calls = (json.loads(path.read_text()) for path in calls_dir.iterdir())
        return [call for call in calls if key in call]

    return get_calls_with_key


def test_feed_publishes_payloads_as_kafka_values(spark, noted, tmp_path, folder):
    data_dir = write_tables(
        tmp_path / "data",
        vehicle_csv_lines=make_csv_lines(1, "t,veh1,bus,1,2,3,4,5,6,7"),
    )
    lines_path = table_path(data_dir, "vehicle_csv_lines")
    main(
        [
            "feed",
            "--lines",
            lines_path,
            "--kafka",
            "b:1",
            "--topic",
            "cars",
            "--folder",
            folder,
        ],
        spark,
    )
    (call,) = noted("row")
    assert (call["kafka.bootstrap.servers"], call["topic"]) == ("b:1", "cars")
    assert (
        list(call["row"]) == ["value"]
        and json.loads(call["row"]["value"])["speed_kmh"] == 3
    )


def test_monitor_windows_kafka_records_by_broker_timestamp(spark, noted, folder):
    kafka_args = [
        "--kafka",
        "b:1",
        "--kafka-option",
        "minPartitions",
        "64",
        "--only-new",
    ]
    main(["vehicle-monitor", *kafka_args, "--folder", folder], spark)
    statistics_df = read_results(spark, vehicle_results(), folder)["statistics"]
    assert to_sorted_tuples(
        statistics_df, "vehicle_id", "window_start", "mean_speed"
    ) == [("veh1", timestamp_at(0), 12.5)]
    num_cores = spark.sparkContext.defaultParallelism
    assert noted("reading")[0] == {
        "kafka.bootstrap.servers": "b:1",
        "subscribe": topics.DEFAULT_TOPIC_NAME,
        "startingoffsets": "latest",
        "minpartitions": "64",
        "maxoffsetspertrigger": str(topics.OFFSETS_PER_CORE * num_cores),
        "reading": True,
    }


def test_default_kafka_min_partitions_covers_all_cores(spark, noted, folder):
    main(["stream", "records", "--kafka", "b:1", "--folder", folder], spark)
    assert (
        int(noted("reading")[0]["minpartitions"])
        >= spark.sparkContext.defaultParallelism
    )


def test_results_map_to_existing_cassandra_table_schemas(
    spark, noted, tmp_path, folder
):
    data_dir = write_tables(
        tmp_path / "data", vehicle_messages=[make_message(make_payload())]
    )
    args = [
        "vehicle-monitor",
        "--topic-folder",
        table_path(data_dir, "vehicle_messages"),
    ]
    args += [
        "--cassandra-keyspace",
        "traffic",
        "--cassandra-table",
        "statistics",
        "speeds",
    ]
    args += [
        "--cassandra-columns",
        "statistics",
        "vehicle_id AS id",
        "count_speed AS count",
    ]
    args += ["--cassandra-columns", "top_locations", "latitude_longitude_count"]
    main(
        [
            *args,
            "--cassandra-host",
            "db",
            "--cassandra-port",
            "9043",
            "--folder",
            folder,
        ],
        spark,
    )
    connection_options = {
        "spark.cassandra.connection.host": "db",
        "spark.cassandra.connection.port": "9043",
    }
    assert all(connection_options.items() <= call.items() for call in noted("row"))
    assert {
        (call["keyspace"], call["table"]): call["row"] for call in noted("row")
    } == {
        ("traffic", "speeds"): {"id": "veh1", "count": 1},
        ("traffic", "top_locations"): {
            "latitude_longitude_count": "[(39.75 -104.97,1)]"
        },
    }
