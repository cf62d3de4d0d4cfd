from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from kerbflow.sinks.plain import PlainTable, replace_table
from kerbflow.sinks.tables import AppendTable, FileTable, KeyedTable, SnapshotTable
from tests.building import timestamp_at, make_dataframe
from tests.comparing import to_sorted_tuples

COLUMNS = "key bigint, value bigint"


@pytest.fixture
def rows(spark):
    return lambda *pairs: make_dataframe(
        spark, [{"key": k, "value": v} for k, v in pairs], COLUMNS
    )


def summed(parts):
    return parts.groupBy("key").agg(F.sum("value").alias("value"))


def test_new_table_is_empty(spark, folder):
    table = KeyedTable(spark, folder, COLUMNS, ["key"])
    assert (to_sorted_tuples(table.read()), table.read().columns) == (
        [],
        ["key", "value"],
    )
    assert table.last_batch() is None


def test_batch_write_is_idempotent(spark, folder, rows):
    table = AppendTable(spark, folder, COLUMNS)
    table.write(rows((1, 1), (1, 1)), 0)
    table.write(rows((2, 2)), 1)
    AppendTable(spark, folder, COLUMNS).write(rows((2, 2)), 1)
    assert to_sorted_tuples(table.read()) == [(1, 1), (1, 1), (2, 2)]
    assert (
        to_sorted_tuples(table.read(before=1))
        == to_sorted_tuples(table.read_batches(0))
        == [(1, 1), (1, 1)]
    )


def test_write_rejects_older_batch_id(spark, folder, rows):
    table = AppendTable(spark, folder, COLUMNS)
    table.write(rows((1, 1)), 5)
    with pytest.raises(ValueError, match="cannot go back"):
        table.write(rows((2, 2)), 0)


def test_failed_write_is_not_visible_to_readers(spark, folder, rows):
    table = SnapshotTable(spark, folder, COLUMNS)
    table.write(rows((1, 1)))
    failing_df = spark.range(9).selectExpr(
        "id AS key", "if(id < 8, id, raise_error('lost')) AS value"
    )
    with pytest.raises(PySparkException):
        table.write(failing_df)
    # Simulate a killed process, which leaves data files without a _SUCCESS marker.
    no_marker_writer = rows((9, 9)).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    no_marker_writer.mode("append").parquet(f"{folder}/batch_id=1")
    assert to_sorted_tuples(table.read()) == [(1, 1)]
    table.write(rows((2, 2)))
    assert to_sorted_tuples(table.read()) == [(2, 2)]


def test_upserts_replace_whole_groups_and_match_null_keys(spark, folder, rows):
    table = KeyedTable(spark, folder, COLUMNS, ["key"])
    table.write(rows((1, 10), (1, 11), (2, 20), (None, 0)))
    table.write(rows((1, 12), (None, 1)))
    assert to_sorted_tuples(table.read()) == [(None, 1), (1, 12), (2, 20)]
    table.write(rows((1, 13), (1, 14)))
    assert to_sorted_tuples(table.read()) == [(None, 1), (1, 13), (1, 14), (2, 20)]
    assert to_sorted_tuples(table.lookup(rows((None, 0), (2, 0), (3, 0)), ["key"])) == [
        (None, 1),
        (2, 20),
    ]


def test_batch_merge_is_idempotent(spark, folder, rows):
    table = KeyedTable(spark, folder, COLUMNS, ["key"])
    table.merge(rows((1, 1), (2, 1)), 0, summed)
    for _ in range(2):
        table.merge(rows((2, 5), (3, 5)), 1, summed)
        assert to_sorted_tuples(table.read()) == [(1, 1), (2, 6), (3, 5)]


def test_lookup_finds_all_keys_and_prunes_hour_partitions(spark, folder):
    schema = "key timestamp, value bigint"
    timestamps = [
        None,
        timestamp_at(-2e9),
        timestamp_at(0),
        timestamp_at(3599),
        timestamp_at(3600),
        timestamp_at(366 * 86400),
    ]
    table = KeyedTable(spark, folder, schema, ["key"], "key")
    increments_df = make_dataframe(
        spark, [{"key": timestamp, "value": 1} for timestamp in timestamps], schema
    )
    for batch_id in range(2):
        table.merge(increments_df, batch_id, summed)
    assert to_sorted_tuples(table.read()) == [
        (timestamp, 2) for timestamp in timestamps
    ]
    # Deliberately corrupt another partition so the lookup fails if it reads those files.
    for file in Path(folder).glob("*/hour=0/*.parquet"):
        file.write_bytes(b"damaged")
    lookup_keys_df = make_dataframe(spark, [{"key": timestamp_at(3600)}], schema)
    assert to_sorted_tuples(table.lookup(lookup_keys_df, ["key"])) == [
        (timestamp_at(3600), 2)
    ]


@pytest.mark.parametrize("kind", [AppendTable, KeyedTable, FileTable])
def test_table_is_plain_parquet_partitioned_by_batch_id(spark, folder, rows, kind):
    key_args = [["file_id"]] if kind is KeyedTable else []
    table = kind(spark, folder, "file_id bigint, value bigint", *key_args)
    written_rows = [(batch_id % 3, batch_id) for batch_id in range(5)]
    for pair in written_rows:
        table.write(rows(pair).toDF("file_id", "value"))
    table.write(rows(written_rows[-1]).toDF("file_id", "value"), 4)
    assert to_sorted_tuples(table.read()) == sorted(
        written_rows if kind is AppendTable else dict(written_rows).items()
    )
    assert to_sorted_tuples(
        spark.read.parquet(folder), "file_id", "batch_id"
    ) == sorted(written_rows)
    assert pq.read_table(folder).num_rows == len(written_rows)


def test_snapshot_reads_are_isolated_from_later_writes(spark, folder, rows):
    table = SnapshotTable(spark, folder, COLUMNS)
    table.write(rows((1, 1)))
    snapshot_df = table.read()
    for _ in range(2):
        table.write(rows((2, 2)))
    assert to_sorted_tuples(snapshot_df) == [(1, 1)]


def test_replace_table_exposes_only_latest_version(spark, folder, rows):
    for version in (1, 2, 3):
        replace_table(rows((version, version)), folder)
    assert to_sorted_tuples(spark.read.parquet(f"{folder}/current")) == [(3, 3)]
    assert pq.read_table(folder).to_pylist() == [{"key": 3, "value": 3}]


def test_replace_partitions_deletes_only_files_from_current_run(spark, folder, rows):
    PlainTable(spark, folder).replace_partitions(rows((1, 0), (2, 0)), "key")
    table = PlainTable(spark, folder)
    for value in (1, 2, 3):
        table.replace_partitions(rows((2, value)), "key")
    assert to_sorted_tuples(
        spark.read.parquet(f"{folder}/current"), "key", "value"
    ) == [(1, 0), (2, 3)]
    (archived_partition,) = Path(folder, "_replaced").iterdir()
    assert pq.read_table(archived_partition).to_pylist() == [{"value": 0}]
