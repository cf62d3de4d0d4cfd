"""Windowed statistics with a grace period. Late rows are counted and stored, not silently dropped.

Spark's watermark advances between batches, so the rows it drops depend on batch boundaries.
Here lateness is derived from the data alone, so a replay produces the same tables as the live run.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, when

from kerbflow.box import Box
from kerbflow.functions.speeds import (
    SPEED_SUMMARY_SCHEMA,
    merge_summary_aggs,
    speed_summary_aggs,
)
from kerbflow.functions.times import Windows, add_seconds, floor_time
from kerbflow.operators.filters import has_speed, has_vehicle_and_time, within_speed_cap
from kerbflow.operators.joins import join_lookup
from kerbflow.operators.offsets import find_closing_offsets, current_and_closed_window
from kerbflow.operators.speeds import with_end_and_mean
from kerbflow.schema import ENVELOPE, MESSAGE_KEY
from kerbflow.sinks.tables import AppendTable, KeyedTable
from kerbflow.sources.messages import parse_messages
from kerbflow.streaming.jobs import StreamJob, start_batches
from kerbflow.streaming.monitors import AREA_FIELDS
from kerbflow.workspace import cached

_TOTALS_SCHEMA = f"window_start timestamp, {SPEED_SUMMARY_SCHEMA}, late_count bigint"
_RECORD_SCHEMA = f"{ENVELOPE}, latitude double, longitude double, speed_kmh double"
_FIRST_OFFSETS_SCHEMA = "topic_partition bigint, window_start timestamp, closes timestamp, topic_offset bigint"


def start_area_deadline(
    messages: DataFrame,
    box: Box,
    folder: str,
    seconds: int = 10,
    grace_seconds: int = 10,
    interval: str | None = None,
) -> StreamJob:
    """Maintain the ``statistics`` and ``late`` tables for messages inside ``box``.

    A message is late if an earlier message in its partition has a timestamp ``grace_seconds`` or
    more after the end of its window. Offsets may arrive out of order: the job stores the messages
    inside the box and the first offset per partition and window, and recomputes a window when it
    receives new messages or an earlier closing offset is found.
    """
    spark = messages.sparkSession
    is_eligible = within_speed_cap() & box.holds()
    masked_cols = [when(is_eligible, col(name)).alias(name) for name in AREA_FIELDS]
    parsed_df = parse_messages(messages, AREA_FIELDS).select(
        *MESSAGE_KEY,
        "ingest_time",
        *masked_cols,
        *current_and_closed_window(seconds, grace_seconds),
    )
    key_cols = ["window_start"]
    offsets_table = AppendTable(spark, f"{folder}/first_offsets", _FIRST_OFFSETS_SCHEMA)
    records_table = AppendTable(
        spark,
        f"{folder}/used",
        f"{_RECORD_SCHEMA}, window_start timestamp",
        "window_start",
    )
    stats_table = KeyedTable(spark, f"{folder}/statistics", _TOTALS_SCHEMA, key_cols)
    late_table = AppendTable(spark, f"{folder}/late", _RECORD_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Keep one row per eligible message; collapse the rest to one row per partition and window.
        group_cols = ["topic_partition", "window_start", "closes"]
        eligible_offset = when(col("speed_kmh").isNotNull(), col("topic_offset")).alias(
            "own"
        )
        min_aggs = [
            F.min(name).alias(name)
            for name in ("topic_offset", "ingest_time", *AREA_FIELDS)
        ]
        with cached(
            batch_df.groupBy(*group_cols, eligible_offset).agg(*min_aggs)
        ) as reduced_df:
            offsets_table.write(
                reduced_df.groupBy(*group_cols).agg(min_aggs[0]), batch_id
            )
            records_table.write(reduced_df.filter("own IS NOT NULL"), batch_id)
        recompute_affected_windows(batch_id)

    def recompute_affected_windows(batch_id: int) -> None:
        first_offsets = _union_with_new_flag(
            offsets_table.read_batches(batch_id), offsets_table.read(before=batch_id)
        )
        offset = col("topic_offset")
        new_records = records_table.read_batches(batch_id)
        closing_offsets = find_closing_offsets(
            first_offsets, now=offset, before=when(~col("new"), offset)
        )
        changed_offsets = closing_offsets.filter("NOT now <=> before")
        with cached(
            changed_offsets.select(*key_cols)
            .union(new_records.select(*key_cols))
            .distinct()
        ) as windows:
            records = _union_with_new_flag(
                new_records, records_table.lookup(windows, key_cols, before=batch_id)
            )
            joined_df = join_lookup(
                records, closing_offsets, ["topic_partition", "window_start"]
            )
            is_late = expr("(topic_offset > now) IS TRUE")
            was_late = expr("(NOT new AND topic_offset > before) IS TRUE")
            late_table.write(joined_df.filter(is_late & ~was_late), batch_id)
            stats_table.write(
                joined_df.groupBy(*key_cols).agg(*_total_aggregates(is_late)), batch_id
            )

    results = {
        "statistics": lambda: with_end_and_mean(stats_table.read(), Windows(seconds)),
        "late": late_table.read,
    }
    return StreamJob(
        [start_batches(parsed_df, process_batch, folder, interval)], results
    )


def start_vehicle_deadline(
    readings: DataFrame,
    folder: str,
    seconds: int = 10,
    grace_seconds: int = 10,
    interval: str | None = None,
) -> StreamJob:
    """Maintain the ``statistics`` and ``late`` tables per vehicle and event-time window.

    A reading is late if it reached the broker ``grace_seconds`` or more after its window's end.
    """
    spark = readings.sparkSession
    key_cols = ["vehicle_id", "window_start"]
    schema = f"vehicle_id string, {_TOTALS_SCHEMA}"
    stats_table = KeyedTable(
        spark, f"{folder}/statistics", schema, key_cols, "window_start"
    )
    late_table = AppendTable(spark, f"{folder}/late", readings.schema)
    window_start = floor_time("event_time", seconds).alias("window_start")
    is_late = col("ingest_time") >= add_seconds(window_start, seconds + grace_seconds)

    def merge_totals(df: DataFrame) -> DataFrame:
        return df.groupBy(*key_cols).agg(
            *merge_summary_aggs(), F.sum("late_count").alias("late_count")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            late_table.write(batch_df.filter(is_late), batch_id)
            totals = batch_df.groupBy("vehicle_id", window_start).agg(
                *_total_aggregates(is_late)
            )
            stats_table.merge(totals, batch_id, merge_totals)

    results = {
        "statistics": lambda: with_end_and_mean(stats_table.read(), Windows(seconds)),
        "late": late_table.read,
    }
    valid_df = readings.filter(has_vehicle_and_time() & has_speed())
    return StreamJob(
        [start_batches(valid_df, process_batch, folder, interval)], results
    )


def _total_aggregates(is_late: Column) -> list[Column]:
    on_time_aggs = speed_summary_aggs(when(~is_late, col("speed_kmh")))
    return [*on_time_aggs, count_if(is_late).alias("late_count")]


def _union_with_new_flag(new_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    return new_df.withColumn("new", lit(True)).union(
        existing_df.withColumn("new", lit(False))
    )
