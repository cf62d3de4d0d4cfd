"""Jobs that track each vehicle's latest state. State grows with fleet size, not with time."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, max_by

from kerbflow.functions.speeds import SPEED_SUMMARY_SCHEMA, merge_summary_aggs
from kerbflow.functions.times import Windows, time_id_sort_key
from kerbflow.functions.values import finite_or_null
from kerbflow.operators.filters import (
    has_position,
    has_speed,
    has_vehicle,
    has_vehicle_and_time,
)
from kerbflow.operators.ranking import top_n_per_group
from kerbflow.operators.speeds import speed_statistics, with_end_and_mean
from kerbflow.schema import LOCATION
from kerbflow.sinks.tables import KeyedTable
from kerbflow.streaming.jobs import StreamJob, start_batches


def start_last_positions(
    readings: DataFrame, folder: str, interval: str | None = None
) -> StreamJob:
    """Maintain the ``positions`` table with each vehicle's latest reading by event time."""
    value_cols = ("event_time", "reading_id", *LOCATION, "speed_kmh")
    valid_df = readings.filter(has_vehicle_and_time() & has_position())
    valid_df = valid_df.withColumn("speed_kmh", finite_or_null("speed_kmh"))
    valid_df = valid_df.select("vehicle_id", "vehicle_type", *value_cols)
    table = KeyedTable(
        readings.sparkSession, f"{folder}/positions", valid_df.schema, ["vehicle_id"]
    )

    def get_latest_readings(df: DataFrame) -> DataFrame:
        return top_n_per_group(
            df, ["vehicle_id"], [desc("event_time"), desc("reading_id")], 1
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Grouping by vehicle_type, the only string value, allows hash aggregation and avoids a sort.
        with_sort_key = batch_df.withColumn(
            "order", time_id_sort_key("event_time", "reading_id")
        )
        latest_aggs = (max_by(name, "order").alias(name) for name in value_cols)
        latest_per_type = with_sort_key.groupBy("vehicle_id", "vehicle_type").agg(
            *latest_aggs
        )
        table.merge(get_latest_readings(latest_per_type), batch_id, get_latest_readings)

    return StreamJob(
        [start_batches(valid_df, process_batch, folder, interval)],
        {"positions": table.read},
    )


def start_latest_statistics(
    readings: DataFrame, folder: str, seconds: int = 10, interval: str | None = None
) -> StreamJob:
    """Maintain the ``statistics`` table with speed statistics for each vehicle's latest window.

    Rows for the stored window are merged in, a newer window replaces it, and older ones are ignored.
    """
    windows = Windows(seconds)
    schema = f"vehicle_id string, window_start timestamp, {SPEED_SUMMARY_SCHEMA}"
    table = KeyedTable(
        readings.sparkSession, f"{folder}/statistics", schema, ["vehicle_id"]
    )

    def get_latest_windows(summaries: DataFrame) -> DataFrame:
        return top_n_per_group(summaries, ["vehicle_id"], [desc("window_start")], 1)

    def merge_summaries(df: DataFrame) -> DataFrame:
        return get_latest_windows(
            df.groupBy("vehicle_id", "window_start").agg(*merge_summary_aggs())
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            get_latest_windows(speed_statistics(batch_df, ["vehicle_id"], windows)),
            batch_id,
            merge_summaries,
        )

    valid_df = readings.filter(has_vehicle() & has_speed())
    speeds = valid_df.select("vehicle_id", "ingest_time", "speed_kmh")
    query = start_batches(speeds, process_batch, folder, interval)
    return StreamJob(
        [query], {"statistics": lambda: with_end_and_mean(table.read(), windows)}
    )
