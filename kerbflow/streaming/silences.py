"""Alerts for vehicles that have stopped reporting."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
)

from kerbflow.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    floor_time,
    micros_between,
)
from kerbflow.operators.filters import has_vehicle
from kerbflow.sinks.tables import AppendTable
from kerbflow.streaming.jobs import StreamJob, start_batches
from kerbflow.streaming.passes import PeriodicQueryRunner
from kerbflow.workspace import cached

_SESSION_SCHEMA = (
    "vehicle_id string, heard_since timestamp, last_heard_at timestamp, readings bigint"
)


def start_silence_alerts(
    readings: DataFrame,
    folder: str,
    silence_seconds: int = 5 * MINUTE,
    lateness_seconds: int = MINUTE,
    interval: str | None = None,
) -> StreamJob:
    """Start a job that adds a row to ``alerts`` for each reporting session that times out.

    Batches only record partial sessions, so batch order and boundaries do not matter. Once the job
    has caught up, a session is closed if the latest reading overall is at least ``silence_seconds``
    plus ``lateness_seconds`` past its end. Other sessions stay ``open`` and are carried forward.
    Subsequent readings that lag by ``lateness_seconds`` or more go to the ``late`` table.
    """
    spark = readings.sparkSession
    arrivals = readings.filter(has_vehicle()).select(
        "reading_id", "vehicle_id", "ingest_time"
    )
    partials_table = AppendTable(spark, f"{folder}/heard", _SESSION_SCHEMA)
    sessions_table = AppendTable(
        spark, f"{folder}/spells", f"{_SESSION_SCHEMA}, ended boolean"
    )
    late_table = AppendTable(spark, f"{folder}/late", arrivals.schema)

    def read_open_sessions() -> DataFrame:
        return (
            sessions_table.read_batches(*sessions_table.batches()[-1:])
            .filter("NOT ended")
            .drop("ended")
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if not sessions_table.batches():
            partials_table.write(
                _build_partial_sessions(batch, silence_seconds), batch_id
            )
            return
        is_late = col("ingest_time") <= _cutoff_before_latest(
            read_open_sessions(), lateness_seconds
        )
        with cached(batch):
            late_table.write(batch.filter(is_late), batch_id)
            on_time = batch.filter(~is_late.eqNullSafe(True))
            partials_table.write(
                _build_partial_sessions(on_time, silence_seconds), batch_id
            )

    def update_sessions() -> None:
        last_merged_id = max(sessions_table.batches(), default=-1)
        if pending_ids := [
            batch_id
            for batch_id in partials_table.batches()
            if batch_id > last_merged_id
        ]:
            partial_sessions = partials_table.read_batches(*pending_ids).union(
                read_open_sessions()
            )
            cutoff = _cutoff_before_latest(
                partial_sessions, silence_seconds + lateness_seconds
            )
            merged = _merge_sessions(partial_sessions, silence_seconds)
            sessions_table.write(
                merged.withColumn("ended", col("last_heard_at") <= cutoff),
                pending_ids[-1],
            )

    results = {
        "alerts": lambda: sessions_table.read().filter("ended").drop("ended"),
        "open": read_open_sessions,
        "late": late_table.read,
    }
    start_query = partial(start_batches, arrivals, process_batch, folder)
    return StreamJob(
        [PeriodicQueryRunner(start_query, interval, update_sessions)], results
    )


def _build_partial_sessions(arrivals: DataFrame, silence_seconds: int) -> DataFrame:
    """Build one partial session per vehicle and time bucket; a bucket is too short for a timeout."""
    return arrivals.groupBy(
        "vehicle_id", floor_time("ingest_time", silence_seconds)
    ).agg(
        F.min("ingest_time").alias("heard_since"),
        F.max("ingest_time").alias("last_heard_at"),
        count("*").alias("readings"),
    )


def _merge_sessions(sessions: DataFrame, silence_seconds: int) -> DataFrame:
    """Merge each vehicle's sessions that overlap or are at most ``silence_seconds`` apart."""
    window = Window.partitionBy("vehicle_id").orderBy("heard_since")
    previous_end = F.max("last_heard_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (
        micros_between(previous_end, "heard_since")
        > silence_seconds * MICROS_PER_SECOND
    )
    with_session_id = sessions.withColumn("anew", is_new_session).withColumn(
        "spell", count_if("anew").over(window)
    )
    return with_session_id.groupBy("vehicle_id", "spell").agg(
        F.min("heard_since").alias("heard_since"),
        F.max("last_heard_at").alias("last_heard_at"),
        F.sum("readings").alias("readings"),
    )


def _cutoff_before_latest(sessions: DataFrame, seconds: int) -> Column:
    """Return the timestamp ``seconds`` before the latest reading in ``sessions``, or null if empty."""
    latest_micros = sessions.agg(F.max(unix_micros("last_heard_at"))).first()[0]
    return timestamp_micros(
        lit(latest_micros).cast("bigint") - seconds * MICROS_PER_SECOND
    )
