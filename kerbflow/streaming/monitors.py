"""The area and vehicle monitors. Each reads the topic once and maintains two result tables."""

import math
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
)

from kerbflow.box import Bounds, Box
from kerbflow.functions.times import MICROS_PER_SECOND
from kerbflow.operators.filters import SPEED_CAP_KMH, has_position, within_speed_cap
from kerbflow.schema import LOCATION
from kerbflow.sinks.listeners import Listener
from kerbflow.sinks.plain import PlainTable
from kerbflow.sinks.tables import AppendTable, KeyedTable
from kerbflow.sources.messages import complete_records, parse_messages
from kerbflow.sources.topics import Topic
from kerbflow.streaming.closings import MIN_INSTANT, WindowCloseLog
from kerbflow.streaming.jobs import StreamJob, start_batches
from kerbflow.streaming.passes import PeriodicQueryRunner
from kerbflow.streaming.results import (
    GROUP_COLUMNS,
    GROUP_KEY,
    MERGE_COLUMNS,
    BusiestLocations,
    Result,
    SpeedStatistics,
    VehicleTopLocations,
    explode_to_groups,
    merge_groups,
    summarize_groups,
)
from kerbflow.workspace import cached, checkpointed, claim_folder

AREA_FIELDS = (*LOCATION, "speed_kmh")

# Per-row processing time. ``current_timestamp`` is constant across a whole batch.
_PROCESSING_TIME = (
    "timestamp_millis(bigint(reflect('java.lang.System', 'currentTimeMillis')))"
)


@dataclass(frozen=True)
class MonitorOptions:
    """Runtime options for a monitor.

    interval: the trigger interval; if unset, process all available data and stop.
    only_new: skip messages that were in the topic before the monitor first started.
    wall_clock: assign records to windows by processing time instead of ``ingest_time``.
    lateness_seconds: the allowed lateness. Whenever the monitor catches up, close windows that
        ended at least this long before the latest record. Further records for those windows go to
        the ``late`` table. If unset, no record is considered late.
    closed_windows_only: write each window once, when it closes, instead of on every update. With
        ``wall_clock``, a window closes when its end time passes or a run without an interval ends.
    final: no more input is expected, so close the remaining windows too.
    serve_to: a folder in which to maintain a ``PlainTable`` copy of each table.
    listeners: additional sinks for each batch's output rows.
    """

    interval: str | None = None
    only_new: bool = False
    wall_clock: bool = False
    lateness_seconds: int | None = None
    closed_windows_only: bool = False
    final: bool = False
    serve_to: str | None = None
    listeners: Sequence[Listener] = ()

    def __post_init__(self):
        if self.lateness_seconds is None:
            if self.closed_windows_only and not self.wall_clock:
                raise ValueError(
                    "windows close only with a lateness or on the wall clock"
                )
        elif self.wall_clock:
            raise ValueError(
                "on the wall clock nothing is late, so it takes no lateness"
            )
        elif self.lateness_seconds < 0:
            raise ValueError(
                f"the lateness cannot be negative: {self.lateness_seconds}"
            )
        if self.final and self.interval:
            raise ValueError("a final run ends with its input, so it takes no interval")


def area_records(messages: DataFrame, ceiling: float = SPEED_CAP_KMH) -> DataFrame:
    """Return the area monitor's input: records with a position and a speed within ``ceiling``."""
    records = parse_messages(messages, AREA_FIELDS).drop(
        "payload", "readable", "missing_field"
    )
    return records.filter(has_position() & within_speed_cap(ceiling))


def area_results(box: Box | None = None) -> list[Result]:
    """Define the area results: 10-second speed statistics and the five busiest locations.

    ``box`` filters only the speed statistics.
    """
    return [SpeedStatistics(box=box), BusiestLocations()]


def vehicle_results(box: Box | None = None) -> list[Result]:
    """Define the per-vehicle results: 10-second speed statistics and 30-second top locations.

    ``box`` filters only the speed statistics.
    """
    return [SpeedStatistics(per_vehicle=True, box=box), VehicleTopLocations()]


def start_area_monitor(
    spark: SparkSession,
    topic: Topic,
    folder: str,
    bounds: Bounds,
    options: MonitorOptions = MonitorOptions(),
) -> StreamJob:
    """Maintain ``statistics`` and ``top_locations`` in ``folder``; see ``area_results``."""
    results = area_results(Box.of(bounds))
    records = area_records(topic.subscribe(spark, folder, options.only_new))
    return start_results(records, results, folder, options)


def start_vehicle_monitor(
    spark: SparkSession,
    topic: Topic,
    folder: str,
    bounds: Bounds | None = None,
    options: MonitorOptions = MonitorOptions(),
) -> StreamJob:
    """Maintain ``statistics`` and ``top_locations`` in ``folder``; see ``vehicle_results``."""
    results = vehicle_results(None if bounds is None else Box.of(bounds))
    records = complete_records(topic.subscribe(spark, folder, options.only_new))
    return start_results(records, results, folder, options)


def start_results(
    records: DataFrame,
    results: Sequence[Result],
    folder: str,
    options: MonitorOptions = MonitorOptions(),
) -> StreamJob:
    """Maintain one table per result from a stream of records, all of which must have a speed.

    Executors are stateless: each batch is merged into stored aggregates, so memory does not grow
    over time and the tables do not depend on batch boundaries. The job also exposes ``late`` and,
    for each table, an ``open_<name>`` result with the windows that are still open.

    Restarting in the same ``folder`` resumes from the checkpoint. A restart with different
    results, time semantics, allowed lateness or output mode is rejected.
    """
    tables = _open_tables(records.sparkSession, results, folder)
    config = (options.wall_clock, options.lateness_seconds, options.closed_windows_only)
    config = "{}, wall clock {}, lateness {}, closed windows only {}".format(
        list(results), *config
    )
    claim_folder(records.sparkSession, folder, config)

    monitor = _Monitor(records, tables, folder, options)
    start = partial(start_batches, records, monitor.store, folder)
    if options.lateness_seconds is None and not options.closed_windows_only:
        return StreamJob([start(options.interval)], monitor.readers())
    return StreamJob(
        [PeriodicQueryRunner(start, options.interval, monitor.caught_up)],
        monitor.readers(),
    )


def read_results(
    spark: SparkSession, results: Sequence[Result], folder: str
) -> dict[str, DataFrame]:
    """Read the result tables of the monitor in ``folder``, whether or not it is running."""
    tables = _open_tables(spark, results, folder)
    return {
        result.name: table.read().drop(*MERGE_COLUMNS)
        for result, table in tables.items()
    }


class _Monitor:
    def __init__(
        self,
        records: DataFrame,
        tables: dict[Result, AppendTable],
        folder: str,
        options: MonitorOptions,
    ):
        spark = records.sparkSession
        self._tables, self._options = tables, options
        self._groups = KeyedTable(
            spark, f"{folder}/groups", GROUP_COLUMNS, GROUP_KEY, "window_end"
        )
        exploded_df = explode_to_groups(records, list(tables), "ingest_time")
        self._late = AppendTable(spark, f"{folder}/late", exploded_df.schema)
        served_results = tables if options.serve_to else ()
        self._served = {
            r: PlainTable(spark, f"{options.serve_to}/{r.name}") for r in served_results
        }
        self._closings = WindowCloseLog(spark, f"{folder}/closings", self._write_closed)

    def readers(self) -> dict[str, Callable[[], DataFrame]]:
        table_readers = {
            result.name: table.read for result, table in self._tables.items()
        }
        open_window_readers = {
            f"open_{r.name}": partial(self._open_rows, r) for r in self._tables
        }
        return {**table_readers, **open_window_readers, "late": self._late.read}

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        results = list(self._tables)
        watermark = _timestamp_literal(self._closings.until)
        if self._options.wall_clock:
            # Checkpoint the timestamps, or a retried task would assign its rows to other windows.
            now = greatest(expr(_PROCESSING_TIME), watermark)
            timestamped_df = checkpointed(batch_df.withColumn("processed_at", now))
            self._count(
                explode_to_groups(timestamped_df, results, "processed_at"), batch_id
            )
        elif self._closings.until == MIN_INSTANT:
            self._count(explode_to_groups(batch_df, results, "ingest_time"), batch_id)
        else:
            with cached(batch_df):
                exploded_df = explode_to_groups(batch_df, results, "ingest_time")
                self._late.write(
                    exploded_df.filter(col("window_end") <= watermark), batch_id
                )
                self._count(exploded_df.filter(col("window_end") > watermark), batch_id)

    def caught_up(self) -> None:
        options = self._options
        max_aggs = (F.max(unix_micros(name)) for name in ("newest", "window_end"))
        if options.wall_clock and options.interval:
            self._close(int(time.time() * MICROS_PER_SECOND))
            return
        max_time, max_window_end = (
            self._groups_after(self._closings.until).agg(*max_aggs).first()
        )
        if max_time is not None:
            close_all = options.final or options.wall_clock
            self._close(
                max_window_end
                if close_all
                else max_time - options.lateness_seconds * MICROS_PER_SECOND
            )

    def _count(self, exploded_df: DataFrame, batch_id: int) -> None:
        self._groups.merge(summarize_groups(exploded_df), batch_id, merge_groups)
        if not self._options.closed_windows_only:
            self._write(self._groups.read_batches(batch_id), batch_id)
        elif self._options.wall_clock:
            self._close(int(time.time() * MICROS_PER_SECOND))

    def _close(self, cutoff_micros: int) -> None:
        step = (
            math.gcd(*(result.windows.slide for result in self._tables))
            * MICROS_PER_SECOND
        )
        self._closings.close(cutoff_micros // step * step)

    def _write_closed(self, close_id: int, since: int, until: int) -> None:
        closed_groups = self._groups_after(since).filter(
            col("window_end") <= _timestamp_literal(until)
        )
        if self._options.closed_windows_only and not closed_groups.isEmpty():
            self._write(closed_groups, close_id)

    def _write(self, changed_groups: DataFrame, batch_id: int) -> None:
        for result, table in self._tables.items():
            result.store(table, result.share_of(changed_groups), batch_id)
        for result, serving_table in self._served.items():
            result.serve(self._tables[result], batch_id, serving_table)
        for listener in self._options.listeners:
            for result, table in self._tables.items():
                listener(
                    result.name,
                    table.read_batches(batch_id).drop(*MERGE_COLUMNS),
                    batch_id,
                )

    def _open_rows(self, result: Result) -> DataFrame:
        return result.rows(result.share_of(self._groups_after(self._closings.until)))

    def _groups_after(self, cutoff_micros: int) -> DataFrame:
        """Return groups whose windows end after the cutoff, counting all their records as added."""
        groups = self._groups.read().filter(
            col("window_end") > _timestamp_literal(cutoff_micros)
        )
        return groups.withColumn("added", col("count_speed"))


def _timestamp_literal(micros: int) -> Column:
    return timestamp_micros(lit(micros))


def _open_tables(
    spark: SparkSession, results: Sequence[Result], folder: str
) -> dict[Result, AppendTable]:
    if len({result.name for result in results}) < len(results):
        raise ValueError("every result needs a name of its own")
    return {
        result: result.open_table(spark, f"{folder}/{result.name}")
        for result in results
    }
