"""Job definitions for ``kerbflow stream`` and ``kerbflow load``.

Unlike named queries, which start from scratch, these jobs resume from the state stored in a
user-specified folder.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from kerbflow.box import Box
from kerbflow.loads.archive import Archive
from kerbflow.loads.backfill import backfill_area_monitor, backfill_vehicle_monitor
from kerbflow.loads.extracts import extract_area
from kerbflow.loads.hourly import HourlyStatistics
from kerbflow.loads.landing import land_messages, load_exports
from kerbflow.operators import runs
from kerbflow.operators.locations import snap_to_fine_grid
from kerbflow.schema import EXPORT_LINES, MESSAGES, READINGS
from kerbflow.streaming.boxes import start_box_statistics
from kerbflow.streaming.deduplication import start_deduplication
from kerbflow.streaming.feed import (
    start_health_table,
    start_quarantine,
    start_record_table,
)
from kerbflow.streaming.fleet import start_last_positions, start_latest_statistics
from kerbflow.streaming.frequent import start_frequent_locations
from kerbflow.streaming.jobs import StreamJob
from kerbflow.streaming.lateness import start_area_deadline, start_vehicle_deadline
from kerbflow.streaming.runs import start_runs
from kerbflow.streaming.silences import start_silence_alerts

Tables = dict[str, DataFrame]


@dataclass(frozen=True)
class Command:
    """A job and the inputs it requires from the CLI.

    ``run`` takes a DataFrame with the schema ``reads``, plus keyword arguments: ``folder`` and the
    one named by ``needs`` (a ``box`` or a table of ``boxes``). Streaming jobs also take
    ``interval`` and return a ``StreamJob``. Batch loads return their tables keyed by name.
    """

    purpose: str
    reads: str
    run: Callable[..., StreamJob | Tables]
    needs: str | None = None


def _make_run_stream_starter(
    rule_factory: Callable[..., runs.RunRule],
) -> Callable[..., StreamJob]:
    def start(
        readings: DataFrame, folder: str, interval: str | None, **area_kwargs: Box
    ) -> StreamJob:
        return start_runs(readings, rule_factory(**area_kwargs), folder, interval)

    return start


def _start_frequent_locations(
    readings: DataFrame, folder: str, interval: str | None
) -> StreamJob:
    return start_frequent_locations(
        snap_to_fine_grid(readings), folder, interval=interval
    )


STREAMS = {
    "records": Command("append every complete record", MESSAGES, start_record_table),
    "quarantine": Command(
        "append every other message, with a reason", MESSAGES, start_quarantine
    ),
    "health": Command("count usable messages per minute", MESSAGES, start_health_table),
    "box-statistics": Command(
        "speeds in all boxes", MESSAGES, start_box_statistics, "boxes"
    ),
    "area-deadline": Command(
        "speeds in a box, with late messages set aside",
        MESSAGES,
        start_area_deadline,
        "box",
    ),
    "vehicle-deadline": Command(
        "speeds per vehicle, with late readings set aside",
        READINGS,
        start_vehicle_deadline,
    ),
    "deduplication": Command("undo resends and replays", READINGS, start_deduplication),
    "positions": Command(
        "where each vehicle was last seen", READINGS, start_last_positions
    ),
    "latest-statistics": Command(
        "each vehicle's newest speeds", READINGS, start_latest_statistics
    ),
    "silences": Command(
        "alert when a vehicle stops reporting", READINGS, start_silence_alerts
    ),
    "frequent-locations": Command(
        "the busiest places of all time", READINGS, _start_frequent_locations
    ),
    "trips": Command(
        "cut tracks into trips", READINGS, _make_run_stream_starter(runs.trips)
    ),
    "visits": Command(
        "stays inside a box", READINGS, _make_run_stream_starter(runs.visits), "box"
    ),
    "speeding": Command(
        "spells above the speed ceiling",
        READINGS,
        _make_run_stream_starter(runs.speeding),
    ),
    "stops": Command(
        "where and how long vehicles stood",
        READINGS,
        _make_run_stream_starter(runs.stops),
    ),
}


def _land_messages(messages: DataFrame, folder: str) -> Tables:
    return {"messages": land_messages(messages, folder)}


def _load_exports(lines: DataFrame, folder: str) -> Tables:
    return {"exports": load_exports(lines, folder)}


def _extract_area(readings: DataFrame, folder: str, box: Box) -> Tables:
    return {"extract": extract_area(readings, box, folder)}


def _load_hourly_statistics(readings: DataFrame, folder: str) -> Tables:
    statistics = HourlyStatistics(readings.sparkSession, folder)
    statistics.catch_up(readings)
    return {"statistics": statistics.read()}


def _archive_readings(readings: DataFrame, folder: str) -> Tables:
    archive = Archive(readings.sparkSession, folder)
    archive.store_readings(readings)
    return {"archive": archive.read()}


def _archive_exports(lines: DataFrame, folder: str) -> Tables:
    archive = Archive(lines.sparkSession, folder)
    archive.merge_exports(lines)
    return {"archive": archive.read()}


LOADS = {
    "messages": Command("land new messages as typed rows", MESSAGES, _land_messages),
    "exports": Command(
        "load CSV files, replacing earlier loads", EXPORT_LINES, _load_exports
    ),
    "extract": Command(
        "cut out the readings inside a box", READINGS, _extract_area, "box"
    ),
    "hourly-statistics": Command(
        "merge what is not yet loaded", READINGS, _load_hourly_statistics
    ),
    "archive-readings": Command(
        "upsert readings into the archive", READINGS, _archive_readings
    ),
    "archive-exports": Command(
        "correct the archive from exports", EXPORT_LINES, _archive_exports
    ),
    "area-backfill": Command(
        "the area monitor's tables from exports",
        EXPORT_LINES,
        backfill_area_monitor,
        "box",
    ),
    "vehicle-backfill": Command(
        "the vehicle monitor's tables from exports",
        EXPORT_LINES,
        backfill_vehicle_monitor,
    ),
}
