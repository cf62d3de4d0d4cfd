"""Monitor all boxes in a single streaming job instead of running one area monitor per box."""

from functools import partial

from pyspark.sql import DataFrame

from kerbflow.functions.speeds import SPEED_SUMMARY_SCHEMA, merge_summary_aggs
from kerbflow.functions.times import Windows
from kerbflow.operators.areas import box_speed_statistics
from kerbflow.operators.speeds import with_end_and_mean
from kerbflow.sinks.tables import AppendTable, KeyedTable
from kerbflow.streaming.jobs import StreamJob, start_merging
from kerbflow.streaming.monitors import area_records


def start_box_statistics(
    messages: DataFrame,
    boxes: DataFrame,
    folder: str,
    seconds: int = 10,
    interval: str | None = None,
) -> StreamJob:
    """Start a job that aggregates message speeds per box and window into ``statistics``.

    ``boxes`` is a static table; new boxes take effect the next time the job starts.
    A restart fails if a box's bounds have changed, since its windows would mix two areas.
    """
    _record_bounds(
        boxes.select("box_id", "lat_min", "lat_max", "lon_min", "lon_max"), folder
    )
    windows = Windows(seconds)
    key = ["box_id", "window_start"]
    schema = f"box_id bigint, window_start timestamp, {SPEED_SUMMARY_SCHEMA}"
    table = KeyedTable(
        messages.sparkSession, f"{folder}/statistics", schema, key, "window_start"
    )
    summarize = partial(box_speed_statistics, boxes=boxes, windows=windows)
    records = area_records(messages)
    query = start_merging(
        records, summarize, table, merge_summary_aggs(), folder, interval
    )
    return StreamJob(
        [query], {"statistics": lambda: with_end_and_mean(table.read(), windows)}
    )


def _record_bounds(bounds: DataFrame, folder: str) -> None:
    bounds_table = AppendTable(bounds.sparkSession, f"{folder}/boxes", bounds.schema)
    new_bounds = bounds.subtract(bounds_table.read())
    if conflict := new_bounds.join(bounds_table.read(), "box_id", "left_semi").first():
        raise ValueError(
            f"{folder} was set up differently: box {conflict.box_id} had other bounds"
        )
    bounds_table.write(new_bounds)
