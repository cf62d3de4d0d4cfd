"""Vehicle tracks: each vehicle's readings in event-time order, one per timestamp.

A single ID can be shared by much of the fleet, and a track grows for as long as the vehicle
drives, so a track is never sorted in full. Deduplication uses an aggregation with a map-side
combine, and sorting happens within ten-minute *slices* of the track. Event times have one-second
resolution, so a slice has at most 600 points regardless of how many readings the ID has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lag,
    lead,
    lit,
    max_by,
    sequence,
    when,
)

from kerbflow.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    add_seconds,
    floor_time,
    micros_between,
)
from kerbflow.functions.values import all_not_null
from kerbflow.operators.filters import has_vehicle_and_time

SLICE_SECONDS = 10 * MINUTE


def slice_start(time_col: Column | str = "event_time") -> Column:
    return floor_time(time_col, SLICE_SECONDS)


def slices_between(start: Column | str, end: Column | str) -> Column:
    """Generate one ``slice_start`` row per slice from ``start`` to ``end``, inclusive."""
    step = expr(f"INTERVAL {SLICE_SECONDS} SECONDS")
    return explode(sequence(slice_start(start), slice_start(end), step)).alias(
        "slice_start"
    )


def track_points(readings: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Deduplicate by vehicle and ``event_time``, keeping the values of the highest ``reading_id``.

    Rows with the same ``reading_id`` are exact duplicates, so each column can be selected
    independently, which lets Spark use a hash aggregate instead of a sort aggregate.
    """
    return (
        readings.filter(has_vehicle_and_time())
        .groupBy("vehicle_id", "event_time")
        .agg(
            F.max("reading_id").alias("reading_id"),
            *(max_by(name, "reading_id").alias(name) for name in value_cols),
        )
    )


def with_previous_within_gap(
    points: DataFrame, value_cols: Sequence[str], max_gap_seconds: int
) -> DataFrame:
    """Add ``previous_time`` and ``previous_<value>`` from the previous point, if within the gap.

    Points near the end of a slice are replicated to the next slice, so a single pass covers every
    consecutive pair.
    """
    if not 0 <= max_gap_seconds <= SLICE_SECONDS:
        raise ValueError(
            f"the gap must be from 0 to {SLICE_SECONDS} s, not {max_gap_seconds}"
        )
    own_slice = slice_start()
    lookahead_slice = slice_start(add_seconds("event_time", max_gap_seconds))
    slices = when(own_slice == lookahead_slice, array(own_slice)).otherwise(
        array(own_slice, lookahead_slice)
    )
    sliced = points.withColumn("slice_start", explode(slices))
    window = Window.partitionBy("vehicle_id", "slice_start").orderBy("event_time")
    gap = micros_between(lag("event_time").over(window), "event_time")
    lagged = sliced.withColumns(
        _lag_columns(value_cols, window, gap <= max_gap_seconds * MICROS_PER_SECOND)
    )
    return lagged.filter(col("slice_start") == own_slice).drop("slice_start")


def with_previous(points: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Add ``previous_time`` and ``previous_<value>`` from the previous point, with no gap limit.

    Points with a null in ``value_cols`` are skipped as predecessors and get none themselves. The
    last point of each slice is replicated to the vehicle's next non-empty slice, which is found by
    sorting one row per slice. Replicas keep all columns, so Spark computes ``points`` only once.
    """
    sliced = points.withColumns(
        {"slice_start": slice_start(), "chained": all_not_null(*value_cols)}
    )
    replica_cols = [name for name in points.columns if name != "vehicle_id"]
    next_slice = lead("slice_start").over(
        Window.partitionBy("vehicle_id").orderBy("slice_start")
    )
    replicas = (
        sliced.filter("chained")
        .groupBy("vehicle_id", "slice_start", "chained")
        .agg(*(max_by(name, "event_time").alias(name) for name in replica_cols))
        .withColumns({"slice_start": next_slice, "lent": lit(True)})
        .filter(col("slice_start").isNotNull())
    )
    window = Window.partitionBy("vehicle_id", "slice_start", "chained").orderBy(
        "event_time"
    )
    return (
        sliced.withColumn("lent", lit(False))
        .unionByName(replicas)
        .withColumns(_lag_columns(value_cols, window, col("chained")))
        .filter(~col("lent"))
        .drop("slice_start", "chained", "lent")
    )


def _lag_columns(
    value_cols: Sequence[str], window: WindowSpec, condition: Column
) -> dict[str, Column]:
    sources = {
        "previous_time": "event_time",
        **{f"previous_{name}": name for name in value_cols},
    }
    return {
        name: when(condition, lag(source).over(window))
        for name, source in sources.items()
    }
