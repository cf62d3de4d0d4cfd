"""Sessionize vehicle tracks into runs: trips, area visits, speeding episodes and stops.

A run is a maximal sequence of consecutive points that all meet a condition, with no time gap
above a threshold. Runs are detected in two stages so that no task sorts an entire track:
``build_run_fragments`` finds partial runs within each slice, and ``merge_fragments`` merges those
at slice boundaries (at most two per slice). A late reading affects only one slice's fragments,
which lets ``streaming.runs`` update runs incrementally.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    when,
)

from kerbflow.box import Box
from kerbflow.functions.grid import round_half_away
from kerbflow.functions.times import MICROS_PER_SECOND, micros_between
from kerbflow.operators.filters import (
    SPEED_CAP_KMH,
    STANDSTILL_KMH,
    has_position,
    has_speed,
    has_vehicle_and_time,
)
from kerbflow.operators.tracks import slice_start, track_points
from kerbflow.schema import LOCATION

TRIP_GAP_SECONDS = 60


@dataclass(frozen=True, eq=False)
class RunRule:
    """Configuration for detecting, aggregating and reporting runs.

    ``usable`` filters the readings that form the track, and ``member`` selects the points that
    belong to runs. Each column in ``values`` is aggregated by each of ``measures`` (first, last,
    min, max or sum), producing columns such as ``max_speed_kmh``. ``report`` selects the output
    columns and ``reported`` filters the output rows. Both can reference those aggregates as well
    as ``started_at``, ``ended_at``, ``readings`` and ``next_at``, the time of the first point
    after the run if it is within ``max_gap_seconds``.
    """

    usable: Column
    member: Column
    max_gap_seconds: int
    report: Sequence[Column | str]
    reported: Column | None = None
    values: Sequence[str] = ()
    measures: Sequence[str] = ()


def trips(max_gap_seconds: int = TRIP_GAP_SECONDS) -> RunRule:
    """Build a rule that splits tracks into trips at inactivity gaps and reports speed stats."""
    time_cols = [
        col("started_at").alias("trip_start"),
        col("ended_at").alias("trip_end"),
    ]
    return RunRule(
        usable=has_speed(),
        values=["speed_kmh"],
        measures=["min", "max", "sum"],
        member=lit(True),
        max_gap_seconds=max_gap_seconds,
        report=[
            *time_cols,
            col("min_speed_kmh").alias("min_speed"),
            *_speed_stat_columns(),
        ],
    )


def visits(box: Box, max_gap_seconds: int = 60) -> RunRule:
    """Build a rule for visits to ``box``. ``left_at`` is null if reporting stopped inside it."""
    return RunRule(
        usable=has_position(),
        member=box.holds(),
        max_gap_seconds=max_gap_seconds,
        report=[
            col("started_at").alias("entered_at"),
            col("ended_at").alias("last_inside_at"),
            col("next_at").alias("left_at"),
            "readings",
        ],
    )


def speeding(limit: float = SPEED_CAP_KMH, max_gap_seconds: int = 10) -> RunRule:
    """Build a rule for continuous periods with a speed above ``limit``."""
    return RunRule(
        usable=has_speed(),
        values=["speed_kmh"],
        measures=["max", "sum"],
        member=col("speed_kmh") > limit,
        max_gap_seconds=max_gap_seconds,
        report=["started_at", "ended_at", *_speed_stat_columns()],
    )


def stops(min_seconds: int = 30, max_gap_seconds: int = 10) -> RunRule:
    """Build a rule for stops of at least ``min_seconds``, reported at their first fine location."""
    location_cols = [round_half_away(f"first_{name}").alias(name) for name in LOCATION]
    return RunRule(
        usable=has_position() & has_speed() & (col("speed_kmh") >= 0),
        values=LOCATION,
        measures=["first"],
        member=col("speed_kmh") < STANDSTILL_KMH,
        max_gap_seconds=max_gap_seconds,
        report=["started_at", "ended_at", "readings", *location_cols],
        reported=micros_between("started_at", "ended_at")
        >= min_seconds * MICROS_PER_SECOND,
    )


def find_runs(readings: DataFrame, rule: RunRule) -> DataFrame:
    """Return one row per run in batch ``readings``, with ``vehicle_id`` and the rule's output."""
    points = to_sliced_points(flag_run_members(readings, rule), rule)
    return select_run_output(
        merge_fragments(build_run_fragments(points, rule), rule), rule
    )


def flag_run_members(readings: DataFrame, rule: RunRule) -> DataFrame:
    """Filter to usable readings and select their keys, a ``member`` flag and the rule's values."""
    usable = readings.filter(has_vehicle_and_time() & rule.usable)
    is_member = rule.member.alias("member")
    return usable.select(
        "vehicle_id", "event_time", "reading_id", is_member, *rule.values
    )


def to_sliced_points(flagged: DataFrame, rule: RunRule) -> DataFrame:
    """Deduplicate the output of ``flag_run_members`` into track points and add ``slice_start``."""
    return track_points(flagged, ["member", *rule.values]).withColumn(
        "slice_start", slice_start()
    )


def build_run_fragments(points: DataFrame, rule: RunRule) -> DataFrame:
    """Aggregate points into run fragments within each slice.

    Non-member fragments at a slice boundary are also kept, because they separate the runs on
    either side. Every non-empty slice therefore has at least one fragment.
    """
    point_window = Window.partitionBy("vehicle_id", "slice_start").orderBy("event_time")
    is_continuation = _continues_run("event_time", "event_time", point_window, rule)
    measure_aggs = [
        _measure_aggregate(measure, name, "event_time").alias(f"{measure}_{name}")
        for measure, name in product(rule.measures, rule.values)
    ]
    fragments = (
        points.withColumn("number", _run_number(is_continuation, point_window))
        .groupBy("vehicle_id", "slice_start", "number", "member")
        .agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            count("*").alias("readings"),
            *measure_aggs,
        )
    )
    fragment_window = Window.partitionBy("vehicle_id", "slice_start").orderBy("number")
    annotated = fragments.withColumns(
        {
            "opens_slice": col("number") == 1,
            "next_at": lead("started_at").over(fragment_window),
        }
    )
    return annotated.filter(col("member") | _is_at_slice_boundary()).drop("number")


def merge_fragments(fragments: DataFrame, rule: RunRule) -> DataFrame:
    """Merge fragments into runs. Interior ones are already complete and partitioned separately."""
    window = Window.partitionBy("vehicle_id", "inside_slice").orderBy("started_at")
    is_continuation = col("opens_slice") & _continues_run(
        "ended_at", "started_at", window, rule
    )
    measure_aggs = [
        _measure_aggregate(measure, f"{measure}_{name}", "started_at").alias(
            f"{measure}_{name}"
        )
        for measure, name in product(rule.measures, rule.values)
    ]
    next_at = coalesce("next_at", lead("started_at").over(window))
    runs = (
        fragments.withColumn(
            "inside_slice", when(~_is_at_slice_boundary(), col("slice_start"))
        )
        .withColumns(
            {"number": _run_number(is_continuation, window), "next_at": next_at}
        )
        .filter("member")
        .groupBy("vehicle_id", "inside_slice", "number")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            max_by("next_at", "started_at").alias("next_at"),
            F.sum("readings").alias("readings"),
            *measure_aggs,
        )
    )
    within_gap = (
        micros_between("ended_at", "next_at")
        <= rule.max_gap_seconds * MICROS_PER_SECOND
    )
    runs = runs.withColumn("next_at", when(within_gap, col("next_at")))
    return runs.drop("inside_slice", "number")


def select_run_output(runs: DataFrame, rule: RunRule) -> DataFrame:
    """Apply the rule's output filter and projection to merged ``runs``."""
    if rule.reported is not None:
        runs = runs.filter(rule.reported)
    return runs.select("vehicle_id", *rule.report)


def _measure_aggregate(measure: str, value_col: str, time_col: str) -> Column:
    """Return a mergeable aggregate that applies to both points and its own partial results."""
    if measure in ("first", "last"):
        return (min_by if measure == "first" else max_by)(value_col, time_col)
    return {"min": F.min, "max": F.max, "sum": F.sum}[measure](value_col)


def _continues_run(
    end_col: str, start_col: str, window: WindowSpec, rule: RunRule
) -> Column:
    """Return whether a row continues the previous row's run, or null for the first row."""
    same_membership = lag("member").over(window) == col("member")
    gap = micros_between(lag(end_col).over(window), start_col)
    return same_membership & (gap <= rule.max_gap_seconds * MICROS_PER_SECOND)


def _run_number(is_continuation: Column, window: WindowSpec) -> Column:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(when(is_continuation, 0).otherwise(1)).over(cumulative_window)


def _is_at_slice_boundary() -> Column:
    return col("opens_slice") | col("next_at").isNull()


def _speed_stat_columns() -> list[Column]:
    return [
        col("max_speed_kmh").alias("max_speed"),
        (col("sum_speed_kmh") / col("readings")).alias("mean_speed"),
        col("readings").alias("count_speed"),
    ]
