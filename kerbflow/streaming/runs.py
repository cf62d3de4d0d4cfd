"""Streaming detection of trips, visits, speeding episodes and stops, with unbounded lateness."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit

from kerbflow.functions.times import add_seconds
from kerbflow.operators.ranking import top_n_per_group
from kerbflow.operators.runs import (
    RunRule,
    build_run_fragments,
    merge_fragments,
    flag_run_members,
    select_run_output,
    to_sliced_points,
)
from kerbflow.operators.tracks import SLICE_SECONDS, slices_between
from kerbflow.sinks.tables import AppendTable, KeyedTable
from kerbflow.streaming.jobs import StreamJob, start_batches
from kerbflow.workspace import cached

_SLICE_KEY = ["vehicle_id", "slice_start"]
_RUN_KEY = ["vehicle_id", "started_at"]


def start_runs(
    readings: DataFrame, rule: RunRule, folder: str, interval: str | None = None
) -> StreamJob:
    """Incrementally maintain the ``runs`` table to match ``find_runs`` over all readings so far.

    A late or corrected reading can merge, split or end runs of any age, so points are appended to
    a table instead of held in executor state. Each batch rebuilds fragments only for the affected
    slices, and recomputes only the runs within the maximum gap of those slices. Runs that no longer
    exist are soft-deleted with the ``withdrawn`` flag.
    """
    spark = readings.sparkSession
    flagged = flag_run_members(readings, rule)
    points_df = to_sliced_points(flagged, rule)
    fragments_df = build_run_fragments(points_df, rule)
    runs_df = merge_fragments(fragments_df, rule).withColumn("withdrawn", lit(False))
    points_table = AppendTable(
        spark, f"{folder}/points", points_df.schema, "slice_start"
    )
    fragments_table = KeyedTable(
        spark, f"{folder}/fragments", fragments_df.schema, _SLICE_KEY, "slice_start"
    )
    runs_table = KeyedTable(spark, f"{folder}/runs", runs_df.schema, _RUN_KEY)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        points_table.write(to_sliced_points(batch, rule), batch_id)
        new_points = points_table.read_batches(batch_id)
        existing_points = points_table.lookup(
            new_points.select(*_SLICE_KEY).distinct(), _SLICE_KEY, before=batch_id
        )
        fragments_table.write(
            build_run_fragments(
                _deduplicate_points(new_points.union(existing_points)), rule
            ),
            batch_id,
        )
        new_fragments = fragments_table.read_batches(batch_id)
        if not runs_table.batches(before=batch_id):
            runs_table.write(
                merge_fragments(new_fragments, rule).withColumn(
                    "withdrawn", lit(False)
                ),
                batch_id,
            )
            return
        affected_slices = new_fragments.filter("opens_slice").select(*_SLICE_KEY)
        existing_runs = runs_table.lookup(
            affected_slices, ["vehicle_id"], before=batch_id
        ).filter("NOT withdrawn")
        with cached(
            _filter_runs_by_slices(existing_runs, affected_slices, rule)
        ) as stale_runs:
            runs_table.write(
                _recompute_runs(stale_runs, affected_slices, fragments_table, rule),
                batch_id,
            )

    query = start_batches(flagged, process_batch, folder, interval)
    results = {
        "runs": lambda: select_run_output(
            runs_table.read().filter("NOT withdrawn"), rule
        )
    }
    return StreamJob([query], results)


def _recompute_runs(
    stale_runs: DataFrame,
    affected_slices: DataFrame,
    fragments_table: KeyedTable,
    rule: RunRule,
) -> DataFrame:
    """Return the current runs near ``affected_slices``, plus tombstones for removed ``stale_runs``."""
    slice_start = col("slice_start")
    slice_bounds = {
        "started_at": slice_start,
        "ended_at": add_seconds(slice_start, SLICE_SECONDS),
    }
    time_ranges = stale_runs.unionByName(
        affected_slices.withColumns(slice_bounds), allowMissingColumns=True
    )
    lookup_keys = time_ranges.select("vehicle_id", _slices_within_gap(rule))
    new_runs = _filter_runs_by_slices(
        merge_fragments(fragments_table.lookup(lookup_keys, _SLICE_KEY), rule),
        affected_slices,
        rule,
    )
    updates = new_runs.withColumn("withdrawn", lit(False))
    updates = updates.unionByName(stale_runs.withColumn("withdrawn", lit(True)))
    return top_n_per_group(updates, _RUN_KEY, ["withdrawn"], 1)


def _filter_runs_by_slices(
    runs: DataFrame, slices: DataFrame, rule: RunRule
) -> DataFrame:
    exploded = runs.select("*", _slices_within_gap(rule))
    return exploded.join(slices, _SLICE_KEY, "left_semi").drop("slice_start").distinct()


def _slices_within_gap(rule: RunRule) -> Column:
    gap = rule.max_gap_seconds
    return slices_between(add_seconds("started_at", -gap), add_seconds("ended_at", gap))


def _deduplicate_points(points: DataFrame) -> DataFrame:
    """Keep the most recently delivered point per vehicle and event time across batches.

    Each batch has at most one such point, so slices are small. Fragment building reuses the shuffle and sort.
    """
    partitioned = points.repartition(*_SLICE_KEY)
    return top_n_per_group(
        partitioned, [*_SLICE_KEY, "event_time"], [desc("reading_id")], 1
    ).drop("place")
