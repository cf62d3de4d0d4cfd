"""Jobs that snapshot a result after every ``ingest_time`` period.

The stream is aggregated once into per-period summaries, from which the output rows are derived.
With time-ordered input the output is append-only; out-of-order input produces the same tables.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    greatest,
    isnotnull,
    lead,
    least,
    posexplode,
    row_number,
    struct,
    when,
)

from kerbflow.functions.speeds import SPEED_SUMMARY_SCHEMA, merge_summary_aggs
from kerbflow.functions.times import MINUTE, TEN_SECONDS, Windows, floor_time
from kerbflow.operators.locations import count_by_location, frequency_sort_order
from kerbflow.operators.ranking import top_n_per_group
from kerbflow.operators.speeds import speed_statistics, with_end_and_mean
from kerbflow.schema import LOCATION, WINDOW
from kerbflow.sinks.tables import KeyedTable
from kerbflow.streaming.jobs import StreamJob, start_batches

PERIOD_SECONDS = 30 * MINUTE

_GROUP = ["window_start", *LOCATION]
_COUNT_SCHEMA = "window_start timestamp, latitude double, longitude double, freq bigint"


def start_revision_log(
    readings: DataFrame,
    folder: str,
    windows: Windows = TEN_SECONDS,
    period_seconds: int = PERIOD_SECONDS,
    interval: str | None = None,
) -> StreamJob:
    """Log a revision of an ``event_time`` window's speed statistics for each period that changes it.

    The ``revisions`` result is the full log, numbered per window, with the period's start in
    ``batch_start``; ``current`` holds the latest revision of each window.
    """
    spark = readings.sparkSession
    key_cols = ["window_start", "batch_start"]
    schema = f"window_start timestamp, batch_start timestamp, {SPEED_SUMMARY_SCHEMA}"
    arrivals_table = KeyedTable(
        spark, f"{folder}/arrivals", schema, key_cols, "window_start"
    )
    schema = f"{WINDOW}, revision int, batch_start timestamp, mean_speed double, {SPEED_SUMMARY_SCHEMA}"
    revisions_table = KeyedTable(spark, f"{folder}/revisions", schema, key_cols)
    running_window = Window.partitionBy("window_start").orderBy("batch_start")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        summaries = speed_statistics(batch_df, ["batch_start"], windows, "event_time")
        arrivals_table.merge(
            summaries,
            batch_id,
            lambda df: df.groupBy(*key_cols).agg(*merge_summary_aggs()),
        )
        changed_windows = arrivals_table.read_batches(batch_id).groupBy("window_start")
        changed_windows = changed_windows.agg(
            F.min("batch_start").alias("first_changed")
        )
        totals = arrivals_table.lookup(changed_windows, ["window_start"]).select(
            *key_cols,
            row_number().over(running_window).alias("revision"),
            *merge_summary_aggs(running_window),
        )
        revisions = totals.join(changed_windows, "window_start").filter(
            "batch_start >= first_changed"
        )
        revisions_table.write(with_end_and_mean(revisions, windows), batch_id)

    def read_revisions() -> DataFrame:
        return revisions_table.read().withColumn(
            "is_current", lead("revision").over(running_window).isNull()
        )

    period_start = floor_time("ingest_time", period_seconds).alias("batch_start")
    speeds = readings.select(period_start, "event_time", "speed_kmh")
    query = start_batches(speeds, process_batch, folder, interval)
    results = {
        "revisions": read_revisions,
        "current": lambda: read_revisions().filter("is_current"),
    }
    return StreamJob([query], results)


def start_leader_history(
    rounded_df: DataFrame,
    folder: str,
    seconds: int = 10,
    top_n: int = 5,
    period_seconds: int = PERIOD_SECONDS,
    interval: str | None = None,
) -> StreamJob:
    """Maintain the ``history`` table with the top N (window, location) groups as of each period."""
    if period_seconds % seconds:
        raise ValueError(
            f"a period of {period_seconds} s is no multiple of {seconds} s"
        )
    spark = rounded_df.sparkSession
    windows = Windows(seconds)
    counts_table = KeyedTable(
        spark, f"{folder}/counts", _COUNT_SCHEMA, _GROUP, "window_start"
    )
    schema = f"batch_start timestamp, {_COUNT_SCHEMA}"
    top_n_table = KeyedTable(spark, f"{folder}/period_leaders", schema, ["batch_start"])
    schema = f"batch_start timestamp, place int, {WINDOW}, {_COUNT_SCHEMA.partition(', ')[2]}"
    history_table = KeyedTable(
        spark, f"{folder}/history", schema, ["batch_start", "place"]
    )

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*_GROUP).agg(F.sum("freq").alias("freq"))

    def get_period_top_n(counts: DataFrame) -> DataFrame:
        with_period = counts.withColumn(
            "batch_start", floor_time("window_start", period_seconds)
        )
        return top_n_per_group(
            with_period, ["batch_start"], frequency_sort_order("window_start"), top_n
        )

    def merge_top_n(candidates: DataFrame) -> DataFrame:
        """Re-rank the previous top N and the changed groups, which suffices as counts only grow."""
        return get_period_top_n(
            candidates.groupBy(*_GROUP).agg(F.max("freq").alias("freq"))
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_table.merge(
            count_by_location(batch_df, windows=windows), batch_id, sum_counts
        )
        top_n_table.merge(
            get_period_top_n(counts_table.read_batches(batch_id)), batch_id, merge_top_n
        )
        rankings = _cumulative_top_n(top_n_table.read(), top_n).withColumn(
            "window_end", windows.end()
        )
        changes = rankings.select(*history_table.schema.names).subtract(
            history_table.read(before=batch_id)
        )
        history_table.write(changes, batch_id)

    query = start_batches(
        rounded_df.select("ingest_time", *LOCATION), process_batch, folder, interval
    )
    return StreamJob([query], {"history": history_table.read})


def _cumulative_top_n(period_top_df: DataFrame, top_n: int) -> DataFrame:
    """Compute the cumulative top N groups as of each period, using only the per-period top N.

    At each rank, a candidate is compared with the incumbent. The better one takes the rank and the
    other becomes the candidate for the next rank.
    """
    window_spec = Window.orderBy("batch_start", *_GROUP)
    sort_key = struct((-col("freq")).alias("lack"), *_GROUP)
    df = period_top_df.withColumn("trying", sort_key)
    rank_cols = [f"place_{n}" for n in range(top_n)]
    for name in rank_cols:
        incumbent = F.min("trying").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        next_candidate = when(isnotnull("holder"), greatest("holder", "trying"))
        updated_cols = {name: least("holder", "trying"), "trying": next_candidate}
        df = df.withColumn("holder", incumbent).withColumns(updated_cols)
    top_groups = array_compact(array(*map(F.min, rank_cols)))
    rankings = df.groupBy("batch_start").agg(top_groups.alias("top"))
    return rankings.select("batch_start", posexplode("top")).selectExpr(
        "batch_start",
        "pos + 1 AS place",
        "-col.lack AS freq",
        *(f"col.{name}" for name in _GROUP),
    )
