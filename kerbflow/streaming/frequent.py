"""Approximate the most frequent locations (heavy hitters) of an unbounded stream in fixed space.

Uses a Misra-Gries summary, merged as in Agarwal et al., "Mergeable Summaries" (2012): add a
batch's exact counts to the stored counters, keep the top ``num_counters``, and subtract the count
at rank ``num_counters`` from each. Every estimate then undercounts by at most
``total / num_counters``, regardless of arrival order.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from kerbflow.operators.locations import frequency_sort_order
from kerbflow.operators.ranking import top_n_overall
from kerbflow.schema import LOCATION
from kerbflow.sinks.tables import SnapshotTable
from kerbflow.streaming.jobs import StreamJob, start_batches
from kerbflow.workspace import cached


def start_frequent_locations(
    rounded_df: DataFrame,
    folder: str,
    share: float = 0.002,
    error: float = 0.00025,
    interval: str | None = None,
) -> StreamJob:
    """Maintain the ``frequent`` result: every location with at least ``share`` of all rows.

    ``freq`` undercounts by at most ``error * total``, and no location with a share below
    ``share - error`` is included. The ``summary`` result exposes the full state.
    """
    if not 0 < error < share <= 1:
        raise ValueError(
            f"need 0 < error < share <= 1, not error {error} and share {share}"
        )
    num_counters = math.ceil(1 / error)
    schema = "latitude double, longitude double, freq bigint, total bigint"
    summary_table = SnapshotTable(rounded_df.sparkSession, f"{folder}/summary", schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_df = summary_table.read(before=batch_id)
        incoming_df = batch_df.withColumns({"freq": lit(1), "arrived": lit(1)})
        aggs = [F.sum("freq").alias("freq"), count("arrived").alias("arrived")]
        union_df = previous_df.unionByName(incoming_df, allowMissingColumns=True)
        with cached(
            union_df.groupBy(*LOCATION).agg(*aggs, F.max("total").alias("total"))
        ) as counts:
            total = counts.agg(zeroifnull(F.max("total")) + F.sum("arrived")).first()[0]
            cutoff_freq = F.max(
                when(col("place") == num_counters, col("freq")).otherwise(0)
            )
            decremented_freq = col("freq") - cutoff_freq.over(Window.partitionBy())
            # Retain counters that reach zero so there is always a row to store the total.
            top_counts = top_n_overall(counts, frequency_sort_order(), num_counters)
            updated_cols = {
                "freq": decremented_freq,
                "total": lit(total).cast("bigint"),
            }
            summary_table.write(top_counts.withColumns(updated_cols), batch_id)

    def read_frequent() -> DataFrame:
        return summary_table.read().filter(
            col("freq") >= (share - error) * col("total")
        )

    query = start_batches(rounded_df.select(*LOCATION), process_batch, folder, interval)
    return StreamJob(
        [query], {"frequent": read_frequent, "summary": summary_table.read}
    )
