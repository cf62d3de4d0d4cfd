"""Process messages in offset order without sorting an entire topic partition in one task."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, greatest, lit, shiftright

from kerbflow.functions.times import add_seconds, floor_time, seconds_between
from kerbflow.operators.joins import join_lookup

# Messages are sorted within blocks of 2**16 consecutive offsets.
BLOCK_BITS = 16

_BLOCK_KEY = ["topic_partition", "block"]


def with_preceding_message_stats(messages: DataFrame) -> DataFrame:
    """Add the previous offset and ingest-time high watermark within each topic partition.

    ``previous_offset`` is the next lower offset and ``newest_earlier`` is the maximum
    ``ingest_time`` at any lower offset. Both are null for a partition's first message. A first
    pass, which reads only the three envelope columns, computes the values carried into each block.
    """
    bucketed = messages.withColumn("block", shiftright("topic_offset", BLOCK_BITS))
    block_maxima = bucketed.groupBy(*_BLOCK_KEY).agg(*_high_watermark_aggs())
    prior_blocks = _preceding_rows_frame(
        Window.partitionBy("topic_partition").orderBy("block")
    )
    carryover = block_maxima.select(
        *_BLOCK_KEY,
        F.max("topic_offset").over(prior_blocks).alias("previous_offset"),
        F.max("ingest_time").over(prior_blocks).alias("newest_earlier"),
    )
    prior_rows = _preceding_rows_frame(
        Window.partitionBy(*_BLOCK_KEY).orderBy("topic_offset")
    )
    stat_cols = {
        "previous_offset": greatest(
            "previous_offset", F.max("topic_offset").over(prior_rows)
        ),
        "newest_earlier": greatest(
            "newest_earlier", F.max("ingest_time").over(prior_rows)
        ),
    }
    return (
        join_lookup(bucketed, carryover, _BLOCK_KEY)
        .withColumns(stat_cols)
        .drop("block")
    )


def current_and_closed_window(seconds: int, grace_seconds: int) -> list[Column]:
    """Return the starts of a message's window and the latest window its ``ingest_time`` closes."""
    last_closed = floor_time(
        add_seconds("ingest_time", -seconds - grace_seconds), seconds
    )
    return [
        floor_time("ingest_time", seconds).alias("window_start"),
        last_closed.alias("closes"),
    ]


def find_closing_offsets(first_messages: DataFrame, **offsets: Column) -> DataFrame:
    """Return the minimum closing ``offsets`` per ``topic_partition`` and ``window_start``.

    ``first_messages`` holds the first message for each value of ``current_and_closed_window``. A
    message that closes a window also closes all earlier ones. Offsets are null for open windows.
    """
    closing_offsets = first_messages.select(
        "topic_partition",
        col("closes").alias("window_start"),
        *(offset.alias(name) for name, offset in offsets.items()),
    )
    all_windows = closing_offsets.unionByName(
        first_messages.select("topic_partition", "window_start"), True
    )
    latest_first = Window.partitionBy("topic_partition").orderBy(desc("window_start"))
    min_offsets = {name: F.min(name).over(latest_first) for name in offsets}
    return all_windows.withColumns(min_offsets).distinct()


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Report missing offsets and out-of-order ingest times per topic partition."""
    with_stats = with_preceding_message_stats(messages.drop("payload"))
    lag = greatest(seconds_between("ingest_time", "newest_earlier"), lit(0.0))
    first_offset = F.min("topic_offset")
    last_offset = F.max("topic_offset")
    count = F.count("*")
    return with_stats.groupBy("topic_partition").agg(
        count.alias("messages"),
        first_offset.alias("first_offset"),
        last_offset.alias("last_offset"),
        (last_offset - first_offset - count + 1).alias("missing_offsets"),
        count_if(col("previous_offset") + 1 < col("topic_offset")).alias("gaps"),
        count_if(lag > 0).alias("out_of_order"),
        F.max(lag).alias("max_lag_seconds"),
    )


def _high_watermark_aggs() -> list[Column]:
    return [F.max(name).alias(name) for name in ("topic_offset", "ingest_time")]


def _preceding_rows_frame(order: WindowSpec) -> WindowSpec:
    return order.rowsBetween(Window.unboundedPreceding, -1)
