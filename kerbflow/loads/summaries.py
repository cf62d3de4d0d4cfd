"""Pre-aggregated tables for short windows, and their rollups to longer windows.

Only the ``write_`` functions scan the readings; each makes one pass and returns the written table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    xxhash64,
)

from kerbflow.functions.speeds import mean_speed, merge_summary_aggs
from kerbflow.functions.times import (
    HOUR,
    MINUTE,
    TEN_SECONDS,
    THIRTY_SECONDS,
    Windows,
    floor_time,
)
from kerbflow.operators.locations import (
    count_by_location,
    frequency_sort_order,
    snap_to_coarse_grid,
)
from kerbflow.operators.ranking import top_n_per_group
from kerbflow.operators.speeds import vehicle_speed_statistics
from kerbflow.schema import LOCATION
from kerbflow.session import SKETCH_AGGREGATION_SETTINGS, default_settings
from kerbflow.sinks.plain import replace_table

SKETCH_SECONDS = 10 * MINUTE

# A HyperLogLog sketch with 2**13 registers has a standard error of about 1.1 percent.
SKETCH_BITS = 13


def write_speed_summaries(readings: DataFrame, path: str) -> DataFrame:
    """Write a speed summary per vehicle and 10-second window."""
    summaries = vehicle_speed_statistics(readings, windows=TEN_SECONDS)
    return replace_table(summaries.drop("window_end", "mean_speed"), path)


def roll_up_speeds(
    summaries: DataFrame, window_sizes: Sequence[int] = (MINUTE, HOUR)
) -> DataFrame:
    """Roll up per-vehicle summaries to each window size, weighting every reading equally."""
    return (
        _explode_rollup_windows(summaries, TEN_SECONDS.seconds, window_sizes)
        .groupBy("vehicle_id", "window_seconds", "window_start", "window_end")
        .agg(*merge_summary_aggs(), count("*").alias("base_windows"))
        .withColumn("mean_speed", mean_speed())
    )


def write_location_counts(readings: DataFrame, path: str) -> DataFrame:
    """Write counts per vehicle and 30-second window for all coarse locations, not just the top N."""
    counts = count_by_location(
        snap_to_coarse_grid(readings), ["vehicle_id"], THIRTY_SECONDS
    )
    return replace_table(counts.drop("window_end"), path)


def get_all_time_top_locations(counts: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each vehicle's all-time top locations, with their ``share`` of its readings."""
    location_totals = counts.groupBy("vehicle_id", *LOCATION).agg(
        F.sum("freq").alias("freq"), count("*").alias("base_windows")
    )
    vehicle_totals = counts.groupBy("vehicle_id").agg(F.sum("freq").alias("readings"))
    top_locations = top_n_per_group(
        location_totals, ["vehicle_id"], frequency_sort_order(), top_n
    )
    return top_locations.join(vehicle_totals, "vehicle_id").withColumn(
        "share", col("freq") / col("readings")
    )


def write_vehicle_sketches(readings: DataFrame, path: str) -> DataFrame:
    """Write a HyperLogLog sketch of distinct vehicles per coarse location and 10-minute window.

    Vehicle ids are hashed first because the sketch ignores empty strings.
    """
    sketch = hll_sketch_agg(xxhash64("vehicle_id"), SKETCH_BITS)
    sketches = (
        snap_to_coarse_grid(readings)
        .groupBy(
            floor_time("ingest_time", SKETCH_SECONDS).alias("window_start"), *LOCATION
        )
        .agg(count("*").alias("freq"), sketch.alias("sketch"))
    )
    with default_settings(readings.sparkSession, SKETCH_AGGREGATION_SETTINGS):
        return replace_table(sketches, path)


def estimate_distinct_vehicles(
    sketches: DataFrame, window_sizes: Sequence[int] = (SKETCH_SECONDS, HOUR)
) -> DataFrame:
    """Estimate the number of distinct ``vehicles`` per location and window, for each window size."""
    return (
        _explode_rollup_windows(sketches, SKETCH_SECONDS, window_sizes)
        .groupBy("window_seconds", "window_start", *LOCATION)
        .agg(
            F.sum("freq").alias("freq"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("vehicles"),
        )
    )


def _explode_rollup_windows(
    df: DataFrame, base_seconds: int, window_sizes: Sequence[int]
) -> DataFrame:
    """Emit each row once per window size, replacing its base window with the enclosing one."""
    rollup_windows = []
    for seconds in window_sizes:
        if seconds % base_seconds:
            raise ValueError(
                f"{seconds} s is not a multiple of the stored {base_seconds} s"
            )
        windows = Windows(seconds)
        start = windows.newest_start("base_start")
        rollup_windows.append(
            struct(
                lit(seconds).alias("window_seconds"),
                start.alias("window_start"),
                windows.end(start).alias("window_end"),
            )
        )
    renamed = df.withColumnRenamed("window_start", "base_start")
    return renamed.select("*", inline(array(*rollup_windows)))
