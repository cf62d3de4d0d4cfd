"""Reading counts and speed statistics per grid location."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    inline,
    lit,
    sort_array,
    struct,
)

from kerbflow.functions.grid import (
    coarse_location,
    fine_location,
    format_top_locations,
    format_location,
    round_half_away,
    round_half_up,
)
from kerbflow.functions.speeds import mean_speed, merge_summary_aggs, speed_summary_aggs
from kerbflow.functions.times import (
    HOUR,
    MINUTE,
    TEN_SECONDS,
    THIRTY_SECONDS,
    Windows,
    floor_time,
)
from kerbflow.operators.filters import (
    has_plausible_speed,
    has_position,
    has_vehicle,
    within_speed_cap,
)
from kerbflow.operators.ranking import top_n_overall, top_n_per_group
from kerbflow.operators.speeds import vehicle_speed_statistics
from kerbflow.schema import LOCATION


def frequency_sort_order(*tiebreakers: str) -> list[Column | str]:
    """Return the deterministic top-N sort order: count descending, ``tiebreakers``, location."""
    return [desc("freq"), *tiebreakers, *LOCATION]


def snap_to_fine_grid(readings: DataFrame) -> DataFrame:
    """Keep readings with a position and a speed within the cap, and snap them to the fine grid."""
    return readings.filter(has_position() & within_speed_cap()).withColumns(
        fine_location()
    )


def snap_to_coarse_grid(readings: DataFrame) -> DataFrame:
    """Keep readings with a vehicle and a position, and snap them to the coarse grid."""
    return readings.filter(has_vehicle() & has_position()).withColumns(
        coarse_location()
    )


def count_by_location(
    snapped: DataFrame, group_cols: Sequence[str] = (), windows: Windows = TEN_SECONDS
) -> DataFrame:
    """Count rows as ``freq`` per ``ingest_time`` window, location and ``group_cols``.

    Sliding windows are pre-aggregated per slide interval to avoid exploding individual readings.
    """
    start = windows.newest_start("ingest_time").alias("window_start")
    counts = snapped.groupBy(*group_cols, start, *LOCATION).agg(
        count("*").alias("freq")
    )
    if windows.overlap:
        window_starts = explode(array(*windows.starts("window_start")))
        exploded = counts.withColumn("window_start", window_starts)
        counts = exploded.groupBy(*group_cols, "window_start", *LOCATION).agg(
            F.sum("freq").alias("freq")
        )
    return counts.withColumn("window_end", windows.end())


def get_busiest_location_windows(counts: DataFrame, places: int = 5) -> DataFrame:
    """Return the most frequent (window, location) pairs across all windows."""
    return top_n_overall(counts, frequency_sort_order("window_start"), places)


def vehicle_top_locations(
    readings: DataFrame, windows: Windows = THIRTY_SECONDS, places: int = 3
) -> DataFrame:
    """Return each vehicle's most frequent coarse locations per window, as ranked rows."""
    counts = count_by_location(snap_to_coarse_grid(readings), ["vehicle_id"], windows)
    return top_n_per_group(
        counts, ["vehicle_id", "window_start"], frequency_sort_order(), places
    )


def collect_top_locations(
    counts: DataFrame, group_cols: Sequence[str], places: int
) -> DataFrame:
    """Collect each group's top locations into one row, as the ``leaders`` array and as a string."""
    ranked = top_n_per_group(counts, group_cols, frequency_sort_order(), places)
    top_locations = sort_array(collect_list(struct("place", *LOCATION, "freq")))
    collected = ranked.groupBy(*group_cols).agg(top_locations.alias("leaders"))
    return collected.withColumn(
        "latitude_longitude_count", format_top_locations("leaders")
    )


def window_top_locations(
    readings: DataFrame, seconds: int = 10, places: int = 5
) -> DataFrame:
    """Return each window's most frequent fine locations, with vehicle count and mean speed."""
    counts = (
        snap_to_fine_grid(readings)
        .groupBy(floor_time("ingest_time", seconds).alias("window_start"), *LOCATION)
        .agg(
            count("*").alias("freq"),
            count_distinct("vehicle_id").alias("vehicles"),
            avg("speed_kmh").alias("mean_speed"),
        )
    )
    ranked = top_n_per_group(counts, ["window_start"], frequency_sort_order(), places)
    return ranked.withColumn("window_end", Windows(seconds).end())


def join_speeds_with_top_location(readings: DataFrame) -> DataFrame:
    """Join each vehicle's 10 s speed stats to its top location in the enclosing 30 s window."""
    top_location = vehicle_top_locations(readings, THIRTY_SECONDS, places=1).select(
        "vehicle_id", col("window_start").alias("enclosing_start"), *LOCATION, "freq"
    )
    speeds = vehicle_speed_statistics(readings).withColumn(
        "enclosing_start", THIRTY_SECONDS.newest_start("window_start")
    )
    return speeds.join(top_location, ["vehicle_id", "enclosing_start"], "left").drop(
        "enclosing_start"
    )


def build_grid_crosswalk(readings: DataFrame) -> DataFrame:
    """Count readings per pair of fine location and coarse ``cell_key``.

    Null coordinates are treated as 0.0. The key is formatted after aggregation, so the string is
    built once per pair rather than once per reading.
    """
    positions = readings.select(
        *(coalesce(name, lit(0.0)).alias(name) for name in LOCATION)
    ).filter(has_position())
    pair_counts = positions.groupBy(
        *(round_half_away(name).alias(name) for name in LOCATION),
        *(round_half_up(name).alias(f"coarse_{name}") for name in LOCATION),
    ).agg(count("*").alias("freq"))
    cell_key = format_location("coarse_latitude", "coarse_longitude").alias("cell_key")
    return pair_counts.select(*LOCATION, cell_key, "freq")


def build_speed_map(
    readings: DataFrame, precisions: Sequence[int] = (1, 2, 3), seconds: int = HOUR
) -> DataFrame:
    """Compute speed stats and vehicle counts per window and location at each decimal precision.

    Each precision is rounded from the original position. Readings are pre-aggregated per vehicle
    and cell combination before being exploded by precision.
    """
    cell_cols = [
        round_half_away(name, decimals).alias(f"{name}_{decimals}")
        for decimals in precisions
        for name in LOCATION
    ]
    per_vehicle = (
        readings.filter(has_position() & within_speed_cap())
        .groupBy(
            floor_time("ingest_time", seconds).alias("window_start"),
            "vehicle_id",
            *cell_cols,
        )
        .agg(*speed_summary_aggs())
    )
    precision_structs = [
        struct(
            lit(decimals).alias("decimals"),
            *(col(f"{name}_{decimals}").alias(name) for name in LOCATION),
        )
        for decimals in precisions
    ]
    return (
        per_vehicle.select("*", inline(array(*precision_structs)))
        .groupBy("decimals", "window_start", *LOCATION)
        .agg(*merge_summary_aggs(), count_distinct("vehicle_id").alias("vehicles"))
        .withColumn("mean_speed", mean_speed())
    )


def find_congested_minutes(
    readings: DataFrame, max_speed_ratio: float = 0.5, min_readings: int = 10
) -> DataFrame:
    """Find minutes when a location's mean speed is below ``max_speed_ratio`` times its baseline.

    The baseline is rolled up from the per-minute aggregates, so the readings are scanned once.
    Those have one row per location and minute regardless of traffic volume.
    """
    minute_stats = (
        readings.filter(
            col("event_time").isNotNull() & has_position() & has_plausible_speed()
        )
        .withColumns(fine_location())
        .groupBy(floor_time("event_time", MINUTE).alias("window_start"), *LOCATION)
        .agg(*speed_summary_aggs(), count_distinct("vehicle_id").alias("vehicles"))
    )
    location_window = Window.partitionBy(*LOCATION)
    baseline = F.sum("sum_speed").over(location_window) / F.sum("count_speed").over(
        location_window
    )
    return minute_stats.withColumns(
        {"mean_speed": mean_speed(), "usual_speed": baseline}
    ).filter(
        (col("count_speed") >= min_readings)
        & (col("mean_speed") < max_speed_ratio * col("usual_speed"))
    )
