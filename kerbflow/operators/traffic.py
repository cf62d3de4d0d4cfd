"""Traffic planning metrics: load, turning movements, occupancy and sustained congestion."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
)

from kerbflow.functions.grid import COARSE_DECIMALS, are_neighbours, round_half_up
from kerbflow.functions.speeds import mean_speed, merge_summary_aggs
from kerbflow.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    add_seconds,
    floor_time,
    micros_between,
)
from kerbflow.operators.filters import has_valid_coordinates
from kerbflow.operators.locations import snap_to_coarse_grid
from kerbflow.operators.movement import (
    KMH_PER_METRE_PER_SECOND,
    MAX_POSSIBLE_KMH,
    with_step_metrics,
)
from kerbflow.operators.tracks import (
    track_points,
    with_previous_within_gap,
    with_previous,
)
from kerbflow.schema import LOCATION, PREVIOUS_LOCATION
from kerbflow.workspace import checkpointed

_FROM = ("from_latitude", "from_longitude")
_TO = ("to_latitude", "to_longitude")


def traffic_load(
    readings: DataFrame,
    seconds: int = HOUR,
    max_gap_seconds: int = 10,
    max_kmh: float = MAX_POSSIBLE_KMH,
) -> DataFrame:
    """Aggregate time spent and distance driven per coarse location and ``event_time`` window.

    Reading counts are biased by reporting rate: a unit that reports every second gets five times
    the weight of one that reports every five seconds. Time and distance avoid this bias and are
    used to derive ``mean_vehicles`` and ``travel_speed``. Each step between two points is
    attributed to the location and window in which it starts.
    """
    points = track_points(readings.filter(has_valid_coordinates()), LOCATION)
    steps = with_step_metrics(
        with_previous_within_gap(points, LOCATION, max_gap_seconds)
    )
    origin_cols = [round_half_up(f"previous_{name}").alias(name) for name in LOCATION]
    total_seconds = F.sum("seconds")
    total_metres = F.sum("metres")
    return (
        steps.filter(col("implied_kmh") <= max_kmh)
        .groupBy(
            floor_time("previous_time", seconds).alias("window_start"), *origin_cols
        )
        .agg(
            total_seconds.alias("vehicle_seconds"),
            total_metres.alias("vehicle_metres"),
            (total_seconds / seconds).alias("mean_vehicles"),
            (total_metres / total_seconds * KMH_PER_METRE_PER_SECOND).alias(
                "travel_speed"
            ),
        )
    )


def turning_movements(readings: DataFrame, max_gap_seconds: int = 10) -> DataFrame:
    """Count ``passages`` through each coarse location by the neighbouring entry and exit cells.

    Passages with a reporting gap longer than ``max_gap_seconds`` are excluded. ``mean_seconds`` is
    measured from the first point in the location to the first point in the next location.
    """
    points = track_points(snap_to_coarse_grid(readings), LOCATION)
    is_same_location = struct(*PREVIOUS_LOCATION) == struct(*LOCATION)
    # The first point after a reporting gap becomes a self-transition. A cell is not its own
    # neighbour, so the filters below drop any passage that spans the gap.
    transitions = checkpointed(
        with_previous_within_gap(points, LOCATION, max_gap_seconds)
        .filter(~is_same_location)
        .select(
            "vehicle_id",
            "event_time",
            *(coalesce(f"previous_{name}", name).alias(name) for name in LOCATION),
            *(col(name).alias(f"to_{name}") for name in LOCATION),
        )
    )
    duration_micros = micros_between("previous_time", "event_time")
    return (
        with_previous(transitions, LOCATION)
        .withColumnsRenamed(dict(zip(PREVIOUS_LOCATION, _FROM)))
        .filter(are_neighbours(_FROM, LOCATION, COARSE_DECIMALS))
        .filter(are_neighbours(LOCATION, _TO, COARSE_DECIMALS))
        .groupBy(*LOCATION, *_FROM, *_TO)
        .agg(
            count("*").alias("passages"),
            (avg(duration_micros) / MICROS_PER_SECOND).alias("mean_seconds"),
        )
    )


def occupancy(visits: DataFrame, seconds: int = MINUTE) -> DataFrame:
    """Compute an area's occupancy per window from its ``visits``.

    ``arrivals`` and ``departures`` count the visits that start and end in the window, respectively.
    ``vehicles`` counts the distinct vehicles present at any time during the window, and
    ``mean_vehicles`` is the time-weighted average number present.
    """
    entered_at = col("entered_at")
    last_inside_at = col("last_inside_at")
    first_window, last_window = (
        unix_seconds(floor_time(ts, seconds)) for ts in (entered_at, last_inside_at)
    )
    window_start = col("window_start")
    window_end = add_seconds("window_start", seconds)
    overlap_micros = micros_between(
        greatest(entered_at, window_start), least(last_inside_at, window_end)
    )
    return (
        visits.withColumn(
            "second", explode(sequence(first_window, last_window, lit(seconds)))
        )
        .withColumn("window_start", timestamp_seconds("second"))
        .groupBy("window_start")
        .agg(
            count_if(entered_at >= window_start).alias("arrivals"),
            count_if(last_inside_at < window_end).alias("departures"),
            count_distinct("vehicle_id").alias("vehicles"),
            (F.sum(overlap_micros) / (seconds * MICROS_PER_SECOND)).alias(
                "mean_vehicles"
            ),
        )
    )


def merge_congested_minutes(congested_minutes: DataFrame) -> DataFrame:
    """Merge each location's consecutive minutes from ``find_congested_minutes`` into episodes.

    The input has at most one row per location and minute, regardless of traffic volume.
    """
    location_window = Window.partitionBy(*LOCATION).orderBy("window_start")
    # Gaps and islands: the epoch minute minus the row number is constant over consecutive minutes.
    episode_id = unix_seconds("window_start") / MINUTE - row_number().over(
        location_window
    )
    episodes = (
        congested_minutes.withColumn("episode", episode_id)
        .groupBy(*LOCATION, "episode")
        .agg(
            F.min("window_start").alias("started_at"),
            add_seconds(F.max("window_start"), MINUTE).alias("ended_at"),
            count("*").alias("minutes"),
            F.max("usual_speed").alias("usual_speed"),
            F.max("vehicles").alias("peak_vehicles"),
            *merge_summary_aggs(),
        )
    )
    return episodes.withColumn("mean_speed", mean_speed()).drop("episode")
