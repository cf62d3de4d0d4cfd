"""Trip-level operators: travel times between bounding boxes and trajectory simplification."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, floor, lit, sort_array, struct

from kerbflow.functions.times import HOUR, MICROS_PER_SECOND, floor_time, micros_between
from kerbflow.operators.areas import match_boxes
from kerbflow.operators.filters import has_position, has_valid_coordinates
from kerbflow.operators.quantiles import exact_percentiles
from kerbflow.operators.runs import (
    TRIP_GAP_SECONDS,
    RunRule,
    build_run_fragments,
    merge_fragments,
)
from kerbflow.operators.tracks import slice_start, slices_between, track_points
from kerbflow.schema import LOCATION
from kerbflow.workspace import checkpointed

METRES_PER_DEGREE = 111_200.0

# Trips are simplified in legs of at most this duration so that a task never holds an unbounded trip.
LEG_SECONDS = 24 * HOUR

_TRIP = ["vehicle_id", "trip_start"]


def trip_points(
    readings: DataFrame, max_gap_seconds: int = TRIP_GAP_SECONDS
) -> DataFrame:
    """Return track points annotated with their trip's ``trip_start`` and ``trip_readings``."""
    trip_rule = RunRule(lit(True), lit(True), max_gap_seconds, report=())
    points = track_points(readings, LOCATION).drop("reading_id")
    points = checkpointed(points.withColumn("slice_start", slice_start()))
    trips = merge_fragments(
        build_run_fragments(points.withColumn("member", trip_rule.member), trip_rule),
        trip_rule,
    )
    trip_slices = trips.select(
        "vehicle_id",
        slices_between("started_at", "ended_at"),
        col("started_at").alias("trip_start"),
        col("readings").alias("trip_readings"),
        "ended_at",
    )
    joined = points.join(trip_slices, ["vehicle_id", "slice_start"]).drop("slice_start")
    return joined.filter("event_time BETWEEN trip_start AND ended_at").drop("ended_at")


def travel_times_between_boxes(
    readings: DataFrame, boxes: DataFrame, seconds: int = HOUR
) -> DataFrame:
    """Compute travel time statistics per departure window and origin-destination pair of boxes.

    Travel time is measured between a trip's first arrivals in the two boxes. Each trip is reduced
    to one arrival per box before the self-join. Percentiles are exact.
    """
    matched_points = match_boxes(trip_points(readings.filter(has_position())), boxes)
    arrivals = matched_points.groupBy(*_TRIP, "box_id").agg(F.min("event_time"))
    origins = arrivals.toDF(*_TRIP, "from_box_id", "left_at")
    journeys = origins.join(arrivals.toDF(*_TRIP, "to_box_id", "arrived_at"), _TRIP)
    journeys = journeys.filter("left_at < arrived_at").withColumns(
        {
            "window_start": floor_time("left_at", seconds),
            "value": micros_between("left_at", "arrived_at"),
        }
    )
    group_keys = ["window_start", "from_box_id", "to_box_id"]
    histogram = checkpointed(journeys.groupBy(*group_keys, "value").count())
    duration_seconds = col("value") / MICROS_PER_SECOND
    trip_count = F.sum("count")
    totals = histogram.groupBy(*group_keys).agg(
        trip_count.alias("trips"),
        (F.sum(duration_seconds * col("count")) / trip_count).alias("mean_seconds"),
    )
    percentile_cols = {50: "median_seconds", 95: "p95_seconds"}
    percentiles = exact_percentiles(
        histogram, group_keys, list(percentile_cols)
    ).groupBy(*group_keys)
    percentiles = percentiles.pivot("percent", list(percentile_cols)).agg(
        F.max(duration_seconds)
    )
    return totals.join(
        percentiles.toDF(*group_keys, *percentile_cols.values()), group_keys
    )


def simplify_trips(
    readings: DataFrame, longitude_scale: float, tolerance_metres: float = 10
) -> DataFrame:
    """Simplify each trip to within ``tolerance_metres`` using the Douglas-Peucker algorithm.

    A point's error is its distance from the time-interpolated position. ``longitude_scale`` is the
    length of a degree of longitude relative to a degree of latitude.
    """

    def simplify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split segments at their maximum-error point until within tolerance, vectorised over legs."""
        for batch in batches:
            points, leg_idx = (
                batch["points"].flatten(),
                batch["points"].value_parent_indices().to_numpy(),
            )
            times = points.field("event_time").cast(pa.int64()).to_numpy()
            latitudes, longitudes = (points.field(name).to_numpy() for name in LOCATION)
            coords = (latitudes + 1j * longitude_scale * longitudes) * METRES_PER_DEGREE
            keep_mask = (np.diff(leg_idx, prepend=-1) != 0) | (
                np.diff(leg_idx, append=-1) != 0
            )
            candidates = np.flatnonzero(~keep_mask)
            while len(candidates):
                anchors = np.flatnonzero(keep_mask)
                segment_idx = np.searchsorted(anchors, candidates)
                start = anchors[segment_idx - 1]
                end = anchors[segment_idx]
                fraction = (times[candidates] - times[start]) / (
                    times[end] - times[start]
                )
                errors = abs(
                    coords[candidates]
                    - coords[start]
                    - fraction * (coords[end] - coords[start])
                )
                max_errors = np.zeros(len(anchors))
                np.maximum.at(max_errors, segment_idx, errors)
                needs_split = max_errors[segment_idx] > tolerance_metres
                split_idx = np.flatnonzero(
                    needs_split & (errors == max_errors[segment_idx])
                )
                keep_mask[
                    candidates[
                        split_idx[
                            np.unique(segment_idx[split_idx], return_index=True)[1]
                        ]
                    ]
                ] = True
                candidates = candidates[needs_split & ~keep_mask[candidates]]
            trip_metadata = batch.drop_columns("points").take(leg_idx[keep_mask])
            yield trip_metadata.append_column("point", points.filter(keep_mask))

    point = struct("event_time", *LOCATION).alias("point")
    points = trip_points(readings.filter(has_valid_coordinates())).select(
        *_TRIP, "trip_readings", point
    )
    leg_number = floor(
        micros_between("trip_start", "point.event_time")
        / (LEG_SECONDS * MICROS_PER_SECOND)
    )
    legs = points.groupBy(*_TRIP, "trip_readings", leg_number.alias("leg"))
    legs = legs.agg(sort_array(collect_list("point")).alias("points")).drop("leg")
    return legs.mapInArrow(simplify_batches, points.schema).select(
        *_TRIP, "trip_readings", "point.*"
    )
