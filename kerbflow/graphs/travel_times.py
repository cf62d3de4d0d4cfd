"""Shortest driving times over the coarse grid, based on observed vehicle transitions.

The grid is partitioned into one-degree tiles, each with at most 10,000 locations and 80,000 edges.
In each iteration, tiles with an improved travel time run Dijkstra's algorithm on their own edges
and propagate boundary updates to neighbouring tiles. The number of iterations therefore depends
on how often a route crosses tile boundaries, not on how many edges it has.
"""

import heapq
import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, greatest, least, lit

from kerbflow.functions.grid import COARSE_DECIMALS, are_neighbours, coarse_location
from kerbflow.functions.speeds import mean_speed, merge_summary_aggs, speed_summary_aggs
from kerbflow.functions.times import HOUR
from kerbflow.operators.filters import has_plausible_speed, has_position
from kerbflow.operators.tracks import track_points, with_previous_within_gap
from kerbflow.schema import LOCATION, PREVIOUS_LOCATION
from kerbflow.workspace import checkpointed

TILE_DEGREES = 1.0
LOCATION_KILOMETRES = 1.0
MIN_SPEED_KMH = 1.0

_TILE_COLUMNS = ["tile_latitude", "tile_longitude"]


def build_travel_edges(readings: DataFrame, max_gap_seconds: int = 10) -> DataFrame:
    """Build directed edges between neighbours, weighted by the ``seconds`` to cross the source."""
    valid_readings = readings.where(has_position() & has_plausible_speed()).withColumns(
        coarse_location()
    )
    points = track_points(valid_readings, [*LOCATION, "speed_kmh"])
    transitions = checkpointed(
        with_previous_within_gap(points, LOCATION, max_gap_seconds)
        .groupBy(*PREVIOUS_LOCATION, *LOCATION)
        .agg(*speed_summary_aggs())
    )
    travel_seconds = (
        HOUR * LOCATION_KILOMETRES / greatest(mean_speed(), lit(MIN_SPEED_KMH))
    )
    speeds = transitions.groupBy(*LOCATION).agg(*merge_summary_aggs())
    edges = (
        transitions.where(are_neighbours(PREVIOUS_LOCATION, LOCATION, COARSE_DECIMALS))
        .select(*PREVIOUS_LOCATION, *LOCATION)
        .toDF(*LOCATION, "to_latitude", "to_longitude")
    )
    return edges.join(
        speeds.select(*LOCATION, travel_seconds.alias("seconds")), list(LOCATION)
    )


def compute_shortest_times(
    edges: DataFrame, latitude: float, longitude: float
) -> DataFrame:
    """Return the minimum ``seconds`` from the given location to every reachable location."""

    def run_dijkstra(edges_pdf: pd.DataFrame, times_pdf: pd.DataFrame) -> pd.DataFrame:
        adjacency = {}
        for edge in edges_pdf.itertuples():
            target = (edge.to_latitude, edge.to_longitude)
            adjacency.setdefault((edge.latitude, edge.longitude), []).append(
                (target, edge.seconds)
            )
        best_times = dict(
            zip(zip(times_pdf.latitude, times_pdf.longitude), times_pdf.seconds)
        )
        queue = sorted(
            (best_times[node], node)
            for node, improved in zip(best_times, times_pdf.improved)
            if improved
        )
        updates = {}
        while queue:
            seconds, node = heapq.heappop(queue)
            if seconds > best_times[node]:
                continue
            for target, cost in adjacency.get(node, ()):
                if seconds + cost < best_times.get(target, math.inf):
                    best_times[target] = updates[target] = seconds + cost
                    heapq.heappush(queue, (seconds + cost, target))
        return pd.DataFrame([(*node, seconds) for node, seconds in updates.items()])

    tile_exprs = {f"tile_{name}": floor(col(name) / TILE_DEGREES) for name in LOCATION}
    tiled_edges = checkpointed(edges.withColumns(tile_exprs))
    source = {
        "latitude": float(latitude),
        "longitude": float(longitude),
        "seconds": 0.0,
    }
    times = edges.sparkSession.range(1, numPartitions=1).select(
        *(lit(value).alias(name) for name, value in source.items()),
        lit(True).alias("improved"),
    )
    while not times.where("improved").isEmpty():
        tiled_times = times.withColumns(tile_exprs)
        active_tiles = tiled_times.where("improved").select(*_TILE_COLUMNS)
        candidates = (
            tiled_edges.join(active_tiles, _TILE_COLUMNS, "left_semi")
            .groupBy(*_TILE_COLUMNS)
            .cogroup(
                tiled_times.join(active_tiles, _TILE_COLUMNS, "left_semi").groupBy(
                    *_TILE_COLUMNS
                )
            )
            .applyInPandas(
                run_dijkstra, "latitude double, longitude double, offer double"
            )
        )
        previous_time = F.min("seconds")
        candidate_time = F.min("offer")
        times = checkpointed(
            times.unionByName(candidates, allowMissingColumns=True)
            .groupBy(*LOCATION)
            .agg(
                least(previous_time, candidate_time).alias("seconds"),
                coalesce(candidate_time < previous_time, previous_time.isNull()).alias(
                    "improved"
                ),
            )
        )
    return times.drop("improved")
