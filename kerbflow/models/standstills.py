"""Cluster vehicle standstill positions with weighted k-means.

Centroids are initialized from the most frequent grid cells and the cost never increases, so the
result is at least as good as the grid. MLlib's k-means does not accept initial centroids, hence
the custom loop; each iteration is one aggregation that returns a row per centroid.
"""

import math

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, element_at, expr, least, lit

from kerbflow.box import Box
from kerbflow.functions.grid import fine_location
from kerbflow.operators.filters import STANDSTILL_KMH
from kerbflow.operators.locations import frequency_sort_order
from kerbflow.schema import LOCATION
from kerbflow.workspace import cached, checkpointed

Position = tuple[float, float]

START_DECIMALS = 2


def get_standstill_positions(readings: DataFrame, region: Box) -> DataFrame:
    """Return the distinct positions of stationary vehicles in ``region``, with their ``freq``."""
    is_stationary = (col("speed_kmh") >= 0) & (col("speed_kmh") < STANDSTILL_KMH)
    positions = readings.filter(is_stationary & region.holds()).groupBy(*LOCATION)
    return positions.agg(count("*").alias("freq"))


def cluster_positions(
    positions: DataFrame,
    longitude_scale: float,
    num_clusters: int = 5,
    tolerance: float = 0.0004,
) -> DataFrame:
    """Return ``num_clusters`` centroids (at most one per position) with ``points`` and ``cost``.

    Distances are Euclidean, in degrees of latitude; ``longitude_scale`` converts degrees of
    longitude to that unit. Each centroid ends within ``tolerance`` of the mean of its points.
    """
    with cached(positions):
        cells = positions.withColumns(fine_location(START_DECIMALS)).groupBy(*LOCATION)
        ranked_cells = cells.agg(F.sum("freq").alias("freq")).orderBy(
            *frequency_sort_order()
        )
        # For empty input, use a placeholder centroid. It gets no points, so it yields no row.
        initial_centroids = sorted(
            tuple(cell[:2]) for cell in ranked_cells.take(num_clusters)
        ) or [(0.0, 0.0)]
        return checkpointed(
            _run_kmeans(
                positions, initial_centroids, longitude_scale, num_clusters, tolerance
            )
        )


def _run_kmeans(
    positions: DataFrame,
    centroids: list[Position],
    longitude_scale: float,
    num_clusters: int,
    tolerance: float,
) -> DataFrame:
    """Update centroids until convergence, seeding missing clusters at the farthest points."""
    while True:
        assignments = _with_nearest_centroid(positions, centroids, longitude_scale)
        cluster_stats = _aggregate_clusters(assignments, centroids)
        clusters = cluster_stats.collect()
        new_centroids = [
            (cluster.mean_latitude, cluster.mean_longitude) for cluster in clusters
        ]
        splittable_ids = [
            cluster.cluster_id for cluster in clusters if cluster.positions > 1
        ]
        converged = all(
            _centroid_shift(cluster, longitude_scale) <= tolerance
            for cluster in clusters
        )
        if len(clusters) < num_clusters and splittable_ids:
            candidates = assignments.filter(col("cluster_id").isin(splittable_ids))
            farthest = candidates.orderBy(desc("square"), *LOCATION).first()
            new_centroids.append((farthest.latitude, farthest.longitude))
        elif converged and len(clusters) in (0, len(centroids)):
            return cluster_stats.select("cluster_id", *LOCATION, "points", "cost")
        centroids = sorted(new_centroids)


def _with_nearest_centroid(
    positions: DataFrame, centroids: list[Position], longitude_scale: float
) -> DataFrame:
    """Add the nearest centroid's ``cluster_id`` (lowest on ties) and squared distance ``square``."""
    squared_distances = {}
    for cluster_id, (latitude, longitude) in enumerate(centroids, start=1):
        dy = f"(latitude - {latitude}D)"
        dx = f"((longitude - {longitude}D) * {longitude_scale}D)"
        squared_distances[f"square_{cluster_id}"] = expr(f"{dy} * {dy} + {dx} * {dx}")
    cases = " ".join(
        f"WHEN {name} THEN {cluster_id}"
        for cluster_id, name in enumerate(squared_distances, start=1)
    )
    return (
        positions.withColumns(squared_distances)
        .withColumn("square", least(*squared_distances, lit(math.inf)))
        .withColumn("cluster_id", expr(f"CASE square {cases} END"))
    )


def _aggregate_clusters(assignments: DataFrame, centroids: list[Position]) -> DataFrame:
    freq = col("freq")
    cluster_stats = assignments.groupBy("cluster_id").agg(
        count("*").alias("positions"),
        F.sum(freq).alias("points"),
        F.sum(freq * col("square")).alias("cost"),
        *(
            (F.sum(freq * col(name)) / F.sum(freq)).alias(f"mean_{name}")
            for name in LOCATION
        ),
    )
    centroid_columns = {
        name: element_at(lit(list(values)), col("cluster_id"))
        for name, values in zip(LOCATION, zip(*centroids))
    }
    return cluster_stats.withColumns(centroid_columns)


def _centroid_shift(cluster: Row, longitude_scale: float) -> float:
    dx = (cluster.mean_longitude - cluster.longitude) * longitude_scale
    return math.hypot(cluster.mean_latitude - cluster.latitude, dx)
