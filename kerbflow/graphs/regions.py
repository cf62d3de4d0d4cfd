"""Hotspot regions: connected components of dense locations.

The grid is partitioned into square tiles. Connected locations are merged within each tile, and
cross-tile edges are remapped to the merged locations. The process then repeats with tiles 15
times as wide. Each iteration only processes edges that crossed the previous tile boundaries, so
the number of iterations is logarithmic in a component's spatial extent, whatever its path length.
"""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, floor, inline, struct

from kerbflow.functions.grid import FINE_DECIMALS, fine_location, grid_index
from kerbflow.operators.filters import has_position
from kerbflow.operators.joins import join_lookup
from kerbflow.schema import LOCATION
from kerbflow.workspace import checkpointed

INITIAL_TILE_STEPS = 101
# Tiles are centred on zero, so an odd factor makes each tile a union of earlier ones.
TILE_GROWTH_FACTOR = 15

_REGION_COLUMNS = ("region_latitude", "region_longitude")
_NEIGHBOUR_COLUMNS = ("other_latitude", "other_longitude")
_MERGE_SCHEMA = "old_latitude double, old_longitude double, new_latitude double, new_longitude double"


def find_dense_locations(
    readings: DataFrame, mean_multiplier: int = 2, decimals: int = FINE_DECIMALS
) -> DataFrame:
    """Return locations with ``freq`` at least ``mean_multiplier`` times the observed mean."""
    rounded = readings.where(has_position()).withColumns(fine_location(decimals))
    counts = checkpointed(rounded.groupBy(*LOCATION).agg(count("*").alias("freq")))
    num_locations, total_freq = counts.agg(count("*"), F.sum("freq")).first()
    min_freq = -(-mean_multiplier * total_freq // num_locations) if num_locations else 0
    return counts.where(col("freq") >= min_freq)


def with_regions(locations: DataFrame, decimals: int = FINE_DECIMALS) -> DataFrame:
    """Add the region's minimum location, size and total ``freq`` to distinct grid ``locations``."""
    labelled = locations.withColumns(dict(zip(_REGION_COLUMNS, map(col, LOCATION))))
    edges = checkpointed(_find_adjacent_pairs(locations, decimals))
    tile_degrees = INITIAL_TILE_STEPS / 10**decimals
    while not edges.isEmpty():
        merges = checkpointed(_merge_within_tiles(edges, tile_degrees))
        labelled = _apply_merges(labelled, _REGION_COLUMNS, merges)
        cross_edges = edges.where(
            _tile_key(LOCATION, tile_degrees)
            != _tile_key(_NEIGHBOUR_COLUMNS, tile_degrees)
        )
        remapped_edges = _apply_merges(
            _apply_merges(cross_edges, LOCATION, merges), _NEIGHBOUR_COLUMNS, merges
        )
        edges = checkpointed(remapped_edges.distinct())
        tile_degrees *= TILE_GROWTH_FACTOR
    labelled = checkpointed(labelled)
    regions = labelled.groupBy(*_REGION_COLUMNS).agg(
        count("*").alias("region_cells"), F.sum("freq").alias("region_freq")
    )
    return join_lookup(labelled, regions, _REGION_COLUMNS)


def _find_adjacent_pairs(locations: DataFrame, decimals: int) -> DataFrame:
    """Return each adjacent pair once by checking only four of the eight directions."""
    row, column = (grid_index(name, decimals) for name in LOCATION)
    neighbour_cells = [
        struct((row + north).alias("row"), (column + east).alias("column"))
        for north, east in ((0, 1), (1, -1), (1, 0), (1, 1))
    ]
    neighbours = locations.select(row, column, *LOCATION).toDF(
        "row", "column", *_NEIGHBOUR_COLUMNS
    )
    candidates = locations.select(*LOCATION, inline(array(*neighbour_cells)))
    return candidates.join(neighbours, ["row", "column"]).select(
        *LOCATION, *_NEIGHBOUR_COLUMNS
    )


def _tile_key(location_cols: tuple[str, str], tile_degrees: float) -> Column:
    row, column = (floor(col(name) / tile_degrees + 0.5) for name in location_cols)
    return struct(row.alias("row"), column.alias("column"))


def _merge_within_tiles(edges: DataFrame, tile_degrees: float) -> DataFrame:
    """Map each non-root location to the minimum location in its component within the tile."""

    def union_find(tile: pd.DataFrame) -> pd.DataFrame:
        parents = {}

        def find_root(location):
            path = []
            while location in parents:
                path.append(location)
                location = parents[location]
            parents.update(dict.fromkeys(path, location))
            return location

        for edge in zip(
            tile.latitude, tile.longitude, tile.other_latitude, tile.other_longitude
        ):
            low, high = sorted((find_root(edge[:2]), find_root(edge[2:])))
            if low != high:
                parents[high] = low
        return pd.DataFrame([(*location, *find_root(location)) for location in parents])

    tiled = edges.withColumn("tile", _tile_key(LOCATION, tile_degrees))
    local_edges = tiled.where(
        col("tile") == _tile_key(_NEIGHBOUR_COLUMNS, tile_degrees)
    ).select("tile.*", *edges.columns)
    return local_edges.groupBy("row", "column").applyInPandas(union_find, _MERGE_SCHEMA)


def _apply_merges(
    df: DataFrame, location_cols: tuple[str, str], merges: DataFrame
) -> DataFrame:
    """Replace the location in ``location_cols`` with the one it was merged into, if any."""
    column_pairs = list(zip(location_cols, LOCATION))
    join_condition = [col(name) == col(f"old_{axis}") for name, axis in column_pairs]
    updates = {name: coalesce(f"new_{axis}", name) for name, axis in column_pairs}
    return (
        df.join(merges, join_condition, "left").withColumns(updates).select(*df.columns)
    )
