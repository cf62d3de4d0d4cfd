"""Nearest-neighbour search between vehicles at the same event time, using a spatial grid.

Cells are cubes in 3D Cartesian space, so the poles and antimeridian need no special handling. Each
point is a *query point* (``asks``) in its own cell and is replicated as a candidate to other cells
within the search radius. One shuffle co-locates all neighbours, and no vehicle pairs are shuffled.

Cells too dense for one task are first searched with a smaller radius on a finer grid. Points left
unmatched are far apart and therefore few, so they can be replicated to every salted partition of
the dense cell.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    ceil,
    col,
    cos,
    count,
    explode,
    expr,
    first,
    floor,
    lit,
    nullif,
    pmod,
    radians,
    sequence,
    sin,
    struct,
    when,
    xxhash64,
)

from kerbflow.functions.grid import EARTH_RADIUS_METRES
from kerbflow.functions.neighbours import (
    AXES,
    POSITION_RESOLUTION_METRES,
    nearest_in_cells,
)
from kerbflow.operators.filters import has_vehicle_and_time, has_valid_coordinates
from kerbflow.operators.joins import join_lookup
from kerbflow.operators.tracks import track_points
from kerbflow.schema import LOCATION
from kerbflow.workspace import checkpointed

# Cells with more points than this are dense and are split up before being searched.
CROWD = 100_000

# Cell edge length in search radii. At this size, replication adds about 20% more points.
CELL_RADII = 32

# Radius divisor for dense cells, which leaves fewer than 30,000 unmatched points per cell.
NARROWING = 4

_KEY = ["vehicle_id", "event_time"]
_POINT = [*_KEY, *LOCATION]
_CELL = ["event_time", "cell"]
_POSITION_COLUMNS = [f"spot_{axis}" for axis in AXES]


def nearest_vehicles(readings: DataFrame, max_metres: float = 100.0) -> DataFrame:
    """Return track points with ``nearest_vehicle_id`` and ``metres``, null beyond ``max_metres``.

    Excludes position (0, 0), which devices report when they have no GPS fix.
    """
    has_fix = has_valid_coordinates() & (
        (col("latitude") != 0) | (col("longitude") != 0)
    )
    usable = readings.filter(has_fix & has_vehicle_and_time())
    root_cell = {"cell": lit(0), "asks": lit(True)}
    # Reading counts are an upper bound on points per cell and don't require shuffling the readings.
    dense_cells = _find_dense_cells(usable.withColumns(root_cell), max_metres)
    return _find_nearest_within_radius(
        track_points(usable, LOCATION).withColumns(root_cell), dense_cells, max_metres
    )


def _find_nearest_within_radius(
    points: DataFrame, dense_cells: DataFrame, radius: float
) -> DataFrame:
    """Return each query point with its nearest vehicle within ``radius``, if any."""
    placed = _subdivide_cells(points, radius)
    if dense_cells.isEmpty():
        return _search(placed, radius)
    sparse_points = join_lookup(placed, dense_cells, _CELL, "left_anti")
    colocated, dense_points = _split_colocated_points(
        join_lookup(placed, dense_cells.filter("asked"), _CELL)
    )
    inner_radius = radius / NARROWING
    inner_results = checkpointed(
        _find_nearest_within_radius(
            dense_points, _find_dense_cells(dense_points, inner_radius), inner_radius
        )
    )
    salted_results = _find_nearest_salted(
        dense_points, inner_results.filter("metres IS NULL"), radius
    )
    matched = inner_results.filter("metres IS NOT NULL").unionByName(colocated)
    return (
        _search(sparse_points, radius).unionByName(matched).unionByName(salted_results)
    )


def _find_dense_cells(points: DataFrame, radius: float) -> DataFrame:
    """Return dense cells with a salt count (``parts``) and a has-query-points flag (``asked``)."""
    num_salts = ceil(count("*") / CROWD).alias("parts")
    cells = (
        _subdivide_cells(points, radius)
        .groupBy(*_CELL)
        .agg(num_salts, F.max("asks").alias("asked"))
    )
    return checkpointed(cells.filter("parts > 1"))


def _subdivide_cells(points: DataFrame, radius: float) -> DataFrame:
    """Subdivide each ``cell``, replicating points to neighbouring subcells within ``radius``."""
    cell_size = CELL_RADII * radius
    is_query = col("asks")
    points = points.withColumns(_cartesian_coordinates())
    for axis in AXES:
        bounds = (
            floor((col(axis) + offset) / cell_size) for offset in (-radius, radius)
        )
        points = points.withColumn(f"cell_{axis}", explode(sequence(*bounds)))
        is_query &= col(f"cell_{axis}") == floor(col(axis) / cell_size)
    cell_id = xxhash64("cell", *(f"cell_{axis}" for axis in AXES))
    return points.select(*_POINT, cell_id.alias("cell"), is_query.alias("asks"))


def _split_colocated_points(points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return zero-distance matches for co-located vehicles, and the points still to be searched.

    Subdividing cells cannot separate vehicles at the same position, so only the lowest and highest
    ``vehicle_id`` at each position remain in the search as representatives.
    """
    quantized = (
        floor(coord / POSITION_RESOLUTION_METRES)
        for coord in _cartesian_coordinates().values()
    )
    points = checkpointed(points).withColumns(dict(zip(_POSITION_COLUMNS, quantized)))
    join_keys = [*_CELL, *_POSITION_COLUMNS]
    id_bounds = F.min("vehicle_id").alias("first_id"), F.max("vehicle_id").alias(
        "last_id"
    )
    shared_positions = checkpointed(
        points.groupBy(*join_keys).agg(*id_bounds).filter("first_id != last_id")
    )
    nearest_id = expr(
        "CASE WHEN first_id < vehicle_id AND vehicle_id < last_id THEN first_id END"
    )
    points = points.join(shared_positions, join_keys, "left").withColumn(
        "nearest_vehicle_id", nearest_id
    )
    salt = pmod(xxhash64(*_POSITION_COLUMNS), "parts").alias("part")
    points = points.select(*_POINT, "nearest_vehicle_id", "cell", "asks", salt, "parts")
    points = checkpointed(points)
    colocated = points.filter("asks AND nearest_vehicle_id IS NOT NULL")
    colocated = colocated.select(
        *_POINT, "nearest_vehicle_id", lit(0.0).alias("metres")
    )
    return colocated, points.filter("nearest_vehicle_id IS NULL")


def _find_nearest_salted(
    dense_points: DataFrame, unmatched: DataFrame, radius: float
) -> DataFrame:
    """Search all salted partitions of each ``unmatched`` point's cell; keep the nearest match."""
    points = dense_points.join(
        unmatched.select(*_KEY, lit(True).alias("lonely")), _KEY, "left"
    )
    points = points.withColumn("asks", expr("asks AND lonely IS NOT NULL"))
    salts = expr("if(asks, sequence(0, parts - 1), array(part))")
    points = points.withColumn("part", explode(salts))
    matches = _search(points.withColumn("cell", xxhash64("cell", "part")), radius)
    nearest = F.min(
        when(col("metres").isNotNull(), struct("metres", "nearest_vehicle_id"))
    )
    location_aggs = (first(name).alias(name) for name in LOCATION)
    return (
        matches.groupBy(*_KEY)
        .agg(*location_aggs, nearest.alias("best"))
        .select(*_POINT, "best.*")
    )


def _search(placed: DataFrame, radius: float) -> DataFrame:
    """Return each query point with the nearest vehicle in its cell within ``radius``, if any."""
    cells = placed.select(*_POINT, "cell", "asks").repartition(*_CELL)
    # Recomputing the Cartesian coordinates is cheaper than shuffling them.
    cells = cells.sortWithinPartitions(*_CELL, "vehicle_id").withColumns(
        _cartesian_coordinates()
    )
    result_cols = nullif("vehicle_id", "vehicle_id").alias("other"), expr(
        "double(NULL) AS chord"
    )
    schema = placed.select(*_POINT, *result_cols).schema
    matches = cells.mapInArrow(
        partial(nearest_in_cells, kept=_POINT, radius=radius), schema
    )
    metres = 2 * EARTH_RADIUS_METRES * asin(col("chord") / (2 * EARTH_RADIUS_METRES))
    nearest_id = when(metres <= radius, col("other")).alias("nearest_vehicle_id")
    return matches.select(
        *_POINT, nearest_id, when(metres <= radius, metres).alias("metres")
    )


def _cartesian_coordinates() -> dict[str, Column]:
    lat, lon = (radians(name) for name in LOCATION)
    unit_vector = cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)
    return {
        axis: EARTH_RADIUS_METRES * component
        for axis, component in zip(AXES, unit_vector)
    }
