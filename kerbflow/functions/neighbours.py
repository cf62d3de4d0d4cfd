"""Partition-local nearest-neighbour search for vehicles, over cells of bounded size."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

AXES = ("x", "y", "z")

# Vehicles in the same voxel of this edge length are treated as a single point.
POSITION_RESOLUTION_METRES = 1e-4

# Small cells are processed together in batches of roughly this many rows.
BATCH_ROWS = 20_000

# Unit vectors, oblique so that points on the same parallel or meridian have distinct projections.
_SWEEP_DIRECTIONS = np.array([[2, 3, 6], [3, -6, 2], [6, 2, -3]]) / 7
_TOLERANCE_METRES = 1e-6
_NO_NEIGHBOUR = np.iinfo(np.int64).max


def nearest_in_cells(
    batches: Iterator[pa.RecordBatch], kept: list[str], radius: float
) -> Iterator[pa.RecordBatch]:
    """Find the nearest neighbour of each query row (where ``asks`` is true).

    Yields the ``kept`` columns, the neighbour's id (``other``) and the distance (``chord``).
    Input must be sorted by ``event_time``, ``cell`` and ``vehicle_id``. Among co-located vehicles,
    the first is matched to the last, and all others are matched to the first.
    """
    for rows in _rebatch_by_cell(batches):
        cell = _cell_ids(rows)
        is_query = rows["asks"].to_numpy()
        coords = np.array([rows[axis].to_numpy() for axis in AXES])
        voxels = np.floor(coords / POSITION_RESOLUTION_METRES)
        order = np.lexsort((*voxels, cell))
        starts, ends = _run_bounds(run_ids := _run_ids(cell, *voxels[:, order]))
        first = order[starts]
        last = order[ends]
        point_ids = np.empty_like(order)
        point_ids[order] = run_ids
        min_coords = np.minimum.reduceat(coords[:, order], starts, axis=1)
        is_singleton = first == last
        chord, neighbour = _sweep_nearest_neighbours(
            cell[first], min_coords, first, is_singleton & is_query[first], radius
        )
        colocated = np.where(
            first[point_ids] == np.arange(len(rows)), last[point_ids], first[point_ids]
        )
        neighbour = np.where(is_singleton[point_ids], neighbour[point_ids], colocated)[
            is_query
        ]
        chord = np.where(is_singleton, chord, 0.0)[point_ids[is_query]]
        neighbour_ids = rows["vehicle_id"].take(
            pa.array(neighbour, mask=neighbour == _NO_NEIGHBOUR)
        )
        result = (
            rows.select(kept).filter(is_query).append_column("other", neighbour_ids)
        )
        yield from result.append_column(
            "chord", pa.array(chord, mask=neighbour == _NO_NEIGHBOUR)
        ).to_batches()


def _sweep_nearest_neighbours(
    cell: np.ndarray,
    coords: np.ndarray,
    row: np.ndarray,
    asks: np.ndarray,
    radius: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distance and row index of each query point's nearest neighbour in its cell.

    ``asks`` is the mask of query points. Ties are broken by the lowest row index.

    Each cell's points are sorted by their projection onto the direction with the largest spread.
    A vectorised sweep scans outwards from every query point until the projected distance alone
    exceeds that point's best distance so far.
    """
    starts, ends = _run_bounds(cell)
    projection = np.einsum("da,as->ds", _SWEEP_DIRECTIONS, coords)
    spread = np.maximum.reduceat(projection, starts, axis=1) - np.minimum.reduceat(
        projection, starts, axis=1
    )
    projection = np.choose(spread.argmax(axis=0)[cell], projection)
    order = np.lexsort((projection, cell))
    projection, coords, row = projection[order], coords.take(order, axis=1), row[order]
    min_sq_dist = np.full(len(cell), (radius + _TOLERANCE_METRES) ** 2)
    nearest = np.full(len(cell), _NO_NEIGHBOUR)
    for sign, limit in ((1, ends[cell]), (-1, starts[cell])):
        max_offset = abs(limit - np.arange(len(cell)))
        active, scanned = np.flatnonzero(asks[order] & (max_offset > 0)), 0
        while len(active):
            width = 1 + min(scanned, 4 * BATCH_ROWS // len(active))
            offsets = np.minimum(
                scanned + 1 + np.arange(width)[:, None], max_offset[active]
            )
            candidates = active + sign * offsets
            sq_dists = sum((axis[candidates] - axis[active]) ** 2 for axis in coords)
            best = sq_dists.min(axis=0)
            matches = np.flatnonzero(best <= min_sq_dist[active])
            to_update, best = active[matches], best[matches]
            best_row = np.where(
                sq_dists[:, matches] == best, row[candidates[:, matches]], _NO_NEIGHBOUR
            ).min(axis=0)
            tied_row = np.where(
                best == min_sq_dist[to_update], nearest[to_update], _NO_NEIGHBOUR
            )
            nearest[to_update], min_sq_dist[to_update] = (
                np.minimum(best_row, tied_row),
                best,
            )
            scanned += width
            lower_bound = (
                abs(projection[candidates[-1]] - projection[active]) - _TOLERANCE_METRES
            )
            active = active[
                (max_offset[active] > scanned)
                & (lower_bound <= np.sqrt(min_sq_dist[active]))
            ]
    inverse_order = np.argsort(order)
    return np.sqrt(min_sq_dist[inverse_order]), nearest[inverse_order]


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup record batches into tables, splitting only at cell boundaries."""
    buffer, rows_added = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        rows_added += len(batch)
        if rows_added >= BATCH_ROWS:
            rows = pa.Table.from_batches(buffer)
            starts, _ = _run_bounds(_cell_ids(rows))
            if starts[-1]:
                yield rows.slice(0, starts[-1])
            buffer = rows.slice(starts[-1]).to_batches()
            rows_added = 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _cell_ids(rows: pa.Table) -> np.ndarray:
    return _run_ids(rows["event_time"].to_numpy(), rows["cell"].to_numpy())


def _run_ids(*keys: np.ndarray) -> np.ndarray:
    """Assign a zero-based id to each run of consecutive equal ``keys``."""
    changes = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.append(0, np.cumsum(changes))


def _run_bounds(run_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run."""
    return np.flatnonzero(np.diff(run_ids, prepend=-1)), np.flatnonzero(
        np.diff(run_ids, append=-1)
    )
