"""Conversions between Arrow columns and NumPy arrays inside a task.

A column of sequences is stored as a flat ``values`` array and its ``offsets``: sequence ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Approximate amount of text a task processes at a time, which bounds its memory usage.
SLICE_BYTES = 3 * 2**20


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` at row boundaries into slices with about ``SLICE_BYTES`` of ``text``."""
    for batch in batches:
        release_memory()
        _, offsets = flatten_bytes(batch["text"])
        for start, end in pairwise(run_offsets(offsets[:-1] // SLICE_BYTES)):
            yield batch.slice(start, end - start)
    release_memory()


def release_memory() -> None:
    """Release unused pool memory so reused workers do not hold their peak allocation while idle."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def flatten_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of a string or binary column without nulls."""
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[column.offset :][
        : len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the bytes of each sequence into one binary value."""
    offsets_buffer = pa.array(
        np.asarray(offsets, np.int64) * values.itemsize, pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each sequence of non-negative integers as varints, with seven data bits per byte."""
    widths = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << bits
    byte_offsets = lengths_to_offsets(widths)
    data = np.empty(byte_offsets[-1], np.uint8)
    cursors = byte_offsets[:-1]
    while len(values):
        data[cursors] = values & 127
        continued = np.flatnonzero(values > 127)
        values = values[continued] >> 7
        cursors = cursors[continued] + 1
        data[cursors - 1] |= 128
    return to_binary_array(data, byte_offsets[offsets])


def decode_varints(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode a column produced by ``encode_varints`` into a flat integer array."""
    data, _ = flatten_bytes(
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    cursors = np.flatnonzero(data < 128)
    values = data[cursors].astype(np.int64)
    pending = np.arange(len(cursors))
    while len(continued := np.flatnonzero(data[cursors - 1] > 127)):
        pending = pending[continued]
        cursors = cursors[continued] - 1
        values[pending] = values[pending] << 7 | data[cursors] & 127
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions(offsets: np.ndarray) -> np.ndarray:
    """Return each element's position within its sequence."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each sequence of integers or booleans, modulo 2**64."""
    return np.diff(lengths_to_offsets(values)[offsets])


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit integers."""
    mixed = hashes.view(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return (mixed ^ (mixed >> 31)).view(hashes.dtype)
