"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array.

Sequence ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio: an odd multiplier that spreads small numbers over all bits.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def lengths_to_bounds(lengths: np.ndarray | list[int]) -> np.ndarray:
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:], dtype=np.int64)
    return bounds


def sequence_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each value belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def sum_per_sequence(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each sequence of integers or booleans. Empty sequences sum to 0."""
    return np.diff(np.cumulative_sum(values, include_initial=True)[bounds])


def run_starts(values: np.ndarray, bounds: np.ndarray | None = None) -> np.ndarray:
    """Return the start index of each run of equal values. Runs are also split at ``bounds``."""
    is_start = np.ones(len(values) + 1, bool)
    is_start[1:-1] = values[1:] != values[:-1]
    if bounds is not None:
        is_start[bounds] = True
    return np.flatnonzero(is_start[:-1])


def distinct_per_sequence(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each sequence, returning the new values and bounds."""
    values = values.copy()
    for start, end in pairwise(bounds.tolist()):
        values[start:end].sort()
    unique_indices = run_starts(values, bounds)
    return values[unique_indices], np.searchsorted(unique_indices, bounds)


def find_sorted(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Binary search the sorted ``keys`` for each ``wanted`` value; return its index or -1."""
    if not len(keys):
        return np.full(len(wanted), -1)
    indices = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[indices] == wanted, indices, -1)


class HashSet:
    """A set of sorted 64-bit hashes, with a prefilter on leading bits that rejects most misses."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes
        prefix_bits = min(len(hashes).bit_length() + 6, 24)
        self._shift = 64 - prefix_bits
        self._occupied = np.zeros(1 << prefix_bits, bool)
        self._occupied[hashes >> self._shift] = True

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matches in ``wanted`` and their indices in ``hashes``."""
        candidates = np.flatnonzero(
            self._occupied[(wanted >> self._shift).view(np.int64)]
        )
        indices = find_sorted(self.hashes, wanted[candidates])
        return candidates[indices >= 0], indices[indices >= 0]


def batch_by_size[Item](
    items: Iterable[Item], limit: int, size: Callable[[Item], int] = len
) -> Iterator[list[Item]]:
    """Yield batches of consecutive items, flushing each once its total size reaches ``limit``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size(item)
        if batch_size >= limit:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def from_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and bounds of an Arrow list array, treating null lists as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(), lengths_to_bounds(lengths)


def expand_sequences(
    indices: np.ndarray, bounds: np.ndarray, table: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace each index with its list in ``table``, returning the new values and bounds."""
    values, offsets = from_list_array(table.take(indices))
    return values, offsets[bounds]


def to_binary_array(data: np.ndarray | bytes, bounds: np.ndarray) -> pa.BinaryArray:
    """Build a zero-copy Arrow binary array over ``data``. ``bounds`` are byte offsets."""
    buffers = [None, pa.array(bounds, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def to_struct_array(dtype: pa.StructType, *columns: object) -> pa.StructArray:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, dtype, strict=True)
    ]
    return pa.StructArray.from_arrays(arrays, fields=list(dtype))
