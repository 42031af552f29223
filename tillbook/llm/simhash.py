"""SimHash fingerprints of sliding windows, and exact search by Hamming distance.

A fingerprint has eight one-byte blocks. Two fingerprints within ``radius`` bits differ by at most
``radius // 8`` bits in some block, so an index of blocks and their neighbours finds every such
pair (Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index hashing", 2012).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tillbook.llm.arrays import lengths_to_bounds, mix64, concat_ranges

NUM_BLOCKS = 8
CANDIDATES_PER_STEP = 1 << 20


class SimHasher:
    """Computes fingerprints of arbitrary word windows from prefix sums of the words' hash bits."""

    def __init__(self, hashes: np.ndarray, max_window_size: int):
        bits = np.unpackbits(mix64(hashes).view(np.uint8)).reshape(-1, 64)
        # Overflow is safe, since only differences up to ``max_window_size`` are read.
        count_dtype = np.min_scalar_type(max_window_size)
        self._ones = np.cumulative_sum(
            bits, axis=0, dtype=count_dtype, include_initial=True
        )

    def fingerprints(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        thresholds = (lengths // 2).astype(self._ones.dtype)[:, None]
        return np.packbits(
            self._ones[starts + lengths] - self._ones[starts] > thresholds
        ).view(np.uint64)


class HammingIndex:
    """An exact index for finding all fingerprints within Hamming distance ``radius`` of a query."""

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.fingerprints = fingerprints
        self.radius = radius
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(256)) <= radius // NUM_BLOCKS
        )
        keys = (self._keys(fingerprints)[:, :, None] ^ flip_masks).reshape(-1)
        self._entries = (
            np.argsort(keys, kind="stable") // (NUM_BLOCKS * len(flip_masks))
        ).astype(np.int32)
        self._bounds = lengths_to_bounds(np.bincount(keys, minlength=256 * NUM_BLOCKS))

    def search(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of matching pairs, as positions in ``queries`` and in the index."""
        batch_size = max(
            1, CANDIDATES_PER_STEP // (NUM_BLOCKS * max(np.diff(self._bounds).max(), 1))
        )
        for start in range(0, len(queries), batch_size):
            keys = self._keys(queries[start : start + batch_size]).reshape(-1)
            bucket_sizes = self._bounds[keys + 1] - self._bounds[keys]
            query_indices = start + np.repeat(
                np.arange(len(keys)) // NUM_BLOCKS, bucket_sizes
            )
            candidates = self._entries[concat_ranges(self._bounds[keys], bucket_sizes)]
            is_match = (
                np.bitwise_count(queries[query_indices] ^ self.fingerprints[candidates])
                <= self.radius
            )
            index_size = len(self.fingerprints)
            yield np.divmod(
                np.unique(query_indices[is_match] * index_size + candidates[is_match]),
                index_size,
            )

    @staticmethod
    def _keys(fingerprints: np.ndarray) -> np.ndarray:
        return fingerprints.view(np.uint8).reshape(-1, NUM_BLOCKS) + 256 * np.arange(
            NUM_BLOCKS
        )
