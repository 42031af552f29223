"""Parity sketches of shingle sets, computed inside the tasks of the Jaccard join.

A set's sketch is a vector of 2**64 bits, in which each shingle flips the bit at its hash. Shingles
that two sets share flip the same bits, so the Hamming distance of two sketches is at most the size
of the sets' symmetric difference. The sketch is used in two compact forms:

- *Blocks.* The sketch is split into equal ranges, each keyed by the XOR of its set bit positions.
  Sets that differ in ``d`` shingles differ in at most ``d`` blocks, so any ``d + 1`` blocks of one
  set include at least one block of the other.
- *Folds.* The sketch is XOR-folded down to a few bits per shingle, which preserves the bound.

The number of blocks depends on a set's size band, so that a block holds one or two shingles. A pair
is compared in the band of its smaller set; the larger set may come from the next band up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tillbook.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    mix64,
    sequence_indices,
    concat_ranges,
    run_starts,
)
from tillbook.llm.text import Texts

# Band b has 2**b blocks and covers sizes [2**b, 2**(b + 1)). Smaller sets go in the lowest band.
MIN_BAND = 7
FOLD_BITS_PER_BLOCK = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size in words, and the minimum Jaccard similarity in percent for texts to match."""

    shingle_words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 50 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the similarity must be 51 to 100 percent."
            )

    def sets(self, texts: Texts) -> ShingleSets:
        return ShingleSets(*texts.spaced_words().shingle_sets(self.shingle_words))

    def max_difference(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the largest symmetric difference at which sets of these sizes still match."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    def smallest_partner(self, size: np.ndarray) -> np.ndarray:
        return -(-size * self.percent // 100)

    def largest_partner(self, size: np.ndarray) -> np.ndarray:
        return size * 100 // self.percent

    def band(self, size: np.ndarray) -> np.ndarray:
        """Return the size band. Below a 75% threshold more blocks may differ, so sizes are scaled up."""
        scale_factor = max(1, -(-(100 - self.percent) // (self.percent - 50)))
        return np.maximum(np.frexp(size * scale_factor)[1] - 1, MIN_BAND).astype(
            np.uint64
        )


@dataclass(frozen=True)
class ShingleSets:
    """Packed shingle sets. Set ``i`` is ``hashes[bounds[i]:bounds[i + 1]]``, in ascending order."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def take(self, indices: np.ndarray) -> ShingleSets:
        sizes = self.sizes[indices]
        return ShingleSets(
            self.hashes[concat_ranges(self.bounds[indices], sizes)],
            lengths_to_bounds(sizes),
        )

    def shared(self, left: int, right: int) -> int:
        """Return the size of the intersection of two sets."""
        hash_arrays = (
            self.hashes[self.bounds[i] : self.bounds[i + 1]] for i in (left, right)
        )
        return len(np.intersect1d(*hash_arrays, assume_unique=True))

    def folds(self, n_bits: int) -> np.ndarray:
        """Return each set's sketch XOR-folded to ``n_bits`` bits, as a row of 64-bit words."""
        folds = np.zeros((len(self.sizes), n_bits // 64), np.uint64)
        bit_positions = self.hashes % np.uint64(n_bits)
        word_indices = sequence_indices(self.bounds) * (n_bits // 64) + (
            bit_positions >> 6
        ).view(np.int64)
        np.bitwise_xor.at(
            folds.reshape(-1), word_indices, np.uint64(1) << (bit_positions & 63)
        )
        return folds


def block_keys(
    sets: ShingleSets, similarity: SimilarityConfig
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield block join keys for non-empty sets, in their own band and then the band below if needed.

    Yields each non-empty block's key, its set index, and how many of that set's blocks can be
    pruned, which is all but ``d + 1``. A key's lowest bit is its band's parity, which distinguishes
    a set's two sketches. A set with at most ``d`` non-empty blocks may share only empty blocks with
    a match, so it also gets one sentinel key that represents them.
    """
    sizes = sets.sizes
    own_band = similarity.band(sizes)
    cross_band_indices = np.flatnonzero(
        similarity.band(similarity.smallest_partner(sizes)) < own_band
    )
    for indices, bands, max_match_sizes in (
        (np.arange(len(sizes)), own_band, similarity.largest_partner(sizes)),
        (
            cross_band_indices,
            own_band[cross_band_indices] - np.uint64(1),
            sizes[cross_band_indices],
        ),
    ):
        if not len(indices):
            continue
        members = sets.take(indices)
        starts = run_starts(
            members.hashes >> np.repeat(64 - bands, members.sizes), members.bounds
        )
        block_bounds = np.searchsorted(starts, members.bounds)
        n_prunable = (
            np.diff(block_bounds)
            - similarity.max_difference(members.sizes, max_match_sizes)
            - 1
        )
        sparse_indices = np.flatnonzero(n_prunable < 0)
        block_hashes = np.bitwise_xor.reduceat(members.hashes, starts)
        block_hashes = np.concatenate(
            [block_hashes, np.zeros(len(sparse_indices), np.uint64)]
        )
        member_indices = np.concatenate(
            [sequence_indices(block_bounds), sparse_indices]
        )
        keys = (
            mix64(block_hashes + bands[member_indices] * GOLDEN_GAMMA) << 1
            | bands[member_indices] & 1
        )
        yield keys.view(np.int64), indices[member_indices], np.maximum(
            n_prunable, 0
        ).astype(np.int32)[member_indices]


def find_verified_pairs(
    sets: ShingleSets, similarity: SimilarityConfig, groups: np.ndarray
) -> Iterator[tuple[int, int, float]]:
    """Yield matching pairs of sets from different ``groups``, with their Jaccard similarity.

    Most pairs are pruned by size and by the Hamming distance of their folded sketches; the rest are
    verified by exact intersection. The caller may merge ``groups`` in place during iteration to
    skip the remaining pairs within a merged group.
    """
    sizes = sets.sizes
    own_band = similarity.band(sizes)
    lowest_band = similarity.band(similarity.smallest_partner(sizes))
    for band in np.unique(own_band).tolist():
        members = np.flatnonzero((lowest_band <= band) & (band <= own_band))
        members = members[np.argsort(sizes[members], kind="stable")]
        folds = sets.take(members).folds(FOLD_BITS_PER_BLOCK << band)
        scan_ends = np.searchsorted(
            sizes[members], similarity.largest_partner(sizes[members]), "right"
        )
        for row, left in enumerate(members[own_band[members] == band].tolist()):
            rows = (
                row
                + 1
                + np.flatnonzero(
                    groups[members[row + 1 : scan_ends[row]]] != groups[left]
                )
            )
            distances = np.bitwise_count(folds[rows] ^ folds[row]).sum(
                axis=1, dtype=np.int64
            )
            is_candidate = distances <= similarity.max_difference(
                sizes[left], sizes[members[rows]]
            )
            for right in members[rows[is_candidate]].tolist():
                if groups[right] == groups[left]:
                    continue
                intersection_size = sets.shared(left, right)
                union_size = sizes[left] + sizes[right] - intersection_size
                if 100 * intersection_size >= similarity.percent * union_size:
                    yield left, right, intersection_size / union_size
