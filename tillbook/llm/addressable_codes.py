"""Directly addressable codes: variable-length integers with random access.

Each value is split into chunks, low bits first. Level 1 holds the first chunk of every value,
level 2 the second chunk of the values that need one, and so on. Each level has a bitmap of
continuation bits. A value's index in the next level is the number of set bits before it, which a
rank directory gives in constant time (Brisaboa, Ladra and Navarro, "DACs: bringing direct access to
variable-length codes", 2013).

The encoding is a sequence of little-endian 64-bit words:

    number of levels
    per level: chunk width in bits, number of chunks
    per level: the chunks, bit-packed from the lowest bits up without crossing word boundaries
               except for the last level: the bitmap, padded to blocks of 512 bits,
                                          and the number of set bits before each block
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WORD = np.dtype("<u8")
BLOCK_WORDS = 8
BLOCK_BITS = 64 * BLOCK_WORDS


def encode(values: np.ndarray) -> np.ndarray:
    """Encode unsigned integers of up to 32 bits as 64-bit words, using optimal chunk widths."""
    widths = optimal_chunk_widths(values)
    remaining = values.astype(np.uint32)
    header = [len(widths)]
    body = []
    for level, width in enumerate(widths, 1):
        header += [width, len(remaining)]
        body.append(_pack_chunks(remaining & np.uint32((1 << width) - 1), width))
        if level < len(widths):
            remaining = remaining >> width
            has_more = np.pad(remaining > 0, (0, -len(remaining) % BLOCK_BITS))
            bitmap = np.packbits(has_more, bitorder="little").view(WORD)
            popcounts = (
                np.bitwise_count(bitmap)
                .reshape(-1, BLOCK_WORDS)
                .sum(axis=1, dtype=WORD)
            )
            body += [bitmap, np.cumsum(popcounts) - popcounts]
            remaining = remaining[np.flatnonzero(has_more)]
    return np.concatenate([np.array(header, WORD), *body])


def optimal_chunk_widths(values: np.ndarray) -> list[int]:
    """Find the chunk widths that minimize size, by dynamic programming over bit positions."""
    length_counts = np.bincount(np.frexp(values | 1)[1], minlength=2)
    max_bits = len(length_counts) - 1
    # Maps each starting bit position to the minimum size in bits and the widths that achieve it.
    best: dict[int, tuple[float, list[int]]] = {max_bits: (0.0, [])}
    for low in reversed(range(max_bits)):
        count = length_counts[low + 1 :].sum()
        candidates = []
        for high in range(low + 1, max_bits + 1):
            unit_cost = 64 / (64 // (high - low)) + (high < max_bits) * (
                1 + 64 / BLOCK_BITS
            )
            candidates.append(
                (count * unit_cost + best[high][0], [high - low, *best[high][1]])
            )
        best[low] = min(candidates)
    return best[0][1]


@dataclass(frozen=True)
class _Level:
    width: int
    count: int
    chunks: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        word, slot = np.divmod(indices, 64 // self.width)
        return (
            self.chunks[word] >> (slot * self.width).astype(WORD)
            & (1 << self.width) - 1
        )

    def continues(self, indices: np.ndarray) -> np.ndarray:
        return (self.bitmap[indices // 64] >> (indices % 64).astype(WORD) & 1).astype(
            bool
        )

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Count the set bits before each index, from the rank directory and at most eight words."""
        block, word = indices // BLOCK_BITS, indices // 64
        low_mask = (np.uint64(1) << (indices % 64).astype(WORD)) - np.uint64(1)
        ranks = self.directory[block] + np.bitwise_count(self.bitmap[word] & low_mask)
        for offset in range(BLOCK_WORDS - 1):
            block_word = block * BLOCK_WORDS + offset
            ranks += np.bitwise_count(self.bitmap[block_word]) * (block_word < word)
        return ranks.astype(np.int64)


class AddressableCode:
    """A view of encoded words. Construction reads only the header, so they can be memory-mapped."""

    def __init__(self, words: np.ndarray):
        num_levels = int(words[0])
        offset = 1 + 2 * num_levels
        self.levels: list[_Level] = []
        for level, (width, count) in enumerate(
            words[1:offset].reshape(-1, 2).tolist(), 1
        ):
            num_blocks = -(-count // BLOCK_BITS) if level < num_levels else 0
            sections = []
            for size in (
                -(-count // (64 // width)),
                num_blocks * BLOCK_WORDS,
                num_blocks,
            ):
                sections.append(words[offset : offset + size])
                offset += size
            self.levels.append(_Level(width, count, *sections))

    def __len__(self) -> int:
        return self.levels[0].count

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Decode only the values at ``positions``, reading a few words per level for each."""
        if len(positions) and not 0 <= positions.min() <= positions.max() < len(self):
            raise IndexError(f"A position lies outside the {len(self)} values")
        values = np.zeros(len(positions), WORD)
        pending = np.arange(len(positions))
        indices, shift = positions.astype(np.int64), 0
        for level in self.levels:
            values[pending] |= level.chunks_at(indices) << shift
            if level is not self.levels[-1]:
                has_more = level.continues(indices)
                pending = pending[has_more]
                indices = level.rank(indices[has_more])
                shift += level.width
        return values.astype(np.uint32)

    def decode(self) -> np.ndarray:
        """Decode all values, working from the last level to the first."""
        high_bits = None
        for level in reversed(self.levels):
            values = _unpack_chunks(level.chunks, level.width)[: level.count]
            if high_bits is not None:
                has_more = np.unpackbits(
                    level.bitmap.view(np.uint8), bitorder="little"
                ).view(bool)
                values[np.flatnonzero(has_more)] |= high_bits << level.width
            high_bits = values
        return high_bits


def _shifts(width: int) -> np.ndarray:
    return np.arange(64 // width, dtype=WORD) * np.uint64(width)


def _pack_chunks(chunks: np.ndarray, width: int) -> np.ndarray:
    chunks_per_word = 64 // width
    rows = np.pad(chunks, (0, -len(chunks) % chunks_per_word)).reshape(
        -1, chunks_per_word
    )
    return rows @ (np.uint64(1) << _shifts(width))


def _unpack_chunks(words: np.ndarray, width: int) -> np.ndarray:
    chunks = (words[:, None] >> _shifts(width)).astype(np.uint32).reshape(-1)
    return chunks & np.uint32((1 << width) - 1)
