"""Vectorised tokenisation and hashing within a task, avoiding a Python object per word."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from tillbook.llm.arrays import (
    GOLDEN_GAMMA,
    distinct_per_sequence,
    mix64,
    sequence_indices,
    concat_ranges,
)

# Texts are processed in slices of about this size to bound each task's memory usage.
SLICE_BYTES = 1 << 19
ASCII_WHITESPACE = " \t\n\v\f\r"
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Texts:
    """Concatenated valid UTF-8 texts. Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def slices(cls, strings: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
        """Slice non-null Arrow strings in order. A text over ``max_bytes`` gets its own slice."""
        if not len(strings):
            return
        strings = strings.cast(pa.large_string())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        start_row = 0
        while start_row < len(strings):
            start_byte = offsets[start_row]
            end_row = max(
                start_row + 1,
                np.searchsorted(offsets, start_byte + max_bytes, "right") - 1,
            )
            yield cls(
                data[start_byte : offsets[end_row]].to_pybytes(),
                offsets[start_row : end_row + 1] - start_byte,
            )
            start_row = end_row

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, index: int) -> str:
        return self.data[self.bounds[index] : self.bounds[index + 1]].decode()

    @property
    def octets(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)

    def classes(self, classify: Callable[[str], int]) -> np.ndarray:
        """Return, for each byte, the class (0 to 255) of the character it belongs to."""
        table = bytes(classify(chr(code)) for code in range(128)) + bytes(128)
        classes = np.frombuffer(bytearray(self.data).translate(table), np.uint8)
        byte_offsets, alphabet, char_indices = self._beyond_ascii
        widths = np.array([len(char.encode()) for char in alphabet], np.int64)
        char_classes = np.array([classify(char) for char in alphabet], np.uint8)
        classes[byte_offsets] = np.repeat(
            char_classes[char_indices], widths[char_indices]
        )
        return classes

    def words(self, is_word_char: Callable[[str], bool]) -> Words:
        """Split into maximal runs of characters that satisfy ``is_word_char``, lowercasing A-Z."""
        return self._runs(self.data.lower(), is_word_char)

    def spaced_words(self) -> Words:
        """Split on ASCII whitespace, lowercasing A-Z."""
        return self.words(lambda char: char not in ASCII_WHITESPACE)

    def plain_words(self) -> Words:
        """Split into lowercased runs of Unicode letters, marks and digits."""
        byte_offsets, alphabet, char_indices = self._beyond_ascii
        lower_codes = np.array(
            [ord(_lower_preserving_width(char)) for char in alphabet], "<u4"
        )
        lowercased = np.frombuffer(bytearray(self.data.lower()), np.uint8)
        encoded = lower_codes[char_indices].tobytes().decode("utf-32-le").encode()
        lowercased[byte_offsets] = np.frombuffer(encoded, np.uint8)
        return self._runs(
            lowercased.tobytes(), lambda char: unicodedata.category(char)[0] in "LMN"
        )

    def code_points(
        self, text_indices: np.ndarray | int, byte_offsets: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets within the given texts."""
        starts = self.bounds[text_indices]
        trailing = self._trailing_bytes
        num_trailing = np.searchsorted(trailing, byte_offsets) - np.searchsorted(
            trailing, starts
        )
        return byte_offsets - starts - num_trailing

    def byte_places(
        self, text_indices: np.ndarray, char_offsets: np.ndarray
    ) -> np.ndarray:
        """Convert code point offsets to byte offsets; the inverse of :meth:`code_points`."""
        starts = self.bounds[text_indices]
        trailing = self._trailing_bytes
        global_offsets = starts - np.searchsorted(trailing, starts) + char_offsets
        return global_offsets + np.searchsorted(
            trailing - np.arange(len(trailing)), global_offsets, "right"
        )

    def _runs(self, lowercased: bytes, is_word_char: Callable[[str], bool]) -> Words:
        in_word = self.classes(is_word_char).view(bool)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return Words(lowercased, starts, ends, np.searchsorted(starts, self.bounds))

    @cached_property
    def _trailing_bytes(self) -> np.ndarray:
        return np.flatnonzero(self.octets & 0xC0 == 0x80)

    @cached_property
    def _beyond_ascii(self) -> tuple[np.ndarray, list[str], np.ndarray]:
        """Non-ASCII byte offsets and their dictionary-encoded characters (alphabet and indices)."""
        byte_offsets = np.flatnonzero(self.octets >= 0x80)
        codes = np.frombuffer(
            self.octets[byte_offsets].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        alphabet = np.unique(codes)
        return (
            byte_offsets,
            [chr(code) for code in alphabet.tolist()],
            np.searchsorted(alphabet, codes),
        )


@dataclass(frozen=True)
class Words:
    """Word ``w`` is ``data[starts[w]:ends[w]]``; ``bounds`` delimits the words of each text."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        return sequence_indices(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        return _hash_spans(self.data, self.starts, self.ends - self.starts)

    def spelled(self, start_word: int, end_word: int) -> list[str]:
        spans = zip(
            self.starts[start_word:end_word].tolist(),
            self.ends[start_word:end_word].tolist(),
        )
        return [self.data[start:stop].decode() for start, stop in spans]

    def stems(self, size: int) -> np.ndarray:
        """Hash each word's first ``size`` bytes, salted to differ from whole-word hashes."""
        lengths = np.minimum(self.ends - self.starts, size)
        return _hash_spans(self.data, self.starts, lengths) + np.uint64(size)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash the shingle of up to ``size`` words starting at each word; flag complete ones."""
        remaining = np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))
        combined = self.hashes.copy()
        for offset in range(1, size):
            combined *= GOLDEN_GAMMA
            combined[:-offset] += self.hashes[offset:] * (remaining[:-offset] > offset)
        return mix64(combined), remaining >= size

    def shingle_sets(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted distinct shingle hashes, with their bounds.

        A text with at least one but fewer than ``size`` words produces a single shingle.
        """
        hashes, word_indices = self._counted_shingles(size)
        return distinct_per_sequence(hashes, np.searchsorted(word_indices, self.bounds))

    def min_hashes(self, size: int = 5) -> np.ndarray:
        """Return each text's MinHash, shared by its exact duplicates and most near duplicates."""
        hashes, word_indices = self._counted_shingles(size)
        min_hashes = np.full(len(self.counts), np.iinfo(np.uint64).max, np.uint64)
        np.minimum.at(min_hashes, self.owners[word_indices], hashes)
        return min_hashes

    def _counted_shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        hashes, is_included = self.shingles(size)
        is_included[self.bounds[:-1][self.counts > 0]] = True
        return hashes[is_included], np.flatnonzero(is_included)


def pack_texts(strings: Iterable[str]) -> Texts:
    encoded = [string.encode() for string in strings]
    return Texts(b"".join(encoded), np.cumsum([0, *map(len, encoded)]))


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Yield record batch slices, each paired with the contents of its ``text`` column."""
    for batch in batches:
        offset = 0
        for texts in Texts.slices(batch["text"], max_bytes):
            yield batch.slice(offset, len(texts)), texts
            offset += len(texts)


def _lower_preserving_width(char: str) -> str:
    """Lowercase a character unless that would change its width, so that offsets stay valid."""
    lower = char.lower()
    return (
        lower if len(lower) == 1 and len(lower.encode()) == len(char.encode()) else char
    )


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span, reading eight bytes at a time."""
    windows = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    hashes = mix64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.view(np.uint64) * GOLDEN_GAMMA
    long_spans = np.flatnonzero(lengths > 8)
    num_extra_chunks = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, num_extra_chunks)
    offsets = 8 * concat_ranges(1, num_extra_chunks)
    chunks = (
        windows[starts[span_indices] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - offsets, 8)]
    )
    np.add.at(
        hashes,
        span_indices,
        mix64(mix64(chunks) + offsets.view(np.uint64) * GOLDEN_GAMMA),
    )
    return hashes
