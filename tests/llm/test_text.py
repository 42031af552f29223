"""Tests for batched word splitting and hashing against per-text Python references."""

from __future__ import annotations

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tillbook.llm.text import Texts, pack_texts

TEXTS = st.lists(
    st.text("aAb \n\0Éé.日\N{BASKET}\N{NO-BREAK SPACE}", max_size=40), max_size=6
)


def spaced(text: str) -> list[str]:
    return [word.decode() for word in text.encode().lower().split()]


@settings(deadline=None)
@given(TEXTS)
def test_words_respect_text_boundaries_and_hash_without_collisions(strings):
    texts = pack_texts(strings)
    for words, reference_split in (
        (texts.spaced_words(), spaced),
        (texts.plain_words(), lambda text: re.findall(r"\w+", text.lower())),
    ):
        assert [words.spelled(*span) for span in pairwise(words.bounds)] == list(
            map(reference_split, strings)
        )
        decoded = words.spelled(0, len(words))
        assert (
            len(set(decoded))
            == len(set(words.hashes))
            == len(set(zip(decoded, words.hashes)))
        )


@settings(deadline=None)
@given(TEXTS)
def test_shingle_overlap_matches_word_ngram_overlap(strings):
    hashes, bounds = pack_texts(strings).spaced_words().shingle_sets(3)
    actual = [set(hashes[start:end]) for start, end in pairwise(bounds)]
    expected = [
        {tuple(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))}
        for words in map(spaced, strings)
    ]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


@settings(deadline=None)
@given(TEXTS)
def test_converts_between_byte_and_code_point_offsets(strings):
    texts = pack_texts(strings)
    for index, string in enumerate(strings):
        char_offsets = np.arange(len(string) + 1)
        byte_offsets = texts.bounds[index] + np.array(
            [len(string[:n].encode()) for n in char_offsets]
        )
        assert (texts.code_points(index, byte_offsets) == char_offsets).all()
        assert (
            texts.byte_places(np.full(len(char_offsets), index), char_offsets)
            == byte_offsets
        ).all()


def test_slices_preserve_text_boundaries_and_order():
    strings = ["skipped", "", "long" * 9, "é", "ab", "", "cd"]
    slices = list(Texts.slices(pa.array(strings).slice(1), max_bytes=4))
    assert [[texts[n] for n in range(len(texts))] for texts in slices] == [
        [""],
        ["long" * 9],
        ["é", "ab", ""],
        ["cd"],
    ]
