"""Detect document licenses by word-level template matching.

All texts in a batch are searched for template anchors at once. Each template's automaton then runs
only on context windows around its anchors, wide enough to contain any match. No shuffle is needed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.llm.arrays import HashSet
from tillbook.llm.corpus import map_texts
from tillbook.llm.license_texts import FAMILY_PHRASES, standard_templates
from tillbook.llm.templates import Template, split_words
from tillbook.llm.text import Texts, Words, pack_texts

MENTION_TYPE = pa.struct({"label": pa.string(), "word": pa.int64()})
MATCH_TYPE = pa.struct(
    {
        "label": pa.string(),
        "first_word": pa.int64(),
        "end_word": pa.int64(),
        "score": pa.float64(),
    }
)
FINDINGS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "mentions": pa.list_(MENTION_TYPE),
        "matches": pa.list_(MATCH_TYPE),
    }
)


class LicenseScanner:
    """Scan texts for license template matches and license family mentions.

    ``templates`` contains (label, markup) pairs; ``phrases`` maps literal phrases to labels.
    """

    def __init__(
        self,
        templates: Iterable[tuple[str, str]] | None = None,
        phrases: Mapping[str, str] = FAMILY_PHRASES,
    ):
        template_specs = standard_templates() if templates is None else templates
        self.templates = [Template(label, markup) for label, markup in template_specs]
        self._anchors = [_hash_words(template.anchor) for template in self.templates]
        self._phrases = [
            (_hash_words(split_words(phrase)), label)
            for phrase, label in phrases.items()
        ]
        search_phrases = [*self._anchors, *(phrase for phrase, _ in self._phrases)]
        self._openers = HashSet(
            np.unique(np.array([phrase[0] for phrase in search_phrases], np.uint64))
        )

    def scan(self, texts: Texts) -> pa.StructArray:
        words = texts.words(_is_word_character)
        candidates, _ = self._openers.find(words.hashes)
        mentions = defaultdict(list)
        matches = defaultdict(list)
        for phrase, label in self._phrases:
            for position in _find_phrase_positions(phrase, words, candidates):
                text_idx = words.owners[position]
                mentions[text_idx].append((label, position - words.bounds[text_idx]))
        for template, anchor in zip(self.templates, self._anchors):
            positions = _find_phrase_positions(anchor, words, candidates)
            for text_idx, window_start, window_end in _merge_context_windows(
                words, positions, template.max_words
            ):
                offset = window_start - words.bounds[text_idx]
                for start, end, n_literal_words in template.find(
                    words.spelled(window_start, window_end)
                ):
                    score = n_literal_words / (end - start)
                    matches[text_idx].append(
                        (template.label, offset + start, offset + end, score)
                    )
        word_counts = enumerate(words.counts.tolist())
        return pa.array(
            [(n, mentions[text_idx], matches[text_idx]) for text_idx, n in word_counts],
            FINDINGS_TYPE,
        )


def scan_licenses(docs: DataFrame, scanner: LicenseScanner | None = None) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``mentions`` and ``matches`` for each row.

    ``mentions`` lists every mention of a license family: ``label`` and starting ``word``.
    ``matches`` lists every span that matches a template: ``label``, ``first_word``, the exclusive
    ``end_word``, and ``score``, the fraction of its words that match literally, not by wildcard.
    Word positions are zero-based. A null or empty text has no words, and both lists are empty.
    """
    findings = map_texts((scanner or LicenseScanner()).scan, FINDINGS_TYPE).alias(
        "findings"
    )
    return docs.select("doc_id", findings).select("doc_id", "findings.*")


def _is_word_character(char: str) -> bool:
    return char.isalnum() or not char.isascii()


def _hash_words(phrase: list[str]) -> np.ndarray:
    return pack_texts(phrase).words(_is_word_character).hashes


def _find_phrase_positions(
    phrase: np.ndarray, words: Words, candidates: np.ndarray
) -> np.ndarray:
    positions = candidates[words.hashes[candidates] == phrase[0]]
    if not len(positions):
        return positions
    positions = positions[
        positions + len(phrase) <= words.bounds[words.owners[positions] + 1]
    ]
    for offset in range(1, len(phrase)):
        positions = positions[words.hashes[positions + offset] == phrase[offset]]
    return positions


def _merge_context_windows(
    words: Words, positions: np.ndarray, radius: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the windows within ``radius`` of sorted ``positions``, merging overlaps in each text."""
    if not len(positions):
        return
    text_indices = words.owners[positions]
    starts = np.maximum(positions - radius, words.bounds[text_indices])
    ends = np.minimum(positions + radius, words.bounds[text_indices + 1])
    is_new_window = np.append(True, starts[1:] >= ends[:-1])
    yield from zip(
        text_indices[is_new_window],
        starts[is_new_window],
        ends[np.append(is_new_window[1:], True)],
    )
