"""Test Hamming index recall and contamination matches against brute-force search."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    create_docs,
    collect_sorted_by_id,
    mutate_words,
    generate_words,
    stored,
)
from tests.support import data_folder, get_physical_plan
from tillbook.llm import queries
from tillbook.llm.decontamination import find_contamination, without_contaminated
from tillbook.llm.simhash import HammingIndex, SimHasher
from tillbook.operators.lookups import BROADCAST_LIMIT_KEY
from tillbook.session import using_settings


def shingles(text: str) -> list[tuple]:
    words = re.findall(r"[^\W_]+", text.lower())
    return list(zip(*(words[offset:] for offset in range(5))))


def brute_force_window_matches(
    texts: list[str], items: list[str]
) -> dict[tuple[int, int], float]:
    shingled_items = list(map(shingles, items))
    item_freq = Counter(
        shingle for item in set(items) for shingle in set(shingles(item))
    )
    n_valid_items = sum(bool(shingles(item)) for item in set(items))

    def sum_idf(shingle_set: set) -> float:
        return sum(
            math.log1p(n_valid_items / item_freq[shingle]) for shingle in shingle_set
        )

    similarities = {}
    for doc_id, doc_shingles in enumerate(map(shingles, texts)):
        for item_id, item_shingles in enumerate(shingled_items):
            if not set(item_shingles).isdisjoint(doc_shingles):
                windows = (
                    doc_shingles[i : i + len(item_shingles)]
                    for i in range(len(doc_shingles))
                )
                max_overlap = max(
                    sum_idf(set(window) & set(item_shingles)) for window in windows
                )
                similarities[doc_id, item_id] = max_overlap / sum_idf(
                    set(item_shingles)
                )
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.75
    }


def similarities_by_pair(rows: list[dict]) -> dict[tuple[int, int], float]:
    return {
        (row["doc_id"], m["item_id"]): m["similarity"]
        for row in rows
        for m in row["matches"]
    }


@pytest.mark.parametrize("radius", [0, 7, 15, 20])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    indexed = rng.integers(0, 2**64, 300, np.uint64)
    flip_masks = np.packbits(
        rng.random((3_000, 64)) < rng.random((3_000, 1)) * 0.4
    ).view(np.uint64)
    probes = np.tile(indexed, 10) ^ flip_masks
    actual = [
        pair
        for batch in HammingIndex(indexed, radius).search(probes)
        for pair in zip(*batch)
    ]
    assert actual and actual == list(
        zip(*np.nonzero(np.bitwise_count(probes[:, None] ^ indexed) <= radius))
    )


@pytest.mark.parametrize("length", [1, 40, 255, 256])
def test_sliding_fingerprint_matches_standalone_window(length):
    hashes = np.random.default_rng(1).integers(0, 2**64, 2_000, np.uint64)
    starts = np.arange(0, 1_700, 100)
    lengths = np.full(17, length)
    expected = [
        SimHasher(hashes[i : i + length], 999).fingerprints(starts[:1], lengths[:1])
        for i in starts
    ]
    assert (
        SimHasher(hashes, length).fingerprints(starts, lengths)
        == np.concatenate(expected)
    ).all()


@pytest.mark.parametrize(
    "block_bytes", [2_000, 10**6], ids=["several blocks", "one block"]
)
def test_detects_edited_items_and_ignores_shared_instruction(spark, block_bytes):
    rng = random.Random(10)
    instruction = generate_words(rng, 40)
    items = [generate_words(rng, rng.randint(30, 60)) for _ in range(12)]
    items += [instruction + generate_words(rng, 8) for _ in range(8)] + [
        generate_words(rng, 5),
        ["too", "short"],
    ]
    injected = [mutate_words(rng, item, i % 2) for i, item in enumerate(items[:12])]
    injected += [
        items[0][:12],
        mutate_words(rng, items[1], 8),
        instruction,
        items[20],
        items[21],
    ]
    texts = [
        " ".join(generate_words(rng, 50) + words + generate_words(rng, 50))
        for words in injected
    ]
    texts += [
        ", ".join(items[2]).upper(),
        " ".join(items[3][:-3]),
        " ".join(items[4] + items[5]),
    ]
    items = [" ".join(item) for item in [*items, items[0]]]

    benchmark = create_docs(spark, [*items, None]).toDF("item_id", "text")
    actual = collect_sorted_by_id(
        find_contamination(
            create_docs(spark, texts), benchmark, block_bytes=block_bytes
        )
    )
    assert similarities_by_pair(actual) == pytest.approx(
        brute_force_window_matches(texts, items), abs=1e-3
    )
    assert [row["doc_id"] for row in actual if not row["contaminated"]] == [
        12,
        13,
        14,
        16,
    ]
    assert [texts[0][m["start"] : m["end"]] for m in actual[0]["matches"]] == [
        items[0]
    ] * 2
    clean_rows = collect_sorted_by_id(
        without_contaminated(
            create_docs(spark, texts), benchmark, block_bytes=block_bytes
        )
    )
    assert clean_rows == [{"doc_id": i, "text": texts[i]} for i in (12, 13, 14, 16)]


@pytest.mark.parametrize("operator", [find_contamination, without_contaminated])
def test_single_block_benchmark_runs_in_one_pass_without_shuffle(spark, operator):
    docs = create_docs(spark, ["one two three four five six", "something else"])
    with using_settings(spark, {BROADCAST_LIMIT_KEY: "0"}):
        plan = get_physical_plan(operator(docs, docs.toDF("item_id", "text")))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_contamination_query_matches_brute_force(spark):
    texts, items = (
        [row["text"] for row in stored("sf0.01", table)]
        for table in ("documents", "benchmark")
    )
    actual = collect_sorted_by_id(
        queries.benchmark_contamination(spark, data_folder("sf0.01"))
    )
    expected = brute_force_window_matches(texts, items)
    assert expected and similarities_by_pair(actual) == pytest.approx(
        expected, abs=1e-3
    )
