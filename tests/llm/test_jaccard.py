"""Test the parity-sketch Jaccard join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import (
    ODD_TEXTS,
    create_docs,
    collect_sorted_by_id,
    query_documents,
    mutate_words,
    generate_words,
    create_docs_from_rows,
)
from tests.support import assert_same_rows, calls_to, data_folder, collect_tuples
from tillbook.llm import queries
from tillbook.llm.block_join import HOT_KEY_THRESHOLD, assign_shards
from tillbook.llm.jaccard import JaccardJoin
from tillbook.llm.parity import SimilarityConfig, block_keys
from tillbook.llm.text import pack_texts


def shingles(text: str | None, size: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_similar_pairs(
    texts: list[str | None], similarity: SimilarityConfig
) -> dict[tuple[int, int], float]:
    shingle_sets = enumerate(shingles(text, similarity.shingle_words) for text in texts)
    return {
        (i, j): len(a & b) / len(a | b)
        for (i, a), (j, b) in combinations(shingle_sets, 2)
        if a and 100 * len(a & b) >= similarity.percent * len(a | b)
    }


def reference_component_labels(n_docs: int, edges) -> list[int]:
    labels = list(range(n_docs))
    for src, dst in edges:
        min_label, max_label = sorted((labels[src], labels[dst]))
        labels = [min_label if label == max_label else label for label in labels]
    return labels


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Generate clusters near the threshold and band edges, a chain, boilerplate and duplicates."""
    rng, corpus = random.Random(1), []
    for length in (8, 12, 40, 150, 255, 300, 520, 1400):
        base = generate_words(rng, length)
        corpus += [
            mutate_words(rng, base, rng.randint(0, length // 25)) for _ in range(8)
        ]
        corpus += [
            base,
            *(base[: 4 + (length - 4) * 3 // 4 + offset] for offset in (-1, 0, 1)),
        ]
    large_cluster_base = generate_words(rng, 120)
    corpus += [
        mutate_words(rng, large_cluster_base, rng.randint(1, 4)) for _ in range(70)
    ]
    chain_words = generate_words(rng, 400)
    corpus += [chain_words[start : start + 100] for start in range(0, 300, 12)]
    footer = generate_words(rng, 60)
    corpus += [
        generate_words(rng, rng.randint(5, 60)) + footer
        for _ in range(3 * HOT_KEY_THRESHOLD)
    ]
    corpus = (
        [" ".join(words) for words in corpus]
        + ODD_TEXTS * 2
        + ["ONE", "one two three four"]
    )
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize(
    ("similarity", "piece_docs"),
    [(SimilarityConfig(), 6), (SimilarityConfig(2, 60), 999)],
)
def test_links_and_components_match_brute_force(spark, texts, similarity, piece_docs):
    join = JaccardJoin(create_docs(spark, texts), similarity, piece_docs)
    expected = brute_force_similar_pairs(texts, similarity)

    actual = collect_sorted_by_id(join.components())
    assert [row["component_id"] for row in actual] == reference_component_labels(
        len(texts), expected
    )
    shingle_counts = [len(shingles(text, similarity.shingle_words)) for text in texts]
    assert [row["n_shingles"] for row in actual] == shingle_counts

    representatives = reference_component_labels(
        len(texts), [pair for pair, score in expected.items() if score == 1]
    )
    assert [
        row["representative"] for row in collect_sorted_by_id(join.membership())
    ] == representatives
    representative_links = [
        (*pair, score)
        for pair, score in expected.items()
        if set(pair) <= set(representatives)
    ]
    assert sorted(collect_tuples(join.links())) == representative_links
    degrees = Counter(doc_id for pair in expected for doc_id in pair)
    assert [row["n_links"] for row in collect_sorted_by_id(join.link_counts())] == [
        degrees[doc_id] for doc_id in range(len(texts))
    ]


def test_components_query_matches_reference_sql(spark):
    data_dir = data_folder("sf0.01")
    expected = query_documents(
        data_dir, queries.reference_sql("near_duplicate_components")
    )
    assert any(row["doc_id"] != row["component_id"] for row in expected)
    assert_same_rows(queries.near_duplicate_components(spark, data_dir), expected)


def test_shared_footer_generates_no_candidates(spark):
    rng = random.Random(2)
    footer = generate_words(rng, 120)
    join = JaccardJoin(
        create_docs(
            spark, (" ".join(generate_words(rng, 250) + footer) for _ in range(300))
        )
    )
    assert join.candidates().isEmpty()


def test_boilerplate_heavy_pages_avoid_all_pairs_comparison(spark):
    rng = random.Random(2)
    footer = generate_words(rng, 200)
    pages = [
        " ".join(generate_words(rng, rng.randint(40, 250)) + footer) for _ in range(300)
    ]
    join = JaccardJoin(create_docs(spark, pages), piece_docs=8)
    with calls_to(spark, "groupBy") as group_by_calls:
        assert join.components().where("doc_id != component_id").isEmpty()
    n_shuffled_rows = sum(
        df.count() for df, _ in group_by_calls if "tile" in df.columns
    )
    assert len(pages) < n_shuffled_rows <= 2 * len(pages)


def test_small_clusters_share_tiles_without_merging_components(spark):
    rng = random.Random(3)
    pairs = [
        (words, mutate_words(rng, words, 1))
        for words in (generate_words(rng, 120) for _ in range(100))
    ]
    join = JaccardJoin(
        create_docs(spark, (" ".join(words) for pair in pairs for words in pair))
    )
    with calls_to(spark, "groupBy") as group_by_calls:
        actual = collect_sorted_by_id(join.components())
    assert [row["component_id"] for row in actual] == [i - i % 2 for i in range(200)]
    (tiled_df,) = (df for df, _ in group_by_calls if "tile" in df.columns)
    assert tiled_df.select("home", "tile").distinct().count() <= 4


def test_deduplicates_by_doc_id_and_drops_null_ids(spark):
    rows = [
        (5, "a b c"),
        (5, "a b c"),
        (None, "a b c"),
        (-1, "A B C"),
        (7, None),
        (8, None),
    ]
    actual = collect_tuples(
        JaccardJoin(create_docs_from_rows(spark, rows)).components()
    )
    assert sorted(actual) == [(-1, 1, -1), (5, 1, -1), (7, 0, 7), (8, 0, 8)]


def test_sketch_distance_is_bounded_by_symmetric_difference(texts):
    texts = [text for text in texts if shingles(text, 5)][:80]
    shingle_sets = SimilarityConfig().sets(pack_texts(texts))
    sketches, (keys, doc_indices, _) = shingle_sets.folds(256), next(
        block_keys(shingle_sets, SimilarityConfig())
    )
    bands = SimilarityConfig().band(shingle_sets.sizes)
    for i, j in combinations(range(len(texts)), 2):
        symmetric_diff = (
            shingle_sets.sizes[i]
            + shingle_sets.sizes[j]
            - 2 * shingle_sets.shared(i, j)
        )
        assert np.bitwise_count(sketches[i] ^ sketches[j]).sum() <= symmetric_diff
        if bands[i] == bands[j]:
            assert (
                len(np.setdiff1d(keys[doc_indices == i], keys[doc_indices == j]))
                <= symmetric_diff
            )


def test_hot_key_is_spread_across_shards_that_each_meet_hot_key_threshold():
    shard_assignments = [
        assign_shards(np.full(500, 42), 500 * i + np.arange(500), 64) for i in range(40)
    ]
    shard_sizes = np.unique(np.concatenate(shard_assignments), return_counts=True)[1]
    assert (
        shard_sizes.min() >= HOT_KEY_THRESHOLD
        and shard_sizes.max() < shard_sizes.sum() / 5
    )


@pytest.mark.parametrize("arguments", [(0, 75), (5, 50), (5, 101)])
def test_rejects_invalid_similarity_config(arguments):
    with pytest.raises(ValueError):
        SimilarityConfig(*arguments)
