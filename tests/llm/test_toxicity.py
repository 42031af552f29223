"""Tests for maximal-scoring segments and toxicity model accuracy on held-out documents."""

from __future__ import annotations

import random
import shutil
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import create_docs, collect_sorted_by_id, generate_words, stored
from tests.support import data_folder
from tillbook.llm import queries
from tillbook.llm.toxicity import (
    fit_toxicity,
    find_maximal_segments,
    score_toxicity,
    drop_toxic_documents,
)

# Made-up insults.
TOXIC_WORDS = ["zorg", "vrax", "quenk"]


def brute_force_maximal_segments(
    scores: list[int], offset: int = 0
) -> list[tuple[int, int, int]]:
    """Find the highest-scoring segment (shortest on ties), then recurse on both sides of it."""
    spans = [(a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    a, b = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[a:b]) <= 0:
        return []
    best = (offset + a, offset + b - 1, sum(scores[a:b]))
    return [
        *brute_force_maximal_segments(scores[:a], offset),
        best,
        *brute_force_maximal_segments(scores[b:], offset + b),
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from([-2, -2, -2, 1, 3, 4, 7]), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    positions = [position for position, score in enumerate(scores) if score > 0]
    segments = find_maximal_segments(
        positions, [scores[position] for position in positions], background=-2
    )
    assert [
        (s.first, s.last, s.score) for s in segments
    ] == brute_force_maximal_segments(scores)


@pytest.fixture(scope="module")
def model(spark):
    rng, texts = random.Random(4), []
    for doc_id in range(400):
        words = generate_words(rng, rng.randint(30, 90)) + rng.choices(
            TOXIC_WORDS, k=5 * (doc_id % 5 == 0)
        )
        texts.append(" ".join(rng.sample(words, len(words))))
    labels_df = spark.range(400).selectExpr("id AS doc_id", "int(id % 5 = 0) AS toxic")
    return fit_toxicity(create_docs(spark, texts), labels_df)


def test_locates_toxic_passages_in_long_text(spark, model):
    filler = " ".join(generate_words(random.Random(5), 20_000))
    passages = ["Zorg, ba vrax ké QUENK zorg", "vraxes quenkish lo zorgs zorg"]
    text = f"\N{BASKET} {filler} {passages[0]}! {filler} {passages[1]} {filler}"
    docs_df = create_docs(spark, [text, filler, "", None])
    toxic_row, *non_toxic_rows = collect_sorted_by_id(score_toxicity(docs_df, model))
    assert toxic_row["score"] > 0.9
    assert [
        text[span["start"] : span["end"]] for span in toxic_row["passages"]
    ] == passages
    assert [(row["score"], row["passages"]) for row in non_toxic_rows] == [(0, [])] * 3
    assert [
        row["doc_id"]
        for row in collect_sorted_by_id(drop_toxic_documents(docs_df, model))
    ] == [1, 2, 3]


def test_held_out_precision_and_recall(spark):
    predictions = collect_sorted_by_id(
        queries.toxicity_scores(spark, data_folder("sf0.1"))
    )
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0)
        for row in predictions
    )
    outcomes = [
        (predictions[label["doc_id"]]["predicted"], label["toxic"])
        for label in stored("sf0.1", "labels")
        if predictions[label["doc_id"]]["held_out"]
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives > 9 * outcomes.count(
        (0, 1)
    ) and true_positives > 19 * outcomes.count((1, 0))


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    folder = data_folder("sf0.01")
    shutil.copy(f"{folder}/documents.parquet", tmp_path)
    labels_df = queries.read_table(spark, folder, "labels")
    flipped_df = labels_df.withColumn(
        "toxic", labels_df.toxic.bitwiseXOR(queries.held_out().cast("int"))
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    before, after = (
        collect_sorted_by_id(queries.toxicity_scores(spark, str(f)))
        for f in (folder, tmp_path)
    )
    assert before == after and any(row["predicted"] for row in before)
