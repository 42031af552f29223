"""Test quality rules against a Python reference, and both quality models on held-out labels."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from statistics import fmean

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import create_docs, collect_sorted_by_id, stored
from tests.support import data_folder, get_physical_plan, collect_tuples
from tillbook.llm import queries
from tillbook.llm.quality_classifier import (
    classify_quality,
    parse_site,
    with_site_rates,
)
from tillbook.llm.quality_rules import apply_quality_rules, fit_ratio_model

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def split_words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def reference_metrics(text: str) -> tuple:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_metrics_match_python_reference(spark, mixed_dir, mixed_texts):
    result_df = queries.quality_verdicts(spark, mixed_dir)
    assert "Python" not in get_physical_plan(result_df)
    actual = collect_sorted_by_id(result_df)
    assert [tuple(row[name] for name in METRIC_COLUMNS) for row in actual] == [
        reference_metrics(text or "") for text in mixed_texts
    ]
    assert not any(row["kept"] and row["base_failed"] for row in actual)


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    def extract_ngrams(text: str) -> list:
        return [*text.split(), *zip(text.split(), text.split()[1:])]

    texts = ["a b a c", "b a", "c c c c", "a b", "a", "b c a"]
    docs = create_docs(spark, texts)
    trusted_df = docs.where("doc_id != 2 AND pmod(xxhash64(text), 5) != 0")
    raw_counts = Counter(ngram for text in texts for ngram in extract_ngrams(text))
    target_counts = Counter(
        ngram
        for row in collect_sorted_by_id(trusted_df)
        for ngram in extract_ngrams(row["text"])
    )
    target_fraction = target_counts.total() / raw_counts.total()
    log_ratios = {
        ngram: math.log(
            (target_counts[ngram] + 2) / (raw_counts[ngram] * target_fraction + 2)
        )
        for ngram in raw_counts
    }
    expected = [fmean(map(log_ratios.get, extract_ngrams(text))) for text in texts]
    actual = collect_sorted_by_id(
        apply_quality_rules(docs, fit_ratio_model(docs, trusted_df, prior_count=2))
    )
    assert [row["log_ratio"] for row in actual] == pytest.approx(expected, abs=1e-6)
    assert min(expected) == expected[2] < 0


@pytest.fixture(scope="module")
def halves(spark):
    """Return the documents, training labels (even ids) and held-out labels (odd ids)."""
    docs, labels = (
        queries.read_table(spark, data_folder("sf0.01"), name)
        for name in ("documents", "labels")
    )
    held_out_labels = [row for row in stored("sf0.01", "labels") if row["doc_id"] % 2]
    return docs, labels.where("doc_id % 2 = 0"), held_out_labels


def keep_rate(predictions: list[dict], labels: list[dict], quality: int) -> float:
    keep_flags = [
        predictions[row["doc_id"]]["kept"]
        for row in labels
        if row["quality"] == quality
    ]
    return sum(keep_flags) / len(keep_flags)


def test_likelihood_ratio_rejects_low_quality_docs_that_pass_base_rules(halves):
    docs, train_labels, held_out_labels = halves
    trusted_df = docs.join(train_labels.where("quality = 1"), "doc_id", "left_semi")
    predictions = collect_sorted_by_id(
        apply_quality_rules(docs, fit_ratio_model(docs, trusted_df))
    )
    passing_labels = [
        row for row in held_out_labels if not predictions[row["doc_id"]]["base_failed"]
    ]
    assert keep_rate(predictions, passing_labels, quality=1) > 0.98
    assert keep_rate(predictions, passing_labels, quality=0) < 0.35


def test_classifier_generalises_to_held_out_labels(halves):
    docs, train_labels, held_out_labels = halves
    predictions = collect_sorted_by_id(
        classify_quality(docs, train_labels, col("source"), col("lang"))
    )
    assert keep_rate(predictions, held_out_labels, quality=1) > 0.98
    assert keep_rate(predictions, held_out_labels, quality=0) < 0.15


def compute_site_rates(
    spark, rows: list[tuple[str, str, float]]
) -> dict[tuple, tuple[float, float]]:
    scored_df = spark.createDataFrame(
        [
            (doc_id, (host, path), score)
            for doc_id, (host, path, score) in enumerate(rows)
        ],
        "doc_id long, site struct<host string, path string>, text_score double",
    )
    rates_df = with_site_rates(scored_df).select(
        "site.*", "text_score", "host_rate", "path_rate"
    )
    return {row[:3]: row[3:] for row in collect_tuples(rates_df)}


def test_only_sparse_site_rates_shrink_towards_parent_rate(spark):
    rng, rows = random.Random(6), []
    for host in range(40):
        host_rate = rng.betavariate(7, 3)
        for path in range(4):
            path_rate = rng.betavariate(8 * host_rate, 8 * (1 - host_rate))
            rows += [
                (f"h{host}", f"p{path}", float(rng.random() < path_rate))
                for _ in range(25)
            ]
    rows += [("large", "p", 0.0)] * 100 + [("large", "new", 1.0)]
    rates = compute_site_rates(
        spark, rows + [("sparse", "p", 0.0)] * 2 + [("single", "p", 0.0)]
    )
    global_rate = sum(score for *_, score in rows) / len(rows)
    assert rates["single", "p", 0] == pytest.approx(
        (global_rate, global_rate), abs=0.01
    )
    assert (
        rates["large", "p", 0][0]
        < 0.1
        < 0.45
        < rates["sparse", "p", 0][0]
        < global_rate
    )
    assert rates["large", "new", 1][1] == pytest.approx(rates["large", "new", 1][0])
    assert rates["large", "p", 0][1] < rates["large", "p", 0][0]


def test_pools_sites_that_differ_only_by_sampling_noise(spark):
    rng = random.Random(7)
    rates = compute_site_rates(
        spark, [(f"h{i % 200}", "p", float(rng.random() < 0.7)) for i in range(2_000)]
    )
    assert all(0.62 < path_rate < 0.78 for _, path_rate in rates.values())


def test_site_rate_determines_prediction_for_ambiguous_text(spark):
    good_text, junk_text, ambiguous_text = (
        "Plain words make a sentence.",
        "$$$ ### $$$ ###",
        "So ### so $$$",
    )
    rows = [
        (f"{host_prefix}{i % 5}", text)
        for host_prefix, text in (("good", good_text), ("junk", junk_text))
        for i in range(60)
    ]
    rows += [("good0", ambiguous_text), ("junk0", ambiguous_text)] * 5
    docs = spark.createDataFrame(
        [(doc_id, *row) for doc_id, row in enumerate(rows)], ["doc_id", "host", "text"]
    )
    labels = docs.selectExpr("doc_id", "int(startswith(host, 'good')) AS quality")
    *_, good_site_row, junk_site_row = collect_sorted_by_id(
        classify_quality(docs, labels, docs.host, lit(None))
    )
    assert good_site_row["text_score"] == junk_site_row["text_score"]
    assert good_site_row["kept"] and not junk_site_row["kept"]


def test_parse_site_extracts_host_and_top_level_directory(spark):
    urls = [
        "https://WWW.Example.com/en/1?x=/a/",
        "http://example.org/page",
        "no url",
        None,
    ]
    actual = collect_tuples(create_docs(spark, urls).select(*parse_site(col("text"))))
    assert actual == [
        ("example.com", "en"),
        ("example.org", ""),
        (None, None),
        (None, None),
    ]
