"""Detect toxic passages as maximal-scoring segments and use them to score documents.

Each word is scored by its log-odds of coming from a toxic rather than a clean document, under a
Dirichlet prior. One linear scan finds all maximal segments of these scores (Ruzzo and Tompa, "A
linear time algorithm for finding all maximal scoring subsequences", 1999). The top segment score of
a clean text follows an extreme-value distribution that shifts with the log of the text's length
(Karlin and Altschul, 1990), so a distribution of that form is fitted to the labels to calibrate
segment scores as probabilities. This detects a single toxic passage in a long text without letting
scattered words accumulate into a false positive.

The model has a bounded size and is broadcast, so scoring requires no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, log, zeroifnull

from tillbook.llm.arrays import (
    HashSet,
    to_struct_array,
    distinct_per_sequence,
    batch_by_size,
)
from tillbook.llm.corpus import clean_text, sample_labels, map_texts
from tillbook.llm.fitting import fit_binary, gumbel
from tillbook.llm.text import Texts, Words, iter_text_slices
from tillbook.session import materialize_as_table

# Word prefixes are also used as terms, so unseen inflections of a toxic word still match.
STEM_LENGTHS_BYTES = (4, 6)
# Prior for the extreme-value calibration: score weight, log-length weight and intercept.
PRIOR_CALIBRATION_WEIGHTS = np.array([1.0, -0.5, -1.0])
# Approximate number of term occurrences a task pre-aggregates before emitting counts to Spark.
TERM_COUNT_BATCH_SIZE = 1 << 21

PASSAGE_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "log_odds": pa.float64()}
)
TOXICITY_RESULT_TYPE = pa.struct(
    {
        "score": pa.float64(),
        "evidence": pa.float64(),
        "n_words": pa.int64(),
        "passages": pa.list_(PASSAGE_TYPE),
    }
)


class ScoredSegment(NamedTuple):
    """Words ``first`` to ``last`` inclusive, with the cumulative score before and after them."""

    first: int
    last: int
    before: float
    after: float

    @property
    def score(self) -> float:
        return self.after - self.before


@dataclass(frozen=True)
class ToxicityModel:
    """Toxic ``terms`` with their ``log_odds``, plus calibration weights (``law``).

    All other words share the ``background`` log-odds.
    """

    terms: HashSet
    log_odds: np.ndarray
    background: float
    law: np.ndarray

    def judge(self, texts: Texts) -> pa.StructArray:
        words = texts.plain_words()
        word_scores = np.zeros(len(words))
        for terms in _extract_terms(words):
            word_idx, term_idx = self.terms.find(terms)
            word_scores[word_idx] = np.maximum(
                word_scores[word_idx], self.log_odds[term_idx]
            )
        hits = np.flatnonzero(word_scores)
        hit_bounds = np.searchsorted(hits, words.bounds)

        lengths = words.counts
        evidence = np.zeros(len(texts))
        passages: list[list[tuple]] = [[] for _ in range(len(texts))]
        for text_idx in np.flatnonzero(np.diff(hit_bounds)):
            text_hits = hits[hit_bounds[text_idx] : hit_bounds[text_idx + 1]]
            segments = find_maximal_segments(
                text_hits.tolist(), word_scores[text_hits].tolist(), self.background
            )
            scores = np.array([segment.score for segment in segments])
            evidence[text_idx] = _combine_segment_scores(scores, lengths[text_idx])
            for segment, probability in zip(
                segments, self.chance(scores, lengths[text_idx])
            ):
                if probability >= 0.5:
                    span = np.array(
                        [words.starts[segment.first], words.ends[segment.last]]
                    )
                    passages[text_idx].append(
                        (*texts.code_points(text_idx, span), segment.score)
                    )
        probabilities = np.where(evidence > 0, self.chance(evidence, lengths), 0.0)
        return to_struct_array(
            TOXICITY_RESULT_TYPE, probabilities, evidence, lengths, passages
        )

    def chance(self, evidence: np.ndarray, n_words: np.ndarray | int) -> np.ndarray:
        return gumbel(
            (_build_calibration_features(evidence, n_words) * self.law).sum(axis=1)
        )[0]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_docs: int = 100_000,
    prior_count: float = 2.0,
    min_log_odds: float = 2.0,
    min_log_likelihood: float = 8.0,
    max_terms: int = 200_000,
) -> ToxicityModel:
    """Fit a model on up to ``max_training_docs`` sampled ``labels`` (``doc_id``, ``toxic``).

    Terms are counted once per document, and near-duplicates count as one document. The Dirichlet
    prior adds ``prior_count`` pseudocounts to each term, split in proportion to class size. A term
    is toxic if its log-odds reach ``min_log_odds`` and the log-likelihood ratio of per-class rates
    to a pooled rate reaches ``min_log_likelihood`` nats. The model keeps the top ``max_terms`` by
    that ratio; all other words are pooled into one background term. If either class is missing,
    the model flags nothing as toxic.
    """
    sample = broadcast(sample_labels(labels, "toxic", max_training_docs))
    texts = docs.select("doc_id", "text")
    deduplicated_labels = materialize_as_table(
        texts.join(sample, "doc_id")
        .select(
            "doc_id",
            "label",
            map_texts(_compute_min_hashes, pa.int64()).alias("min_hash"),
        )
        .groupBy("min_hash", "label")
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id", "label")
        .distinct()
    )
    examples = texts.join(broadcast(deduplicated_labels), "doc_id").select(
        clean_text(), "label"
    )
    term_counts = materialize_as_table(
        examples.mapInArrow(_count_terms, "term long, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    model = _fit_uncalibrated_model(
        term_counts, prior_count, min_log_odds, min_log_likelihood, max_terms
    )

    scored = examples.select("label", toxicity_column(model).alias("verdict"))
    calibration_df = scored.select(
        "verdict.evidence", "verdict.n_words", "label"
    ).limit(max_training_docs)
    table = calibration_df.toArrow().sort_by(
        [(name, "ascending") for name in calibration_df.columns]
    )
    evidence, n_words, label = (column.to_numpy() for column in table.columns)
    weights = fit_binary(
        _build_calibration_features(evidence, n_words),
        label,
        gumbel,
        PRIOR_CALIBRATION_WEIGHTS,
    )
    return replace(model, law=weights)


def toxicity_column(model: ToxicityModel) -> Column:
    """Return a struct column with the toxicity prediction for the ``text`` column."""
    return map_texts(model.judge, TOXICITY_RESULT_TYPE)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``evidence`` in nats, ``n_words`` and ``passages``.

    For each row, ``passages`` lists every segment whose own toxicity probability is at least 0.5,
    as end-exclusive code point offsets. Text with no toxic terms, including null or empty text,
    scores 0.
    """
    return docs.select("doc_id", toxicity_column(model).alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_toxic_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep only rows with a toxicity score below ``threshold``."""
    return docs.where(toxicity_column(model)["score"] < threshold)


def find_maximal_segments(
    positions: Sequence[int], scores: Sequence[float], background: float
) -> list[ScoredSegment]:
    """Find all maximal segments, given ``scores`` at ``positions`` and ``background`` elsewhere."""
    segments: list[ScoredSegment] = []
    # Link each segment to the nearest earlier one that starts at a lower cumulative score.
    # These back pointers keep the scan linear.
    back_pointers: list[int] = []
    total, prev_position = 0.0, None
    for position, score in zip(positions, scores):
        total_before = (
            total
            if prev_position is None
            else total + background * (position - prev_position - 1)
        )
        start = position
        total = total_before + score
        prev_position = position
        candidate = len(segments) - 1
        while True:
            while candidate >= 0 and segments[candidate].before >= total_before:
                candidate = back_pointers[candidate]
            if candidate < 0 or segments[candidate].after >= total:
                break
            start = segments[candidate].first
            total_before = segments[candidate].before
            next_candidate = back_pointers[candidate]
            del segments[candidate:], back_pointers[candidate:]
            candidate = next_candidate
        segments.append(ScoredSegment(start, position, total_before, total))
        back_pointers.append(candidate)
    return segments


def _combine_segment_scores(scores: np.ndarray, n_words: int) -> float:
    """Sum the top score and each other score's excess over the chance level, ``log(n_words)``."""
    *other_scores, top_score = np.sort(scores)
    return top_score + sum(max(score - math.log(n_words), 0) for score in other_scores)


def _build_calibration_features(
    evidence: np.ndarray, n_words: np.ndarray | int
) -> np.ndarray:
    return np.column_stack(np.broadcast_arrays(evidence, np.log1p(n_words), 1.0))


def _extract_terms(words: Words) -> list[np.ndarray]:
    return [words.hashes, *map(words.stems, STEM_LENGTHS_BYTES)]


def _compute_min_hashes(texts: Texts) -> pa.Array:
    return pa.array(texts.spaced_words().min_hashes().view(np.int64))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_terms_by_class() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for rows, texts in iter_text_slices(batches):
            words = texts.plain_words()
            for terms in _extract_terms(words):
                distinct_terms, bounds = distinct_per_sequence(
                    terms.view(np.int64), words.bounds
                )
                is_toxic = np.repeat(rows["label"].to_numpy() == 1, np.diff(bounds))
                yield distinct_terms[~is_toxic], distinct_terms[is_toxic]

    for term_batch in batch_by_size(
        iter_terms_by_class(), TERM_COUNT_BATCH_SIZE, lambda pair: sum(map(len, pair))
    ):
        for label, chunks in enumerate(zip(*term_batch)):
            terms, counts = np.unique(np.concatenate(chunks), return_counts=True)
            columns = {
                "term": terms,
                "toxic": counts * label,
                "clean": counts * (1 - label),
            }
            yield pa.record_batch(columns)


def _fit_uncalibrated_model(
    term_counts: DataFrame,
    prior_count: float,
    min_log_odds: float,
    min_log_likelihood: float,
    max_terms: int,
) -> ToxicityModel:
    total_toxic, total_clean = term_counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not total_toxic or not total_clean:
        return ToxicityModel(
            HashSet(np.empty(0, np.uint64)), np.empty(0), 0.0, PRIOR_CALIBRATION_WEIGHTS
        )
    toxic_share = total_toxic / (total_toxic + total_clean)
    toxic, clean = col("toxic"), col("clean")
    log_odds = log(
        (toxic / toxic_share + prior_count) / (clean / (1 - toxic_share) + prior_count)
    )
    log_likelihood_ratio = sum(
        zeroifnull(observed * log(observed / (class_share * (toxic + clean))))
        for observed, class_share in ((toxic, toxic_share), (clean, 1 - toxic_share))
    )
    top_terms = (
        term_counts.where(
            (log_odds >= min_log_odds) & (log_likelihood_ratio >= min_log_likelihood)
        )
        .orderBy(log_likelihood_ratio.desc(), "term")
        .limit(max_terms)
        .select("term", "toxic", "clean", log_odds)
    )
    terms, toxic_counts, clean_counts, term_log_odds = (
        column.to_numpy() for column in top_terms.toArrow().columns
    )
    other_toxic = (total_toxic - toxic_counts.sum()) / toxic_share + prior_count
    other_clean = (total_clean - clean_counts.sum()) / (1 - toxic_share) + prior_count
    order = np.argsort(terms.view(np.uint64))
    vocabulary = HashSet(terms.view(np.uint64)[order])
    return ToxicityModel(
        vocabulary,
        term_log_odds[order],
        math.log(other_toxic / other_clean),
        PRIOR_CALIBRATION_WEIGHTS,
    )
