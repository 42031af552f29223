"""Document quality scoring from text features and empirical Bayes site priors.

A logistic regression on surface features gives each text a likelihood ratio of being high quality.
Each host's rate of high-quality documents has a beta prior centred on the corpus rate, and each
path's rate has one centred on its host's rate. Prior strengths are estimated from the corpus by the
method of moments, so small sites are shrunk towards their parent's rate, while large sites are
dominated by their own data. A document's prior is the leave-one-out posterior of its path.

Texts are read once and never shuffled. Site statistics are partially aggregated before the shuffle,
and skewed hosts are salted when the statistics are joined back to the documents.
"""

from __future__ import annotations

import math
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    tanh,
    try_parse_url,
    when,
    zeroifnull,
)

from tillbook.llm.arrays import (
    to_struct_array,
    distinct_per_sequence,
    sequence_indices,
    sum_per_sequence,
)
from tillbook.llm.corpus import sample_labels, map_texts
from tillbook.llm.fitting import fit_binary, logistic
from tillbook.llm.text import Texts
from tillbook.operators.lookups import join_lookup
from tillbook.session import materialize_as_table

CHARACTER_KINDS = (
    "letters",
    "capitals",
    "digits",
    "spaces",
    "line_feeds",
    "stops",
    "symbols",
)
WORD_METRICS = (
    "log_words",
    "log_word_length",
    "short",
    "echoed",
    "distinct",
    "distinct_triples",
)
FEATURES_TYPE = pa.struct(
    {name: pa.float32() for name in (*CHARACTER_KINDS, *WORD_METRICS)}
)
# Bounds on the prior strength, as a pseudo-count of documents.
MIN_STRENGTH, MAX_STRENGTH = 1.0, 1e9


def parse_site(url: Column) -> tuple[Column, Column]:
    """Return a URL's lowercase host without ``www.`` and its first directory; null if malformed."""
    host = regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")
    return host, regexp_extract(try_parse_url(url, lit("PATH")), r"^/([^/]*)/", 1)


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    max_training_docs: int = 100_000,
) -> DataFrame:
    """Train a classifier on at most ``max_training_docs`` of ``labels`` and score every row.

    ``labels`` has ``doc_id`` and ``quality`` (1 is good). ``host`` and ``path`` are expressions
    over ``docs``, such as those returned by :func:`parse_site`. Site statistics cover all rows.

    Returns ``doc_id``, ``host``, ``path``, ``text_score`` (the classifier alone), ``host_rate`` and
    ``path_rate`` (leave-one-out posterior rates of good documents), ``score`` (the posterior
    probability) and ``kept`` (``score >= 0.5``).

    A null host or path is treated as a separate site. A text without words scores 0. Without
    labels the classifier is uninformative, and every text with words has a ``text_score`` of 0.5.
    """
    site = struct(host.cast("string").alias("host"), path.cast("string").alias("path"))
    doc_features = materialize_as_table(
        docs.select(
            "doc_id",
            site.alias("site"),
            map_texts(_extract_features, FEATURES_TYPE).alias("features"),
        )
    )
    log_odds, base_rate = _fit_classifier(doc_features, labels, max_training_docs)
    has_words = col("features.log_words") > 0
    scored = doc_features.select(
        "doc_id",
        "site",
        when(has_words, log_odds - math.log(base_rate / (1 - base_rate))).alias(
            "evidence"
        ),
        when(has_words, _sigmoid(log_odds)).otherwise(0.0).alias("text_score"),
    )
    prior_log_odds = log(col("path_rate") / (1 - col("path_rate")))
    return (
        with_site_rates(scored)
        .withColumn(
            "score", zeroifnull(F.round(_sigmoid(col("evidence") + prior_log_odds), 9))
        )
        .select("doc_id", "site.*", "text_score", "host_rate", "path_rate", "score")
        .withColumn("kept", col("score") >= 0.5)
    )


def with_site_rates(scored: DataFrame) -> DataFrame:
    """Add ``host_rate`` and ``path_rate`` to rows of ``doc_id``, ``site`` and ``text_score``."""
    path_stats = materialize_as_table(
        scored.groupBy("site")
        .agg(
            count("*").alias("size"),
            F.sum("text_score").alias("good"),
            F.sum(col("text_score") ** 2).alias("squares"),
        )
        .withColumn("parent", struct("site.host"))
    )
    host_stats = materialize_as_table(
        path_stats.groupBy("parent").agg(
            F.sum("size").alias("host_size"), F.sum("good").alias("host_good")
        )
    )
    site_stats = materialize_as_table(
        join_lookup(path_stats, host_stats, "parent", spread_by="site").drop("parent")
    )
    num_docs, score_sum, sum_squares = site_stats.agg(
        *(F.sum(c) for c in ("size", "good", "squares"))
    ).first()
    num_docs = num_docs or 1
    score_sum = score_sum or 0.0
    sum_squares = sum_squares or 0.0
    variance = sum_squares / num_docs - (score_sum / num_docs) ** 2
    host_strength = _estimate_prior_strength(
        host_stats.select("host_size", "host_good", lit(num_docs), lit(score_sum)),
        variance,
    )
    path_strength = _estimate_prior_strength(
        site_stats.select("size", "good", "host_size", "host_good"), variance
    )

    def compute_posterior(
        sum_col: str, count_col: str, parent_rate: Column, strength: float
    ) -> Column:
        leave_one_out_sum = col(sum_col) - col("text_score")
        rate = (leave_one_out_sum + strength * parent_rate) / (
            col(count_col) - 1 + strength
        )
        return least(greatest(rate, lit(1e-9)), lit(1 - 1e-9))

    corpus_rate = lit((score_sum + 1) / (num_docs + 2))
    return (
        join_lookup(scored, site_stats, "site", spread_by="doc_id")
        .withColumn(
            "host_rate",
            compute_posterior("host_good", "host_size", corpus_rate, host_strength),
        )
        .withColumn(
            "path_rate",
            compute_posterior("good", "size", col("host_rate"), path_strength),
        )
        .select(*scored.columns, "host_rate", "path_rate")
    )


def _estimate_prior_strength(group_stats: DataFrame, variance: float) -> float:
    """Estimate the prior strength, as a pseudo-count of documents, using one-way ANOVA.

    ``group_stats`` has each group's size and sum of scores, followed by those of its parent. Any
    variance around the parent beyond sampling noise is attributed to the groups' true rates.
    """
    ss_between, dof, weight = (
        group_stats.toDF("size", "good", "parent_size", "parent_good")
        .selectExpr(
            "sum(size * pow(good / size - parent_good / parent_size, 2))",
            "sum(1 - size / parent_size)",
            "sum((size - 1) * (1 - size / parent_size))",
        )
        .first()
    )
    if not weight or variance < 1e-12 or ss_between <= dof * variance:
        return MAX_STRENGTH
    correlation = (ss_between / variance - dof) / weight
    return min(max(1 / correlation - 1, MIN_STRENGTH), MAX_STRENGTH)


def _fit_classifier(
    doc_features: DataFrame, labels: DataFrame, max_rows: int
) -> tuple[Column, float]:
    """Return the fitted log-odds expression over ``features`` and the smoothed base rate."""
    examples = (
        doc_features.where("features.log_words > 0")
        .join(broadcast(sample_labels(labels, "quality", max_rows)), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .select("doc_id", "label", "features.*")
        .toArrow()
        .sort_by("doc_id")
    )
    if not len(examples):
        return lit(0.0), 0.5
    targets = examples["label"].to_numpy()
    values = np.column_stack(
        [examples[name].to_numpy() for name in FEATURES_TYPE.names]
    ).astype(float)
    # Floor the standard deviation to avoid amplifying features that are near-constant in the sample.
    means = values.mean(axis=0)
    stds = np.maximum(values.std(axis=0), 0.01)
    design = np.column_stack([(values - means) / stds, np.ones(len(targets))])
    *coefs, intercept = fit_binary(
        design, targets, logistic, np.zeros(design.shape[1])
    ).tolist()
    terms = zip(FEATURES_TYPE.names, coefs, means.tolist(), stds.tolist())
    features = col("features")
    log_odds = sum(
        (features[name] - mean) * (coef / std) for name, coef, mean, std in terms
    )
    return log_odds + intercept, (targets.sum() + 1) / (len(targets) + 2)


def _sigmoid(log_odds: Column) -> Column:
    return (1 + tanh(log_odds / 2)) / 2


def _classify_character(char: str) -> int:
    category = unicodedata.category(char)
    if category[0] in "LM":
        kind = "capitals" if category == "Lu" else "letters"
    elif category[0] == "N":
        kind = "digits"
    elif char.isspace():
        kind = "line_feeds" if char == "\n" else "spaces"
    else:
        kind = "stops" if char in ".,;:?'\"()-。、，" else "symbols"
    return CHARACTER_KINDS.index(kind)


def _extract_features(texts: Texts) -> pa.StructArray:
    """Compute the byte fraction of each character kind, plus word length and repetition metrics."""
    num_kinds = len(CHARACTER_KINDS)
    bin_indices = sequence_indices(texts.bounds) * num_kinds + texts.classes(
        _classify_character
    )
    byte_counts = np.bincount(bin_indices, minlength=len(texts) * num_kinds).reshape(
        -1, num_kinds
    )
    byte_fractions = byte_counts.T / np.maximum(np.diff(texts.bounds), 1)

    words = texts.spaced_words()
    word_counts = np.maximum(words.counts, 1)
    lengths = words.ends - words.starts
    repeats_previous = np.zeros(len(words), bool)
    repeats_previous[1:] = (words.hashes[1:] == words.hashes[:-1]) & (
        words.owners[1:] == words.owners[:-1]
    )

    def mean(values: np.ndarray) -> np.ndarray:
        return sum_per_sequence(values, words.bounds) / word_counts

    def distinct_ratio(values: np.ndarray) -> np.ndarray:
        return np.diff(distinct_per_sequence(values, words.bounds)[1]) / word_counts

    word_metrics = (
        np.log1p(words.counts),
        np.log1p(mean(lengths)),
        mean(lengths <= 3),
        mean(repeats_previous),
        distinct_ratio(words.hashes),
        distinct_ratio(words.shingles(3)[0]),
    )
    return to_struct_array(
        FEATURES_TYPE,
        *(column.astype(np.float32) for column in (*byte_fractions, *word_metrics)),
    )
