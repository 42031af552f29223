"""Quality rules and a likelihood-ratio filter, using only built-in Spark functions.

Unigrams and bigrams are hashed into a fixed number of buckets. One multinomial over the buckets is
fitted on trusted texts and one on the whole raw corpus (as in Xie et al., "Data selection for
language models via importance resampling", 2023). A document's score is its mean log-likelihood
ratio per n-gram, and it is kept if the score reaches a threshold. No random sampling is involved.

Counts are partially aggregated by bucket, and scores by document, before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    avg,
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    log,
    pmod,
    regexp_count,
    regexp_replace,
    sequence,
    split,
    stddev,
    xxhash64,
    zeroifnull,
)

from tillbook.llm.corpus import clean_text, evaluate_once, row_identity
from tillbook.session import materialize_as_table

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
# Fixed-point scale for log ratios. Storing them as integers makes sums independent of row order.
UNITS_PER_NAT = 10**6
# One fold of the trusted texts is held out of the target model to calibrate the threshold.
CALIBRATION_FOLDS = 5


@dataclass(frozen=True)
class BaseRules:
    """Rules that reject documents with too few words or too many words in repeated trigrams."""

    min_words: int = 50
    max_repeat_pct: int = 50

    def failed(self) -> Column:
        is_repetitive = f"100 * n_repeat_words > {self.max_repeat_pct} * n_words"
        return expr(f"n_words < {self.min_words} OR {is_repetitive}")


@dataclass(frozen=True)
class RatioModel:
    """``weights`` has at most ``2 * buckets`` rows: each bucket's log ratio of target to raw."""

    weights: DataFrame
    buckets: int
    threshold: float


def fit_ratio_model(
    raw: DataFrame,
    trusted: DataFrame,
    rules: BaseRules = BaseRules(),
    num_buckets: int = 2**17,
    prior_count: float = 2.0,
    tolerance: float = 4.0,
    min_margin: float = 0.15,
) -> RatioModel:
    """Fit the raw and target multinomials and calibrate the threshold.

    The target is smoothed towards the raw corpus by ``prior_count`` per bucket, so rare buckets
    get weights near zero. The threshold is calibrated on the deduplicated held-out trusted texts
    that pass ``rules``. It lies ``tolerance`` standard deviations below their mean score, and at
    least ``min_margin`` nats below, so that low-variance texts do not make it too strict. With
    fewer than two such texts, calibration is skipped and every score passes the threshold.
    """
    is_held_out = pmod(xxhash64("text"), CALIBRATION_FOLDS) == 0
    counts = materialize_as_table(
        _bucket_counts(raw, num_buckets, "in_raw")
        .join(
            _bucket_counts(trusted.where(~is_held_out), num_buckets, "in_target"),
            "bucket",
            "full",
        )
        .fillna(0)
    )
    raw_total, target_total = counts.agg(F.sum("in_raw"), F.sum("in_target")).first()
    expected_count = col("in_raw") * ((target_total or 0) / (raw_total or 1))
    ratio = (col("in_target") + prior_count) / (expected_count + prior_count)
    weights = counts.select("bucket", F.round(log(ratio) * UNITS_PER_NAT).cast("long"))

    calibration_docs = trusted.where(is_held_out).select(lit(0).alias("doc_id"), "text")
    scores = _score_documents(calibration_docs, weights, num_buckets).where(
        ~rules.failed()
    )
    mean, std = scores.agg(avg("log_ratio"), stddev("log_ratio")).first()
    if std is None:
        return RatioModel(weights, num_buckets, float("-inf"))
    return RatioModel(
        weights, num_buckets, round(mean - max(tolerance * std, min_margin), 6)
    )


def apply_quality_rules(
    docs: DataFrame, model: RatioModel, rules: BaseRules = BaseRules()
) -> DataFrame:
    """Compute quality metrics, a score and flags for every row, tokenising on ASCII whitespace.

    Returns ``doc_id`` and:

    - ``n_words``, and ``word_chars``, their total length in code points;
    - ``n_symbols``, the number of characters among ``#*$%&|<>``;
    - ``n_dup_lines``, the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``, the number of words in trigrams that occur more than once in the text;
    - ``base_failed``, true if the row fails ``rules``;
    - ``kept``, true if it passes them and its ``log_ratio`` is at or above the model's threshold.

    A null or empty text has all metrics and its score equal to 0. Duplicate rows are preserved.
    """
    return (
        _score_documents(docs, model.weights, model.buckets)
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .select(
            "identity.doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            rules.failed().alias("base_failed"),
            (~rules.failed() & (col("log_ratio") >= model.threshold)).alias("kept"),
            "log_ratio",
        )
    )


def _split_words() -> Column:
    # Splitting on a single literal character is several times faster than matching each word.
    normalised = regexp_replace(clean_text(), r"[\x09-\x0D]", " ")
    return array_remove(split(normalised, " "), "").alias("words")


def _hash_ngrams(df: DataFrame, num_buckets: int) -> DataFrame:
    """Explode ``words`` into the buckets of the ``unigram`` and ``bigram`` starting at each word.

    Exactly one row per text has a null bigram, even if the text has no words.
    """
    other_cols = [column for column in df.columns if column != "words"]
    word_pairs = (
        "inline_outer(arrays_zip(words, slice(words, 2, size(words)))) AS (word, next)"
    )
    return df.selectExpr(*other_cols, word_pairs).selectExpr(
        *other_cols,
        f"nvl2(word, pmod(xxhash64(word), {num_buckets}), NULL) AS unigram",
        f"nvl2(next, {num_buckets} + pmod(xxhash64(word, next), {num_buckets}), NULL) AS bigram",
    )


def _bucket_counts(docs: DataFrame, num_buckets: int, count_col: str) -> DataFrame:
    return (
        _hash_ngrams(docs.select(_split_words()), num_buckets)
        .selectExpr("explode(array(unigram, bigram)) AS bucket")
        .dropna()
        .groupBy("bucket")
        .agg(count("*").alias(count_col))
    )


def _score_documents(
    docs: DataFrame, weights: DataFrame, num_buckets: int
) -> DataFrame:
    """Return the metrics, ``log_ratio`` and occurrence count (``copies``) of each distinct row."""
    metrics = _compute_metrics(docs)
    ngrams = _hash_ngrams(metrics, num_buckets)
    for join_key in ("unigram", "bigram"):
        ngrams = ngrams.join(
            broadcast(weights.toDF(join_key, f"{join_key}_weight")), join_key, "left"
        )
    total_weight = F.sum(zeroifnull("unigram_weight") + zeroifnull("bigram_weight"))
    num_ngrams = greatest(count("unigram") + count("bigram"), lit(1))
    return ngrams.groupBy(*metrics.drop("words").columns).agg(
        (total_weight / num_ngrams / UNITS_PER_NAT).alias("log_ratio"),
        count_if(col("bigram").isNull()).alias("copies"),
    )


def _compute_metrics(docs: DataFrame) -> DataFrame:
    lines = F.filter(split(clean_text(), "\n"), lambda line: line.rlike(WORD_PATTERN))
    # Sort the trigrams so that duplicates are adjacent.
    sorted_trigrams = """sort_array(cast(
        arrays_zip(
            words, slice(words, 2, size(words)), slice(words, 3, size(words)),
            sequence(0, size(words))
        ) AS array<struct<a: string, b: string, c: string, at: int>>
    ))"""
    equals_next = " AND ".join(
        f"windows[i].{field} = get(windows, i + 1).{field}" for field in "cba"
    )
    duplicate_indices = f"filter(sequence(0, size(words)), i -> {equals_next})"
    pair_positions = ", ".join(
        f"windows[{i}].at + {offset}" for i in ("i", "i + 1") for offset in range(3)
    )
    repeated_positions = (
        f"flatten(transform({duplicate_indices}, i -> array({pair_positions})))"
    )
    return (
        docs.select(
            row_identity(),
            _split_words(),
            lines.alias("lines"),
            regexp_count(clean_text(), lit(SYMBOL_PATTERN)).alias("symbols"),
        )
        .withColumn("windows", evaluate_once(expr(sorted_trigrams)))
        .selectExpr(
            "identity",
            "words",
            "bigint(size(words)) AS n_words",
            "bigint(length(concat_ws('', words))) AS word_chars",
            "bigint(symbols) AS n_symbols",
            "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
            f"bigint(size(array_distinct({repeated_positions}))) AS n_repeat_words",
        )
    )
