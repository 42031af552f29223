"""Measure how much information each word in a corpus discloses about a protected entity.

Entities are the identifiers found by :mod:`tillbook.llm.identifiers`, plus any words specified by
the caller. An entity's information content is ``-log p(entity)``. The amount a term discloses is
their pointwise mutual information, ``log p(entity | term) - log p(entity)`` (Sánchez and
Batet, "C-sanitized: a privacy model for document redaction and sanitization", 2016).

Probabilities are document frequencies over the corpus, pre-aggregated per task before the shuffle.
Texts with the same minimum shingle hash, mostly near-duplicates, form a *family* and count as one
occurrence of an entity. Otherwise, ordinary words on a heavily duplicated page would be flagged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log, try_divide
from xxhash import xxh3_64_intdigest

from tillbook.llm.arrays import (
    HashSet,
    distinct_per_sequence,
    batch_by_size,
    concat_ranges,
)
from tillbook.llm.corpus import clean_text
from tillbook.llm.identifiers import normalize_identifier, find_identifiers
from tillbook.llm.text import Texts, Words, iter_text_slices, pack_texts
from tillbook.operators.lookups import join_lookup, with_keys
from tillbook.session import materialize_as_table, add_package_to_workers

# Sentinel for "any entity" or "any term" in the counts table. Stem-level rows store the stem in
# ``term`` and this sentinel in ``stem``.
WILDCARD = 0
COUNT_COLUMNS = ["family", "entity", "term", "stem", "n"]
# Each task pre-aggregates about this many occurrences before emitting their counts to Spark.
TERMS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class DisclosurePolicy:
    """Criteria for flagging a term as risky.

    A term co-occurs with an entity in a document if it is within ``context_words`` of a mention.
    It is risky if it discloses at least ``max_disclosure`` of the entity's information, and either
    has at least ``min_support`` co-occurrences or appears in no other document. Its stem is its
    first ``stem_bytes`` bytes, truncated to a character boundary.
    """

    protected_words: tuple[str, ...] = ()
    max_disclosure: float = 0.9
    min_support: int = 3
    context_words: int = 10
    stem_bytes: int = 3

    def protected_hashes(self) -> np.ndarray:
        return np.unique(pack_texts(self.protected_words).plain_words().hashes)


class Mentions(NamedTuple):
    """Parallel arrays holding each mention's text index, entity hash and word range."""

    texts: np.ndarray
    entities: np.ndarray
    firsts: np.ndarray
    ends: np.ndarray


def find_risky_terms(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return each risky word's hash as ``term``, its maximum ``disclosure`` and ``stem_is_safe``."""
    add_package_to_workers(docs.sparkSession)
    counts_df = materialize_as_table(
        docs.select(clean_text())
        .mapInArrow(
            partial(_count_document_frequencies, policy),
            ", ".join(f"{name} long" for name in COUNT_COLUMNS),
        )
        .groupBy("entity", "term", "stem", "family")
        .agg(F.sum("n").alias("n"))
        .groupBy("entity", "term", "stem")
        .agg(F.sum("n").alias("n"), count("*").alias("sightings"))
    )
    entity, term = col("entity"), col("term")
    (n_docs,) = (
        counts_df.where((entity == WILDCARD) & (term == WILDCARD))
        .agg(F.sum("n"))
        .first()
    )
    pairs_df = counts_df.where((entity != WILDCARD) & (term != WILDCARD))
    entities_df = counts_df.where(term == WILDCARD).selectExpr(
        "entity", "sightings AS with_entity"
    )
    terms_df = counts_df.where(entity == WILDCARD).selectExpr("term", "n AS with_term")
    pairs_df = join_lookup(
        pairs_df,
        materialize_as_table(with_keys(terms_df, pairs_df, "term")),
        "term",
        "entity",
    )

    information_content = log((n_docs or 1) / col("with_entity"))
    support = col("sightings")
    n_other_docs = col("with_term") - col("n")
    pmi = log(support / (support + n_other_docs)) + information_content
    risky_df = materialize_as_table(
        join_lookup(pairs_df, entities_df, "entity", "term")
        .where(
            (support >= policy.min_support)
            | (n_other_docs == 0)
            | (col("stem") == WILDCARD)
        )
        .groupBy("term", "stem")
        .agg(F.max(try_divide(pmi, information_content)).alias("disclosure"))
        .where(col("disclosure") >= policy.max_disclosure)
    )
    stems_df = risky_df.where(f"stem = {WILDCARD}").selectExpr(
        "term AS stem", "disclosure AS by_stem"
    )
    words_df = join_lookup(
        risky_df.where(f"stem != {WILDCARD}"), stems_df, "stem", "term", "left"
    )
    protected_terms = pa.table({"term": policy.protected_hashes().view(np.int64)})
    return words_df.selectExpr(
        "term", "disclosure", "by_stem IS NULL AS stem_is_safe"
    ).union(
        docs.sparkSession.createDataFrame(protected_terms).selectExpr(
            "term", "double(1)", "false"
        )
    )


def _count_document_frequencies(
    policy: DisclosurePolicy, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield document counts: overall, per term or stem, per entity, and per co-occurring pair."""
    protected_hashes = HashSet(policy.protected_hashes())

    def iter_occurrences() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for _, texts in iter_text_slices(batches):
            words = texts.plain_words()
            stems = words.stems(policy.stem_bytes)
            distinct_hashes = [
                distinct_per_sequence(hashes, words.bounds)[0]
                for hashes in (words.hashes, stems)
            ]
            terms = np.concatenate(
                [np.full(len(texts), WILDCARD, np.uint64), *distinct_hashes]
            )
            mentions = _find_mentions(texts, words, protected_hashes)
            yield terms, _find_co_occurrences(
                words, stems, mentions, policy.context_words
            )

    def to_record_batch(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([*keys.view(np.int64), counts], COUNT_COLUMNS)

    for chunks in batch_by_size(
        iter_occurrences(), TERMS_PER_BATCH, lambda chunk: chunk[0].size + chunk[1].size
    ):
        terms, pairs = map(np.concatenate, zip(*chunks))
        terms, counts = np.unique(terms, return_counts=True)
        wildcards = np.full(len(terms), WILDCARD, np.uint64)
        yield to_record_batch(
            np.stack([wildcards, wildcards, terms, wildcards]), counts
        )
        yield to_record_batch(pairs.T.copy(), np.ones(len(pairs), np.int64))


def _find_mentions(texts: Texts, words: Words, protected_hashes: HashSet) -> Mentions:
    spans, entities = [], []
    for text_index in range(len(texts)):
        for span in find_identifiers(text := texts[text_index]):
            spans.append((text_index, span.start, span.end))
            entities.append(
                xxh3_64_intdigest(normalize_identifier(text, span).encode())
            )
    text_indices, starts, ends = np.array(spans, np.int64).reshape(-1, 3).T
    identifier_mentions = Mentions(
        text_indices,
        np.array(entities, np.uint64),
        np.searchsorted(words.ends, texts.byte_places(text_indices, starts), "right"),
        np.searchsorted(words.starts, texts.byte_places(text_indices, ends)),
    )
    positions, _ = protected_hashes.find(words.hashes)
    word_mentions = Mentions(
        words.owners[positions], words.hashes[positions], positions, positions + 1
    )
    return Mentions(*map(np.concatenate, zip(identifier_mentions, word_mentions)))


def _find_co_occurrences(
    words: Words, stems: np.ndarray, mentions: Mentions, context_words: int
) -> np.ndarray:
    """Return distinct (family, entity, term, stem) rows per text, excluding words inside mentions."""
    outside_mention = np.ones(len(words), bool)
    outside_mention[concat_ranges(mentions.firsts, mentions.ends - mentions.firsts)] = (
        False
    )
    window_starts = np.maximum(
        mentions.firsts - context_words, words.bounds[mentions.texts]
    )
    widths = (
        np.minimum(mentions.ends + context_words, words.bounds[mentions.texts + 1])
        - window_starts
    )
    mention_indices = np.arange(len(widths))
    positions = concat_ranges(window_starts, widths)
    context_mentions = np.repeat(mention_indices, widths)
    positions, context_mentions = (
        positions[outside_mention[positions]],
        context_mentions[outside_mention[positions]],
    )

    def build_rows(
        indices: np.ndarray, terms: np.ndarray | int, stems: np.ndarray | int
    ) -> np.ndarray:
        columns = np.broadcast_arrays(
            mentions.texts[indices], mentions.entities[indices], terms, stems
        )
        return np.column_stack([column.astype(np.uint64) for column in columns])

    word_rows = build_rows(context_mentions, words.hashes[positions], stems[positions])
    stem_rows = build_rows(context_mentions, stems[positions], WILDCARD)
    distinct_rows = np.unique(
        np.concatenate(
            [build_rows(mention_indices, WILDCARD, WILDCARD), word_rows, stem_rows]
        ),
        axis=0,
    )
    return np.column_stack(
        [words.min_hashes()[distinct_rows[:, 0]], distinct_rows[:, 1:]]
    )
