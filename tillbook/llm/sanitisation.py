"""Redaction of personal data and of terms that could disclose it.

A term that discloses too much about a protected entity (see :mod:`tillbook.llm.disclosure`) is
treated as risky everywhere, even in texts without that entity. It is generalised to its stem if the
stem is safe, and redacted otherwise.

Risky terms are counted and broadcast if they fit the session's broadcast limit (seven million terms
by default). Texts are then rewritten in a single pass without a shuffle. Larger term sets stay in a
lookup table, and only a size-bounded bitmap is broadcast to prefilter the words joined against it.
Both strategies give the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, every, expr, inline, sort_array, struct

from tillbook.llm.arrays import HashSet, to_list_array, to_struct_array
from tillbook.llm.corpus import clean_text, map_texts, arrow_udf_column, row_identity
from tillbook.llm.disclosure import DisclosurePolicy, find_risky_terms
from tillbook.llm.identifiers import Span, find_identifiers
from tillbook.llm.text import Texts, Words, iter_text_slices
from tillbook.operators.lookups import get_broadcast_limit, join_lookup
from tillbook.session import materialize_as_table

REDACTION_MARKER = "[REMOVED]"
# Broadcast size per term: an 8-byte hash and a 1-byte stem_is_safe flag.
TERM_BYTES = 9
# The risky-term bitmap has at most 2**BITMAP_BITS bits (8 MB).
BITMAP_BITS = 26

SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
CANDIDATE_TERM_TYPE = pa.struct(
    {"term": pa.int64(), "start": pa.int64(), "end": pa.int64()}
)
RISKY_WORD_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "stem_is_safe": pa.bool_()}
)
SANITISED_TYPE = pa.struct({"text": pa.string(), "spans": pa.list_(SPAN_TYPE)})


def sanitise(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return each row's ``doc_id``, sanitised ``text`` and the redacted ``spans`` of the original.

    Spans use code point offsets with exclusive ends. They are ordered by kind (``email``, ``ip``,
    ``card``, ``phone``, ``term``) and then position. An identifier is replaced by its kind, such as
    ``[EMAIL]``. A risky term is replaced by its stem followed by ``*``, or by ``[REMOVED]``;
    protected words always become ``[REMOVED]``. Overlapping spans share a single replacement. A
    null text becomes an empty string. Duplicate rows are preserved.
    """
    docs = docs.select("doc_id", "text")
    risky_terms = materialize_as_table(
        find_risky_terms(docs, policy)
        .groupBy("term")
        .agg(every("stem_is_safe").alias("stem_is_safe"))
    )
    num_terms = risky_terms.count()
    if num_terms * TERM_BYTES <= get_broadcast_limit(docs.sparkSession):
        results = _rewrite_in_one_pass(docs, risky_terms, policy)
    else:
        results = _rewrite_after_lookup(
            docs, risky_terms, _build_bitmap(risky_terms, num_terms), policy
        )
    return results.select("doc_id", "result.*")


def _rewrite_in_one_pass(
    docs: DataFrame, risky_terms: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    hashes, stem_is_safe = (
        column.to_numpy() for column in risky_terms.toArrow().columns
    )
    order = np.argsort(hashes.view(np.uint64))
    risky_hashes, stem_is_safe = (
        HashSet(hashes.view(np.uint64)[order]),
        stem_is_safe[order],
    )

    def rewrite(texts: Texts) -> pa.StructArray:
        words = texts.plain_words()
        word_indices, term_indices = risky_hashes.find(words.hashes)
        terms = to_struct_array(
            RISKY_WORD_TYPE,
            *_word_offsets(texts, words, word_indices),
            stem_is_safe[term_indices],
        )
        return _rewrite_texts(
            texts,
            to_list_array(terms, np.searchsorted(word_indices, words.bounds)),
            policy,
        )

    return docs.select("doc_id", map_texts(rewrite, SANITISED_TYPE).alias("result"))


def _rewrite_after_lookup(
    docs: DataFrame,
    risky_terms: DataFrame,
    bitmap: np.ndarray,
    policy: DisclosurePolicy,
) -> DataFrame:
    candidates = map_texts(
        partial(_find_candidate_terms, bitmap), pa.list_(CANDIDATE_TERM_TYPE)
    )
    occurrences = materialize_as_table(docs.select(row_identity(), inline(candidates)))
    terms_by_doc = materialize_as_table(
        join_lookup(occurrences, risky_terms, "term", "identity")
        .groupBy("identity")
        .agg(sort_array(collect_set(struct(*RISKY_WORD_TYPE.names))).alias("terms"))
    )

    def rewrite(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        record_batches = (
            pa.record_batch(list(columns), ["text", "terms"]) for columns in batches
        )
        for batch, texts in iter_text_slices(record_batches):
            yield _rewrite_texts(texts, batch["terms"], policy)

    docs_with_terms = join_lookup(
        docs.select("*", row_identity()), terms_by_doc, "identity", "identity", "left"
    )
    result = arrow_udf_column(rewrite, SANITISED_TYPE, clean_text(), "terms")
    return docs_with_terms.select("doc_id", result.alias("result"))


def _build_bitmap(risky_terms: DataFrame, num_terms: int) -> np.ndarray:
    """Build a bitmap indexed by the low bits of each hash. False positives only add lookups."""
    hash_bits = min(max(num_terms.bit_length() + 10, 16), BITMAP_BITS)
    nonzero_blocks = (
        risky_terms.groupBy(expr(f"pmod(term, {1 << hash_bits}) div 64"))
        .agg(expr("bit_or(shiftleft(1L, int(pmod(term, 64))))"))
        .toArrow()
    )
    bitmap = np.zeros((1 << hash_bits) // 64, np.int64)
    bitmap[nonzero_blocks[0].to_numpy()] = nonzero_blocks[1].to_numpy()
    return bitmap


def _find_candidate_terms(bitmap: np.ndarray, texts: Texts) -> pa.ListArray:
    words = texts.plain_words()
    hashes = words.hashes.view(np.int64)
    word_indices = np.flatnonzero(
        (bitmap[(hashes >> 6) & (len(bitmap) - 1)] >> (hashes & 63)) & 1
    )
    candidates = to_struct_array(
        CANDIDATE_TERM_TYPE,
        hashes[word_indices],
        *_word_offsets(texts, words, word_indices),
    )
    return to_list_array(candidates, np.searchsorted(word_indices, words.bounds))


def _word_offsets(texts: Texts, words: Words, indices: np.ndarray) -> list[np.ndarray]:
    """Return the start and end code point offsets of the selected words within their texts."""
    return [
        texts.code_points(words.owners[indices], offsets[indices])
        for offsets in (words.starts, words.ends)
    ]


def _rewrite_texts(
    texts: Texts, terms: pa.ListArray, policy: DisclosurePolicy
) -> pa.StructArray:
    indexed_terms = enumerate(terms.to_pylist())
    return pa.array(
        [
            _rewrite_text(texts[i], doc_terms or [], policy)
            for i, doc_terms in indexed_terms
        ],
        SANITISED_TYPE,
    )


def _rewrite_text(
    text: str, terms: list[dict], policy: DisclosurePolicy
) -> tuple[str, list[Span]]:
    replacements = {span: f"[{span.kind.upper()}]" for span in find_identifiers(text)}
    if terms:
        in_identifier = np.zeros(len(text), bool)
        for span in replacements:
            in_identifier[span.start : span.end] = True
        for start, end, stem_is_safe in (term.values() for term in terms):
            if not in_identifier[start:end].all():
                stem = (
                    text[start:end]
                    .encode()[: policy.stem_bytes]
                    .decode(errors="ignore")
                )
                use_stem = (
                    stem_is_safe
                    and len(stem) < end - start
                    and not in_identifier[start:end].any()
                )
                replacements[Span("term", start, end)] = (
                    f"{stem}*" if use_stem else REDACTION_MARKER
                )
    parts, cursor = [], 0
    for span in sorted(replacements, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], replacements[span]]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]]), list(replacements)
