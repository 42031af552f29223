"""Detect benchmark items in documents, including lightly edited copies.

For each distinct item length, a sliding window of that many words is fingerprinted with a 64-bit
SimHash. A multi-index (:mod:`tillbook.llm.simhash`) finds every item whose fingerprint is within a
Hamming distance of ``radius``. Each candidate pair is then verified exactly: the similarity is the
fraction of the item's shingle weight contained in the window. Shingles are IDF-weighted across
items, so an instruction shared by all questions does not cause false positives.

Windows with too few benchmark shingles to match any item are not fingerprinted. The benchmark is
broadcast in blocks of bounded size, with one corpus scan per block. The first block is matched
inline, so a single-block benchmark needs no shuffle, regardless of corpus size. Matches from
additional blocks are materialised and joined back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    explode,
    log1p,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from tillbook.llm.arrays import (
    HashSet,
    to_list_array,
    lengths_to_bounds,
    find_sorted,
    from_list_array,
    sequence_indices,
    concat_ranges,
    sum_per_sequence,
)
from tillbook.llm.corpus import clean_text, map_texts, row_identity
from tillbook.llm.simhash import HammingIndex, SimHasher
from tillbook.llm.text import Texts, Words, pack_texts
from tillbook.operators.lookups import join_lookup
from tillbook.session import materialize_as_table

# Benchmark text per broadcast block. Its index takes roughly ten times as much memory.
BENCHMARK_BLOCK_BYTES = 1 << 23
# Fixed-point scale for weights, which are stored as integers so that sums and ties are exact.
UNITS_PER_NAT = 1000
# Candidates are verified in batches of about this many shingles.
SHINGLES_PER_STEP = 1 << 20

MATCH_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "similarity": pa.float64(),
    }
)


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds: within ``radius`` bits, with at least ``min_percent`` of the shingle weight."""

    shingle_words: int = 5
    min_percent: int = 75
    radius: int = 15

    def shingle_sets(self, texts: Texts) -> pa.ListArray:
        """Return each text's distinct shingles, or null if it is shorter than one shingle."""
        words = texts.plain_words()
        hashes, bounds = words.shingle_sets(self.shingle_words)
        rows = pa.array(np.arange(len(texts)), mask=words.counts < self.shingle_words)
        return to_list_array(hashes.view(np.int64), bounds).take(rows)


class BenchmarkIndex:
    """An index over one benchmark block of ``item_ids``, ``text``, ``shingles`` and ``weights``."""

    def __init__(self, items: pa.Table, matching: MatchConfig):
        self.matching = matching
        self.item_ids = items["item_ids"].to_pylist()
        words = pack_texts(items["text"].to_pylist()).plain_words()
        self.by_length: dict[int, tuple[np.ndarray, HammingIndex]] = {}
        for length in np.unique(words.counts).tolist():
            item_indices = np.flatnonzero(words.counts == length)
            lengths = words.counts[item_indices]
            hasher = SimHasher(
                words.hashes[concat_ranges(words.bounds[item_indices], lengths)], length
            )
            fingerprints = hasher.fingerprints(
                length * np.arange(len(item_indices)), lengths
            )
            self.by_length[length] = item_indices, HammingIndex(
                fingerprints, matching.radius
            )

        shingles, bounds = from_list_array(items["shingles"].combine_chunks())
        weights, _ = from_list_array(items["weights"].combine_chunks())
        hashes, first_indices, shingle_ids = np.unique(
            shingles.view(np.uint64), True, True
        )
        self.shingles = HashSet(hashes)
        self.weights = weights[first_indices]
        self.holdings = np.sort(sequence_indices(bounds) * len(hashes) + shingle_ids)
        self.totals = sum_per_sequence(weights, bounds)

    def matches(self, texts: Texts) -> pa.ListArray:
        """Return the best matching window per text and item, breaking ties by earliest position."""
        words = texts.plain_words()
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for verified in self._verified_windows(words):
            for item, start, end, weight in zip(
                *(column.tolist() for column in verified)
            ):
                key = (words.owners[start], item)
                rank = (-weight, start, end)
                best[key] = min(best.get(key, rank), rank)
        matches_by_text: list[list[tuple]] = [[] for _ in range(len(texts))]
        for (text_index, item), (neg_weight, start, end) in best.items():
            span = texts.code_points(
                text_index, np.array([words.starts[start], words.ends[end - 1]])
            )
            similarity = -neg_weight / self.totals[item]
            matches_by_text[text_index] += [
                (item_id, *span, similarity) for item_id in self.item_ids[item]
            ]
        return pa.array(matches_by_text, pa.list_(MATCH_TYPE))

    def _verified_windows(self, words: Words) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield verified matches as arrays of item, start word, end word and shared weight."""
        hashes, is_complete = words.shingles(self.matching.shingle_words)
        positions, shingle_ids = self.shingles.find(hashes)
        positions, shingle_ids = (
            positions[is_complete[positions]],
            shingle_ids[is_complete[positions]],
        )
        for items, starts, ends in self._close_windows(
            words, positions, self.weights[shingle_ids]
        ):
            low, high = np.searchsorted(
                positions, [starts, ends - self.matching.shingle_words + 1]
            )
            pairs = sequence_indices(lengths_to_bounds(high - low))
            window_shingles = shingle_ids[concat_ranges(low, high - low)]
            n_shingles = len(self.weights)
            in_item = (
                find_sorted(self.holdings, items[pairs] * n_shingles + window_shingles)
                >= 0
            )
            pairs, window_shingles = np.divmod(
                np.unique(pairs[in_item] * n_shingles + window_shingles[in_item]),
                n_shingles,
            )
            shared_weights = np.bincount(
                pairs, self.weights[window_shingles], len(items)
            ).astype(np.int64)
            is_match = (
                100 * shared_weights >= self.matching.min_percent * self.totals[items]
            )
            yield items[is_match], starts[is_match], ends[is_match], shared_weights[
                is_match
            ]

    def _close_windows(
        self, words: Words, positions: np.ndarray, weights: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield candidate items and windows whose fingerprints are within the Hamming radius.

        ``positions`` and ``weights`` give the start word and weight of each benchmark shingle found.
        Only words within an item's length of those positions can be part of a match.
        """
        if not len(positions):
            return
        max_length = max(self.by_length)
        tail_length = self.matching.shingle_words - 1
        cumulative_hits = lengths_to_bounds(
            np.bincount(positions + max_length, minlength=len(words) + 2 * max_length)
        )
        region = np.flatnonzero(
            cumulative_hits[2 * max_length : -1] > cumulative_hits[: len(words)]
        )
        hasher = SimHasher(words.hashes[region], max_length)
        cumulative_weight = lengths_to_bounds(
            np.bincount(positions, weights, len(words)).astype(np.int64)
        )
        text_ends = words.bounds[words.owners[region] + 1]
        for length, (items, index) in self.by_length.items():
            ends = np.minimum(region + length, text_ends)
            upper_bound = (
                cumulative_weight[np.maximum(ends - tail_length, region)]
                - cumulative_weight[region]
            )
            threshold = self.matching.min_percent * self.totals[items].min()
            rows = np.flatnonzero(100 * upper_bound >= threshold)
            if not len(rows):
                continue
            for query_indices, match_indices in index.search(
                hasher.fingerprints(rows, ends[rows] - region[rows])
            ):
                batch_size = max(1, SHINGLES_PER_STEP // length)
                for offset in range(0, len(query_indices), batch_size):
                    candidates = rows[query_indices[offset : offset + batch_size]]
                    yield items[match_indices[offset : offset + batch_size]], region[
                        candidates
                    ], ends[candidates]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the maximum ``similarity`` and ``matches`` per row.

    ``benchmark`` has an integer ``item_id`` and a ``text``. Words are case-insensitive runs of
    letters and digits. ``matches`` holds the best window for each matched item, sorted by
    ``item_id``, as code point offsets with exclusive ends. Items with identical text are all
    reported. Null texts, and texts or items shorter than one shingle, never match. Rows without a
    match have a similarity of 0.
    """
    return _with_matches(
        docs, "doc_id", _build_indexes(benchmark, matching, block_bytes)
    ).selectExpr(
        "original.doc_id",
        "size(matches) > 0 AS contaminated",
        "coalesce(array_max(matches.similarity), 0) AS similarity",
        "sort_array(array_distinct(matches)) AS matches",
    )


def without_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Return the rows in which :func:`find_contamination` finds no benchmark item."""
    annotated_df = _with_matches(
        docs, "*", _build_indexes(benchmark, matching, block_bytes)
    )
    return annotated_df.where("size(matches) = 0").select("original.*")


def _with_matches(
    docs: DataFrame, keep_cols: str, indexes: Iterator[BenchmarkIndex]
) -> DataFrame:
    """Return each row's ``keep_cols`` as the struct ``original``, with ``matches`` from all blocks."""
    match_cols = (map_texts(index.matches, pa.list_(MATCH_TYPE)) for index in indexes)
    annotated_df = docs.select(
        row_identity(),
        struct(keep_cols).alias("original"),
        next(match_cols).alias("matches"),
    )
    block_match_dfs = [
        materialize_as_table(
            docs.select(row_identity(), explode(match_col).alias("match"))
        )
        for match_col in match_cols
    ]
    if not block_match_dfs:
        return annotated_df
    extra_matches_df = materialize_as_table(
        reduce(DataFrame.union, block_match_dfs)
        .groupBy("identity")
        .agg(collect_set("match").alias("more"))
    )
    return join_lookup(
        annotated_df, extra_matches_df, "identity", "identity", "left"
    ).selectExpr("original", "concat(matches, coalesce(more, array())) AS matches")


def _build_indexes(
    benchmark: DataFrame, matching: MatchConfig, block_bytes: int
) -> Iterator[BenchmarkIndex]:
    """Yield one index per block. Shingle weight is ``log(1 + total items / items containing it)``."""
    items_df = materialize_as_table(
        benchmark.groupBy(clean_text())
        .agg(collect_set(struct(col("item_id").cast("long").alias("id"))).alias("ids"))
        .select(
            col("ids.id").alias("item_ids"),
            "text",
            xxhash64("text").alias("item"),
            map_texts(matching.shingle_sets, pa.list_(pa.int64())).alias("shingles"),
        )
        .dropna(subset="shingles")
    )
    n_items, total_bytes = items_df.agg(count("*"), F.sum(octet_length("text"))).first()
    item_shingles_df = items_df.select("item", explode("shingles").alias("shingle"))
    weight = (
        F.round(log1p(n_items / count("*")) * UNITS_PER_NAT)
        .cast("long")
        .alias("weight")
    )
    weights_df = materialize_as_table(item_shingles_df.groupBy("shingle").agg(weight))
    weighted_items_df = materialize_as_table(
        join_lookup(item_shingles_df, weights_df, "shingle", "item")
        .groupBy("item")
        .agg(collect_list(struct("shingle", "weight")).alias("held"))
        .join(items_df.drop("shingles"), "item")
        .selectExpr(
            "item",
            "item_ids",
            "text",
            "held.shingle AS shingles",
            "held.weight AS weights",
        )
    )
    n_blocks = 1 + (total_bytes or 0) // block_bytes
    for block in range(n_blocks):
        yield BenchmarkIndex(
            weighted_items_df.where(pmod("item", n_blocks) == block).toArrow(), matching
        )
