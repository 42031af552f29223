"""Byte-level BPE encoding and decoding, vectorised as merge rounds over batches of words.

The symbols of all distinct words in a batch are stored in one flat array. The rank of each adjacent
pair is found by binary search in the sorted pair keys, and in each round every word merges its
lowest-ranked pairs. Fully merged words are dropped from later rounds. The ids match those of the
tokenizers library without added special tokens, truncation or padding.

Only a token that would overlap a pair can prevent it from merging, so a pair is also eligible once
there is no lower rank within the maximum token length of it. A text without spaces therefore takes
about as many rounds as a span of a few hundred bytes, rather than one per rank in the vocabulary.

No shuffle is needed, and only the vocabulary is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import size

from tillbook.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    lengths_to_bounds,
    find_sorted,
    from_list_array,
    batch_by_size,
    sequence_indices,
    run_starts,
    expand_sequences,
)
from tillbook.llm.corpus import map_texts, arrow_udf_column
from tillbook.llm.pretokens import byte_alphabet, pretokenize, read_tokenizer
from tillbook.llm.text import Texts

# Larger than other operators' slices, because larger batches gain more from deduplicating words.
BATCH_BYTES = 1 << 21
BATCH_TOKENS = 1 << 19
NO_MERGE = np.iinfo(np.int32).max

TOKEN_IDS_TYPE = pa.list_(pa.int32())
ROUND_TRIP_TYPE = pa.struct(
    {"n_tokens": pa.int64(), "packed_ids": pa.binary(), "decoded": pa.string()}
)


@dataclass(frozen=True)
class BytePairCodec:
    """An array-backed BPE codec. A pair's key is ``left * len(spellings) + right``."""

    spellings: pa.ListArray
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    specials: dict[bytes, int]
    longest_token: int

    @classmethod
    def load(cls, path: str | None = None) -> BytePairCodec:
        spec = read_tokenizer(path)
        vocabulary = spec["model"]["vocab"]
        char_to_byte = {char: byte for byte, char in enumerate(byte_alphabet())}
        specials = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        id_to_bytes = {
            token_id: [char_to_byte[c] for c in token]
            for token, token_id in vocabulary.items()
        }
        id_to_bytes |= {token_id: list(token) for token, token_id in specials.items()}
        token_bytes = [
            id_to_bytes.get(token_id, []) for token_id in range(max(id_to_bytes) + 1)
        ]

        merges = spec["model"]["merges"]
        token_to_rank = {a + b: rank for rank, (a, b) in enumerate(merges)}
        if any(
            token_to_rank.get(part, -1) > rank
            for rank, pair in enumerate(merges)
            for part in pair
        ):
            raise ValueError(
                "Merging in rounds needs each token to be made before it is used."
            )
        keys = np.int64(
            [vocabulary[a] * len(token_bytes) + vocabulary[b] for a, b in merges]
        )
        ranks = np.argsort(keys)
        return cls(
            spellings=pa.array(token_bytes, pa.list_(pa.uint8())),
            byte_ids=np.array([vocabulary[char] for char in char_to_byte], np.int32),
            pair_keys=keys[ranks],
            # A failed lookup returns -1, which indexes the trailing NO_MERGE sentinel.
            pair_ranks=np.append(ranks, NO_MERGE).astype(np.int32),
            merged_ids=np.array([vocabulary[a + b] for a, b in merges], np.int32),
            specials=specials,
            longest_token=max(map(len, token_bytes)),
        )

    def encode(self, texts: Texts) -> pa.ListArray:
        words, word_indices, bounds = pretokenize(texts, self.specials)
        return to_list_array(
            *expand_sequences(word_indices, bounds, self._encode_words(words))
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode to text, skipping out-of-vocabulary ids and replacing invalid UTF-8 with U+FFFD."""
        tokens, bounds = from_list_array(ids)
        valid_indices = np.flatnonzero((tokens >= 0) & (tokens < len(self.spellings)))
        tokens = tokens[valid_indices].astype(np.int32)
        bounds = np.searchsorted(valid_indices, bounds)
        byte_values, bounds = expand_sequences(tokens, bounds, self.spellings)
        data = byte_values.tobytes()
        spans = pairwise(bounds.tolist())
        return pa.array(
            [data[a:b].decode(errors="replace") for a, b in spans], pa.string()
        )

    def round_trip(self, texts: Texts) -> pa.StructArray:
        ids = self.encode(texts)
        tokens, bounds = from_list_array(ids)
        packed = to_binary_array(tokens.astype("<u4"), 4 * bounds)
        return to_struct_array(
            ROUND_TRIP_TYPE, np.diff(bounds), packed, self.decode(ids)
        )

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        bounds = lengths_to_bounds(pc.binary_length(words).to_numpy())
        symbols = self.byte_ids[
            np.frombuffer(words.buffers()[2] or b"", np.uint8, bounds[-1])
        ]
        keep_mask = np.ones(len(symbols), bool)
        for token, token_id in self.specials.items():
            if (word_index := pc.index(words, token).as_py()) >= 0:
                symbols[bounds[word_index]] = token_id
                keep_mask[bounds[word_index] + 1 : bounds[word_index + 1]] = False
        positions = np.flatnonzero(keep_mask).astype(np.int32)
        word_indices = sequence_indices(bounds)[positions].astype(np.int32)
        self._merge(symbols, keep_mask, positions, word_indices)
        token_positions = np.flatnonzero(keep_mask)
        return to_list_array(
            symbols[token_positions], np.searchsorted(token_positions, bounds)
        )

    def _merge(
        self,
        symbols: np.ndarray,
        keep_mask: np.ndarray,
        places: np.ndarray,
        word_indices: np.ndarray,
    ) -> None:
        """Merge pairs in place, replacing the left symbol and clearing the right in ``keep_mask``.

        ``places`` holds the symbol positions of unfinished words; ``word_indices`` maps each to its word.
        """

        def lookup_ranks(left: np.ndarray) -> np.ndarray:
            right = np.minimum(left + 1, len(places) - 1)
            paired = np.flatnonzero(
                (left < right) & (word_indices[left] == word_indices[right])
            )
            keys = symbols[places[left[paired]]].astype(np.int64) * len(self.spellings)
            keys += symbols[places[right[paired]]]
            result = np.full(len(left), NO_MERGE, np.int32)
            result[paired] = self.pair_ranks[find_sorted(self.pair_keys, keys)]
            return result

        ranks = lookup_ranks(np.arange(len(places)))
        while len(places):
            starts = run_starts(word_indices)
            lengths = np.diff(starts, append=len(places))
            min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
            active = min_ranks != NO_MERGE
            eligible = (ranks == min_ranks) | (
                ranks == _min_nearby_rank(ranks, self.longest_token)
            )
            left = _drop_overlapping_merges(
                np.flatnonzero(eligible & (ranks != NO_MERGE)), ranks
            )
            symbols[places[left]] = self.merged_ids[ranks[left]]
            keep_mask[places[left + 1]] = active[left + 1] = False

            merged_positions = places[left]
            places, word_indices, ranks = (
                places[active],
                word_indices[active],
                ranks[active],
            )
            left = np.searchsorted(places, merged_positions)
            changed = np.concatenate([left, left[left > 0] - 1])
            ranks[changed] = lookup_ranks(changed)


def encode_documents(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens`` per row. Null or empty text has no tokens."""
    ids = map_texts(codec.encode, TOKEN_IDS_TYPE, BATCH_BYTES).alias("token_ids")
    return docs.select("doc_id", ids).withColumn(
        "n_tokens", size("token_ids").cast("long")
    )


def decode_documents(encoded_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Return ``doc_id`` and the decoded ``text`` per row. Null ``token_ids`` decode to empty text."""

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            lengths = batch.value_lengths().fill_null(0).to_pylist()
            for rows in batch_by_size(
                range(len(batch)), BATCH_TOKENS, lengths.__getitem__
            ):
                yield codec.decode(batch.slice(rows[0], len(rows)))

    return encoded_df.select(
        "doc_id", arrow_udf_column(decode, pa.string(), "token_ids").alias("text")
    )


def round_trip_documents(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Encode and decode in one pass, to audit a tokenizer on a corpus.

    Returns ``doc_id``, ``n_tokens``, ``packed_ids`` (little-endian unsigned 32-bit) and
    ``decoded`` per row.
    """
    round_trip_col = map_texts(codec.round_trip, ROUND_TRIP_TYPE, BATCH_BYTES).alias(
        "both_ways"
    )
    return docs.select("doc_id", round_trip_col).select("doc_id", "both_ways.*")


def _min_nearby_rank(ranks: np.ndarray, block_size: int) -> np.ndarray:
    """Return, for each pair, the minimum rank across its block and the two adjacent blocks."""
    block_mins = np.pad(
        np.minimum.reduceat(ranks, np.arange(0, len(ranks), block_size)), 1, "edge"
    )
    min_ranks = np.minimum.reduce([block_mins[:-2], block_mins[1:-1], block_mins[2:]])
    return np.repeat(min_ranks, block_size)[: len(ranks)]


def _drop_overlapping_merges(left: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Keep every other merge in a run of identical pairs, as in ``aaaa``, starting with the first.

    The whole run is deferred until its first pair is eligible, as that pair may still lose a symbol.
    """
    starts = run_starts(left - np.arange(len(left)))
    first = np.repeat(left[starts], np.diff(starts, append=len(left)))
    return left[((left - first) % 2 == 0) & (ranks[first - 1] != ranks[first])]
