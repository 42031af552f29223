"""Pigeonhole similarity join: find documents that share one of their rarest parity sketch blocks.

Frequencies are counted over all blocks of all documents. Most blocks are unique and cannot match,
so blocks are shuffled in packed form, 12 bytes each, and only shared blocks are expanded into rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dense_rank, desc, lit, struct, xxhash64

from tillbook.llm.arrays import (
    HashSet,
    to_binary_array,
    batch_by_size,
    mix64,
    run_starts,
)
from tillbook.llm.corpus import clean_text
from tillbook.llm.parity import SimilarityConfig, block_keys
from tillbook.llm.text import iter_text_slices
from tillbook.operators.lookups import join_lookup
from tillbook.session import materialize_as_table

# Approximate number of blocks a task buffers before emitting one packed row per shard.
BLOCKS_PER_BATCH = 1 << 20
# Target number of shingles per shard, which determines the shard count.
SHINGLES_PER_SHARD = 1 << 19
# Keys that occur twice this often in a batch are salted across shards, in parts at least this size.
HOT_KEY_THRESHOLD = 16

PACKED_DTYPES = {"key": np.int64, "doc_id": np.int64, "spare": np.int32}


def find_candidate_groups(
    docs: DataFrame, similarity: SimilarityConfig, num_shingles: int
) -> DataFrame:
    """Return ``home`` (group id) and ``doc_id`` rows so that any two near-duplicates share a group.

    ``docs`` must have unique ids and at least one word each; ``num_shingles`` is their total shingle
    count. A hot block's shard depends on the other rows in its batch, so row order must be
    deterministic across retries.
    """
    return _merge_overlapping_buckets(
        _apply_prefix_filter(
            _find_shared_blocks(
                docs, similarity, 1 + num_shingles // SHINGLES_PER_SHARD
            )
        )
    )


def _find_shared_blocks(
    docs: DataFrame, similarity: SimilarityConfig, shards: int
) -> DataFrame:
    """Return ``key``, ``doc_id``, ``spare`` and ``frequency`` for blocks seen more than once."""
    packed = docs.select("doc_id", clean_text()).mapInArrow(
        partial(_pack_blocks, similarity, shards),
        "shard int, key binary, doc_id binary, spare binary",
    )
    # Shards are equal in size, so round-robin assignment balances tasks better than hashing.
    num_partitions = min(
        shards, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    blocks = materialize_as_table(
        packed.repartitionById(num_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(
            _unpack_shared_blocks, "key long, doc_id long, spare int, frequency long"
        )
    )
    # Only keys that reach the threshold within a shard can have been salted across shards.
    hot_blocks = blocks.where(col("frequency") >= HOT_KEY_THRESHOLD).drop("frequency")
    totals = materialize_as_table(
        hot_blocks.groupBy("key").agg(count("*").alias("frequency"))
    )
    cold_blocks = blocks.where(col("frequency") < HOT_KEY_THRESHOLD)
    return cold_blocks.unionByName(join_lookup(hot_blocks, totals, "key", "doc_id"))


def _pack_blocks(
    similarity: SimilarityConfig, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    blocks = (
        (keys, rows["doc_id"].to_numpy()[doc_indices], spare)
        for rows, texts in iter_text_slices(batches)
        for keys, doc_indices, spare in block_keys(similarity.sets(texts), similarity)
    )
    for block_batch in batch_by_size(
        blocks, BLOCKS_PER_BATCH, lambda columns: len(columns[0])
    ):
        columns = [np.concatenate(parts) for parts in zip(*block_batch)]
        shard = assign_shards(columns[0], columns[1], shards)
        order = np.argsort(shard.astype(np.min_scalar_type(shards)), kind="stable")
        starts = run_starts(shard[order])
        bounds = np.append(starts, len(order))
        packed = (
            to_binary_array(column[order], bounds * column.itemsize)
            for column in columns
        )
        yield pa.record_batch(
            {"shard": shard[order[starts]], **dict(zip(PACKED_DTYPES, packed))}
        )


def assign_shards(keys: np.ndarray, doc_ids: np.ndarray, shards: int) -> np.ndarray:
    """Shard blocks by key, salting a hot key's blocks beyond those needed to flag it as hot."""
    shard_keys = keys.view(np.uint64) >> 1
    sorted_keys = np.sort(keys.view(np.uint64))
    lag = 2 * HOT_KEY_THRESHOLD - 1
    hot_keys = np.unique(sorted_keys[lag:][sorted_keys[lag:] == sorted_keys[:-lag]])
    hot_idx, _ = HashSet(hot_keys).find(keys.view(np.uint64))
    hot_idx = hot_idx[np.argsort(keys[hot_idx], kind="stable")]
    key_starts = np.searchsorted(keys[hot_idx], keys[hot_idx])
    is_excess = np.arange(len(hot_idx)) - key_starts >= HOT_KEY_THRESHOLD
    shard_keys[hot_idx[is_excess]] += mix64(
        doc_ids[hot_idx[key_starts[is_excess]]].view(np.uint64)
    )
    return (shard_keys % np.uint64(shards)).astype(np.int32)


def _unpack_shared_blocks(shard: pa.Table) -> pa.Table:
    columns = {
        name: np.frombuffer(b"".join(shard[name].to_pylist()), dtype)
        for name, dtype in PACKED_DTYPES.items()
    }
    order = np.argsort(columns["key"])
    counts = np.diff(run_starts(columns["key"][order]), append=len(order))
    frequency = np.repeat(counts, counts)
    shared = {name: column[order[frequency > 1]] for name, column in columns.items()}
    return pa.table({**shared, "frequency": frequency[frequency > 1]})


def _apply_prefix_filter(blocks: DataFrame) -> DataFrame:
    """Drop the ``spare`` most frequent blocks from each sketch.

    All sketches use the same global block order. In each of two similar sets, at most ``d`` blocks
    are rarer than their rarest shared block, so both sets retain that block.
    """
    sketch_window = Window.partitionBy("doc_id", col("key").bitwiseAND(1))
    frequency_rank = dense_rank().over(sketch_window.orderBy(desc("frequency"), "key"))
    ranked = blocks.withColumn("commonness", frequency_rank)
    return materialize_as_table(
        ranked.where("commonness > spare").select("key", "doc_id")
    )


def _merge_overlapping_buckets(blocks: DataFrame) -> DataFrame:
    """Merge overlapping buckets so that each text is shuffled a few times, not once per block.

    A bucket's ``home`` is the minimum document id in any bucket that overlaps it. Buckets with
    identical members are deduplicated by a 128-bit digest.
    """
    digest = (
        F.sum(xxhash64(lit(seed), "doc_id").cast("decimal(20)")) for seed in (0, 1)
    )
    buckets = materialize_as_table(
        blocks.groupBy("key")
        .agg(
            F.min("doc_id").alias("least"),
            F.max("doc_id").alias("greatest"),
            struct(*digest).alias("digest"),
        )
        .where("least < greatest")
        .groupBy("least", "digest")
        .agg(F.min("key").alias("key"))
        .drop("digest")
    )
    members = materialize_as_table(join_lookup(blocks, buckets, "key", "doc_id"))
    min_ids = members.groupBy("doc_id").agg(F.min("least").alias("nearest"))
    group_ids = (
        members.join(min_ids, "doc_id")
        .groupBy("key")
        .agg(F.min("nearest").alias("home"))
    )
    assignments = join_lookup(members, materialize_as_table(group_ids), "key", "doc_id")
    return assignments.select("home", "doc_id").distinct()
