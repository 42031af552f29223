"""Exact Jaccard self-join on word shingles, using pigeonhole filtering on parity sketches.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Join representatives on their sketch blocks (see :mod:`tillbook.llm.parity`). Each needs only its
   ``d + 1`` rarest blocks, so boilerplate does not generate candidates for texts with enough unique
   content. Most documents are pruned here.
3. Merge overlapping buckets into candidate groups, so that a text is shuffled a few times rather
   than once per block. Every similar pair is contained in at least one group.
4. Partition groups into tiles of bounded size, where tasks compare sketches and verify pairs.

When computing components, a task skips already connected pairs and emits a row per document, not
per pair. A group too large for one tile is first connected chunk by chunk, and then only documents
outside its largest component are compared with the rest. Pages dominated by the same boilerplate
also form oversized groups; these are pruned by counting the shingles unique to each page.

Candidates are never capped or sampled. Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    struct,
)

from tillbook.llm.arrays import to_list_array, to_struct_array, mix64, sum_per_sequence
from tillbook.llm.block_join import find_candidate_groups
from tillbook.llm.corpus import clean_text, map_texts, row_identity
from tillbook.llm.parity import SimilarityConfig, find_verified_pairs
from tillbook.llm.text import Texts, pack_texts
from tillbook.operators.components import connected_components
from tillbook.operators.lookups import join_lookup, with_keys, without_keys
from tillbook.session import materialize_as_table

# Target number of documents per chunk of a candidate group. Long documents are weighted by length.
DOCS_PER_CHUNK = 1024
TYPICAL_SHINGLES_PER_DOC = 512
# Batch about this many small groups per tile, since each tile costs a Python UDF call.
GROUPS_PER_TILE = 32
# Comparison classes (the ``camp`` column). Pairs within a class are skipped, unless it is OPEN.
OPEN, DISTINCTIVE, CONNECTED = CAMPS = range(3)

PROFILE_TYPE = pa.struct(
    {"n_shingles": pa.int64(), "high": pa.int64(), "low": pa.int64()}
)


class JaccardJoin:
    """Similarity self-join over a corpus. The constructor runs the candidate search eagerly.

    Texts are split on ASCII whitespace, and A to Z are lowercased. A text shorter than one shingle
    yields a single shingle of all its words. A null text, or one without words, has no shingles
    and matches nothing. Rows with a null ``doc_id`` are dropped. Rows that share a ``doc_id`` are
    deduplicated, keeping the text with the lowest hash.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig = SimilarityConfig(),
        piece_docs: int = DOCS_PER_CHUNK,
    ):
        self.similarity = similarity
        self.piece_docs = piece_docs
        docs = docs.select(col("doc_id").cast("long"), "text").dropna(subset="doc_id")
        profile = map_texts(partial(_compute_profiles, similarity), PROFILE_TYPE).alias(
            "profile"
        )
        profiles = materialize_as_table(docs.select(row_identity(), profile))
        self._documents = materialize_as_table(_with_representatives(profiles))

        representatives = self._documents.where(
            "doc_id = representative AND n_shingles > 0"
        )
        excluded_keys = materialize_as_table(
            profiles.select("identity").join(representatives, "identity", "left_anti")
        )
        # If the texts must be shuffled, a sort-merge join keeps row order stable across retries.
        texts = without_keys(
            docs.select("*", row_identity()).hint("merge"), excluded_keys, "identity"
        )
        (total_shingles,) = representatives.agg(F.sum("n_shingles")).first()
        candidate_groups = find_candidate_groups(texts, similarity, total_shingles or 0)
        weight = greatest(col("n_shingles") / TYPICAL_SHINGLES_PER_DOC, lit(1.0)).alias(
            "weight"
        )
        self._members = materialize_as_table(
            candidate_groups.join(
                representatives.select("doc_id", "identity", "n_shingles", weight),
                "doc_id",
            )
        )
        self._texts = materialize_as_table(
            with_keys(
                docs.select("*", row_identity()), self._members, "identity"
            ).select("doc_id", clean_text())
        )

    def membership(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``representative`` for each document.

        The representative is the lowest ``doc_id`` with the same shingle set.
        """
        return self._documents.select("doc_id", "n_shingles", "representative")

    def candidates(self) -> DataFrame:
        """Return ``doc_id`` and each group (``home``) of representatives the sketches did not prune."""
        return self._members.select("doc_id", "home")

    def links(self) -> DataFrame:
        """Return similar pairs of representatives: ``doc_id``, a greater ``other_id``, ``jaccard``.

        The pair count is quadratic in near-duplicate cluster size; :meth:`components` avoids this.
        """
        members = self._with_camps(self._members.withColumn("component", col("doc_id")))
        schema = "doc_id long, other_id long, jaccard double"
        return self._per_tile(
            self._crossed_pieces(members), _find_similar_pairs, schema
        ).distinct()

    def link_counts(self) -> DataFrame:
        """Return ``n_links`` per ``doc_id``, counting :meth:`links` and exact duplicates."""
        members = self.membership()
        sizes = materialize_as_table(
            members.groupBy("representative").agg(count("*").alias("size"))
        )
        directed_edges = materialize_as_table(self.links()).selectExpr(
            "stack(2, doc_id, other_id, other_id, doc_id) AS (own, representative)"
        )
        counts = materialize_as_table(
            sizes.selectExpr("representative", "size - 1 AS n_links")
            .union(
                join_lookup(directed_edges, sizes, "representative", "own").select(
                    "own", "size"
                )
            )
            .groupBy("representative")
            .agg(F.sum("n_links").alias("n_links"))
        )
        return join_lookup(members, counts, "representative", "doc_id").select(
            "doc_id", "n_links"
        )

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id``, the component's lowest id."""
        n_chunks = ceil(F.sum("weight") / self.piece_docs).alias("pieces")
        is_small = (F.sum("weight") * GROUPS_PER_TILE <= self.piece_docs).alias("small")
        sizes = materialize_as_table(
            self._members.groupBy("home").agg(n_chunks, is_small)
        )
        members = join_lookup(self._members, sizes, "home", "doc_id")
        # Chunk large groups twice with different salts, so the overlap connects most near-duplicates.
        replicated = members.withColumn(
            "deal", expr("explode(sequence(1, least(pieces, 2)))")
        )
        tile = expr("struct(small, deal, pmod(xxhash64(deal, home, doc_id), pieces))")
        n_shared_tiles = 1 + sizes.where("small").count() // GROUPS_PER_TILE
        group_key = expr(f"IF(small, pmod(xxhash64(home), {n_shared_tiles}), home)")
        links = self._connect(
            replicated.withColumns(
                {"home": group_key, "tile": tile, "component": col("doc_id")}
            )
        )
        if not sizes.where("pieces > 1").isEmpty():
            links = self._connect_pieces(members.where("pieces > 1"), links)

        components = connected_components(links).toDF("representative", "component")
        components = materialize_as_table(components)
        return join_lookup(
            self.membership(), components, "representative", "doc_id", "left"
        ).select(
            "doc_id",
            "n_shingles",
            coalesce("component", "representative").alias("component_id"),
        )

    def _connect_pieces(self, members: DataFrame, links: DataFrame) -> DataFrame:
        """Add the missing cross-chunk edges to ``links`` for groups split into several chunks."""
        known_components = materialize_as_table(connected_components(links))
        members = self._with_camps(
            members.join(
                known_components.toDF("doc_id", "known"), "doc_id", "left"
            ).withColumn("component", coalesce("known", "doc_id"))
        )
        largest_components = materialize_as_table(
            members.groupBy("home", "component")
            .count()
            .groupBy("home")
            .agg(F.max(struct("count", "component"))["component"].alias("largest"))
        )
        class_id = expr(f"IF(component = largest, {CONNECTED}, camp)")
        members = join_lookup(members, largest_components, "home", "doc_id").withColumn(
            "camp", class_id
        )
        return known_components.union(self._connect(self._crossed_pieces(members)))

    def _with_camps(self, members: DataFrame) -> DataFrame:
        """Assign each member a comparison class from the number of shingles unique to it.

        Unique shingles add to the symmetric difference with every other member. Members with too
        many to match anything are dropped. Those that exceed their half of the allowed difference
        are ``DISTINCTIVE``, since two such members cannot match each other.
        """
        percent = self.similarity.percent
        shingles = map_texts(
            partial(_compute_shingles, self.similarity), pa.list_(pa.int64())
        )
        unique_shingle_counts = (
            with_keys(self._texts, members, "doc_id")
            .select("doc_id", explode(shingles).alias("shingle"))
            .groupBy("shingle")
            .agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last"))
            .where("doc_id = last")
            .groupBy("doc_id")
            .agg(count("*").alias("private"))
        )
        is_distinctive = f"private * {100 + percent} > n_shingles * {100 - percent}"
        return materialize_as_table(
            members.join(unique_shingle_counts, "doc_id", "left")
            .where(f"zeroifnull(private) * 100 <= n_shingles * {100 - percent}")
            .withColumn("camp", expr(f"IF({is_distinctive}, {DISTINCTIVE}, {OPEN})"))
            .select("home", "doc_id", "weight", "component", "camp")
        )

    def _crossed_pieces(self, members: DataFrame) -> DataFrame:
        """Split each comparison class into chunks and build a tile per chunk pair to compare."""
        chunks_per_class = (
            expr(f"ceil(sum(IF(camp = {class_id}, weight, 0)) / {self.piece_docs})")
            for class_id in CAMPS
        )
        chunk_counts = materialize_as_table(
            members.groupBy("home").agg(array(*chunks_per_class).alias("sizes"))
        )
        chunk = "struct(camp, pmod(xxhash64(doc_id), sizes[camp]) AS number)"
        other_chunk = "struct(other_camp AS camp, number)"
        return (
            join_lookup(members, chunk_counts, "home", "doc_id")
            .selectExpr("*", "posexplode(sizes) AS (other_camp, others)")
            .where(f"others > 0 AND (other_camp != camp OR camp = {OPEN})")
            .selectExpr("*", "explode(sequence(0, others - 1)) AS number")
            .selectExpr("*", f"sort_array(array({chunk}, {other_chunk})) AS tile")
        )

    def _connect(self, tiled: DataFrame) -> DataFrame:
        return materialize_as_table(
            self._per_tile(tiled, _merge_components, "a long, b long")
        )

    def _per_tile(
        self,
        tiled: DataFrame,
        func: Callable[[SimilarityConfig, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        similarity = self.similarity
        members = tiled.select("home", "tile", "doc_id", "component")
        tiles = self._texts.join(members, "doc_id").groupBy("home", "tile")
        return tiles.applyInArrow(lambda tile: func(similarity, tile), schema)


def without_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the rows with each component's lowest ``doc_id``, and all rows with a null id."""
    components = JaccardJoin(docs, similarity).components()
    duplicate_ids = materialize_as_table(
        components.where("doc_id != component_id").select("doc_id")
    )
    return without_keys(docs, duplicate_ids, "doc_id")


def _compute_profiles(similarity: SimilarityConfig, texts: Texts) -> pa.StructArray:
    """Return each shingle set's size and an order-independent 128-bit digest."""
    sets = similarity.sets(texts)
    digest_halves = (
        sum_per_sequence(h, sets.bounds).view(np.int64)
        for h in (sets.hashes, mix64(sets.hashes))
    )
    return to_struct_array(PROFILE_TYPE, sets.sizes, *digest_halves)


def _compute_shingles(similarity: SimilarityConfig, texts: Texts) -> pa.ListArray:
    sets = similarity.sets(texts)
    return to_list_array(sets.hashes.view(np.int64), sets.bounds)


def _with_representatives(profiles: DataFrame) -> DataFrame:
    documents = materialize_as_table(
        profiles.groupBy("identity.doc_id")
        .agg(F.min(struct("identity", "profile")).alias("chosen"))
        .select("doc_id", "chosen.*")
    )
    duplicate_profiles = materialize_as_table(
        documents.where("profile.n_shingles > 0")
        .groupBy("profile")
        .agg(F.min("doc_id").alias("first"), count("*").alias("copies"))
        .where("copies > 1")
    )
    return join_lookup(
        documents, duplicate_profiles, "profile", "doc_id", "left"
    ).selectExpr(
        "doc_id",
        "identity",
        "profile.n_shingles",
        "coalesce(first, doc_id) AS representative",
    )


def _merge_components(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Map each component in a tile to the lowest id it connects to, omitting unchanged ones."""
    initial_labels = tile["component"].to_numpy()
    labels = initial_labels.copy()
    sets = similarity.sets(pack_texts(tile["text"].to_pylist()))
    for left, right, _ in find_verified_pairs(sets, similarity, labels):
        min_label, max_label = sorted((labels[left], labels[right]))
        labels[labels == max_label] = min_label
    components, rows = np.unique(initial_labels, return_index=True)
    is_merged = components != labels[rows]
    return pa.table({"a": components[is_merged], "b": labels[rows][is_merged]})


def _find_similar_pairs(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    ids = tile["doc_id"].to_numpy()
    sets = similarity.sets(pack_texts(tile["text"].to_pylist()))
    pairs = find_verified_pairs(sets, similarity, ids)
    links = [
        (*sorted((ids[left], ids[right])), jaccard) for left, right, jaccard in pairs
    ]
    link_type = pa.struct(
        {"doc_id": pa.int64(), "other_id": pa.int64(), "jaccard": pa.float64()}
    )
    return pa.Table.from_struct_array(pa.array(links, link_type))
