"""Distributed connected components for graphs that do not fit on one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tillbook.operators.lookups import join_lookup
from tillbook.session import materialize_as_table, add_package_to_workers

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in ``edges`` with ``component``, the smallest node reachable from it.

    ``edges`` must have two non-null node columns and is read more than once. The graph is
    contracted until no edges remain. Each iteration repartitions the edges evenly and merges each
    node into the lowest-hash node it is connected to within any partition, using a new hash seed
    each time. This removes at least a constant fraction of the nodes, so even a long chain
    converges in O(log n) iterations (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020).
    """
    add_package_to_workers(edges.sparkSession)
    edges, edge_count = edges.toDF("a", "b"), edges.count()
    merges: list[DataFrame] = []
    while edge_count or not merges:
        repartitioned = edges.repartition(1 + edge_count // edges_per_task)
        merges.append(
            materialize_as_table(_find_merge_targets(repartitioned, seed=len(merges)))
        )
        edges = materialize_as_table(_contract_edges(edges, merges[-1]))
        edge_count = edges.count()

    node_roots = merges.pop()
    for previous_merge in reversed(merges):
        joined = join_lookup(
            previous_merge,
            node_roots.toDF("target", "onward"),
            "target",
            "node",
            "left",
        )
        node_roots = materialize_as_table(
            joined.selectExpr("node", "coalesce(onward, target) AS target")
        )
    component_ids = materialize_as_table(
        node_roots.groupBy("target").agg(F.min("node").alias("component"))
    )
    return join_lookup(node_roots, component_ids, "target", "node").select(
        "node", "component"
    )


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    node_type = edges.schema["a"].dataType.simpleString()
    return (
        edges.selectExpr(
            "a",
            "b",
            *(f"xxhash64({seed}, {endpoint}) AS hash_{endpoint}" for endpoint in "ab"),
        )
        .mapInArrow(
            _find_local_roots, f"node {node_type}, priority long, target {node_type}"
        )
        .groupBy("node")
        .agg(F.min(struct("priority", "target"))["target"].alias("target"))
    )


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-hash node it is connected to within this partition."""
    if not (buffered_batches := list(batches)):
        return
    a, b, hash_a, hash_b = pa.Table.from_batches(buffered_batches).columns
    endpoints = pa.concat_arrays([*a.chunks, *b.chunks]).dictionary_encode()
    hashes = np.empty(len(endpoints.dictionary), np.int64)
    hashes[endpoints.indices.to_numpy()] = np.concatenate([hash_a, hash_b])
    hash_order = np.argsort(hashes)
    edges = np.argsort(hash_order)[endpoints.indices.to_numpy()].reshape(2, -1)
    roots = np.arange(len(hash_order))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        edges = roots[edges]
    nodes = endpoints.dictionary.take(hash_order)
    yield pa.record_batch(
        {
            "node": nodes,
            "priority": hashes[hash_order][roots],
            "target": nodes.take(roots),
        }
    )


def _contract_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    for endpoint, other_endpoint in ("ab", "ba"):
        edges = join_lookup(
            edges,
            targets.toDF(endpoint, f"new_{endpoint}"),
            endpoint,
            spread_by=other_endpoint,
        )
    sorted_endpoints = ("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
    return edges.where("new_a != new_b").selectExpr(*sorted_endpoints).distinct()
