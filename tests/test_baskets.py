"""Tests for market basket analysis against brute force, across bulk-basket size thresholds."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from tests.support import assert_same_rows, collect_tuples
from tillbook.operators.affinity import frequent_baskets
from tillbook.operators.baskets import Baskets
from tillbook.operators.components import connected_components
from tillbook.operators.network import product_centrality


@pytest.fixture(scope="module")
def orders() -> list[list[str]]:
    """Random baskets with repeated lines, a few large ones, and a product only sold alone."""
    rng = random.Random(3)
    catalogue = [f"p{n}" for n in range(30)] + ["", "\N{BASKET}", "\N{FULLWIDTH TILDE}"]
    sizes = [rng.randint(1, 5) for _ in range(80)] + [9, 10, 12, 14, 20, 25, 25]
    return [rng.choices(catalogue, k=size) for size in sizes] + [["alone"] * 9]


def create_order_lines(spark, orders):
    rows = [
        {"order_id": f"o{n}", "product_id": p}
        for n, basket in enumerate(orders)
        for p in basket
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def count_itemsets(orders, size: int) -> Counter:
    return Counter(
        itemset
        for basket in orders
        for itemset in combinations(sorted(set(basket)), size)
    )


def reference_pagerank(orders, iterations: int) -> list[dict]:
    graph = defaultdict(dict)
    for (a, b), weight in count_itemsets(orders, 2).items():
        graph[a][b] = graph[b][a] = weight
    total_weights = {
        product: sum(weights.values()) for product, weights in graph.items()
    }
    scores = dict.fromkeys(graph, 1 / len(graph))
    for _ in range(iterations):
        scores = {
            product: 0.15 / len(graph)
            + 0.85 * sum(scores[p] * w / total_weights[p] for p, w in neighbors.items())
            for product, neighbors in graph.items()
        }
    return [
        {
            "product_id": p,
            "partners": len(graph[p]),
            "total_weight": total_weights[p],
            "score": scores[p],
        }
        for p in graph
    ]


@pytest.mark.parametrize(("limit", "min_orders"), [(500, 3), (6, 3), (6, 1), (2, 2)])
def test_pair_counts(spark, orders, limit, min_orders):
    baskets = Baskets.of(create_order_lines(spark, orders), limit=limit)
    expected = [
        (*pair, n) for pair, n in count_itemsets(orders, 2).items() if n >= min_orders
    ]
    assert sorted(collect_tuples(baskets.pairs(min_orders))) == sorted(expected)
    assert baskets.count() == len(orders)
    assert {
        (p,): n for p, n in collect_tuples(baskets.per_product())
    } == count_itemsets(orders, 1)


@pytest.mark.parametrize("limit", [500, 6])
def test_frequent_itemsets(spark, orders, limit):
    expected = [
        {
            "product_ids": ",".join(itemset),
            "set_size": size,
            "basket_count": n,
            "support": n / len(orders),
        }
        for size in range(2, 9)
        for itemset, n in count_itemsets(orders, size).items()
        if n >= 3
    ]
    assert 3 < max(row["set_size"] for row in expected) < 8
    actual_df = frequent_baskets(
        Baskets.of(create_order_lines(spark, orders), limit=limit), 2, Fraction(1, 40)
    )
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("limit", [500, 6])
def test_centrality(spark, orders, limit, monkeypatch):
    monkeypatch.setattr("tillbook.operators.network.TIES_PER_GROUP", 7)
    actual_df = product_centrality(
        Baskets.of(create_order_lines(spark, orders), limit=limit), steps=6
    )
    assert_same_rows(actual_df, reference_pagerank(orders, 6))


def test_bulk_orders_avoid_pair_explosion(spark):
    """Enumerating the product pairs of these two orders would produce ten billion rows."""
    size = 100_000
    bulk_lines_df = spark.range(2 * size).selectExpr(
        f"'bulk' || id div {size} AS order_id", f"'p' || id % {size} AS product_id"
    )
    baskets = Baskets.of(
        bulk_lines_df.union(create_order_lines(spark, [["p1", "p2"], ["p1", "extra"]]))
    )
    assert collect_tuples(baskets.pairs(3)) == [("p1", "p2", 3)]
    hub = product_centrality(baskets, steps=1).where("product_id = 'p1'").first()
    assert (hub.partners, hub.total_weight) == (size, 2 * size)


def test_long_chain_and_star_each_form_one_component(spark):
    """The chain needs enough iterations to stall the loop if query plans or size estimates grow."""
    chain_df = spark.range(30_000).selectExpr(
        "'c' || id AS product_a", "'c' || (id + 1) AS product_b"
    )
    star_df = spark.range(50).selectExpr("'s'", "'s' || id")
    groups = defaultdict(list)
    for product, component in collect_tuples(
        connected_components(chain_df.union(star_df), 4_000)
    ):
        groups[component].append(product[0])
    assert sorted(groups.values()) == [["c"] * 30_001, ["s"] * 51]
