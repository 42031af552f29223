"""Tests that sketch estimates stay within their documented error bounds."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter
from itertools import combinations

import pytest

from tests.support import (
    assert_same_rows,
    data_folder,
    collect_dicts,
    run_duckdb_query,
    collect_tuples,
)
from tillbook.operators import sketches
from tillbook.plans import estimates

CATEGORY_LINES_SQL = "({{sold_lines}}) JOIN shop_products USING (product_id)"


@pytest.fixture(params=["large", "awkward", "empty"])
def folder(request, awkward_dir, empty_dir) -> str:
    return {
        "large": data_folder("sf0.1"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }[request.param]


def test_buyers_rollup(spark, folder):
    exact_rows = run_duckdb_query(
        folder,
        f"""SELECT category, kind, date_trunc(kind, day)::DATE,
                   count(*), count(DISTINCT customer_id)
            FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS kind FROM {CATEGORY_LINES_SQL})
            GROUP BY ALL ORDER BY ALL""",
    )
    actual = sorted(collect_tuples(estimates.approx_buyers_rollup(spark, folder)))
    for (*period, approx_buyers), row in zip(actual, exact_rows, strict=True):
        *expected_period, exact_buyers = row.values()
        assert period == expected_period
        assert approx_buyers == pytest.approx(exact_buyers, rel=0.05, abs=2)


def test_category_overlap(spark, folder):
    exact_rows = run_duckdb_query(
        folder,
        f"SELECT category, list(customer_id) AS ids FROM {CATEGORY_LINES_SQL} GROUP BY 1",
    )
    buyers = {row["category"]: set(row["ids"]) for row in exact_rows}
    actual = sorted(collect_tuples(estimates.approx_category_overlap(spark, folder)))
    assert [row[:2] for row in actual] == list(combinations(sorted(buyers), 2))
    for a, b, union_size, intersection_size in actual:
        tolerance = max(2, 0.05 * len(buyers[a] | buyers[b]))
        assert abs(union_size - len(buyers[a] | buyers[b])) <= tolerance
        assert abs(intersection_size - len(buyers[a] & buyers[b])) <= tolerance
        assert 0 <= intersection_size <= union_size


def test_order_value_quantiles(spark, folder):
    exact_rows = run_duckdb_query(
        folder,
        """SELECT date_trunc('month', ordered_at)::DATE AS month,
                  list(revenue ORDER BY revenue) AS sold
           FROM ({{order_revenue}}) GROUP BY 1""",
    )
    values = {
        row["month"]: [float(value) for value in row["sold"]] for row in exact_rows
    }
    actual = sorted(
        collect_tuples(estimates.approx_order_value_quantiles(spark, folder))
    )
    assert [row[:2] for row in actual] == [
        (m, p) for m in sorted(values) for p in (25, 50, 75, 90, 99)
    ]
    assert actual == sorted(actual, key=lambda row: (row[0], row[3]))
    for month, pct, n, estimate in actual:
        assert n == len(values[month])
        rank, tolerance = n * pct / 100, 0.005 * n + 1
        valid_range = values[month][
            max(math.ceil(rank - tolerance), 1) - 1 : math.floor(rank + tolerance)
        ]
        assert valid_range[0] <= estimate <= valid_range[-1]


def test_rfm_scores_follow_quintile_boundaries(spark, folder):
    scores_df = estimates.approx_rfm_scores(spark, folder)
    columns = "customer_id, recency_days, frequency, monetary"
    exact_rows = run_duckdb_query(
        folder, f"SELECT {columns} FROM " + "({{rfm_scores}})"
    )
    assert_same_rows(scores_df.select(columns.split(", ")), exact_rows)
    for measure, quintile_expr in (
        ("recency_days", "6 - r_score"),
        ("frequency", "f_score"),
        ("monetary", "m_score"),
    ):
        pairs = sorted(collect_tuples(scores_df.selectExpr(measure, quintile_expr)))
        values = [value for value, _ in pairs]
        assert len(set(pairs)) == len(set(values))
        assert pairs == sorted(pairs, key=lambda pair: pair[1])
        for value, quintile in set(pairs):
            fraction_below = bisect_left(values, value) / len(values)
            tolerance = 0.01 + 1 / len(values)
            assert (
                1 + int(5 * max(fraction_below - tolerance, 0))
                <= quintile
                <= min(1 + int(5 * (fraction_below + tolerance)), 5)
            )


def assert_heavy_hitters(actual: list[dict], line_counts: Counter) -> None:
    total = line_counts.total()
    reported_ids = [row["product_id"] for row in actual]
    assert len(reported_ids) == len(set(reported_ids))
    assert {product for product, n in line_counts.items() if n >= 0.003 * total} <= set(
        reported_ids
    )
    for row in actual:
        assert row["total_lines"] == total
        assert line_counts[row["product_id"]] >= 0.002 * total
        assert (
            abs(row["estimated_lines"] - line_counts[row["product_id"]])
            <= 0.001 * total
        )


def test_heavy_hitters(spark, folder):
    line_counts = Counter(
        row["product_id"]
        for row in run_duckdb_query(folder, "SELECT product_id FROM shop_order_items")
    )
    assert_heavy_hitters(
        collect_dicts(estimates.approx_heavy_products(spark, folder)), line_counts
    )


def test_heavy_hitters_when_cardinality_far_exceeds_sketch_capacity(spark):
    """One product accounts for 0.3% of order lines and another for just under 0.2%."""
    items_df = spark.range(0, 400_000, 1, 70).selectExpr(
        """CASE WHEN id % 1000 < 3 THEN 'heavy' WHEN id % 1000 < 5 AND id > 5 THEN 'light'
                ELSE string(id) END AS product_id"""
    )
    line_counts = Counter(product for (product,) in collect_tuples(items_df))
    assert_heavy_hitters(collect_dicts(sketches.heavy_products(items_df)), line_counts)
