"""Backtest models against simple baselines and check for data leakage past the cutoff."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from tests import shops
from tests.support import assert_same_rows, data_folder, collect_dicts, run_duckdb_query
from tillbook.learning.recommendations import recommend_products
from tillbook.learning.regression import fit_count, fit_probability
from tillbook.plans import predictions
from tillbook.plans.index import QUERIES

KNOWN_PRODUCT_LINES_SQL = "({{sold_lines}}) JOIN shop_products USING (product_id)"

# For each model: its prediction column, its key columns, and reference SQL for its other columns
# and for the baseline (`simple`) that it must outperform.
MODELS = {
    "lapse_prediction": (
        "lapse_probability",
        ["customer_id"],
        """SELECT customer_id, min(age) FILTER (age > 0) AS recency_days,
                  count(*) FILTER (age BETWEEN -89 AND 0) = 0 AS lapsed, recency_days AS simple
           FROM (SELECT *, DATE '2025-10-01' - day AS age FROM ({{completed_orders}}))
           GROUP BY customer_id HAVING max(age) > 0""",
    ),
    "customer_value_forecast": (
        "predicted_revenue",
        ["customer_id"],
        """SELECT customer_id, sum(if(age BETWEEN 1 AND 180, revenue, 0)) AS previous_revenue,
                  sum(if(age BETWEEN -179 AND 0, revenue, 0)) AS actual_revenue,
                  previous_revenue AS simple
           FROM (SELECT *, DATE '2025-07-01' - day AS age FROM ({{sold_lines}}))
           GROUP BY customer_id HAVING max(age) > 0""",
    ),
    "return_risk": (
        "return_probability",
        ["order_item_id"],
        f"""WITH lines AS (
                SELECT order_item_id, category, day,
                       count(*) FILTER (epoch(back - placed) BETWEEN 0 AND 720 * 3600) > 0 AS soon,
                       count(*) FILTER (back < '2025-07-01') > 0 AS seen
                FROM {KNOWN_PRODUCT_LINES_SQL}
                LEFT JOIN (SELECT order_item_id, timezone('UTC', returned_at) AS back
                           FROM shop_returns) USING (order_item_id)
                GROUP BY ALL)
            SELECT order_item_id, soon AS was_returned,
                   avg(seen::INT) FILTER (day < '2025-07-01') OVER (PARTITION BY category) AS simple
            FROM lines QUALIFY day BETWEEN '2025-07-01' AND '2025-11-30'""",
    ),
    "category_demand_forecast": (
        "forecast_units",
        ["category", "sales_date"],
        f"""WITH sold AS (SELECT category, day - DATE '2025-10-01' AS n, quantity
                          FROM {KNOWN_PRODUCT_LINES_SQL})
            SELECT category, DATE '2025-10-01' + ahead::INT AS sales_date,
                   sum(if(n = ahead, quantity, 0)) AS actual_units,
                   sum(if(n = ahead % 7 - 7, quantity, 0)) AS simple
            FROM (SELECT *, unnest(range(28)) AS ahead FROM sold) GROUP BY ALL HAVING min(n) < 0""",
    ),
    "customer_clusters": (
        "cluster_id",
        ["customer_id"],
        "SELECT customer_id, recency_days, frequency, monetary, 0 AS simple FROM ({{rfm_scores}})",
    ),
}


@pytest.fixture(params=["sf0.01", "sf0.1"])
def folder(request) -> str:
    return data_folder(request.param)


def backtest(spark, folder: str, name: str) -> pd.DataFrame:
    """Validate a model's output against the reference SQL and return it joined to the baseline."""
    prediction_col, key_cols, sql = MODELS[name]
    actual = collect_dicts(QUERIES[name](spark, folder))
    expected = run_duckdb_query(folder, sql)

    def drop_column(column: str, rows: list[dict]) -> list[dict]:
        return [{c: value for c, value in row.items() if c != column} for row in rows]

    assert_same_rows(
        drop_column(prediction_col, actual), drop_column("simple", expected)
    )
    upper_bound = 1 if prediction_col.endswith("probability") else 1e30
    assert all(0 <= row[prediction_col] <= upper_bound for row in actual)
    return pd.DataFrame(actual).merge(
        pd.DataFrame(expected)[[*key_cols, "simple"]], on=key_cols
    )


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


@pytest.mark.parametrize("rows", [6, 20_000])
def test_fit_count_learns_nonzero_counts_at_any_sample_size(spark, rows):
    train_df = spark.range(rows).selectExpr(
        "id % 2 * 1.01 AS x", "IF(id % 2 = 0, 1, 300) AS y"
    )
    predicted_mean = fit_count(train_df, col("y"), ["x"], guess=lit(1.0))
    for label, predicted in train_df.select("y", predicted_mean).distinct().collect():
        assert predicted == pytest.approx(label, rel=0.2)


def test_fit_probability_learns_rare_outcome_from_features(spark):
    train_df = spark.range(20).selectExpr("id % 2 AS x", "id IN (0, 1, 3, 5) AS y")
    probs = dict(
        train_df.select("x", fit_probability(train_df, col("y"), ["x"])).collect()
    )
    assert probs == pytest.approx({0: 0.1, 1: 0.3}, abs=0.01)


def test_lapse_prediction(spark, folder):
    results = backtest(spark, folder, "lapse_prediction")
    baseline_auc = roc_auc(results.lapsed, results.simple)
    assert roc_auc(results.lapsed, results.lapse_probability) > baseline_auc
    assert (
        (results.lapse_probability - results.lapsed) ** 2
    ).mean() < results.lapsed.var(ddof=0)


def test_customer_value_forecast(spark, folder):
    results = backtest(spark, folder, "customer_value_forecast")
    actual = results.actual_revenue.astype(float)
    assert (results.predicted_revenue - actual).abs().sum() < (
        results.simple.astype(float) - actual
    ).abs().sum()
    assert 0.6 <= results.predicted_revenue.sum() / actual.sum() <= 1.4


def test_models_are_robust_to_outlier_customer_with_a_third_of_all_orders(
    spark, tmp_path
):
    source_dir = data_folder("sf0.01")
    shop = {
        name: [
            tuple(row.values())
            for row in run_duckdb_query(source_dir, f"FROM shop_{name}")
        ]
        for name in ("products", "orders", "order_items", "returns")
    }
    shop["orders"][::3] = [
        (order, "reseller", *rest) for order, _, *rest in shop["orders"][::3]
    ]
    folder = shops.write_data_folder(tmp_path, shop)
    for check in (
        test_lapse_prediction,
        test_customer_value_forecast,
        test_return_risk,
    ):
        check(spark, folder)


def test_return_risk(spark, folder):
    results = backtest(spark, folder, "return_risk")
    labels = results.was_returned
    baseline_auc = roc_auc(labels, results.simple)
    assert roc_auc(labels, results.return_probability) > baseline_auc
    assert 0.6 <= results.return_probability.mean() / labels.mean() <= 1.5


def test_demand_forecast(spark, folder):
    results = backtest(spark, folder, "category_demand_forecast")
    actual = results.actual_units
    assert (results.forecast_units - actual).abs().sum() < (
        results.simple.astype(float) - actual
    ).abs().sum()


def test_clusters_are_compact_and_ordered_by_spending(spark, folder):
    results = backtest(spark, folder, "customer_clusters")
    points = np.log1p(
        results[["recency_days", "frequency", "monetary"]].to_numpy(float).clip(0)
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[results.cluster_id == i].mean(axis=0) for i in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == results.cluster_id).mean() >= 0.95
    assert ((points - centroids[results.cluster_id]) ** 2).sum() <= 0.35 * (
        points**2
    ).sum()
    assert (np.diff(centroids[:, 2]) > -0.02).all()


def check_recommendations(spark, folder: str) -> tuple[int, int]:
    """Validate each customer's recommendations; return model and popularity baseline hit counts."""
    sql = "SELECT DISTINCT customer_id, product_id, day < '2025-10-01' past FROM ({{sold_lines}})"
    purchases = pd.DataFrame(run_duckdb_query(folder, sql))
    history, holdout = (
        purchases[purchases.past == is_past].groupby("customer_id").product_id.agg(set)
        for is_past in (True, False)
    )
    buyer_counts = purchases[purchases.past].product_id.value_counts().to_dict()
    ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    recs_by_customer = {customer: [] for customer in history.index}
    for row in collect_dicts(
        predictions.product_recommendations(spark, folder).orderBy("pick_rank")
    ):
        recs_by_customer[row["customer_id"]].append(row)

    hits = baseline_hits = 0
    for customer, seen in history.items():
        recs = recs_by_customer[customer]
        products = {row["product_id"] for row in recs}
        scores = [row["score"] for row in recs]
        assert [row["pick_rank"] for row in recs] == list(
            range(1, min(10, len(ranking) - len(seen)) + 1)
        )
        assert (
            len(products) == len(recs)
            and products <= buyer_counts.keys()
            and not products & seen
        )
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )
        bestsellers = [
            product for product in ranking[: len(seen) + 10] if product not in seen
        ][:10]
        hits += len(holdout.get(customer, set()) & products)
        baseline_hits += len(holdout.get(customer, set()).intersection(bestsellers))
    return hits, baseline_hits


def test_recommendations(spark, folder):
    hits, baseline_hits = check_recommendations(spark, folder)
    assert hits > baseline_hits


def test_recommendations_when_customers_own_most_of_the_catalogue(spark, awkward_dir):
    check_recommendations(spark, awkward_dir)


def test_oversized_baskets_count_toward_rule_support_without_generating_pairs(
    spark, shop_of
):
    shop = shop_of(
        orders="order_id,customer_id\nbulk0,dealer0\nbulk1,dealer1\nboth,c\none,newcomer",
        order_items="order_id,product_id\nboth,7\nboth,99999\none,7",
    )
    bulk_items = spark.range(200_000).selectExpr(
        "'bulk' || id % 2 order_id", "string(id div 2) product_id"
    )
    items = shop.order_items.unionByName(bulk_items, allowMissingColumns=True)
    recs = recommend_products(shop.orders, items, date(2025, 1, 1))
    (best,) = collect_dicts(recs.where("customer_id = 'newcomer' AND pick_rank = 1"))
    # Confidence: 3 of the 4 baskets with product 7, smoothed by 5. Popularity: 3 of 4 buyers.
    assert (best["product_id"], best["score"]) == (
        "99999",
        pytest.approx(3 / 9 + 0.3 * 3 / 4),
    )


@pytest.mark.parametrize("name", MODELS)
def test_models_score_every_row_of_edge_case_data(spark, awkward_dir, name):
    backtest(spark, awkward_dir, name)


@pytest.mark.parametrize("name", [*MODELS, "product_recommendations", "promo_uplift"])
def test_models_return_no_rows_for_empty_input(spark, empty_dir, name):
    assert not collect_dicts(QUERIES[name](spark, empty_dir))


@pytest.mark.parametrize("name", MODELS)
def test_models_handle_single_customer(spark, tmp_path, name):
    tables = {
        "products": "product_id\np",
        "orders": "order_id,customer_id,ordered_at\na,c,2025-06-30\nb,c,2025-07-01",
        "order_items": "order_id,product_id\na,p\nb,p",
    }
    backtest(
        spark,
        shops.write_data_folder(
            tmp_path, {n: shops.parse_csv_rows(n, t) for n, t in tables.items()}
        ),
        name,
    )


@pytest.mark.parametrize(
    ("name", "cutoff", "erased", "outcome"),
    [
        ("lapse_prediction", "2025-10-01", "orders", "lapsed"),
        ("customer_value_forecast", "2025-07-01", "orders", "actual_revenue"),
        ("category_demand_forecast", "2025-10-01", "orders", "actual_units"),
        ("product_recommendations", "2025-10-01", "orders", ""),
        ("return_risk", "2025-07-01", "returns", "was_returned"),
    ],
)
def test_removing_post_cutoff_data_does_not_change_predictions(
    spark, awkward_dir, tmp_path, name, cutoff, erased, outcome
):
    shop = shops.make_edge_case_shop()
    shop[erased] = [row for row in shop[erased] if row[2] < shops.instant(cutoff)]
    actual = QUERIES[name](spark, shops.write_data_folder(tmp_path, shop))
    assert_same_rows(
        actual.drop(outcome), QUERIES[name](spark, awkward_dir).drop(outcome)
    )


def test_uplift_recovers_simulated_effect_despite_confounding(spark, tmp_path):
    """Promos mostly go to a high-retention channel; the true uplift is 10 points in each channel."""
    rng = random.Random(5)
    start = shops.instant("2025-01-01")
    shop = {"customers": [], "orders": [], "order_items": []}
    for n in range(6_000):
        channel, propensity, repeat_rate = rng.choice(
            [("email", 0.8, 0.7), ("social", 0.2, 0.2)]
        )
        promo = rng.random() < propensity
        shop["customers"].append((f"c{n}", start, "Avon", channel))
        shop["orders"].append(
            (
                f"o{n}",
                f"c{n}",
                start,
                "completed",
                1,
                "MOSS" if promo else rng.choice([None, " "]),
            )
        )
        shop["order_items"].append(
            (f"l{n}", f"o{n}", "p", 1, Decimal(30), Decimal("0.5") * promo)
        )
        gap_days = 89 if rng.random() < repeat_rate + 0.1 * promo else 90
        shop["orders"].append(
            (f"again{n}", f"c{n}", start + timedelta(gap_days), "completed", 1, None)
        )

    results = collect_dicts(
        predictions.promo_uplift(spark, shops.write_data_folder(tmp_path, shop))
    )
    assert {row["acquisition_channel"] for row in results} == {"email", "social", "ALL"}
    for row in results:
        assert abs(row["uplift"] - 0.1) < 3 * row["standard_error"] < 0.07
        assert row["extra_orders"] == pytest.approx(row["uplift"])
        assert row["matched_customers"] == row["promo_customers"]
        assert (row["naive_uplift"] > 0.3) == (row["acquisition_channel"] == "ALL")
