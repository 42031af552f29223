"""Product recommendations based on association rules and popularity.

A product's score for a customer is the mean confidence of the rules from their purchased products
to that product, plus a weighted popularity term. Products with no matching rule are ranked by
popularity alone, so scoring only the rule consequents and the most popular products gives the top
results for the whole catalogue, without a cross join of customers and products.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, desc, expr, lit, zeroifnull

from tillbook.functions.dates import utc_midnight
from tillbook.operators.baskets import Baskets, symmetrize_pairs
from tillbook.operators.lookups import join_lookup
from tillbook.operators.ordering import rank_large_groups, top_n_per_group
from tillbook.operators.sales import get_completed_orders, sales_lines
from tillbook.session import materialize

# Pseudo-count added to a product's basket count to smooth rule confidence.
DAMPING_BASKETS = 5
POPULARITY_WEIGHT = 0.3
# Each customer's products are processed in pages of this size.
RANKING_PAGE_SIZE = 1_000


def recommend_products(
    orders: DataFrame,
    items: DataFrame,
    cutoff: date,
    picks: int = 10,
    min_rule_orders: int = 2,
    min_confidence: float = 0.02,
) -> DataFrame:
    """Return each customer's top ``picks`` products that only others had bought before ``cutoff``.

    To exclude chance co-occurrences, a rule requires ``min_rule_orders`` shared baskets and
    ``min_confidence``. Bulk orders count towards both thresholds, but pairs that appear only in
    bulk orders are excluded, since an order covering much of the catalogue is no evidence that any
    two products are related.
    """
    history = orders.where(col("ordered_at") < utc_midnight(cutoff))
    purchases = materialize(
        sales_lines(history, items).select("customer_id", "product_id").distinct()
    )
    purchase_counts = materialize(
        purchases.groupBy("customer_id").agg(count("*").alias("owned"))
    )
    ranking = _rank_by_popularity(purchases, purchase_counts.count())

    rules = _mine_association_rules(
        Baskets.of(items, get_completed_orders(history)),
        min_rule_orders,
        min_confidence,
    )
    popularity = ranking.selectExpr("product_id AS partner_id", "popularity")
    rules = materialize(
        join_lookup(materialize(rules), popularity, "partner_id", "product_id")
    )
    purchases_with_counts = materialize(
        join_lookup(purchases, purchase_counts, "customer_id", "product_id")
    )
    rule_candidates = join_lookup(
        purchases_with_counts, rules, "product_id", "customer_id"
    ).selectExpr(
        "customer_id", "owned", "partner_id AS product_id", "popularity", "confidence"
    )
    # Salt each customer's candidates with one bucket per page of purchased products. This reduces
    # skew from resellers and lets each task emit only its local top N.
    scored = (
        rule_candidates.unionByName(
            _get_popular_candidates(purchase_counts, ranking, picks),
            allowMissingColumns=True,
        )
        .unionByName(
            purchases_with_counts.withColumn("has_it", lit(True)),
            allowMissingColumns=True,
        )
        .withColumn(
            "salt",
            expr(f"pmod(xxhash64(product_id), owned div {RANKING_PAGE_SIZE} + 1)"),
        )
        .repartition("customer_id", "salt")
        .groupBy("customer_id", "salt", "owned", "product_id")
        .agg(
            bool_or("has_it").alias("has_it"),
            F.max("popularity").alias("popularity"),
            zeroifnull(F.sum("confidence")).cast("double").alias("confidence"),
        )
        .where("has_it IS NULL")
        .withColumn(
            "score", expr(f"confidence / owned + {POPULARITY_WEIGHT} * popularity")
        )
        .select("customer_id", "product_id", "score")
    )
    recommendations = top_n_per_group(
        scored, ["customer_id"], [desc("score"), "product_id"], picks, "pick_rank"
    )
    return recommendations.select("customer_id", "pick_rank", "product_id", "score")


def _rank_by_popularity(purchases: DataFrame, num_customers: int) -> DataFrame:
    """Return each product's ``popularity`` (share of customers who bought it) and ``position``."""
    counts = purchases.groupBy("product_id").agg((-count("*")).alias("most_first"))
    return materialize(
        rank_large_groups(counts, [], ["most_first", "product_id"]).selectExpr(
            "product_id",
            "position",
            f"try_divide(-most_first, {num_customers}) AS popularity",
        )
    )


def _get_popular_candidates(
    purchase_counts: DataFrame, ranking: DataFrame, picks: int
) -> DataFrame:
    """Return enough top-ranked products per customer to include ``picks`` they have not bought."""
    candidate_ranks = (
        purchase_counts.withColumn("last", col("owned") + picks)
        .withColumn("page", expr(f"explode(sequence(1, last, {RANKING_PAGE_SIZE}))"))
        .repartition("customer_id", "page")
        .withColumn(
            "position",
            expr(
                f"explode(sequence(page, least(page + {RANKING_PAGE_SIZE - 1}, last)))"
            ),
        )
    )
    return join_lookup(candidate_ranks, ranking, "position", "customer_id").select(
        "customer_id", "owned", "product_id", "popularity"
    )


def _mine_association_rules(
    baskets: Baskets, min_orders: int, min_confidence: float
) -> DataFrame:
    """Compute the ``confidence`` that a basket with ``product_id`` also contains ``partner_id``.

    Confidence is a decimal so that its sums, and therefore ties, do not depend on row order.
    """
    pairs = symmetrize_pairs(
        materialize(baskets.pairs(min_orders, bulk_only=False)), "pair_orders"
    )
    return (
        join_lookup(
            pairs, materialize(baskets.per_product()), "product_id", "partner_id"
        )
        .where(f"pair_orders >= {min_confidence} * baskets")
        .selectExpr(
            "product_id",
            "partner_id",
            f"CAST(pair_orders / (baskets + {DAMPING_BASKETS}) AS decimal(8,7)) AS confidence",
        )
    )
