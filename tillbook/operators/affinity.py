"""Market basket analysis: product pairs for cross-selling and frequent itemsets for bundles."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from tillbook.operators.baskets import PAIR_COLUMNS, Baskets, join_pair_attributes
from tillbook.operators.lookups import join_lookup, with_keys
from tillbook.session import materialize, materialize_as_table


def basket_pairs(baskets: Baskets, min_orders: int = 3) -> DataFrame:
    """Return pairs found in at least ``min_orders`` baskets, with confidence both ways and lift."""
    counts = materialize(baskets.per_product())
    return join_pair_attributes(
        materialize(baskets.pairs(min_orders)), counts, "baskets"
    ).selectExpr(
        *PAIR_COLUMNS,
        "pair_orders",
        "pair_orders / baskets_a AS confidence_ab",
        "pair_orders / baskets_b AS confidence_ba",
        f"double(pair_orders) * {baskets.count()} / (double(baskets_a) * baskets_b) AS lift",
    )


def frequent_baskets(
    baskets: Baskets, min_baskets: int = 5, min_support: Fraction = Fraction(1, 10_000)
) -> DataFrame:
    """Return all frequent itemsets of two or more products, with exact basket counts.

    Infrequent products are pruned before pairing. Itemsets then grow by one product per pass, with
    candidates generated only from frequent subsets, so the cost of a very large basket scales with
    the output size rather than the basket size.
    """
    total_baskets = baskets.count()
    threshold = max(min_baskets, math.ceil(total_baskets * min_support))
    frequent_products = materialize(
        baskets.per_product().where(col("baskets") >= threshold)
    )
    basket_items = materialize(
        with_keys(baskets.members(), frequent_products, "product_id")
    )
    # Order items by ascending frequency, so a bestseller is not the prefix of many itemsets.
    unordered_pairs = materialize(
        Baskets.of(basket_items, limit=baskets.limit).pairs(threshold)
    )
    pairs = materialize(
        join_pair_attributes(unordered_pairs, frequent_products, "baskets").selectExpr(
            "array(IF(baskets_a <= baskets_b, product_a, product_b)) AS stem",
            "IF(baskets_a <= baskets_b, product_b, product_a) AS product_id",
            "pair_orders AS basket_count",
        )
    )
    levels = [pairs]
    supporting_baskets = _find_supporting_baskets(
        basket_items.selectExpr("order_id", "array(product_id) AS stem"),
        pairs,
        basket_items,
    )
    while not (
        candidates := materialize(_generate_candidate_itemsets(levels[-1], pairs))
    ).isEmpty():
        prefix_baskets = supporting_baskets.select(
            "order_id", expr("array_append(stem, product_id) AS stem")
        )
        supporting_baskets = materialize(
            _find_supporting_baskets(prefix_baskets, candidates, basket_items)
        )
        support_counts = supporting_baskets.groupBy("stem", "product_id").agg(
            count("*").alias("basket_count")
        )
        levels.append(
            materialize_as_table(support_counts.where(col("basket_count") >= threshold))
        )

    return reduce(DataFrame.unionByName, levels).selectExpr(
        "array_join(sort_array(array_append(stem, product_id)), ',') AS product_ids",
        "size(stem) + 1 AS set_size",
        "basket_count",
        f"try_divide(basket_count, {total_baskets}) AS support",
    )


def _generate_candidate_itemsets(
    frequent_itemsets: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Generate the next level's candidates, each a prefix array (``stem``) plus a ``product_id``.

    The added product must be frequent both with the itemset's last product and with its prefix.
    """
    extensions = pairs.selectExpr("stem[0] AS last", "product_id")
    return (
        frequent_itemsets.selectExpr("stem", "product_id AS last")
        .join(extensions, "last")
        .join(frequent_itemsets, ["stem", "product_id"], "left_semi")
        .selectExpr("array_append(stem, last) AS stem", "product_id")
    )


def _find_supporting_baskets(
    prefix_baskets: DataFrame, itemsets: DataFrame, basket_items: DataFrame
) -> DataFrame:
    """Find the baskets containing each itemset, given the baskets containing its prefix."""
    extended = join_lookup(
        prefix_baskets,
        itemsets.select("stem", "product_id"),
        "stem",
        spread_by="order_id",
    )
    return extended.join(basket_items, ["order_id", "product_id"], "left_semi")
