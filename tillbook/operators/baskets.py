"""Build baskets and compute exact product co-occurrence counts.

A basket is the set of products in one order. Enumerating its pairs is quadratic in its size, which
is cheap for retail orders but prohibitive for wholesale ones. Only baskets up to a size limit are
therefore stored as arrays and expanded into pairs. Bulk baskets keep one row per product and are
probed for candidate pairs instead. Counts cover both kinds, so the limit never affects results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    desc,
    explode,
    least,
    lit,
    sort_array,
)

from tillbook.operators.lookups import join_lookup, with_keys, without_keys
from tillbook.operators.ordering import top_n_per_group
from tillbook.operators.sales import sum_columns
from tillbook.session import materialize

BULK_BASKET_THRESHOLD = 500
PAIR_COLUMNS = ["product_a", "product_b"]


def symmetrize_pairs(pairs: DataFrame, *extra_columns: str) -> DataFrame:
    """Emit each pair in both directions, as ``product_id`` and ``partner_id``."""
    return pairs.selectExpr(
        "stack(2, product_a, product_b, product_b, product_a) AS (product_id, partner_id)",
        *extra_columns,
    )


def join_pair_attributes(
    pairs: DataFrame, product_attributes: DataFrame, *columns: str
) -> DataFrame:
    """Join ``columns`` for both products of a pair, as ``<column>_a`` and ``<column>_b``.

    Both inputs may be scanned more than once to detect skewed product keys that need salting.
    """
    for side, other_side in ("ab", "ba"):
        renamed = (f"{column} AS {column}_{side}" for column in columns)
        lookup = product_attributes.selectExpr(
            f"product_id AS product_{side}", *renamed
        )
        pairs = join_lookup(
            pairs, lookup, f"product_{side}", spread_by=f"product_{other_side}"
        )
    return pairs


@dataclass(frozen=True)
class Baskets:
    """Order baskets, split by size into regular and bulk.

    ``regular`` has an ``order_id`` and a sorted array of at most ``limit`` ``products``.
    ``bulk`` has one row per ``order_id`` and ``product_id``, or is None without bulk orders.
    """

    regular: DataFrame
    bulk: DataFrame | None
    limit: int

    @classmethod
    def of(
        cls,
        order_lines: DataFrame,
        orders: DataFrame | None = None,
        limit: int = BULK_BASKET_THRESHOLD,
    ) -> Baskets:
        """Build baskets from ``order_lines``, optionally restricted to ``orders``.

        Orders with more than ``limit`` lines are bulk. Lines are aggregated before the join to
        ``orders`` to avoid skew from very large orders.
        """
        order_lines = order_lines.select("order_id", "product_id")
        oversized_orders = materialize(
            order_lines.groupBy("order_id").count().where(col("count") > limit)
        )
        bulk = None
        if not oversized_orders.isEmpty():
            bulk_orders = oversized_orders
            if orders is not None:
                bulk_orders = materialize(
                    with_keys(orders.select("order_id"), oversized_orders, "order_id")
                )
            bulk = materialize(
                with_keys(order_lines, bulk_orders, "order_id").distinct()
            )
            order_lines = without_keys(order_lines, oversized_orders, "order_id")
        products = sort_array(collect_set("product_id")).alias("products")
        regular = order_lines.groupBy("order_id").agg(products)
        if orders is not None:
            regular = regular.join(orders, "order_id", "left_semi")
        return cls(materialize(regular), bulk, limit)

    def count(self) -> int:
        bulk_count = (
            0 if self.bulk is None else self.bulk.select("order_id").distinct().count()
        )
        return self.regular.count() + bulk_count

    def members(self) -> DataFrame:
        """Return one row per ``order_id`` and ``product_id``."""
        regular = self.regular.select(
            "order_id", explode("products").alias("product_id")
        )
        return regular if self.bulk is None else regular.unionByName(self.bulk)

    def per_product(self) -> DataFrame:
        """Count the ``baskets`` containing each product."""
        return self.members().groupBy("product_id").agg(F.count("*").alias("baskets"))

    def regular_pairs(self) -> DataFrame:
        """Count the regular baskets containing each product pair."""
        return (
            self.regular.selectExpr(
                "products", "posexplode(products) AS (place, product_a)"
            )
            .selectExpr(
                "product_a", "explode(slice(products, place + 2, size(products)))"
            )
            .toDF(*PAIR_COLUMNS)
            .groupBy(*PAIR_COLUMNS)
            .agg(F.count("*").alias("pair_orders"))
        )

    def pairs(self, min_orders: int, bulk_only: bool = True) -> DataFrame:
        """Return pairs that co-occur in at least ``min_orders`` baskets of any size, with counts.

        If ``bulk_only`` is False, pairs that co-occur only in bulk baskets are skipped.
        """
        pairs = self.regular_pairs()
        if self.bulk is not None:
            if bulk_only:
                bulk_candidates = self._bulk_candidates(min_orders).withColumn(
                    "pair_orders", lit(0)
                )
                pairs = (
                    pairs.union(bulk_candidates)
                    .groupBy(*PAIR_COLUMNS)
                    .agg(*sum_columns("pair_orders"))
                )
            candidates = materialize(pairs)
            bulk_counts = self.shared_bulk(
                candidates, needed=min_orders - col("pair_orders")
            )
            pairs = (
                candidates.union(bulk_counts)
                .groupBy(*PAIR_COLUMNS)
                .agg(*sum_columns("pair_orders"))
            )
        return pairs.where(col("pair_orders") >= min_orders)

    def bulk_sizes(self) -> DataFrame:
        """Return the ``size`` of each bulk basket."""
        return materialize(
            self.bulk.groupBy("order_id").agg(F.count("*").alias("size"))
        )

    def shared_bulk(self, pairs: DataFrame, needed: Column) -> DataFrame:
        """Count the bulk baskets containing each pair in ``pairs``, as ``pair_orders``.

        Only the bulk baskets of a pair's less frequent product are probed. A pair is omitted if it
        occurs in no bulk basket, or if either product occurs in fewer than ``needed`` of them.
        """
        counts = materialize(
            self.bulk.groupBy("product_id").agg(F.count("*").alias("bulk"))
        )
        probes = (
            join_pair_attributes(pairs, counts, "bulk")
            .where(least("bulk_a", "bulk_b") >= needed)
            .selectExpr(
                *PAIR_COLUMNS,
                "IF(bulk_a <= bulk_b, product_a, product_b) AS rarer",
                "IF(bulk_a <= bulk_b, product_b, product_a) AS product_id",
            )
        )
        basket_lookup = self.bulk.withColumnRenamed("product_id", "rarer")
        return (
            join_lookup(probes, basket_lookup, "rarer", spread_by="product_id")
            .join(self.bulk, ["order_id", "product_id"], "left_semi")
            .groupBy(*PAIR_COLUMNS)
            .agg(F.count("*").alias("pair_orders"))
        )

    def _bulk_candidates(self, min_orders: int) -> DataFrame:
        """Use prefix filtering to find a superset of the pairs in ``min_orders`` bulk baskets.

        Such a pair still co-occurs after each product is removed from its ``min_orders - 1``
        largest baskets, which empties the very largest ones. The remaining rows are self-joined in
        tiles of about ``limit`` products.
        """
        basket_items = join_lookup(
            self.bulk, self.bulk_sizes(), "order_id", "product_id"
        )
        largest_baskets = top_n_per_group(
            basket_items,
            ["product_id"],
            [desc("size"), "order_id"],
            min_orders - 1,
            "place",
        )
        remaining = materialize(
            self.bulk.join(largest_baskets, ["order_id", "product_id"], "left_anti")
        )
        tile_counts = materialize(
            remaining.groupBy("order_id").agg(
                ceil(F.count("*") / self.limit).alias("tiles")
            )
        )
        tiled = join_lookup(
            remaining, tile_counts, "order_id", "product_id"
        ).selectExpr(
            "order_id",
            "product_id",
            "pmod(xxhash64(product_id), tiles) AS own",
            "explode(sequence(0, tiles - 1)) AS other",
        )
        left = tiled.toDF("order_id", "product_a", "tile_a", "tile_b")
        right = tiled.toDF("order_id", "product_b", "tile_b", "tile_a")
        return (
            left.join(right, ["order_id", "tile_a", "tile_b"])
            .where("product_a < product_b")
            .select(*PAIR_COLUMNS)
        )
