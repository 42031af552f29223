"""Product queries: sales performance, returns and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.model import Shop
from tillbook.operators import affinity, catalogue, fulfilment, network
from tillbook.operators.baskets import Baskets
from tillbook.operators.sales import get_completed_orders
from tillbook.sources.folders import read_shop


def product_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes."""
    shop = read_shop(spark, data_dir)
    return catalogue.product_abc(shop.orders, shop.order_items, shop.products)


def category_bestsellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products per category and month, net of refunds."""
    shop = read_shop(spark, data_dir)
    return catalogue.category_bestsellers(
        shop.orders, shop.order_items, shop.products, shop.returns
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's selling prices with their effective date ranges."""
    shop = read_shop(spark, data_dir)
    return catalogue.product_price_history(shop.orders, shop.order_items)


def return_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize return reasons and days to return by category."""
    shop = read_shop(spark, data_dir)
    return fulfilment.return_reasons(
        shop.orders, shop.order_items, shop.products, shop.returns
    )


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs to cross-sell, with confidence and lift."""
    return affinity.basket_pairs(_build_completed_baskets(read_shop(spark, data_dir)))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets that are candidates for product bundles."""
    return affinity.frequent_baskets(
        _build_completed_baskets(read_shop(spark, data_dir))
    )


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into connected components over strong co-purchase edges."""
    shop = read_shop(spark, data_dir)
    return network.product_families(_build_completed_baskets(shop), shop.products)


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product centrality using PageRank on the co-purchase graph."""
    return network.product_centrality(
        _build_completed_baskets(read_shop(spark, data_dir))
    )


def _build_completed_baskets(shop: Shop) -> Baskets:
    return Baskets.of(shop.order_items, get_completed_orders(shop.orders))
