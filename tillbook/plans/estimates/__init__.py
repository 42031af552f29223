"""Low-cost approximate queries based on sketches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import sketches
from tillbook.plans import YEAR_CLOSE
from tillbook.plans.sales import order_revenue
from tillbook.session import new_scratch_path
from tillbook.sources.files import create_overwrite_writer
from tillbook.sources.folders import read_shop


def approx_buyers_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write monthly buyer sketches per category and roll them up to quarters and years."""
    shop = read_shop(spark, data_dir)
    path = f"{output or new_scratch_path(spark, 'sketches')}/monthly_buyers"
    monthly_sketches = sketches.monthly_buyer_sketches(
        shop.orders, shop.order_items, shop.products
    )
    create_overwrite_writer(monthly_sketches, path).save()
    return sketches.buyers_rollup(
        spark.read.schema(monthly_sketches.schema).parquet(path)
    )


def approx_category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of buyers shared by each pair of categories."""
    shop = read_shop(spark, data_dir)
    return sketches.category_overlap(shop.orders, shop.order_items, shop.products)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate order value percentiles per month."""
    return sketches.order_value_quantiles(order_revenue(spark, data_dir))


def approx_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = YEAR_CLOSE
) -> DataFrame:
    """Estimate recency, frequency and monetary (RFM) scores without ranking all buyers."""
    return sketches.rfm_scores_by_boundary(order_revenue(spark, data_dir), as_of)


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which products appear on at least 0.3% of all order lines."""
    return sketches.heavy_products(read_shop(spark, data_dir).order_items)
