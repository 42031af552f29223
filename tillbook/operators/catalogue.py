"""Product sales reports: ABC classification, bestsellers and price history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lag, lead, when, zeroifnull

from tillbook.functions.dates import utc_date, utc_month
from tillbook.functions.money import fraction
from tillbook.operators.ordering import rank_large_groups, top_n_per_group
from tillbook.operators.sales import (
    get_product_categories,
    get_completed_orders,
    union_sales_and_refunds,
    sales_lines,
    sum_columns,
)
from tillbook.session import materialize


def product_abc(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    a_pct: int = 80,
    b_pct: int = 95,
) -> DataFrame:
    """Rank products by revenue and assign ABC classes by cumulative revenue share.

    Class A covers the first ``a_pct`` percent and class B the rest up to ``b_pct``. A product
    that crosses a threshold is assigned the higher class.
    """
    product_revenue = (
        sales_lines(orders, items).groupBy("product_id").agg(*sum_columns("revenue"))
    )
    catalogue = materialize(
        products.join(product_revenue, "product_id", "left").select(
            "product_id", zeroifnull("revenue").alias("revenue")
        )
    )
    ranking = rank_large_groups(
        catalogue.withColumn("highest_first", -col("revenue")),
        keys=[],
        order=["highest_first", "product_id"],
        sums=["revenue"],
    )
    total_revenue = col("total_revenue")
    preceding_revenue = col("running_revenue") - col("revenue")
    return ranking.select(
        "product_id",
        "revenue",
        col("position").alias("revenue_rank"),
        fraction(col("running_revenue"), total_revenue).alias("cumulative_share"),
        when(preceding_revenue * 100 < total_revenue * a_pct, "A")
        .when(preceding_revenue * 100 < total_revenue * b_pct, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def category_bestsellers(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    returns: DataFrame,
    top_n: int = 3,
) -> DataFrame:
    """Return the ``top_n`` products by revenue net of refunds for each category and month."""
    monthly_sales = (
        union_sales_and_refunds(items, returns, "product_id")
        .join(get_completed_orders(orders), "order_id")
        .groupBy("product_id", utc_month("ordered_at").alias("month"))
        .agg(F.sum("quantity").alias("units"), *sum_columns("net_revenue"))
        .join(get_product_categories(products), "product_id")
    )
    sort_order = [desc("net_revenue"), "product_id"]
    top_products = top_n_per_group(
        monthly_sales, ["month", "category"], sort_order, top_n, "sales_rank"
    )
    return top_products.select(
        "month", "category", "sales_rank", "product_id", "units", "net_revenue"
    )


def product_price_history(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Reconstruct list price history from sales as ``valid_from`` to ``valid_to`` intervals.

    The daily price is the maximum unit price before discounts. Lines are aggregated by day first,
    so even a bestseller's window partition has at most one row per day.
    """
    daily_window = Window.partitionBy("product_id").orderBy("day")
    interval_window = Window.partitionBy("product_id").orderBy("valid_from")
    return (
        items.join(get_completed_orders(orders), "order_id")
        .groupBy("product_id", utc_date("ordered_at").alias("day"))
        .agg(F.max("unit_price").alias("unit_price"), F.sum("quantity").alias("units"))
        .withColumn(
            "repriced", col("unit_price") != lag("unit_price").over(daily_window)
        )
        .withColumn("span", count_if("repriced").over(daily_window))
        .groupBy("product_id", "span", "unit_price")
        .agg(F.min("day").alias("valid_from"), *sum_columns("units"))
        .withColumn("valid_to", lead("valid_from").over(interval_window))
        .select("product_id", "valid_from", "valid_to", "unit_price", "units")
    )
