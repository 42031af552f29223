"""Delivery time and return reason metrics.

Percentiles are exact. They are computed from a histogram of whole days, so no task has to hold
all the individual values for a city or category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit, zeroifnull

from tillbook.functions.dates import utc_date
from tillbook.functions.labels import normalize_city
from tillbook.functions.money import MONEY_TYPE
from tillbook.operators.sales import (
    get_product_categories,
    get_completed_orders,
    sum_columns,
)
from tillbook.operators.series import (
    histogram_mean,
    histogram_median,
    histogram_percentile,
    with_cumulative_counts,
)


def return_reasons(
    orders: DataFrame, items: DataFrame, products: DataFrame, returns: DataFrame
) -> DataFrame:
    """Aggregate returns, returned lines, refunds and median delay by category and reason."""
    group_keys = ["category", "reason"]
    metric_columns = ("return_count", "returned_lines", "refunded_amount")
    # Count each line only on its first return date per reason, so the distinct count is additive.
    first_return_date = F.min("day").over(Window.partitionBy("order_item_id", "reason"))
    histogram = (
        returns.groupBy("order_item_id", "reason", utc_date("returned_at").alias("day"))
        .agg(count("*").alias("return_count"), *sum_columns("refunded_amount"))
        .join(items, "order_item_id")
        .withColumn("returned_lines", (col("day") == first_return_date).cast("int"))
        .join(get_completed_orders(orders), "order_id")
        .groupBy(
            "product_id",
            "reason",
            datediff("day", utc_date("ordered_at")).alias("delay"),
        )
        .agg(*sum_columns(*metric_columns))
        .join(get_product_categories(products), "product_id")
        .groupBy(*group_keys, "delay")
        .agg(*sum_columns(*metric_columns))
    )
    category_total = F.sum("return_count").over(Window.partitionBy("category"))
    return (
        with_cumulative_counts(histogram, group_keys, "delay", "return_count")
        .groupBy(*group_keys)
        .agg(
            *sum_columns(*metric_columns),
            histogram_median("delay").alias("median_days"),
        )
        .select(
            *group_keys,
            "return_count",
            "returned_lines",
            col("refunded_amount").cast(MONEY_TYPE),
            (col("return_count") / category_total).alias("category_share"),
            "median_days",
        )
    )


def delivery_performance(
    customers: DataFrame, orders: DataFrame, items: DataFrame, returns: DataFrame
) -> DataFrame:
    """Aggregate delivery times and returned orders by city (trimmed and case-insensitive)."""
    returned_orders = (
        items.join(
            returns.select("order_item_id").distinct(), "order_item_id", "left_semi"
        )
        .select("order_id", lit(True).alias("came_back"))
        .distinct()
    )
    customer_cities = customers.select("customer_id", normalize_city().alias("city"))
    histogram = (
        get_completed_orders(orders, "delivery_days")
        .join(returned_orders, "order_id", "left")
        .groupBy("customer_id", "delivery_days")
        .agg(count("*").alias("orders"), count("came_back").alias("returned_orders"))
        .join(customer_cities, "customer_id")
        .groupBy("city", "delivery_days")
        .agg(*sum_columns("orders", "returned_orders"))
    )
    return (
        with_cumulative_counts(histogram, ["city"], "delivery_days", "orders")
        .groupBy("city")
        .agg(
            F.sum("orders").alias("order_count"),
            zeroifnull(F.max("observations")).alias("timed_orders"),
            *sum_columns("returned_orders"),
            histogram_mean("delivery_days", "orders").alias("mean_days"),
            histogram_percentile("delivery_days", 50).alias("p50_days"),
            histogram_percentile("delivery_days", 90).alias("p90_days"),
        )
    )
