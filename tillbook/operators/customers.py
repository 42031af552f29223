"""Customer-level tables for marketing and support."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct, when, zeroifnull

from tillbook.functions.dates import utc_date
from tillbook.functions.money import MONEY_TYPE
from tillbook.operators.cohorts import LAPSE_DAYS
from tillbook.operators.lookups import join_lookup
from tillbook.operators.ordering import rank_large_groups, add_running_columns
from tillbook.operators.rfm import segmented_buyers
from tillbook.operators.sales import (
    get_product_categories,
    get_customer_channels,
    get_completed_orders,
    is_completed,
    order_revenue,
    union_sales_and_refunds,
    sales_lines,
    sum_columns,
    with_category,
)
from tillbook.session import materialize


def order_history(orders: DataFrame) -> DataFrame:
    """Number each customer's orders chronologically.

    Each row includes the previous order's timestamp and the count of earlier completed orders.
    """
    history = add_running_columns(
        orders.select(
            "order_id",
            "customer_id",
            "ordered_at",
            "status",
            is_completed().cast("int").alias("done"),
        ),
        keys=["customer_id"],
        order=["ordered_at", "order_id"],
        sums=["done"],
        previous=["ordered_at"],
    )
    return history.selectExpr(
        "order_id",
        "customer_id",
        "ordered_at",
        "status",
        "position AS order_number",
        "previous_ordered_at",
        "running_done - done AS completed_before",
    )


def customer_profile(
    customers: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    returns: DataFrame,
) -> DataFrame:
    """Summarize each account's orders, revenue, refunds, payments and favourite category.

    Payments and order lines are aggregated per customer separately to avoid join fan-out.
    """
    completed_at = when(is_completed(), col("ordered_at"))
    order_summary = (
        orders.join(
            payments.groupBy("order_id").agg(*sum_columns("amount")), "order_id", "left"
        )
        .groupBy("customer_id")
        .agg(
            count("*").alias("created_orders"),
            count(completed_at).alias("completed_orders"),
            utc_date(F.min(completed_at)).alias("first_order_date"),
            utc_date(F.max(completed_at)).alias("last_order_date"),
            *sum_columns("amount"),
        )
    )
    sales_summary = (
        union_sales_and_refunds(
            with_category(items, products, "left"), returns, "category"
        )
        .join(get_completed_orders(orders), "order_id")
        .groupBy("customer_id", "category")
        .agg(*sum_columns("revenue", "refunds"))
        .groupBy("customer_id")
        .agg(*sum_columns("revenue", "refunds"), _favourite_category())
    )
    return (
        get_customer_channels(customers)
        .join(order_summary, "customer_id", "left")
        .join(sales_summary, "customer_id", "left")
        .select(
            "customer_id",
            "acquisition_channel",
            zeroifnull("created_orders").alias("created_orders"),
            zeroifnull("completed_orders").alias("completed_orders"),
            "first_order_date",
            "last_order_date",
            zeroifnull("revenue").alias("gross_revenue"),
            zeroifnull("refunds").cast(MONEY_TYPE).alias("refunds"),
            zeroifnull("amount").cast(MONEY_TYPE).alias("amount_paid"),
            "favourite_category",
        )
    )


def winback_audience(
    products: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    as_of: date,
    min_days: int = LAPSE_DAYS,
) -> DataFrame:
    """Return lapsed buyers with the top-selling unpurchased product in their favourite category."""
    lapsed_buyers = (
        segmented_buyers(order_revenue(orders, items), as_of)
        .where(col("recency_days") >= min_days)
        .select("customer_id", "segment", "recency_days", "monetary")
    )
    purchases = materialize(
        sales_lines(orders, items)
        .groupBy("customer_id", "product_id")
        .agg(*sum_columns("quantity", "revenue"))
    )
    product_ranks = _rank_products_by_category(purchases, products)
    # A customer's best unpurchased rank is either 1 or immediately follows a purchased rank.
    # Each purchase therefore emits its own rank as purchased and the next as a candidate gap,
    # which avoids scanning the full ranking for each customer.
    category_summary = (
        join_lookup(purchases, product_ranks, "product_id", "customer_id")
        .selectExpr(
            "customer_id",
            "category",
            "stack(2, position, revenue, position + 1, NULL) AS (position, revenue)",
        )
        .groupBy("customer_id", "category", "position")
        .agg(*sum_columns("revenue"))
        .groupBy("customer_id", "category")
        .agg(
            *sum_columns("revenue"),
            F.min("position").alias("best_bought"),
            F.min(when(col("revenue").isNull(), col("position"))).alias("first_gap"),
        )
    )
    best_unpurchased_rank = when(col("best_bought") > 1, 1).otherwise(col("first_gap"))
    offer_ranks = category_summary.groupBy("customer_id").agg(
        _favourite_category(),
        min_by(best_unpurchased_rank, _category_sort_key()).alias("position"),
    )
    join_key_template = "struct({} AS category, position) AS slot"
    audience = materialize(
        lapsed_buyers.join(offer_ranks, "customer_id", "left").selectExpr(
            "*", join_key_template.format("favourite_category")
        )
    )
    # The join is skewed: most customers have not bought their category's bestseller, so about a
    # dozen keys account for nearly all rows.
    offers = product_ranks.selectExpr(
        join_key_template.format("category"), "product_id AS offer_product_id"
    )
    return join_lookup(audience, offers, "slot", "customer_id", "left").select(
        *lapsed_buyers.columns, "favourite_category", "offer_product_id"
    )


def _rank_products_by_category(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Return each sold product's ``position`` in its category, by units sold descending."""
    product_sales = materialize(
        purchases.groupBy("product_id")
        .agg((-F.sum("quantity")).alias("most_first"))
        .join(get_product_categories(products), "product_id")
    )
    product_ranks = rank_large_groups(
        product_sales, ["category"], ["most_first", "product_id"]
    )
    return materialize(product_ranks.select("product_id", "category", "position"))


def _category_sort_key() -> Column:
    """Return a key that sorts categories by revenue descending, then by name.

    The key is null for unknown products, so ``min_by`` ignores them.
    """
    return when(col("category").isNotNull(), struct(-col("revenue"), "category"))


def _favourite_category() -> Column:
    return min_by("category", _category_sort_key()).alias("favourite_category")
