"""Base order line, order and refund tables for the downstream analyses.

Child rows are aggregated by parent key before joining to the parent. Multiple returns or payments
therefore never duplicate a line, and an order with millions of lines is reduced to one row before
the shuffle. Where every line must be joined to its order, both sides use a plain shuffle, so
adaptive query execution can split a skewed order across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from tillbook.functions.dates import utc_date
from tillbook.functions.money import MONEY_TYPE, EXACT_DECIMAL_TYPE, line_revenue
from tillbook.operators.lookups import join_lookup


def is_completed() -> Column:
    return col("status") == "completed"


def get_completed_orders(orders: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the ID, customer, timestamp and any ``extra_columns`` of each completed order."""
    return orders.where(is_completed()).select(
        "order_id", "customer_id", "ordered_at", *extra_columns
    )


def get_product_categories(products: DataFrame) -> DataFrame:
    return products.select("product_id", "category")


def with_category(
    items: DataFrame, products: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add each line's ``category``, for analyses that cannot pre-aggregate by product."""
    return join_lookup(
        items, get_product_categories(products), "product_id", "order_item_id", how
    )


def get_customer_channels(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", "acquisition_channel")


def sales_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return the lines of completed orders with their customer, timestamp and exact revenue."""
    return items.join(get_completed_orders(orders), "order_id").select(
        "order_item_id",
        "order_id",
        "customer_id",
        "product_id",
        "ordered_at",
        "quantity",
        line_revenue().cast(EXACT_DECIMAL_TYPE).alias("revenue"),
    )


def compute_order_totals(items: DataFrame) -> DataFrame:
    """Compute the exact ``revenue`` of each order that has lines, regardless of status."""
    return items.groupBy("order_id").agg(F.sum(line_revenue()).alias("revenue"))


def get_purchases(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return every completed order with its exact ``revenue``, which is null if it has no lines."""
    return get_completed_orders(orders).join(
        compute_order_totals(items), "order_id", "left"
    )


def order_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return the completed orders that have lines, with their exact ``revenue``."""
    return get_completed_orders(orders).join(compute_order_totals(items), "order_id")


def aggregate_line_returns(returns: DataFrame) -> DataFrame:
    """Compute the ``return_count`` and total ``refunds`` of each returned line."""
    return returns.groupBy("order_item_id").agg(
        count("*").alias("return_count"), F.sum("refunded_amount").alias("refunds")
    )


def line_refunds(returns: DataFrame) -> DataFrame:
    """Sum the refunds for each returned line. The total is not capped at the line's revenue."""
    return aggregate_line_returns(returns).select(
        "order_item_id", col("refunds").cast(MONEY_TYPE).alias("refunded_amount")
    )


def add_net_revenue(items: DataFrame, returns: DataFrame) -> DataFrame:
    """Add ``revenue``, ``return_count``, ``refunds`` and ``net_revenue`` to every line."""
    return items.join(
        aggregate_line_returns(returns), "order_item_id", "left"
    ).withColumns(
        {
            "revenue": line_revenue(),
            "return_count": zeroifnull("return_count"),
            "refunds": zeroifnull("refunds"),
            "net_revenue": line_revenue() - zeroifnull("refunds"),
        }
    )


def union_sales_and_refunds(
    items: DataFrame, returns: DataFrame, *keys: str
) -> DataFrame:
    """Return the :func:`add_net_revenue` metrics as rows to sum by ``order_id`` or ``keys``.

    A line's refunds are emitted as a separate row. Only the lines' key columns are shuffled for
    the join with the much smaller returns table, and their metrics can be partially aggregated
    before any shuffle.
    """
    revenue, zero = line_revenue(), lit(0)
    sales = items.withColumns(
        {
            "revenue": revenue,
            "return_count": zero,
            "refunds": zero,
            "net_revenue": revenue,
        }
    )
    refunds = (
        items.select("order_item_id", "order_id", *keys)
        .join(aggregate_line_returns(returns), "order_item_id")
        .withColumn("net_revenue", -col("refunds"))
    )
    return sales.unionByName(refunds, allowMissingColumns=True)


def compute_product_totals(
    orders: DataFrame, items: DataFrame, returns: DataFrame
) -> DataFrame:
    """Aggregate sales and returns by product.

    ``units``, ``revenue`` and ``refunds`` cover completed orders and are null if there are none.
    ``all_returns`` and ``all_refunds`` cover every line, regardless of order status.
    """
    completed_orders = get_completed_orders(orders).select(
        "order_id", lit(True).alias("sold")
    )

    def sum_if_completed(column: str) -> Column:
        return F.sum(when(col("sold"), col(column)))

    return (
        union_sales_and_refunds(items, returns, "product_id")
        .join(completed_orders, "order_id", "left")
        .groupBy("product_id")
        .agg(
            sum_if_completed("quantity").alias("units"),
            sum_if_completed("revenue").alias("revenue"),
            sum_if_completed("refunds").alias("refunds"),
            F.sum("return_count").alias("all_returns"),
            F.sum("refunds").alias("all_refunds"),
        )
    )


def aggregate_daily_category_sales(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Sum ``units`` and ``revenue`` by category and ``sales_date``, omitting days without sales.

    Lines are pre-aggregated by product and day, so a bestseller does not skew the products join.
    """
    return (
        sales_lines(orders, items)
        .groupBy("product_id", utc_date("ordered_at").alias("sales_date"))
        .agg(F.sum("quantity").alias("units"), F.sum("revenue").alias("revenue"))
        .join(get_product_categories(products), "product_id")
        .groupBy("category", "sales_date")
        .agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    )


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the original column name."""
    return [F.sum(column).alias(column) for column in columns]
