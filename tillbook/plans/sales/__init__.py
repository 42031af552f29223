"""Sales queries: revenue, billing and cash flow."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs.monthly_tables import MonthlySales, SalesMart
from tillbook.operators import billing, revenue, sales
from tillbook.plans import YEAR_CLOSE
from tillbook.session import new_scratch_path
from tillbook.sources.folders import read_delivery, read_shop


def sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sales line with its buyer, order timestamp and exact revenue."""
    shop = read_shop(spark, data_dir)
    return sales.sales_lines(shop.orders, shop.order_items)


def order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact revenue of each completed order with at least one line."""
    shop = read_shop(spark, data_dir)
    return sales.order_revenue(shop.orders, shop.order_items)


def line_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total refund for each returned order line."""
    return sales.line_refunds(read_shop(spark, data_dir).returns)


def sales_mart(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    month: date | None = None,
) -> DataFrame:
    """Build the denormalized sales mart for dashboards, or rebuild one month, and read it back."""
    shop = read_shop(spark, data_dir)
    mart = SalesMart(spark, output or new_scratch_path(spark, "mart"))
    if month is None:
        mart.build(shop)
    else:
        mart.rebuild_month(shop, month)
    return mart.read()


def restate_monthly_kpis(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write monthly sales, then restate the months affected by corrections in the delivery."""
    shop = read_shop(spark, data_dir)
    monthly_sales = MonthlySales(spark, output or new_scratch_path(spark, "monthly"))
    monthly_sales.build(shop)
    return monthly_sales.restate(shop, read_delivery(spark, data_dir))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, buyers and revenue by month, category and channel, with all subtotals."""
    shop = read_shop(spark, data_dir)
    return revenue.revenue_cube(
        shop.customers, shop.products, shop.orders, shop.order_items, shop.returns
    )


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue with trailing sums and a year-over-year comparison."""
    return revenue.daily_revenue_trend(order_revenue(spark, data_dir))


def revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a category's revenue is an outlier for that day of the week."""
    shop = read_shop(spark, data_dir)
    daily_sales = sales.aggregate_daily_category_sales(
        shop.orders, shop.order_items, shop.products
    )
    return revenue.revenue_anomalies(daily_sales)


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's month-over-month revenue change into its drivers."""
    shop = read_shop(spark, data_dir)
    return revenue.revenue_bridge(shop.orders, shop.order_items, shop.products)


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top customers' share of each year's revenue."""
    return revenue.revenue_concentration(order_revenue(spark, data_dir))


def promo_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cost and revenue for each promo code."""
    shop = read_shop(spark, data_dir)
    return revenue.promo_performance(shop.orders, shop.order_items, shop.returns)


def order_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each completed order's invoice amount, with each line rounded to cents."""
    shop = read_shop(spark, data_dir)
    return billing.order_billing(shop.orders, shop.order_items)


def refund_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each return refunded all of its line, half of it or something else."""
    shop = read_shop(spark, data_dir)
    return billing.refund_pricing(shop.order_items, shop.returns)


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overpaid and underpaid orders."""
    shop = read_shop(spark, data_dir)
    return billing.payment_reconciliation(shop.orders, shop.order_items, shop.payments)


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate payments made at most five minutes apart."""
    return billing.duplicate_payments(read_shop(spark, data_dir).payments)


def refund_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find returns that were refunded incorrectly."""
    shop = read_shop(spark, data_dir)
    return billing.refund_audit(shop.orders, shop.order_items, shop.returns)


def daily_cash_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily cash inflows, outflows and the running balance."""
    shop = read_shop(spark, data_dir)
    return billing.daily_cash_ledger(shop.payments, shop.returns)


def payment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order-to-payment funnel by channel and month."""
    shop = read_shop(spark, data_dir)
    return billing.payment_funnel(
        shop.customers, shop.orders, shop.order_items, shop.payments
    )


def refund_reserve(
    spark: SparkSession, data_dir: str, as_of: date = YEAR_CLOSE
) -> DataFrame:
    """Estimate the reserve needed for future refunds on each month's sales."""
    shop = read_shop(spark, data_dir)
    return billing.refund_reserve(shop.orders, shop.order_items, shop.returns, as_of)
