"""Customer queries: cohorts, segments, repeat purchases and campaigns."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.dates import month_start
from tillbook.operators import cohorts, customers, fulfilment
from tillbook.plans import YEAR_CLOSE
from tillbook.plans.sales import order_revenue
from tillbook.session import materialize, new_scratch_path
from tillbook.sources.csv_files import write_csv
from tillbook.sources.folders import read_shop


def first_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date and month of each buyer's first purchase."""
    return cohorts.first_purchases(read_shop(spark, data_dir).orders)


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's active months as offsets from their first purchase month."""
    return cohorts.cohort_activity(read_shop(spark, data_dir).orders)


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer lifetime value by cohort, channel and month."""
    shop = read_shop(spark, data_dir)
    return cohorts.cohort_lifetime_value(
        shop.customers, shop.orders, shop.order_items, shop.returns
    )


def buyer_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and churned buyers per month."""
    return cohorts.buyer_growth_accounting(read_shop(spark, data_dir).orders)


def rolling_active_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct buyers over trailing 1-, 7-, 30- and 90-day windows for each day."""
    return cohorts.rolling_active_buyers(read_shop(spark, data_dir).orders)


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time since the previous order for customers' second, third and later orders."""
    return cohorts.repurchase_intervals(read_shop(spark, data_dir).orders)


def second_purchase_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival curves for the time from first to second purchase, by channel."""
    shop = read_shop(spark, data_dir)
    return cohorts.second_purchase_survival(shop.customers, shop.orders)


def registration_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion funnel for the first 90 days after registration."""
    shop = read_shop(spark, data_dir)
    return cohorts.registration_funnel(shop.customers, shop.orders)


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a denormalized profile with one row per customer."""
    shop = read_shop(spark, data_dir)
    return customers.customer_profile(
        shop.customers,
        shop.products,
        shop.orders,
        shop.order_items,
        shop.payments,
        shop.returns,
    )


def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delivery times and returns by city."""
    shop = read_shop(spark, data_dir)
    return fulfilment.delivery_performance(
        shop.customers, shop.orders, shop.order_items, shop.returns
    )


def winback_audience(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = YEAR_CLOSE,
) -> DataFrame:
    """Write lapsed buyers and their recommended offers to CSV, partitioned by segment."""
    shop = read_shop(spark, data_dir)
    audience = materialize(
        customers.winback_audience(shop.products, shop.orders, shop.order_items, as_of)
    )
    output = output or new_scratch_path(spark, "campaign")
    write_csv(audience, f"{output}/winback_audience", partition_by=["segment"])
    return audience
