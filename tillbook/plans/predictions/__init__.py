"""Model queries that return predictions alongside the actual outcomes after the cutoff date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.dates import month_start
from tillbook.learning import (
    clusters,
    customers,
    demand,
    discounts,
    recommendations,
    returns,
    uplift,
)
from tillbook.operators.sales import aggregate_daily_category_sales
from tillbook.plans import LAST_QUARTER_START, SECOND_HALF_START, YEAR_CLOSE
from tillbook.plans.sales import order_revenue
from tillbook.sources.folders import read_shop


def lapse_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_QUARTER_START
) -> DataFrame:
    """Predict each buyer's probability of churn, defined as no purchase for 90 days."""
    return customers.predict_lapses(read_shop(spark, data_dir).orders, cutoff)


def customer_value_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = SECOND_HALF_START
) -> DataFrame:
    """Forecast each buyer's spend over the next 180 days."""
    return customers.forecast_customer_value(order_revenue(spark, data_dir), cutoff)


def customer_clusters(
    spark: SparkSession, data_dir: str, as_of: date = YEAR_CLOSE
) -> DataFrame:
    """Cluster customers into five segments."""
    return clusters.cluster_customers(order_revenue(spark, data_dir), as_of)


def return_risk(
    spark: SparkSession, data_dir: str, cutoff: date = SECOND_HALF_START
) -> DataFrame:
    """Predict the 30-day return probability of each line sold in the five months from ``cutoff``."""
    shop = read_shop(spark, data_dir)
    return returns.predict_returns(
        shop.orders,
        shop.order_items,
        shop.products,
        shop.returns,
        cutoff,
        month_start(cutoff, 5),
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_QUARTER_START
) -> DataFrame:
    """Recommend ten products for each buyer."""
    shop = read_shop(spark, data_dir)
    return recommendations.recommend_products(shop.orders, shop.order_items, cutoff)


def category_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_QUARTER_START
) -> DataFrame:
    """Forecast daily units sold per category for the next four weeks."""
    shop = read_shop(spark, data_dir)
    daily_sales = aggregate_daily_category_sales(
        shop.orders, shop.order_items, shop.products
    )
    return demand.forecast_demand(daily_sales, cutoff)


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the change in order line quantity per unit of discount, by category."""
    shop = read_shop(spark, data_dir)
    return discounts.discount_response(shop.orders, shop.order_items, shop.products)


def promo_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the uplift in repeat purchase rate when the first order uses a promo code."""
    shop = read_shop(spark, data_dir)
    return uplift.promo_uplift(shop.customers, shop.orders, shop.order_items)
