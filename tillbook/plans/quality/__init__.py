"""Data quality checks on a delivery (an incoming batch) before it is loaded."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillbook.model import CUSTOMERS, TABLES
from tillbook.operators import changes, cleaning, drift
from tillbook.sources.folders import read_delivery, read_shop


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse incoming timestamps to UTC, reporting the reason for each failure."""
    delivery = read_delivery(spark, data_dir)
    parsed_dfs = (
        cleaning.parse_timestamps(delivery[name], table.time).selectExpr(
            f"'{name}' AS table_name", "*"
        )
        for name, table in TABLES.items()
        if table.time
    )
    return reduce(DataFrame.union, parsed_dfs)


def coerce_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast incoming orders' ``delivery_days`` to integers, reporting the reason for each failure."""
    return cleaning.coerce_integers(
        read_delivery(spark, data_dir).orders, "delivery_days"
    )


def normalize_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace missing-value markers with nulls in incoming customer records."""
    return cleaning.normalize_nulls(
        read_delivery(spark, data_dir).customers, CUSTOMERS.columns
    )


def delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that a delivery would insert or update."""
    return changes.delivery_diff(
        read_shop(spark, data_dir), read_delivery(spark, data_dir)
    )


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure categorical and numeric distribution drift between a delivery and the stored data."""
    return drift.delivery_drift(
        read_shop(spark, data_dir), read_delivery(spark, data_dir)
    )
