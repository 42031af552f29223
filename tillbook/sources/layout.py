"""File layouts that use data skipping in place of database indexes.

Rows are range-partitioned and sorted, so each file and row group covers a narrow range, and a
filter on the leading column skips the rest using Parquet statistics. The table's key is always the
last range column, which spreads even a heavily skewed customer or order across many files.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.functions.dates import date_literal, month_start, utc_midnight, utc_month
from tillbook.model import ORDERS, TABLES, Shop
from tillbook.operators.sales import is_completed
from tillbook.session import run_concurrently, using_settings
from tillbook.sources.files import create_overwrite_writer

# Parquet keeps no statistics for Spark's default INT96 timestamps.
TIMESTAMP_PUSHDOWN_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}

SORT_ORDERS = {
    "orders": ["ordered_at", "order_id"],
    "order_items": ["order_id", "order_item_id"],
    "returns": ["order_item_id", "return_id"],
}


def write_sales_layout(spark: SparkSession, shop: Shop, output_dir: str) -> None:
    """Write orders, order items and returns, each sorted by its ``SORT_ORDERS`` columns.

    Orders are partitioned by a completed flag and by month. The flag is used because the status
    string does not always round-trip through a partition directory name.
    """

    def write_table(name: str) -> None:
        partition_columns = {}
        if name == "orders":
            partition_columns = {
                "completed": is_completed(),
                "month": utc_month("ordered_at"),
            }
        df = shop[name].withColumns(partition_columns)
        _write_sorted(
            df, f"{output_dir}/{name}", SORT_ORDERS[name], list(partition_columns)
        )

    with using_settings(spark, TIMESTAMP_PUSHDOWN_SETTINGS):
        run_concurrently(write_table, SORT_ORDERS)


def read_sales_layout(spark: SparkSession, input_dir: str) -> Shop:
    """Read the three sales tables. Orders include partition columns ``completed`` and ``month``."""

    def read_table(name: str) -> DataFrame:
        partition_ddl = ", completed boolean, month date" if name == "orders" else ""
        return spark.read.schema(TABLES[name].schema + partition_ddl).parquet(
            f"{input_dir}/{name}"
        )

    return Shop(read_table, SORT_ORDERS)


def read_completed_orders_between(
    spark: SparkSession, input_dir: str, start: date, end: date
) -> DataFrame:
    """Read completed orders in ``[start, end)``, pruning the partitions of other months."""
    return read_sales_layout(spark, input_dir).orders.where(
        col("completed")
        & (col("month") >= date_literal(month_start(start)))
        & (col("month") < date_literal(end))
        & (col("ordered_at") >= utc_midnight(start))
        & (col("ordered_at") < utc_midnight(end))
    )


def write_orders_by_customer(orders_df: DataFrame, output_dir: str) -> None:
    """Write orders so that a filter on ``customer_id`` reads only that customer's row groups."""
    with using_settings(orders_df.sparkSession, TIMESTAMP_PUSHDOWN_SETTINGS):
        _write_sorted(
            orders_df,
            f"{output_dir}/orders_by_customer",
            ["customer_id", "ordered_at", "order_id"],
        )


def read_orders_by_customer(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.schema(ORDERS.schema).parquet(f"{input_dir}/orders_by_customer")


def _write_sorted(
    df: DataFrame, path: str, sort_by: Sequence[str], partition_by: Sequence[str] = ()
) -> None:
    sorted_df = df.repartitionByRange(*partition_by, *sort_by).sortWithinPartitions(
        *partition_by, *sort_by
    )
    create_overwrite_writer(sorted_df, path).partitionBy(*partition_by).save()
