"""Storage queries: table loads, exports and data layout. Each query reports what it wrote."""

from __future__ import annotations

from collections import Counter
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs import retention
from tillbook.model import ORDERS, TABLES
from tillbook.operators.customers import order_history
from tillbook.plans import RETENTION_START
from tillbook.session import new_scratch_path
from tillbook.sources import catalog, layout
from tillbook.sources.csv_files import export_tables, read_csv
from tillbook.sources.folders import read_delivery, read_shop
from tillbook.sources.store import Store


def csv_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export all six tables to CSV and read the orders back as string columns."""
    output = output or new_scratch_path(spark, "csv")
    export_tables(read_shop(spark, data_dir), output)
    return read_csv(spark, f"{output}/orders", ORDERS.columns)


def customer_order_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write orders clustered by customer and return them with per-customer sequence numbers."""
    output = output or new_scratch_path(spark, "layout")
    layout.write_orders_by_customer(read_shop(spark, data_dir).orders, output)
    return order_history(layout.read_orders_by_customer(spark, output))


def _create_store(spark: SparkSession, data_dir: str, output: str | None) -> Store:
    store = Store(spark, output or new_scratch_path(spark, "store"))
    store.replace(read_shop(spark, data_dir))
    return store
