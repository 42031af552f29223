"""Derived tables partitioned by month, so that corrections rewrite only the affected partitions."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.functions.dates import in_months, month_start
from tillbook.functions.money import MONEY_TYPE, EXACT_DECIMAL_TYPE
from tillbook.model import ORDER_ITEMS, ORDERS, Shop
from tillbook.operators.changes import find_affected_months, upsert
from tillbook.operators.cleaning import get_latest_records
from tillbook.operators.lookups import with_keys
from tillbook.operators.reports import monthly_sales
from tillbook.operators.revenue import wide_sales
from tillbook.operators.sales import is_completed, order_revenue
from tillbook.session import materialize, materialize_all
from tillbook.sources.files import create_overwrite_writer


class SalesMart:
    """The denormalized line-level sales table in ``<output>/sales_mart``."""

    SCHEMA = f"""order_item_id string, order_id string, customer_id string, product_id string,
        month date, category string, acquisition_channel string, buyer_type string, quantity int,
        revenue {EXACT_DECIMAL_TYPE}, refunds {MONEY_TYPE}, cost {MONEY_TYPE}"""

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.path = f"{output}/sales_mart"

    def build(self, shop: Shop) -> None:
        """Overwrite all partitions. Rebalancing splits large months across multiple files."""
        sales = self._rows(shop).hint("rebalance", "month")
        create_overwrite_writer(sales, self.path).partitionBy("month").save()

    def rebuild_month(self, shop: Shop, month: date) -> None:
        """Overwrite only the given month's partition, even if it no longer has any sales."""
        month = month_start(month)
        create_overwrite_writer(
            self._rows(shop, month).drop("month"), f"{self.path}/month={month}"
        ).save()

    def read(self) -> DataFrame:
        """Read the table. Filtering on ``month`` enables partition pruning."""
        return _read_months(self.spark, self.path, self.SCHEMA)

    @staticmethod
    def _rows(shop: Shop, month: date | None = None) -> DataFrame:
        return wide_sales(
            shop.customers,
            shop.products,
            shop.orders,
            shop.order_items,
            shop.returns,
            month,
        )


class MonthlySales:
    """Monthly order, buyer and revenue aggregates stored in ``<output>/monthly_sales``."""

    FIGURES = ("completed_orders", "buyers", "gross_revenue")
    SCHEMA = f"month date, completed_orders bigint, buyers bigint, gross_revenue {MONEY_TYPE}"

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.path = f"{output}/monthly_sales"

    def build(self, shop: Shop) -> None:
        metrics = monthly_sales(order_revenue(shop.orders, shop.order_items))
        create_overwrite_writer(metrics, self.path).partitionBy("month").save()

    def restate(self, shop: Shop, delivery: Mapping[str, DataFrame]) -> DataFrame:
        """Recompute only the months affected by a delivery's orders and order items.

        ``shop`` is the state before this delivery is merged. Returns every month's metrics with
        its ``previous_revenue`` and a ``restated`` flag.
        """
        inputs = {
            "saved": self.read(),
            "orders": get_latest_records(delivery["orders"], ORDERS),
            "items": get_latest_records(delivery["order_items"], ORDER_ITEMS),
        }
        existing, new_orders, new_items = materialize_all(inputs).values()
        months = materialize(
            find_affected_months(shop.orders, shop.order_items, new_orders, new_items)
        )
        # Safe to collect to the driver: there is at most one row per calendar month.
        if affected_months := [month for (month,) in months.collect()]:
            orders = materialize(
                upsert(shop.orders, new_orders, ORDERS).where(
                    is_completed() & in_months("ordered_at", affected_months)
                )
            )
            items = with_keys(
                upsert(shop.order_items, new_items, ORDER_ITEMS), orders, "order_id"
            )
            # Write zeros for months with no remaining sales, so their stale rows are overwritten.
            metrics = months.join(
                monthly_sales(order_revenue(orders, items)), "month", "left"
            )
            writer = create_overwrite_writer(
                metrics.fillna(0), self.path, only_given_partitions=True
            )
            writer.partitionBy("month").save()

        previous = existing.selectExpr(
            "month", *(f"{c} AS previous_{c}" for c in self.FIGURES)
        )
        return (
            self.read()
            .join(previous, "month", "full")
            .fillna(0)
            .selectExpr(
                "month",
                *self.FIGURES,
                "previous_gross_revenue AS previous_revenue",
                " OR ".join(f"{c} != previous_{c}" for c in self.FIGURES)
                + " AS restated",
            )
        )

    def read(self) -> DataFrame:
        """Read the table, excluding months with no completed orders."""
        return _read_months(self.spark, self.path, self.SCHEMA).where(
            "completed_orders > 0"
        )


def _read_months(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return (
        spark.read.schema(schema).parquet(path).select(StructType.fromDDL(schema).names)
    )
