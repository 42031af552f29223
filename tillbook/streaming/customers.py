"""Streaming jobs that maintain per-customer metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    datediff,
    floor,
    lit,
    max_by,
    struct,
    unix_date,
)

from tillbook.functions.dates import date_literal, days_until, utc_date, utc_today
from tillbook.functions.money import EXACT_DECIMAL_TYPE
from tillbook.model import ORDERS
from tillbook.operators.cohorts import LAPSE_DAYS
from tillbook.operators.sales import get_completed_orders, compute_order_totals
from tillbook.session import add_package_to_workers
from tillbook.streaming.inputs import get_or_create_static_table, preaggregate_sums
from tillbook.streaming.job import MicroBatch, OutputTable, StreamJob


class CustomerRfm(StreamJob):
    """Per-customer recency, frequency and monetary value from an order stream and static items.

    Recency depends on the date rather than on stream updates, so it is computed at read time. Order
    items are snapshotted from ``items`` on the job's first run.
    """

    inputs = {"shop_orders": ORDERS.schema}
    outputs = (
        OutputTable(
            "customers",
            "customer_id string, first_ordered_at timestamp, last_ordered_at timestamp,"
            f" last_order_id string, frequency bigint, monetary {EXACT_DECIMAL_TYPE}",
            keys=("customer_id",),
        ),
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        items: DataFrame,
        as_of: date | None = None,
    ):
        super().__init__(spark, folder)
        self.items = items
        self.as_of = as_of

    def changes(self, orders_df: DataFrame) -> DataFrame:
        totals_df = get_or_create_static_table(
            compute_order_totals(self.items), "order_id", f"{self.folder}/order_totals"
        )
        return (
            get_completed_orders(orders_df)
            .join(totals_df, "order_id")
            .groupBy("customer_id")
            .agg(
                F.min("ordered_at").alias("first_ordered_at"),
                F.max("ordered_at").alias("last_ordered_at"),
                max_by("order_id", struct("ordered_at", "order_id")).alias(
                    "last_order_id"
                ),
                count("*").alias("frequency"),
                F.sum("revenue").alias("monetary"),
            )
        )

    def result(self) -> DataFrame:
        return (
            super()
            .result()
            .select(
                "customer_id",
                "first_ordered_at",
                "last_ordered_at",
                "last_order_id",
                days_until(self.as_of or utc_today(), "last_ordered_at").alias(
                    "recency_days"
                ),
                "frequency",
                "monetary",
            )
        )


def _merge_purchase_sessions(spells: DataFrame) -> DataFrame:
    """Merge each customer's sessions that overlap or are less than ``LAPSE_DAYS`` days apart."""
    customer_window = Window.partitionBy("customer_id").orderBy("first_order_date")
    previous_end = F.max("last_order_date").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spells.withColumn(
            "after_lapse", datediff("first_order_date", previous_end) >= LAPSE_DAYS
        )
        .withColumn("spell", count_if("after_lapse").over(customer_window))
        .groupBy("customer_id", "spell")
        .agg(
            F.min("first_order_date").alias("first_order_date"),
            F.max("last_order_date").alias("last_order_date"),
            F.sum("order_count").alias("order_count"),
        )
        .drop("spell")
    )


class BuyingSpells(StreamJob):
    """Per-customer purchase sessions, which end after ``LAPSE_DAYS`` days without a purchase.

    A late order can merge two sessions that ended long ago, which Spark's session windows support
    only by rewriting every session in every batch. Instead, each batch sessionizes its own orders
    (at most about four sessions per customer per year) and merges them with the stored sessions.
    """

    inputs = {"shop_orders": ORDERS.schema}
    outputs = (
        OutputTable(
            "spells",
            "customer_id string, first_order_date date, last_order_date date, order_count bigint",
            keys=("customer_id",),
            merge=_merge_purchase_sessions,
        ),
    )

    def __init__(self, spark: SparkSession, folder: str, as_of: date | None = None):
        super().__init__(spark, folder)
        self.as_of = as_of

    def changes(self, orders_df: DataFrame) -> DataFrame:
        add_package_to_workers(self.spark)
        order_days_df = get_completed_orders(orders_df).select(
            "customer_id",
            unix_date(utc_date("ordered_at")).alias("day"),
            lit(1).cast("long").alias("orders"),
        )
        return preaggregate_sums(order_days_df, ["customer_id", "day"])

    def apply(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        # A period is too short to contain a session gap, so partial aggregation can safely reduce
        # a hot key, such as a reseller, to a few rows per task.
        period = floor(col("day") / LAPSE_DAYS).alias("period")
        sessions_df = batch_df.groupBy("customer_id", period).agg(
            date_from_unix_date(F.min("day")).alias("first_order_date"),
            date_from_unix_date(F.max("day")).alias("last_order_date"),
            F.sum("orders").alias("order_count"),
        )
        batch.write(self.outputs[0], sessions_df.drop("period"))

    def result(self) -> DataFrame:
        inactive_days = datediff(
            date_literal(self.as_of or utc_today()), "last_order_date"
        )
        return super().result().withColumn("lapsed", inactive_days >= LAPSE_DAYS)
