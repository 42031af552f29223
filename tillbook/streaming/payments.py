"""Streaming jobs that process payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, sequence, struct, unix_seconds

from tillbook.functions.dates import epoch_hour, utc_hour
from tillbook.functions.money import MONEY_TYPE
from tillbook.model import ORDERS, PAYMENTS
from tillbook.operators.cleaning import cast_and_validate
from tillbook.operators.sales import get_completed_orders
from tillbook.session import materialize_as_table, add_package_to_workers
from tillbook.streaming.inputs import deduplicate_locally
from tillbook.streaming.job import MicroBatch, OutputTable, StreamJob, sum_merge_exprs


class HourlyPayments(StreamJob):
    """Aggregate raw payments by UTC hour and payment method, handling duplicates and corrections.

    Streaming state holds the latest valid record for each payment. A newer record is added to the
    totals and retracts the previous record's contribution, which may belong to a different hour.
    The ``bookings`` table stores each payment's current contribution so it can be retracted.
    """

    HOURS = OutputTable(
        "hours",
        f"hour_start timestamp, payment_method string, payment_count bigint, amount {MONEY_TYPE}",
        keys=("hour_start", "payment_method"),
        merge=sum_merge_exprs("payment_count", "amount"),
        keep="payment_count > 0",
    )
    BOOKINGS = OutputTable(
        "bookings",
        "payment_id string, hour bigint, payment_method string, cents bigint",
        keys=("payment_id",),
    )
    inputs = {"raw_payments": PAYMENTS.delivery_schema}
    outputs = (HOURS, BOOKINGS)

    def changes(self, raw_payments: DataFrame) -> DataFrame:
        add_package_to_workers(self.spark)
        valid_payments = (
            cast_and_validate(raw_payments, PAYMENTS)
            .where("broken_rules IS NULL")
            .select(
                "payment_id",
                "record_no",
                unix_seconds(utc_hour("paid_at")).alias("hour"),
                "payment_method",
                (col("amount") * 100).cast("long").alias("cents"),
            )
        )
        return (
            deduplicate_locally(valid_payments, "payment_id", "record_no")
            .groupBy("payment_id")
            .agg(
                F.max(struct("record_no", "hour", "payment_method", "cents")).alias(
                    "latest"
                )
            )
            .select(
                "payment_id", "latest.hour", "latest.payment_method", "latest.cents"
            )
        )

    def apply(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        def to_deltas(bookings: DataFrame, sign: int) -> DataFrame:
            return bookings.selectExpr(
                "timestamp_seconds(hour) AS hour_start",
                "payment_method",
                f"{sign} AS payment_count",
                f"{sign} * cents * 0.01 AS amount",
            )

        batch_df = materialize_as_table(batch_df)
        retractions = to_deltas(batch.stored(self.BOOKINGS, batch_df), -1)
        net_deltas = self.HOURS.combined(retractions.union(to_deltas(batch_df, 1)))
        batch.write(self.HOURS, net_deltas.where("payment_count != 0 OR amount != 0"))
        batch.write(self.BOOKINGS, batch_df)


class PaymentMatching(StreamJob):
    """Join completed orders to payments made within ``minutes`` after the order time.

    Each order is written as overdue on arrival and updated by each matching payment. The last
    orders in a stream therefore do not wait for a watermark, and a late-arriving payment made
    within the window still clears its order's overdue flag.
    """

    inputs = {"shop_orders": ORDERS.schema, "shop_payments": PAYMENTS.schema}
    outputs = (
        OutputTable(
            "matches",
            "order_id string, ordered_at timestamp, prompt_payments bigint,"
            f" prompt_amount {MONEY_TYPE}, first_paid_at timestamp",
            keys=("order_id", "ordered_at"),
            merge=(
                "sum(prompt_payments) AS prompt_payments",
                "sum(prompt_amount) AS prompt_amount",
                "min(first_paid_at) AS first_paid_at",
            ),
        ),
    )
    output_mode = "append"

    def __init__(self, spark: SparkSession, base_dir: str, minutes: int = 12):
        super().__init__(spark, base_dir)
        self.minutes = minutes

    def changes(self, orders: DataFrame, payments: DataFrame) -> DataFrame:
        deadline = col("ordered_at") + expr(f"INTERVAL {self.minutes} MINUTES")
        # Add the hour to the join key to reduce state skew from orders with many payments.
        hour_buckets = sequence(epoch_hour("ordered_at"), epoch_hour(deadline))
        completed_orders = get_completed_orders(orders).select("order_id", "ordered_at")
        payment_events = payments.select("order_id", "paid_at", "amount")
        matches = (
            completed_orders.withColumn("hour", explode(hour_buckets))
            .join(
                payment_events.withColumn("hour", epoch_hour("paid_at")),
                ["order_id", "hour"],
            )
            .where(col("paid_at").between(col("ordered_at"), deadline))
            .selectExpr(
                *completed_orders.columns,
                "1 AS prompt_payments",
                "amount AS prompt_amount",
                "paid_at AS first_paid_at",
            )
        )
        defaults = completed_orders.selectExpr(
            "*", "0 AS prompt_payments", "0 AS prompt_amount"
        )
        return matches.unionByName(defaults, allowMissingColumns=True)

    def result(self) -> DataFrame:
        return super().result().withColumn("overdue", col("prompt_payments") == 0)
