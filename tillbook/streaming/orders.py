"""Streaming jobs that process raw order records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, first, lit

from tillbook.functions import parsing
from tillbook.model import ORDERS
from tillbook.operators.cleaning import get_latest_records, cast_and_validate
from tillbook.operators.sales import sum_columns
from tillbook.session import materialize
from tillbook.streaming.job import NO_BATCH_ID, MicroBatch, OutputTable, StreamJob


class OrderIngest(StreamJob):
    """Append valid order records to a typed table and invalid ones to a quarantine table.

    Records are deduplicated by ``record_no`` with no time limit. Streaming ``dropDuplicates``
    would shuffle all duplicates of a record to one task, so this job counts them instead, which
    allows partial aggregation before the shuffle. A record is new if its count in the current
    micro-batch equals its running count for the stream.
    """

    ACCEPTED = OutputTable("accepted", f"record_no bigint, {ORDERS.schema}")
    QUARANTINED = OutputTable(
        "quarantined", f"{ORDERS.delivery_schema}, broken_rules string"
    )
    inputs = {"raw_orders": ORDERS.delivery_schema}
    outputs = (ACCEPTED, QUARANTINED)

    def changes(self, raw_orders: DataFrame) -> DataFrame:
        running_counts = raw_orders.groupBy("record_no").agg(
            count("*").alias("earlier_copies")
        )
        batch_decrements = raw_orders.withColumn("earlier_copies", lit(-1))
        return running_counts.unionByName(batch_decrements, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        raw_exprs = (
            first(column, ignorenulls=True).alias(column) for column in ORDERS.columns
        )
        records = batch_df.groupBy("record_no").agg(
            *sum_columns("earlier_copies"), *raw_exprs
        )
        validated = materialize(
            cast_and_validate(records.where("earlier_copies = 0"), ORDERS)
        )
        invalid = validated.where("broken_rules IS NOT NULL")
        batch.write(self.ACCEPTED, validated.where("broken_rules IS NULL"))
        batch.write(
            self.QUARANTINED, invalid.select("record_no", "original.*", "broken_rules")
        )

    def result(self) -> DataFrame:
        """Return each record's destination table and any validation rules it failed."""
        tables = self.store.read()
        accepted = tables[self.ACCEPTED.name].selectExpr(
            "record_no", "order_id", "ordered_at", "'accepted' AS destination"
        )
        quarantined = tables[self.QUARANTINED.name].selectExpr(
            "record_no",
            f"{parsing.as_text('order_id')} AS order_id",
            f"{parsing.as_timestamp('ordered_at')} AS ordered_at",
            "'quarantined' AS destination",
            "broken_rules",
        )
        return accepted.unionByName(quarantined, allowMissingColumns=True)


class OrderUpsert(StreamJob):
    """Upsert the valid record with the highest ``record_no`` for each order.

    That record is kept in streaming state, so a late-arriving older record never overwrites it.
    """

    CURRENT = OutputTable(
        "orders", f"{ORDERS.schema}, record_no bigint", keys=("order_id",)
    )
    inputs = {"raw_orders": ORDERS.delivery_schema}
    outputs = (CURRENT,)

    def begin_with(self, orders: DataFrame) -> None:
        """Seed the table with existing orders, unless a batch has already been published.

        Any valid streamed record overwrites the seeded row for its order.
        """
        tables = self.create_tables()
        if "batch_id" not in tables.notes:
            batch = MicroBatch(self.store, tables, NO_BATCH_ID)
            batch.write(self.CURRENT, orders.withColumn("record_no", lit(None)))
            batch.publish()

    def changes(self, raw_orders: DataFrame) -> DataFrame:
        return get_latest_records(raw_orders, ORDERS)
