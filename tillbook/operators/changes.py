"""Change detection between a delivery and the store: inserts, updates, orphans and rejects."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    expr,
    lit,
    map_from_arrays,
    nvl2,
    struct,
    when,
)

from tillbook.functions.dates import utc_month
from tillbook.model import CORRUPT_RECORD_COLUMN, TABLES, Table
from tillbook.operators.cleaning import get_latest_records, cast_and_validate
from tillbook.operators.lookups import join_lookup, with_keys, without_keys
from tillbook.session import run_concurrently, materialize, materialize_as_tables


def deduplicate_delivery(delivery: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Materialize the latest valid record per key for each table in the delivery."""
    return materialize_as_tables(
        {name: get_latest_records(delivery[name], TABLES[name]) for name in delivery}
    )


def classify_changes(records: DataFrame, stored: DataFrame, table: Table) -> DataFrame:
    """Add ``change_kind`` (``new``, ``changed`` or ``unchanged``) and ``changed_columns``.

    Typed values are compared with null-safe equality. Columns outside the table's schema are
    preserved from both sides.
    """
    value_columns = table.columns[1:]
    stored_values = stored.withColumn("stored", struct(*value_columns)).drop(
        *value_columns
    )
    diff_sql = ", ".join(
        f"IF({name} <=> stored.{name}, NULL, '{name}')" for name in value_columns
    )
    return (
        records.join(stored_values, table.key, "left")
        .withColumn(
            "changed_columns", expr(f"nvl2(stored, concat_ws(',', {diff_sql}), NULL)")
        )
        .withColumn(
            "change_kind",
            when(col("stored").isNull(), "new")
            .when(col("changed_columns") == "", "unchanged")
            .otherwise("changed"),
        )
        .drop("stored")
    )


def delivery_diff(
    store: Mapping[str, DataFrame], delivery: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the keys whose latest valid record is new or changed, with the changed columns."""
    latest_records = deduplicate_delivery(delivery)

    def diff_table(name: str) -> DataFrame:
        table = TABLES[name]
        stored = with_keys(store[name], latest_records[name], table.key)
        return classify_changes(latest_records[name], stored, table).selectExpr(
            f"'{name}' AS table_name",
            f"{table.key} AS row_key",
            "change_kind",
            "changed_columns",
        )

    table_diffs = run_concurrently(diff_table, TABLES).values()
    return reduce(DataFrame.union, table_diffs).where("change_kind != 'unchanged'")


def flag_orphans(
    records: DataFrame, table: Table, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Add an ``orphan`` flag for records with a missing parent. Parent keys must be unique."""
    flagged = records.withColumn("orphan", lit(False))
    for foreign_key in table.links:
        parent_keys = parents[foreign_key.parent].select(
            foreign_key.name, lit(True).alias("present")
        )
        flagged = (
            join_lookup(flagged, parent_keys, foreign_key.name, table.key, "left")
            .withColumn("orphan", expr("orphan OR present IS NULL"))
            .drop("present")
        )
    return flagged


def get_rejected_records(
    raw: DataFrame, latest_records: DataFrame, table: Table
) -> DataFrame:
    """Return the distinct rejected records with their ``outcome`` and original text.

    ``latest_records`` holds the latest valid record per key with its ``orphan`` flag. Loaded
    records are filtered out first, so only the few rejects are deduplicated and parsed again.
    """
    rejected = (
        raw.join(latest_records.select("record_no", "orphan"), "record_no", "left")
        .where("orphan IS NOT FALSE")
        .distinct()
    )
    outcome = when(col("broken_rules").isNotNull(), "invalid").when(
        col("orphan"), "orphan"
    )
    original = map_from_arrays(lit(table.columns), array("original.*"))
    if CORRUPT_RECORD_COLUMN in raw.columns:
        original = nvl2(
            CORRUPT_RECORD_COLUMN,
            create_map(lit("record"), CORRUPT_RECORD_COLUMN),
            original,
        )
    return cast_and_validate(rejected, table).select(
        lit(table.name).alias("table_name"),
        "record_no",
        col(table.key).alias("row_key"),
        outcome.otherwise("superseded").alias("outcome"),
        "broken_rules",
        original.alias("original"),
    )


def upsert(stored: DataFrame, records: DataFrame, table: Table) -> DataFrame:
    """Return the stored rows with ``records`` upserted by primary key."""
    unmatched = without_keys(stored, records, table.key)
    return unmatched.select(table.columns).union(records.select(table.columns))


def find_affected_months(
    orders: DataFrame, items: DataFrame, new_orders: DataFrame, new_items: DataFrame
) -> DataFrame:
    """Return each ``month`` whose sales may be affected by the new records.

    An update can move an order to another month or a line to another order, so both the old and
    the new month of every record are included.
    """
    changed_dfs = (new_orders, new_items, with_keys(items, new_items, "order_item_id"))
    order_ids = reduce(DataFrame.union, (df.select("order_id") for df in changed_dfs))
    old_orders = with_keys(orders, materialize(order_ids.distinct()), "order_id")
    timestamps = old_orders.select("ordered_at").union(new_orders.select("ordered_at"))
    return timestamps.select(utc_month("ordered_at").alias("month")).distinct()
