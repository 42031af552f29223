"""Register the shop's tables in the Spark catalog so analysts can query them with SQL."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillbook.model import TABLES, Shop
from tillbook.session import run_concurrently

# Each table's most common join key in joins with tables of equal or larger size.
JOIN_KEYS = {
    "customers": "customer_id",
    "products": "product_id",
    "orders": "order_id",
    "order_items": "order_id",
    "payments": "order_id",
    "returns": "order_item_id",
}


def register_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    namespace: str,
    location: str,
    buckets: int | None = None,
) -> Shop:
    """Drop, recreate and load ``<namespace>.<table>`` for all six tables.

    The tables are external and each run writes to a new directory under ``location``, so dropping
    them deletes no files. With ``buckets``, orders, order items and payments join without a shuffle.
    Avoid bucketing if very large orders skew the data, since each bucket is read by a single task.
    """
    if not namespace.isidentifier():
        raise ValueError(f"Not a plain name: {namespace!r}")
    run_dir = f"{location}/{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {_quote_sql_string(location)}"
    )

    def recreate_table(name: str) -> None:
        table = TABLES[name]
        qualified_name = f"{namespace}.{name}"
        join_key = JOIN_KEYS[name]
        df = table.conform(tables[name])
        register_external_table(
            spark, qualified_name, table.schema, f"{run_dir}/{name}", join_key, buckets
        )
        (df.repartition(buckets, join_key) if buckets else df).write.insertInto(
            qualified_name
        )

    run_concurrently(recreate_table, TABLES)
    return read_registered_tables(spark, namespace)


def register_external_table(
    spark: SparkSession,
    name: str,
    schema: str,
    location: str,
    key: str,
    buckets: int | None,
) -> None:
    """Create or replace an external Parquet table at ``location``, optionally bucketed by ``key``."""
    bucket_clause = (
        f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS"
        if buckets
        else ""
    )
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} ({schema}) USING parquet {bucket_clause} LOCATION {_quote_sql_string(location)}"
    )


def read_registered_tables(spark: SparkSession, namespace: str) -> Shop:
    return Shop(lambda name: spark.table(f"{namespace}.{name}"))


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
