"""Data retention: purge long-inactive customers and their related rows from the store."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillbook.functions.dates import utc_midnight
from tillbook.model import TABLES, Shop
from tillbook.operators.lookups import with_keys, without_keys
from tillbook.session import run_concurrently, materialize_as_table
from tillbook.sources.store import DraftVersion, Snapshot, Store

# Maps each child table to its parent for cascading deletes. Parents must precede their children.
PARENT_TABLES = {
    "orders": "customers",
    "order_items": "orders",
    "payments": "orders",
    "returns": "order_items",
}


@dataclass(frozen=True)
class PurgeResult:
    """The purged rows of each table (``erased``) and the resulting snapshot (``remaining``)."""

    erased: dict[str, DataFrame]
    remaining: Snapshot


def purge_dormant_customers(store: Store, cutoff: date) -> PurgeResult:
    """Publish a store version that excludes customers with no activity on or after ``cutoff``.

    Both the activity check and the delete cover the customer record, its orders of any status,
    their items and payments, and those items' returns. Products and orphan rows are retained. Only
    files containing purged rows are rewritten. An interrupted purge publishes nothing and is safe
    to retry.

    The delete is logical: store readers no longer see the rows, but this library never deletes
    files. To remove the rows permanently, delete the paths returned by :meth:`Store.obsolete_paths`
    after the purge, along with this application's checkpoint directory.
    """
    snapshot = store.read()
    shop_with_files = Shop(
        lambda name: snapshot[name].select("*", "_metadata.file_name")
    )
    purged = {
        "customers": _find_dormant_customers(shop_with_files, cutoff),
        "products": shop_with_files.products.limit(0),
    }
    for name, parent in PARENT_TABLES.items():
        child_rows = with_keys(
            shop_with_files[name], purged[parent], TABLES[parent].key
        )
        purged[name] = materialize_as_table(child_rows)

    draft = DraftVersion.amending(store, snapshot)

    def rewrite_table(name: str) -> None:
        # Safe to collect: at most one row per data file, like Spark's own file listing for a scan.
        files = purged[name].select("file_name").distinct().collect()
        affected_files, unchanged_files = snapshot.split(
            name, {file for (file,) in files}
        )
        draft.keep(name, unchanged_files)
        if affected_files:
            retained = without_keys(
                snapshot.part(name, affected_files), purged[name], TABLES[name].key
            )
            draft.write(name, retained)

    run_concurrently(rewrite_table, TABLES)
    return PurgeResult(
        {name: purged[name].drop("file_name") for name in TABLES}, draft.publish()
    )


def _find_dormant_customers(shop: Shop, cutoff: date) -> DataFrame:
    """Return the customers with no activity on or after ``cutoff``.

    Customer and order timestamps rule out most customers, so payments and returns are checked only
    for the remaining candidates.
    """

    def get_recent_keys(name: str, key: str) -> DataFrame:
        return (
            shop[name].where(col(TABLES[name].time) >= utc_midnight(cutoff)).select(key)
        )

    def semi_join(df: DataFrame, keys_df: DataFrame, join_key: str) -> DataFrame:
        return materialize_as_table(with_keys(df, keys_df, join_key))

    active_ids = (
        get_recent_keys("customers", "customer_id")
        .union(get_recent_keys("orders", "customer_id"))
        .distinct()
    )
    candidates = materialize_as_table(
        shop.customers.join(active_ids, "customer_id", "left_anti")
    )
    orders = semi_join(
        shop.orders.select("order_id", "customer_id"), candidates, "customer_id"
    )
    items = semi_join(
        shop.order_items.select("order_item_id", "order_id"), orders, "order_id"
    )
    recent_returns = semi_join(
        get_recent_keys("returns", "order_item_id"), items, "order_item_id"
    )
    returned_order_ids = semi_join(items, recent_returns, "order_item_id").select(
        "order_id"
    )
    paid_order_ids = semi_join(
        get_recent_keys("payments", "order_id"), orders, "order_id"
    )
    active_orders = semi_join(
        orders, returned_order_ids.union(paid_order_ids), "order_id"
    )
    return materialize_as_table(without_keys(candidates, active_orders, "customer_id"))
