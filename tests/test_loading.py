"""Test that store updates are atomic, regardless of how a delivery is loaded."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from tests import shops
from tests.support import assert_same_rows, calls_to, collect_tuples
from tillbook import TABLES, Store, read_delivery, read_shop
from tillbook.jobs.retention import purge_dormant_customers


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "my store"))


@pytest.fixture
def deliver(spark, tmp_path_factory):
    return lambda records: read_delivery(
        spark, shops.write_data_folder(tmp_path_factory.mktemp("delivery"), {}, records)
    )


def assert_same_shop(actual, expected) -> None:
    for name in TABLES:
        assert_same_rows(actual[name], expected[name])


def test_replace_is_atomic_and_readers_keep_their_snapshot(
    spark, store, worked_dir, awkward_dir
):
    old_shop = read_shop(spark, worked_dir)
    new_shop = dict(read_shop(spark, awkward_dir))
    failing_df = new_shop["returns"].withColumn(
        "return_id", raise_error("lost").cast("string")
    )

    old_snapshot = store.replace(old_shop)
    with pytest.raises(Exception, match="lost"):
        store.replace(new_shop | {"returns": failing_df})
    assert_same_shop(Store(spark, store.root).read(), old_shop)

    Store(spark, store.root).replace(new_shop)
    assert_same_shop(store.read(), new_shop)
    assert_same_shop(old_snapshot, old_shop)


def test_purge_deletes_dormant_customer_data_and_lists_obsolete_files(store, shop_of):
    old_ts = "2023-12-31T23:59:59.999999"
    names = ("gone", "idle", "paid", "returned")
    shop = shop_of(
        customers="customer_id,registered_at\n"
        + "\n".join(f"{name},{old_ts}" for name in names),
        orders="order_id,customer_id,ordered_at\n"
        + "\n".join(
            f"{name},{name},{old_ts}"
            for name in ("gone", "paid", "returned", "ownerless")
        ),
        order_items="order_item_id,order_id\ngone,gone\nreturned,returned",
        payments=f"payment_id,order_id,paid_at\ngone,gone,{old_ts}\npaid,paid,2024-01-01",
        returns=f"""return_id,order_item_id,returned_at
            gone,gone,{old_ts}
            returned,returned,2024-01-01""",
    )
    store.replace(shop)
    deleted = purge_dormant_customers(store, date(2024, 1, 1)).erased
    keys = {
        name: sorted(row[0] for row in collect_tuples(df))
        for name, df in deleted.items()
    }
    assert keys == dict.fromkeys(TABLES, ["gone"]) | {
        "customers": ["gone", "idle"],
        "products": [],
    }
    assert_same_shop(
        {name: store.read()[name].union(deleted[name]) for name in TABLES}, shop
    )

    obsolete_paths = store.obsolete_paths()
    for file in Path(store.root).rglob("*.parquet"):
        has_deleted_rows = "gone" in pq.read_table(file)[0].to_pylist()
        assert has_deleted_rows == any(
            file.is_relative_to(path) for path in obsolete_paths
        )
    deleted_on_rerun = purge_dormant_customers(store, date(2024, 1, 1)).erased
    assert all(df.isEmpty() for df in deleted_on_rerun.values())


def test_purge_excludes_orders_of_active_customers_from_key_lists(
    spark, store, shop_of
):
    recent_csv = "\n".join(f"{n},{n},2024-06-01" for n in range(20))
    customers_csv = "\n".join(f"{name},2023-01-01" for name in ("idle", *range(20)))
    store.replace(
        shop_of(
            customers=f"customer_id,registered_at\n{customers_csv}",
            orders=f"order_id,customer_id,ordered_at\n{recent_csv}",
            payments=f"payment_id,order_id,paid_at\n{recent_csv}",
        )
    )
    with calls_to(spark, "first") as size_checks:
        deleted = purge_dormant_customers(store, date(2024, 1, 1)).erased
    assert [row[0] for row in collect_tuples(deleted["customers"])] == ["idle"]
    # Each key list's size is measured before its join; a single key takes less than 100 bytes.
    assert 0 < max(size or 0 for _, (size,) in size_checks) < 100


def test_second_of_two_concurrent_loads_fails_to_publish(store):
    store.create()
    first_draft = store.draft()
    second_draft = store.draft()
    first_draft.publish()
    with pytest.raises(FileExistsError):
        second_draft.publish()


def test_reading_unpublished_store_fails(store):
    with pytest.raises(FileNotFoundError):
        store.read()
