"""Test query plan scalability (skew handling, broadcasts and shuffles) using small datasets."""

from __future__ import annotations

import warnings
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import concat_ws, expr, spark_partition_id

from tests.support import assert_same_rows, calls_to, data_folder, get_physical_plan
from tillbook import TABLES, read_shop
from tillbook.learning.recommendations import recommend_products
from tillbook.operators import affinity, billing, changes, customers, revenue, sales
from tillbook.operators.baskets import Baskets
from tillbook.operators.lookups import (
    BROADCAST_LIMIT_KEY,
    join_lookup,
    with_keys,
    without_keys,
)
from tillbook.plans.index import QUERIES
from tillbook.session import (
    run_concurrently,
    get_shared_folder,
    using_settings,
    warn_if_skew_undetectable,
)

# Simulate large data by disabling broadcast joins and targeting 500 KB partitions.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "500k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "50k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    BROADCAST_LIMIT_KEY: "0",
}
NUM_BUYERS = 100_000


@pytest.fixture
def lopsided(spark):
    """Yield skewed shop tables in which one value of each foreign key covers half the rows."""

    def to_expr(field) -> str:
        if field.parent:
            return f"IF(hash(id, '{field.name}') > 0, 0, id) AS {field.name}"
        value = (
            f"'{field.allowed[0]}'"
            if field.allowed
            else "0" if "pct" in field.name else "id"
        )
        return f"{value} AS {field.name}"

    # Spark measures skew by bytes, so there must be enough rows to outweigh block headers.
    df = spark.range(0, 200_000, 1, 8)
    with using_settings(spark, CLUSTER_LIKE_SETTINGS):
        yield SimpleNamespace(
            **{
                t.name: t.conform(df.selectExpr(*map(to_expr, t.fields)))
                for t in TABLES.values()
            }
        )


def get_skew_join_keys(df) -> list[str]:
    """Run a query and return the key of each join in which AQE split a skewed partition."""
    df.toArrow()
    skew_joins = [
        line for line in get_physical_plan(df).splitlines() if "Join(skew=true)" in line
    ]
    return sorted(line.partition("[")[2].partition("#")[0] for line in skew_joins)


def test_row_preserving_joins_split_skewed_order_and_item_partitions(lopsided):
    orders = lopsided.orders
    items = lopsided.order_items
    returns = lopsided.returns
    wide_df = revenue.wide_sales(
        lopsided.customers, lopsided.products, orders, items, returns
    )
    assert "order_id" in get_skew_join_keys(wide_df)
    assert "order_id" in get_skew_join_keys(
        sales.compute_product_totals(orders, items, returns)
    )
    assert "order_item_id" in get_skew_join_keys(
        billing.refund_audit(orders, items, returns)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_lookup_avoids_skew_without_adaptive_execution(spark, lopsided, how):
    items = lopsided.order_items.select("order_item_id", "product_id")
    lookup = sales.get_product_categories(lopsided.products).where(
        "NOT endswith(product_id, '7')"
    )
    with using_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        actual = join_lookup(items, lookup, "product_id", "order_item_id", how)
        partition_sizes = [
            n for _, n in actual.groupBy(spark_partition_id()).count().collect()
        ]
        assert max(partition_sizes) < sum(partition_sizes) / 5
        expected = (
            items.join(lookup, "product_id", how).toArrow().sort_by("order_item_id")
        )
        assert actual.toArrow().sort_by("order_item_id") == expected


@pytest.mark.parametrize(
    ("select", "how"), [(with_keys, "left_semi"), (without_keys, "left_anti")]
)
def test_large_key_list_shuffles_only_candidate_rows(spark, select, how):
    df = spark.range(60_000).selectExpr("id", "string(nullif(id div 2, 0)) AS key")
    keys_df = spark.range(0, 40_000, 10).selectExpr(
        "string(nullif(id - id % 20, 0)) AS key"
    )
    with using_settings(spark, CLUSTER_LIKE_SETTINGS | {BROADCAST_LIMIT_KEY: "10000"}):
        with calls_to(spark, "join") as joins:
            actual = select(df, keys_df, "key")
        assert_same_rows(actual, df.join(keys_df, "key", how).select(df.columns))
        shuffled_df, _ = joins[-1]
        assert shuffled_df.count() < 5_000


def test_large_key_list_matches_across_data_types(spark):
    df = spark.range(3_000).selectExpr("int(id) AS id")
    with using_settings(spark, {BROADCAST_LIMIT_KEY: "10000"}):
        assert with_keys(df, spark.range(2_000), "id").count() == 2_000


def assert_join_not_skewed(joins: list[tuple], join_key: str) -> None:
    """Assert that joins on ``join_key`` exist and have under NUM_BUYERS / 3 rows per partition."""
    joined_dfs = [result for _, result in joins if result.columns[0] == join_key]
    assert joined_dfs
    for df in joined_dfs:
        with using_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
            partition_sizes = df.groupBy(spark_partition_id()).count().collect()
        assert max((n for _, n in partition_sizes), default=0) < NUM_BUYERS / 3


@pytest.fixture
def one_hit(spark):
    """Yield shop tables of lapsed buyers who each bought the bestseller and one other product."""
    buyers = spark.range(NUM_BUYERS).selectExpr(
        "string(id) AS order_id", "string(id) AS customer_id"
    )
    with using_settings(spark, CLUSTER_LIKE_SETTINGS):
        yield SimpleNamespace(
            products=spark.range(501).selectExpr(
                "string(id) AS product_id", "'pans' AS category"
            ),
            orders=buyers.selectExpr(
                "*", "timestamp'2020-01-01' ordered_at", "'completed' status"
            ),
            items=buyers.selectExpr(
                "order_id",
                "explode(array('0', string(1 + int(order_id) % 500))) AS product_id",
                *("1 AS quantity", "1 AS unit_price", "0 AS discount_pct"),
            ).withColumn("order_item_id", concat_ws("-", "order_id", "product_id")),
        )


def test_winback_audience_avoids_skew_on_most_common_offer(spark, one_hit):
    with calls_to(spark, "join") as joins:
        customers.winback_audience(
            one_hit.products, one_hit.orders, one_hit.items, date(2025, 1, 1)
        )
    assert_join_not_skewed(joins, "slot")


def test_recommendations_avoid_skew_on_bestseller_and_top_popularity_rank(
    spark, one_hit
):
    with calls_to(spark, "join") as joins:
        recommend_products(one_hit.orders, one_hit.items, date(2025, 1, 1), picks=1)
    assert_join_not_skewed(joins, "product_id")
    assert_join_not_skewed(
        [(df, joined.where("position = 1")) for df, joined in joins[-1:]], "position"
    )


def test_flag_orphans_avoids_skew_on_bestseller(spark, one_hit):
    parent_tables = {"orders": one_hit.orders, "products": one_hit.products}
    with calls_to(spark, "join") as joins:
        changes.flag_orphans(one_hit.items, TABLES["order_items"], parent_tables)
    assert_join_not_skewed(joins, "product_id")


def test_frequent_baskets_avoids_skew_on_common_pair(spark, one_hit):
    items = one_hit.items.withColumn("product_id", expr("least(product_id, '1')"))
    with calls_to(spark, "join") as joins:
        affinity.frequent_baskets(Baskets.of(items))
    assert_join_not_skewed(joins, "stem")


def test_top_n_limit_is_applied_before_shuffle(spark):
    plan = get_physical_plan(
        QUERIES["category_bestsellers"](spark, data_folder("sf0.001"))
    )
    assert "row_number(), 3, Partial" in plan


def test_key_list_is_broadcast_only_within_size_limit(spark, awkward_dir):
    shop = read_shop(spark, awkward_dir)
    for limit, expect_broadcast in (("1000000", True), ("1000", False)):
        with using_settings(
            spark, CLUSTER_LIKE_SETTINGS | {BROADCAST_LIMIT_KEY: limit}
        ):
            paid_orders = with_keys(shop.orders, shop.payments, "order_id")
            unpaid_orders = without_keys(shop.orders, shop.payments, "order_id")
            assert ("Broadcast" in get_physical_plan(paid_orders)) == expect_broadcast
            assert_same_rows(
                paid_orders, shop.orders.join(shop.payments, "order_id", "left_semi")
            )
            assert_same_rows(paid_orders.union(unpaid_orders), shop.orders)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_warns_when_session_cannot_detect_skew(spark):
    many_partitions_conf = {"spark.sql.shuffle.partitions": "5000"}
    with pytest.warns(UserWarning, match="hot keys"):
        warn_if_skew_undetectable(SimpleNamespace(conf=many_partitions_conf))
    with using_settings(spark, many_partitions_conf), warnings.catch_warnings(
        action="error"
    ):
        warn_if_skew_undetectable(spark)


def test_concurrent_jobs_inherit_scheduler_pool(spark):
    context = spark.sparkContext
    context.setLocalProperty("spark.scheduler.pool", "nightly")
    try:
        assert run_concurrently(context.getLocalProperty, ["spark.scheduler.pool"]) == {
            "spark.scheduler.pool": "nightly"
        }
    finally:
        context.setLocalProperty("spark.scheduler.pool", None)
