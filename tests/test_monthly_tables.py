"""Test that tables partitioned by month rewrite only the affected partitions."""

from __future__ import annotations

from datetime import date
from pathlib import Path

from tests import shops
from tests.support import (
    assert_same_rows,
    calls_to,
    get_physical_plan,
    collect_dicts,
    collect_tuples,
)
from tillbook import TABLES, read_delivery, read_shop
from tillbook.jobs.monthly_tables import MonthlySales, SalesMart
from tillbook.plans import customers
from tillbook.session import using_settings


def list_files_by_partition(
    path: str, pattern: str = "*.parquet"
) -> dict[str, set[str]]:
    return {
        part.name: {f.name for f in part.glob(pattern)}
        for part in Path(path).glob("*=*")
    }


def get_rewritten_months(before: dict, after: dict) -> list[str]:
    return sorted(
        name[6:13] for name in before | after if before.get(name) != after.get(name)
    )


def test_rebuild_month_leaves_other_partitions_unchanged(spark, worked_dir, tmp_path):
    mart = SalesMart(spark, str(tmp_path))
    mart.build(read_shop(spark, worked_dir))
    rows = collect_dicts(mart.read())
    files = list_files_by_partition(mart.path)

    corrected = shops.make_example_shop()
    corrected["orders"] = [
        order for order in corrected["orders"] if order[0] not in ("O03", "O10", "O11")
    ]
    shop = read_shop(spark, shops.write_data_folder(tmp_path, corrected))
    mart.rebuild_month(shop, date(2024, 6, 15))
    mart.rebuild_month(shop, date(2024, 7, 1))

    assert get_rewritten_months(files, list_files_by_partition(mart.path)) == [
        "2024-06",
        "2024-07",
    ]
    assert_same_rows(
        mart.read(), [row for row in rows if row["order_id"] not in ("O03", "O10")]
    )


def test_restate_handles_moved_orders_and_items_and_is_idempotent(spark, tmp_path):
    records = {
        "orders": [(1, "O03", "C1", "2024-10-02", "completed", "", "")],
        "order_items": [(1, "I12", "O13", "P1", "1", "100", "0.05")],
    }
    folder = shops.write_data_folder(tmp_path, shops.make_example_shop(), records)
    shop = read_shop(spark, folder)
    delivery = read_delivery(spark, folder)
    monthly_sales = MonthlySales(spark, folder)
    monthly_sales.build(shop)
    files = list_files_by_partition(monthly_sales.path)

    restated_df = monthly_sales.restate(shop, delivery).where("restated")
    revenue_changes = restated_df.selectExpr(
        "month(month)", "previous_revenue", "gross_revenue"
    )
    assert sorted(collect_tuples(revenue_changes)) == [
        (4, 0, 95),
        (7, 600, 0),
        (8, 995, 900),
        (10, 0, 600),
    ]
    assert get_rewritten_months(files, list_files_by_partition(monthly_sales.path)) == [
        "2024-04",
        "2024-07",
        "2024-08",
        "2024-10",
    ]

    first_run_rows = collect_dicts(monthly_sales.read())
    assert monthly_sales.restate(shop, delivery).where("restated").isEmpty()
    assert_same_rows(monthly_sales.read(), first_run_rows)


FULL_PLAN_SETTINGS = {"spark.sql.maxMetadataStringLength": "2000"}


def test_rebuild_month_pushes_down_date_filter_and_joins_only_matching_items(
    spark, worked_dir, tmp_path
):
    with (
        using_settings(spark, FULL_PLAN_SETTINGS),
        calls_to(spark, "checkpoint") as checkpoints,
    ):
        SalesMart(spark, str(tmp_path)).rebuild_month(
            read_shop(spark, worked_dir), date(2024, 6, 1)
        )
        (orders, _), (_, items), (_, buyers) = checkpoints
        filters = get_physical_plan(orders).partition("PushedFilters")[2]
    assert (
        "GreaterThanOrEqual(ordered_at," in filters
        and "LessThan(ordered_at," in filters
    )
    assert sorted(row[0] for row in collect_tuples(items)) == ["I10", "I11"]
    assert sorted(row[:2] for row in collect_tuples(buyers)) == [
        ("C3", date(2024, 2, 5)),
        ("C4", date(2024, 6, 3)),
    ]


def test_restate_aggregates_only_items_in_affected_months(spark, tmp_path):
    records = {"orders": [(1, "O09", "C3", "2024-06-05", "completed", "", "")]}
    folder = shops.write_data_folder(tmp_path, shops.make_example_shop(), records)
    monthly_sales = MonthlySales(spark, folder)
    monthly_sales.build(read_shop(spark, folder))
    with (
        using_settings(spark, FULL_PLAN_SETTINGS),
        calls_to(spark, "checkpoint") as checkpoints,
        calls_to(spark, "groupBy") as group_by_calls,
    ):
        monthly_sales.restate(read_shop(spark, folder), read_delivery(spark, folder))
        assert (
            "LessThan(ordered_at,"
            in get_physical_plan(checkpoints[-1][0]).partition("PushedFilters")[2]
        )
    (agg_input_df,) = (
        df for df, _ in group_by_calls if df.columns == TABLES["order_items"].columns
    )
    assert sorted(row[0] for row in collect_tuples(agg_input_df)) == ["I10", "I11"]


def test_winback_audience_is_partitioned_by_segment_and_overwritten(
    spark, worked_dir, tmp_path
):
    output_path = str(tmp_path / "winback_audience")
    customers.winback_audience(spark, worked_dir, str(tmp_path))
    assert len(list_files_by_partition(output_path, "*.csv")) == 5
    customers.winback_audience(spark, worked_dir, str(tmp_path), date(2024, 9, 1))
    actual = spark.read.csv(output_path, header=True).select("customer_id", "segment")
    assert sorted(collect_tuples(actual)) == [
        ("C2", "At risk"),
        ("C4", "Needs attention"),
    ]
