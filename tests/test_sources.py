"""Test that CSV, catalog, layout and JDBC I/O is lossless and that reruns overwrite the output."""

from __future__ import annotations

import csv
import gzip
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import explode, lit, spark_partition_id

from tests.shops import EDGE_CASE_STRINGS
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_dicts,
    collect_tuples,
)
from tillbook import TABLES, read_shop
from tillbook.operators.sales import order_revenue
from tillbook.session import using_settings
from tillbook.sources import layout
from tillbook.sources.catalog import register_tables
from tillbook.sources.csv_files import (
    MissingColumns,
    export_tables,
    read_csv,
    read_numbered_csv,
    write_csv,
)


def read_records(folder) -> list[dict]:
    records = []
    for path in folder.glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            records += csv.DictReader(file)
    return records


def test_edge_case_strings_round_trip_with_spark_and_stdlib_csv_readers(
    spark, tmp_path
):
    df = (
        spark.range(1)
        .select(explode(lit(EDGE_CASE_STRINGS)).alias("a"))
        .selectExpr("a", "a b")
    )
    write_csv(df.repartition(3), str(tmp_path / "out"))
    assert_same_rows(read_csv(spark, str(tmp_path / "out"), ["a", "b"]), df)
    assert_same_rows(read_records(tmp_path / "out"), df)


SMALL_PARTITION_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "8k",
    "spark.sql.files.openCostInBytes": "1",
}
PARAMETRIZE_PARTITIONING = pytest.mark.parametrize(
    "settings", [{}, SMALL_PARTITION_SETTINGS], ids=["one task", "many tasks"]
)


@PARAMETRIZE_PARTITIONING
@pytest.mark.parametrize("terminator", ["\r\n", "\n"])
def test_externally_written_csv_is_read_unchanged(
    spark, tmp_path, settings, terminator
):
    values = [
        *EDGE_CASE_STRINGS,
        "\n",
        "\r\n\r\n",
        '"\n"',
        ',"\r\n",',
        "line\n" * 5_000,
    ]
    rows = list(zip(values, values[1:])) + [(value, value) for value in values]
    with (tmp_path / "one.csv").open("w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator=terminator).writerows([("a", "b"), *rows])
    with using_settings(spark, settings):
        actual = read_numbered_csv(spark, str(tmp_path / "one.csv"), ["a", "b"])
        assert [row[1:] for row in sorted(collect_tuples(actual))] == [
            (*row, None) for row in rows
        ]
        num_partitions = actual.select(spark_partition_id()).distinct().count()
    assert (num_partitions > 1) == bool(settings)


@PARAMETRIZE_PARTITIONING
def test_malformed_records_and_unescaped_quotes_do_not_affect_other_rows(
    spark, tmp_path, settings
):
    # Intentionally malformed CSV.
    lines = [
        "a,b,unused",
        "short,1",
        '5" nail,,x',
        'nail 5","",x',
        '"two\nlines",2,x',
        "long,3,x,y",
    ]
    (tmp_path / "one.csv").write_text("\n".join([*lines, "last,4," + "x" * 9_000]))
    with using_settings(spark, settings):
        actual = collect_tuples(read_numbered_csv(spark, str(tmp_path), ["a", "b"]))
    assert [row[1:] for row in sorted(actual)] == [
        ("short", "1", "short,1"),
        ('5" nail', None, None),
        ('nail 5"', "", None),
        ("two\nlines", "2", None),
        ("long", "3", "long,3,x,y"),
        ("last", "4", None),
    ]


def test_export_formats_values_and_overwrites_existing_files(
    spark, worked_dir, shop_of, tmp_path
):
    export_tables(read_shop(spark, worked_dir), str(tmp_path))
    shop = shop_of(
        orders="order_id,ordered_at,delivery_days\n007,2024-03-10T02:30:00.000001,",
        order_items="unit_price,discount_pct\n10000000,0",
    )
    export_tables(shop, str(tmp_path))
    (order,), (item,) = read_records(tmp_path / "orders"), read_records(
        tmp_path / "order_items"
    )
    assert list(order) == TABLES["orders"].columns
    assert (order["ordered_at"], order["delivery_days"]) == (
        "2024-03-10T02:30:00.000001+00:00",
        "",
    )
    assert (item["unit_price"], item["discount_pct"]) == ("10000000.00", "0.0000")
    assert read_csv(
        spark, str(tmp_path / "returns"), TABLES["returns"].columns
    ).isEmpty()


def test_write_csv_does_not_overwrite_folder_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


@pytest.mark.parametrize("multiline", [True, False])
def test_each_file_is_parsed_with_its_own_header(spark, tmp_path, multiline):
    (tmp_path / "plain.csv").write_bytes(b"a,b\n1,2\n")
    (tmp_path / "sheet [1].csv").write_bytes(b'\xef\xbb\xbf"b",extra,a\r\n4,x,3\r\n')
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"b,a\n6,5\n"))
    actual = collect_tuples(read_csv(spark, str(tmp_path), ["a", "b"], multiline))
    assert sorted(actual) == [("1", "2"), ("3", "4"), ("5", "6")]


@pytest.mark.parametrize("multiline", [True, False])
def test_records_are_numbered_in_file_order_regardless_of_input_splits(
    spark, tmp_path, multiline
):
    for name, numbers in {
        "a": range(1, 4),
        "b": range(4, 900),
        "c": range(900, 950),
    }.items():
        (tmp_path / f"{name}.csv").write_text("\n".join(["n", *map(str, numbers)]))
    settings = {
        "spark.sql.files.maxPartitionBytes": "500",
        "spark.sql.files.openCostInBytes": "1",
    }
    with using_settings(spark, settings):
        actual = collect_tuples(
            read_numbered_csv(spark, str(tmp_path), ["n"], multiline)
        )
    assert sorted(actual) == [(n, str(n), None) for n in range(1, 950)]


def test_read_csv_fails_on_missing_file_column_or_field(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_csv(spark, str(tmp_path), ["a"])
    (tmp_path / "cut.csv").write_text("a,b\n1\n")
    with pytest.raises(MissingColumns, match="no column c"):
        read_csv(spark, str(tmp_path), ["a", "c"])
    with pytest.raises(SparkRuntimeException, match="MALFORMED"):
        read_csv(spark, str(tmp_path), ["a", "b"]).collect()


def test_register_tables_replaces_existing_tables_and_preserves_temp_views(
    spark, worked_dir, awkward_dir, tmp_path
):
    spark.range(3).createOrReplaceTempView("orders")
    for folder in (awkward_dir, worked_dir):
        register_tables(
            spark, read_shop(spark, folder), "analysts", str(tmp_path / "it's here")
        )
    assert_same_rows(
        spark.sql("TABLE analysts.orders"), read_shop(spark, worked_dir).orders
    )
    assert spark.table("orders").count() == 3


def test_bucketed_tables_join_without_a_shuffle(spark, worked_dir, tmp_path):
    shop = read_shop(spark, worked_dir)
    bucketed = register_tables(spark, shop, "bucketed", str(tmp_path), buckets=4)
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined = order_revenue(bucketed.orders, bucketed.order_items)
        assert "Exchange" not in get_physical_plan(joined)
        assert_same_rows(joined, order_revenue(shop.orders, shop.order_items))


def get_file_key_ranges(folder, column: str) -> list[tuple]:
    keys_per_file = [
        pq.read_table(file)[column].to_pylist() for file in folder.glob("*.parquet")
    ]
    assert all(keys == sorted(keys) for keys in keys_per_file)
    return sorted((keys[0], keys[-1]) for keys in keys_per_file if keys)


def test_layouts_preserve_values_and_enable_data_skipping(spark, awkward_dir, tmp_path):
    shop = read_shop(spark, awkward_dir)
    folder = str(tmp_path)
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        layout.write_sales_layout(spark, shop, folder)
        layout.write_orders_by_customer(shop.orders, folder)
    for name, df in layout.read_sales_layout(spark, folder).items():
        assert_same_rows(df.select(TABLES[name].columns), shop[name])

    sort_keys = {
        "order_items": "order_id",
        "returns": "order_item_id",
        "orders_by_customer": "customer_id",
    }
    for name, key in sort_keys.items():
        ranges = get_file_key_ranges(tmp_path / name, key)
        assert all(prev[1] <= curr[0] for prev, curr in zip(ranges, ranges[1:]))
        assert any(
            low == high for low, high in ranges
        ), "the hot key fills files of its own"

    actual = layout.read_completed_orders_between(
        spark, folder, date(2025, 3, 15), date(2025, 5, 1)
    )
    expected = [
        order
        for order in collect_dicts(shop.orders.where("status = 'completed'"))
        if date(2025, 3, 15) <= order["ordered_at"].date() < date(2025, 5, 1)
    ]
    # Corrupt every file that partition pruning should skip, so that reading one fails the test.
    for file in (tmp_path / "orders").rglob("*.parquet"):
        if not file.match("completed=true/month=2025-0[34]-01/*"):
            file.write_bytes(b"damaged")
    assert_same_rows(actual.select(TABLES["orders"].columns), expected)
