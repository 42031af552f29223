"""End-to-end CLI tests, from CSV input to reports, including exit codes."""

from __future__ import annotations

import csv
import shutil

import pytest

from tests import shops
from tests.support import collect_tuples
from tillbook import TABLES, Store, cli
from tillbook.plans import reports


def write_inputs(folder, shop) -> str:
    folder.mkdir()
    for name, records in shops.to_raw_records(shop).items():
        with (folder / f"{name}.csv").open("w", encoding="utf-8", newline="") as file:
            csv.writer(file).writerows(
                [TABLES[name].columns, *(record[1:] for record in records)]
            )
    return str(folder)


def test_export_check_and_load(spark, worked_dir, tmp_path):
    export_dir = str(tmp_path / "csv")
    store_dir = str(tmp_path / "store")
    assert cli.main(["export-csv", worked_dir, export_dir], spark) == 0
    assert cli.main(["check", export_dir], spark) == 0
    assert cli.main(["load", export_dir, store_dir, "--single-line"], spark) == 0
    assert Store(spark, store_dir).read().orders.count() == 14


@pytest.mark.parametrize(
    "argv", [["query", "profit", "data"], ["export-jdbc", "data", ""]]
)
def test_usage_errors(spark, argv):
    with pytest.raises(SystemExit, match="2"):
        cli.main(argv, spark)


def test_salvage_diff_and_merge_from_csv(spark, tmp_path, capsys):
    shop = shops.make_example_shop()
    store_dir = str(tmp_path / "store")
    cancelled_order = (*shop["orders"][0][:3], "cancelled", None, None)
    corrected_dir = write_inputs(
        tmp_path / "first", shop | {"orders": [*shop["orders"], cancelled_order]}
    )
    assert cli.main(["salvage", corrected_dir, store_dir], spark) == 0
    assert "superseded" in capsys.readouterr().out

    original_dir = write_inputs(tmp_path / "second", shop)
    diff_dir = str(tmp_path / "diff")
    assert cli.main(["diff", original_dir, store_dir, "--save", diff_dir], spark) == 0
    assert collect_tuples(spark.read.parquet(diff_dir)) == [
        ("orders", "O01", "changed", "status,delivery_days,promo_code")
    ]

    assert cli.main(["merge", original_dir, store_dir], spark) == 0
    merged = Store(spark, store_dir).read()
    assert merged.orders.where("order_id = 'O01'").first().status == "completed"
    assert merged["quarantine"].count() == 1


def test_truncated_record_is_rejected_by_check_and_quarantined_by_salvage(
    spark, tmp_path, capsys
):
    input_dir = write_inputs(tmp_path / "csv", shops.make_example_shop())
    store_dir = str(tmp_path / "store")
    # Deliberately truncated. Only optional fields are missing, so only the field count check fails.
    truncated_record = "O99,C1,2024-01-01,completed"
    with open(f"{input_dir}/orders.csv", "a", newline="") as file:
        file.write(f"{truncated_record}\r\n")
    for command in (["check", input_dir], ["load", input_dir, store_dir]):
        assert cli.main(command, spark) == cli.EXIT_REFUSED
        assert "orders.record field_count: 1" in capsys.readouterr().err
    assert cli.main(["salvage", input_dir, store_dir], spark) == 0
    loaded = Store(spark, store_dir).read()
    assert loaded.orders.count() == 14
    assert collect_tuples(loaded["quarantine"]) == [
        (
            "orders",
            15,
            "O99",
            "invalid",
            "record:field_count",
            [("record", truncated_record)],
        )
    ]


def test_stream_reads_from_input_directory(spark, worked_dir, tmp_path, capsys):
    for name in ("shop_orders", "shop_order_items"):
        (tmp_path / name).mkdir()
        shutil.copy(f"{worked_dir}/{name}.parquet", tmp_path / name)
    assert (
        cli.main(
            ["stream", "monthly-kpis", str(tmp_path), str(tmp_path / "job")], spark
        )
        == 0
    )
    assert "833.33" in capsys.readouterr().out
    missing_input_argv = [
        "stream",
        "customer-rfm",
        str(tmp_path),
        str(tmp_path / "other"),
    ]
    assert cli.main(missing_input_argv, spark) == cli.EXIT_MISSING_INPUT
