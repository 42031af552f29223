"""Test the management reports against hand-calculated values, including row order."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests.support import assert_same_rows, collect_tuples
from tillbook.operators import billing

AS_OF = date(2024, 9, 1)


def to_csv_lines(df) -> list[str]:
    return [
        ",".join("" if v is None else str(v) for v in row) for row in collect_tuples(df)
    ]


def split_stripped_lines(text: str) -> list[str]:
    return [line.strip() for line in text.strip().splitlines()]


def test_invoices_and_refunds_round_each_line_first(spark, shop_of):
    shop = shop_of(
        orders="order_id\no",
        order_items="""
            order_item_id,order_id,unit_price,discount_pct
            a,o,10.10,0.05
            b,o,10.10,0.05
            c,other,19.21,0.5""",
    )
    assert to_csv_lines(billing.order_billing(shop.orders, shop.order_items)) == [
        "o,19.20"
    ]
    refund_requests = spark.sql(
        "VALUES ('c', 0.5), ('c', 1.0), ('x', 1.0) AS t(order_item_id, refund_fraction)"
    )
    assert_same_rows(
        billing.price_refunds(shop.order_items, refund_requests).select(
            "refunded_amount"
        ),
        [{"refunded_amount": Decimal("4.81")}, {"refunded_amount": Decimal("9.61")}],
    )
