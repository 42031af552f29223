"""Edge-case tests for each query on small datasets, with hand-calculated expected results."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pytest import approx

from tests import shops
from tests.support import collect_tuples
from tillbook.plans.index import QUERIES

JAN, FEB, MAR, APR = (date(2024, month, 1) for month in range(1, 5))
NEW_YEAR = datetime(2024, 1, 1)
ONE_PRODUCT = "product_id,category\np,pans"
ONE_CUSTOMER = "customer_id\nc"


@pytest.fixture
def ask(spark, tmp_path):
    """Run a named query on tables given as CSV text, and return its sorted rows."""

    def run_query(name: str, options: dict | None = None, **tables: str) -> list[tuple]:
        rows = {
            table: shops.parse_csv_rows(table, text) for table, text in tables.items()
        }
        result = QUERIES[name](
            spark, shops.write_data_folder(tmp_path, rows), **(options or {})
        )
        return sorted(
            collect_tuples(result), key=lambda row: [(v is None, v) for v in row]
        )

    return run_query


def date_at_offset(days: int) -> date:
    return JAN + timedelta(days)


def table(header: str, rows) -> str:
    return "\n".join([header, *(",".join(map(str, row)) for row in rows)])


def make_sales_csv(*purchases: tuple[str, date, object]) -> dict[str, str]:
    """Build CSV text for orders and order items from (customer, date, price) tuples.

    Each tuple becomes an order ``o<n>`` with a single line ``l<n>`` for product ``p``.
    """
    orders = [
        (f"o{n}", customer, day) for n, (customer, day, _) in enumerate(purchases)
    ]
    lines = [(f"l{n}", f"o{n}", "p", price) for n, (*_, price) in enumerate(purchases)]
    return {
        "orders": table("order_id,customer_id,ordered_at", orders),
        "order_items": table("order_item_id,order_id,product_id,unit_price", lines),
    }


def test_sales_lines_keep_exact_revenue_and_fully_discounted_items(ask):
    assert (
        ask(
            "sales_lines",
            orders="order_id,customer_id,status\na,c,completed\nb,c,Completed",
            order_items="""order_item_id,order_id,product_id,quantity,unit_price,discount_pct
            1,a,p,3,0.07,0.3333
            2,a,p,1,5,1
            3,b,p,1,5,0
            4,none,p,1,5,0""",
        )
        == [
            ("1", "a", "c", "p", NEW_YEAR, 3, Decimal("0.140007")),
            ("2", "a", "c", "p", NEW_YEAR, 1, 0),
        ]
    )


def test_line_refunds_are_summed_without_a_cap(ask):
    returns = "order_item_id,refunded_amount\na,0.10\na,0.20\nb,0"
    assert ask("line_refunds", returns=returns) == [("a", Decimal("0.30")), ("b", 0)]


def test_first_purchases_use_completed_orders_and_utc_dates(ask):
    assert (
        ask(
            "first_purchases",
            orders="""customer_id,ordered_at,status
            c,2023-12-01,cancelled
            c,2024-02-01T01:30:00+03:00,completed
            c,2024-03-01,completed
            never,2024-01-01,cancelled""",
        )
        == [("c", date(2024, 1, 31), JAN)]
    )


def test_half_refund_is_rounded_twice(ask):
    prices = (Decimal("9.61"), Decimal("4.81"))
    assert ask(
        "refund_pricing",
        order_items="order_item_id,unit_price,discount_pct\nl,19.21,0.5",
        returns="return_id,order_item_id,refunded_amount\n1,l,9.61\n2,l,4.81\n3,l,4.80\n4,none,1",
    ) == [
        ("1", "l", Decimal("9.61"), *prices, "full"),
        ("2", "l", Decimal("4.81"), *prices, "half"),
        ("3", "l", Decimal("4.80"), *prices, "other"),
    ]


def test_refund_reserve_estimates_rate_per_age_from_fully_observed_months(ask):
    """The refund rate is 2/100 at age 2 (January) and 12/400 at age 1 (January and February)."""
    assert (
        ask(
            "refund_reserve",
            {"as_of": date(2024, 4, 15)},
            **make_sales_csv(
                ("c", JAN, 100), ("c", FEB, 300), ("c", MAR, 200), ("c", APR, 999)
            ),
            returns="""order_item_id,returned_at,refunded_amount
            l0,2024-02-10,8
            l0,2024-03-31T23:59:59,2
            l1,2024-03-01,4
            l2,2024-03-05,7
            l2,2024-04-01,50""",
        )
        == [
            (JAN, 100, 10, 0, 0),
            (FEB, 300, 4, approx(0.02), approx(6)),
            (MAR, 200, 7, approx(0.05), approx(10)),
        ]
    )


def test_payment_funnel_counts_each_order_once(ask):
    sales_tables = make_sales_csv(*[("c", JAN, 10)] * 4)
    assert ask(
        "payment_funnel",
        **sales_tables,
        customers=ONE_CUSTOMER,
        payments="order_id,amount\no0,4\no0,6\no1,9.99\no2,50",
    ) == [(JAN, "organic", 4, 4, 3, 2, Decimal("10.01"))]


def test_reconciliation_detects_one_cent_mismatch(ask):
    assert (
        ask(
            "payment_reconciliation",
            orders="order_id,status\nsplit,completed\nshort,completed\nopen,completed\noff,cancelled",
            order_items="""order_id,unit_price,discount_pct
            split,0.01,0.5
            split,0.01,0.5
            short,2,0
            open,3,0""",
            payments="order_id,amount\nsplit,0.01\nsplit,0.01\nshort,1.99\noff,1\nunknown,1",
        )
        == [
            ("off", 0, 1, 1, 1, "not_completed"),
            ("open", 3, 0, 0, -3, "unpaid"),
            ("short", 2, Decimal("1.99"), 1, Decimal("-0.01"), "underpaid"),
        ]
    )


def test_duplicate_payments_are_at_most_300_seconds_apart(ask):
    assert (
        ask(
            "duplicate_payments",
            payments="""payment_id,order_id,paid_at,amount
            a,o,2024-01-01T00:00:00,5
            b,o,2024-01-01T00:05:00,5
            c,o,2024-01-01T00:10:00.000001,5
            d,o,2024-01-01T00:00:00,0
            e,o,2024-01-01T00:00:00,0""",
        )
        == [("b", "o", 5, datetime(2024, 1, 1, 0, 5), "a", 300_000_000)]
    )


def test_refund_audit_flags_over_refunds_and_returns_before_the_order(ask):
    assert (
        ask(
            "refund_audit",
            **make_sales_csv(("c", JAN, 10)),
            returns="""return_id,order_item_id,returned_at,refunded_amount
            a,l0,2023-12-31T23:59:59.999999,1
            b,l0,2024-01-01,9
            c,l0,2024-01-01,0.01""",
        )
        == [
            ("a", "l0", "c", 10, 1, False, True, False),
            ("c", "l0", "c", 10, Decimal("10.01"), True, False, False),
        ]
    )


def test_cash_ledger_includes_inactive_days_and_unknown_payment_methods(ask):
    assert ask(
        "daily_cash_ledger",
        payments="paid_at,payment_method,amount\n2024-01-01T23:59:59,card,5\n2024-01-01,barter,2",
        returns="returned_at,refunded_amount\n2024-01-03,9",
    ) == [
        (date_at_offset(0), 5, 0, 0, 0, 7, 0, 7, 7),
        (date_at_offset(1), 0, 0, 0, 0, 0, 0, 0, 7),
        (date_at_offset(2), 0, 0, 0, 0, 0, 9, -9, -2),
    ]


def test_revenue_cube_counts_multi_category_order_once(ask):
    rows = ask(
        "revenue_cube",
        customers=ONE_CUSTOMER,
        products="product_id,category\np,pans\nr,rugs",
        orders="order_id,customer_id,ordered_at\na,c,2024-01-01\nb,c,2024-02-01",
        order_items="""order_item_id,order_id,product_id,unit_price
            1,a,p,1
            2,a,r,2
            3,b,p,4
            4,b,x,8""",
        returns="order_item_id,refunded_amount\n3,1\n3,1",
    )
    assert len(rows) == 16
    assert [row for row in rows if row[0] in (3, 5, 7)] == [
        (3, "2024-01", "ALL", "ALL", 1, 1, 3, 3),
        (3, "2024-02", "ALL", "ALL", 1, 1, 4, 2),
        (5, "ALL", "pans", "ALL", 2, 1, 5, 3),
        (5, "ALL", "rugs", "ALL", 1, 1, 2, 2),
        (7, "ALL", "ALL", "ALL", 2, 1, 7, 5),
    ]


def test_trailing_revenue_windows_cover_7_and_28_days(ask):
    rows = ask(
        "daily_revenue_trend",
        **make_sales_csv(("c", date_at_offset(0), 5), ("c", date_at_offset(364), 1)),
    )
    assert len(rows) == 365
    assert [rows[n][1:] for n in (6, 7, 27, 28, 31, 363, 364)] == [
        (0, 0, 5, 5, 5, None),
        (0, 0, 0, 5, 5, None),
        (0, 0, 0, 5, 5, None),
        (0, 0, 0, 0, 5, None),
        (0, 0, 0, 0, 0, None),
        (0, 0, 0, 0, 0, None),
        (1, 1, 1, 1, 1, 5),
    ]


@pytest.mark.parametrize(
    ("price", "directions"), [("16", []), ("16.01", ["high"]), ("5.99", ["low"])]
)
def test_revenue_anomalies_exceed_five_deviations_from_baseline(ask, price, directions):
    baseline = [
        ("c", date_at_offset(7 * week), 10 + 2 * (week % 2)) for week in range(8)
    ]
    rows = ask(
        "revenue_anomalies",
        products=ONE_PRODUCT,
        **make_sales_csv(*baseline, ("c", date_at_offset(56), price)),
    )
    assert rows == [
        ("pans", date_at_offset(56), Decimal(price), 11, 1, direction)
        for direction in directions
    ]


def test_revenue_bridge_splits_change_into_volume_price_new_and_lost_products(ask):
    assert (
        ask(
            "revenue_bridge",
            products="product_id,category\nkept,pans\nlost,pans\nnew,pans",
            orders="order_id,ordered_at\na,2024-01-31\nb,2024-02-01",
            order_items="""order_id,product_id,quantity,unit_price
            a,kept,2,10
            a,lost,1,7
            b,kept,3,12
            b,new,1,5""",
        )
        == [(FEB, "pans", 27, 41, approx(10), approx(6), 5, 7)]
    )


def test_revenue_concentration_rounds_top_buyer_counts_up(ask):
    purchases = [(f"c{n}", JAN, n) for n in range(1, 12)]
    assert ask("revenue_concentration", **make_sales_csv(*purchases)) == [
        (2024, 11, 66, approx(11 / 66), approx(21 / 66), approx(10 / 33))
    ]


def test_promo_codes_ignore_case_and_surrounding_spaces(ask):
    assert (
        ask(
            "promo_performance",
            orders="""order_id,promo_code,customer_id,status
            a, maß\N{NO-BREAK SPACE},c,completed
            b,MASS,c,completed
            c,mass,d,cancelled
            d,,d,completed""",
            order_items="""order_item_id,order_id,quantity,unit_price,discount_pct
            l,b,2,10,0.25
            m,c,1,9,0.5""",
            returns="order_item_id,refunded_amount\nl,4",
        )
        == [("", 1, 1, 1, 0, 0, 0), ("MASS", 3, 2, 1, 5, 15, 11)]
    )


def test_discount_response_fits_least_squares_regression(ask):
    assert (
        ask(
            "discount_response",
            products="product_id,category\np,pans\nr,rugs",
            orders="order_id\no",
            order_items="""order_id,product_id,discount_pct,quantity
            o,p,0,1
            o,p,0.5,3
            o,p,1,2
            o,r,0,4""",
        )
        == [
            ("pans", 3, approx(1.5), approx(1), approx(0.25)),
            ("rugs", 1, None, None, None),
        ]
    )


def test_abc_class_b_starts_after_cumulative_share_reaches_80_percent(ask):
    assert ask(
        "product_abc",
        products="product_id\na\nb\nc\nd\ne",
        orders="order_id\no",
        order_items="order_id,product_id,unit_price\no,a,80\no,b,14\no,c,3\no,d,3",
    ) == [
        ("a", 80, 1, approx(0.8), "A"),
        ("b", 14, 2, approx(0.94), "B"),
        ("c", 3, 3, approx(0.97), "B"),
        ("d", 3, 4, 1, "C"),
        ("e", 0, 5, 1, "C"),
    ]


def test_bestsellers_rank_by_net_revenue_then_product_id(ask):
    assert (
        ask(
            "category_bestsellers",
            products=table("product_id,category", [(key, "pans") for key in "abcd"]),
            orders="order_id\no",
            order_items="""order_item_id,order_id,product_id,unit_price
            1,o,a,9
            2,o,b,5
            3,o,c,5
            4,o,d,6""",
            returns="order_item_id,refunded_amount\n1,3\n1,3",
        )
        == [
            (JAN, "pans", 1, "d", 1, 6),
            (JAN, "pans", 2, "b", 1, 5),
            (JAN, "pans", 3, "c", 1, 5),
        ]
    )


def test_price_history_starts_new_interval_when_price_reverts(ask):
    prices = [(0, 5), (0, 4), (3, 5), (4, 6), (9, 5)]
    assert ask(
        "product_price_history",
        **make_sales_csv(*(("c", date_at_offset(n), p) for n, p in prices)),
    ) == [
        ("p", date_at_offset(0), date_at_offset(4), 5, 3),
        ("p", date_at_offset(4), date_at_offset(9), 6, 1),
        ("p", date_at_offset(9), None, 5, 1),
    ]


def test_median_return_delay_is_exact_and_includes_negative_delays(ask):
    returns = [
        ("l0", "damaged", date_at_offset(-1), 1),
        ("l0", "damaged", date_at_offset(4), 2),
        ("l0", "quality", date_at_offset(7), 4),
    ]
    assert ask(
        "return_reasons",
        products=ONE_PRODUCT,
        **make_sales_csv(("c", JAN, 9)),
        returns=table("order_item_id,reason,returned_at,refunded_amount", returns),
    ) == [
        ("pans", "damaged", 2, 1, 3, approx(2 / 3), 1.5),
        ("pans", "quality", 1, 1, 4, approx(1 / 3), 7),
    ]


def test_lifetime_value_includes_months_without_sales(ask):
    assert ask(
        "cohort_lifetime_value",
        customers="customer_id\nc\nd",
        **make_sales_csv(
            ("c", JAN, 10),
            ("d", date_at_offset(30), 4),
            ("c", MAR, 8),
            ("unknown", APR, 1),
        ),
        returns="order_item_id,returned_at,refunded_amount\nl0,2024-06-01,3",
    ) == [
        (JAN, "organic", 0, 2, 11, 11, 5.5),
        (JAN, "organic", 1, 2, 0, 11, 5.5),
        (JAN, "organic", 2, 2, 8, 19, 9.5),
    ]


def test_growth_accounting_distinguishes_retained_from_reactivated_buyers(ask):
    orders = [("c", JAN), ("c", JAN), ("d", JAN), ("c", FEB), ("d", APR), ("e", APR)]
    assert ask(
        "buyer_growth_accounting", orders=table("customer_id,ordered_at", orders)
    ) == [
        (JAN, 2, 2, 0, 0, 0),
        (FEB, 1, 0, 1, 0, 1),
        (MAR, 0, 0, 0, 0, 1),
        (APR, 2, 1, 0, 1, 0),
    ]


def test_rolling_active_buyers_expire_at_each_window_boundary(ask):
    orders = table(
        "customer_id,ordered_at",
        [("c", date_at_offset(0)), ("c", date_at_offset(0)), ("d", date_at_offset(90))],
    )
    rows = ask("rolling_active_buyers", orders=orders)
    assert [rows[n][1:] for n in (0, 6, 7, 29, 30, 89, 90)] == [
        (1, 1, 1, 1),
        (0, 1, 1, 1),
        (0, 0, 1, 1),
        (0, 0, 1, 1),
        (0, 0, 0, 1),
        (0, 0, 0, 1),
        (1, 1, 1, 1),
    ]


def test_repurchase_lapse_threshold_is_90_days_inclusive(ask):
    order_days = [("c", 0), ("c", 89), ("c", 89), ("d", 0), ("d", 90), ("once", 5)]
    orders = table(
        "customer_id,ordered_at",
        [(buyer, date_at_offset(n)) for buyer, n in order_days],
    )
    assert ask("repurchase_intervals", orders=orders) == [
        (2, 2, 89.5, 89, 90, 1),
        (3, 1, 0, 0, 0, 0),
    ]


def test_second_purchase_survival_censors_buyers_at_end_of_observation(ask):
    order_days = [("a", 0), ("a", 2), ("b", 0), ("b", 10), ("c", 8), ("d", 0)]
    assert ask(
        "second_purchase_survival",
        customers="customer_id\na\nb\nc\nd",
        orders=table(
            "customer_id,ordered_at",
            [(buyer, date_at_offset(n)) for buyer, n in order_days],
        ),
    ) == [("organic", 2, 4, 1, approx(0.75)), ("organic", 10, 2, 1, approx(0.375))]


def test_registration_funnel_counts_orders_from_day_0_to_89(ask):
    completed, cancelled = "completed", "cancelled"
    orders = [
        ("a", 0, completed),
        ("a", 89, completed),
        ("b", 89, completed),
        ("b", 90, completed),
        ("c", 1, cancelled),
        ("d", -1, completed),
    ]
    assert ask(
        "registration_funnel",
        customers="customer_id\na\nb\nc\nd",
        orders=table(
            "customer_id,ordered_at,status",
            [(c, date_at_offset(n), s) for c, n, s in orders],
        ),
    ) == [(JAN, "organic", 4, 3, 2, 1)]


def test_customer_profile_avoids_join_fan_out(ask):
    assert (
        ask(
            "customer_profile",
            customers="customer_id\nc\nidle",
            products="product_id,category\np,pans\nr,rugs",
            orders="""order_id,customer_id,ordered_at,status
            a,c,2024-01-01,completed
            b,c,2024-02-01,cancelled""",
            order_items="""order_item_id,order_id,product_id,unit_price
            1,a,r,5
            2,a,p,5
            3,a,x,9
            4,b,r,7""",
            payments="order_id,amount\na,10\na,9\nb,7",
            returns="order_item_id,refunded_amount\n1,1\n1,2\n4,7",
        )
        == [
            ("c", "organic", 2, 1, JAN, JAN, 19, 3, 26, "pans"),
            ("idle", "organic", 0, 0, None, None, 0, 0, 0, None),
        ]
    )


def test_cities_ignore_case_and_surrounding_spaces(ask):
    assert (
        ask(
            "delivery_performance",
            customers="""customer_id,city,acquisition_channel
            c, ЁЛКИ ,email
            d,ёлки,email
            e,Avon,email""",
            orders="order_id,delivery_days,customer_id\n1,1,c\n2,4,d\n3,,d\n4,,e",
            order_items="order_item_id,order_id\nl,1\nm,1",
            returns="order_item_id\nl\nm",
        )
        == [("avon", 1, 0, 0, None, None, None), ("ёлки", 3, 2, 1, 2.5, 1, 4)]
    )


def test_order_history_breaks_timestamp_ties_by_order_id(ask):
    assert (
        ask(
            "customer_order_history",
            orders="""order_id,customer_id,ordered_at,status
            a,c,2024-01-02,completed
            c,c,2024-01-01,cancelled
            b,c,2024-01-01,completed""",
        )
        == [
            ("a", "c", datetime(2024, 1, 2), "completed", 3, NEW_YEAR, 1),
            ("b", "c", NEW_YEAR, "completed", 1, None, 0),
            ("c", "c", NEW_YEAR, "cancelled", 2, NEW_YEAR, 1),
        ]
    )


def test_drift_compares_categorical_frequencies_and_numeric_cdfs(spark, tmp_path):
    stored_rows = shops.parse_csv_rows(
        "orders",
        "delivery_days,status\n1,completed\n3,completed\n,completed\n3,cancelled",
    )
    incoming_rows = [
        (1, "a", "c", "2024-01-01", "completed", "9", None),
        (2, "a", "c", "2024-01-01", "cancelled", "2", None),
        (3, "b", "c", "2024-01-01", "lost", "2", None),
    ]
    data_dir = shops.write_data_folder(
        tmp_path, {"orders": stored_rows}, {"orders": incoming_rows}
    )
    drift = {
        row[:2]: row[2:]
        for row in collect_tuples(QUERIES["delivery_drift"](spark, data_dir))
    }
    assert drift.pop(("orders", "status")) == (4, 1, 0, 0, approx(0.75))
    assert drift.pop(("orders", "delivery_days")) == (3, 1, 1, 0, approx(2 / 3))
    assert list(drift.values()) == [(0, 0, 0, 0, None)] * 11
