"""Billing, payment and refund reports, and reconciliation between them.

Invoices show each line in cents, so this module rounds lines before summing them. The revenue
reports sum unrounded lines, so the two totals can differ by cents.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    when,
    zeroifnull,
)

from tillbook.functions.dates import (
    date_literal,
    microseconds_between,
    month_start,
    calendar_months_between,
    utc_date,
    utc_midnight,
    utc_month,
)
from tillbook.functions.money import MONEY_TYPE, fraction, line_revenue, round_to_cents
from tillbook.model import PAYMENT_METHODS
from tillbook.operators.ordering import add_running_columns
from tillbook.operators.sales import (
    get_customer_channels,
    get_completed_orders,
    is_completed,
    compute_order_totals,
    sum_columns,
)
from tillbook.operators.series import fill_calendar
from tillbook.session import materialize


def add_line_totals(items: DataFrame) -> DataFrame:
    """Return the invoiced ``line_total`` of each order line, rounded to cents."""
    return items.select(
        "order_item_id", "order_id", round_to_cents(line_revenue()).alias("line_total")
    )


def order_billing(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return the ``amount`` due on each completed order that has lines."""
    return _compute_invoice_totals(items).join(
        get_completed_orders(orders), "order_id", "left_semi"
    )


def refund_amount(refund_fraction: Column | Decimal) -> Column:
    """Return ``line_total`` times a decimal ``refund_fraction``, rounded to cents."""
    return round_to_cents(col("line_total") * refund_fraction)


def price_refunds(items: DataFrame, requests: DataFrame) -> DataFrame:
    """Add ``refunded_amount`` to requests for a decimal ``refund_fraction`` of an order line."""
    return requests.join(
        add_line_totals(items).drop("order_id"), "order_item_id"
    ).select(
        *requests.columns,
        refund_amount(col("refund_fraction")).alias("refunded_amount"),
    )


def refund_pricing(items: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute the full and half refund for each return, and classify the amount refunded."""
    refunded = col("refunded_amount")
    return (
        returns.join(add_line_totals(items), "order_item_id")
        .select(
            "return_id",
            "order_item_id",
            refunded,
            col("line_total").alias("full_refund"),
            refund_amount(Decimal("0.5")).alias("half_refund"),
        )
        .withColumn(
            "refund_kind",
            when(refunded == col("full_refund"), "full")
            .when(refunded == col("half_refund"), "half")
            .otherwise("other"),
        )
    )


def payment_reconciliation(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Find orders whose payments differ from the amount due by at least a cent.

    The amount due is zero unless the order is completed.
    """
    payment_totals = payments.groupBy("order_id").agg(
        F.sum("amount").alias("paid"), count("*").alias("charges")
    )
    finding = (
        when(~is_completed(), "not_completed")
        .when(col("payment_count") == 0, "unpaid")
        .when(col("difference") < 0, "underpaid")
        .otherwise("overpaid")
    )
    return (
        orders.join(_compute_invoice_totals(items), "order_id", "left")
        .join(payment_totals, "order_id", "left")
        .select(
            "order_id",
            "status",
            zeroifnull(when(is_completed(), col("amount"))).alias("amount_due"),
            zeroifnull("paid").cast(MONEY_TYPE).alias("amount_paid"),
            zeroifnull("charges").alias("payment_count"),
        )
        .withColumn("difference", col("amount_paid") - col("amount_due"))
        .where("difference != 0")
        .withColumn("finding", finding)
        .drop("status")
    )


def duplicate_payments(payments: DataFrame, within_seconds: int = 300) -> DataFrame:
    """Find charges repeated with the same order, method and amount within ``within_seconds``."""
    charges = add_running_columns(
        payments.where("amount > 0"),
        keys=["order_id", "payment_method", "amount"],
        order=["paid_at", "payment_id"],
        previous=["payment_id", "paid_at"],
    )
    return charges.select(
        "payment_id",
        "order_id",
        "amount",
        "paid_at",
        "previous_payment_id",
        microseconds_between("paid_at", "previous_paid_at").alias("gap_microseconds"),
    ).where(col("gap_microseconds") <= within_seconds * 1_000_000)


def refund_audit(orders: DataFrame, items: DataFrame, returns: DataFrame) -> DataFrame:
    """Find returns that over-refund a line, predate their order or are on a non-completed order."""
    # Materialize first so the join gets its own shuffle, where a skewed key can be split.
    refunds = materialize(
        add_running_columns(
            returns.drop("reason"),
            keys=["order_item_id"],
            order=["returned_at", "return_id"],
            sums=["refunded_amount"],
        )
    )
    cumulative_refunds = col("running_refunded_amount")
    return (
        refunds.join(add_line_totals(items), "order_item_id")
        .join(orders, "order_id")
        .select(
            "return_id",
            "order_item_id",
            "customer_id",
            "line_total",
            cumulative_refunds.cast(MONEY_TYPE).alias("refunded_so_far"),
            (cumulative_refunds > col("line_total")).alias("over_refunded"),
            (col("returned_at") < col("ordered_at")).alias("before_order"),
            (~is_completed()).alias("not_completed"),
        )
        .where("over_refunded OR before_order OR not_completed")
    )


def daily_cash_ledger(payments: DataFrame, returns: DataFrame) -> DataFrame:
    """Return payments by method, refunds and the running balance for every day."""
    ledger_entries = payments.select(
        utc_date("paid_at").alias("ledger_date"), "payment_method", "amount"
    ).unionByName(
        returns.select(utc_date("returned_at").alias("ledger_date"), "refunded_amount"),
        allowMissingColumns=True,
    )
    amount_columns = {
        f"paid_{method}": when(col("payment_method") == method, col("amount"))
        for method in PAYMENT_METHODS
    } | {"paid_total": col("amount"), "refunded": col("refunded_amount")}
    daily_totals = ledger_entries.groupBy("ledger_date").agg(
        *(
            zeroifnull(F.sum(amount)).cast(MONEY_TYPE).alias(name)
            for name, amount in amount_columns.items()
        )
    )
    return (
        fill_calendar(daily_totals, "ledger_date", "day")
        .withColumn("net_cash", col("paid_total") - col("refunded"))
        .withColumn("balance", F.sum("net_cash").over(Window.orderBy("ledger_date")))
    )


def payment_funnel(
    customers: DataFrame, orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Count orders placed, completed, with a payment and paid in full, by month and channel.

    Each order is counted once, regardless of its number of payments. ``outstanding`` is the unpaid
    balance of completed orders; an overpayment on one order does not offset another.
    """
    payment_totals = payments.groupBy("order_id").agg(F.sum("amount").alias("paid"))
    balance_due = zeroifnull("amount") - zeroifnull("paid")
    has_payment = is_completed() & col("paid").isNotNull()
    metrics = {
        "placed": count("*"),
        "completed": count_if(is_completed()),
        "with_payment": count_if(has_payment),
        "paid_in_full": count_if(has_payment & (balance_due <= 0)),
        "outstanding": F.sum(
            when(is_completed() & (balance_due > 0), balance_due).otherwise(0)
        ),
    }
    return (
        orders.join(_compute_invoice_totals(items), "order_id", "left")
        .join(payment_totals, "order_id", "left")
        .groupBy("customer_id", utc_month("ordered_at").alias("month"))
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .join(get_customer_channels(customers), "customer_id")
        .groupBy("month", "acquisition_channel")
        .agg(*sum_columns(*metrics))
    )


def refund_reserve(
    orders: DataFrame, items: DataFrame, returns: DataFrame, as_of: date
) -> DataFrame:
    """Estimate the reserve for future refunds on each closed month's sales as of a date.

    Refunds are understated for recent months because returns lag sales. Older months provide the
    share of revenue refunded at each age, in calendar months. A month's ``reserve`` is its revenue
    times the sum of the refund rates for the ages it has not yet reached.
    """
    monthly_revenue, refunds = _aggregate_closed_months(
        orders, items, returns, month_start(as_of)
    )
    # In descending age order, cumulative revenue covers all months that have reached each age.
    age_desc_window = Window.orderBy(desc("age"))
    refund_rate = fraction(col("refunded"), F.sum("revenue").over(age_desc_window))
    remaining_rate = F.sum("share").over(
        age_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    rates_by_age = (
        monthly_revenue.unionByName(refunds, allowMissingColumns=True)
        .groupBy("age")
        .agg(*sum_columns("revenue", "refunded"))
        .withColumn("share", refund_rate)
        .select("age", zeroifnull(remaining_rate).alias("share_to_come"))
    )
    return (
        monthly_revenue.join(rates_by_age, "age")
        .join(refunds.groupBy("month").agg(*sum_columns("refunded")), "month", "left")
        .select(
            "month",
            "revenue",
            zeroifnull("refunded").cast(MONEY_TYPE).alias("refunded"),
            "share_to_come",
            (col("revenue") * col("share_to_come")).alias("reserve"),
        )
    )


def _aggregate_closed_months(
    orders: DataFrame, items: DataFrame, returns: DataFrame, open_month: date
) -> tuple[DataFrame, DataFrame]:
    """Return ``revenue`` and ``age`` per closed month, and ``refunded`` per month and age."""
    cutoff = utc_midnight(open_month)
    sales = (
        get_completed_orders(orders)
        .where(col("ordered_at") < cutoff)
        .select("order_id", utc_month("ordered_at").alias("month"))
    )
    monthly_revenue = (
        sales.join(compute_order_totals(items), "order_id")
        .groupBy("month")
        .agg(*sum_columns("revenue"))
        .withColumn(
            "age", calendar_months_between(date_literal(open_month), "month") - 1
        )
    )
    refunds = (
        returns.where(col("returned_at") < cutoff)
        .groupBy("order_item_id", utc_month("returned_at").alias("refund_month"))
        .agg(F.sum("refunded_amount").alias("refunded"))
        .join(items, "order_item_id")
        .join(sales, "order_id")
        .groupBy(
            "month",
            greatest(calendar_months_between("refund_month", "month"), lit(0)).alias(
                "age"
            ),
        )
        .agg(*sum_columns("refunded"))
    )
    return materialize(monthly_revenue), materialize(refunds)


def _compute_invoice_totals(items: DataFrame) -> DataFrame:
    return (
        add_line_totals(items)
        .groupBy("order_id")
        .agg(F.sum("line_total").alias("amount"))
    )
