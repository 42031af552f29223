"""Cohort analysis of customer acquisition, retention and churn.

Completed orders are included whether or not they have lines. Orders are always aggregated to one
row per customer and day or month before a customer's history is sorted, so even the highest-volume
reseller has at most one row per day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_contains,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    first,
    lag,
    lead,
    least,
    lit,
    product,
    row_number,
    when,
    zeroifnull,
)

from tillbook.functions.dates import calendar_months_between, utc_date, utc_month
from tillbook.functions.money import fraction, percentage
from tillbook.operators.sales import (
    get_customer_channels,
    get_completed_orders,
    is_completed,
    union_sales_and_refunds,
    sum_columns,
)
from tillbook.operators.series import (
    fill_calendar,
    histogram_mean,
    histogram_percentile,
    with_cumulative_counts,
)
from tillbook.session import materialize

# A customer has lapsed after this many days without a completed order.
LAPSE_DAYS = 90


def buyer_type(month: Column, cohort_month: Column) -> Column:
    """Label a buyer ``new`` in the calendar month of their first purchase, else ``returning``."""
    return when(month == cohort_month, "new").otherwise("returning")


def get_purchase_days(orders: DataFrame) -> DataFrame:
    """Count completed orders per customer and ``day`` as ``order_count``."""
    return (
        get_completed_orders(orders)
        .groupBy("customer_id", utc_date("ordered_at").alias("day"))
        .agg(count("*").alias("order_count"))
    )


def first_purchases(orders: DataFrame) -> DataFrame:
    """Return the date and month of each buyer's first completed order."""
    first_ordered_at = F.min("ordered_at")
    return (
        get_completed_orders(orders)
        .groupBy("customer_id")
        .agg(
            utc_date(first_ordered_at).alias("first_order_date"),
            utc_month(first_ordered_at).alias("cohort_month"),
        )
    )


def cohort_activity(orders: DataFrame) -> DataFrame:
    """Return each buyer's active months as zero-based offsets from their cohort month."""
    return _get_active_months(orders).select(
        "customer_id",
        "cohort_month",
        calendar_months_between("month", "cohort_month").alias("month_number"),
    )


def cohort_retention(orders: DataFrame, max_month: int = 6) -> DataFrame:
    """Compute monthly retention for each first-purchase cohort, up to ``max_month``."""
    active_customers = col("active_customers")
    # Every cohort member is active in month 0, so the maximum active count is the cohort size.
    cohort_size = F.max(active_customers).over(Window.partitionBy("cohort_month"))
    return (
        cohort_activity(orders)
        .where(col("month_number") <= max_month)
        .groupBy("cohort_month", "month_number")
        .agg(count("*").alias("active_customers"))
        .withColumn("cohort_customers", cohort_size)
        .withColumn(
            "retention_pct", percentage(active_customers, col("cohort_customers"), 1)
        )
        .orderBy("cohort_month", "month_number")
    )


def cohort_lifetime_value(
    customers: DataFrame, orders: DataFrame, items: DataFrame, returns: DataFrame
) -> DataFrame:
    """Compute cumulative revenue net of refunds per customer, by cohort month and channel.

    Each cohort's series extends to the latest month in the data, including months with no orders.
    """
    cohort_keys = ["cohort_month", "acquisition_channel"]
    order_values = (
        union_sales_and_refunds(items, returns)
        .groupBy("order_id")
        .agg(*sum_columns("net_revenue"))
    )
    monthly_totals = materialize(
        get_completed_orders(orders)
        .join(order_values, "order_id", "left")
        .groupBy("customer_id", utc_month("ordered_at").alias("month"))
        .agg(zeroifnull(F.sum("net_revenue")).alias("net_revenue"))
        .join(get_customer_channels(customers), "customer_id")
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(*cohort_keys, "month")
        .agg(count("*").alias("buyers"), *sum_columns("net_revenue"))
    )
    cumulative_window = Window.partitionBy(*cohort_keys).orderBy("month")
    return (
        fill_calendar(
            monthly_totals,
            "month",
            "month",
            cohort_keys,
            until=monthly_totals.agg(F.max("month")).scalar(),
        )
        .select(
            *cohort_keys,
            calendar_months_between("month", "cohort_month").alias("month_number"),
            first("buyers").over(cumulative_window).alias("cohort_customers"),
            "net_revenue",
            F.sum("net_revenue").over(cumulative_window).alias("cumulative_revenue"),
        )
        .withColumn(
            "value_per_customer",
            fraction(col("cumulative_revenue"), col("cohort_customers")),
        )
    )


def buyer_growth_accounting(orders: DataFrame) -> DataFrame:
    """Count new, retained, reactivated and churned buyers month over month."""
    monthly_counts = (
        _get_active_months(orders)
        .groupBy("month")
        .agg(
            count("*").alias("active_buyers"),
            count_if(col("month") == col("cohort_month")).alias("new_buyers"),
            count_if("retained").alias("retained_buyers"),
        )
    )
    previous_active = lag("active_buyers", default=0).over(Window.orderBy("month"))
    return fill_calendar(monthly_counts, "month", "month").withColumns(
        {
            "reactivated_buyers": expr("active_buyers - new_buyers - retained_buyers"),
            "lost_buyers": previous_active - col("retained_buyers"),
        }
    )


def rolling_active_buyers(
    orders: DataFrame, window_sizes: Sequence[int] = (1, 7, 30, 90)
) -> DataFrame:
    """Count distinct buyers over trailing windows of ``window_sizes`` days, for every day.

    Each purchase day adds 1 to the count, then subtracts it when the window expires or on the
    customer's next purchase day, whichever comes first. A running sum of these deltas gives exact
    distinct counts without exploding each order into every window that contains it.
    """
    next_purchase_day = lead("day").over(
        Window.partitionBy("customer_id").orderBy("day")
    )
    gap_counts = (
        get_purchase_days(orders)
        .withColumn(
            "gap", least(datediff(next_purchase_day, "day"), lit(max(window_sizes)))
        )
        .groupBy("day", "gap")
        .count()
    )
    deltas_sql = ", ".join(
        f"{size}, day, count, {size}, date_add(day, least(gap, {size})), -count"
        for size in window_sizes
    )
    daily_deltas = (
        gap_counts.selectExpr(
            f"stack({2 * len(window_sizes)}, {deltas_sql}) AS (span, activity_date, change)"
        )
        .groupBy("activity_date")
        .agg(
            count_if(col("change") > 0).alias("entries"),
            *(
                expr(f"sum(IF(span = {n}, change, 0)) AS change_{n}")
                for n in window_sizes
            ),
        )
    )
    cumulative_window = Window.orderBy("activity_date")
    last_order_date = F.max(when(col("entries") > 0, col("activity_date")))
    return (
        fill_calendar(daily_deltas, "activity_date", "day")
        .select(
            "activity_date",
            *(
                F.sum(f"change_{n}").over(cumulative_window).alias(f"buyers_{n}d")
                for n in window_sizes
            ),
            last_order_date.over(Window.partitionBy()).alias("last_order_date"),
        )
        .where("activity_date <= last_order_date")
        .drop("last_order_date")
    )


def repurchase_intervals(orders: DataFrame, order_number_cap: int = 10) -> DataFrame:
    """Summarize the days between a customer's consecutive orders, by the later order's number.

    Order numbers at or above ``order_number_cap`` are grouped into one bucket.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    purchase_days = get_purchase_days(orders).select(
        (F.sum("order_count").over(customer_window) - col("order_count") + 1).alias(
            "opening"
        ),
        F.sum("order_count").over(customer_window).alias("closing"),
        datediff("day", lag("day").over(customer_window)).alias("waited"),
    )
    # A day's order numbers run from `opening` to `closing`. Only the first can have a nonzero gap.
    order_numbers_sql = f"sequence(least(opening, {order_number_cap}), least(closing, {order_number_cap}))"
    gaps = (
        purchase_days.withColumn("number", explode(expr(order_numbers_sql)))
        .selectExpr(
            "CAST(number AS int) AS order_number",
            "waited",
            "CAST(number <= opening AS bigint) AS openers",
            f"IF(number < {order_number_cap}, 1, closing - greatest(opening, number) + 1) AS placed",
        )
        .selectExpr(
            "order_number", "stack(2, waited, openers, 0, placed - openers) AS (gap, n)"
        )
        .where("order_number > 1 AND n > 0")
    )
    histogram = gaps.groupBy("order_number", "gap").agg(*sum_columns("n"))
    return (
        with_cumulative_counts(histogram, ["order_number"], "gap", "n")
        .groupBy("order_number")
        .agg(
            F.sum("n").alias("gap_count"),
            histogram_mean("gap", "n").alias("mean_days"),
            histogram_percentile("gap", 50).alias("p50_days"),
            histogram_percentile("gap", 90).alias("p90_days"),
            F.sum(when(col("gap") >= LAPSE_DAYS, col("n")).otherwise(0)).alias(
                "after_lapse"
            ),
        )
    )


def second_purchase_survival(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of days to second purchase for each channel.

    Buyers with one order are right-censored at the latest purchase date in the data, so recent
    buyers are not treated as churned.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    next_purchase_day = lead("day").over(customer_window)
    second_purchase_day = when(col("order_count") > 1, col("day")).otherwise(
        next_purchase_day
    )
    first_purchases = materialize(
        get_purchase_days(orders)
        .join(get_customer_channels(customers), "customer_id")
        .withColumns(
            {
                "visit": row_number().over(customer_window),
                "second_day": second_purchase_day,
                "last_day": F.max("day").over(Window.partitionBy("customer_id")),
            }
        )
        .where("visit = 1")
        .groupBy("acquisition_channel", "day", "second_day")
        .agg(count("*").alias("buyers"), F.max("last_day").alias("last_day"))
    )
    observation_end = coalesce(
        "second_day", first_purchases.agg(F.max("last_day")).scalar()
    )
    channel_window = Window.partitionBy("acquisition_channel")
    conditional_survival = 1 - col("repeats") / col("at_risk")
    return (
        first_purchases.withColumn("duration_days", datediff(observation_end, "day"))
        .groupBy("acquisition_channel", "duration_days")
        .agg(
            *sum_columns("buyers"),
            expr("sum(IF(second_day IS NULL, 0, buyers)) AS repeats"),
        )
        .withColumn(
            "at_risk",
            F.sum("buyers").over(channel_window.orderBy(desc("duration_days"))),
        )
        .where("repeats > 0")
        .select(
            "acquisition_channel",
            "duration_days",
            "at_risk",
            "repeats",
            product(conditional_survival)
            .over(channel_window.orderBy("duration_days"))
            .alias("survival"),
        )
    )


def registration_funnel(
    customers: DataFrame, orders: DataFrame, window_days: int = 90
) -> DataFrame:
    """Count accounts that order, purchase and repurchase, by registration month and channel.

    Only orders placed in an account's first ``window_days`` days are included.
    """
    daily_purchases = orders.groupBy(
        "customer_id", utc_date("ordered_at").alias("day")
    ).agg(count_if(is_completed()).alias("purchases"))
    in_window = datediff("day", utc_date("registered_at")).between(0, window_days - 1)
    # `purchases` is null unless the account placed an order of any status within the window.
    accounts = (
        customers.join(daily_purchases, "customer_id", "left")
        .groupBy("customer_id", "registered_at", "acquisition_channel")
        .agg(F.sum(when(in_window, col("purchases"))).alias("purchases"))
    )
    return accounts.groupBy(
        utc_month("registered_at").alias("registration_month"), "acquisition_channel"
    ).agg(
        count("*").alias("registered"),
        count("purchases").alias("ordered"),
        count_if(col("purchases") >= 1).alias("purchased"),
        count_if(col("purchases") >= 2).alias("repurchased"),
    )


def _get_active_months(orders: DataFrame) -> DataFrame:
    """Return one row per customer and active month.

    The collected set stays small because it has at most one entry per calendar month.
    """
    return (
        get_completed_orders(orders)
        .groupBy("customer_id")
        .agg(collect_set(utc_month("ordered_at")).alias("months"))
        .withColumn("cohort_month", array_min("months"))
        .withColumn("month", explode("months"))
        .withColumn("retained", array_contains("months", add_months("month", -1)))
        .drop("months")
    )
