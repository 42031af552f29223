"""Revenue breakdowns, trends and anomaly detection."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    get,
    grouping_id,
    lag,
    min_by,
    size,
    sort_array,
    struct,
    transform,
    trunc,
    weekday,
    when,
    year,
    zeroifnull,
)

from tillbook.functions.dates import in_months, utc_date, utc_month
from tillbook.functions.labels import normalize_promo_code
from tillbook.functions.money import MONEY_TYPE, EXACT_DECIMAL_TYPE, fraction
from tillbook.operators.cohorts import buyer_type, first_purchases
from tillbook.operators.lookups import join_lookup, with_keys
from tillbook.operators.ordering import rank_large_groups
from tillbook.operators.sales import (
    get_product_categories,
    get_customer_channels,
    get_completed_orders,
    is_completed,
    add_net_revenue,
    union_sales_and_refunds,
    sales_lines,
    sum_columns,
    with_category,
)
from tillbook.operators.series import fill_calendar
from tillbook.session import materialize


def wide_sales(
    customers: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    returns: DataFrame,
    month: date | None = None,
) -> DataFrame:
    """Build a denormalized table of completed order lines that dashboards can query without joins.

    Lines with an unknown product or customer are kept. If ``month`` is given, the inputs are first
    filtered to the rows that month's orders need; first purchases still use the full history.
    """
    completed_orders = get_completed_orders(orders)
    if month is not None:
        completed_orders = materialize(
            completed_orders.where(in_months("ordered_at", [month]))
        )
        items = materialize(with_keys(items, completed_orders, "order_id"))
        returns = with_keys(returns, items, "order_item_id")
        orders, customers = (
            with_keys(df, completed_orders, "customer_id") for df in (orders, customers)
        )
    buyers = materialize(
        first_purchases(orders).join(
            get_customer_channels(customers), "customer_id", "left"
        )
    )
    enriched_orders = (
        join_lookup(completed_orders, buyers, "customer_id", "order_id")
        .withColumn("month", utc_month("ordered_at"))
        .withColumn("buyer_type", buyer_type(col("month"), col("cohort_month")))
    )
    product_lookup = products.select("product_id", "category", "unit_cost")
    return (
        add_net_revenue(
            join_lookup(items, product_lookup, "product_id", "order_item_id", "left"),
            returns,
        )
        .join(enriched_orders, "order_id")
        .select(
            "order_item_id",
            "order_id",
            "customer_id",
            "product_id",
            "month",
            "category",
            "acquisition_channel",
            "buyer_type",
            "quantity",
            col("revenue").cast(EXACT_DECIMAL_TYPE),
            col("refunds").cast(MONEY_TYPE),
            (col("quantity") * col("unit_cost")).cast(MONEY_TYPE).alias("cost"),
        )
    )


def revenue_cube(
    customers: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    returns: DataFrame,
) -> DataFrame:
    """Build a cube of exact order counts, buyer counts and revenue by month, category and channel.

    A plain cube with two distinct counts shuffles 24 copies of each line. Instead, one row is
    flagged to represent its order or buyer in each subtotal that would double count them. This
    makes the distinct counts additive, so the cube only expands the finest-grain aggregates.
    """
    revenue_columns = ("gross_revenue", "net_revenue")
    dimensions = ("month", "category", "acquisition_channel")
    lines = union_sales_and_refunds(with_category(items, products), returns, "category")
    buyer_cells = _aggregate_buyer_cells(customers, orders, lines)
    base_cells = buyer_cells.groupBy(*dimensions).agg(
        *sum_columns("orders", "whole_orders", *revenue_columns),
        count("*").alias("cell_buyers"),
        count_if("leads_month").alias("month_buyers"),
        count_if("leads_category").alias("category_buyers"),
        count_if(col("leads_month") & col("in_first_month")).alias("all_buyers"),
    )
    # An order has one month and a buyer has one channel, so summing over those never double counts.
    return (
        base_cells.cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("grain"),
            *sum_columns(*base_cells.columns[len(dimensions) :]),
        )
        .selectExpr(
            "grain",
            "coalesce(date_format(month, 'yyyy-MM'), 'ALL') AS month_label",
            "coalesce(category, 'ALL') AS category",
            "coalesce(acquisition_channel, 'ALL') AS acquisition_channel",
            "IF(category IS NULL, whole_orders, orders) AS order_count",
            """CASE WHEN month IS NULL AND category IS NULL THEN all_buyers
                    WHEN month IS NULL THEN category_buyers
                    WHEN category IS NULL THEN month_buyers
                    ELSE cell_buyers END AS buyers""",
            *revenue_columns,
        )
    )


def _aggregate_buyer_cells(
    customers: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Aggregate by buyer, month and category, flagging the rows to count in each subtotal."""

    def is_first(column: str, *partition_keys: str) -> Column:
        return col(column) == F.min(column).over(Window.partitionBy(*partition_keys))

    return (
        lines.groupBy("order_id", "category")
        .agg(F.sum("revenue").alias("gross_revenue"), *sum_columns("net_revenue"))
        .join(get_completed_orders(orders), "order_id")
        .withColumn("stands_for_order", is_first("category", "order_id"))
        .groupBy("customer_id", utc_month("ordered_at").alias("month"), "category")
        .agg(
            count("*").alias("orders"),
            count_if("stands_for_order").alias("whole_orders"),
            *sum_columns("gross_revenue", "net_revenue"),
        )
        .join(get_customer_channels(customers), "customer_id")
        .withColumns(
            {
                "leads_month": is_first("category", "customer_id", "month"),
                "leads_category": is_first("month", "customer_id", "category"),
                "in_first_month": is_first("month", "customer_id"),
            }
        )
    )


def daily_revenue_trend(order_revenue: DataFrame) -> DataFrame:
    """Compute gap-filled daily revenue with rolling sums, month to date and a 52-week lag."""
    daily_revenue = order_revenue.groupBy(
        utc_date("ordered_at").alias("sales_date")
    ).agg(count("*").alias("order_count"), *sum_columns("revenue"))
    date_window = Window.orderBy("sales_date")
    month_window = Window.partitionBy(trunc("sales_date", "month")).orderBy(
        "sales_date"
    )
    return fill_calendar(daily_revenue, "sales_date", "day").withColumns(
        {
            "revenue_7d": F.sum("revenue").over(date_window.rowsBetween(-6, 0)),
            "revenue_28d": F.sum("revenue").over(date_window.rowsBetween(-27, 0)),
            "month_to_date": F.sum("revenue").over(month_window),
            "revenue_year_ago": lag("revenue", 52 * 7).over(date_window),
        }
    )


def revenue_anomalies(
    daily_category_sales: DataFrame, weeks: int = 8, mad_threshold: int = 5
) -> DataFrame:
    """Return the days on which a category's revenue is an outlier for that weekday.

    An outlier is more than ``mad_threshold`` median absolute deviations (MAD) from the median of
    the same weekday over the previous ``weeks`` weeks. Medians stop one spike from masking the
    next. They are represented as the sum of the two middle values, which keeps the comparison in
    exact decimals.
    """

    def median_x2(values: Column) -> Column:
        sorted_values = sort_array(values)
        return get(sorted_values, (weeks - 1) // 2) + get(sorted_values, weeks // 2)

    daily_revenue = materialize(
        daily_category_sales.select("category", "sales_date", "revenue")
    )
    min_date, max_date = (
        daily_revenue.agg(agg_fn("sales_date")).scalar() for agg_fn in (F.min, F.max)
    )
    weekday_window = Window.partitionBy("category", weekday("sales_date")).orderBy(
        "sales_date"
    )
    abs_deviations_x2 = transform(
        "history", lambda revenue: F.abs(revenue * 2 - col("expected_x2"))
    )
    return (
        fill_calendar(
            daily_revenue,
            "sales_date",
            "day",
            ["category"],
            since=min_date,
            until=max_date,
        )
        .withColumn(
            "history",
            collect_list("revenue").over(weekday_window.rowsBetween(-weeks, -1)),
        )
        .where(size("history") == weeks)
        .withColumn("expected_x2", median_x2(col("history")))
        .withColumn("spread_x4", median_x2(abs_deviations_x2))
        .withColumn("excess_x4", F.expr("4 * revenue - 2 * expected_x2"))
        .where(f"spread_x4 > 0 AND abs(excess_x4) > {mad_threshold} * spread_x4")
        .selectExpr(
            "category",
            "sales_date",
            "revenue",
            "double(expected_x2) / 2 AS expected",
            "double(spread_x4) / 4 AS spread",
            "IF(excess_x4 > 0, 'high', 'low') AS direction",
        )
    )


def revenue_bridge(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Split each category's month-over-month revenue change into volume, price, gains and losses.

    Products sold in both months contribute to the volume and price effects. Products sold in only
    one of them count as gained or lost revenue.
    """
    monthly_product_sales = (
        sales_lines(orders, items.where("quantity > 0"))
        .groupBy("product_id", utc_month("ordered_at").alias("month"))
        .agg(F.sum("quantity").alias("units"), *sum_columns("revenue"))
        .join(get_product_categories(products), "product_id")
    )
    # Emit each row twice: as its own month's current values and the next month's previous values.
    month_over_month = (
        monthly_product_sales.selectExpr(
            "product_id",
            "category",
            """stack(2, month, units, revenue, NULL, NULL,
                        add_months(month, 1), NULL, NULL, units, revenue)
               AS (month, units, revenue, previous_units, previous_revenue)""",
        )
        .groupBy("product_id", "category", "month")
        .agg(*sum_columns("units", "revenue", "previous_units", "previous_revenue"))
    )
    metric_exprs = {
        "previous_revenue": "previous_revenue",
        "revenue": "revenue",
        "volume_effect": "double((units - previous_units) * previous_revenue) / previous_units",
        "price_effect": "double(revenue * previous_units - previous_revenue * units)"
        " / previous_units",
        "gained_revenue": "IF(previous_units IS NULL, revenue, NULL)",
        "lost_revenue": "IF(units IS NULL, previous_revenue, NULL)",
    }
    bridge = materialize(
        month_over_month.groupBy("month", "category").agg(
            *(
                F.expr(f"coalesce(sum({expr}), 0) AS {name}")
                for name, expr in metric_exprs.items()
            )
        )
    )
    # Drop the first month (no prior month) and the last (created by the shift, past the data).
    min_month, max_month = (
        bridge.agg(agg_fn("month")).scalar() for agg_fn in (F.min, F.max)
    )
    return bridge.where((col("month") > min_month) & (col("month") < max_month))


def revenue_concentration(order_revenue: DataFrame) -> DataFrame:
    """Compute the yearly Gini coefficient of customer revenue and the top 1% and 10% shares."""
    sales_year = year(utc_date("ordered_at")).alias("sales_year")
    customer_revenue = materialize(
        order_revenue.groupBy(sales_year, "customer_id").agg(*sum_columns("revenue"))
    )
    total_revenue = F.sum("revenue")

    def top_share(num_quantiles: int) -> Column:
        return fraction(
            F.expr(
                f"sum(IF((group_size - position) * {num_quantiles} < group_size, revenue, 0))"
            ),
            total_revenue,
        )

    gini_numerator = F.expr("sum((2 * position - group_size - 1) * revenue)")
    return (
        rank_large_groups(customer_revenue, ["sales_year"], ["revenue", "customer_id"])
        .groupBy("sales_year")
        .agg(
            count("*").alias("buyers"),
            total_revenue.alias("revenue"),
            top_share(100).alias("top_1pct_share"),
            top_share(10).alias("top_10pct_share"),
            fraction(gini_numerator, count("*") * total_revenue).alias("gini"),
        )
    )


def promo_performance(
    orders: DataFrame, items: DataFrame, returns: DataFrame
) -> DataFrame:
    """Aggregate orders, first purchases, discounts, and gross and net revenue by promo code."""
    amount_columns = ("discount_given", "gross_revenue", "net_revenue")
    orders_with_code = orders.withColumn("code", normalize_promo_code())
    order_totals = (
        union_sales_and_refunds(items, returns)
        .groupBy("order_id")
        .agg(
            F.expr("sum(quantity * unit_price * discount_pct) AS discount_given"),
            F.sum("revenue").alias("gross_revenue"),
            *sum_columns("net_revenue"),
        )
    )
    first_orders = (
        get_completed_orders(orders_with_code, "code")
        .groupBy("customer_id")
        .agg(min_by("code", struct("ordered_at", "order_id")).alias("code"))
        .groupBy("code")
        .agg(count("*").alias("first_orders"))
    )
    return (
        orders_with_code.join(order_totals, "order_id", "left")
        .groupBy("code")
        .agg(
            count("*").alias("created_orders"),
            count_if(is_completed()).alias("completed_orders"),
            *(F.sum(when(is_completed(), col(c))).alias(c) for c in amount_columns),
        )
        .join(first_orders, "code", "left")
        .select(
            "code",
            "created_orders",
            "completed_orders",
            *(zeroifnull(c).alias(c) for c in ("first_orders", *amount_columns)),
        )
    )
