"""Return probability per order line, using only information available at order time."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from tillbook.functions.dates import (
    SECONDS_PER_DAY,
    microseconds_between,
    utc_date,
    utc_midnight,
)
from tillbook.learning.regression import fit_probability
from tillbook.operators.lookups import join_lookup
from tillbook.operators.sales import (
    get_product_categories,
    get_completed_orders,
    sum_columns,
)
from tillbook.session import materialize

# Pseudo-counts added to both observed and expected returns, so that their ratio stays near 1 for a
# short history. Products vary more than customers and need less smoothing.
SMOOTHING_COUNTS = {"product": 3, "customer": 6}
# Prior weight, in order lines, for shrinking a category's return rate towards the global rate.
PRIOR_LINES = 100

# The baseline is the category rate times the product and customer observed-to-expected ratios.
# Each training line is excluded from its own ratios (leave-one-out) to prevent target leakage.
BASELINE_ESTIMATE_SQL = "category_rate" + "".join(
    f" * ({entity}_returned - returned + {prior}) / ({entity}_expected - expected + {prior})"
    for entity, prior in SMOOTHING_COUNTS.items()
)
FEATURES = ("discount_pct", "log1p(greatest(unit_price, 0))")


def predict_returns(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    returns: DataFrame,
    cutoff: date,
    until: date,
    days: int = 30,
) -> DataFrame:
    """Predict the probability of a return within ``days`` for lines ordered in ``[cutoff, until)``.

    The model is trained on lines whose return window had closed by the cutoff.
    """
    sales = get_completed_orders(orders).where(col("ordered_at") < utc_midnight(until))
    lines = materialize(
        items.join(
            _find_lines_returned_within(sales, items, returns, days),
            "order_item_id",
            "left",
        )
        .join(sales, "order_id")
        .select(
            "order_item_id",
            "customer_id",
            "product_id",
            "unit_price",
            "discount_pct",
            col("was_returned").isNotNull().alias("was_returned"),
            (col("ordered_at") < utc_midnight(cutoff - timedelta(days))).alias(
                "settled"
            ),
            (col("ordered_at") >= utc_midnight(cutoff)).alias("scored"),
        )
    )
    features_df = _with_return_history(lines, products)
    probability = fit_probability(
        features_df.where("settled"),
        col("was_returned"),
        FEATURES,
        odds=expr(BASELINE_ESTIMATE_SQL),
    )
    return features_df.where("scored").select(
        "order_item_id", "was_returned", probability.alias("return_probability")
    )


def _find_lines_returned_within(
    sales: DataFrame, items: DataFrame, returns: DataFrame, days: int
) -> DataFrame:
    """Find the lines returned between their order timestamp and ``days`` later.

    The window is at least a day long, so checking each day's first and last return is sufficient.
    """
    window_micros = days * SECONDS_PER_DAY * 1_000_000
    first_in_window, last_in_window = (
        microseconds_between(c, "ordered_at").between(0, window_micros)
        for c in ("first", "last")
    )
    return (
        returns.groupBy("order_item_id", utc_date("returned_at"))
        .agg(F.min("returned_at").alias("first"), F.max("returned_at").alias("last"))
        .join(items, "order_item_id")
        .join(sales, "order_id")
        .where(first_in_window | last_in_window)
        .select("order_item_id", lit(True).alias("was_returned"))
        .distinct()
    )


def _with_return_history(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add category, product and customer return statistics, computed from ``settled`` lines."""
    lines = lines.withColumn("returned", expr("int(settled AND was_returned)"))
    by_product = materialize(
        lines.groupBy("product_id")
        .agg(count_if("settled").alias("sold"), *sum_columns("returned"))
        .join(get_product_categories(products), "product_id")
    )
    global_rate = by_product.selectExpr(
        "(sum(returned) + 1) / (sum(sold) + 2)"
    ).scalar()
    smoothed_rate = (col("returned") + global_rate * PRIOR_LINES) / (
        col("sold") + PRIOR_LINES
    )
    by_category = by_product.groupBy("category").agg(*sum_columns("sold", "returned"))
    product_stats = by_product.join(
        by_category.select("category", smoothed_rate.alias("category_rate")), "category"
    ).selectExpr(
        "product_id",
        "category_rate",
        "returned AS product_returned",
        "sold * category_rate AS product_expected",
    )
    lines = materialize(
        join_lookup(lines, materialize(product_stats), "product_id", "order_item_id")
        .withColumn("expected", expr("IF(settled, category_rate, 0)"))
        .drop("product_id")
    )
    customer_stats = lines.groupBy("customer_id").agg(
        F.sum("returned").alias("customer_returned"),
        F.sum("expected").alias("customer_expected"),
    )
    return join_lookup(
        lines, materialize(customer_stats), "customer_id", "order_item_id"
    )
