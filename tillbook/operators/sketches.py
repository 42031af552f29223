"""Approximate aggregations using fixed-size sketches, for when exact results don't justify a shuffle.

Customer IDs are hashed to 64 bits because the distinct-count sketches ignore empty strings.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from tillbook.functions.dates import utc_month
from tillbook.operators.ordering import rank_large_groups
from tillbook.operators.rfm import recency_score, rfm_measures
from tillbook.operators.sales import get_completed_orders, sum_columns, with_category
from tillbook.session import materialize

# 2^14 registers or samples give a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# Pre-aggregate global sketches into this many groups to avoid merging them all in one task.
MERGE_GROUPS = 64


def monthly_buyer_sketches(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute the exact ``line_count`` and a HyperLogLog buyer ``sketch`` per category and month."""
    return (
        _get_category_buyers(orders, items, products)
        .groupBy("category", utc_month("ordered_at").alias("month"))
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg("buyer", HLL_LG_CONFIG_K).alias("sketch"),
        )
    )


def buyers_rollup(monthly_sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct buyers per category by month, quarter and year."""
    stack_args = ", ".join(
        f"'{grain}', trunc(month, '{grain}')" for grain in ("month", "quarter", "year")
    )
    return (
        monthly_sketches.selectExpr(
            "*", f"stack(3, {stack_args}) AS (period_kind, period_start)"
        )
        .groupBy("category", "period_kind", "period_start")
        .agg(
            *sum_columns("line_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
        )
    )


def category_overlap(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Estimate the number of buyers in the union and intersection of each pair of categories.

    Sales are aggregated to one theta sketch per category. Only the sketches are joined, once per
    output row, which avoids generating category pairs for each customer.
    """
    sketches = materialize(
        _get_category_buyers(orders, items, products)
        .groupBy("category")
        .agg(theta_sketch_agg("buyer", HLL_LG_CONFIG_K).alias("sketch"))
    )
    ranked_df = rank_large_groups(sketches, [], ["category"])
    left_df = ranked_df.where("position < group_size").selectExpr(
        "category AS category_a",
        "sketch AS sketch_a",
        "explode(sequence(position + 1, group_size)) AS position",
    )
    right_df = ranked_df.selectExpr(
        "category AS category_b", "sketch AS sketch_b", "position"
    )
    union_count = theta_sketch_estimate(
        theta_union("sketch_a", "sketch_b", HLL_LG_CONFIG_K)
    )
    intersection_count = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    return left_df.join(right_df, "position").select(
        "category_a",
        "category_b",
        union_count.alias("either_buyers"),
        least(intersection_count, union_count).alias("shared_buyers"),
    )


def order_value_quantiles(
    order_revenue: DataFrame, percentiles: tuple[int, ...] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute approximate order value percentiles per month."""
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx(
        col("revenue").cast("double"), quantiles, QUANTILE_ACCURACY
    )
    percentile_map = map_from_arrays(lit(list(percentiles)), "estimates")
    return (
        order_revenue.groupBy(utc_month("ordered_at").alias("month"))
        .agg(count("*").alias("order_count"), estimates.alias("estimates"))
        .select(
            "month", "order_count", explode(percentile_map).alias("pct", "order_value")
        )
        .select("month", "pct", "order_count", "order_value")
    )


def rfm_scores_by_boundary(order_revenue: DataFrame, as_of: date) -> DataFrame:
    """Assign RFM scores using approximate quintile boundaries. Ties get the same score."""
    rfm_df = materialize(rfm_measures(order_revenue, as_of))
    measure_cols = ["recency_days", "frequency", "monetary"]
    quantiles = rfm_df.approxQuantile(
        measure_cols, [0.2, 0.4, 0.6, 0.8], 1 / QUANTILE_ACCURACY
    )
    boundaries = dict(zip(measure_cols, quantiles))

    def get_quintile(measure_col: str) -> Column:
        value = col(measure_col).cast("double")
        return sum(
            ((value > bound).cast("int") for bound in boundaries[measure_col]), lit(1)
        )

    return rfm_df.withColumns(
        {
            "r_score": recency_score(get_quintile("recency_days")),
            "f_score": get_quintile("frequency"),
            "m_score": get_quintile("monetary"),
        }
    )


def heavy_products(
    items: DataFrame, min_share: float = 0.003, error: float = 0.001
) -> DataFrame:
    """Find products that appear on at least ``min_share`` of all order lines, in a single scan.

    Products with a share below ``min_share - error`` are never returned. A frequent-items sketch
    with ``k`` counters has an error below ``3.5 / k`` of the total line count; ``k`` is chosen so
    that this bound is half of ``error``.
    """
    num_counters = math.ceil(7 / error)
    share_threshold = min_share - error / 2
    merge_sql = f"approx_top_k_combine(sketch, {num_counters})"
    return (
        items.withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            count("*").alias("total_lines"),
            expr(f"approx_top_k_accumulate(product_id, {num_counters}) AS sketch"),
        )
        # Group by a constant so empty input returns no rows; a global sketch merge would fail.
        .groupBy(lit(True))
        .agg(
            *sum_columns("total_lines"),
            expr(
                f"approx_top_k_estimate({merge_sql}, {math.ceil(1 / (min_share - error))}) AS top"
            ),
        )
        .selectExpr("inline(top) AS (product_id, estimated_lines)", "total_lines")
        .where(col("estimated_lines") >= col("total_lines") * share_threshold)
    )


def _get_category_buyers(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    return (
        with_category(items, products)
        .join(get_completed_orders(orders), "order_id")
        .select("category", "ordered_at", xxhash64("customer_id").alias("buyer"))
    )
