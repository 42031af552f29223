"""Customer churn prediction and revenue forecasting.

Both models build labelled training data from historical snapshots. They compute each customer's
features as of earlier dates whose outcome was fully observed by the cutoff, train on those
snapshots, and then score the customers as of the cutoff itself.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, greatest, lit

from tillbook.functions.dates import days_until, utc_midnight
from tillbook.learning.regression import fit_count, fit_probability
from tillbook.operators.cohorts import LAPSE_DAYS
from tillbook.operators.sales import get_completed_orders
from tillbook.session import materialize

YEAR_DAYS = 364
# Orders per day, smoothed by 30 days so that a single recent order does not inflate the rate.
ORDER_RATE_SQL = "frequency / (tenure_days + 30)"
BEHAVIOR_FEATURES = (
    "log1p(recency_days)",
    f"recency_days / (recency_days + {YEAR_DAYS})",
    f"log1p((recency_days - 1) * {ORDER_RATE_SQL})",
    f"log(tenure_days / (tenure_days + {YEAR_DAYS}))",
    "1 / frequency",
    "recent_orders / frequency",
)
# Order counts are overdispersed relative to a Poisson distribution, especially for resellers.
ORDER_VARIANCE_POWER = 1.5
# Prior weight, in orders, for shrinking a customer's average order value towards the global mean.
PRIOR_ORDERS = 5
# Number of recent orders at which a customer's recent revenue and the model have equal weight. The
# model is trained on households and fits resellers poorly, so their own history is more predictive.
CREDIBILITY_ORDERS = 50


def predict_lapses(
    orders: DataFrame, cutoff: date, days: int = LAPSE_DAYS
) -> DataFrame:
    """Predict each customer's probability of no completed order in the ``days`` from ``cutoff``."""
    snapshots = _build_snapshots(get_completed_orders(orders), cutoff, days)
    lapsed = col("future_orders") == 0
    features = (*BEHAVIOR_FEATURES, f"log({ORDER_RATE_SQL})")
    probability = fit_probability(snapshots.where("rewound > 0"), lapsed, features)
    return snapshots.where("rewound = 0").select(
        "customer_id",
        "recency_days",
        lapsed.alias("lapsed"),
        probability.alias("lapse_probability"),
    )


def forecast_customer_value(
    order_revenue: DataFrame, cutoff: date, days: int = 180
) -> DataFrame:
    """Forecast customer revenue for the ``days`` from ``cutoff`` as orders times order value."""
    snapshots = _build_snapshots(
        order_revenue,
        cutoff,
        days,
        "sum(IF(age > 0, revenue, 0)) AS monetary",
        f"sum(IF(age BETWEEN 1 AND {days}, revenue, 0)) AS previous_revenue",
        "sum(IF(age <= 0, revenue, 0)) AS actual_revenue",
    )
    baseline = expr(f"(recent_orders + {days} * {ORDER_RATE_SQL}) / 2")
    train_df = snapshots.where("rewound > 0")
    label = col("future_orders")
    expected_orders = fit_count(
        train_df, label, BEHAVIOR_FEATURES, baseline, ORDER_VARIANCE_POWER
    )
    current_df = snapshots.where("rewound = 0")
    global_aov = current_df.selectExpr(
        "double(sum(monetary)) / sum(frequency)"
    ).scalar()
    aov = (col("monetary") + global_aov * PRIOR_ORDERS) / (
        col("frequency") + PRIOR_ORDERS
    )
    credibility = col("recent_orders") / (col("recent_orders") + CREDIBILITY_ORDERS)
    blended = (
        credibility * col("previous_revenue")
        + (1 - credibility) * expected_orders * aov
    )
    return current_df.select(
        "customer_id",
        "previous_revenue",
        "actual_revenue",
        greatest(blended, lit(0.0)).alias("predicted_revenue"),
    )


def _build_snapshots(
    purchases: DataFrame, cutoff: date, days: int, *extra_aggs: str
) -> DataFrame:
    """Aggregate each customer's history and next ``days`` as of ``rewound`` days before the cutoff.

    Snapshots are taken at the cutoff, at the latest date with a fully observed outcome, and in the
    same season a year earlier. ``extra_aggs`` can reference ``age``, an order's age in days at the
    snapshot date, which is positive for past orders.
    """
    snapshot_offsets = sorted({0, days, max(days, YEAR_DAYS)})
    return materialize(
        purchases.where(col("ordered_at") < utc_midnight(cutoff + timedelta(days)))
        .withColumn("rewound", explode(lit(snapshot_offsets)))
        .withColumn("age", days_until(cutoff, "ordered_at") - col("rewound"))
        .where(col("age") > -days)
        .groupBy("rewound", "customer_id")
        .agg(
            expr("min(IF(age > 0, age, NULL)) AS recency_days"),
            expr("max(age) AS tenure_days"),
            expr("count_if(age > 0) AS frequency"),
            expr(f"count_if(age BETWEEN 1 AND {days}) AS recent_orders"),
            expr("count_if(age <= 0) AS future_orders"),
            *map(expr, extra_aggs),
        )
        .where("frequency > 0")
    )
