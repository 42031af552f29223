"""Estimate the effect of a first-order promo code on repeat purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_add, datediff, expr, struct, trunc

from tillbook.functions.dates import utc_date
from tillbook.functions.labels import normalize_promo_code
from tillbook.operators.cohorts import LAPSE_DAYS, get_purchase_days
from tillbook.operators.sales import get_customer_channels, get_completed_orders


def promo_uplift(
    customers: DataFrame, orders: DataFrame, items: DataFrame, days: int = LAPSE_DAYS
) -> DataFrame:
    """Estimate promo uplift in repeat purchases within ``days``, per channel and for ``ALL``.

    Promo codes are not randomly assigned, so customers are stratified by channel, first-purchase
    quarter and first-order size. Within-stratum differences are averaged, weighted by the number of
    promo customers. ``uplift`` is the increase in repeat purchase rate, ``extra_orders`` is the
    increase in orders per customer, and ``naive_uplift`` is the unadjusted difference. Promo
    customers in strata with no controls count towards the total but not as matched.

    The estimate is causal only if there are no other confounders.
    """
    agg_exprs = []
    for group, condition in (("promo", "promo"), ("other", "NOT promo")):
        agg_exprs += [
            f"count_if({condition}) AS {group}_n",
            f"count_if({condition} AND repeats > 0) AS {group}_back",
            f"sum(IF({condition}, repeats, 0)) AS {group}_orders",
        ]
    strata = (
        _get_first_time_buyers(customers, orders, items, days)
        .groupBy("acquisition_channel", trunc("first_day", "quarter"), "size_band")
        .agg(*map(expr, agg_exprs))
    )

    return (
        strata.withColumn("matched", expr("IF(other_n > 0, promo_n, 0)"))
        .rollup("acquisition_channel")
        .agg(
            *(expr(sql).alias(name) for name, sql in _build_uplift_aggregates().items())
        )
        .fillna({"acquisition_channel": "ALL"})
    )


def _build_uplift_aggregates() -> dict[str, str]:
    """Map each output column to its SQL aggregate over the customer strata."""

    def weighted_mean(metric: str) -> str:
        """Return SQL for the mean of a per-stratum metric, weighted by matched promo customers."""
        return (
            f"try_divide(sum(IF(matched > 0, matched * ({metric}), 0)), sum(matched))"
        )

    def rate_variance(group: str) -> str:
        """Return SQL for the repeat rate's variance, smoothed to avoid zeros in tiny strata."""
        rate = f"({group}_back + 0.5D) / ({group}_n + 1)"
        return f"{rate} * (1 - {rate}) / {group}_n"

    def overall_rate(group: str) -> str:
        return f"try_divide(sum({group}_back), sum({group}_n))"

    variance_sql = weighted_mean(
        f"matched * ({rate_variance('promo')} + {rate_variance('other')})"
    )
    return {
        "promo_customers": "sum(promo_n)",
        "matched_customers": "sum(matched)",
        "comparison_customers": "sum(IF(matched > 0, other_n, 0))",
        "promo_repeat_rate": weighted_mean("promo_back / promo_n"),
        "comparison_repeat_rate": weighted_mean("other_back / other_n"),
        "uplift": weighted_mean("promo_back / promo_n - other_back / other_n"),
        "standard_error": f"sqrt(try_divide({variance_sql}, sum(matched)))",
        "extra_orders": weighted_mean(
            "promo_orders / promo_n - other_orders / other_n"
        ),
        "naive_uplift": f"{overall_rate('promo')} - {overall_rate('other')}",
    }


def _get_first_time_buyers(
    customers: DataFrame, orders: DataFrame, items: DataFrame, days: int
) -> DataFrame:
    """Return the first order and ``repeats`` of known customers observed for the full ``days``."""
    sales = get_completed_orders(orders, "promo_code")
    order_struct = struct(
        "ordered_at", "order_id", (normalize_promo_code() != "").alias("promo")
    )
    last_day = sales.agg(utc_date(F.max("ordered_at"))).scalar()
    # Use the pre-discount order value, because the discount is an effect of the promo code.
    order_sizes = items.groupBy("order_id").agg(
        expr("floor(ln(greatest(sum(quantity * unit_price), 1))) AS size_band")
    )
    return (
        sales.groupBy("customer_id")
        .agg(F.min(order_struct).alias("first"))
        .select(
            "customer_id", "first.*", utc_date("first.ordered_at").alias("first_day")
        )
        .where(date_add("first_day", days - 1) <= last_day)
        .join(get_customer_channels(customers), "customer_id")
        .join(get_purchase_days(orders), "customer_id")
        .where(datediff("day", "first_day") < days)
        .groupBy("customer_id", "acquisition_channel", "order_id", "promo", "first_day")
        .agg((F.sum("order_count") - 1).alias("repeats"))
        .join(order_sizes, "order_id", "left")
    )
