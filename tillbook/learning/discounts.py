"""Linear regression of order line quantity on discount."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillbook.operators.sales import (
    get_product_categories,
    get_completed_orders,
    sum_columns,
)

BASIS_POINTS = 10_000


def discount_response(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Fit ``quantity = intercept + slope * discount_pct`` per category by least squares.

    The fit needs only six sums. They are pre-aggregated per product in integer arithmetic, so the
    result does not depend on row order and a constant discount is detected exactly.
    """
    moments = {
        "n": "1",
        "x": "x",
        "y": "y",
        "xx": "x * x",
        "xy": "x * y",
        "yy": "y * y",
    }
    return (
        items.join(get_completed_orders(orders), "order_id", "left_semi")
        .selectExpr(
            "product_id",
            f"bigint(discount_pct * {BASIS_POINTS}) AS x",
            "bigint(quantity) AS y",
        )
        .groupBy("product_id")
        .agg(
            *(
                expr(f"sum(CAST({term} AS decimal(19,0))) AS {n}")
                for n, term in moments.items()
            )
        )
        .join(get_product_categories(products), "product_id")
        .groupBy("category")
        .agg(*sum_columns(*moments))
        .selectExpr(
            "*",
            "double(n * xx - x * x) AS spread_x",
            "double(n * yy - y * y) AS spread_y",
            "double(n * xy - x * y) AS together",
        )
        .selectExpr(
            "category",
            "bigint(n) AS line_count",
            "(y - try_divide(together, spread_x) * x) / n AS intercept",
            f"try_divide(together, spread_x) * {BASIS_POINTS} AS slope",
            "try_divide(together * together, spread_x * spread_y) AS r_squared",
        )
    )
