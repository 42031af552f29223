"""Daily demand forecasts per category, for inventory planning."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    median,
    pmod,
    sequence,
    transform,
    try_divide,
    zeroifnull,
)

from tillbook.functions.dates import date_literal
from tillbook.functions.money import fraction
from tillbook.session import materialize

# Lookback windows for the category level and the store-wide weekday seasonality. Whole weeks keep
# weekday effects out of the level and weight each weekday equally in the seasonality.
LEVEL_WINDOW_DAYS = 4 * 7
SEASONALITY_WINDOW_DAYS = 52 * 7
BASELINE_WINDOW_DAYS = 5 * 7


def forecast_demand(
    daily_category_sales: DataFrame,
    cutoff: date,
    days: int = 28,
    sale_day_factor: float = 1.25,
) -> DataFrame:
    """Forecast daily units per category for the ``days`` starting at ``cutoff``.

    The forecast is the category's recent level times the store-wide weekday seasonality, which is
    far less noisy than a small category's own. The level ignores annual seasonality, so this suits
    horizons of weeks rather than months.

    To keep past promotions from inflating either component, daily totals are capped at
    ``sale_day_factor`` times the median for the same weekday in a five-week window. Pass
    ``math.inf`` to disable the cap.
    """
    day_offset = datediff("sales_date", date_literal(cutoff)).alias("day")
    daily_units = materialize(
        daily_category_sales.select("category", day_offset, "units")
    )
    history = _dampen_sale_peaks(daily_units.where("day < 0"), sale_day_factor)

    by_weekday = history.where(col("day") >= -SEASONALITY_WINDOW_DAYS).agg(
        array(
            *(expr(f"sum(IF(pmod(day, 7) = {n}, units, 0))") for n in range(7))
        ).alias("units"),
        F.sum("units").alias("week"),
    )
    shares = by_weekday.select(
        transform("units", lambda units: fraction(units, col("week")))
    )
    weekly_level = expr(
        f"double(sum(IF(day >= -{LEVEL_WINDOW_DAYS}, units, 0))) * 7 / {LEVEL_WINDOW_DAYS}"
    )
    return (
        history.groupBy("category")
        .agg(weekly_level.alias("level"))
        .withColumn("day", explode(sequence(lit(0), lit(days - 1))))
        .join(daily_units, ["category", "day"], "left")
        .select(
            "category",
            date_add(date_literal(cutoff), "day").alias("sales_date"),
            zeroifnull("units").alias("actual_units"),
            zeroifnull(col("level") * shares.scalar()[col("day") % 7]).alias(
                "forecast_units"
            ),
        )
    )


def _dampen_sale_peaks(history: DataFrame, cap_factor: float) -> DataFrame:
    """Scale down days whose store-wide sales exceed ``cap_factor`` times the weekday median."""
    units = greatest("units", lit(0))
    window = Window.partitionBy(
        pmod("day", lit(7)), floor(col("day") / BASELINE_WINDOW_DAYS)
    )
    cap_ratio = try_divide(median("sold").over(window) * cap_factor, "sold")
    # Cast the factor to decimal so that downstream sums do not depend on row order.
    scale_factors = (
        history.groupBy("day")
        .agg(F.sum(units).alias("sold"))
        .select("day", least(cap_ratio, lit(1)).cast("decimal(7,6)").alias("factor"))
    )
    return history.join(scale_factors, "day").withColumn("units", units * col("factor"))
