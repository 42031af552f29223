"""Time series and histogram helpers for tables pre-aggregated to one row per period or value.

Window functions are safe on these tables because partition size depends on the date or value
range, not on the number of orders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lag,
    lead,
    sequence,
    when,
)


def fill_calendar(
    df: DataFrame,
    period: str,
    unit: str,
    keys: Sequence[str] = (),
    since: Column | None = None,
    until: Column | None = None,
) -> DataFrame:
    """Fill gaps in each time series with a row of zeros per missing ``day`` or ``month``.

    ``df`` must have one row per ``keys`` and date column ``period``; all other columns are measures.
    Each series spans its first to its last period, unless extended by ``since`` or ``until``.
    """
    window = Window.partitionBy(*keys).orderBy(period)
    step = expr(f"INTERVAL 1 {unit}")
    current = col(period)
    is_first_row = lag(period).over(window).isNull()
    ranges_df = df.withColumns(
        {
            "_from": (
                current
                if since is None
                else when(is_first_row, since).otherwise(current)
            ),
            "_to": coalesce(
                lead(period).over(window) - step, current if until is None else until
            ),
        }
    )
    measure_cols = [c for c in df.columns if c not in (*keys, period)]
    return ranges_df.withColumn(
        "_period", explode(sequence("_from", "_to", step))
    ).select(
        *keys,
        col("_period").alias(period),
        *(expr(f"IF(_period = {period}, {c}, 0)").alias(c) for c in measure_cols),
    )


def with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add cumulative (``at_or_below``) and total (``observations``) counts for exact percentiles.

    ``histogram`` must have one row per ``keys`` and ``value_col``. Null values are not counted.
    """
    non_null_count = when(col(value_col).isNotNull(), col(count_col))
    window = Window.partitionBy(*keys)
    return histogram.withColumns(
        {
            "at_or_below": F.sum(non_null_count).over(window.orderBy(value_col)),
            "observations": F.sum(non_null_count).over(window),
        }
    )


def histogram_percentile(value_col: str, percent: int) -> Column:
    """Return an aggregate expression for the nearest-rank percentile at ``percent`` (0-100)."""
    return F.min(
        when(expr(f"100 * at_or_below >= {percent} * observations"), col(value_col))
    )


def histogram_median(value_col: str) -> Column:
    """Return an aggregate expression for the median, averaging the middle two for even counts."""
    upper_median = F.min(when(expr("2 * at_or_below > observations"), col(value_col)))
    return (histogram_percentile(value_col, 50).cast("double") + upper_median) / 2


def histogram_mean(value_col: str, count_col: str) -> Column:
    """Return an aggregate expression for the mean, which is null if there are no observations."""
    return F.sum(col(value_col) * col(count_col)) / F.max("observations")
