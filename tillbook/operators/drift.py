"""Distribution drift between a delivery and the store, to catch bad feeds that pass validation."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, when

from tillbook.model import TABLES, Field, Table
from tillbook.operators.cleaning import get_latest_records
from tillbook.operators.ordering import rank_large_groups
from tillbook.session import materialize

CATEGORICAL_COLUMNS = (
    "acquisition_channel",
    "category",
    "status",
    "payment_method",
    "reason",
)
COLUMN_KEYS = ["table_name", "column_name"]
SIDES = ("stored", "delivered")


def delivery_drift(
    store: Mapping[str, DataFrame], delivery: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute value counts, null counts and exact ``distance`` per categorical or numeric column.

    The delivery is deduplicated to its latest records before it is compared with the store.
    Categorical columns use total variation distance (half the sum of absolute differences in
    proportions). Numeric columns use the Kolmogorov-Smirnov statistic (the maximum difference
    between the empirical CDFs). The distance is null if either side has no non-null values.
    """
    tables = TABLES.values()
    unpivoted_dfs = [_unpivot_columns(store[t.name], t, "stored") for t in tables]
    unpivoted_dfs += [
        _unpivot_columns(get_latest_records(delivery[t.name], t), t, "delivered")
        for t in tables
    ]
    # Add a placeholder row, counted on neither side, so empty tables still appear in the report.
    spark = unpivoted_dfs[0].sparkSession
    unpivoted_dfs += [
        _unpivot_columns(
            spark.range(1).selectExpr(*(f"NULL {c}" for c in t.columns)), t
        )
        for t in tables
    ]
    value_counts = materialize(
        reduce(DataFrame.union, unpivoted_dfs)
        .groupBy(*COLUMN_KEYS, "label", "number")
        .agg(*(count_if(col("side") == side).alias(side) for side in SIDES))
    )
    is_null = "label IS NULL AND number IS NULL"
    column_counts = value_counts.groupBy(*COLUMN_KEYS).agg(
        *(expr(f"sum(IF({is_null}, 0, {side})) AS {side}_values") for side in SIDES),
        *(expr(f"sum(IF({is_null}, {side}, 0)) AS {side}_nulls") for side in SIDES),
    )

    def scaled_diff_sql(prefix: str) -> str:
        """Build SQL for the difference in proportions, scaled by both totals to stay an integer."""
        stored, delivered = (f"CAST({prefix}{side} AS decimal(18))" for side in SIDES)
        return f"abs({stored} * total_delivered - {delivered} * total_stored)"

    scaled_distances = (
        rank_large_groups(
            value_counts.where(f"NOT ({is_null})"),
            COLUMN_KEYS,
            ["number", "label"],
            sums=SIDES,
        )
        .groupBy(*COLUMN_KEYS)
        .agg(
            when(
                col("column_name").isin(*CATEGORICAL_COLUMNS),
                expr(f"double(sum({scaled_diff_sql('')})) / 2"),
            )
            .otherwise(expr(f"double(max({scaled_diff_sql('running_')}))"))
            .alias("gap")
        )
    )
    distance = "try_divide(gap, double(stored_values) * delivered_values) AS distance"
    return column_counts.join(scaled_distances, COLUMN_KEYS, "left").selectExpr(
        *column_counts.columns, distance
    )


def _unpivot_columns(df: DataFrame, table: Table, side: str = "neither") -> DataFrame:
    def stack_args_sql(field: Field) -> str:
        label, number = (
            (field.name, "NULL")
            if field.name in CATEGORICAL_COLUMNS
            else ("NULL", field.name)
        )
        return f"'{field.name}', string({label}), CAST({number} AS decimal(14,4))"

    drift_fields = [
        f
        for f in table.fields
        if f.name in CATEGORICAL_COLUMNS or f.type not in ("string", "timestamp")
    ]
    return df.selectExpr(
        f"'{table.name}' AS table_name",
        f"'{side}' AS side",
        f"stack({len(drift_fields)}, {', '.join(map(stack_args_sql, drift_fields))}) AS (column_name, label, number)",
    )
