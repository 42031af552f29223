"""Parse raw text into typed records, then validate and deduplicate them.

A record is *valid* if it passes all row-level rules. A key's *latest record* is its valid record
with the highest ``record_no``. These functions work on both streaming and batch DataFrames.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, max_by, struct, when

from tillbook.functions import parsing
from tillbook.model import CORRUPT_RECORD_COLUMN, ROW_RULES, Field, Table


def cast_and_validate(
    raw: DataFrame, table: Table, rules: Collection[str] = ROW_RULES
) -> DataFrame:
    """Cast columns to the table's schema and validate each record against ``rules``.

    Missing or malformed values become null. The ``original`` struct preserves the raw text, and
    ``broken_rules`` lists violations as ``column:rule,...``, or is null if there are none. Other
    columns pass through.
    """
    typed = raw.selectExpr(
        *(f"`{name}`" for name in raw.columns if name not in table.columns),
        *(
            f"{parsing.parse_as_type(field.name, field.type)} AS {field.name}"
            for field in table.fields
        ),
        f"struct({', '.join(table.columns)}) AS original",
    )
    violation_exprs = [
        f"IF({_rule_violation_sql(field, rule)}, '{field.name}:{rule}', NULL)"
        for field in table.fields
        for rule in ROW_RULES
        if rule in rules and rule in field.rules
    ]
    if CORRUPT_RECORD_COLUMN in raw.columns:
        violation_exprs.append(
            f"nvl2({CORRUPT_RECORD_COLUMN}, 'record:field_count', NULL)"
        )
    violations_sql = f"concat_ws(',', {', '.join(violation_exprs) or 'NULL'})"
    return typed.withColumn("broken_rules", expr(f"nullif({violations_sql}, '')"))


def cast_records(raw: DataFrame, table: Table) -> DataFrame:
    """Cast all rows to the table's schema and flag any with a ``malformed`` timestamp or number."""
    return (
        cast_and_validate(raw, table, ["type"])
        .withColumn("malformed", col("broken_rules").isNotNull())
        .drop("original", "broken_rules")
    )


def get_latest_records(raw: DataFrame, table: Table) -> DataFrame:
    """Return the latest valid record for each key, with typed columns and its ``record_no``.

    Uses an aggregation rather than a window, so a hot key with millions of rows is partially
    aggregated in each task before the shuffle.
    """
    valid_record_no = when(col("broken_rules").isNull(), col("record_no"))
    return (
        cast_and_validate(raw, table)
        .groupBy(table.key)
        .agg(
            max_by(struct(*table.columns[1:], "record_no"), valid_record_no).alias(
                "latest"
            )
        )
        .where("latest IS NOT NULL")
        .select(table.key, "latest.*")
    )


def normalize_nulls(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace missing-value markers with null and count the replacements in each row."""
    nulled_flags = (
        f"int({name} IS NOT NULL AND {parsing.is_missing(name)})" for name in columns
    )
    cleaned_columns = {name: expr(parsing.as_text(name)) for name in columns}
    return raw.withColumns(
        cleaned_columns | {"nulled_fields": expr(" + ".join(nulled_flags))}
    )


def parse_timestamps(raw: DataFrame, column: str) -> DataFrame:
    """Parse a timestamp column and label each record ``parsed``, ``missing`` or ``malformed``."""
    outcome = (
        when(col("parsed_at").isNotNull(), "parsed")
        .when(expr(parsing.is_missing("raw_text")), "missing")
        .otherwise("malformed")
    )
    return raw.selectExpr(
        "record_no",
        f"{column} AS raw_text",
        f"{parsing.as_timestamp(column)} AS parsed_at",
    ).withColumn("outcome", outcome)


def coerce_integers(raw: DataFrame, column: str) -> DataFrame:
    """Parse an integer column and report the ``outcome`` for each record.

    ``malformed`` means the value is numeric but not a valid 32-bit integer.
    """
    outcome = (
        when(col(column).isNotNull(), "parsed")
        .when(expr(parsing.is_missing("raw_text")), "missing")
        .when(expr(parsing.is_number("raw_text")), "malformed")
        .otherwise("not_numeric")
    )
    return raw.selectExpr(
        "record_no",
        f"{column} AS raw_text",
        f"{parsing.as_integer(column)} AS {column}",
    ).withColumn("outcome", outcome)


def _rule_violation_sql(field: Field, rule: str) -> str:
    """Build the SQL predicate for a violation of ``rule``. A value violates at most one rule."""
    typed_value = field.name
    raw_value = f"original.{field.name}"
    is_missing = parsing.is_missing(raw_value)
    must_parse = parsing.is_number(raw_value) if field.lenient else f"NOT {is_missing}"
    return {
        "type": f"{typed_value} IS NULL AND {must_parse}",
        "not_null": is_missing,
        "allowed_values": f"NOT {parsing.is_one_of(typed_value, field.allowed)}",
        "range": f"NOT ({typed_value} {field.bounds})",
    }[rule]
