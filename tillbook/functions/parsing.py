"""Parsing of raw input strings: missing-value markers, timestamps and numbers.

Parsing is case-sensitive and does not trim. Spark's casts accept far more than the input format
allows (surrounding spaces, exponents, ``2024-1``), so each cast is guarded by a regex and returns
null for non-matching values.

The functions take a string column's name and return SQL for ``selectExpr`` or ``expr``. A load
applies them to 31 columns, which would take thousands of JVM calls if built as Column objects.
"""

from __future__ import annotations

from collections.abc import Iterable

# Null placeholders commonly written by spreadsheets and dataframe exports.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_NUMBER_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
_INTEGER_PATTERN = r"\A([+-]?[0-9]+)(\.0+)?\z"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"
_UTC_OFFSET_PATTERN = r"(Z|[+-]((0[0-9]|1[0-7]):[0-5][0-9]|18:00))"


def is_one_of(column: str, values: Iterable[str]) -> str:
    return f"({column} IN ({', '.join(map(repr, values))}))"


def is_missing(column: str) -> str:
    return f"({column} IS NULL OR {is_one_of(column, MISSING_MARKERS)})"


def is_number(column: str) -> str:
    """Match ASCII digits with an optional sign and an optional fractional part."""
    return f"({column} RLIKE r'{_NUMBER_PATTERN}')"


def as_text(column: str) -> str:
    """Replace missing-value markers with null, leaving other strings unchanged."""
    return f"IF({is_missing(column)}, NULL, {column})"


def as_timestamp(column: str) -> str:
    """Parse an ISO-8601 date or timestamp to microsecond precision, defaulting to UTC."""
    return rf"""try_cast(CASE
        WHEN {column} RLIKE r'\A{_DATE_PATTERN}{_TIME_PATTERN}{_UTC_OFFSET_PATTERN}\z' THEN {column}
        WHEN {column} RLIKE r'\A{_DATE_PATTERN}{_TIME_PATTERN}\z' THEN {column} || 'Z'
        WHEN {column} RLIKE r'\A{_DATE_PATTERN}\z' THEN {column} || 'T00:00:00Z'
    END AS timestamp)"""


def as_integer(column: str) -> str:
    """Parse a 32-bit integer without rounding: ``3.0`` becomes 3 and ``3.5`` becomes null."""
    return f"try_cast(regexp_extract({column}, r'{_INTEGER_PATTERN}', 1) AS int)"


def parse_decimal(column: str, decimal_type: str) -> str:
    """Parse a decimal, rounding to the type's scale; return null if the result overflows."""
    return f"IF({is_number(column)}, try_cast({column} AS {decimal_type}), NULL)"


def parse_as_type(column: str, data_type: str) -> str:
    """Parse a string column as one of the store's data types."""
    if data_type.startswith("decimal"):
        return parse_decimal(column, data_type)
    return {"string": as_text, "timestamp": as_timestamp, "int": as_integer}[data_type](
        column
    )
