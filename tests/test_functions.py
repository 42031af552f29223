"""Tests for exact arithmetic, UTC date functions and raw string parsing."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, expr, unix_seconds

from tests.shops import instant
from tests.support import collect_tuples
from tillbook.functions import dates, parsing
from tillbook.functions.money import ratio

AMOUNTS = st.decimals(-(10**18), 10**18, places=6) | st.decimals(-20, 20, places=2)


def evaluate(spark, values: list, expression) -> dict:
    """Evaluate an expression over column ``value`` and map each input to its result."""
    df = spark.createDataFrame(pa.table({"value": values}))
    return dict(
        zip(values, (result for (result,) in collect_tuples(df.select(expression))))
    )


def reference_ratio(
    numerator: Decimal, denominator: Decimal, scale: int
) -> Fraction | None:
    if denominator == 0:
        return None
    scaled = Fraction(numerator) / Fraction(denominator) * 10**scale
    return Fraction(int(scaled + Fraction(1 if scaled > 0 else -1, 2)), 10**scale)


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.tuples(AMOUNTS, AMOUNTS), min_size=40, max_size=40))
@example(
    [(Decimal("2.01"), 2), (Decimal("-2.01"), 2), (1, -8), (499_996, 10**7), (1, 0)]
)
def test_ratio_matches_exact_fractions(spark, pairs):
    schema = pa.schema({"n": pa.decimal128(38, 6), "d": pa.decimal128(38, 6)})
    df = spark.createDataFrame(
        pa.table([list(column) for column in zip(*pairs)], schema=schema)
    )
    actual = collect_tuples(
        df.select(*(ratio(df.n, df.d, scale) for scale in range(3)))
    )
    assert actual == [
        tuple(reference_ratio(n, d, scale) for scale in range(3)) for n, d in pairs
    ]


def test_date_month_and_hour_use_utc_including_before_epoch(spark):
    month_boundary = instant("2024-02-01T01:30:00+03:00")
    pre_epoch = instant("1969-12-31T23:59:59.999999")
    date_parts = array(
        dates.utc_date("value").cast("string"),
        dates.utc_month("value").cast("string"),
        unix_seconds(dates.utc_hour("value")).cast("string"),
    )
    assert evaluate(spark, [month_boundary, pre_epoch], date_parts) == {
        month_boundary: ["2024-01-31", "2024-01-01", "1706738400"],
        pre_epoch: ["1969-12-31", "1969-12-01", "-3600"],
    }


def test_month_start_crosses_years():
    assert dates.month_start(date(2026, 1, 31), -6) == date(2025, 7, 1)
    assert dates.month_start(date(2025, 12, 2), 1) == date(2026, 1, 1)


# The ``unreadable`` values are deliberately invalid and should parse to null.
@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            "timestamp",
            {
                "2024-02-29": datetime(2024, 2, 29),
                "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
                "2024-02-01T01:30:00+03:00": datetime(2024, 1, 31, 22, 30),
                "2024-02-01T01:30:00.123456Z": datetime(2024, 2, 1, 1, 30, 0, 123456),
                "2024-02-01T00:00:00.5-18:00": datetime(2024, 2, 1, 18, 0, 0, 500000),
                "1582-10-10": datetime(1582, 10, 10),
                "9999-12-31T23:59:59": datetime(9999, 12, 31, 23, 59, 59),
            },
            [
                "2023-02-29",
                "0000-01-01",
                "2024-1-1",
                "2024-01-01Z",
                "2024-01-01T10:00",
                "2024-01-01T24:00:00",
                "2024-01-01T23:59:60",
                "2024-01-01T00:00:00.1234567",
                "2024-01-01T00:00:00+18:01",
                "2024-01-01t00:00:00",
                " 2024-01-01",
                "2024-01-01\n",
                "now",
            ],
        ),
        (
            "int",
            {
                "3": 3,
                "3.0": 3,
                "+03.000": 3,
                "-0": 0,
                "-2147483648": -(2**31),
                "0" * 50 + "7": 7,
            },
            [
                "3.5",
                "3." + "0" * 50 + "1",
                "2147483648",
                "3.",
                ".0",
                "1e2",
                " 3",
                "3\n",
                "٣",
            ],
        ),
        (
            "decimal(10,2)",
            {
                "0.004": Decimal("0.00"),
                "-9.605": Decimal("-9.61"),
                "0.004" + "9" * 50: Decimal("0.00"),
                "99999999.994": Decimal("99999999.99"),
            },
            ["99999999.995", "9" * 60, "1,5", ".5", "1E1", "Infinity"],
        ),
        (
            "string",
            {value: value for value in ["none", "Na", "0", " ", "NA ", "007"]},
            [],
        ),
    ],
)
def test_parses_raw_strings(spark, data_type, readable, unreadable):
    expected = readable | dict.fromkeys([*unreadable, *parsing.MISSING_MARKERS, None])
    assert (
        evaluate(spark, list(expected), expr(parsing.parse_as_type("value", data_type)))
        == expected
    )
