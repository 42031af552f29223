"""Exact decimal arithmetic that avoids floating-point error in monetary amounts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, try_divide, try_mod

# Multiplying a price (scale 2) by a discount (scale 4) requires scale 6.
EXACT_DECIMAL_TYPE = "decimal(38,6)"
MONEY_TYPE = "decimal(38,2)"


def line_revenue() -> Column:
    """Return an order line's revenue after discount, unrounded."""
    return expr("quantity * unit_price * (1 - discount_pct)")


def round_to_cents(amount: Column | str) -> Column:
    """Round to two decimal places using HALF_UP (ties away from zero)."""
    return F.round(amount, 2).cast(MONEY_TYPE)


def ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide and round once using HALF_UP; return null if the denominator is zero.

    Spark implicitly rounds the quotient of two high-precision decimals to six places, so double
    rounding can turn 0.0499996 into 0.1. Truncating the quotient to ``scale + 1`` places is exact,
    and the extra digit alone determines the rounding.
    """
    scaled = numerator.cast(EXACT_DECIMAL_TYPE) * 10 ** (scale + 1)
    divisor = denominator.cast(EXACT_DECIMAL_TYPE)
    truncated = try_divide(scaled - try_mod(scaled, divisor), divisor).cast(
        "decimal(30,0)"
    )
    return F.round(truncated * Decimal(1).scaleb(-scale - 1), scale).cast(
        f"decimal(38,{scale})"
    )


def percentage(part: Column, total: Column, scale: int) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded like :func:`ratio`."""
    return ratio(part.cast(EXACT_DECIMAL_TYPE) * 100, total, scale)


def fraction(part: Column, total: Column) -> Column:
    """Divide as doubles to keep more than six decimal places; return null if ``total`` is zero."""
    return try_divide(part.cast("double"), total.cast("double"))
