"""Normalization of free-text labels for comparison."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, lower, upper

# Leading and trailing whitespace typically introduced by copy and paste.
TRIM_CHARS = " \N{NO-BREAK SPACE}"


def normalize_promo_code() -> Column:
    """Trim and uppercase an order's promo code, replacing null with an empty string."""
    return coalesce(upper(btrim("promo_code", lit(TRIM_CHARS))), lit(""))


def normalize_city() -> Column:
    """Trim and lowercase a customer's city."""
    return lower(btrim("city", lit(TRIM_CHARS)))
