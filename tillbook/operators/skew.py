"""Skewed key detection using a single scan of the key columns and a minimal shuffle.

Rows are counted in a fixed number of hash buckets, so the result size is bounded regardless of key
cardinality. The few non-skewed keys that share a bucket with a hot key are also treated as skewed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

NUM_BUCKETS = 65_536
# A bucket is skewed if it exceeds SKEW_FACTOR times the mean bucket size and has enough rows to
# justify splitting.
SKEW_FACTOR = 4
MIN_SKEWED_ROWS = 10_000


def bucket_sql(keys: Sequence[str]) -> str:
    """Return the SQL expression for a row's hash bucket."""
    return f"pmod(xxhash64({', '.join(keys)}), {NUM_BUCKETS})"


def find_skewed_buckets(
    df: DataFrame, keys: Sequence[str], min_rows: int = MIN_SKEWED_ROWS
) -> dict[int, int]:
    """Map each skewed bucket to the number of splits needed to fit within the skew threshold."""
    # Group small buckets under null, since they are only needed for the total row count.
    sizes = dict(
        df.groupBy(expr(bucket_sql(keys)).alias("bucket"))
        .count()
        .groupBy(when(col("count") > min_rows, col("bucket")))
        .sum("count")
        .collect()
    )
    threshold = max(min_rows, SKEW_FACTOR * sum(sizes.values()) / NUM_BUCKETS)
    sizes.pop(None, None)
    return {
        bucket: math.ceil(size / threshold)
        for bucket, size in sizes.items()
        if size > threshold
    }
