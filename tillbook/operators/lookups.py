"""Joins between a large table and a smaller one, which is broadcast only after a size check.

Adaptive query execution (AQE) also converts such joins to broadcast joins, but only after it has
started shuffling both sides. The size check adds a scan of the smaller side, so that side should
be materialized first.

If a key set is too large to broadcast, a Bloom filter is broadcast instead. Only the rows that
pass the filter are shuffled for the exact join. The large table is then scanned more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, col, expr, xxhash64

from tillbook.operators.skew import bucket_sql, find_skewed_buckets
from tillbook.session import materialize, materialize_as_table

# Session config key for the maximum broadcast size in bytes, and its default.
BROADCAST_LIMIT_KEY = "spark.tillbook.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20
# Per-row and per-field overhead in a broadcast hash table, excluding the string data.
ROW_BYTES = 48
FIELD_BYTES = 16
# Number of 64-bit words per row of the Bloom filter table. Each key sets four bits in one word.
BLOOM_FILTER_WORDS = 16
# Target bits per key, subject to the broadcast limit, and the minimum for a useful filter.
BLOOM_BITS_PER_KEY = 12
MIN_BLOOM_BITS_PER_KEY = 3
# Fixed cost of building a filter, in rows: shuffling this many is faster than running its jobs.
BLOOM_FILTER_COST_ROWS = 10_000


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the session's maximum broadcast size in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_BYTES)))


def with_keys(rows: DataFrame, listed: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose ``keys`` occur in ``listed`` (left semi join)."""
    return _filter_by_keys(rows, listed.select(*keys), "left_semi")


def without_keys(rows: DataFrame, listed: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose ``keys`` do not occur in ``listed`` (left anti join)."""
    return _filter_by_keys(rows, listed.select(*keys), "left_anti")


def prefilter_by_keys(rows: DataFrame, listed: DataFrame, *keys: str) -> DataFrame:
    """Filter like :func:`with_keys`, but allow false positives. Use before an exact join."""
    probed_df = _probe_bloom_filter(rows, listed.select(*keys))
    if probed_df is None:
        return with_keys(rows, listed, *keys)
    return probed_df.where("_maybe").select(_quote_column_names(rows))


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table, handling skewed keys such as a bestseller or reseller.

    ``lookup_df`` has one or a few rows per ``key``. If it is too large to broadcast, rows with
    skewed keys are salted by their ``spread_by`` column, and only the lookup rows for those keys
    are replicated. Skew detection scans the key column of ``rows``. ``how`` is ``inner`` or
    ``left``.
    """
    if _fits_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), key, how)
    skewed_buckets = find_skewed_buckets(rows, [key])
    if not skewed_buckets:
        return rows.join(lookup_df, key, how)

    # The number of buckets is fixed, so this table is always small enough to broadcast.
    values_sql = ", ".join(
        f"({bucket}, {num_salts})" for bucket, num_salts in skewed_buckets.items()
    )
    salt_counts = broadcast(
        rows.sparkSession.sql(f"VALUES {values_sql} AS splits(_bucket, _parts)")
    )

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        return (
            df.withColumn("_bucket", expr(bucket_sql([key])))
            .join(salt_counts, "_bucket", "left")
            .fillna({"_parts": 1})
            .select(*df.columns, expr(salt_sql).alias("_salt"))
        )

    return (
        add_salt(rows, f"int(pmod(xxhash64({spread_by}), _parts))")
        .join(
            add_salt(lookup_df, "explode(sequence(0, _parts - 1))"), [key, "_salt"], how
        )
        .drop("_salt")
    )


def _quote_column_names(rows: DataFrame) -> list[str]:
    return [f"`{name.replace('`', '``')}`" for name in rows.columns]


def _filter_by_keys(rows: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    keys = keys_df.columns
    output_columns = _quote_column_names(rows)
    if _fits_broadcast(keys_df):
        return rows.join(broadcast(keys_df), keys, how).select(output_columns)
    # Deduplicate so a hot key appears once. Materialize so AQE can split skewed partitions on the
    # other side, which it does not do when joining to an unmaterialized aggregate.
    keys_df = materialize(keys_df.distinct())
    # Building a filter shuffles the keys again, so it only pays off if rows far outnumber keys.
    use_bloom_filter = rows.count() > BLOOM_FILTER_COST_ROWS + 2 * keys_df.count()
    probed_df = _probe_bloom_filter(rows, keys_df) if use_bloom_filter else None
    if probed_df is None:
        return rows.join(keys_df, keys, how).select(output_columns)
    # A sort-merge join keeps the row order deterministic across retries.
    joined_df = (
        probed_df.where("_maybe")
        .join(keys_df.hint("merge"), keys, how)
        .select(output_columns)
    )
    return (
        joined_df
        if how == "left_semi"
        else probed_df.where("NOT _maybe").select(output_columns).union(joined_df)
    )


def _probe_bloom_filter(rows: DataFrame, keys_df: DataFrame) -> DataFrame | None:
    """Add a ``_maybe`` flag that is false only if the row's key is definitely not in ``keys_df``.

    Return None if no useful filter can be broadcast, or if equal keys might hash differently.
    """
    key_types = keys_df.dtypes
    if rows.select(keys_df.columns).dtypes != key_types or any(
        "collate" in dtype for _, dtype in key_types
    ):
        return None
    num_keys = keys_df.count()
    bits_per_block = 64 * BLOOM_FILTER_WORDS
    max_blocks = get_broadcast_limit(rows.sparkSession) // (
        ROW_BYTES + 2 * FIELD_BYTES + bits_per_block // 8
    )
    num_blocks = min(max_blocks, 1 + num_keys * BLOOM_BITS_PER_KEY // bits_per_block)
    if num_blocks * bits_per_block <= num_keys * MIN_BLOOM_BITS_PER_KEY:
        return None

    key_hash = xxhash64(*keys_df.columns).alias("_hash")
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {offset}) & 63))"
        for offset in (0, 6, 12, 18)
    )
    word_index = f"int(pmod(shiftright(_hash, 24), {BLOOM_FILTER_WORDS}))"
    block_index = expr(f"pmod(shiftright(_hash, 32), {num_blocks})")
    words = (
        expr(f"bit_or(IF({word_index} = {n}, {bitmask}, 0))")
        for n in range(BLOOM_FILTER_WORDS)
    )
    bloom_filter = materialize_as_table(
        keys_df.select(key_hash)
        .repartition(block_index)
        .groupBy(block_index.alias("_block"))
        .agg(array(*words).alias("_words"))
    )
    return (
        rows.select("*", key_hash)
        .join(broadcast(bloom_filter), block_index == col("_block"), "left")
        .withColumn(
            "_maybe", expr(f"(_words[{word_index}] & ({bitmask})) <=> ({bitmask})")
        )
    )


def _fits_broadcast(rows: DataFrame) -> bool:
    string_casts = ", ".join(f"string({column})" for column in rows.columns)
    row_overhead = ROW_BYTES + FIELD_BYTES * len(rows.columns)
    (estimated_bytes,) = rows.selectExpr(
        f"sum(octet_length(concat_ws('', {string_casts})) + {row_overhead})"
    ).first()
    return (estimated_bytes or 0) <= get_broadcast_limit(rows.sparkSession)
