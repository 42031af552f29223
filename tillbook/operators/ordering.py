"""Row numbers, running sums and ntiles over groups that are too large for one task.

A window function sorts each group in a single task. That is fine for most customers, but not for
a reseller with a third of all orders, or for a global customer ranking. Such groups are range
partitioned instead. The window runs within each partition, and one summary row per partition
supplies the offsets from the preceding ones. The results match those of a plain window.

``order`` is always ascending and must be unique within a group; ``keys`` must not be null.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Mapping, Sequence
from itertools import accumulate, groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lag,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tillbook.operators.skew import MIN_SKEWED_ROWS, bucket_sql, find_skewed_buckets
from tillbook.session import materialize


def add_running_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    sums: Sequence[str] = (),
    previous: Sequence[str] = (),
    crowded_rows: int = MIN_SKEWED_ROWS,
) -> DataFrame:
    """Add row numbers, running sums and lag values over many groups, a few of which may be skewed.

    Adds ``position`` (1-based), ``running_<c>`` for each column in ``sums`` (including the current
    row) and ``previous_<c>`` for each column in ``previous``. Only skewed groups incur the cost of
    range partitioning.
    """
    skewed_buckets = find_skewed_buckets(df, keys, crowded_rows)
    if not skewed_buckets:
        return _add_window_columns(df, keys, order, sums, previous)
    is_skewed = expr(f"{bucket_sql(keys)} IN ({', '.join(map(str, skewed_buckets))})")
    regular_df = _add_window_columns(df.where(~is_skewed), keys, order, sums, previous)
    skewed_df = rank_large_groups(
        df.where(is_skewed), keys, order, sums=sums, previous=previous
    )
    return regular_df.unionByName(skewed_df.select(regular_df.columns))


def rank_large_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    sums: Sequence[str] = (),
    previous: Sequence[str] = (),
) -> DataFrame:
    """Rank rows within a few very large groups, or across the whole table if ``keys`` is empty.

    Adds the same columns as :func:`add_running_columns`, plus ``group_size`` and a ``total_<c>``
    for each column in ``sums``.
    """
    partitioned_df = _partition_by_range(df, [*keys, *order])
    partition_keys = [*keys, "_slice"]
    partition_stats = partitioned_df.groupBy(*partition_keys).agg(
        count("*").alias("_rows"),
        *(F.sum(c).alias(f"_sum_{c}") for c in sums),
        *(max_by(c, struct(*order)).alias(f"_last_{c}") for c in previous),
    )
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partition_offsets = partition_stats.select(
        *partition_keys,
        F.sum("_rows").over(preceding_window).alias("_rows_before"),
        F.sum("_rows").over(full_window).alias("group_size"),
        *(
            F.sum(f"_sum_{c}").over(preceding_window).alias(f"_sum_before_{c}")
            for c in sums
        ),
        *(F.sum(f"_sum_{c}").over(full_window).alias(f"total_{c}") for c in sums),
        *(
            lag(f"_last_{c}").over(group_window).alias(f"_last_before_{c}")
            for c in previous
        ),
    )

    def add_offset(column: str, offset_column: str) -> Column:
        return (col(column) + zeroifnull(offset_column)).alias(column)

    def fill_boundary_lag(column: str, boundary_column: str) -> Column:
        return (
            when(col("position") == 1, col(boundary_column))
            .otherwise(col(column))
            .alias(column)
        )

    return (
        _add_window_columns(partitioned_df, partition_keys, order, sums, previous)
        .join(partition_offsets, partition_keys)
        .select(
            *df.columns,
            add_offset("position", "_rows_before"),
            *(add_offset(f"running_{c}", f"_sum_before_{c}") for c in sums),
            *(
                fill_boundary_lag(f"previous_{c}", f"_last_before_{c}")
                for c in previous
            ),
            "group_size",
            *(f"total_{c}" for c in sums),
        )
    )


def add_ntiles(
    df: DataFrame, measures: Mapping[str, str], tie_breaker: str, num_tiles: int = 5
) -> DataFrame:
    """Add an exact ``ntile`` over the whole table for each ``{new column: numeric column}``.

    All measures share one ranking pass, which finds only the first row of each tile. Tiles are
    then assigned by comparing each row with those boundaries, which avoids a join. Null measures
    are not ranked and get a null tile. ``df`` is scanned more than once.
    """
    unpivoted_df = df.unpivot(tie_breaker, list(measures.values()), "measure", "value")
    boundaries = _find_ntile_boundaries(
        unpivoted_df.dropna(subset="value"), ["value", tie_breaker], num_tiles
    )

    def assign_tile(measure: str) -> Column:
        value, tile_number = col(measure), lit(1)
        for boundary in (row for row in boundaries if row["measure"] == measure):
            wins_tie = (value == boundary["value"]) & (
                col(tie_breaker) >= boundary[tie_breaker]
            )
            tile_number += ((value > boundary["value"]) | wins_tie).cast("int")
        return when(value.isNotNull(), tile_number)

    return df.withColumns(
        {name: assign_tile(measure) for name, measure in measures.items()}
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with the row number in ``rank_column``.

    Spark also applies a window group limit before the shuffle, so even a very large group
    shuffles at most ``limit`` rows from each task.
    """
    ranked_df = df.withColumn(
        rank_column, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.where(col(rank_column) <= limit)


def _partition_by_range(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Repartition by range and add the partition ID as ``_slice``.

    Range bounds are sampled, so the result is materialized to keep the IDs stable.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn("_slice", spark_partition_id())
    )


def _find_ntile_boundaries(
    unpivoted_df: DataFrame, order: Sequence[str], num_tiles: int
) -> list[Row]:
    """Return the first row of every tile except the first, for each measure.

    Only partitions that contain a boundary are sorted.
    """
    partition_keys = ["measure", "_slice"]
    partitioned_df = _partition_by_range(unpivoted_df, ["measure", *order])
    # Safe to collect: about one row per shuffle partition.
    partition_counts = sorted(partitioned_df.groupBy(*partition_keys).count().collect())
    boundary_positions = []
    for measure, partitions in groupby(partition_counts, itemgetter("measure")):
        _, partition_ids, row_counts = zip(*partitions)
        offsets = list(accumulate(row_counts, initial=0))
        # Tile sizes differ by at most one, and the larger tiles come first.
        tile_size, remainder = divmod(offsets[-1], num_tiles)
        for tile_index in range(1, min(num_tiles, offsets[-1])):
            tile_start = tile_index * tile_size + min(tile_index, remainder)
            index = bisect_right(offsets, tile_start) - 1
            boundary_positions.append(
                (measure, partition_ids[index], tile_start - offsets[index] + 1)
            )
    if not boundary_positions:
        return []
    candidates_df = partitioned_df.where(
        col("_slice").isin({pid for _, pid, _ in boundary_positions})
    )
    predicates = (
        f"measure = '{m}' AND _slice = {pid} AND position = {pos}"
        for m, pid, pos in boundary_positions
    )
    return (
        _add_window_columns(candidates_df, partition_keys, order, (), ())
        .where(" OR ".join(predicates))
        .collect()
    )


def _add_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Sequence[str],
    previous: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.select(
        "*",
        count("*").over(running_window).alias("position"),
        *(
            F.sum(zeroifnull(c)).over(running_window).alias(f"running_{c}")
            for c in sums
        ),
        *(lag(c).over(window).alias(f"previous_{c}") for c in previous),
    )
