"""Prepare streaming job inputs to avoid shuffling static data and to reduce hot-key skew."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillbook.sources.catalog import register_external_table
from tillbook.sources.files import HadoopFileSystem


def get_or_create_static_table(
    df: DataFrame, join_key: str, table_dir: str
) -> DataFrame:
    """Return ``df`` as a table bucketed by ``join_key``, so joins on that key never shuffle it.

    The first call writes it to ``table_dir``. Later calls, even from other sessions, reuse it.
    """
    spark = df.sparkSession
    fs = HadoopFileSystem(spark, table_dir)
    committed_tables = [
        name
        for name in fs.names(table_dir)
        if fs.exists(f"{table_dir}/{name}/_SUCCESS")
    ]
    num_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    name = (
        committed_tables[0]
        if committed_tables
        else f"fixed_{uuid.uuid4().hex}_{num_partitions}"
    )
    num_buckets = int(name.rpartition("_")[2])
    location = fs.qualified(f"{table_dir}/{name}")
    register_external_table(
        spark, name, df.schema.toDDL(), location, join_key, num_buckets
    )
    if not committed_tables:
        df.repartition(num_buckets, join_key).write.insertInto(name)
    return spark.table(name)


def preaggregate_sums(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` within each Arrow batch and sum the remaining columns.

    Spark applies partial aggregation before an aggregate, but not before a join or custom stateful
    operator, where all rows of a hot key would reach one task. This needs no shuffle or state.
    """

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value_columns = [name for name in batch.schema.names if name not in keys]
            groups = pa.table(batch).group_by(list(keys), use_threads=False)
            sums = groups.aggregate([(name, "sum") for name in value_columns])
            sums = sums.rename_columns({f"{name}_sum": name for name in value_columns})
            yield from sums.select(batch.schema.names).cast(batch.schema).to_batches()

    return df.mapInArrow(aggregate_batches, df.schema)


def deduplicate_locally(df: DataFrame, key: str, version_column: str) -> DataFrame:
    """Keep the latest row per key within each Arrow batch. See also :func:`preaggregate_sums`."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            latest_first = batch.sort_by([(version_column, "descending")])
            yield latest_first.take(
                pc.index_in(latest_first[key].unique(), latest_first[key])
            )

    return df.mapInArrow(deduplicate_batches, df.schema)
