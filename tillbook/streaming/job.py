"""Shared infrastructure for streaming jobs: exactly-once writes to Parquet tables.

A job keeps its state in Spark's state store or in its own tables. Each micro-batch emits its
changed rows and publishes them to all output tables as a single store version, tagged with the
batch ID. Writes are idempotent: a batch replayed after a restart finds its ID and writes nothing.
The stored tables always contain plain results that any reader of the store can use.
"""

from __future__ import annotations

import operator
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id
from pyspark.sql.streaming import StreamingQuery

from tillbook.operators.lookups import with_keys, without_keys
from tillbook.session import (
    materialize,
    get_local_settings,
    get_unset_settings,
    using_settings,
)
from tillbook.sources.store import DraftVersion, Snapshot, Store, parse_path_version

# Each default applies only if the session has not set it explicitly.
STREAM_DEFAULTS = {
    # State never expires and would outgrow the heap, so store it in RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Spark rejects chained aggregates as a watermark could drop rows between them. No job uses one.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
    # Use the sort order of a static table's buckets instead of re-sorting them in every batch.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}
NO_BATCH_ID = -1
# Tiered compaction: merge the files of this many batches, then this many such merges, and so on.
COMPACTION_FAN_IN = 8
# Number of min/max ranges that summarize a batch's keys for data skipping in table scans.
KEY_RANGES = 16


@dataclass(frozen=True)
class OutputTable:
    """Definition of a streaming job's output table.

    Without ``keys`` the table is append-only. With them, files are sorted by key and each batch is
    upserted: its rows replace the existing rows with the same key, or are combined with them by
    ``merge`` (SQL aggregates, or a function over both sets of rows). Rows that then fail the
    ``keep`` predicate are dropped.
    """

    name: str
    schema: str
    keys: tuple[str, ...] = ()
    merge: tuple[str, ...] | Callable[[DataFrame], DataFrame] = ()
    keep: str = "true"

    def combined(self, df: DataFrame) -> DataFrame:
        if callable(self.merge):
            return self.merge(df)
        return df.groupBy(*self.keys).agg(*map(expr, self.merge)) if self.merge else df


def sum_merge_exprs(*columns: str) -> tuple[str, ...]:
    """Return ``OutputTable.merge`` expressions that sum each of ``columns``."""
    return tuple(f"sum({column}) AS {column}" for column in columns)


class MicroBatch:
    """One micro-batch's changes to its job's tables."""

    def __init__(self, store: Store, base: Snapshot, batch_id: int):
        self._base = base
        self._id = batch_id
        self._draft = DraftVersion.amending(store, base)

    def stored(self, output: OutputTable, keys_df: DataFrame) -> DataFrame:
        """Return the table's rows from before this batch whose keys appear in ``keys_df``."""
        candidates_df = self._base[output.name].where(
            build_key_range_filter(keys_df, output.keys[0])
        )
        return with_keys(candidates_df, keys_df, *output.keys)

    def write(self, output: OutputTable, updates_df: DataFrame) -> None:
        """Upsert or append ``updates_df``. Call at most once per table per batch.

        Only files that contain matching keys or are due for compaction are rewritten.
        """
        name = output.name
        schema = self._base.schemas[output.name]
        updates_df = materialize(output.combined(updates_df).to(schema))
        rewrite_paths, unmatched_paths = self._base.split(
            name, self._files_holding(output, updates_df)
        )
        compact_from_version = (
            self._base.version + 1 - _count_batches_to_compact(self._id)
        )
        rewrite_paths += [
            path
            for path in unmatched_paths
            if parse_path_version(path) >= compact_from_version
        ]
        self._draft.keep(
            name,
            (
                path
                for path in unmatched_paths
                if parse_path_version(path) < compact_from_version
            ),
        )

        existing_df = self._base.part(name, rewrite_paths)
        if output.keys and not output.merge:
            existing_df = without_keys(existing_df, updates_df, *output.keys)
        merged_df = (
            output.combined(existing_df.union(updates_df)).where(output.keep).to(schema)
        )
        if output.keys:
            merged_df = merged_df.repartitionByRange(*output.keys).sortWithinPartitions(
                *output.keys
            )
        self._draft.write(name, merged_df)

    def publish(self) -> Snapshot:
        return self._draft.publish(batch_id=self._id)

    def _files_holding(self, output: OutputTable, keys_df: DataFrame) -> set[str]:
        if not output.keys or not self._base.paths[output.name]:
            return set()
        existing_df = self._base[output.name].select(
            *output.keys, "_metadata.file_name"
        )
        candidates_df = existing_df.where(
            build_key_range_filter(keys_df, output.keys[0])
        )
        # Safe to collect: at most one row per file, like the listing Spark keeps for every scan.
        file_rows = (
            with_keys(candidates_df, keys_df, *output.keys)
            .select("file_name")
            .distinct()
            .collect()
        )
        return {file_name for (file_name,) in file_rows}


def build_key_range_filter(df: DataFrame, key: str) -> Column:
    """Build a range predicate that covers every key in ``df`` and can be pushed down to Parquet."""
    ranges = (
        df.select(key)
        .repartitionByRange(KEY_RANGES, key)
        .groupBy(spark_partition_id())
        .agg(F.min(key), F.max(key))
        .toArrow()
    )
    range_bounds = zip(ranges[1].to_pylist(), ranges[2].to_pylist())
    return reduce(
        operator.or_, (col(key).between(*bounds) for bounds in range_bounds), lit(False)
    )


def _count_batches_to_compact(batch_id: int) -> int:
    """Return how many preceding batches' files to merge with this batch's in tiered compaction."""
    tier_size = 1
    while batch_id >= 0 and (batch_id + 1) % (tier_size * COMPACTION_FAN_IN) == 0:
        tier_size *= COMPACTION_FAN_IN
    return tier_size - 1


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint in ``folder``.

    A new instance on the same folder reads the same tables and resumes where the last run stopped.
    """

    # The name and schema of each input stream, in argument order.
    inputs: Mapping[str, str]
    outputs: tuple[OutputTable, ...]
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.checkpoint = f"{folder}/checkpoint"
        self.store = Store(spark, f"{folder}/tables")

    @abstractmethod
    def changes(self, *streams: DataFrame) -> DataFrame:
        """Transform the input streams into a streaming DataFrame of changes."""

    def apply(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        """Write one micro-batch of :meth:`changes`."""
        batch.write(self.outputs[0], batch_df)

    def result(self) -> DataFrame:
        """Return the job's result as of the last committed batch."""
        return self.store.read()[self.outputs[0].name]

    def has_run(self) -> bool:
        return self.store.files.exists(self.checkpoint)

    def create_tables(self) -> Snapshot:
        """Return the latest snapshot of the job's tables, creating them empty on the first run."""
        return self.store.create(
            {output.name: output.schema for output in self.outputs}
        )

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process available data and stop, or keep running with trigger interval ``every``."""
        snapshot = self.create_tables()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            nonlocal snapshot
            last_batch_id = snapshot.notes.get("batch_id", NO_BATCH_ID)
            if batch_id not in (last_batch_id, last_batch_id + 1):
                raise RuntimeError(
                    f"The checkpoint and the tables in {self.folder} do not match."
                )
            if batch_id == last_batch_id:
                # A replayed batch must still be executed so that Spark updates its state store.
                batch_df.write.format("noop").mode("append").save()
                return
            batch = MicroBatch(self.store, snapshot, batch_id)
            self.apply(batch_df, batch)
            snapshot = batch.publish()

        writer = (
            self.changes(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(process_batch)
        )
        # State partitions are never coalesced, so the default of 200 would overload one machine.
        defaults = STREAM_DEFAULTS | get_local_settings(self.spark)
        with using_settings(self.spark, get_unset_settings(self.spark, defaults)):
            return writer.start()
