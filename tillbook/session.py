"""SparkSession setup and helpers for materializing intermediate results to shared storage."""

from __future__ import annotations

import os
import tempfile
import uuid
import warnings
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, wait
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

from pyspark import InheritableThread
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

# Above this many shuffle partitions, Spark reports only average block sizes, which hides skew from
# adaptive query execution (AQE) unless this setting preserves accurate sizes for skewed blocks.
MAX_ACCURATE_PARTITIONS = 2_000
ACCURATE_BLOCK_FACTOR_KEY = "spark.shuffle.accurateBlockSkewedFactor"

# These settings only affect performance; results do not depend on them.
SETTINGS = {
    ACCURATE_BLOCK_FACTOR_KEY: "5",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge when all partitions of one side fit this at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Unlike the default INT96, microsecond timestamps have statistics for predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Keep a sketch per category and month in memory, avoiding the sort fallback after 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tillbook").config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in get_unset_settings(spark, get_local_settings(spark)).items():
        spark.conf.set(key, value)
    return spark


def get_local_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for one partition per core even on small inputs, or ``{}`` on a cluster."""
    if not is_local_mode(spark):
        return {}
    return {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        "spark.sql.files.openCostInBytes": "256k",
    }


def get_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``settings`` that are not explicitly set in the session."""
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


def warn_if_skew_undetectable(spark: SparkSession) -> None:
    """Warn if an externally created session hides skew from AQE; the setting is fixed at startup."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if (
        num_partitions > MAX_ACCURATE_PARTITIONS
        and float(spark.conf.get(ACCURATE_BLOCK_FACTOR_KEY, "-1")) <= 0
    ):
        warnings.warn(
            f"Set {ACCURATE_BLOCK_FACTOR_KEY}=5, or Spark will not split hot keys.",
            stacklevel=2,
        )


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def add_package_to_workers(spark: SparkSession) -> None:
    """Add this package to the workers' PYTHONPATH in local mode. Clusters need ``--py-files``."""
    worker_env = spark.sparkContext.environment
    root_dir = str(Path(__file__).resolve().parents[1])
    python_paths = [
        path for path in worker_env.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if is_local_mode(spark) and root_dir not in python_paths:
        worker_env["PYTHONPATH"] = os.pathsep.join([*python_paths, root_dir])


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="tillbook-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so the result survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Prefer to :func:`materialize` for iterative joins.

    A checkpoint inherits its plan's size estimate, and each join multiplies the estimates of its
    inputs. After a dozen iterations the estimate has millions of digits and query planning stalls.
    A Parquet table reports its actual size instead.
    """
    path = new_scratch_path(df.sparkSession, "pass")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_all(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    return run_concurrently(lambda name: materialize(tables[name]), tables)


def materialize_as_tables(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Materialize large results as Parquet, which is several times smaller than a checkpoint."""
    return run_concurrently(lambda name: materialize_as_table(tables[name]), tables)


def run_concurrently(
    job_fn: Callable[[str], Result], names: Iterable[str]
) -> dict[str, Result]:
    """Run independent Spark jobs concurrently so small tables do not underutilize the cluster.

    Jobs inherit the caller's job group and scheduler pool. All jobs finish before this function
    returns or raises, so no writes continue in the background after a failure.
    """
    futures: dict[str, Future] = {name: Future() for name in names}

    def run_job(name: str) -> None:
        try:
            futures[name].set_result(job_fn(name))
        except BaseException as error:
            futures[name].set_exception(error)

    for name in futures:
        InheritableThread(target=run_job, args=(name,)).start()
    wait(futures.values())
    return {name: future.result() for name, future in futures.items()}


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply Spark SQL settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
