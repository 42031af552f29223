"""Shared test helpers for data folders, DuckDB queries and result comparison."""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillbook.model import TABLES
from tillbook.plans import expand_includes

# Local Spark session settings that minimize time and memory overhead for small jobs.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    "spark.buffer.pageSize": "2m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn384m -Xms1g -XX:MetaspaceSize=300m",
}


def data_folder(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def run_duckdb_query(folder: str, sql: str) -> list[dict]:
    """Run SQL in DuckDB over the tables of a data folder."""
    with duckdb.connect() as connection:
        for layer in ("shop", "raw"):
            for name in TABLES:
                path = Path(folder) / f"{layer}_{name}.parquet"
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {layer}_{name} AS FROM '{files}'")
        return _to_naive_utc_rows(connection.sql(expand_includes(sql)).to_arrow_table())


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, preserving order and converting timestamps to naive UTC."""
    return _to_naive_utc_rows(df.toArrow())


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row.values()) for row in collect_dicts(df)]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan after an action on ``df``."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("== Initial Plan ==")[0]


@contextmanager
def calls_to(
    spark: SparkSession, method: str
) -> Iterator[list[tuple[DataFrame, DataFrame]]]:
    """Spy on a DataFrame method, recording each call's input DataFrame and result."""
    df_class, calls = type(spark.range(0)), []
    original = getattr(df_class, method)

    def record_call(df, *args, **kwargs):
        calls.append((df, result := original(df, *args, **kwargs)))
        return result

    with patch.object(df_class, method, record_call):
        yield calls


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that rows match, ignoring row order. Only floats are compared with a tolerance."""
    actual, expected = (
        collect_dicts(r) if isinstance(r, DataFrame) else r for r in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not actual:
        return
    assert list(actual[0]) == list(expected[0])
    float_columns = {
        c for row in actual + expected for c, v in row.items() if isinstance(v, float)
    }

    def non_float_key(row: dict) -> list:
        return [(v is None, v) for c, v in row.items() if c not in float_columns]

    for left, right in zip(
        sorted(actual, key=non_float_key), sorted(expected, key=non_float_key)
    ):
        rows_match = non_float_key(left) == non_float_key(right) and all(
            _is_close(left[c], right[c]) for c in float_columns
        )
        assert rows_match, f"{left} instead of {right}"


def _is_close(left: float | None, right: float | None) -> bool:
    if left is None or right is None:
        return left is right
    return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)


def _to_naive_utc_rows(table: pa.Table) -> list[dict]:
    def to_naive_utc(value):
        is_tz_aware = isinstance(value, datetime) and value.tzinfo
        return (
            value.astimezone(timezone.utc).replace(tzinfo=None)
            if is_tz_aware
            else value
        )

    return [
        {name: to_naive_utc(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]
