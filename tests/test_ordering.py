"""Test that range-partitioned windows exactly match Spark's native single-task windows."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    ntile,
    row_number,
    spark_partition_id,
    when,
    zeroifnull,
)

from tests.support import assert_same_rows
from tillbook.operators.ordering import (
    rank_large_groups,
    add_running_columns,
    add_ntiles,
)
from tillbook.session import using_settings


@pytest.fixture(autouse=True)
def many_slices(spark):
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "13",
    }
    with using_settings(spark, settings):
        yield


@pytest.fixture
def rows(spark):
    """Return skewed data with half the rows on one key, ties in ``tick`` and some null amounts."""
    return spark.range(600).selectExpr(
        "id",
        "IF(id % 2 = 0, 'hot', string(id % 41)) AS key",
        "pmod(hash(id), 3) AS tick",
        "nullif(pmod(hash(id, 1), 9) - 4, 0) * 0.25 AS amount",
    )


def apply_reference_window(df, keys):
    window = Window.partitionBy(*keys).orderBy("tick", "id")
    return df.withColumns(
        {
            "position": row_number().over(window),
            "running_amount": F.sum(zeroifnull("amount")).over(window),
            "previous_amount": lag("amount").over(window),
            "group_size": count("*").over(Window.partitionBy(*keys)),
            "total_amount": F.sum("amount").over(Window.partitionBy(*keys)),
        }
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_rank_large_groups_matches_native_window(rows, keys):
    actual = rank_large_groups(
        rows, keys, ["tick", "id"], sums=["amount"], previous=["amount"]
    )
    assert_same_rows(actual, apply_reference_window(rows, keys))


@pytest.mark.parametrize("crowded_rows", [1, 50, 1_000])
def test_add_running_columns_matches_native_window_at_any_skew_threshold(
    rows, crowded_rows
):
    actual = add_running_columns(
        rows,
        ["key"],
        ["tick", "id"],
        sums=["amount"],
        previous=["amount"],
        crowded_rows=crowded_rows,
    )
    assert_same_rows(
        actual, apply_reference_window(rows, ["key"]).drop("group_size", "total_amount")
    )


def test_skewed_group_is_split_across_partitions(rows):
    result_df = add_running_columns(rows, ["key"], ["tick", "id"], crowded_rows=50)
    result_rows = result_df.withColumn("task", spark_partition_id()).collect()
    assert len({row.task for row in result_rows if row.key == "hot"}) > 4


def test_ranking_is_stable_after_shuffle_output_loss(spark, rows):
    """Executor loss must not resample the range boundaries that partition summaries depend on."""
    actual = rank_large_groups(
        rows, ["key"], ["tick", "id"], sums=["amount"], previous=["amount"]
    )
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    for _ in range(2):
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert_same_rows(actual, apply_reference_window(rows, ["key"]))


@pytest.mark.parametrize("size", [0, 1, 4, 5, 7, 503])
def test_add_ntiles_matches_native_ntile(spark, size):
    df = spark.range(size).selectExpr(
        "string(id) AS id",
        "pmod(hash(id), 4) AS few",
        "nullif(pmod(hash(id), 50), 3) * 0.1 AS many",
    )

    def native_ntile(column: str):
        not_null = col(column).isNotNull()
        return when(
            not_null, ntile(5).over(Window.partitionBy(not_null).orderBy(column, "id"))
        )

    assert_same_rows(
        add_ntiles(df, {"a": "few", "b": "many"}, "id"),
        df.withColumns({"a": native_ntile("few"), "b": native_ntile("many")}),
    )
