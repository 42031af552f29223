"""Test streaming jobs with late data, corrections, crashes and compaction."""

from __future__ import annotations

import os
import time
from contextlib import contextmanager
from datetime import date
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from tests.support import get_physical_plan, collect_tuples
from tillbook.session import using_settings
from tillbook.sources.store import DraftVersion
from tillbook.streaming.inputs import (
    get_or_create_static_table,
    preaggregate_sums,
    deduplicate_locally,
)
from tillbook.streaming.job import STREAM_DEFAULTS


def make_payment_record(
    record_no: int, hour: int, amount: str, method: str = "card"
) -> tuple:
    return (record_no, "y", "o", f"2025-01-01 {hour:02d}:30:00", method, amount)


def make_order_record(
    record_no: int, status: str, promo_code: str | None = None
) -> tuple:
    return (record_no, "O01", "C1", "2025-01-01", status, "", promo_code)


@pytest.fixture(params=[False, True], ids=["before publishing", "after publishing"])
def crashing(request, monkeypatch):
    """Return a context manager that fails the micro-batch just before or after it publishes."""
    original_publish = DraftVersion.publish

    def failing_publish(draft, **metadata):
        if request.param:
            original_publish(draft, **metadata)
        raise OSError("power cut")

    @contextmanager
    def inject_failure():
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power"
        ):
            patch.setattr(DraftVersion, "publish", failing_publish)
            yield

    return inject_failure


def test_static_table_is_written_once_and_not_shuffled_or_sorted_in_joins(
    spark, tmp_path
):
    get_or_create_static_table(spark.range(100), "id", str(tmp_path))
    static_df = get_or_create_static_table(spark.range(0), "id", str(tmp_path))
    # Stateful streaming queries run without adaptive execution.
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with using_settings(spark, STREAM_DEFAULTS | settings):
        joined = spark.range(0, 500, 50).join(static_df, "id")
        assert sorted(collect_tuples(joined)) == [(0,), (50,)]
        assert (
            get_physical_plan(joined).count("Exchange")
            == get_physical_plan(joined).count("Sort [")
            == 1
        )


def test_hot_key_is_reduced_within_partitions_before_shuffle(spark):
    df = spark.range(0, 8_000, 1, 2).selectExpr("'hot' AS key", "id")
    assert sorted(collect_tuples(preaggregate_sums(df, ["key"]))) == [
        ("hot", 7_998_000),
        ("hot", 23_998_000),
    ]
    assert sorted(collect_tuples(deduplicate_locally(df, "key", "id"))) == [
        ("hot", 3_999),
        ("hot", 7_999),
    ]
