"""Shared Spark helpers for text processing, row join keys and label sampling."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from tillbook.llm.text import SLICE_BYTES, Texts
from tillbook.session import materialize_as_table, add_package_to_workers


def clean_text() -> Column:
    """Return ``text``, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def row_identity() -> Column:
    """Return a non-null join key that distinguishes different texts with the same ``doc_id``."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("identity")


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator so that the optimiser cannot inline its expression.

    Otherwise, once a filter on the result is pushed down, an array indexed inside a lambda would
    be recomputed for each of its elements.
    """
    return explode(array(value))


def map_texts(
    func: Callable[[Texts], pa.Array],
    return_type: pa.DataType,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF. Only that column is sent to Python workers."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, Texts.slices(batch, slice_bytes))

    return arrow_udf_column(run, return_type, clean_text())


def arrow_udf_column(
    func: Callable, return_type: pa.DataType, *inputs: Column | str
) -> Column:
    """Return a column computed by ``func`` from an iterator of Arrow batches of ``inputs``."""
    add_package_to_workers(SparkSession.active())
    # Marked nondeterministic only so that the optimiser never copies the call into a filter.
    return arrow_udf(func, from_arrow_type(return_type)).asNondeterministic()(*inputs)


def sample_labels(labels: DataFrame, label_col: str, max_rows: int) -> DataFrame:
    """Return at most ``max_rows`` rows of ``doc_id`` and ``label``, sampled by a hash of the id.

    Rows with a null id, or with a label other than 0 or 1, are ignored. Conflicting labels for
    the same document resolve to 1.
    """
    valid_df = (
        labels.select("doc_id", col(label_col).cast("int").alias("label"))
        .where("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sample_key = pmod(xxhash64("doc_id"), 2**30) / 2**30
    sampled_df = valid_df.where(sample_key < max_rows / max(valid_df.count(), 1))
    return materialize_as_table(
        sampled_df.orderBy(sample_key, "doc_id").limit(max_rows)
    )
