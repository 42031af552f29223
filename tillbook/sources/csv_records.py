"""Split large CSV files into records in parallel, even when fields contain line breaks.

A task that starts mid-file cannot tell whether it is inside a quoted field. Only lines with an odd
number of quotes can change that state, and they are rare. The file is therefore read as plain text,
those lines are sorted to find multiline record boundaries, and only the lines that belong to
multiline records are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    sort_array,
    struct,
)

from tillbook.operators.lookups import join_lookup, without_keys
from tillbook.operators.ordering import rank_large_groups
from tillbook.session import materialize

BLOCK_COLUMNS = ["file_name", "file_block_start"]
POSITION_COLUMNS = [*BLOCK_COLUMNS, "row_id"]

_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|[^",][^,]*+|)'
# START matches a line that can begin a record and end inside quotes; END matches the reverse.
MULTILINE_START_PATTERN = rf'\A(?:{_FIELD_PATTERN},)*+"{_QUOTED_TEXT_PATTERN}\z'
MULTILINE_END_PATTERN = rf'\A{_QUOTED_TEXT_PATTERN}"(?:,{_FIELD_PATTERN})*+\z'


def file_position_columns() -> list[Column]:
    """Return the ``POSITION_COLUMNS`` of a file scan. Values are stable only once materialized."""
    metadata_columns = [col(f"_metadata.{name}") for name in BLOCK_COLUMNS]
    return [*metadata_columns, monotonically_increasing_id().alias("row_id")]


def add_sequence_number(
    df: DataFrame, output_column: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Add a sequence number in file order and drop the ``POSITION_COLUMNS`` not in ``keep``.

    Only one offset row per file block is sorted and broadcast, which is as many entries as Spark
    itself lists to plan the scan.
    """
    df = materialize(df)
    id_span = F.max("row_id") - F.min("row_id") + 1
    cumulative_span = F.sum("span").over(Window.orderBy(*BLOCK_COLUMNS))
    offsets_df = materialize(
        df.groupBy(*BLOCK_COLUMNS)
        .agg(id_span.alias("span"), F.max("row_id").alias("last_id"))
        .select(*BLOCK_COLUMNS, (cumulative_span - col("last_id")).alias("shift"))
    )
    retained_columns = (
        f"`{name}`"
        for name in df.columns
        if name in keep or name not in POSITION_COLUMNS
    )
    return df.join(broadcast(offsets_df), BLOCK_COLUMNS).selectExpr(
        f"row_id + shift AS {output_column}", *retained_columns
    )


def read_multiline_records(
    spark: SparkSession, paths: Sequence[str], terminator: str
) -> DataFrame:
    """Return each record's raw text as ``value``, with ``POSITION_COLUMNS``, skipping headers."""
    lines_df = spark.read.text(paths, lineSep=terminator).select(
        *file_position_columns(), "value"
    )
    lines_df = add_sequence_number(lines_df, "line_no", keep=["file_name"])
    headers_df = lines_df.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    multiline_index_df = materialize(_find_multiline_record_lines(lines_df))

    sorted_lines = sort_array(collect_list(struct("line_no", "value")))["value"]
    multiline_records_df = (
        join_lookup(lines_df, multiline_index_df, "line_no", spread_by="line_no")
        .groupBy("first_line", "file_name")
        .agg(array_join(sorted_lines, terminator))
    )
    excluded_lines_df = materialize(
        multiline_index_df.select("line_no").union(headers_df.select("line_no"))
    )
    return (
        without_keys(lines_df, excluded_lines_df, "line_no")
        .where("value != ''")
        .union(multiline_records_df)
        .selectExpr("file_name", "0L AS file_block_start", "line_no AS row_id", "value")
    )


def _find_multiline_record_lines(lines_df: DataFrame) -> DataFrame:
    """Return each ``line_no`` in a multiline record, with that record's ``first_line``.

    A line that matches exactly one of the start and end patterns is an anchor: it determines the
    quote state after it. This also stops a stray quote in an unquoted field from merging the
    following lines into its record. A line that matches both toggles the state set by the last
    anchor.
    """
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    boundaries_df = materialize(
        lines_df.where(quote_count % 2 == 1)
        .select(
            "file_name",
            "line_no",
            col("value").rlike(MULTILINE_START_PATTERN).alias("opens"),
            col("value").rlike(MULTILINE_END_PATTERN).alias("closes"),
        )
        .where("opens OR closes")
        .withColumn("settles", expr("int(opens != closes)"))
    )
    boundaries_df = materialize(
        rank_large_groups(
            boundaries_df,
            ["file_name"],
            ["line_no"],
            sums=["settles"],
            previous=["line_no"],
        )
    )
    anchors_df = boundaries_df.where("settles = 1").selectExpr(
        "struct(file_name, running_settles AS run) AS run",
        "position + int(opens) AS phase",
    )
    end_candidates_df = boundaries_df.where("closes").withColumn(
        "run", expr("struct(file_name, running_settles - settles AS run)")
    )
    return (
        join_lookup(
            end_candidates_df, anchors_df, "run", spread_by="line_no", how="left"
        )
        .where("(position - coalesce(phase, 0)) % 2 = 0")
        .selectExpr(
            "explode(sequence(previous_line_no, line_no)) AS line_no",
            "previous_line_no AS first_line",
        )
    )
