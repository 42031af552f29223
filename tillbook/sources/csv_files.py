"""Lossless reading and writing of UTF-8 CSV with headers and RFC 4180 quoting."""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, concat, from_csv, isnull, lit, struct

from tillbook.model import CORRUPT_RECORD_COLUMN, TABLES
from tillbook.session import run_concurrently, materialize_all
from tillbook.sources.csv_records import (
    POSITION_COLUMNS,
    add_sequence_number,
    file_position_columns,
    read_multiline_records,
)
from tillbook.sources.files import HadoopFileSystem, create_overwrite_writer

# Quotes are escaped by doubling. Set both escape options, or Spark also treats NUL as an escape.
DIALECT_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}
# By default, Spark trims whitespace and truncates timestamps to milliseconds.
LOSSLESS_WRITE_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "timeZone": "UTC",
}
# Spark also reads a quoted empty field as null unless nullValue is set to something else.
# The sentinel is two Unicode noncharacters, which are reserved for internal use.
READ_OPTIONS = DIALECT_OPTIONS | {
    "nullValue": "\ufdd0\ufdd1",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}
HEADER_THREADS = 32
# Spark treats paths as globs, so these characters must be escaped to match literally.
GLOB_CHARACTER_PATTERN = re.compile(r"[\\*?\[\]{}]")


class MissingColumns(ValueError):
    """Raised when a CSV header is missing required columns."""


class CsvLayout(NamedTuple):
    """Properties shared by files read in one scan. ``large`` files exceed one input partition."""

    header: tuple[str, ...]
    terminator: str
    large: bool


def write_csv(df: DataFrame, output_dir: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite the CSV files in ``output_dir``.

    Nulls are written as empty fields, empty strings are quoted, and timestamps are ISO-8601 in UTC.
    """
    writer = (
        create_overwrite_writer(df, output_dir)
        .format("csv")
        .options(**DIALECT_OPTIONS, **LOSSLESS_WRITE_OPTIONS)
    )
    writer.partitionBy(*partition_by).save()


def export_tables(tables: Mapping[str, DataFrame], output_dir: str) -> None:
    """Write each of the six tables to ``<output_dir>/<table>``."""
    run_concurrently(
        lambda name: write_csv(
            TABLES[name].conform(tables[name]), f"{output_dir}/{name}"
        ),
        TABLES,
    )


def read_csv(
    spark: SparkSession, path: str, columns: Sequence[str], multiline: bool = True
) -> DataFrame:
    """Read ``columns`` as strings from a CSV file or directory, matching by header name.

    A record whose field count differs from the header's fails the read. Large files are split
    across tasks. If no field contains a line break, ``multiline=False`` skips the detection pass.
    """
    records_df = _read_layouts(
        spark, _group_files_by_layout(spark, path, columns), columns, multiline
    )
    error_message = concat(lit(f"MALFORMED record in {path}: "), CORRUPT_RECORD_COLUMN)
    return records_df.where(
        assert_true(isnull(CORRUPT_RECORD_COLUMN), error_message).isNull()
    ).select(*columns)


def read_numbered_csv(
    spark: SparkSession, path: str, columns: Sequence[str], multiline: bool = True
) -> DataFrame:
    """Like :func:`read_csv`, but add a ``record_no`` that increases across files in name order.

    Records with the wrong field count are kept, with their raw text in ``CORRUPT_RECORD_COLUMN``.
    """
    return add_sequence_number(
        _read_layouts(
            spark, _group_files_by_layout(spark, path, columns), columns, multiline
        ),
        "record_no",
    )


def read_csv_delivery(
    spark: SparkSession, input_dir: str, multiline: bool = True
) -> dict[str, DataFrame]:
    """Parse the six inputs once and materialize them in the shared directory.

    Each table includes ``CORRUPT_RECORD_COLUMN``. All headers are validated first, to fail fast on
    a missing input or column.
    """
    layouts_by_table = {
        name: _group_files_by_layout(
            spark, locate_csv(spark, input_dir, name), table.columns
        )
        for name, table in TABLES.items()
    }

    def read_table(name: str) -> DataFrame:
        return _read_layouts(
            spark, layouts_by_table[name], TABLES[name].columns, multiline
        ).drop(*POSITION_COLUMNS)

    return materialize_all(run_concurrently(read_table, TABLES))


def locate_csv(spark: SparkSession, input_dir: str, table: str) -> str:
    """Return the path to ``<table>.csv`` if it exists, otherwise to the directory ``<table>``."""
    file_path = f"{input_dir}/{table}.csv"
    return (
        file_path
        if HadoopFileSystem(spark, input_dir).exists(file_path)
        else f"{input_dir}/{table}"
    )


def _read_layouts(
    spark: SparkSession,
    paths_by_layout: Mapping[CsvLayout, list[str]],
    columns: Sequence[str],
    multiline: bool,
) -> DataFrame:
    """Read each layout separately and union the results.

    Spark matches columns by position and assumes that all files in a scan share one header.
    """

    def read_layout(layout: CsvLayout) -> DataFrame:
        paths = [
            GLOB_CHARACTER_PATTERN.sub(r"\\\g<0>", path)
            for path in paths_by_layout[layout]
        ]
        fields = [f"field_{i}" for i in range(len(layout.header))]
        schema = ", ".join(
            f"{name} string" for name in [*fields, CORRUPT_RECORD_COLUMN]
        )
        if multiline and layout.large:
            parsed = from_csv("value", schema, READ_OPTIONS).alias("parsed")
            records_df = read_multiline_records(spark, paths, layout.terminator).select(
                *POSITION_COLUMNS, parsed
            )
        else:
            reader = spark.read.schema(schema).options(
                **READ_OPTIONS, multiLine=multiline
            )
            raw_df = reader.csv(paths, lineSep=layout.terminator if multiline else None)
            records_df = raw_df.select(
                *file_position_columns(),
                struct(*fields, CORRUPT_RECORD_COLUMN).alias("parsed"),
            )
        # Prevent column pruning: Spark validates the field count only if all fields are selected.
        all_fields_sql = ", ".join(
            f"parsed.{name}" for name in [CORRUPT_RECORD_COLUMN, *fields]
        )
        return records_df.selectExpr(
            *POSITION_COLUMNS,
            *(
                f"parsed.field_{layout.header.index(name)} AS `{name}`"
                for name in columns
            ),
            rf"nvl2(parsed.{CORRUPT_RECORD_COLUMN}, btrim(coalesce({all_fields_sql}), '\r\n'), NULL) AS {CORRUPT_RECORD_COLUMN}",
        )

    return reduce(DataFrame.union, map(read_layout, paths_by_layout))


def _group_files_by_layout(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> dict[CsvLayout, list[str]]:
    fs = HadoopFileSystem(spark, path)
    if fs.is_folder(path):
        paths = [f"{path}/{name}" for name in fs.names(path)]
    else:
        paths = [path] if fs.exists(path) else []
    if not paths:
        raise FileNotFoundError(f"No CSV input at {path}")

    def detect_layout(file_path: str) -> CsvLayout:
        line, terminator = fs.first_line_and_end(file_path)
        header = next(csv.reader([line.removeprefix("\N{BYTE ORDER MARK}")]))
        if missing_columns := [name for name in columns if name not in header]:
            raise MissingColumns(
                f"{file_path} has no column {', '.join(missing_columns)}"
            )
        return CsvLayout(
            tuple(header), terminator or "\n", fs.outgrows_a_task(file_path)
        )

    paths_by_layout = defaultdict(list)
    with ThreadPoolExecutor(HEADER_THREADS) as pool:
        for file_path, layout in zip(paths, pool.map(detect_layout, paths)):
            paths_by_layout[layout].append(file_path)
    return (
        paths_by_layout
        if len(paths_by_layout) > 1
        else dict.fromkeys(paths_by_layout, [path])
    )
