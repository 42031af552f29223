"""Helpers for building small test corpora. All texts, names and numbers are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import data_folder

SYLLABLES = [
    "ba",
    "ce",
    "di",
    "fo",
    "gu",
    "ha",
    "ké",
    "lo",
    "mi",
    "nü",
    "po",
    "ra",
    "si",
    "tu",
]

# Edge cases that tend to break tokenizers, offsets and line handling.
ODD_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n\n\n",
    "one",
    "One  TWO\tthree\r\nfour",
    "ÉCOLE école İstanbul ẞ \N{NO-BREAK SPACE}x\N{IDEOGRAPHIC SPACE}\N{IDEOGRAPHIC SPACE}y",
    "日本語のテキスト \N{BASKET}\N{BASKET} e\N{COMBINING ACUTE ACCENT} \0 nul",
    "it's we'll 'tis ''s 'S I'd've  'm\n're <|endoftext|> <|endoftext|>'s <|endoftext",
    "a" * 301 + " " * 70 + "!" * 90,
    "again " * 400,
]


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def mutate_words(rng: random.Random, words: list[str], n_mutations: int) -> list[str]:
    words = list(words)
    for index in rng.sample(range(len(words)), n_mutations):
        words[index] = f"x{rng.randrange(10**6)}"
    return words


def create_docs_from_rows(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` pairs, with at most three partitions."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).coalesce(3)


def create_docs(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_docs_from_rows(spark, enumerate(texts))


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    return df.toArrow().sort_by("doc_id").to_pylist()


def stored(scale_factor: str, table_name: str) -> list[dict]:
    return pq.read_table(
        f"{data_folder(scale_factor)}/{table_name}.parquet"
    ).to_pylist()


def write_documents(data_dir, texts: list[str | None], **tables: pa.Table) -> str:
    """Write a documents table of ``texts`` and any extra tables to Parquet; return the directory."""
    documents = pa.table(
        {
            "doc_id": pa.array(range(len(texts)), pa.int64()),
            "text": pa.array(texts, pa.string()),
            "lang": pa.nulls(len(texts), pa.string()),
            "source": pa.nulls(len(texts), pa.string()),
            "n_chars": pa.array(
                [None if t is None else len(t) for t in texts], pa.int64()
            ),
        }
    )
    for name, table in {"documents": documents, **tables}.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def query_documents(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return connection.sql(sql).to_arrow_table().to_pylist()
