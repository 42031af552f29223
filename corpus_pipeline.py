"""Corpus pipeline: remove toxic, duplicate and benchmark-contaminated content, then tokenize.

Each stage consumes the previous stage's output, and all but the last preserve the input schema.
Null texts pass every filter and encode to zero tokens. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from tillbook.llm.bpe import BytePairCodec, encode_documents
from tillbook.llm.decontamination import without_contaminated
from tillbook.llm.jaccard import without_near_duplicates
from tillbook.llm.line_dedup import without_repeated_lines
from tillbook.llm.queries import held_out, read_table
from tillbook.llm.toxicity import fit_toxicity, drop_toxic_documents
from tillbook.session import materialize_as_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the labelled documents in ``sf_dir`` and drop documents with P(toxic) > 0.5."""
    labels = read_table(spark, sf_dir, "labels").where(~held_out())
    return drop_toxic_documents(
        docs, fit_toxicity(read_table(spark, sf_dir, "documents"), labels)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line spans, drop documents emptied as a result, and update ``n_chars``."""
    deduped_df = without_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document with BPE and return its ``token_ids`` and ``n_tokens``."""
    return encode_documents(docs, BytePairCodec.load())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs
