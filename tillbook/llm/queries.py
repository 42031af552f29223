"""Named corpus queries. Each applies one operator to the whole ``documents`` table.

A data directory contains ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ``source``,
``n_chars``), ``labels.parquet`` (``doc_id``, ``quality``, ``toxic``) and ``benchmark.parquet``
(``item_id``, ``text``).
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tillbook.llm.bpe import BytePairCodec, round_trip_documents
from tillbook.llm.decontamination import find_contamination
from tillbook.llm.identifiers import IDENTIFIER_KINDS
from tillbook.llm.jaccard import JaccardJoin
from tillbook.llm.licenses import scan_licenses
from tillbook.llm.line_dedup import dedup_lines
from tillbook.llm.quality_classifier import classify_quality
from tillbook.llm.quality_rules import apply_quality_rules, fit_ratio_model
from tillbook.llm.sanitisation import sanitise
from tillbook.llm.token_files import TokenFiles
from tillbook.llm.toxicity import fit_toxicity, score_toxicity
from tillbook.operators.lookups import with_keys
from tillbook.session import new_scratch_path


def reference_sql(name: str) -> str:
    """Return a query's DuckDB reference SQL. Only available for queries expressible in SQL."""
    return files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Flag the 20% of documents whose toxicity labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality, using its source as the host and language as the path."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return classify_quality(docs, labels, host=col("source"), path=col("lang"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a connected component of exact and near duplicates."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).components()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and toxic passages."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return score_toxicity(docs, fit_toxicity(docs, labels.where(~held_out()))).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "passages",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of three or more lines that already appeared earlier in the corpus."""
    return dedup_lines(read_table(spark, data_dir, "documents")).drop("removed")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return round_trip_documents(docs, BytePairCodec.load(tokenizer)).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def token_file_contents(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and checksum."""
    token_files = TokenFiles(spark, output or new_scratch_path(spark, "tokens"))
    token_files.write(read_table(spark, data_dir, "documents"), tokenizer)
    return token_files.documents().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(packed_ids) AS ids_crc32"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it resembles those labelled good."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    trusted = with_keys(
        docs.select("doc_id", "text"), labels.where("quality = 1"), "doc_id"
    )
    return apply_quality_rules(docs, fit_ratio_model(docs, trusted))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's personal identifiers, risky terms and sanitised text."""

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    identifier_spans = "filter(spans, s -> s.kind != 'term')"
    return sanitise(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in IDENTIFIER_KINDS
        ),
        f"sha2({format_spans(identifier_spans)}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
        "text AS sanitised_text",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items that each document contains."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items)


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the licences that each document mentions by name or whose text it contains."""

    def format_labels(labels_expr: str) -> str:
        return f"array_join(sort_array(array_distinct({labels_expr})), ',')"

    return scan_licenses(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(mentions)) AS n_base",
        "array_min(mentions.word) AS first_word",
        "array_max(mentions.word) AS last_word",
        f"{format_labels('mentions.label')} AS base_labels",
        f"{format_labels('concat(mentions.label, matches.label)')} AS labels",
        "coalesce(array_max(matches.score), 0) AS score",
    )
