"""Test all operators on nulls, duplicate rows, long text, column name conflicts and empty input."""

from __future__ import annotations

import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tests.llm.corpora import ODD_TEXTS, generate_words, create_docs_from_rows
from tests.support import collect_dicts
from tillbook.llm.bpe import BytePairCodec, encode_documents
from tillbook.llm.decontamination import find_contamination, without_contaminated
from tillbook.llm.jaccard import without_near_duplicates
from tillbook.llm.licenses import scan_licenses
from tillbook.llm.line_dedup import dedup_lines, without_repeated_lines
from tillbook.llm.quality_classifier import classify_quality
from tillbook.llm.quality_rules import apply_quality_rules, fit_ratio_model
from tillbook.llm.sanitisation import sanitise
from tillbook.llm.token_files import TokenFiles
from tillbook.llm.toxicity import fit_toxicity, score_toxicity, drop_toxic_documents
from tillbook.session import new_scratch_path

# Column names that the operators also use, plus one that requires quoting.
CONFLICTING_COLUMNS = "identity original removed matches label score words site terms count _salt a.b".split()


def make_labels(docs: DataFrame) -> DataFrame:
    label_expr = "IF(doc_id % 3 = 2, NULL, int(doc_id % 3))"
    return docs.selectExpr(
        "doc_id", f"{label_expr} AS toxic", f"{label_expr} AS quality"
    )


def make_benchmark(docs: DataFrame) -> DataFrame:
    unmatched_text_expr = (
        "IF(doc_id > 3, 'six words that no text has', left(text, 3)) AS text"
    )
    return docs.selectExpr("nullif(doc_id, 5) AS item_id", unmatched_text_expr)


def token_files(docs: DataFrame) -> DataFrame:
    files = TokenFiles(docs.sparkSession, new_scratch_path(docs.sparkSession, "tokens"))
    files.write(docs)
    return files.documents().drop("start")


ROW_PRESERVING_OPERATORS = {
    "quality classifier": lambda docs: classify_quality(
        docs, make_labels(docs), docs.site, lit(None)
    ),
    "quality rules": lambda docs: apply_quality_rules(
        docs, fit_ratio_model(docs, docs)
    ),
    "toxicity": lambda docs: score_toxicity(
        docs, fit_toxicity(docs, make_labels(docs))
    ),
    "line dedup": dedup_lines,
    "encoding": lambda docs: encode_documents(docs, BytePairCodec.load()),
    "token files": token_files,
    "sanitisation": sanitise,
    "contamination": lambda docs: find_contamination(docs, make_benchmark(docs)),
    "licences": scan_licenses,
}
FILTERS = {
    "toxic": lambda docs: drop_toxic_documents(
        docs, fit_toxicity(docs, make_labels(docs))
    ),
    "repeated lines": without_repeated_lines,
    "near duplicates": without_near_duplicates,
    "contaminated": lambda docs: without_contaminated(docs, make_benchmark(docs)),
}
OPERATORS = ROW_PRESERVING_OPERATORS | FILTERS


@pytest.fixture(scope="module")
def odd_docs(spark, tmp_path_factory) -> DataFrame:
    rng = random.Random(11)
    long_text = "\n".join(" ".join(generate_words(rng, 5)) for _ in range(30_000))
    rows = [
        *enumerate([*ODD_TEXTS, long_text]),
        (5, ODD_TEXTS[5]),
        (None, "no id"),
        (None, None),
    ]
    extra_columns = (
        when(col("doc_id") > 2, "mine").alias(name) for name in CONFLICTING_COLUMNS
    )
    path = str(tmp_path_factory.mktemp("odd") / "documents")
    create_docs_from_rows(spark, rows).select(*extra_columns, "*").write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def results(odd_docs):
    """Run each operator on edge-case and empty inputs, concurrently as small jobs mostly wait."""
    inputs = {"odd": odd_docs, "empty": odd_docs.where("doc_id < 0")}
    with ThreadPoolExecutor(4) as pool:
        yield {
            (name, input_name): pool.submit(
                lambda transform, docs: collect_dicts(transform(docs)), operator, docs
            )
            for name, operator in OPERATORS.items()
            for input_name, docs in inputs.items()
        }


@pytest.mark.parametrize("name", ROW_PRESERVING_OPERATORS)
def test_preserves_rows_and_returns_identical_results_for_duplicates(
    odd_docs, results, name
):
    actual = results[name, "odd"].result()
    assert Counter(row["doc_id"] for row in actual) == Counter(
        row["doc_id"] for row in collect_dicts(odd_docs)
    )
    original, duplicate = (row for row in actual if row["doc_id"] == 5)
    assert original == duplicate
    for row in actual:
        assert all(
            value is not None
            for column, value in row.items()
            if column not in ("doc_id", "text", "host", "path")
        )
        assert 0 <= row.get("score", 0) <= 1


@pytest.mark.parametrize("name", FILTERS)
def test_filter_leaves_clean_rows_unchanged(odd_docs, results, name):
    assert sorted(map(str, results[name, "odd"].result())) == sorted(
        map(str, collect_dicts(odd_docs))
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_output(results, name):
    assert results[name, "empty"].result() == []
