"""Test that each pipeline stage removes the injected content it targets and keeps clean documents."""

from __future__ import annotations

import random

import pyarrow as pa

import corpus_pipeline
from tests.llm.corpora import (
    collect_sorted_by_id,
    mutate_words,
    generate_words,
    write_documents,
)
from tillbook.llm.bpe import BytePairCodec, decode_documents
from tillbook.llm.queries import read_table
from tillbook.operators.lookups import BROADCAST_LIMIT_KEY
from tillbook.session import using_settings


def test_pipeline_drops_injected_docs_and_encodes_clean_docs(spark, tmp_path):
    rng = random.Random(12)

    def make_line(n_words: int = 80) -> str:
        return " ".join(generate_words(rng, n_words))

    boilerplate = "home\nshop\nabout"
    benchmark_item = make_line(30)
    unique_line = make_line()
    clean = [
        *(make_line() for _ in range(150)),
        f"{make_line()}\n{boilerplate}",
        "",
        None,
    ]
    # The toxic terms are synthetic.
    toxic = [
        f"{make_line(30)} zorg {make_line(20)} vrax {make_line(30)} zorg"
        for _ in range(30)
    ]
    near_duplicate = " ".join(mutate_words(rng, clean[3].split(), 1))
    injected = [
        clean[150],
        clean[2].upper().replace("É", "é").replace("Ü", "ü"),
        near_duplicate,
        f"{make_line()} {benchmark_item}",
    ]
    texts = [*clean, *toxic, *injected, f"{boilerplate}\n{unique_line}"]
    labelled_ids = range(len(clean) + 20)
    data_dir = write_documents(
        tmp_path,
        texts,
        labels=pa.table(
            {
                "doc_id": labelled_ids,
                "toxic": [int(i >= len(clean)) for i in labelled_ids],
            }
        ),
        benchmark=pa.table({"item_id": [0], "text": [benchmark_item]}),
    )

    # Disable broadcast joins to exercise the code paths used for a large corpus.
    with using_settings(
        spark, {BROADCAST_LIMIT_KEY: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        encoded_df = corpus_pipeline.run(spark, data_dir)
    decoded_rows = collect_sorted_by_id(
        decode_documents(encoded_df, BytePairCodec.load())
    )
    assert [tuple(row.values()) for row in decoded_rows] == [
        *((doc_id, text or "") for doc_id, text in enumerate(clean)),
        (len(texts) - 1, unique_line),
    ]


def test_line_dedup_preserves_schema_and_updates_n_chars(spark, tmp_path):
    data_dir = write_documents(tmp_path, ["a\nb\nc", "a\nb\nc\nrest", None])
    docs = read_table(spark, data_dir, "documents")
    deduped_df = corpus_pipeline.drop_repeated_lines(spark, docs, data_dir)
    assert deduped_df.dtypes == docs.dtypes
    assert [
        (row["text"], row["n_chars"]) for row in collect_sorted_by_id(deduped_df)
    ] == [
        ("a\nb\nc", 5),
        ("rest", 4),
        (None, None),
    ]
