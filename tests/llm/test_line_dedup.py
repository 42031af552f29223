"""Test that line deduplication removes only repeat occurrences of three-line windows."""

from __future__ import annotations

import random

from tests.llm.corpora import (
    ODD_TEXTS,
    create_docs,
    collect_sorted_by_id,
    query_documents,
    create_docs_from_rows,
    write_documents,
)
from tests.support import assert_same_rows, get_physical_plan, collect_tuples
from tillbook.llm import queries
from tillbook.llm.line_dedup import dedup_lines, without_repeated_lines
from tillbook.operators.lookups import BROADCAST_LIMIT_KEY
from tillbook.session import using_settings


def test_merges_overlapping_windows_and_keeps_shorter_repeats(spark):
    texts = [
        "a\nb\nc\nd",
        "x\n a\r\n\nb\nc\nd\ny\na\nb\nz\nb\nc\nd",
        "a\nb",
        "k\nk\nk\nk\nk",
    ]
    result_df = dedup_lines(create_docs(spark, texts))
    assert "Python" not in get_physical_plan(result_df)
    actual = [
        (row["text"], [tuple(span.values()) for span in row["removed"]])
        for row in collect_sorted_by_id(result_df)
    ]
    assert actual == [
        ("a\nb\nc\nd", []),
        ("x\ny\na\nb\nz", [(1, 6), (10, 13)]),
        ("a\nb", []),
        ("k", [(1, 5)]),
    ]


def test_query_matches_reference_sql_with_salted_hot_key(spark, tmp_path):
    rng = random.Random(3)
    lines = ["", " ", *"abcdefghijklmnopqrstuvwxyz"[:12]]
    texts = [
        "\n".join(rng.choices(lines, k=rng.randint(0, 30))) for _ in range(150)
    ] + ODD_TEXTS
    data_dir = write_documents(
        tmp_path, texts + [f"{i}\nhome\nabout\nshop" for i in range(25_000)]
    )
    expected = query_documents(data_dir, queries.reference_sql("deduplicated_lines"))
    with using_settings(spark, {BROADCAST_LIMIT_KEY: "0"}):
        assert_same_rows(queries.deduplicated_lines(spark, data_dir), expected)


def test_keeps_duplicate_rows_orders_null_ids_first_and_drops_only_emptied_docs(spark):
    rows = [
        (1, "a\nb\nc"),
        (1, "a\nb\nc"),
        (2, "a\nb\nc\n"),
        (3, "d\ne\nf\ng"),
        (None, "d\ne\nf"),
    ]
    actual = collect_tuples(
        without_repeated_lines(
            create_docs_from_rows(spark, [*rows, (4, ""), (5, None)])
        )
    )
    assert sorted(actual, key=str) == [*rows[:2], (3, "g"), (4, ""), (5, None), rows[4]]


def test_long_text_with_many_duplicate_spans_is_split_once(spark):
    text = "".join(f"{i}\na\nb\nc\n" for i in range(50_000))
    (row,) = collect_sorted_by_id(without_repeated_lines(create_docs(spark, [text])))
    assert row["text"].split() == ["0", *"abc", *map(str, range(1, 50_000))]
