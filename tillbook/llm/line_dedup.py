"""Deduplicate runs of lines across a corpus, using only built-in Spark functions.

Every sliding window of three lines is hashed. The first occurrence of a window, by ``doc_id`` and
then position, is kept, and all lines covered by a later occurrence are removed. Finding duplicates
shuffles only hashes and positions. To handle skew, such as a window shared by a third of the
corpus, windows are partially aggregated before the shuffle and the lookup join is salted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, sort_array, struct

from tillbook.llm.corpus import evaluate_once, row_identity
from tillbook.operators.lookups import join_lookup
from tillbook.session import materialize_as_table

LINES_SQL = r"split(coalesce(string(text), ''), '\n')"


def dedup_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove duplicate line windows and report the removed lines for each row.

    Returns ``doc_id``, the deduplicated ``text``, ``n_lines``, ``n_removed_lines`` and ``removed``.
    ``removed`` lists the merged line ranges, zero-based and end-exclusive. Lines are split on line
    feeds and compared after trimming spaces, tabs and carriage returns. Blank lines are skipped
    when building windows, but are removed if they fall inside a removed window.

    A text with too few lines for a window is unchanged, and a null text stays null. Null ids sort
    first. Rows with the same id and text count as one document and get the same result; different
    texts with the same id are ordered by their hash.
    """
    return _deduplicate_lines(docs.select("doc_id", "text"), window_lines).select(
        "original.doc_id", "text", "n_lines", "n_removed_lines", "removed"
    )


def without_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Return ``docs`` with texts from :func:`dedup_lines`, dropping rows that become blank."""
    return (
        _deduplicate_lines(docs, window_lines)
        .where("n_removed_lines = 0 OR text RLIKE '[^ \\t\\r\\n]'")
        .select(col("original").withField("text", col("text")).alias("changed"))
        .select("changed.*")
    )


def _deduplicate_lines(docs: DataFrame, window_lines: int) -> DataFrame:
    if window_lines < 1:
        raise ValueError("window_lines must be at least 1")
    removed_ranges = materialize_as_table(
        _merge_ranges(_find_duplicate_windows(docs, window_lines))
    )
    keyed_docs = docs.select(row_identity(), struct("*").alias("original"))
    return (
        join_lookup(
            keyed_docs, removed_ranges, "identity", spread_by="identity", how="left"
        )
        .selectExpr(
            "original", "original.text", "coalesce(removed, array()) AS removed"
        )
        .select("original", "removed", evaluate_once(expr(LINES_SQL)).alias("lines"))
        .selectExpr(
            "original",
            "removed",
            "bigint(size(lines)) AS n_lines",
            """flatten(zip_with(
                array_prepend(removed.end, 0),
                array_append(removed.start, size(lines)),
                (start, end) -> slice(lines, start + 1, end - start)
            )) AS kept""",
        )
        .selectExpr(
            "original",
            r"if(original.text IS NULL, NULL, array_join(kept, '\n')) AS text",
            "n_lines",
            "n_lines - size(kept) AS n_removed_lines",
            "removed",
        )
    )


def _find_duplicate_windows(docs: DataFrame, window_lines: int) -> DataFrame:
    windows = materialize_as_table(_hash_line_windows(docs, window_lines))
    position = struct("identity", "start")
    duplicate_digests = materialize_as_table(
        windows.groupBy("digest")
        .agg(F.min(position).alias("earliest"), count("*").alias("occurrences"))
        .where("occurrences > 1")
        .drop("occurrences")
    )
    return join_lookup(windows, duplicate_digests, "digest", "identity").where(
        position != col("earliest")
    )


def _hash_line_windows(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return each window's line range and 128-bit digest; 64 bits would collide in a large corpus."""
    contents_sql = ", ".join(
        f"filled[i + {offset}].content" for offset in range(window_lines)
    )
    non_blank_lines_sql = rf"""filter(
        transform({LINES_SQL}, (line, n) -> struct(n AS number, btrim(line, ' \t\r') AS content)),
        line -> line.content != ''
    )"""
    windows_sql = f"""transform(
        slice(filled, 1, greatest(size(filled) - {window_lines - 1}, 0)),
        (line, i) -> struct(
            struct(xxhash64(0, {contents_sql}) AS high, xxhash64(1, {contents_sql}) AS low) AS digest,
            line.number AS start,
            filled[i + {window_lines - 1}].number + 1 AS end
        )
    )"""
    return docs.select(
        row_identity(), evaluate_once(expr(non_blank_lines_sql)).alias("filled")
    ).selectExpr("identity", f"inline({windows_sql})")


def _merge_ranges(windows: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent windows. Assumes ends increase with starts."""
    return (
        windows.groupBy("identity")
        .agg(sort_array(collect_set(struct("start", "end"))).alias("spans"))
        .selectExpr(
            "identity",
            """zip_with(
                filter(spans, (s, i) -> i = 0 OR s.start > get(spans, i - 1).end),
                filter(spans, (s, i) -> i = size(spans) - 1 OR s.end < get(spans, i + 1).start),
                (opening, closing) -> struct(opening.start AS start, closing.end AS end)
            ) AS removed""",
        )
    )
