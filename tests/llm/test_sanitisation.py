"""Test PII detection against reference regexes, and corpus-wide redaction of quasi-identifiers.

All names, addresses and numbers are synthetic.
"""

from __future__ import annotations

import hashlib
import math
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import create_docs, collect_sorted_by_id, generate_words
from tests.support import get_physical_plan, collect_tuples
from tillbook.llm import queries
from tillbook.llm.disclosure import DisclosurePolicy, find_risky_terms
from tillbook.llm.identifiers import find_identifiers
from tillbook.llm.sanitisation import sanitise
from tillbook.operators.lookups import BROADCAST_LIMIT_KEY
from tillbook.session import using_settings

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@@..+- (aé٣0",
    "1.",
    "255.",
    "256",
    "a@b.c",
    "4111 1111 1111 1111",
    "0000",
    "+1234",
]


def reference_identifier_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, candidate: str) -> bool:
        digits = [int(char) for char in reversed(candidate) if char.isdigit()]
        luhn_sum = sum(
            d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)
        )
        return {
            "email": True,
            "ip": kind == "ip" and max(map(int, candidate.split("."))) <= 255,
            "card": 16 <= len(digits) <= 19 and luhn_sum % 10 == 0,
            "phone": 8 <= len(digits) <= 15,
        }[kind]

    matches = (
        (kind, m)
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@settings(deadline=None, max_examples=1_000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_identifiers_match_reference_regexes(text):
    assert find_identifiers(text) == reference_identifier_spans(text)


def test_scans_long_character_runs_in_linear_time():
    assert find_identifiers("a" * 500_000 + "@ " + "7" * 500_000 + ".1") == []
    assert find_identifiers("0" * 9_000 + ".1.2.255") == [("ip", 0, 9_008)]


def test_personal_data_query_lists_identifier_spans_first(
    spark, mixed_dir, mixed_texts
):
    actual = collect_sorted_by_id(queries.personal_data(spark, mixed_dir))
    assert any(row["spans"] for row in actual)
    for row, text in zip(actual, mixed_texts, strict=True):
        spans = reference_identifier_spans(text or "")
        spans_str = ",".join(":".join(map(str, span)) for span in spans)
        assert row["base_sha256"] == hashlib.sha256(spans_str.encode()).hexdigest()
        assert row["spans"].startswith(spans_str)
        assert [row[f"n_{kind}"] for kind in PATTERNS] == [
            spans_str.count(kind) for kind in PATTERNS
        ]
        assert not any(
            text[start:end] in row["sanitised_text"] for _, start, end in spans
        )
        assert row["spans"] or row["sanitised_text"] == (text or "")


@pytest.fixture(scope="module")
def village() -> list[str]:
    """Return texts where two rare words co-occur with an email address; only one has a common stem."""
    rng = random.Random(9)
    return [
        "Ask Zwickl, the beekeeper: zw@example.org",
        "» ZWICKL the beekeeper, ask ZW@example.org",
        "Ask zw@example.org, the beekeeper Zwickl",
        "\N{BASKET} the beekeeper Zwickl has the mumps",
        "Ask Quill the miller: 10.0.0.1",
        "Another miller",
        *(" ".join(["ask the beer has", *generate_words(rng, 5)]) for _ in range(194)),
    ]


@pytest.mark.parametrize("limit", ["0", "1000000"], ids=["shuffled", "broadcast"])
def test_risky_terms_are_generalised_or_redacted_even_in_docs_without_identifier(
    spark, village, limit
):
    with using_settings(spark, {BROADCAST_LIMIT_KEY: limit}):
        actual = collect_sorted_by_id(
            sanitise(
                create_docs(spark, village),
                DisclosurePolicy(protected_words=("Mumps",)),
            )
        )
    assert [row["text"] for row in actual] == [
        "Ask [REMOVED], the bee*: [EMAIL]",
        "» [REMOVED] the bee*, ask [EMAIL]",
        "Ask [EMAIL], the bee* [REMOVED]",
        "\N{BASKET} the bee* [REMOVED] has the [REMOVED]",
        "Ask [REMOVED] the miller: [IP]",
        *village[5:],
    ]
    spans = [tuple(span.values()) for span in actual[1]["spans"]]
    assert spans == [("email", 28, 42), ("term", 2, 8), ("term", 13, 22)]


def test_protected_word_is_fully_redacted_even_if_also_a_quasi_identifier(
    spark, village
):
    actual = collect_sorted_by_id(
        sanitise(
            create_docs(spark, village),
            DisclosurePolicy(protected_words=("beekeeper",)),
        )
    )
    assert not any("bee*" in row["text"] for row in actual)
    assert actual[0]["text"] == "Ask [REMOVED], the [REMOVED]: [EMAIL]"


def test_avoids_shuffle_when_distinct_terms_fit_broadcast_limit(spark, village):
    with using_settings(spark, {BROADCAST_LIMIT_KEY: "100"}):
        result_df = sanitise(create_docs(spark, village))
    assert "Exchange" not in get_physical_plan(result_df)
    assert (
        collect_sorted_by_id(result_df)[0]["text"] == "Ask [REMOVED], the bee*: [EMAIL]"
    )


def test_disclosure_is_mutual_information_over_information_content(spark, village):
    actual = collect_tuples(
        find_risky_terms(create_docs(spark, village)).select(
            "stem_is_safe", "disclosure"
        )
    )
    expected = pytest.approx(math.log((3 / 4) / (3 / 200)) / math.log(200 / 3))
    assert sorted(actual) == [(False, expected), (False, 1), (True, expected)]
    assert (
        find_risky_terms(
            create_docs(spark, village), DisclosurePolicy(max_disclosure=0.95)
        ).count()
        == 1
    )


def test_common_words_in_heavily_duplicated_page_are_not_flagged(spark, village):
    texts = ["the beer: shop@example.org"] * 5_000 + village[6:] + ["nothing"] * 50_000
    assert find_risky_terms(create_docs(spark, texts)).isEmpty()
