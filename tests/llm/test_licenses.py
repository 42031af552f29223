"""Test template matching against equivalent regexes, and labelling of standard license notices."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import create_docs, collect_sorted_by_id
from tillbook.llm.__main__ import main
from tillbook.llm.license_texts import FAMILY_PHRASES
from tillbook.llm.licenses import LicenseScanner, scan_licenses
from tillbook.llm.templates import Template

# Pairs of template markup and the equivalent regex over single-letter words.
TEMPLATE_FRAGMENTS = st.recursive(
    st.sampled_from(
        [
            (" a ", "a"),
            (" B, ", "b"),
            ('<<var;words="2">>', ".{0,2}"),
            ('<<var;match="a b|c">>', "(ab|c)"),
        ]
    ),
    lambda children: st.lists(children, min_size=1, max_size=3).map(
        lambda fragments: (
            f"<<beginOptional>>{''.join(markup for markup, _ in fragments)}<<endOptional>>",
            f"({''.join(pattern for _, pattern in fragments)})?",
        )
    ),
    max_leaves=6,
)

# BSD 3-Clause text with a fictitious copyright holder.
BSD_LICENSE_TEXT = """Copyright 2020 Moss & Fern Ltd.
 * Redistribution and use in source and binary forms, with or without modification, are permitted
 * provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice, this list of conditions
 *    and the following disclaimer.
 * -  Redistributions in binary form must reproduce the above copyright notice, this list of
 *    conditions and the following disclaimer in the documentation and/or other materials provided
 *    with the distribution.
 * c) Neither the name of Moss & Fern Ltd. nor the names of its contributors may be used to endorse
 *    or promote products derived from this software without specific prior written permission.
 * This software is provided by Moss & Fern ``as is'' and any express or implied warranties,
 * including, but not limited to, the implied warranties of merchantability and fitness for a
 * particular purpose are disclaimed."""


@settings(deadline=None, max_examples=400)
@given(st.lists(TEMPLATE_FRAGMENTS, max_size=3), st.text("abc", max_size=5))
def test_template_automaton_matches_equivalent_regex(fragments, body):
    template = Template("test", f"x {''.join(markup for markup, _ in fragments)} y")
    regex_match = re.fullmatch("".join(pattern for _, pattern in fragments), body)
    actual = [match[:2] for match in template.find(f"ax{body}yb")]
    assert actual == ([(1, len(body) + 3)] if regex_match else [])


@pytest.mark.parametrize(
    "markup",
    [
        "a <<beginOptional>>b",
        "a <<endOptional>>",
        "<<beginOptional>>a<<endOptional>>",
        "",
    ],
)
def test_rejects_invalid_templates(markup):
    with pytest.raises(ValueError):
        Template("broken", markup)


def test_required_text_must_match_exactly(spark):
    cases = {
        BSD_LICENSE_TEXT: ["bsd-3-clause"],
        re.sub(r"c\).*permission", "", BSD_LICENSE_TEXT, flags=re.DOTALL): [
            "bsd-2-clause"
        ],
        BSD_LICENSE_TEXT.replace("are permitted", "are not permitted"): [],
        BSD_LICENSE_TEXT.replace("must retain", "may retain"): [],
        "This work is licensed under the GNU General Public License, version 3.": [
            "gpl-3.0"
        ],
        "Licensed under CC BY-NC 4.0. All rights reserved": [
            "all-rights-reserved",
            "cc-by-nc-4.0",
        ],
        "filler " * 50_000 + "released under the terms of the MIT licence": ["mit"],
        "SPDX-License-Identifier: MIT\nLicensed under Apache License 2.0": [
            "apache-2.0",
            "mit",
        ],
        "We compared the MIT license with others, and ours is released under": [],
        "the MIT License": [],
    }
    actual = collect_sorted_by_id(scan_licenses(create_docs(spark, cases)))
    labels = [sorted(match["label"] for match in row["matches"]) for row in actual]
    assert labels == list(cases.values())
    assert 0.9 < actual[0]["matches"][0]["score"] < 1
    assert actual[6]["matches"] == [
        {"label": "mit", "first_word": 50_000, "end_word": 50_008, "score": 1}
    ]


def test_custom_templates_support_spdx_markup(spark):
    markup = (
        'Property of <<var;name="owner";original="<name>>";match=".+">>. Do not copy.'
    )
    docs = create_docs(
        spark, ["PROPERTY OF Moss & Fern - do not copy", "Property of Moss. Do copy."]
    )
    actual = collect_sorted_by_id(
        scan_licenses(docs, LicenseScanner([("private", markup)], phrases={}))
    )
    assert [[tuple(m.values()) for m in row["matches"]] for row in actual] == [
        [("private", 0, 7, 5 / 7)],
        [],
    ]


def test_license_query_counts_all_mentions(spark, mixed_dir, mixed_texts, tmp_path):
    main(["license_findings", mixed_dir, f"{tmp_path}/found"], spark)
    actual = collect_sorted_by_id(spark.read.parquet(f"{tmp_path}/found"))
    assert any(row["labels"] != row["base_labels"] for row in actual)
    for row, text in zip(actual, mixed_texts, strict=True):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        mentions = {
            offset: label
            for phrase, label in FAMILY_PHRASES.items()
            for offset in range(len(words))
            if words[offset : offset + len(phrase.split())] == phrase.split()
        }
        labels = sorted(set(mentions.values()))
        offset_bounds = min(mentions, default=None), max(mentions, default=None)
        assert tuple(row.values())[1:6] == (
            len(words),
            len(mentions),
            *offset_bounds,
            ",".join(labels),
        )
        assert set(labels) <= set(row["labels"].split(",")) and 0 <= row["score"] <= 1
