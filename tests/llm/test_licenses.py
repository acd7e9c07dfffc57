"""License detection tests. All copyright holders are fictional."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bindery.llm.automaton import TemplateAutomaton
from bindery.llm.licenses import scan_licenses, template_words
from bindery.llm.queries import license_labels
from tests.comparison import assert_same_rows
from tests.llm.corpora import prose, stored_rows, make_documents_df

LICENSE_PHRASES = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}
ISC_LICENSE_TEXT = """Copyright (c) 2031, Wren Example
 * Permission to use, copy, modify, and/or distribute this software for any purpose with or without
 * fee is hereby granted, provided that the above copyright notice and this permission notice appear
 * in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND WREN EXAMPLE DISCLAIMS ALL WARRANTIES WITH
 * REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO
 * EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR
 * ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
 * CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
 * PERFORMANCE OF THIS SOFTWARE."""


def base_result(row):
    words = re.findall(rb"[0-9a-z\x80-\xff]+", (row["text"] or "").encode().lower())
    matches = sorted(
        (pos, label)
        for label, phrase in (
            (label, phrase.encode().split())
            for label, phrase in LICENSE_PHRASES.items()
        )
        for pos, word in enumerate(words)
        if word == phrase[0] and words[pos : pos + len(phrase)] == phrase
    )
    first, last = (matches[0][0], matches[-1][0]) if matches else (None, None)
    labels = ",".join(sorted({label for _, label in matches}))
    return row["doc_id"], len(words), len(matches), first, last, labels


def test_mentions_match_naive_search_and_are_included_in_labels(spark, corpus):
    result = license_labels(spark, corpus).toArrow()
    assert_same_rows(result.select(range(6)), map(base_result, stored_rows(corpus)))
    for row in result.to_pylist():
        assert set(row["base_labels"].split(",")) - {""} <= set(
            row["labels"].split(",")
        )
        assert 0 <= row["score"] <= 1 and bool(row["score"]) == bool(row["labels"])


def test_templates_allow_variation_only_in_optional_and_replaceable_text(spark):
    cases = {
        ISC_LICENSE_TEXT: ["isc"],
        f"{prose(1, 20_000)} {ISC_LICENSE_TEXT.partition('*')[2].replace('and/or', 'and')}": [
            "isc"
        ],
        ISC_LICENSE_TEXT.replace("for any purpose", "for any good purpose"): [],
        ISC_LICENSE_TEXT.replace("or without\n", "\n"): [],
        "Released under the GNU General Public License, version 3.": ["gpl-3.0", "gpl"],
        "Licensed under CC BY-NC 4.0; cc cc BY": ["cc-by-nc-4.0", "cc-by", "cc-by"],
        "// SPDX-License-Identifier: Apache-2.0": ["apache-2.0"],
        "émit license, MIT license, MIT_License": ["mit"],
        None: [],
    }
    labels_df = scan_licenses(make_documents_df(spark, *cases)).select(
        "doc_id", "licenses.label"
    )
    assert_same_rows(labels_df, enumerate(cases.values()))


@settings(deadline=None, derandomize=True, max_examples=500)
@given(st.text("abcd", max_size=12))
def test_automaton_matches_equivalent_regex(letters):
    markup = """a <<beginOptional>> b <<beginOptional>> c <<endOptional>> <<endOptional>>
        <<var;name=gap;words=1-2>> <<var;name=way;match=b|c d>> a"""
    pattern = re.compile("a(bc?)?.{1,2}(b|cd)a")
    matches = TemplateAutomaton([markup], template_words).find(letters)
    assert all(pattern.fullmatch(letters, start, end) for start, _, end in matches)
    first_match = pattern.search(letters)
    assert [start for start, _, _ in matches[:1]] == (
        [first_match.start()] if first_match else []
    )


@pytest.mark.parametrize(
    "markup",
    [
        "<<beginOptional>> a",
        "a <<endOptional>>",
        "a <<other>>",
        "<<var;name=x;words=1-2>>",
    ],
)
def test_invalid_markup_raises_value_error(markup):
    with pytest.raises(ValueError):
        TemplateAutomaton([markup], template_words)
