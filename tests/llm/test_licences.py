"""Tests for the suffix automaton (against substring search) and licence scans of synthetic files."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordertrail.llm.licences import (
    LICENCE_NAMES,
    LicenceScanner,
    scan_licences,
    standard_templates,
)
from ordertrail.llm.suffix_automaton import SuffixAutomaton
from tests.comparison import assert_same_multiset, to_tuples
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    split_normalized_words,
    generate_text,
)

TEMPLATES = standard_templates()
SCANNER = LicenceScanner(TEMPLATES)
NAME_WORDS = "MIT apache General public License, license the under x é".split()
BSD = next(template.text for template in TEMPLATES if template.label == "bsd")
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""


def scan(text: str) -> tuple[list, list]:
    _, (mentions,), (spans,) = SCANNER.scan(pa.array([text]))
    return mentions, spans


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("abc", max_size=9), max_size=4), st.text("abcd", max_size=20))
def test_matching_statistics_return_longest_matching_suffixes(indexed_words, text):
    automaton = SuffixAutomaton(word.encode() for word in indexed_words)
    expected = {
        end - 1: end - start
        for end in range(1, len(text) + 1)
        for start in reversed(range(end))
        if any(text[start:end] in word for word in indexed_words)
    }
    assert {
        pos: n for pos, n, _ in automaton.matching_statistics(text.encode())
    } == expected
    assert len(automaton) <= 2 * sum(map(len, indexed_words)) + 1


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(NAME_WORDS)))
def test_reports_every_licence_name_occurrence(tokens):
    words = split_normalized_words(" ".join(tokens))
    expected = [
        (label, pos)
        for pos in range(len(words))
        for name, label in LICENCE_NAMES.items()
        if words[pos : pos + len(name.split())] == name.split()
    ]
    assert scan(" ".join(tokens))[0] == expected


def test_distinguishes_similar_templates():
    for template in TEMPLATES:
        _, spans = scan(f"{generate_text(1, 5)} {template.text} {generate_text(2, 5)}")
        assert spans == [
            (template.label, 5, 5 + len(split_normalized_words(template.text)), 1.0)
        ]


def test_span_covers_full_licence_text():
    assert scan(ISC)[1] == [("isc", 0, len(split_normalized_words(ISC)), 1.0)]


@pytest.mark.parametrize(
    "label, opening",
    [
        ("apache", "shall mean the terms and conditions for use"),
        ("gpl", "the licenses for most software and other practical works"),
        ("lgpl", "0 additional definitions"),
        ("mpl", "means each individual or legal entity that creates"),
        ("cc0", "the laws of most jurisdictions"),
        ("unlicense", "anyone is free to copy"),
    ],
)
def test_detects_licence_body_without_heading(label, opening):
    texts = (" ".join(split_normalized_words(template.text)) for template in TEMPLATES)
    (body,) = (text[text.index(opening) :] for text in texts if opening in text)
    assert [span[:3] for span in scan(body)[1]] == [(label, 0, len(body.split()))]


def test_matches_edited_text_as_one_span_but_not_reordered_or_split_text():
    words = split_normalized_words(BSD)
    edited = [*words[:20], "by", "Example", "Ltd", *words[20:40], *words[42:]]
    assert scan("\n# ".join(edited))[1] == [("bsd", 0, len(edited), 1 - 2 / len(words))]
    assert scan(" ".join(words[35:] + words[:35]))[1] == []
    assert scan(" ".join([*words[:35], generate_text(1, 50), *words[35:]]))[1] == []


def test_scan_licences_handles_typical_and_edge_case_rows(spark):
    rows = [
        (1, f"{generate_text(1, 50_000)} {BSD} MIT-License"),
        (2, "an Apache license"),
        *make_edge_case_rows(),
    ]
    expected_by_id = {1: (["bsd", "mit"], 1.0), 2: (["apache"], 0.5)}
    result = scan_licences(documents(spark, rows), SCANNER).drop("mentions", "spans")
    assert_same_multiset(
        to_tuples(result.toArrow()),
        [
            (i, len(split_normalized_words(text)), *expected_by_id.get(i, ([], 0.0)))
            for i, text in rows
        ],
    )
