"""Tests for line-level deduplication, using handwritten cases."""

import pytest

from ordertrail.llm import line_dedup
from tests.comparison import assert_same_multiset, to_tuples
from tests.llm.corpus import documents, make_edge_case_rows

# Each case is (input row, expected number of dropped lines, expected remaining text).
CASES = [
    ((1, "Menu\nfirst\n\n MENU\t\r\npair"), 2, "first\n\npair"),
    ((2, "second\nmenu\n\npair\npair"), 1, "second\n\npair\npair"),
    ((None, "menu"), 1, ""),
    ((3, "\nÉté\n"), 0, "\nÉté\n"),
    ((4, "été\n menu"), 0, "été\n menu"),
    *[((5, "été\nmenu"), 1, "été")] * 3,
    ((6, "menu\nown\n" * 30_000), 30_000, "own\n" * 30_000),
    *((row, 0, row[1] or "") for row in make_edge_case_rows()),
]


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_drops_lines_meeting_min_documents_from_all_documents(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(line_dedup, "BROADCAST_KEYS", broadcast_keys)
    docs = documents(spark, [row for row, _, _ in CASES])
    result = line_dedup.drop_common_lines(docs, min_documents=3)
    assert result.select("document.*").dtypes == docs.dtypes
    assert_same_multiset(
        to_tuples(
            result.select(
                "document.doc_id", "n_lines", "n_dropped", "kept_text"
            ).toArrow()
        ),
        [
            (i, (text or "").count("\n") + 1, n_dropped, kept_text)
            for (i, text), n_dropped, kept_text in CASES
        ],
    )
