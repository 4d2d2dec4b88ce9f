"""Tests for the positional index (against a brute-force scan) and the contamination rule."""

import pyarrow as pa
import pytest

from ordertrail.llm.decontamination import drop_contaminated, measure_contamination
from ordertrail.llm.positional_index import PositionalIndex
from tests.comparison import assert_same_multiset, to_tuples
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    split_normalized_words,
    generate_text,
    table,
)

ITEM_WORDS = generate_text(1, 20).split()
ITEM_NGRAM = " ".join(ITEM_WORDS[2:15])
BENCHMARK_ITEMS = [(10, " ".join(ITEM_WORDS)), (9, ITEM_NGRAM), (3, "Tiny, item!")]
BENCHMARK_ITEMS += [(4, "..."), (5, None), (None, "anon")]


def create_benchmark_df(spark, items):
    return table(spark, items, item_id=pa.int64(), text=pa.string())


def find_minimal_spans(
    words: list[str], phrase: list[str], slop: int
) -> list[tuple[int, int]]:
    def contains_phrase(start: int, end: int) -> bool:
        remaining = iter(words[start:end])
        return all(word in remaining for word in phrase)

    return [
        (start, end)
        for start in range(len(words))
        for end in range(start + 1, min(len(words), start + len(phrase) + slop) + 1)
        if contains_phrase(start, end)
        and not contains_phrase(start + 1, end)
        and not contains_phrase(start, end - 1)
    ]


@pytest.mark.parametrize("slop", [0, 2])
def test_search_matches_brute_force_across_segments_and_blocks(spark, tmp_path, slop):
    rows = [(i, generate_text(i, i % 40, vocabulary=4)) for i in range(60)] + [
        (60, None)
    ]
    phrases = [
        (i, generate_text(100 + i, 1 + i % 6, vocabulary=5).split()) for i in range(30)
    ]
    PositionalIndex.build(
        documents(spark, rows), str(tmp_path / "index"), segment_bytes=300
    )
    index = PositionalIndex.open(spark, str(tmp_path / "index"))
    queries = table(
        spark, [*phrases, (99, [])], phrase_id=pa.int64(), terms=pa.list_(pa.string())
    )
    matches = index.search(
        queries.selectExpr("phrase_id", "terms AS words"), slop, block_words=60
    )
    assert_same_multiset(
        to_tuples(matches.select("key.doc_id", "phrase_id", "start", "end").toArrow()),
        [
            (doc_id, phrase_id, *span)
            for doc_id, text in rows
            for phrase_id, phrase in phrases
            for span in find_minimal_spans(split_normalized_words(text), phrase, slop)
        ],
    )


def test_reports_hits_matched_items_and_contamination_at_threshold(spark):
    rows = [
        (1, f"{ITEM_NGRAM.upper()}. {generate_text(2, 247)}"),
        (2, f"{generate_text(3, 248)}\n{ITEM_NGRAM}"),
        (3, " ".join(ITEM_WORDS[:12])),
        (4, "-".join(ITEM_WORDS) + " tiny item TINY ITEM"),
        (4, "tiny"),
        (None, "anon"),
    ]
    expected = [
        (1, 260, 13, [9, 10], True),
        (2, 261, 13, [9, 10], False),
        (3, 12, 0, [], False),
        (4, 24, 24, [3, 9, 10], True),
        (4, 1, 0, [], False),
        (None, 1, 1, [], True),
        *(
            (i, len(split_normalized_words(text)), 0, [], False)
            for i, text in make_edge_case_rows()
        ),
    ]
    result = measure_contamination(
        documents(spark, rows + make_edge_case_rows()),
        create_benchmark_df(spark, BENCHMARK_ITEMS * 2),
    )
    assert_same_multiset(to_tuples(result.drop("key").toArrow()), expected)


@pytest.mark.parametrize("items, n_dropped", [(BENCHMARK_ITEMS, 3), ([], 0)])
def test_only_contaminated_rows_are_dropped(spark, items, n_dropped):
    rows = [
        (1, ITEM_NGRAM),
        (1, ITEM_NGRAM),
        (None, ITEM_NGRAM),
        (1, "clean"),
        (None, None),
        (None, None),
    ]
    docs = documents(spark, rows)
    result = drop_contaminated(docs, create_benchmark_df(spark, items))
    assert result.dtypes == docs.dtypes
    assert_same_multiset(
        to_tuples(result.select("doc_id", "text").toArrow()), rows[n_dropped:]
    )
