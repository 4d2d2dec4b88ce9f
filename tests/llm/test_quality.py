"""Tests for text statistics (against pure Python) and the likelihood ratio on synthetic noise."""

from collections import Counter

from ordertrail.llm.quality import (
    LikelihoodRatio,
    fit_likelihood_ratio,
    evaluate_quality,
)
from tests.comparison import assert_same_multiset, records, to_tuples
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    split_on_whitespace,
)


def compute_expected_statistics(text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[pos : pos + 8]) for pos in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        pos + i
        for pos, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_statistics_match_python_reference(spark):
    repeated_text = f"{generate_text(1, 15)} | {generate_text(1, 15)}"
    texts = [
        *(generate_text(seed, 7 + 9 * seed, vocabulary=2) for seed in range(12)),
        *(f"{repeated_text} {generate_text(2, n_words)}" for n_words in (68, 69)),
        *(generate_text(3, n_words) for n_words in (19, 20)),
        "a\n\n \n \na\na \nA\na\r\n<#>",
        "x " * 50_000,
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    result = evaluate_quality(documents(spark, rows), LikelihoodRatio((0,)))
    expected = [
        (
            i,
            *compute_expected_statistics(text),
            not compute_expected_statistics(text)[-1],
            0.0,
        )
        for i, text in rows
    ]
    assert_same_multiset(to_tuples(result.toArrow()), expected)


def test_rejects_text_unlike_trusted_corpus_at_any_length(spark):
    clean_rows = [(i, generate_text(i, 30 + 3 * i, vocabulary=300)) for i in range(120)]
    noisy_rows = [(200 + i, text.replace(" ", "!! ")) for i, text in clean_rows[::8]]
    docs = documents(spark, clean_rows + noisy_rows)
    result = records(
        evaluate_quality(
            docs, fit_likelihood_ratio(documents(spark, clean_rows[::2]), docs)
        )
    )
    assert not any(row["base_failed"] for row in result)
    assert {row["doc_id"] for row in result if row["kept"]} == set(range(120))


def test_likelihood_ratio_is_neutral_when_either_corpus_is_empty(spark):
    docs = documents(spark, [(1, "a b c")])
    empty_docs = documents(spark, [(2, None)])
    assert fit_likelihood_ratio(empty_docs, docs, buckets=4).units == (0, 0, 0, 0)
    assert fit_likelihood_ratio(docs, empty_docs, buckets=4).units == (0, 0, 0, 0)
