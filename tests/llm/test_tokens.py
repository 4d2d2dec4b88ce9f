"""Tests that token encoding, decoding and counting match the reference tokenizer libraries."""

import json
import sys

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ordertrail.llm.bpe import BytePairCodec, decode_documents, encode_documents
from ordertrail.llm.merging import merge_symbols
from ordertrail.llm.queries import (
    COUNTING_VOCABULARY,
    ENCODING_VOCABULARY,
    tokenizer_file,
)
from ordertrail.llm.token_counts import TokenCounter, count_tokens
from tests.comparison import assert_same_multiset, to_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_edge_case_rows

EDGE_CASE_TEXT = st.text("ab e'sT.,1\n\r\t▁éΣ́ ", max_size=30) | st.text(max_size=20)


@pytest.fixture(scope="module", params=[ENCODING_VOCABULARY, "byte_bpe_50k.json"])
def codecs(request) -> tuple[BytePairCodec, Tokenizer]:
    path = tokenizer_file(request.param)
    return BytePairCodec(path), Tokenizer.from_file(str(path))


@pytest.fixture(scope="module")
def counters() -> tuple[TokenCounter, SentencePieceProcessor]:
    path = tokenizer_file(COUNTING_VOCABULARY)
    return TokenCounter.from_file(path), SentencePieceProcessor(model_file=str(path))


def assert_matches_reference(codecs, texts: list[str]) -> None:
    codec, reference = codecs
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    encoded = codec.encode(pa.array(texts), codec.new_memo())
    assert encoded.to_pylist() == expected
    assert codec.decode(encoded) == reference.decode_batch(
        expected, skip_special_tokens=False
    )


@settings(deadline=None)
@given(
    st.text("ab", max_size=14),
    st.dictionaries(
        st.tuples(*[st.text("ab", min_size=1, max_size=2)] * 2), st.integers(0, 4)
    ),
)
def test_priority_queue_merge_matches_naive_scan(word, ranks):
    symbols = list(word)
    while candidates := [
        (ranks[pair], i)
        for i, pair in enumerate(zip(symbols, symbols[1:]))
        if pair in ranks
    ]:
        _, i = min(candidates)
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    assert merge_symbols(word, ranks.get) == symbols


@settings(deadline=None, max_examples=300)
@given(text=EDGE_CASE_TEXT)
def test_codec_matches_reference_on_arbitrary_text(codecs, text):
    assert_matches_reference(codecs, [text])


def test_codec_matches_reference_across_unicode_range(codecs):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 53),
        *range(0xE000, sys.maxunicode, 409),
    ]
    assert_matches_reference(codecs, [f"a{chr(cp)}́ {chr(cp)}1" for cp in code_points])


@settings(deadline=None, max_examples=500)
@given(text=EDGE_CASE_TEXT)
def test_token_count_matches_reference_on_arbitrary_text(counters, text):
    counter, reference = counters
    assert sum(map(counter.count_word, counter.pre_tokens(text))) == len(
        reference.encode(text)
    )


def test_fast_path_excludes_tokens_unreachable_by_merging():
    scores = {
        "a": -9,
        "b": -9,
        "c": -9,
        "d": -9,
        "bc": -1,
        "ab": -2,
        "cd": -3,
        "abcd": -4,
    }
    counter = TokenCounter(scores)
    assert counter.whole_tokens == scores.keys() - {"abcd"}
    assert counter.count_word("abcd") == 3


def test_byte_level_round_trip_is_lossless():
    codec = BytePairCodec(tokenizer_file("byte_bpe_50k.json"))
    encoded = codec.encode(pa.array(EDGE_CASE_TEXTS), codec.new_memo())
    assert codec.decode(encoded[1:]) == EDGE_CASE_TEXTS[1:]
    assert codec.decode(pa.array([None, [None]], pa.list_(pa.int32()))) == ["", ""]


def test_rejects_unsupported_tokenizer_config(tmp_path):
    spec = json.loads(tokenizer_file(ENCODING_VOCABULARY).read_text(encoding="utf-8"))
    spec["model"]["ignore_merges"] = True
    (tmp_path / "other.json").write_text(json.dumps(spec), encoding="utf-8")
    with pytest.raises(ValueError, match="ignore_merges"):
        BytePairCodec(tmp_path / "other.json")


def test_encodes_and_decodes_edge_case_rows(spark, codecs):
    codec, reference = codecs
    rows = make_edge_case_rows()
    expected = [
        (i, reference.encode(text or "", add_special_tokens=False).ids)
        for i, text in rows
    ]
    encoded_df = encode_documents(documents(spark, rows), codec)
    assert_same_multiset(to_tuples(encoded_df.toArrow()), expected)
    assert_same_multiset(
        to_tuples(decode_documents(encoded_df, codec).toArrow()),
        [(i, reference.decode(ids, skip_special_tokens=False)) for i, ids in expected],
    )


def test_counts_tokens_in_edge_case_rows(spark, counters):
    counter, reference = counters
    rows = [(i, text or "") for i, text in make_edge_case_rows()]
    assert_same_multiset(
        to_tuples(
            count_tokens(documents(spark, make_edge_case_rows()), counter).toArrow()
        ),
        [(i, len(text.encode()), len(reference.encode(text))) for i, text in rows],
    )
