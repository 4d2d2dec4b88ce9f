"""Tests for the corpus queries and the end-to-end pipeline on full data directories."""

import html
import re
import zlib
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from ordertrail.llm import queries
from ordertrail.queries.plain_sql import statement
from tests.comparison import (
    assert_matches_sql,
    assert_same_multiset,
    records,
    to_tuples,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_edge_case_rows,
    split_normalized_words,
    generate_text,
)
from tests.llm.test_near_duplicates import brute_force_deduplicate, apply_random_edits
from tests.llm.test_quality import compute_expected_statistics

COLUMNS = {
    queries.bpe_round_trip: "doc_id n_tokens ids_sha256:string decoded_sha256:string",
    queries.toxicity_scores: "doc_id held_out:boolean score:double predicted:int",
    queries.page_main_text: "page_id url:string text:string n_chars",
    queries.benchmark_contamination: "doc_id n_words n_hit n_items items_sha256:string "
    "contaminated:boolean",
    queries.near_duplicate_groups: "doc_id n_shingles component_id kept:boolean",
    queries.licence_findings: "doc_id n_words n_base first_word last_word base_labels:string "
    "labels:string score:double",
    queries.document_token_counts: "doc_id n_bytes n_tokens over_limit:boolean",
    queries.quality_verdicts: "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words "
    "base_failed:boolean kept:boolean log_ratio:double",
    queries.warc_round_trip: "page_id payload_bytes payload_digest:string record_type:string "
    "refers_to",
    queries.common_line_removal: "doc_id n_lines n_dropped kept_sha256:string",
    corpus_pipeline.run: "doc_id token_ids:array<int> n_tokens",
}
TABLES = ("documents", "labels", "benchmark", "pages")


def read(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return to_tuples(
        pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    )


def write_data_dir(data_dir: Path, template_dir: str, **rows: list[dict]) -> str:
    """Write the given rows to a data directory using the sample schemas plus conflicting columns."""
    for name in TABLES:
        extra_fields = [(column, pa.string()) for column in CONFLICTING_COLUMNS]
        schema = pa.schema(
            [*pq.read_schema(f"{template_dir}/{name}.parquet"), *extra_fields]
        )
        pq.write_table(
            pa.Table.from_pylist(rows.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(sample_dir) -> list[tuple[int, str]]:
    return read(sample_dir, "documents", "doc_id", "text")


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(queries.tokenizer_file(queries.ENCODING_VOCABULARY)))


@pytest.mark.parametrize("query", COLUMNS, ids=lambda query: query.__name__)
def test_empty_input_returns_no_rows_with_expected_schema(
    spark, sample_dir, tmp_path, query
):
    result_df = query(spark, write_data_dir(tmp_path, sample_dir))
    assert result_df.dtypes == [
        (*field.split(":"), "bigint")[:2] for field in COLUMNS[query].split()
    ]
    assert result_df.collect() == []


@pytest.mark.parametrize(
    "query",
    [
        queries.common_line_removal,
        queries.benchmark_contamination,
        queries.warc_round_trip,
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    sql = statement(query.__name__, [queries.SQL_FOLDER])
    assert_matches_sql(query(spark, sample_dir), sql, sample_dir)


def test_encoding_matches_reference_tokenizer(spark, sample_dir, texts, tokenizer):
    encoded = [
        (i, tokenizer.encode(text, add_special_tokens=False).ids) for i, text in texts
    ]
    expected = [
        (
            i,
            len(ids),
            sha256_hex(" ".join(map(str, ids))),
            sha256_hex(tokenizer.decode(ids, False)),
        )
        for i, ids in encoded
    ]
    assert_same_multiset(
        to_tuples(queries.bpe_round_trip(spark, sample_dir).toArrow()), expected
    )


def test_token_counts_match_sentencepiece(spark, sample_dir, texts):
    model = SentencePieceProcessor(
        str(queries.tokenizer_file(queries.COUNTING_VOCABULARY))
    )
    expected = [
        (i, len(t.encode()), n := len(model.encode(t)), n > 4096) for i, t in texts
    ]
    assert_same_multiset(
        to_tuples(queries.document_token_counts(spark, sample_dir).toArrow()), expected
    )


def test_near_duplicates_match_brute_force(spark, sample_dir, texts):
    groups_df = queries.near_duplicate_groups(spark, sample_dir)
    assert_same_multiset(
        to_tuples(groups_df.toArrow()), brute_force_deduplicate(texts, 4)
    )


def test_licence_findings_match_regex_search(spark, sample_dir, texts):
    findings = {
        row["doc_id"]: row
        for row in records(queries.licence_findings(spark, sample_dir))
    }
    for doc_id, text in texts:
        row, padded_text = (
            findings[doc_id],
            f" {' '.join(split_normalized_words(text))} ",
        )
        matches = re.finditer(" (?=(mit|apache|general public) license )", padded_text)
        starts = [padded_text.count(" ", 0, match.start()) for match in matches]
        assert row["n_base"] == len(starts)
        assert [row["first_word"], row["last_word"]] == (
            starts[:1] + starts[-1:] or [None, None]
        )
        assert set(row["base_labels"].split(",")) - {""} <= set(
            row["labels"].split(",")
        )
        assert ("cc-by-nc" in row["labels"]) == (" cc by nc 4 " in padded_text)


def test_quality_verdicts_match_labels_without_udfs_or_shuffles(
    spark, sample_dir, texts
):
    verdicts_df = queries.quality_verdicts(spark, sample_dir)
    plan = verdicts_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
    rows = to_tuples(verdicts_df.toArrow())
    assert_same_multiset(
        [row[:7] for row in rows],
        [(i, *compute_expected_statistics(text)) for i, text in texts],
    )
    labels = dict(read(sample_dir, "labels", "doc_id", "quality"))
    eval_pairs = [
        (row[7], labels[row[0]]) for row in rows if row[0] in labels and row[1] >= 20
    ]
    assert np.mean([predicted == label for predicted, label in eval_pairs]) >= 0.98


def test_main_text_matches_article_element(spark, sample_dir):
    def extract_article(page: str) -> str:
        parts = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<.*?>", "", part)).split()) for part in parts
        )
        return "\n\n".join(filter(None, blocks))

    rows = read(sample_dir, "pages", "page_id", "url", "html")
    expected = [
        (i, url, text := extract_article(page), len(text)) for i, url, page in rows
    ]
    assert_same_multiset(
        to_tuples(queries.page_main_text(spark, sample_dir).toArrow()), expected
    )


def test_detects_toxicity_in_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    label_by_id = dict(read(data_dir, "labels", "doc_id", "toxic"))
    rows = to_tuples(queries.toxicity_scores(spark, data_dir).toArrow())
    assert all(held_out == (zlib.crc32(b"%d" % i) % 5 == 0) for i, held_out, *_ in rows)
    eval_rows = [
        (label_by_id[i], *outputs)
        for i, held_out, *outputs in rows
        if held_out and i in label_by_id
    ]
    labels, scores, predicted = np.array(eval_rows).T
    assert np.mean(scores[labels == 1, None] > scores[labels == 0]) >= 0.95
    assert (
        predicted[labels == 1].mean() >= 0.85 and predicted[labels == 0].mean() <= 0.01
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    held_out_mask = [zlib.crc32(b"%d" % i) % 5 == 0 for i in range(100)]
    docs = [
        {"doc_id": i, "text": "blorf" if held_out else "fine"}
        for i, held_out in enumerate(held_out_mask)
    ]
    labels = [
        {"doc_id": i, "toxic": int(held_out)}
        for i, held_out in enumerate(held_out_mask)
    ]
    data_dir = write_data_dir(tmp_path, sample_dir, documents=docs, labels=labels)
    assert queries.toxicity_scores(spark, data_dir).where("predicted = 1").isEmpty()


def test_pipeline_applies_every_stage(spark, sample_dir, tmp_path, tokenizer):
    # "blorf" is a synthetic toxic term.
    toxic = [(100 + i, f"{generate_text(100 + i, 60)} blorf") for i in range(30)]
    clean = [(i, generate_text(i + 10, 200)) for i in range(60)]
    with_footer = [(i, f"{text}\nShared footer") for i, text in clean]
    near_duplicate = (200, apply_random_edits(clean[0][1], 1, 1))
    contaminated = (201, generate_text(500, 40))
    rows = [*toxic, *with_footer, near_duplicate, contaminated, *make_edge_case_rows()]
    data_dir = write_data_dir(
        tmp_path,
        sample_dir,
        documents=[{"doc_id": i, "text": text} for i, text in rows],
        labels=[{"doc_id": i, "toxic": int(i >= 100)} for i, _ in toxic + clean],
        benchmark=[{"item_id": 1, "text": generate_text(500, 15)}],
    )
    expected = [
        (i, tokenizer.encode(text or "").ids)
        for i, text in [*clean, *set(make_edge_case_rows())]
    ]
    actual = to_tuples(corpus_pipeline.run(spark, data_dir).toArrow())
    assert_same_multiset(actual, [(i, ids, len(ids)) for i, ids in expected])
