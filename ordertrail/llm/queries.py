"""Corpus queries that run each operator on full tables, with signature (spark, data_dir).

The data directory contains ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). Large output values are reported
as SHA-256 digests.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    sort_array,
)

from ordertrail.llm.bpe import BytePairCodec, encode_documents
from ordertrail.llm.chosen_path import ChosenPath
from ordertrail.llm.decontamination import measure_contamination
from ordertrail.llm.licences import LicenceScanner, scan_licences, standard_templates
from ordertrail.llm.line_dedup import drop_common_lines
from ordertrail.llm.main_text import extract_main_text, train_extractor
from ordertrail.llm.near_duplicates import group_near_duplicates
from ordertrail.llm.page_archive import archive_pages, captured_pages, resolve_revisits
from ordertrail.llm.quality import fit_likelihood_ratio, evaluate_quality
from ordertrail.llm.rows import BROADCAST_KEYS, read_table
from ordertrail.llm.token_counts import TokenCounter, count_tokens
from ordertrail.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity,
)
from ordertrail.llm.warc import read_records
from ordertrail.operators.joins import broadcast_if_small
from ordertrail.sources.scratch import ScratchFolder

ENCODING_VOCABULARY = "word_bpe_49k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096

# DuckDB reference implementations, used to validate the queries that can be expressed in SQL.
SQL_FOLDER = Path(__file__).parent / "sql"


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(tokenizer_dir, name)


def _sha256(column: Column | str) -> Column:
    return sha2(column, 256)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    codec = BytePairCodec(tokenizer_file(ENCODING_VOCABULARY, tokenizer_dir))
    return encode_documents(
        read_table(spark, data_dir, "documents"), codec, decoded=True
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        _sha256(concat_ws(" ", col("token_ids").cast("array<string>"))).alias(
            "ids_sha256"
        ),
        _sha256("decoded").alias("decoded_sha256"),
    )


def _is_held_out() -> Column:
    """Flag the 20% of ids held out for model evaluation. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the holdout set."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return train_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, toxicity_model(spark, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, with its character count."""
    pages = read_table(spark, data_dir, "pages")
    articles = extract_main_text(pages, train_extractor(pages))
    return articles.withColumn("n_chars", length("text").cast("long"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap, matched item summary and contamination flag."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    sorted_item_ids = sort_array(col("item_ids").cast("array<string>"))
    return measure_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _sha256(concat_ws(",", sorted_item_ids)).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates using four-word shingles and flag the document to keep per group."""
    docs = read_table(spark, data_dir, "documents")
    groups = group_near_duplicates(docs, ChosenPath(shingle_words=4))
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence mention positions and the licences it names or quotes."""
    docs = read_table(spark, data_dir, "documents")
    return scan_licences(docs, LicenceScanner(standard_templates())).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.start").alias("first_word"),
        array_max("mentions.start").alias("last_word"),
        concat_ws(",", sort_array(array_distinct("mentions.label"))).alias(
            "base_labels"
        ),
        concat_ws(",", "labels").alias("labels"),
        "score",
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, flagging those over the 4,096-token context window."""
    counter = TokenCounter.from_file(tokenizer_file(COUNTING_VOCABULARY, tokenizer_dir))
    counts = count_tokens(read_table(spark, data_dir, "documents"), counter)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document quality metrics and verdicts, using ``quality = 1`` as the reference."""
    docs = read_table(spark, data_dir, "documents")
    reference_ids = (
        read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")
    )
    reference = docs.join(
        broadcast_if_small(reference_ids, BROADCAST_KEYS), "doc_id", "left_semi"
    )
    return evaluate_quality(docs, fit_likelihood_ratio(reference, docs))


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages as WARC to ``output`` or a scratch folder and summarize what is read back."""
    archive_dir = output or str(ScratchFolder(spark, "archive"))
    files = archive_pages(read_table(spark, data_dir, "pages"), archive_dir)
    return resolve_revisits(
        captured_pages(read_records(files)),
        payload_bytes=length("payload").cast("long"),
        payload_digest=_sha256("payload"),
    ).drop("url")


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by ten or more documents; return line counts and a digest of the rest."""
    return drop_common_lines(read_table(spark, data_dir, "documents")).select(
        "document.doc_id",
        "n_lines",
        "n_dropped",
        _sha256("kept_text").alias("kept_sha256"),
    )
