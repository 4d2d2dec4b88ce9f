"""Pipeline stages from raw documents to training tokens, with signature (spark, docs, data_dir).

Every stage except the last preserves its input columns. See each stage's underlying operator for
how it handles null ids and texts, duplicate rows, empty tables and extra columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, length, size, when

from ordertrail.llm.bpe import BytePairCodec, encode_documents
from ordertrail.llm.decontamination import drop_contaminated
from ordertrail.llm.line_dedup import drop_common_lines
from ordertrail.llm.near_duplicates import drop_near_duplicates
from ordertrail.llm.queries import ENCODING_VOCABULARY, tokenizer_file, toxicity_model
from ordertrail.llm.rows import read_table
from ordertrail.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in ``data_dir``."""
    return drop_toxic(docs, toxicity_model(spark, data_dir))


def remove_common_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove lines shared by ten or more documents and update ``n_chars`` if present.

    Documents with all lines removed are kept with empty text. Unaffected documents are unchanged.
    """
    cleaned_doc = col("document").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        n_chars = length("kept_text").cast(docs.schema["n_chars"].dataType)
        cleaned_doc = cleaned_doc.withField("n_chars", n_chars)
    document = when(col("n_dropped") > 0, cleaned_doc).otherwise(col("document"))
    return drop_common_lines(docs).select(inline(array(document)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate group (five-word shingles, Jaccard >= 0.8)."""
    return drop_near_duplicates(docs)


def remove_contaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark in ``data_dir``."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def tokenize(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Tokenize each document and return ``doc_id``, ``token_ids`` and ``n_tokens``."""
    codec = BytePairCodec(tokenizer_file(ENCODING_VOCABULARY, tokenizer_dir))
    return encode_documents(docs, codec).withColumn(
        "n_tokens", size("token_ids").cast("long")
    )
