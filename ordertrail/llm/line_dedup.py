"""Remove boilerplate lines that appear in many documents, such as menus and footers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from ordertrail.llm.rows import BROADCAST_KEYS, row_key
from ordertrail.llm.words import lower_ascii
from ordertrail.operators.joins import salted_lookup_join
from ordertrail.sources.scratch import ScratchFolder, stage

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_LINE_HASH = ["hash_high", "hash_low"]


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, min_length: int = 1
) -> DataFrame:
    """Remove every occurrence of lines that appear in at least ``min_documents`` documents.

    Lines are normalized for comparison by trimming whitespace and lowercasing ASCII letters. Only
    lines with at least ``min_length`` characters after normalization can be removed. The remaining
    lines keep their order, regardless of how many there are.

    Returns each input row, with all its columns, as the struct ``document``, alongside ``n_lines``,
    ``n_dropped`` and ``kept_text``. A null or empty text counts as one empty line. Rows with the
    same id (including null) and text count as one document, but all of them are returned.
    """
    drop_positions = _positions_to_drop(docs, min_documents, min_length)
    joined = (
        docs.select(struct("*").alias("document"), row_key(docs).alias("key"))
        .join(drop_positions, "key", "left")
        .select(
            "document",
            _lines(col("document.text")).alias("lines"),
            coalesce("positions", array()).alias("positions"),
        )
    )
    keep_idx = array_except(sequence(lit(0), size("lines") - 1), "positions")
    return joined.select(
        "document",
        size("lines").cast("long").alias("n_lines"),
        size("positions").cast("long").alias("n_dropped"),
        array_join(transform(keep_idx, lambda i: get("lines", i)), "\n").alias(
            "kept_text"
        ),
    )


def _lines(text: Column) -> Column:
    return split(coalesce(text, lit("")), "\n")


def _hashed_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Hash each normalized line to 128 bits, since 64 bits would collide in a large corpus."""
    lines = docs.select(
        row_key(docs).alias("key"),
        posexplode(_lines(docs["text"])).alias("position", "line"),
    ).withColumn("line", btrim("line", lit(_WHITE_SPACE)))
    return (
        lines.filter(length("line") >= min_length)
        .withColumn("line", lower_ascii(col("line")))
        .withColumns({name: xxhash64(lit(name), "line") for name in _LINE_HASH})
        .drop("line")
    )


def _positions_to_drop(
    docs: DataFrame, min_documents: int, min_length: int
) -> DataFrame:
    """Return the ``positions`` of common lines for each document ``key`` that contains any."""
    with ScratchFolder(docs.sparkSession, "lines") as scratch:
        lines = scratch.stage(_hashed_lines(docs, min_length))
        common_hashes = scratch.stage(
            lines.groupBy(*_LINE_HASH)
            .agg(count_distinct("key").alias("documents"))
            .filter(col("documents") >= min_documents)
            .select(*_LINE_HASH)
        )
        if common_hashes.count() <= BROADCAST_KEYS:
            common_lines = lines.join(broadcast(common_hashes), _LINE_HASH)
        else:
            common_lines = salted_lookup_join(lines, common_hashes, _LINE_HASH, "inner")
        positions = common_lines.groupBy("key").agg(
            collect_set("position").alias("positions")
        )
        return stage(positions, "common-lines")
