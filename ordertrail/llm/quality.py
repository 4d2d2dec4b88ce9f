"""Quality filtering using simple text statistics and a hashed n-gram likelihood ratio.

The ratio follows Xie et al., "Data Selection for Language Models via Importance Resampling"
(2023): one multinomial over hashed unigrams and bigrams models trusted text, and another the raw
corpus. Here documents are thresholded instead of resampled. All row-level processing uses built-in
Spark functions.
"""

import json
import math
import re
from dataclasses import dataclass
from string import punctuation, whitespace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    explode_outer,
    from_json,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ordertrail.llm.words import WHITESPACE_WORD_PATTERN, find_all
from ordertrail.operators.shape import alias_columns, with_columns_evaluated_once

BUCKETS = 1 << 14

# Must be a power of two, because a window's hash combines the hashes of its two halves.
REPEAT_WINDOW = 8

# ASCII punctuation runs are separate tokens and case is preserved: both help detect low-quality text.
_TOKEN = f"[^{re.escape(punctuation)}{whitespace}]+|[{re.escape(punctuation)}]+"
_SYMBOLS = "#*$%&|<>"

# Log ratios are quantized to integer multiples of this unit so that their sums are exact.
_NATS_PER_UNIT = 1e-3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to be kept. ``min_log_ratio`` is in nats per n-gram."""

    min_words: int = 20
    max_repeat_pct: int = 30
    min_log_ratio: float = -0.1


@dataclass(frozen=True)
class LikelihoodRatio:
    """The log ratio of trusted to raw probability for each n-gram hash bucket."""

    units: tuple[int, ...]

    def mean_over(self, ngrams: Column) -> Column:
        """Return the mean log ratio of an array of n-gram hashes, or 0 if it is empty."""
        log_ratios = from_json(lit(json.dumps(self.units)), "array<double>")
        total = aggregate(
            ngrams,
            lit(0.0),
            lambda acc, ngram: acc + get(log_ratios, pmod(ngram, lit(len(self.units)))),
        )
        return total * _NATS_PER_UNIT / greatest(size(ngrams), lit(1))


def fit_likelihood_ratio(
    trusted: DataFrame, raw: DataFrame, buckets: int = BUCKETS, smoothing: float = 10.0
) -> LikelihoodRatio:
    """Fit the ratio on the n-grams in both tables' ``text``. Only bucket totals are collected.

    Each bucket's trusted count is compared with the count expected from the raw corpus.
    ``smoothing`` is added to both, so sparse buckets get a ratio near 1. If either table has no
    text, every ratio is 1.
    """
    trusted_counts = _bucket_counts(trusted, buckets)
    raw_counts = _bucket_counts(raw, buckets)
    if not any(raw_counts):
        return LikelihoodRatio((0,) * buckets)
    scale = sum(trusted_counts) / sum(raw_counts)
    return LikelihoodRatio(
        tuple(
            round(
                math.log((n_trusted + smoothing) / (scale * n_raw + smoothing))
                / _NATS_PER_UNIT
            )
            for n_trusted, n_raw in zip(trusted_counts, raw_counts)
        )
    )


def evaluate_quality(
    docs: DataFrame, ratio: LikelihoodRatio, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and pass/fail flags for every row, in one pass without a shuffle.

    ``n_words`` counts words separated by ASCII whitespace and ``word_chars`` their characters.
    ``n_symbols`` counts the characters ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that
    duplicate an earlier line, and ``n_repeat_words`` the words in repeated eight-word windows.
    A document is ``kept`` unless ``base_failed`` is set (too few words or too many repeated words)
    or its ``log_ratio`` is below the threshold. Values exactly at a threshold pass.

    Texts are never truncated. Null or empty text scores zero on every metric and fails. Null and
    duplicate ids pass through, and other columns are ignored.
    """
    text = col("text")
    df = docs.select("doc_id", coalesce(text, lit("")).alias("text"))
    df = _with_ngrams(df).withColumn("words", find_all(text, WHITESPACE_WORD_PATTERN))
    df = _with_repeated_starts(df).withColumn(
        "lines",
        F.filter(split(text, "\n"), lambda line: line.rlike(WHITESPACE_WORD_PATTERN)),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": F.length(concat_ws("", "words")),
        "n_symbols": regexp_count(text, lit(f"[{_SYMBOLS}]")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_covered_words(col("repeated_starts")),
    }
    metrics = {name: count.cast("long") for name, count in counts.items()}
    df = with_columns_evaluated_once(
        df, metrics | {"log_ratio": ratio.mean_over(col("ngrams"))}
    )
    base_failed = (col("n_words") < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_pct * col("n_words")
    )
    passed = ~base_failed & (col("log_ratio") >= rules.min_log_ratio)
    flags = alias_columns({"base_failed": base_failed, "kept": passed})
    return df.select("doc_id", *counts, *flags, "log_ratio")


def _with_ngrams(df: DataFrame) -> DataFrame:
    """Add ``ngrams``: hashes of each token, alone and paired with the previous token, if any."""
    unigrams = transform(find_all(col("text"), _TOKEN), lambda token: F.hash(token))
    bigrams = transform(
        "unigrams", lambda token, idx: F.hash(get("unigrams", idx - 1), token)
    )
    return df.withColumn("unigrams", unigrams).withColumn(
        "ngrams", concat("unigrams", bigrams)
    )


def _bucket_counts(docs: DataFrame, buckets: int) -> list[int]:
    ngrams = _with_ngrams(docs.select("text")).select(
        explode_outer("ngrams").alias("ngram")
    )
    counts = dict(ngrams.groupBy(pmod("ngram", lit(buckets))).count().collect())
    return [counts.get(bucket, 0) for bucket in range(buckets)]


def _with_repeated_starts(df: DataFrame) -> DataFrame:
    """Add ``repeated_starts``: the sorted start positions of windows that occur more than once.

    Sorting makes duplicate windows adjacent, which keeps the cost for long texts at O(n log n).
    """
    df = df.withColumn("runs", transform("words", lambda word: xxhash64(word)))
    for level in range(REPEAT_WINDOW.bit_length() - 1):
        df = df.withColumn("runs", _double_window_hashes(col("runs"), 1 << level))
    windows = F.slice("runs", 1, greatest(size("words") - (REPEAT_WINDOW - 1), lit(0)))
    indexed_windows = transform(
        "windows",
        lambda window, idx: struct(window.alias("window"), idx.alias("start")),
    )
    has_duplicates = size(array_distinct("windows")) < size("windows")

    def is_duplicate(entry: Column, idx: Column) -> Column:
        prev_entry = get("by_window", idx - 1)
        next_entry = get("by_window", idx + 1)
        return (entry["window"] == prev_entry["window"]) | (
            entry["window"] == next_entry["window"]
        )

    starts = sort_array(F.filter("by_window", is_duplicate)["start"])
    return (
        df.withColumn("windows", windows)
        .withColumn("by_window", when(has_duplicates, sort_array(indexed_windows)))
        .withColumn("repeated_starts", coalesce(starts, array()))
    )


def _double_window_hashes(hashes: Column, length: int) -> Column:
    """Combine hashes of ``length``-word windows into hashes of windows twice as long."""
    next_hashes = F.slice(hashes, length + 1, size(hashes))
    return zip_with(
        hashes,
        next_hashes,
        lambda left, right: shiftleft(left, length).bitwiseXOR(right),
    )


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by windows at the given start positions, which must be ascending."""
    word_counts = transform(
        starts,
        lambda start, idx: least(get(starts, idx + 1) - start, lit(REPEAT_WINDOW)),
    )
    return aggregate(word_counts, lit(0), lambda acc, count: acc + count)
