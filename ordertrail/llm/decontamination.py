"""Detect benchmark contamination in documents using phrase search over a positional index."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from ordertrail.llm.positional_index import PositionalIndex
from ordertrail.llm.rows import exclude_rows
from ordertrail.llm.words import PLAIN_WORD_PATTERN, find_all, lower_ascii
from ordertrail.operators.joins import lookup_join
from ordertrail.sources.scratch import ScratchFolder, stage


@dataclass(frozen=True)
class ContaminationRule:
    """Flags a document when matched n-grams cover at least ``min_hit_pct`` percent of its words.

    An n-gram is ``window`` consecutive words of a benchmark item, or the whole item if it is
    shorter. A match may contain up to ``slop`` inserted words.
    """

    window: int = 13
    min_hit_pct: int = 5
    slop: int = 0


def benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Split each item (``item_id``, ``text``) into n-gram phrases, skipping items with no words."""
    words = find_all(lower_ascii(col("text")), PLAIN_WORD_PATTERN)
    items = benchmark.select("item_id", words.alias("all"))
    starts = sequence(lit(1), greatest(size("all") - window + 1, lit(1)))
    windows = transform(starts, lambda start: F.slice("all", start, window))
    phrases = items.select(
        col("item_id").alias("phrase_id"), explode(windows).alias("words")
    )
    return phrases.filter(size("words") > 0)


def contamination_in_index(
    index: PositionalIndex,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Like ``measure_contamination``, but using a stored index reusable across benchmarks."""
    matches = index.search(benchmark_windows(benchmark, rule.window), rule.slop)
    hits_by_doc = matches.groupBy("key").agg(
        _count_covered_words(sort_array(collect_set(struct("start", "end")))).alias(
            "n_hit"
        ),
        sort_array(collect_set("phrase_id")).alias("item_ids"),
    )
    n_hit = coalesce("n_hit", lit(0))
    return lookup_join(index.documents(), hits_by_doc, ["key"]).select(
        "key.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= rule.min_hit_pct * col("n_words"))).alias(
            "contaminated"
        ),
        "key",
    )


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Measure benchmark contamination for every row.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``item_ids``, ``contaminated`` and ``key``.
    ``n_hit`` counts words covered by any matched n-gram, and ``item_ids`` lists the matched items.

    Texts are never truncated. A null or empty text has no words and is not flagged, and an empty
    benchmark flags nothing. Rows with null or duplicate ids are each evaluated on their own text.
    Items with a null id count towards ``n_hit`` but are not listed. Other columns are ignored.
    """
    with ScratchFolder(docs.sparkSession, "index") as scratch:
        index = PositionalIndex.build(docs, str(scratch / "segments"))
        return stage(contamination_in_index(index, benchmark, rule), "contamination")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows flagged by ``measure_contamination``, preserving all columns."""
    return exclude_rows(
        docs, measure_contamination(docs, benchmark, rule).filter("contaminated")
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of ``spans``, which must be sorted by start position."""

    def make_state(n_words: Column, max_end: Column) -> Column:
        return struct(
            n_words.cast("long").alias("words"), max_end.cast("long").alias("reach")
        )

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        return make_state(
            acc["words"] + max_end - greatest(acc["reach"], span["start"]), max_end
        )

    return aggregate(spans, make_state(lit(0), lit(0)), merge_span)["words"]
