"""A positional inverted index for exact phrase and proximity search over a corpus.

The index is partitioned by document. Each row is a segment covering a few megabytes of consecutive
documents, with their terms and each term's sorted word positions in the segment. This spreads the
postings of frequent terms across all segments, and neither indexing nor searching needs a shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, inline, lit, pmod, size, xxhash64
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from ordertrail.llm.batches import (
    SLICE_BYTES,
    bounded_ranges,
    concatenated_ranges,
    slice_by_size,
)
from ordertrail.llm.rows import row_key
from ordertrail.llm.words import PLAIN_WORD_PATTERN, split_words
from ordertrail.operators.shape import union_by_name
from ordertrail.sources.scratch import ScratchFolder, stage

# Approximate number of phrase words sent to the tasks per index scan.
BLOCK_WORDS = 4_000_000

# Number of candidate matches a task checks at a time.
_CANDIDATE_BATCH_SIZE = 500_000

# Segments are large rows, so Parquet must check its buffer sizes after every row.
_PARQUET_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
    "parquet.writer.version": "v2",
}


@dataclass(frozen=True)
class PositionalIndex:
    """A persisted index. Terms are matches of ``PLAIN_WORD_PATTERN``, with A-Z lowercased."""

    segments: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, segment_bytes: int = SLICE_BYTES
    ) -> "PositionalIndex":
        """Index every word of every row into a new folder. Null text is treated as empty."""
        texts = docs.select(row_key(docs).alias("key"), "text")
        schema = (
            StructType()
            .add("keys", ArrayType(texts.schema["key"].dataType))
            .add("word_counts", ArrayType(IntegerType()))
            .add("terms", ArrayType(StringType()))
            .add("postings", ArrayType(ArrayType(IntegerType())))
        )
        segments = texts.mapInArrow(partial(_build_postings, segment_bytes), schema)
        segments.write.options(**_PARQUET_OPTIONS).parquet(path)
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        return cls(spark.read.parquet(path))

    def documents(self) -> DataFrame:
        """Return the ``key`` and ``n_words`` of every indexed row."""
        docs = self.segments.select(inline(arrays_zip("keys", "word_counts")))
        return docs.selectExpr("keys AS key", "bigint(word_counts) AS n_words")

    def search(
        self, phrases: DataFrame, slop: int = 0, block_words: int = BLOCK_WORDS
    ) -> DataFrame:
        """Find phrases (``phrase_id``, ``words``) and return ``key``, ``phrase_id`` and a span.

        The span runs from word offset ``start`` (inclusive) to ``end`` (exclusive) in the document.
        It contains the phrase's words in order and at most ``slop`` other words. For nested spans,
        only the innermost is returned. Phrases may share an id, and empty phrases never match.
        Phrases are searched one block at a time, so there is no limit on their number.
        """
        schema = (
            StructType([self.documents().schema["key"]])
            .add("phrase_id", phrases.schema["phrase_id"].dataType)
            .add("start", "long")
            .add("end", "long")
        )
        with ScratchFolder(phrases.sparkSession, "phrases") as scratch:
            distinct_phrases = phrases.select("phrase_id", "words").distinct()
            queries = scratch.stage(distinct_phrases.filter(size("words") > 0))
            n_words = queries.agg(F.sum(size("words"))).first()[0] or 1
            n_blocks = math.ceil(n_words / block_words)
            block_id = pmod(xxhash64("phrase_id", "words"), lit(n_blocks))
            matches = []
            for block in range(n_blocks):
                search = partial(
                    _search,
                    _PhraseBlock(queries.filter(block_id == block).toArrow()),
                    slop,
                )
                matches.append(
                    stage(self.segments.mapInArrow(search, schema), "matches")
                )
        return union_by_name(matches)


def _build_postings(
    segment_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_size(batch["text"], segment_bytes):
            words = split_words(batch["text"][chunk], PLAIN_WORD_PATTERN)
            sorted_entries = np.sort(
                words.ids.astype(np.int64) << 32 | np.arange(len(words.ids))
            )
            offsets = np.append(0, np.cumsum(np.bincount(words.ids)))
            segment = {
                "keys": batch["key"][chunk],
                "word_counts": pa.array(words.counts),
                "terms": words.vocabulary,
                "postings": pa.ListArray.from_arrays(
                    offsets, sorted_entries.astype(np.int32)
                ),
            }
            yield pa.record_batch(
                {
                    name: pa.ListArray.from_arrays([0, len(v)], v)
                    for name, v in segment.items()
                }
            )


class _PhraseBlock:
    """A block of phrases, grouped by length into matrices of indices into a shared vocabulary."""

    def __init__(self, table: pa.Table):
        word_lists = table["words"].combine_chunks()
        words = word_lists.flatten().fill_null("").dictionary_encode()
        self.ids = table["phrase_id"].combine_chunks()
        self.vocabulary = words.dictionary
        offsets = word_lists.offsets.to_numpy()
        self.groups = []
        for length in np.unique(np.diff(offsets)):
            rows = np.flatnonzero(np.diff(offsets) == length)
            positions = offsets[rows, None] + np.arange(length)
            self.groups.append((rows, words.indices.to_numpy()[positions]))


class _Postings:
    """A segment's posting lists, flattened into a sorted array of ``term << 32 | position``."""

    def __init__(self, posting_lists: pa.ListArray):
        self.lengths = pc.list_value_length(posting_lists).to_numpy().astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.positions = posting_lists.flatten().to_numpy()
        entries = (
            np.repeat(np.arange(len(posting_lists)) << 32, self.lengths)
            | self.positions
        )
        self._entries = np.concatenate(
            [[-1 << 32], entries, [len(posting_lists) << 32]]
        )

    def first_from(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or ``1 << 31`` if none."""
        next_entries = self._entries[
            np.searchsorted(self._entries, (terms << 32) + positions)
        ]
        return np.minimum(next_entries - (terms << 32), 1 << 31)

    def last_until(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's last position at or before the given one, or ``-1 << 31`` if none."""
        next_indices = np.searchsorted(
            self._entries, (terms << 32) + positions, "right"
        )
        return np.maximum(self._entries[next_indices - 1] - (terms << 32), -1 << 31)

    def spans(self, terms: np.ndarray, slop: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (row, start, inclusive end) for a matrix with one phrase per row."""
        frequency_order = np.argsort(self.lengths[terms], axis=1, kind="stable")
        rarest = terms[np.arange(len(terms)), frequency_order[:, 0]]
        counts = self.lengths[rarest]
        for chunk in bounded_ranges(counts * (slop + 1), _CANDIDATE_BATCH_SIZE):
            rows = np.repeat(np.arange(chunk.start, chunk.stop), counts[chunk])
            anchors = self.positions[
                concatenated_ranges(self.starts[rarest[chunk]], counts[chunk])
            ]
            starts = anchors - frequency_order[rows, 0]
            for rank in range(1, terms.shape[1]):
                offsets = frequency_order[rows, rank]
                expected = starts + offsets
                within_slop = (
                    self.first_from(terms[rows, offsets], expected - slop)
                    <= expected + slop
                )
                rows = rows[within_slop]
                starts = starts[within_slop]
            if slop:
                yield self._align(terms, rows, starts, slop)
            else:
                yield rows, starts, starts + terms.shape[1] - 1

    def _align(
        self, terms: np.ndarray, rows: np.ndarray, max_starts: np.ndarray, slop: int
    ) -> tuple[np.ndarray, ...]:
        """Return minimal matching spans that start at most ``slop`` words before ``max_starts``."""
        candidates = [
            np.repeat(rows, slop + 1),
            (max_starts[:, None] - np.arange(slop + 1)).ravel(),
        ]
        rows, starts = np.unique(candidates, axis=1)
        ends = starts - 1
        for column in terms.T:
            ends = self.first_from(column[rows], ends + 1)
        tightest_starts = ends + 1
        for column in terms.T[::-1]:
            tightest_starts = self.last_until(column[rows], tightest_starts - 1)
        is_match = (tightest_starts == starts) & (ends - starts < terms.shape[1] + slop)
        return rows[is_match], starts[is_match], ends[is_match]


def _search(
    phrases: _PhraseBlock, slop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for segment in batch.to_struct_array():
            yield from _search_segment(phrases, slop, segment)


def _search_segment(
    phrases: _PhraseBlock, slop: int, segment: pa.StructScalar
) -> Iterator[pa.RecordBatch]:
    postings = _Postings(segment["postings"].values)
    doc_offsets = np.append(0, np.cumsum(segment["word_counts"].values.to_numpy()))
    word_to_term = (
        pc.index_in(phrases.vocabulary, segment["terms"].values)
        .fill_null(-1)
        .to_numpy()
    )
    for phrase_indices, word_ids in phrases.groups:
        terms = word_to_term[word_ids]
        candidates = np.flatnonzero((terms >= 0).all(axis=1))
        for rows, starts, ends in postings.spans(
            terms[candidates].astype(np.int64), slop
        ):
            doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
            matches = {
                "key": segment["keys"].values.take(doc_indices),
                "phrase_id": phrases.ids.take(phrase_indices[candidates[rows]]),
                "start": starts - doc_offsets[doc_indices],
                "end": ends + 1 - doc_offsets[doc_indices],
            }
            yield pa.record_batch(matches).filter(ends < doc_offsets[doc_indices + 1])
