"""Toxicity scoring with a factorization machine over hashed terms.

A term is a word or a word prefix (stem), which lets the model generalize across suffixes. The
second and third occurrences of a term are separate features, which distinguishes repeated abuse
from an isolated word regardless of text length. The latent factors capture pairwise term
interactions, such as an insult co-occurring with the name of a group.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    explode,
    log,
    struct,
    when,
    xxhash64,
)

from ordertrail.llm.batches import (
    concatenated_ranges,
    map_column,
    slice_by_size,
    to_python_strings,
)
from ordertrail.llm.factorization import FactorizationMachine, fit_factorization_machine
from ordertrail.llm.rows import bounded_sample
from ordertrail.llm.words import PLAIN_WORD_PATTERN, hash_words, split_words
from ordertrail.operators.shape import with_columns_evaluated_once
from ordertrail.sources.scratch import ScratchFolder

STEM_LENGTHS = range(3, 11)
MAX_TERM_FREQUENCY = 3
THRESHOLD = 0.5

# Non-ASCII punctuation, symbols and whitespace, which delimit words like their ASCII counterparts.
_OTHER_SEPARATORS = r"[^\x00-\x7F\pL\pM\pN]"

_MODEL_SCHEMA = (
    "used array<long>, bias array<double>, weights array<float>, factors array<float>"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training limits and hyperparameters.

    Training runs on one executor, using up to ``max_examples`` labelled documents as sparse rows
    with all their terms. ``sparsity`` scales the per-term regularization penalty, which is lower
    for more informative terms.
    """

    max_examples: int = 20_000
    rank: int = 8
    sparsity: float = 2.0
    dropout: float = 0.2


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine and its feature vocabulary of term hashes, sorted ascending."""

    terms: np.ndarray
    machine: FactorizationMachine

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is toxic. Null is scored as an empty string."""

        def score_batch(texts: pa.Array) -> pa.Array:
            scores = (self._score(texts[chunk]) for chunk in slice_by_size(texts))
            return pa.array(np.concatenate([[], *scores]))

        return arrow_udf(score_batch, "double")(text)

    def _score(self, texts: pa.Array) -> np.ndarray:
        rows, terms = _extract_terms(texts, only=self.terms)
        return self.machine.probabilities(
            rows, np.searchsorted(self.terms, terms), len(texts)
        )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Null ids and labels are ignored, and an id with conflicting labels counts as toxic. With no
    examples, the model predicts non-toxic for every text. Training is deterministic.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    with ScratchFolder(docs.sparkSession, "toxicity") as scratch:
        matched = scratch.stage(
            doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        )
        sampled_labels = broadcast(bounded_sample(matched, training.max_examples))
        texts = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
        examples = scratch.stage(
            map_column(texts, "text", _term_lists, "terms array<long>")
        )
        n_examples, n_toxic = examples.agg(
            F.count("*"), count_if(col("toxic") == 1)
        ).first()
        if n_toxic in (0, n_examples):
            return _constant_model((n_toxic + 0.1) / (n_examples + 1))
        vocabulary = _term_g_statistics(examples, n_examples, n_toxic)
        terms = vocabulary["term"].to_numpy()
        penalties = (
            training.sparsity / n_examples / (1 + vocabulary["evidence"].to_numpy())
        )
        sample = _sparse_rows(examples, terms, training.max_examples).coalesce(1)
        fitted = sample.mapInArrow(
            partial(_fit, penalties, training), _MODEL_SCHEMA
        ).toArrow()
    active_ids, bias, weights, factors = (
        column[0].values.to_numpy() for column in fitted.columns
    )
    fm = FactorizationMachine(
        bias, weights, factors.reshape(training.rank, len(active_ids))
    )
    return ToxicityModel(terms[active_ids], fm)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for each row. Null and duplicate ids pass through."""
    return docs.select("doc_id", model.score(docs["text"]).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns."""
    nested = docs.select(struct("*").alias("document"))
    scored = with_columns_evaluated_once(
        nested, {"score": model.score(col("document.text"))}
    )
    return scored.filter(col("score") < threshold).select("document.*")


def _extract_terms(
    texts: pa.Array, only: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of row indices and term hashes, sorted by row.

    Each repeat occurrence of a term within a text increments its hash by 1.
    """
    sanitized = pa.array(to_python_strings(texts), pa.string())
    normalized = pc.utf8_lower(
        pc.replace_substring_regex(sanitized, _OTHER_SEPARATORS, " ")
    )
    words = split_words(normalized, PLAIN_WORD_PATTERN)
    word_ids, hashes = _words_and_stems(words.vocabulary)
    if only is not None:
        is_known = _is_in(
            hashes, np.concatenate([only - i for i in range(MAX_TERM_FREQUENCY)])
        )
        word_ids = word_ids[is_known]
        hashes = hashes[is_known]
    distinct, term_ids = np.unique(hashes[np.argsort(word_ids)], return_inverse=True)

    n_terms = np.bincount(word_ids, minlength=len(words.vocabulary))
    indices = concatenated_ranges(
        (np.cumsum(n_terms) - n_terms)[words.ids], n_terms[words.ids]
    )
    rows = np.repeat(np.repeat(np.arange(len(texts)), words.counts), n_terms[words.ids])
    pairs, freqs = np.unique(rows << 32 | term_ids[indices], return_counts=True)
    freqs = np.minimum(freqs, MAX_TERM_FREQUENCY)
    rows = np.repeat(pairs >> 32, freqs)
    terms = concatenated_ranges(distinct[pairs % 2**32], freqs)
    selection = slice(None) if only is None else _is_in(terms, only)
    return rows[selection], terms[selection]


def _words_and_stems(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of word indices and hashes, covering each word and its stems."""
    word_lengths = pc.utf8_length(vocabulary).to_numpy()
    indices = [np.arange(len(vocabulary))]
    hashes = [hash_words(vocabulary)]
    for length in STEM_LENGTHS:
        indices.append(np.flatnonzero(word_lengths > length))
        stems = pc.utf8_slice_codeunits(
            vocabulary.take(indices[-1]), 0, length
        ).dictionary_encode()
        hashes.append(hash_words(stems.dictionary, seed=1)[stems.indices.to_numpy()])
    return np.concatenate(indices), np.concatenate(hashes).view(np.int64)


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _term_lists(texts: pa.Array) -> list[pa.Array]:
    rows, terms = _extract_terms(texts)
    return [
        pa.ListArray.from_arrays(
            np.searchsorted(rows, np.arange(len(texts) + 1)), terms
        )
    ]


def _term_g_statistics(examples: DataFrame, n_examples: int, n_toxic: int) -> pa.Table:
    """Compute the G statistic of each term's label counts against the base rate, sorted by term."""
    counts = (
        examples.select(explode("terms").alias("term"), "toxic")
        .groupBy("term")
        .agg(F.count("*").alias("seen"), F.sum("toxic").alias("toxic"))
    )

    def g_summand(count: Column, base_rate: float) -> Column:
        return when(
            count > 0, count * log(count / (col("seen") * base_rate))
        ).otherwise(0)

    rate = n_toxic / n_examples
    g_stat = 2 * (
        g_summand(counts.toxic, rate) + g_summand(counts.seen - counts.toxic, 1 - rate)
    )
    return counts.select("term", g_stat.alias("evidence")).toArrow().sort_by("term")


def _sparse_rows(examples: DataFrame, terms: np.ndarray, limit: int) -> DataFrame:
    """Encode distinct examples as indices into ``terms`` (``places``), a label and a hash ``key``.

    One id can match multiple texts, so the example ``limit`` is reapplied here.
    """

    def index_terms(term_lists: pa.Array) -> list[pa.Array]:
        indices = np.searchsorted(terms, term_lists.flatten().to_numpy()).astype(
            np.int32
        )
        offsets = term_lists.offsets.to_numpy()
        return [pa.ListArray.from_arrays(offsets - offsets[0], indices)]

    keyed = examples.select(xxhash64("doc_id", "terms").alias("key"), "terms", "toxic")
    keys = keyed.select("key").distinct().orderBy("key").limit(limit)
    (max_key,) = keys.agg(F.max("key")).first()
    sample = keyed.filter(col("key") <= max_key)
    return map_column(sample, "terms", index_terms, "places array<int>").dropDuplicates(
        ["key"]
    )


def _fit(
    penalties: np.ndarray, training: TrainingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fit on the bounded sample in key order and yield parameters for active features only."""
    examples = {
        key: (indices.values.to_numpy(), label)
        for batch in batches
        for key, indices, label in zip(
            batch["key"].to_pylist(), batch["places"], batch["toxic"].to_pylist()
        )
    }
    rows, labels = zip(*map(examples.get, sorted(examples)))
    # Add empty negative examples so that text with no known terms is not classified as toxic.
    n_empty = math.ceil(len(labels) / 20)
    rows = [*rows, *[np.empty(0, np.int32)] * n_empty]
    labels = np.pad(labels, (0, n_empty))
    fm = fit_factorization_machine(
        rows, labels, penalties, training.rank, training.dropout
    )
    active_ids = np.flatnonzero(fm.in_use())
    arrays = {"used": active_ids, **vars(fm.only(active_ids))}
    yield pa.record_batch({name: [values.ravel()] for name, values in arrays.items()})


def _constant_model(probability: float) -> ToxicityModel:
    bias = np.log([probability / (1 - probability)])
    return ToxicityModel(
        np.empty(0, np.int64), FactorizationMachine(bias, np.empty(0), np.empty((0, 0)))
    )
