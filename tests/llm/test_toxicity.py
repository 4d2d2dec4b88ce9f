"""Tests for the factorization machine and the toxicity model, using synthetic labelled text."""

import random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from ordertrail.llm.factorization import (
    Adam,
    FactorizationMachine,
    fit_factorization_machine,
    sigmoid,
)
from ordertrail.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.comparison import collect_column, to_tuples
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, table

# Synthetic terms: each slur is toxic only with its matching group, so no single term is predictive.
SLURS = ("blorf", "zintak")
GROUPS = ("quelians", "vorps")

# Random strings used as synthetic insults that are toxic regardless of context.
INSULTS = ["".join(random.Random(-i).choices(ascii_lowercase, k=8)) for i in range(400)]


def make_example(doc_id: int) -> tuple[str, int]:
    rng = random.Random(doc_id)
    slur_idx = rng.randrange(2)
    group_idx = rng.randrange(2)
    return (
        f"{SLURS[slur_idx]} {generate_text(doc_id, 8, 60)} “{GROUPS[group_idx].upper()}”!",
        int(slur_idx == group_idx),
    )


def make_varied_example(doc_id: int) -> tuple[str, int]:
    """Return a (text, label) pair drawn from a 100,000-word vocabulary.

    Of every ten examples, two contain a slur and a group, and four contain an insult.
    """
    words, (cycle, kind) = generate_text(doc_id, 40, 100_000), divmod(doc_id, 10)
    if kind < 2:
        return f"{SLURS[kind]} {words} {GROUPS[cycle % 2]}", int(kind == cycle % 2)
    if kind < 6:
        return f"{words} {INSULTS[(4 * cycle + kind) % len(INSULTS)]}", 1
    return words, 0


def train(spark, config: TrainingConfig):
    docs_df = documents(
        spark,
        [*((i, make_example(i)[0]) for i in range(400)), *make_edge_case_rows()[:3]],
    )
    labels = [
        *((i, make_example(i)[1]) for i in range(400)),
        (None, 1),
        (9000, 0),
        (9001, None),
    ]
    return train_toxicity(
        docs_df, table(spark, labels, doc_id=pa.int64(), toxic=pa.int32()), config
    )


def held_out_accuracy(spark, model) -> float:
    docs_df = documents(spark, [(i, make_example(i)[0]) for i in range(1000, 1200)])
    scores = to_tuples(score_toxicity(docs_df, model).toArrow())
    return np.mean([(score >= 0.5) == make_example(i)[1] for i, score in scores])


@pytest.fixture(scope="module")
def model(spark):
    return train(spark, TrainingConfig())


@pytest.fixture(scope="module")
def varied_model(spark):
    rows = [(i, *make_varied_example(i)) for i in range(8000)]
    labelled_df = table(
        spark, rows, doc_id=pa.int64(), text=pa.string(), toxic=pa.int32()
    )
    return train_toxicity(labelled_df, labelled_df)


def test_score_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    fm = FactorizationMachine(
        np.array([0.3]), rng.normal(size=5), rng.normal(size=(3, 5))
    )
    active_features = [0, 2, 3]
    dot_products = fm.factors.T @ fm.factors
    pairwise_sum = sum(
        dot_products[a, b] for a in active_features for b in active_features if a < b
    )
    expected = sigmoid(
        np.array([0.3 + fm.weights[active_features].sum() + pairwise_sum, 0.3])
    )
    assert fm.probabilities(
        np.zeros(3, int), np.array(active_features), 2
    ) == pytest.approx(expected)


def test_uninformative_features_get_zero_weight():
    features = np.random.default_rng(0).random((500, 3)) < 0.5
    examples = list(map(np.flatnonzero, features))
    fm = fit_factorization_machine(
        examples, features[:, 0].astype(int), np.full(3, 0.02), rank=2
    )
    assert fm.weights[0] > 3 and not fm.weights[1:].any()


def test_learns_interactions_that_linear_model_misses(spark, model):
    assert held_out_accuracy(spark, model) >= 0.98
    assert held_out_accuracy(spark, train(spark, TrainingConfig(rank=0))) <= 0.8


@pytest.mark.parametrize(
    "kinds", [range(2), range(2, 6), range(6, 10)], ids=["pairs", "insults", "clean"]
)
def test_model_is_accurate_with_large_vocabulary(spark, varied_model, kinds):
    rows = [
        (i, make_varied_example(i)[0]) for i in range(10_000, 12_000) if i % 10 in kinds
    ]
    scores = to_tuples(score_toxicity(documents(spark, rows), varied_model).toArrow())
    assert (
        np.mean([(score >= 0.5) == make_varied_example(i)[1] for i, score in scores])
        >= 0.98
    )


def test_scores_edge_case_rows_and_treats_null_as_empty(spark, model):
    scores = to_tuples(
        score_toxicity(documents(spark, make_edge_case_rows()), model).toArrow()
    )
    assert len(scores) == len(make_edge_case_rows())
    assert all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[9000] == dict(scores)[9001]


def test_drop_toxic_scores_full_text_and_preserves_schema(spark, model):
    filler = "filler " * 400_000
    docs_df = documents(
        spark, [(1, filler + "blorf quelians"), (2, filler + "blorf vorps")]
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_column(filtered_df, "doc_id") == [2]


def test_training_runs_on_executor_and_is_deterministic(spark, model, monkeypatch):
    original_descend = Adam.descend

    # The patched class is serialized with the job, so it must also work on the executors.
    def checked_descend(*args, **kwargs):
        assert TaskContext.get() is not None, "the fit ran outside a Spark task"
        original_descend(*args, **kwargs)

    monkeypatch.setattr(Adam, "descend", checked_descend)
    retrained = train(spark, TrainingConfig())
    assert np.array_equal(retrained.terms, model.terms)
    assert np.array_equal(retrained.machine.factors, model.machine.factors)
