"""Shared model utilities: time-based train/test splits, classifier training and scoring."""

import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, log10, signum, struct, when

from ordertrail.functions.times import timestamp_lit
from ordertrail.operators.shape import create_values_df, alias_columns, union_by_name
from ordertrail.sources.scratch import stage

log = logging.getLogger(__name__)

Features = Mapping[str, Column]

MAX_ITERATIONS = 100

_NUM_HASH_FEATURES = 1 << 16
# Ridge penalty for the whole training set: a category needs a few dozen rows to affect the fit.
_PENALTY = 10.0


def warn_if_unconverged(model_name: str, iterations: int, max_iterations: int) -> None:
    """Log a warning if training reached the iteration limit."""
    if iterations >= max_iterations:
        log.warning(
            "The %s model did not converge in %d iterations", model_name, max_iterations
        )


def split_by_time(time_col: str, test_from: datetime) -> Column:
    """Return a chronological split: ``train`` before ``test_from`` and ``test`` otherwise."""
    return (
        when(col(time_col) < timestamp_lit(test_from), "train")
        .otherwise("test")
        .alias("split")
    )


def magnitude(value: Column) -> Column:
    """Encode a number's sign and order of magnitude as a categorical feature."""
    return (signum(value) * ceil(log10(F.abs(value) + 1))).cast("int").cast("string")


def train_classifier(
    train_df: DataFrame,
    features: Features,
    label_col: str,
    model_path: str,
    max_iterations: int = MAX_ITERATIONS,
) -> None:
    """Train and save a classifier for the boolean ``label_col``. ``model_path`` must not exist.

    The model is a logistic regression on hashed features. Hashing needs no vocabulary, so the
    model size is fixed, and null or unseen values need no special handling. Duplicate examples
    are collapsed and weighted by count, so each iteration reads only distinct rows.
    """
    labelled_df = train_df.select(
        *alias_columns(features), col(label_col).cast("double").alias("label")
    )
    # One all-null example per class keeps the fit defined when the training data lacks a class.
    labelled_df = union_by_name(
        [labelled_df, create_values_df(train_df.sparkSession, "label", [0.0, 1.0])]
    )
    examples_df = stage(labelled_df.groupBy(*features, "label").count(), "examples")
    pipeline = Pipeline(
        stages=[
            FeatureHasher(
                inputCols=list(features),
                outputCol="features",
                numFeatures=_NUM_HASH_FEATURES,
            ),
            LogisticRegression(
                weightCol="count",
                regParam=_PENALTY / examples_df.agg(F.sum("count")).first()[0],
                standardization=False,
                maxIter=max_iterations,
                tol=1e-4,
            ),
        ]
    )
    model = pipeline.fit(examples_df)
    warn_if_unconverged(
        label_col, model.stages[-1].summary.totalIterations, max_iterations
    )
    model.save(model_path)


def with_score(df: DataFrame, features: Features, model_path: str) -> DataFrame:
    """Add a ``score`` column with the saved classifier's positive-class probability."""
    features_df = df.select(struct("*").alias("row"), *alias_columns(features))
    scored_df = PipelineModel.load(model_path).transform(features_df)
    return scored_df.select(
        "row.*", vector_to_array(col("probability"))[1].alias("score")
    )
