"""Buyer value prediction and RFM segmentation."""

from datetime import date, datetime, timedelta
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit, when

from ordertrail.functions.numbers import sum_money
from ordertrail.functions.times import WEEK, day_of, timestamp_lit, seconds_between
from ordertrail.models.training import (
    MAX_ITERATIONS,
    split_by_time,
    warn_if_unconverged,
)
from ordertrail.operators.joins import salted_lookup_join
from ordertrail.operators.shape import create_values_df, union_by_name
from ordertrail.reports.buyers import filter_approved_purchases
from ordertrail.session import run_concurrently
from ordertrail.sources.scratch import stage

VALUE_HORIZON = timedelta(days=60)

# Log scaling keeps outliers, such as a shared device, from dominating the fit without clipping.
_VALUE_FEATURES = {
    "log_revenue": "log1p(greatest(0, revenue_7d))",
    "log_orders": "log1p(orders_7d)",
    "log_active": "log1p(active_share)",
}
_KMEANS_STARTS = 3


def _first_week_metrics(orders: DataFrame) -> DataFrame:
    """Return each buyer's first valid order time, first-week metrics and 60-day revenue."""
    valid_df = orders.filter("is_valid AND user_id IS NOT NULL")
    valid_df = stage(
        valid_df.select("user_id", "event_time", "event_revenue"), "valid-orders"
    )
    first_orders_df = valid_df.groupBy("user_id").agg(
        F.min("event_time").alias("first_time")
    )
    age = seconds_between("first_time", "event_time")
    in_first_week = age < WEEK.total_seconds()
    in_horizon = age < VALUE_HORIZON.total_seconds()
    return (
        salted_lookup_join(valid_df, first_orders_df, ["user_id"], "inner")
        .groupBy("user_id", "first_time")
        .agg(
            sum_money("event_revenue", where=in_first_week).alias("revenue_7d"),
            sum_money("event_revenue", where=in_horizon).alias("revenue_60d"),
            count_if(in_first_week).alias("orders_7d"),
            (F.max(when(in_first_week, age)) / WEEK.total_seconds()).alias(
                "active_share"
            ),
        )
    )


def predict_early_value(
    orders: DataFrame,
    test_from: datetime,
    open_from: datetime,
    model_path: str,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Predict each buyer's 60-day revenue from their first seven days.

    First-week revenue is known, so only the remainder is predicted. Tweedie regression suits
    this zero-inflated, right-skewed target. Buyers whose first order is at or after
    ``open_from`` have an incomplete 60-day window and are assigned to the ``open`` split.
    """
    is_open = col("first_time") >= timestamp_lit(open_from)
    split = when(is_open, "open").otherwise(split_by_time("first_time", test_from))
    buyers = stage(
        _first_week_metrics(orders).withColumn("split", split), "first-weeks"
    )

    feature_cols = ["revenue_7d", "orders_7d", "active_share"]
    remaining_revenue = F.expr("greatest(0, revenue_60d - revenue_7d) AS label")
    train_df = buyers.filter("split = 'train'").select(*feature_cols, remaining_revenue)
    # A synthetic low-revenue buyer keeps the fit defined when there is no training data.
    examples_df = union_by_name(
        [train_df, create_values_df(orders.sparkSession, "label", [1.0])]
    )
    feature_sql = ", ".join(
        f"ifnull({expr}, 0) AS {name}" for name, expr in _VALUE_FEATURES.items()
    )
    regression = GeneralizedLinearRegression(
        family="tweedie", variancePower=1.5, linkPower=0.0, regParam=1e-3, tol=1e-3
    )
    fitted_model = Pipeline(
        stages=[
            SQLTransformer(statement=f"SELECT *, {feature_sql} FROM __THIS__"),
            VectorAssembler(inputCols=list(_VALUE_FEATURES), outputCol="features"),
            regression.setMaxIter(max_iterations),
        ]
    ).fit(examples_df)
    warn_if_unconverged(
        "early value", fitted_model.stages[-1].summary.numIterations, max_iterations
    )
    fitted_model.save(model_path)
    model = PipelineModel.load(model_path)
    predicted_revenue = F.expr("greatest(0, revenue_7d + prediction) AS predicted_60d")
    return model.transform(buyers).select(
        "user_id", "first_time", "split", "revenue_7d", "revenue_60d", predicted_revenue
    )


def segment_buyers(
    conversions: DataFrame,
    as_of: date,
    num_segments: int = 5,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Cluster buyers by standardized recency, frequency and revenue.

    Runs k-means with several seeds and keeps the model with the lowest training cost.
    """
    buyers = stage(
        filter_approved_purchases(conversions)
        .groupBy("user_id")
        .agg(
            datediff(lit(as_of), day_of(F.max("event_time"))).alias("recency_days"),
            count("*").alias("approved_orders"),
            sum_money("event_revenue").alias("revenue"),
        ),
        "buyers",
    )
    rfm_features = F.expr(
        "array(recency_days, ln(approved_orders), log1p(greatest(0, revenue)))"
    )
    if buyers.select(rfm_features).distinct().limit(2).count() < 2:
        return buyers.withColumn("segment", lit(0))

    features_df = buyers.withColumn("measures", array_to_vector(rfm_features))
    scaler = StandardScaler(inputCol="measures", outputCol="features", withMean=True)
    scaled_df = scaler.fit(features_df).transform(features_df)
    estimators = (
        KMeans(
            k=num_segments,
            seed=seed,
            maxIter=max_iterations,
            tol=0.01,
            predictionCol="segment",
        )
        for seed in range(_KMEANS_STARTS)
    )
    models = run_concurrently(
        buyers.sparkSession, (partial(kmeans.fit, scaled_df) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    warn_if_unconverged("buyer segments", best_model.summary.numIter, max_iterations)
    return best_model.transform(scaled_df).select(*buyers.columns, "segment")
