"""Exact percentiles per key, without moving all of a key's values to a single task."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, log1p, signum, when

from ordertrail.operators.running import (
    reverse_running_sum,
    running_sum,
    with_running_aggregates,
)
from ordertrail.operators.shape import alias_columns

# Values are bucketed on a log scale, with each bucket spanning about one percent.
_BUCKETS_PER_LOG_UNIT = 100


def exact_percentiles(
    df: DataFrame, key: str, value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute exact nearest-rank percentiles of ``value_col`` per key.

    Each percentile is the smallest value with at least that percent of values at or below it.
    Null values are ignored, and null keys form their own group. The result has one column per
    entry of ``percentiles``.
    """
    value_counts_df = df.dropna(subset=[value_col]).groupBy(key, value_col).count()
    signed_log = signum(value_col) * log1p(F.abs(value_col))
    cumulative_df = with_running_aggregates(
        value_counts_df,
        [key],
        value_col,
        slice_by=floor(signed_log * _BUCKETS_PER_LOG_UNIT),
        at_or_below=running_sum(col("count")),
        at_or_above=reverse_running_sum(col("count")),
    )
    total_count = expr("at_or_below + at_or_above - count")
    percentile_exprs = {
        name: F.min(
            when(col("at_or_below") * 100 >= total_count * percent, col(value_col))
        )
        for name, percent in percentiles.items()
    }
    return cumulative_df.groupBy(key).agg(*alias_columns(percentile_exprs))
