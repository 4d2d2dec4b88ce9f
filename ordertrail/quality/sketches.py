"""Approximate profiling with fixed-size sketches, for feeds too large to justify a full shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
    xxhash64,
)

from ordertrail.functions.times import day_of, month_label
from ordertrail.operators.shape import unpivot_columns
from ordertrail.sources.scratch import stage

# A HyperLogLog sketch with 2**14 registers uses at most 16 KB and has about 0.8% relative error.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def distinct_sketch(column: str) -> Column:
    """Build a mergeable HyperLogLog sketch of a column's distinct non-null values."""
    # Hash the values first: the sketch ignores empty strings, which must be counted here.
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _SKETCH_BITS)


def distinct_estimate(column: str) -> Column:
    """Estimate the number of distinct non-null values in a column."""
    return hll_sketch_estimate(distinct_sketch(column))


def daily_reach_sketches(raw_events: DataFrame) -> DataFrame:
    """Return the event count and a distinct-user sketch per site and day."""
    return (
        raw_events.filter(
            "site_id IS NOT NULL AND user_id IS NOT NULL AND event_time IS NOT NULL"
        )
        .groupBy("site_id", day_of("event_time").alias("day"))
        .agg(count("*").alias("events"), distinct_sketch("user_id").alias("users"))
    )


def site_reach(daily_sketches: DataFrame) -> DataFrame:
    """Roll up event counts and estimated users per site, by month and overall (period ``all``)."""
    periods = explode(array(month_label("day"), lit("all")))
    return (
        daily_sketches.withColumn("period", periods)
        .groupBy("site_id", "period")
        .agg(
            F.sum("events").alias("events"),
            hll_sketch_estimate(hll_union_agg("users")).alias("users_estimate"),
        )
    )


def estimate_quantiles(
    df: DataFrame,
    group_col: str,
    measures: Sequence[str],
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Compute approximate percentiles of each measure per group, ignoring nulls."""
    value_cols = {name: col(name).cast("double") for name in measures}
    probabilities = [percentile / 100 for percentile in percentiles]
    summaries = (
        unpivot_columns(df, [group_col], value_cols, "measure", "value")
        .filter(isnotnull("value"))
        .groupBy(group_col, "measure")
        .agg(
            count("*").alias("value_count"),
            percentile_approx("value", probabilities, _QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
    )
    by_percentile = explode(map_from_arrays(lit(list(percentiles)), "estimates"))
    estimates = summaries.select("*", by_percentile.alias("percentile", "estimate"))
    return estimates.select(
        group_col, "measure", "percentile", "value_count", "estimate"
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.002
) -> DataFrame:
    """Find the non-null values of each string column that occur in at least ``min_share`` of rows.

    The first pass uses ``2 / min_share`` counters per column, which guarantees no false negatives.
    The second computes exact counts for those candidates only, so the long tail is never shuffled.
    """
    keys = stage(df.select(*columns), "keys")
    freq_item_cols = {name: col(f"{name}_freqItems") for name in columns}
    freq_items = keys.freqItems(list(columns), min_share / 2)
    by_column = unpivot_columns(freq_items, [], freq_item_cols, "key_column", "kept")
    # The broadcast size is bounded by the number of counters.
    candidates = broadcast(
        by_column.select("key_column", explode("kept").alias("key_value"))
    )
    total_rows = lit(keys.count()).cast("long")
    return (
        unpivot_columns(
            keys, [], {name: col(name) for name in columns}, "key_column", "key_value"
        )
        .join(candidates, ["key_column", "key_value"], "left_semi")
        .groupBy("key_column", "key_value")
        .agg(count("*").alias("rows_estimate"), total_rows.alias("total_rows"))
        .filter(col("rows_estimate") / col("total_rows") >= min_share)
    )
