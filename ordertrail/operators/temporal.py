"""Skew-resistant time-series operators: as-of joins, rolling totals and sessionization.

A range join pairs all rows of a key, and a window moves them into a single task. These operators
avoid both by reducing each key to its distinct timestamps or time buckets and working per bucket.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from ordertrail.functions.times import (
    HOUR,
    epoch_micros,
    timedelta_to_micros,
    seconds_between,
    time_bucket_index,
)
from ordertrail.operators.joins import ROWS_PER_SALT, find_hot_keys, lookup_join
from ordertrail.operators.running import (
    max_so_far,
    min_from_here,
    with_running_aggregates,
)
from ordertrail.operators.shape import alias_columns, union_by_name


def aggregate_markers_by_time(timeline: DataFrame, key: str, time: str) -> DataFrame:
    """Return one row per non-null key and time, combining all other columns with boolean OR."""
    marker_cols = [name for name in timeline.columns if name not in (key, time)]
    return (
        timeline.filter(isnotnull(key) & isnotnull(time))
        .groupBy(key, time)
        .agg(*(bool_or(marker).alias(marker) for marker in marker_cols))
    )


def find_nearest_markers(
    timeline: DataFrame,
    key: str,
    time: str,
    before: Mapping[str, str] | None = None,
    after: Mapping[str, str] | None = None,
) -> DataFrame:
    """Find the nearest preceding and following marker times per key and time (as-of lookup).

    Args:
        timeline: DataFrame with the key, the time and boolean marker columns.
        before: Maps each output column to a marker column. The output holds the latest time at or
            before the current one at which the marker is true.
        after: Same as ``before``, but for the earliest time at or after the current one.

    Returns:
        One row per distinct non-null key and time, with its markers and the output columns.
    """
    markers_by_time = aggregate_markers_by_time(timeline, key, time)
    aggregates = {
        name: running_agg(when(col(marker), col(time)))
        for running_agg, outputs in ((max_so_far, before), (min_from_here, after))
        for name, marker in (outputs or {}).items()
    }
    return with_running_aggregates(
        markers_by_time, [key], time, time_bucket_index(time, HOUR), **aggregates
    )


def join_latest_marker(
    df: DataFrame,
    markers: DataFrame,
    key: str,
    traffic: DataFrame | None = None,
    busy_from: int = 2 * ROWS_PER_SALT,
) -> DataFrame:
    """Add the ``latest_mark`` up to each row's time and its key's ``first_mark`` (as-of join).

    Rows and markers share one shuffle, with one window partition per regular key. Only hot keys
    are split into hourly buckets, each seeded with the key's first and latest preceding markers.

    Args:
        df: Rows with the ``key`` and a timestamp ``at``. Null keys never match, and null
            timestamps sort first.
        markers: Rows with the ``key``, a timestamp ``at`` and a ``mark`` that sorts in time order.
        traffic: Optional cheaper-to-read DataFrame with at least the keys and times of ``df``.
        busy_from: Minimum row count at which a key is treated as hot.
    """
    markers = markers.select(key, "at", "mark").dropna()
    activity = union_by_name(
        [(df if traffic is None else traffic).select(key, "at"), markers]
    )
    hot_keys = broadcast(
        find_hot_keys(activity, [key], busy_from).dropna().toDF(key, "_traffic")
    )
    hour = time_bucket_index("at", HOUR)

    hourly_window = Window.partitionBy(key).orderBy("_slice")
    boundary_markers = array(
        F.max("last").over(hourly_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.min("first").over(_unbounded_window(hourly_window)),
    )
    marker_struct = when(isnotnull("mark"), struct("at", "mark"))
    seed_markers = (
        activity.join(hot_keys, key)
        .groupBy(key, hour.alias("_slice"))
        .agg(F.min(marker_struct).alias("first"), F.max(marker_struct).alias("last"))
        .select(key, "_slice", boundary_markers.alias("outside"))
        .select(key, "_slice", inline(array_compact("outside")))
    )

    bucket = when(isnull(key), spark_partition_id()).when(isnotnull("_traffic"), hour)
    combined = (
        union_by_name([df, markers])
        .join(hot_keys, key, "left")
        .withColumn("_slice", bucket)
    )
    bucket_window = Window.partitionBy(key, "_slice").orderBy(
        "at", asc_nulls_last("mark")
    )
    marker_cols = {
        "latest_mark": F.max("mark").over(
            bucket_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        "first_mark": F.min("mark").over(_unbounded_window(bucket_window)),
    }
    enriched = union_by_name([combined, seed_markers]).withColumns(marker_cols)
    return enriched.filter(isnull("mark")).select(*df.columns, *marker_cols)


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def with_followed_flag(
    starts: DataFrame,
    follow_ups: DataFrame,
    key: str,
    time_cols: tuple[str, str],
    horizon: timedelta,
    flag_col: str,
) -> DataFrame:
    """Flag each start event that has a follow-up with the same key in ``[start, start + horizon)``.

    ``time_cols`` names the time column of each side. Buckets are as wide as the horizon, so only
    two follow-ups need checking: the last in the start's own bucket and the first in the next.
    """
    start_time, follow_up_time = (col(time) for time in time_cols)
    bucket_bounds = (
        follow_ups.filter(isnotnull(key) & follow_up_time.isNotNull())
        .groupBy(key, time_bucket_index(follow_up_time, horizon).alias("own"))
        .agg(F.min(follow_up_time).alias("first"), F.max(follow_up_time).alias("last"))
    )
    is_own_bucket = col("_slot") == col("own")
    candidates = (
        bucket_bounds.withColumn("_slot", explode(array("own", col("own") - 1)))
        .groupBy(key, "_slot")
        .agg(
            F.max(when(is_own_bucket, col("last"))).alias("_last_here"),
            F.min(when(~is_own_bucket, col("first"))).alias("_first_next"),
        )
    )
    is_followed = (col("_last_here") >= start_time) | (
        col("_first_next") - start_time < lit(horizon)
    )
    joined = lookup_join(
        starts.withColumn("_slot", time_bucket_index(start_time, horizon)),
        candidates,
        [key, "_slot"],
    )
    return joined.select(
        *starts.columns, coalesce(is_followed, lit(False)).alias(flag_col)
    )


def compute_rolling_totals(
    df: DataFrame, key: str, time: str, lookback: timedelta, sums: Mapping[str, Column]
) -> DataFrame:
    """Compute rolling totals per key and time over the trailing ``lookback``, bounds inclusive.

    ``sums`` must hold additive, non-null aggregates. Timestamps near the end of a bucket are
    replicated into the next one, so each bucket contains the full lookback for its windows.
    """
    bucket_width = max(HOUR, lookback)
    sums_by_time = (
        df.filter(isnotnull(key) & isnotnull(time))
        .groupBy(key, time)
        .agg(*alias_columns(sums))
        .withColumns(
            {"_tick": epoch_micros(time), "_own": time_bucket_index(time, bucket_width)}
        )
    )
    target_buckets = sequence(
        "_own", time_bucket_index(col(time) + lit(lookback), bucket_width)
    )
    bucket_window = Window.partitionBy(key, "_slot").orderBy("_tick")
    # Two expanding frames take constant time per row, unlike a single sliding frame.
    running_frame = bucket_window.rangeBetween(Window.unboundedPreceding, 0)
    expired_frame = bucket_window.rangeBetween(
        Window.unboundedPreceding, -timedelta_to_micros(lookback) - 1
    )
    totals = {
        name: F.sum(name).over(running_frame)
        - zeroifnull(F.sum(name).over(expired_frame))
        for name in sums
    }
    return (
        sums_by_time.withColumn("_slot", explode(target_buckets))
        .withColumns(totals)
        .filter("_slot = _own")
        .select(key, time, *sums)
    )


def compute_activity_spans(
    df: DataFrame, key: str, time: str, sums: Mapping[str, Column]
) -> DataFrame:
    """Compute additive ``sums``, ``first_time``, ``last_time`` and ``longest_pause`` per key.

    The pause is in seconds and is null for a key with a single row. It is computed in two stages:
    within each hour, then across hours.
    """
    sum_exprs = [F.sum(name).alias(name) for name in sums]
    spans = df.groupBy(key, col(time).alias("first_time")).agg(
        *alias_columns(sums),
        F.max(time).alias("last_time"),
        when(count(time) > 1, 0).alias("longest_pause"),
    )
    spans = spans.withColumn("_hour", time_bucket_index("first_time", HOUR))
    for group_cols in ([key, "_hour"], [key]):
        previous_end = lag("last_time").over(
            Window.partitionBy(*group_cols).orderBy("first_time")
        )
        spans = (
            spans.withColumn("_pause", seconds_between(previous_end, "first_time"))
            .groupBy(*group_cols)
            .agg(
                *sum_exprs,
                F.min("first_time").alias("first_time"),
                F.max("last_time").alias("last_time"),
                F.max(greatest("longest_pause", "_pause")).alias("longest_pause"),
            )
        )
    return spans


def merge_sessions(
    intervals: DataFrame, key: str, gap: timedelta, count_cols: Sequence[str]
) -> DataFrame:
    """Merge intervals that are at most ``gap`` apart into sessions, summing ``count_cols``.

    An interval runs from ``session_start`` to ``session_end`` and may be one event or an existing
    session. Intervals that start in the same gap-wide bucket always share a session and are
    aggregated before the shuffle, so the window processes at most one row per key and bucket.
    """
    session_aggs = [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *(F.sum(name).alias(name) for name in count_cols),
    ]
    buckets = intervals.groupBy(
        key, time_bucket_index("session_start", gap).alias("_slot")
    ).agg(*session_aggs)
    key_window = Window.partitionBy(key).orderBy("_slot")
    previous_end = F.max("session_end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn("_opens", col("session_start") - previous_end > lit(gap))
        .withColumn("_session", count_if("_opens").over(key_window))
        .groupBy(key, "_session")
        .agg(*session_aggs)
        .drop("_session")
    )
