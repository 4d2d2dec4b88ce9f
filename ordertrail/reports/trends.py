"""Time-based campaign reports: daily trends, install cohorts, a conversion cube and restatements."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    floor,
    grouping_id,
    isnotnull,
    lit,
    sequence,
    struct,
    trunc,
    zeroifnull,
)

from ordertrail.functions.numbers import (
    MONEY_TOTAL,
    sum_money,
    safe_divide,
    sum_or_zero,
)
from ordertrail.functions.text import trim_upper
from ordertrail.functions.times import WEEK, day_of, seconds_between
from ordertrail.operators.shape import alias_columns, union_by_name
from ordertrail.reports.kpis import aggregate_activity, order_totals
from ordertrail.tables.facts import install_time_from_key


def daily_trend(
    fact_install: DataFrame, conversions: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Compute daily installs, orders and revenue, with 7-day rolling and cumulative revenue."""
    activity = aggregate_activity(
        fact_install.withColumnRenamed("install_date_key", "date_key"),
        conversions.withColumnRenamed("event_date_key", "date_key"),
        ["date_key"],
    )
    # Unpartitioned windows are safe here: there is only one row per calendar day.
    date_window = Window.orderBy("calendar_date")
    revenue = zeroifnull("revenue")
    count_cols = ("installs", "orders", "valid_orders", "approved_orders")
    return dim_date.join(activity, "date_key", "left").select(
        "calendar_date",
        "is_weekend",
        *(zeroifnull(name).alias(name) for name in count_cols),
        revenue.alias("revenue"),
        F.sum(revenue)
        .over(date_window.rowsBetween(-6, 0))
        .cast(MONEY_TOTAL)
        .alias("revenue_7d"),
        F.sum(revenue).over(date_window).cast(MONEY_TOTAL).alias("revenue_to_date"),
    )


def conversion_cube(conversions: DataFrame) -> DataFrame:
    """Cube orders, exact distinct buyers and revenue by month, platform, state and category.

    Orders are pre-aggregated by buyer and all four dimensions, so only those rows are expanded
    into the 16 grouping sets. ``rolled_up`` is a bitmask of the rolled-up dimensions.
    """
    dimensions = {
        "event_month": trunc(day_of("event_time"), "month"),
        "platform": col("platform"),
        "state": trim_upper("state"),
        "conversion_category": col("conversion_category"),
    }
    per_buyer = conversions.groupBy(*alias_columns(dimensions), "user_id").agg(
        *alias_columns(order_totals())
    )
    measures = {
        "orders": sum_or_zero("orders"),
        "buyers": count_distinct("user_id"),
        "approved_orders": sum_or_zero("approved_orders"),
        "revenue": sum_money("revenue"),
    }
    return (
        per_buyer.cube(*dimensions)
        .agg(grouping_id().cast("int").alias("rolled_up"), *alias_columns(measures))
        .select("rolled_up", *dimensions, *measures)
    )


def install_cohorts(
    fact_install: DataFrame,
    conversions: DataFrame,
    horizon_days: Sequence[int] = (1, 7, 30),
) -> DataFrame:
    """Compute conversion metrics per weekly cohort and horizon, measured from each install's time."""
    horizons = explode(lit(list(horizon_days))).alias("horizon_days")
    cohort_sizes = _cohort_sizes(fact_install).select("*", horizons)
    age = col("event_time") - col("install_time")
    within_horizon = (age >= lit(timedelta())) & (
        age < lit(timedelta(days=1)) * col("horizon_days")
    )
    converted_installs = (
        conversions.withColumn("install_time", install_time_from_key())
        .select("*", horizons)
        .filter(within_horizon)
        .groupBy(_cohort_week(), "horizon_days", "install_key")
        .agg(*alias_columns(order_totals()))
    )
    return (
        union_by_name([cohort_sizes, converted_installs])
        .groupBy("cohort_week", "horizon_days")
        .agg(
            sum_or_zero("installs").alias("installs"),
            count("install_key").alias("converted_installs"),
            sum_or_zero("orders").alias("orders"),
            sum_or_zero("approved_orders").alias("approved_orders"),
            sum_money("revenue").alias("revenue"),
        )
        .withColumn("conversion_rate", safe_divide("converted_installs", "installs"))
    )


def install_retention(
    fact_install: DataFrame, conversions: DataFrame, as_of: date
) -> DataFrame:
    """Compute the share of each weekly cohort that orders in each week since install, from week 0.

    A cohort has a row for every week that starts before ``as_of``, including weeks with no orders.
    Installs and orders on or after ``as_of`` are excluded.
    """
    age_seconds = seconds_between("install_time", "event_time")
    active_installs = (
        conversions.withColumn("install_time", install_time_from_key())
        .filter((age_seconds >= 0) & (day_of("event_time") < as_of))
        .groupBy(
            _cohort_week(),
            floor(age_seconds / WEEK.total_seconds()).cast("int").alias("week"),
        )
        .agg(count_distinct("install_key").alias("active_installs"))
    )
    last_week = floor((datediff(lit(as_of), "cohort_week") - 1) / 7).cast("int")
    week_spine = _cohort_sizes(
        fact_install.filter(day_of("install_time") < as_of)
    ).withColumn("week", explode(sequence(lit(0), last_week)))
    return (
        week_spine.join(active_installs, ["cohort_week", "week"], "left")
        .select("cohort_week", "week", "active_installs", "installs")
        .fillna({"active_installs": 0})
        .withColumn("retention", safe_divide("active_installs", "installs"))
    )


def _cohort_week() -> Column:
    return trunc(day_of("install_time"), "week").alias("cohort_week")


def _cohort_sizes(fact_install: DataFrame) -> DataFrame:
    keyed_installs = fact_install.filter(isnotnull("install_key"))
    return keyed_installs.groupBy(_cohort_week()).agg(count("*").alias("installs"))


def compute_restatement(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Compare daily metrics of two conversion snapshots and flag reported days that have changed."""
    versions = {"then": previous, "now": current}
    combined = union_by_name(
        df.select(
            "event_time", "is_approved", "event_revenue", lit(name).alias("version")
        )
        for name, df in versions.items()
    )
    is_approved = col("is_approved")
    measures = {
        "orders": count_if,
        "approved": lambda in_version: count_if(in_version & is_approved),
        "revenue": lambda in_version: sum_money(
            "event_revenue", where=in_version & is_approved
        ),
    }
    daily_metrics = combined.groupBy(day_of("event_time").alias("event_date")).agg(
        *(
            measure(col("version") == version).alias(f"{name}_{version}")
            for name, measure in measures.items()
            for version in versions
        )
    )
    before, after = (
        struct(*(f"{name}_{version}" for name in measures)) for version in versions
    )
    return daily_metrics.withColumn(
        "restated", (col("orders_then") > 0) & (before != after)
    )
