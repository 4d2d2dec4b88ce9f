"""Performance and traffic quality reports for publisher sites."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    when,
)

from ordertrail.functions.numbers import sum_money, safe_divide, sum_or_zero
from ordertrail.functions.text import trim_upper
from ordertrail.functions.times import seconds_between
from ordertrail.operators.dedupe import top_per_key
from ordertrail.operators.quantiles import exact_percentiles
from ordertrail.operators.shape import alias_columns
from ordertrail.reports.kpis import aggregate_activity
from ordertrail.sources.scratch import stage

INSTANT_GAP_SECONDS = 10
SLOW_GAP_SECONDS = 86_400


def site_scorecard(fact_install: DataFrame, conversions: DataFrame) -> DataFrame:
    """Compute install, conversion, validation and revenue metrics per site, including the null site.

    Installs and orders are each attributed to their own site, which may differ. The window that
    links them runs on pre-aggregated data, with one row per install and site.
    """
    orders_per_install = F.sum("orders").over(
        Window.partitionBy("install_key", when(isnull("install_key"), col("site_id")))
    )
    activity = aggregate_activity(
        fact_install, conversions, ["install_key", "site_id"]
    ).withColumn("has_order", isnotnull("install_key") & (orders_per_install > 0))
    site_totals = activity.groupBy("site_id").agg(
        sum_or_zero("installs").alias("installs"),
        sum_or_zero(when(col("has_order"), col("installs"))).alias(
            "installs_with_order"
        ),
        *(
            sum_or_zero(name).alias(name)
            for name in ("orders", "valid_orders", "approved_orders")
        ),
        sum_money("revenue").alias("revenue"),
    )
    return site_totals.withColumns(
        {
            "conversion_rate": safe_divide("installs_with_order", "installs"),
            "validation_rate": safe_divide("valid_orders", "orders"),
            "revenue_per_install": safe_divide("revenue", "installs"),
        }
    )


def top_sites_per_state(conversions: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each state's ``top_n`` sites by approved revenue, with their share of its revenue."""
    site_revenue = stage(
        conversions.filter("is_approved AND state IS NOT NULL AND site_id IS NOT NULL")
        .groupBy(trim_upper("state").alias("state"), "site_id")
        .agg(
            count("*").alias("approved_orders"),
            sum_money("event_revenue").alias("revenue"),
        ),
        "site-earnings",
    )
    top_sites = top_per_key(
        site_revenue, ["state"], [desc("revenue"), asc("site_id")], top_n, "site_rank"
    )
    state_revenue = site_revenue.groupBy("state").agg(
        F.sum("revenue").alias("state_revenue")
    )
    return top_sites.join(state_revenue, "state").select(
        "state",
        "site_rank",
        "site_id",
        "approved_orders",
        "revenue",
        safe_divide("revenue", "state_revenue").alias("revenue_share"),
    )


def touch_to_install_seconds() -> Column:
    """Return the seconds from the attributed ad touch to the install."""
    return seconds_between("attributed_touch_time", "install_time")


def touch_gap_counts() -> dict[str, Column]:
    """Return aggregates that count installs with anomalous touch-to-install gaps.

    A touch seconds before the install, or after it, suggests click injection. A touch more than a
    day earlier suggests click spamming.
    """
    gap = touch_to_install_seconds()
    return {
        "installs": count("*"),
        "timed_installs": count(gap),
        "negative_gaps": count_if(gap < 0),
        "instant_gaps": count_if((gap >= 0) & (gap < INSTANT_GAP_SECONDS)),
        "slow_gaps": count_if(gap > SLOW_GAP_SECONDS),
    }


def touch_to_install_profile(installs: DataFrame) -> DataFrame:
    """Compute anomalous gap counts and the exact median and 90th percentile gap per site."""
    touches = stage(
        installs.select("site_id", "attributed_touch_time", "install_time"), "touches"
    )
    counts = touches.groupBy("site_id").agg(*alias_columns(touch_gap_counts()))
    percentiles = {"median_seconds": 50, "p90_seconds": 90}
    gaps = touches.select(
        col("site_id").alias("site"),
        touch_to_install_seconds().cast("double").alias("gap"),
    )
    gap_percentiles = exact_percentiles(gaps, "site", "gap", percentiles)
    return counts.join(
        gap_percentiles, col("site_id").eqNullSafe(col("site")), "left"
    ).drop("site")
