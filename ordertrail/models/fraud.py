"""Fraud scoring that ranks publisher sites by how anomalous their traffic is.

Each signal is a rate that fraud increases. As in a funnel plot (Spiegelhalter, 2005), a site's
rate is compared with a baseline on the arcsine scale, accounting for both sampling variance, which
shrinks with sample size, and the variance between legitimate sites. The baseline and between-site
variance are weighted medians over sites, which makes them robust to fraudulent outliers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asin,
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    percentile,
    sqrt,
    struct,
    when,
)

from ordertrail.functions.numbers import safe_divide, sum_or_zero
from ordertrail.functions.rules import holds
from ordertrail.operators.numbering import add_row_number, sort_evenly
from ordertrail.operators.shape import alias_columns, union_by_name
from ordertrail.reports.sites import touch_gap_counts
from ordertrail.sources.scratch import stage

# The numerator (suspect count) and denominator (sample size) columns of each signal's rate.
SIGNALS = {
    "click_injection": ("hasty_installs", "timed_installs"),
    "click_flooding": ("slow_gaps", "timed_installs"),
    "idle_installs": ("idle_installs", "installs"),
    "rule_failures": ("failing_buyers", "market_buyers"),
    "unpaid_orders": ("unpaid_orders", "valid_orders"),
}

# A site is flagged as suspect when any signal's z-score reaches this threshold.
SUSPICION_THRESHOLD = 4.0

# Sample size at which a site gets half the maximum weight.
_HALF_WEIGHT_CASES = 30
# Median of the chi-square distribution with one degree of freedom.
_CHI_SQUARE_MEDIAN = 0.455
# Even among the largest sites, rates differ by a few percentage points for legitimate reasons.
_MIN_BETWEEN_SITE_VARIANCE = 0.02**2


def site_fraud_scores(installs: DataFrame, conversions: DataFrame) -> DataFrame:
    """Return each site's z-score per signal, combined ``suspicion`` score and rank.

    ``installs`` must have a ``converted`` flag.
    """
    sites = stage(_site_counts(installs, conversions), "site-counts")
    baselines = sites.agg(
        *alias_columns({name: _baseline_rate(name) for name in SIGNALS})
    ).first()
    variances = sites.agg(
        *alias_columns(
            {name: _between_site_variance(name, baselines[name]) for name in SIGNALS}
        )
    ).first()
    z_scores = {
        f"{name}_z": _excess_rate(name, baselines[name])
        / sqrt(_sampling_variance(name) + variances[name])
        for name in SIGNALS
    }
    top_signal = greatest(
        *(
            struct(col(f"{name}_z").alias("z"), lit(name).alias("name"))
            for name in SIGNALS
        )
    )
    summary_cols = {
        "suspicion": sqrt(sum(greatest(z, lit(0.0)) ** 2 for z in z_scores)),
        "is_suspect": top_signal["z"] >= SUSPICION_THRESHOLD,
        "main_signal": when(top_signal["z"] > 0, top_signal["name"]),
    }
    scored_df = sites.withColumns(z_scores).withColumns(summary_cols)
    sorted_df = sort_evenly(scored_df, [desc("suspicion"), asc("site_id")])
    return add_row_number(sorted_df, "suspicion_rank").select(
        "site_id", "suspicion_rank", *summary_cols, "installs", "orders", *z_scores
    )


def _site_counts(installs: DataFrame, conversions: DataFrame) -> DataFrame:
    install_counts_df = (
        installs.groupBy("site_id")
        .agg(
            *alias_columns(touch_gap_counts()),
            count_if(~holds("converted")).alias("idle_installs"),
        )
        .withColumn("hasty_installs", expr("negative_gaps + instant_gaps"))
    )
    # Count each in-market buyer once, since one misconfigured device can fail repeatedly.
    failure_flag = when(isnotnull("expected_currency"), ~col("is_valid")).cast("int")
    order_counts_df = conversions.groupBy("site_id", "user_id").agg(
        count("*").alias("orders"),
        count_if("is_valid").alias("valid_orders"),
        count_if(expr("is_valid AND NOT is_approved")).alias("unpaid_orders"),
        least(count(failure_flag), lit(1)).alias("market_buyers"),
        avg(failure_flag).alias("failing_buyers"),
    )
    count_cols = dict.fromkeys(
        ["orders", *(name for pair in SIGNALS.values() for name in pair)]
    )
    return (
        union_by_name([install_counts_df, order_counts_df])
        .filter(isnotnull("site_id"))
        .groupBy("site_id")
        .agg(*(sum_or_zero(name).alias(name) for name in count_cols))
    )


def _weighted_median(signal: str, value: Column) -> Column:
    """Return the median across sites, weighted by a saturating function of sample size.

    Rounding limits the number of distinct values in the aggregation buffer.
    """
    sample_size = col(SIGNALS[signal][1])
    weight = ceil(1000 * sample_size / (sample_size + _HALF_WEIGHT_CASES))
    return percentile(F.round(value, 5), 0.5, weight)


def _baseline_rate(signal: str) -> Column:
    return coalesce(_weighted_median(signal, safe_divide(*SIGNALS[signal])), lit(0.0))


def _excess_rate(signal: str, baseline: float) -> Column:
    """Return a site's rate minus the baseline, on the arcsine scale.

    The rate is smoothed with one pseudo-observation at the baseline, so an empty sample gives 0.
    """
    suspect_col, total_col = SIGNALS[signal]
    smoothed_rate = (col(suspect_col) + baseline) / (col(total_col) + 1)
    return asin(sqrt(smoothed_rate)) - asin(sqrt(lit(baseline)))


def _sampling_variance(signal: str) -> Column:
    """Return the sampling variance of a site's excess rate."""
    _, total_col = SIGNALS[signal]
    return 1 / (4 * (col(total_col) + 1))


def _between_site_variance(signal: str, baseline: float) -> Column:
    """Estimate the between-site variance that sampling error does not explain."""
    excess_variance = _excess_rate(
        signal, baseline
    ) ** 2 / _CHI_SQUARE_MEDIAN - _sampling_variance(signal)
    return greatest(
        _weighted_median(signal, excess_variance), lit(_MIN_BETWEEN_SITE_VARIANCE)
    )
