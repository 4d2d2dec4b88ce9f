"""Campaign KPIs and their breakdowns by platform, category and rejection reason."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lit,
    when,
)

from ordertrail.functions.numbers import (
    sum_money,
    percentage,
    rounded_ratio,
    sum_or_zero,
)
from ordertrail.functions.rules import holds, rejection_labels
from ordertrail.functions.text import PLATFORM_NAMES, platform_name
from ordertrail.operators.joins import lookup_join, salted_lookup_join
from ordertrail.operators.shape import (
    create_values_df,
    alias_columns,
    union_by_name,
    unpivot_columns,
)
from ordertrail.policy import CampaignPolicy

CAMPAIGN_METRICS = (
    "installs",
    "orders",
    "valid_orders",
    "billed_orders",
    "approved_orders",
    "validation_pct",
    "valid_billing_pct",
    "final_conversion_pct",
    "revenue",
    "average_order_value",
    "installs_with_order_pct",
    "installs_with_approved_order_pct",
)

PLATFORM_METRICS = (
    "installs",
    "installs_with_order",
    "orders",
    "valid_orders",
    "approved_orders",
    "revenue",
    "validation_pct",
    "average_order_value",
    "installs_with_order_pct",
)

_ORDER_COUNTS = ("orders", "valid_orders", "billed_orders", "approved_orders")


def order_totals() -> dict[str, Column]:
    """Return aggregates over conversions. Revenue is the app-reported amount of approved orders."""
    return {
        "orders": count("is_valid"),
        "valid_orders": count_if("is_valid"),
        "billed_orders": count_if("is_billed"),
        "approved_orders": count_if("is_approved"),
        "revenue": sum_money("event_revenue", where="is_approved"),
    }


def aggregate_activity(
    fact_install: DataFrame, conversions: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Aggregate ``installs`` and ``order_totals`` by keys common to both facts, in one shuffle."""
    combined = union_by_name(
        [
            fact_install.select(*group_keys, lit(True).alias("is_install")),
            conversions.select(
                *group_keys, "is_valid", "is_billed", "is_approved", "event_revenue"
            ),
        ]
    )
    return combined.groupBy(*group_keys).agg(
        count("is_install").alias("installs"), *alias_columns(order_totals())
    )


def _funnel_totals() -> list[Column]:
    """Return funnel aggregates over ``aggregate_activity`` output grouped by install key."""

    def count_installs_with(order_count_col: str) -> Column:
        return sum_or_zero(
            when(isnotnull("install_key") & (col(order_count_col) > 0), col("installs"))
        )

    return [
        *(sum_or_zero(name).alias(name) for name in ("installs", *_ORDER_COUNTS)),
        sum_money("revenue").alias("revenue"),
        count_installs_with("orders").alias("installs_with_order"),
        count_installs_with("approved_orders").alias("installs_with_approved_order"),
    ]


def _metrics(names: Sequence[str]) -> dict[str, Column]:
    """Return expressions that compute the named metrics from funnel totals."""
    rates = {
        "validation_pct": percentage("valid_orders", "orders"),
        "valid_billing_pct": percentage("approved_orders", "valid_orders"),
        "final_conversion_pct": percentage("approved_orders", "orders"),
        "average_order_value": rounded_ratio("revenue", "approved_orders", 2),
        "installs_with_order_pct": percentage("installs_with_order", "installs"),
        "installs_with_approved_order_pct": percentage(
            "installs_with_approved_order", "installs"
        ),
    }
    return {name: rates.get(name, col(name)).cast("double") for name in names}


def _user_platforms(dim_user: DataFrame) -> DataFrame:
    return dim_user.select("user_id", platform_name("platform").alias("platform"))


def order_indicators(
    conversions: DataFrame, dim_user: DataFrame, policy: CampaignPolicy
) -> DataFrame:
    """Return each order's user platform, valid/billed/approved flags and eligible revenue."""
    is_revenue_eligible = col("is_approved") & (
        col("event_revenue_currency") == policy.currency
    )
    return salted_lookup_join(
        conversions.drop("platform"), _user_platforms(dim_user), ["user_id"]
    ).select(
        "event_id",
        "af_order_id",
        "user_id",
        "platform",
        "is_valid",
        "is_billed",
        "is_approved",
        when(is_revenue_eligible, col("event_revenue")).otherwise(0).alias("revenue"),
    )


def install_funnel(
    fact_install: DataFrame, conversions: DataFrame, dim_user: DataFrame
) -> DataFrame:
    """Return each install with its user's platform and flags for any order and any approved order."""
    outcomes = conversions.groupBy("install_key").agg(
        bool_or("is_approved").alias("approved")
    )
    installs = salted_lookup_join(fact_install, _user_platforms(dim_user), ["user_id"])
    return lookup_join(installs, outcomes, ["install_key"]).select(
        "user_id",
        "install_time",
        "install_key",
        "platform",
        isnotnull("approved").alias("has_order"),
        holds("approved").alias("has_approved_order"),
    )


def campaign_kpis(fact_install: DataFrame, conversions: DataFrame) -> DataFrame:
    """Return one row per metric in ``CAMPAIGN_METRICS``."""
    totals = aggregate_activity(fact_install, conversions, ["install_key"]).agg(
        *_funnel_totals()
    )
    return unpivot_columns(totals, [], _metrics(CAMPAIGN_METRICS), "metric", "value")


def _compute_platform_metrics(
    fact_install: DataFrame, conversions: DataFrame, dim_user: DataFrame
) -> DataFrame:
    """Return one row per platform and metric, with nulls where installs or orders are missing."""
    per_user = (
        aggregate_activity(fact_install, conversions, ["user_id", "install_key"])
        .groupBy("user_id")
        .agg(*_funnel_totals())
    )
    all_platforms = create_values_df(
        dim_user.sparkSession, "platform", PLATFORM_NAMES.values()
    )
    count_col_by_metric = {"installs": "installs", "installs_with_order": "installs"}
    count_col_by_metric |= dict.fromkeys([*_ORDER_COUNTS, "revenue"], "orders")
    aggregates = {
        name: when(F.sum(count_col) > 0, F.sum(name))
        for name, count_col in count_col_by_metric.items()
    }
    totals = (
        union_by_name(
            [
                per_user.join(_user_platforms(dim_user).dropna(), "user_id"),
                all_platforms,
            ]
        )
        .groupBy("platform")
        .agg(*alias_columns(aggregates))
    )
    return unpivot_columns(
        totals, ["platform"], _metrics(PLATFORM_METRICS), "metric", "value"
    )


def platform_breakdown(
    fact_install: DataFrame, conversions: DataFrame, dim_user: DataFrame
) -> DataFrame:
    """Pivot ``PLATFORM_METRICS`` to one row per metric and one column per platform."""
    pivot_cols = {
        code: F.max(when(col("platform") == name, col("value")))
        for code, name in PLATFORM_NAMES.items()
    }
    metrics = _compute_platform_metrics(fact_install, conversions, dim_user)
    return metrics.groupBy("metric").agg(*alias_columns(pivot_cols))


def category_breakdown(conversions: DataFrame) -> DataFrame:
    """Return the order count and share per conversion category, by descending count."""
    counts = conversions.groupBy("conversion_category").agg(count("*").alias("orders"))
    # An unpartitioned window is safe here: there are at most four rows.
    total_orders = F.sum("orders").over(Window.partitionBy())
    shares = counts.withColumn("orders_pct", percentage("orders", total_orders))
    return shares.orderBy(desc("orders"), "conversion_category")


def rejection_breakdown(orders: DataFrame, policy: CampaignPolicy) -> DataFrame:
    """Return each check's failed order count and share of all orders, by descending count."""
    labels = rejection_labels(policy)
    counts = orders.agg(
        count("*").alias("all_orders"),
        *(count_if(~holds(check)).alias(check) for check in labels),
    )
    failures = {label: col(check) for check, label in labels.items()}
    return (
        unpivot_columns(counts, ["all_orders"], failures, "reason", "orders")
        .select(
            "reason", "orders", percentage("orders", "all_orders").alias("orders_pct")
        )
        .orderBy(desc("orders"), "reason")
    )


def performance_report(
    fact_install: DataFrame,
    conversions: DataFrame,
    dim_user: DataFrame,
    policy: CampaignPolicy,
) -> DataFrame:
    """Combine the KPIs and all three breakdowns into one row per section, item and metric."""
    value_cols = {name: col(name).cast("double") for name in ("orders", "orders_pct")}
    categories = category_breakdown(conversions)
    rejections = rejection_breakdown(conversions, policy)
    sections = {
        "kpis": campaign_kpis(fact_install, conversions).select(
            lit("all"), "metric", "value"
        ),
        "platform": _compute_platform_metrics(fact_install, conversions, dim_user),
        "category": unpivot_columns(
            categories, ["conversion_category"], value_cols, "metric", "value"
        ),
        "rejection": unpivot_columns(
            rejections, ["reason"], value_cols, "metric", "value"
        ),
    }
    return union_by_name(
        metrics.toDF("item", "metric", "value").select(lit(name).alias("section"), "*")
        for name, metrics in sections.items()
    )
