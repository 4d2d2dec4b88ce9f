"""Reports on validation rule outcomes and what-if analysis of alternative policies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    when,
)

from ordertrail.functions.numbers import sum_money, sum_or_zero
from ordertrail.functions.rules import RULE_FLAGS, holds, in_market, verdict_columns
from ordertrail.operators.joins import broadcast_if_small
from ordertrail.operators.shape import (
    alias_columns,
    union_by_name,
    unpivot_columns,
    with_columns_evaluated_once,
)
from ordertrail.policy import CampaignPolicy, PolicyColumns
from ordertrail.tables.events import apply_rules

# The currency rule is reported separately, by expected currency.
_NON_CURRENCY_FLAGS = tuple(flag for flag in RULE_FLAGS if flag != "currency_ok")


def rule_distribution(
    events: DataFrame, flags: Sequence[str] = _NON_CURRENCY_FLAGS
) -> DataFrame:
    """Count the events that pass and fail each rule."""
    pattern_counts = events.groupBy(*flags).count()
    outcomes = unpivot_columns(
        pattern_counts, ["count"], {flag: col(flag) for flag in flags}, "rule", "passed"
    )
    return outcomes.groupBy("rule", "passed").agg(F.sum("count").alias("events"))


def currency_distribution(events: DataFrame) -> DataFrame:
    """Count events by expected currency and currency check result."""
    return events.groupBy("expected_currency", "currency_ok").agg(
        count("*").alias("events")
    )


def clock_offset_histogram(events: DataFrame) -> DataFrame:
    """Count events by clock offset in minutes (rounded half away from zero), largest count first."""
    offset_minutes = F.round("clock_offset_min").cast("long").alias("offset_min")
    counts = events.groupBy(offset_minutes).agg(count("*").alias("events"))
    return counts.orderBy(desc("events"), "offset_min")


def failure_patterns(conversions: DataFrame, policy: CampaignPolicy) -> DataFrame:
    """Count orders per combination of failed checks, with the CRM-approved count and revenue."""
    is_crm_approved = col("crm_status") == policy.approved_status
    checks = ["is_primary", *RULE_FLAGS]
    failure_count = sum((~col(check)).cast("int") for check in checks)
    return (
        conversions.withColumn("is_primary", holds("is_primary_attribution"))
        .groupBy(*checks, failure_count.alias("failed_checks"))
        .agg(
            count("*").alias("orders"),
            count_if(is_crm_approved).alias("crm_approved_orders"),
            sum_money("event_revenue_eur", where=is_crm_approved).alias(
                "crm_approved_eur"
            ),
        )
    )


def compare_policies(
    conversions: DataFrame, policies: DataFrame, current_policy: CampaignPolicy
) -> DataFrame:
    """Revalidate orders under each row of ``policies`` and compare with ``current_policy``.

    An order can be valid only in its own market. A policy can therefore gain orders only in its
    market and lose them only in the current policy's, so the join is limited to those two markets.
    """
    policy_cols = PolicyColumns()
    markets = array_distinct(array("market", lit(current_policy.market)))
    policies_by_market = broadcast_if_small(
        policies.withColumn("country_code", explode(markets))
    )
    orders = conversions.withColumnRenamed("is_valid", "was_valid")
    rule_results = apply_rules(
        orders.join(policies_by_market, "country_code"), policy_cols
    )
    revalidated = with_columns_evaluated_once(
        rule_results, {"is_valid": verdict_columns(policy_cols)["is_valid"]}
    )

    is_valid = col("is_valid")
    was_valid = col("was_valid")
    is_approved = is_valid & (col("crm_status") == policy_cols["approved_status"])
    count_conditions = {
        "market_orders": in_market(policy_cols),
        "valid_orders": is_valid,
        "gained_orders": is_valid & ~was_valid,
        "lost_orders": was_valid & ~is_valid,
        "approved_orders": is_approved,
    }
    policy_keys = ["policy_id", "policy_name"]
    outcomes = revalidated.select(
        *policy_keys,
        *alias_columns(count_conditions),
        when(is_approved, col("event_revenue")).alias("revenue"),
    )
    return (
        union_by_name([outcomes, policies.select(*policy_keys)])
        .groupBy(*policy_keys)
        .agg(
            *(
                sum_or_zero(col(name).cast("int")).alias(name)
                for name in count_conditions
            ),
            sum_money("revenue").alias("revenue"),
        )
    )
