"""Order validation rules and the overall validity flags derived from them.

Rules take a ``PolicyLike``, so the same code works for a single fixed policy and for a table of
policies joined to the orders. Flags are never null.
"""

from collections.abc import Mapping, Sequence
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, lower, when

from ordertrail.functions.text import as_column, trim_upper
from ordertrail.functions.times import MINUTE, micros_between, timedelta_to_micros
from ordertrail.policy import CampaignPolicy, PolicyLike

RULE_FLAGS = (
    "attribution_date_ok",
    "order_prefix_ok",
    "geo_ok",
    "currency_ok",
    "article_ok",
    "time_zone_ok",
)

# Report labels for failed checks, in display order.
_REJECTION_LABELS = {
    "is_primary_attribution": "Atribuição não primária",
    "attribution_date_ok": "Data de atribuição anterior a {policy.cutoff:%d/%m/%Y}",
    "time_zone_ok": "Fuso horário fora da janela",
    "order_prefix_ok": "Pedido fora do padrão {policy.order_prefix}",
    "geo_ok": "País divergente",
    "currency_ok": "Moeda divergente",
    "article_ok": "Artigo inválido",
}
CHECKS = tuple(_REJECTION_LABELS)

# Conversion category labels, keyed by (valid, billed).
CATEGORY_LABELS = {
    (True, True): "Válida e faturada",
    (True, False): "Válida e não faturada",
    (False, True): "Inválida e faturada",
    (False, False): "Inválida e não faturada",
}


def holds(*conditions: Column | str) -> Column:
    """Check whether all conditions are true, treating null as false."""
    return coalesce(reduce(and_, map(as_column, conditions)), lit(False))


def in_market(terms: PolicyLike) -> Column:
    """Check whether a row's normalized country code matches the policy's market."""
    return col("country_code").eqNullSafe(terms["market"])


def attribution_date_ok(terms: PolicyLike) -> Column:
    """Fail in-market rows whose touch time (or install time, if null) is before the cutoff."""
    attributed_at = coalesce("attributed_touch_time", "install_time")
    return ~holds(in_market(terms), attributed_at < terms["cutoff"])


@cache
def rule_columns(terms: PolicyLike) -> Mapping[str, Column]:
    """Return a parsed event's six rule flags, its expected currency and its clock offset."""
    is_in_market = in_market(terms)
    market = terms["market"]
    currency = terms["currency"]
    offset = micros_between("time_local", "event_time") / timedelta_to_micros(MINUTE)
    return {
        "attribution_date_ok": attribution_date_ok(terms),
        "order_prefix_ok": ~is_in_market
        | holds(col("af_order_id").startswith(terms["order_prefix"])),
        "geo_ok": holds(
            is_in_market,
            trim_upper("event_country") == market,
            trim_upper("profile_country") == market,
        ),
        "expected_currency": when(is_in_market, currency),
        "currency_ok": holds(
            is_in_market,
            col("event_revenue_currency") == currency,
            col("af_currency") == currency,
        ),
        "article_ok": ~holds(
            lower("event_value").contains(lower(terms["blocked_token"]))
        ),
        "clock_offset_min": offset,
        "time_zone_ok": holds(
            is_in_market,
            offset.between(terms["min_offset_min"], terms["max_offset_min"]),
        ),
    }


@cache
def verdict_columns(terms: PolicyLike) -> Mapping[str, Column]:
    """Return ``is_valid`` (credited to the campaign) and ``is_clean`` (passes data quality checks).

    Neither implies the other: ``is_clean`` ignores attribution but requires an exact match on the
    profile country.
    """
    profile_matches = col("profile_country") == terms["market"]
    return {
        "is_valid": holds(*CHECKS),
        "is_clean": holds(
            "order_prefix_ok",
            "currency_ok",
            "article_ok",
            "time_zone_ok",
            profile_matches,
        ),
    }


def rejection_labels(policy: CampaignPolicy) -> dict[str, str]:
    """Return the rejection label for each check, keyed by column name."""
    return {
        check: label.format(policy=policy) for check, label in _REJECTION_LABELS.items()
    }


def rejection_reasons(policy: CampaignPolicy, checks: Sequence[str] = CHECKS) -> Column:
    """Return the comma-separated labels of a row's failed checks, or null if none failed."""
    labels = rejection_labels(policy)
    failed_labels = (when(~holds(check), labels[check]) for check in checks)
    return when(~holds(*checks), concat_ws(", ", *failed_labels))


def conversion_category(is_valid: Column, is_billed: Column) -> Column:
    """Classify an order into one of the four conversion categories."""
    return coalesce(
        *(
            when((is_valid == valid) & (is_billed == billed), label)
            for (valid, billed), label in CATEGORY_LABELS.items()
        )
    )
