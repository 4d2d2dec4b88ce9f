"""Named reports built from a warehouse's stored silver and gold tables."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ordertrail.functions.text import PLATFORM_NAMES
from ordertrail.operators.shape import unpivot_columns
from ordertrail.plans.refresh import GOLD_KEYS, SILVER_KEYS
from ordertrail.policy import DEFAULT_POLICY, CampaignPolicy
from ordertrail.quality.keys import require_unique_keys
from ordertrail.reports import (
    attribution,
    buyers,
    kpis,
    reconciliation,
    sites,
    trends,
    validation,
)
from ordertrail.sources.warehouse import GOLD, SILVER, Warehouse
from ordertrail.tables.events import drop_resends


@dataclass(frozen=True)
class StoredLayers:
    """Read-only access to a warehouse's layers, each validated once on first use."""

    warehouse: Warehouse
    policy: CampaignPolicy = DEFAULT_POLICY

    @cached_property
    def silver(self) -> dict[str, DataFrame]:
        return self.warehouse.read_together(SILVER, SILVER_KEYS)

    @cached_property
    def gold(self) -> dict[str, DataFrame]:
        tables = self.warehouse.read_together(GOLD, GOLD_KEYS)
        require_unique_keys(tables, GOLD_KEYS)
        return tables

    @property
    def events(self) -> DataFrame:
        return self.silver["order_events"]

    @property
    def orders(self) -> DataFrame:
        return self.gold["fact_conversion"]

    @property
    def facts(self) -> tuple[DataFrame, DataFrame]:
        return self.gold["fact_install"], self.orders

    def report(self, name: str) -> DataFrame:
        """Build a report from ``REPORTS``. Its rows match the query of the same name on bronze.

        Raises:
            DataError: A required layer is missing or incomplete, or a gold key is duplicated.
        """
        return REPORTS[name](self)

    def figures(self, name: str) -> DataFrame:
        """Unpivot a ``REPORT_UNPIVOTS`` report to ``report``, ``item``, ``metric``, ``value``."""
        unpivoted = REPORT_UNPIVOTS[name](self.report(name)).toDF(
            "item", "metric", "value"
        )
        return unpivoted.selectExpr(
            f"'{name}' AS report",
            "string(item) AS item",
            "metric",
            "double(value) AS value",
        )


REPORTS: dict[str, Callable[[StoredLayers], DataFrame]] = {
    "rule_distribution": lambda layers: validation.rule_distribution(layers.events),
    "currency_distribution": lambda layers: validation.currency_distribution(
        layers.events
    ),
    "clock_offset_histogram": lambda layers: validation.clock_offset_histogram(
        layers.events
    ),
    "touch_to_install_profile": lambda layers: sites.touch_to_install_profile(
        layers.silver["installs"]
    ),
    "revenue_reconciliation": lambda layers: reconciliation.revenue_reconciliation(
        drop_resends(layers.events), layers.silver["billing"]
    ),
    "campaign_kpis": lambda layers: kpis.campaign_kpis(*layers.facts),
    "platform_breakdown": lambda layers: kpis.platform_breakdown(
        *layers.facts, layers.gold["dim_user"]
    ),
    "category_breakdown": lambda layers: kpis.category_breakdown(layers.orders),
    "rejection_breakdown": lambda layers: kpis.rejection_breakdown(
        layers.orders, layers.policy
    ),
    "order_indicators": lambda layers: kpis.order_indicators(
        layers.orders, layers.gold["dim_user"], layers.policy
    ),
    "install_funnel": lambda layers: kpis.install_funnel(
        *layers.facts, layers.gold["dim_user"]
    ),
    "rule_failure_patterns": lambda layers: validation.failure_patterns(
        layers.orders, layers.policy
    ),
    "site_scorecard": lambda layers: sites.site_scorecard(*layers.facts),
    "top_sites_per_state": lambda layers: sites.top_sites_per_state(layers.orders),
    "attribution_comparison": lambda layers: attribution.attribution_comparison(
        *layers.facts
    ),
    "daily_campaign_trend": lambda layers: trends.daily_trend(
        *layers.facts, layers.gold["dim_date"]
    ),
    "install_cohorts": lambda layers: trends.install_cohorts(*layers.facts),
    "buyer_value_summary": lambda layers: buyers.buyer_value_summary(layers.orders),
}


def _unpivot_by_outcome(rows: DataFrame) -> DataFrame:
    item_col, flag_col, count_col = rows.columns
    return rows.selectExpr(item_col, f"if({flag_col}, 'passed', 'failed')", count_col)


def _unpivot_by_column(rows: DataFrame) -> DataFrame:
    item_col, *metric_cols = rows.columns
    values = {metric: col(metric).cast("double") for metric in metric_cols}
    return unpivot_columns(rows, [item_col], values, "metric", "value")


def _unpivot_by_platform(rows: DataFrame) -> DataFrame:
    values = {name: col(code) for code, name in PLATFORM_NAMES.items()}
    return unpivot_columns(rows, ["metric"], values, "item", "value").select(
        "item", "metric", "value"
    )


# Functions that convert each dashboard report to long format: (item, metric, value).
REPORT_UNPIVOTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "rule_distribution": _unpivot_by_outcome,
    "currency_distribution": _unpivot_by_outcome,
    "clock_offset_histogram": _unpivot_by_column,
    "campaign_kpis": lambda rows: rows.select(lit("all"), "metric", "value"),
    "platform_breakdown": _unpivot_by_platform,
    "category_breakdown": _unpivot_by_column,
    "rejection_breakdown": _unpivot_by_column,
    "site_scorecard": _unpivot_by_column,
}
