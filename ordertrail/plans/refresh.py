"""Full refresh of silver, gold and the two reports, each built from its stored upstream layer."""

import logging
from collections.abc import Callable, Mapping
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from ordertrail.campaign import Campaign
from ordertrail.feeds import BILLING, EVENTS, INSTALLS
from ordertrail.functions.numbers import content_digest
from ordertrail.operators.shape import union_by_name
from ordertrail.plans.bronze import ingest_exports
from ordertrail.policy import DEFAULT_POLICY, CampaignPolicy
from ordertrail.quality.keys import key_profile, require_unique_keys
from ordertrail.reports import kpis
from ordertrail.session import run_concurrently
from ordertrail.sources.buckets import Bucketed
from ordertrail.sources.warehouse import GOLD, SILVER, TableId, Warehouse
from ordertrail.tables import deliverables, facts
from ordertrail.tables.billing import clean_billing, with_billing
from ordertrail.tables.events import build_bucketed_order_events, drop_resends
from ordertrail.tables.installs import clean_installs
from ordertrail.tables.users import dim_user

log = logging.getLogger(__name__)

SILVER_KEYS = {
    "installs": ["user_id"],
    "billing": ["order_id"],
    "order_events": ["af_order_id"],
}
GOLD_KEYS = {
    "dim_user": "user_id",
    "dim_date": "date_key",
    "fact_install": "install_key",
    "fact_conversion": "event_id",
}
# The gold tables that the KPI reports read, in argument order.
REPORT_INPUTS = ("fact_install", "fact_conversion", "dim_user")


def _describe_build(build_id: str, campaign: Campaign) -> str:
    """Return a fingerprint of the build id, bronze content digests, policy and calendar."""
    bronze = campaign.feeds.items()
    digests = [df.agg(content_digest(feed.columns)).first()[0] for feed, df in bronze]
    return f"{build_id} {digests} {campaign.policy} {campaign.calendar}"


class WarehouseRefresh:
    """One build of a warehouse's silver and gold layers from a campaign's bronze feeds.

    Without a ``build_id``, every table is overwritten. With one, tables completed by an earlier
    attempt of the same build are reused, so an interrupted refresh resumes when rerun. Any change
    to the bronze data, policy or calendar starts a new build, even with the same id.
    """

    def __init__(
        self, campaign: Campaign, warehouse: Warehouse, build_id: str | None = None
    ):
        self.campaign = campaign
        self.warehouse = warehouse
        self.build = _describe_build(build_id, campaign) if build_id else uuid4().hex
        self.reused: dict[TableId, bool] = {}
        self._stored: dict[TableId, DataFrame] = {}

    def run(self) -> None:
        """Build all nine tables."""
        self.silver()
        self.star()
        self.reports()

    def silver(self) -> None:
        """Write the silver tables.

        Raises:
            SchemaError: A bronze table is missing a column. Raised before any table is overwritten.
        """
        bronze = self.campaign.feeds
        self._store(
            SILVER,
            {
                "installs": lambda: clean_installs(bronze[INSTALLS]),
                "billing": lambda: clean_billing(bronze[BILLING]),
                "order_events": lambda: build_bucketed_order_events(
                    bronze[EVENTS], self.campaign.policy
                ),
            },
        )

    def silver_counts(self) -> DataFrame:
        """Return the row count and distinct key count of each stored silver table."""
        tables = {name: self.table(SILVER, name) for name in SILVER_KEYS}
        return key_profile(tables, SILVER_KEYS, "distinct_keys")

    def star(self) -> DataFrame:
        """Write the dimension and fact tables and return their key uniqueness check results.

        Raises:
            RepeatedKeyError: One of the tables has a duplicate non-null key.
        """
        policy = self.campaign.policy
        calendar = self.campaign.calendar
        installs = self.table(SILVER, "installs")
        events = self._events()
        tables = self._store(
            GOLD,
            {
                "dim_user": lambda: dim_user(installs, events.rows),
                "dim_date": lambda: calendar.table(self.warehouse.spark),
                "fact_install": lambda: facts.fact_install(installs, policy, calendar),
                "fact_conversion": lambda: facts.fact_conversion(
                    self._conversions(events), events, installs, calendar
                ),
            },
        )
        return require_unique_keys(tables, GOLD_KEYS)

    def reports(self) -> None:
        """Write the install report and the conversion report."""
        report_inputs = [self.table(GOLD, name) for name in REPORT_INPUTS]
        self._store(
            GOLD,
            {
                "install_report": lambda: deliverables.install_report(
                    *report_inputs, self.campaign.policy
                ),
                "conversion_report": self._conversion_report,
            },
        )

    def table(self, layer: str, name: str) -> DataFrame:
        """Return a stored table, reusing its DataFrame on later calls."""
        if (layer, name) not in self._stored:
            self._stored[layer, name] = self.warehouse.read(layer, name)
        return self._stored[layer, name]

    def summary(self) -> DataFrame:
        """Return the row count of each table processed so far, and whether it was reused."""
        return union_by_name(
            self.table(layer, name).agg(
                lit(name).alias("table_name"),
                lit(layer).alias("layer"),
                count("*").alias("row_count"),
                lit(reused).alias("reused"),
            )
            for (layer, name), reused in self.reused.items()
        )

    def _events(self) -> Bucketed:
        return self.warehouse.read_bucketed(SILVER, "order_events", "event_id")

    def _conversions(self, events: Bucketed) -> DataFrame:
        orders = drop_resends(events.rows)
        return with_billing(orders, self.table(SILVER, "billing"), self.campaign.policy)

    def _conversion_report(self) -> DataFrame:
        events = self._events()
        billing = self._conversions(events).select(
            *events.ids, *deliverables.BILLING_COLUMNS
        )
        report_events = events.select(
            "af_order_id", "is_valid", *deliverables.ORDER_COLUMNS
        )
        return deliverables.conversion_report(report_events.join(billing).rows)

    def _store(
        self, layer: str, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        def materialize_table(name: str) -> DataFrame:
            can_reuse = self.warehouse.is_complete(layer, name, self.build)
            if not can_reuse:
                df = builders[name]()
                self._stored[layer, name] = self.warehouse.replace(
                    layer, name, df, self.build
                )
            self.reused[layer, name] = can_reuse
            log.info("%s %s.%s", "Kept" if can_reuse else "Stored", layer, name)
            return self.table(layer, name)

        stored = run_concurrently(
            self.warehouse.spark,
            (partial(materialize_table, name) for name in builders),
        )
        return dict(zip(builders, stored))


def run_full_refresh(export_folder: str, warehouse: Warehouse, **settings) -> DataFrame:
    """Ingest a folder of CSV exports, rebuild every table from them, and return the KPIs.

    ``settings`` are the campaign's ``policy`` and ``calendar``.
    """
    ingest_exports(export_folder, warehouse)
    refresh = WarehouseRefresh(
        Campaign.from_warehouse(warehouse, **settings), warehouse
    )
    refresh.run()
    return kpis.campaign_kpis(
        refresh.table(GOLD, "fact_install"), refresh.table(GOLD, "fact_conversion")
    )


def build_warehouse_performance_report(
    warehouse: Warehouse, policy: CampaignPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Build the performance report from the gold layer after validating key uniqueness."""
    tables = warehouse.read_together(GOLD, REPORT_INPUTS)
    require_unique_keys(tables, GOLD_KEYS)
    return kpis.performance_report(*tables.values(), policy)
