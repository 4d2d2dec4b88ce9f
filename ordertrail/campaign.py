"""Campaign tables, derived on demand from the bronze feeds."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ordertrail.feeds import BILLING, EVENTS, FEEDS, INSTALLS, Feed
from ordertrail.functions.times import timestamp_lit
from ordertrail.policy import DEFAULT_POLICY, CampaignPolicy
from ordertrail.sources.warehouse import BRONZE, Warehouse
from ordertrail.tables import billing, events, facts, installs, users
from ordertrail.tables.calendar import DEFAULT_CALENDAR, Calendar


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or folder ``NAME.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


@dataclass(frozen=True)
class Campaign:
    """A campaign's bronze feeds, validation policy and derived tables.

    Tables are evaluated lazily, and a feed is read only when a table needs it. Some tables trigger
    Spark jobs on first access: those with an ``event_id`` sort and stage the events, those with an
    install key count the events, and ``user_platforms`` is staged.
    """

    spark: SparkSession
    bronze: Callable[[Feed], DataFrame]
    policy: CampaignPolicy = DEFAULT_POLICY
    calendar: Calendar = DEFAULT_CALENDAR

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str, **settings) -> "Campaign":
        """Load ``raw_installs.parquet``, ``raw_events.parquet`` and ``raw_billing.parquet``."""
        read_bronze = cache(lambda feed: read_table(spark, data_dir, feed.table))
        return cls(spark, read_bronze, **settings)

    @classmethod
    def from_warehouse(cls, warehouse: Warehouse, **settings) -> "Campaign":
        """Create a campaign from the bronze layer of a warehouse."""
        read_bronze = cache(lambda feed: warehouse.read(BRONZE, feed.table))
        return cls(warehouse.spark, read_bronze, **settings)

    def as_of(self, timestamp: datetime) -> "Campaign":
        """Return a point-in-time view built from the rows loaded before ``timestamp``."""
        loaded_before = col("loaded_at") < timestamp_lit(timestamp)
        return replace(
            self, bronze=lambda feed: self.bronze(feed).filter(loaded_before)
        )

    def raw(self, feed: Feed) -> DataFrame:
        """Return a feed's bronze table, raising ``SchemaError`` on a missing or mistyped column."""
        return feed.checked(self.bronze(feed))

    @property
    def feeds(self) -> dict[Feed, DataFrame]:
        return {feed: self.raw(feed) for feed in FEEDS}

    @property
    def bronze_tables(self) -> dict[str, DataFrame]:
        return {feed.table: self.raw(feed) for feed in FEEDS}

    @property
    def raw_installs(self) -> DataFrame:
        return self.raw(INSTALLS)

    @property
    def raw_events(self) -> DataFrame:
        return self.raw(EVENTS)

    @property
    def raw_billing(self) -> DataFrame:
        return self.raw(BILLING)

    @cached_property
    def installs(self) -> DataFrame:
        """Cleaned installs, deduplicated by user and install time."""
        return installs.clean_installs(self.raw_installs)

    @cached_property
    def billing(self) -> DataFrame:
        """Cleaned CRM billing records, deduplicated by order id."""
        return billing.clean_billing(self.raw_billing)

    @cached_property
    def events(self) -> DataFrame:
        """All parsed events with their validation flags, including duplicates."""
        return events.parse_and_validate_events(self.raw_events, self.policy)

    @cached_property
    def orders(self) -> DataFrame:
        """Deduplicated events with their validation flags."""
        return events.first_sends(self.raw_events, self.policy)

    @cached_property
    def conversions(self) -> DataFrame:
        """Orders enriched with billing data and date keys."""
        orders_with_billing = billing.with_billing(
            self.orders, self.billing, self.policy
        )
        return facts.with_date_keys(orders_with_billing, self.calendar)

    @cached_property
    def linked_conversions(self) -> DataFrame:
        """Conversions with install keys, equivalent to ``fact_conversion`` without its id."""
        return facts.with_install_key(
            self.conversions, self.raw_events, self.raw_installs
        )

    def numbered_orders(self, *columns: str) -> DataFrame:
        """Return orders with ``event_id``, ``af_order_id`` and ``columns`` (all by default)."""
        selected_columns = ("af_order_id", *columns) if columns else ("*",)
        return events.numbered_orders(self.raw_events, self.policy, selected_columns)

    def numbered_conversions(self, *columns: str) -> DataFrame:
        """Return ``numbered_orders`` with ``is_valid`` and billing data."""
        orders = (
            self.numbered_orders("is_valid", *columns)
            if columns
            else self.numbered_orders()
        )
        return billing.with_billing(orders, self.billing, self.policy)

    @cached_property
    def order_events(self) -> DataFrame:
        """All events, each with its id and its sequence number within its order."""
        return events.order_events(self.raw_events, self.policy)

    @cached_property
    def dim_user(self) -> DataFrame:
        return users.dim_user(self.raw_installs, self.raw_events)

    @cached_property
    def user_platforms(self) -> DataFrame:
        """The subset of ``dim_user`` used by the platform reports."""
        return users.user_platforms(self.raw_installs, self.raw_events)

    @cached_property
    def dim_date(self) -> DataFrame:
        return self.calendar.table(self.spark)

    @cached_property
    def fact_install(self) -> DataFrame:
        return facts.fact_install(self.installs, self.policy, self.calendar)

    @cached_property
    def fact_conversion(self) -> DataFrame:
        bucketed_events = events.build_bucketed_events(self.raw_events, self.policy)
        orders_with_billing = billing.with_billing(
            events.deduplicate_numbered_events(bucketed_events.rows),
            self.billing,
            self.policy,
        )
        return facts.fact_conversion(
            orders_with_billing, bucketed_events, self.raw_installs, self.calendar
        )
