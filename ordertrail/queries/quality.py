"""Profiles and audits of the bronze feeds and their source exports."""

from pyspark.sql import DataFrame, SparkSession

from ordertrail.campaign import Campaign, read_table
from ordertrail.operators.shape import union_by_name
from ordertrail.quality import audits, keys, profiles, sketches
from ordertrail.sources.exports import Exports, parse_header_fields
from ordertrail.sources.warehouse import GOLD, Warehouse
from ordertrail.tables.events import with_payload_text

CANDIDATE_KEYS = {
    "raw_installs": ["user_id", "site_id"],
    "raw_events": ["user_id", "customer_user_id", "site_id", "af_order_id"],
    "raw_billing": ["order_id", "user_id"],
}


def feed_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row, column and load counts of each bronze table."""
    return profiles.feed_shapes(Campaign.from_folder(spark, data_dir).feeds)


def preview_events(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return a few arbitrary raw events with the order id and device time from their payloads."""
    return profiles.preview_events(
        Campaign.from_folder(spark, data_dir).raw_events, count
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, distinct values, blanks, padding and max length of each bronze column."""
    tables = Campaign.from_folder(spark, data_dir).bronze_tables
    return union_by_name(
        profiles.column_profile(name, df) for name, df in tables.items()
    )


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the JSON payload keys with their types and first and last seen times."""
    return profiles.payload_key_profile(
        Campaign.from_folder(spark, data_dir).raw_events
    )


def feed_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily row counts per feed over the full date range, to find gaps and outlier dates."""
    campaign = Campaign.from_folder(spark, data_dir)
    return profiles.feed_calendar(campaign.feeds, campaign.calendar)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed's ingestion delay in days, to determine when a day's data is complete."""
    return profiles.late_arrival_profile(Campaign.from_folder(spark, data_dir).feeds)


def key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and exact distinct count for each candidate key."""
    return keys.key_profile(_keyed_tables(spark, data_dir), CANDIDATE_KEYS)


def approx_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and approximate distinct counts per candidate key, without shuffling the keys."""
    tables = _keyed_tables(spark, data_dir)
    return keys.key_profile(
        tables, CANDIDATE_KEYS, "distinct_estimate", sketches.distinct_estimate
    )


def duplicate_billing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CRM order ids that have more than one line."""
    return keys.find_duplicate_keys(
        Campaign.from_folder(spark, data_dir).raw_billing, ["order_id"]
    )


def duplicate_billing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all CRM lines with a duplicate order id, sorted by id."""
    return keys.find_duplicate_rows(
        Campaign.from_folder(spark, data_dir).raw_billing, ["order_id"]
    )


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the match coverage and fan-out of joining raw events to raw CRM lines."""
    campaign = Campaign.from_folder(spark, data_dir)
    return audits.join_coverage(
        with_payload_text(campaign.raw_events), campaign.raw_billing
    )


def resend_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize resent orders, flagging those rejected despite a later valid send."""
    campaign = Campaign.from_folder(spark, data_dir)
    return audits.resend_audit(campaign.raw_events, campaign.policy)


def reinstall_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List reinstalls with the time since the previous install and any attributed site change."""
    return audits.reinstall_audit(Campaign.from_folder(spark, data_dir).installs)


def billing_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with conflicting CRM lines, and flag where deduplication affects approval."""
    campaign = Campaign.from_folder(spark, data_dir)
    return audits.billing_conflicts(campaign.raw_billing, campaign.policy)


def star_link_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count resolved and unresolved fact rows for each star schema relationship."""
    campaign = Campaign.from_folder(spark, data_dir)
    return audits.star_link_coverage(campaign.fact_install, campaign.linked_conversions)


def approx_site_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch of users per site and day, and estimate monthly and total reach from them."""
    daily = sketches.daily_reach_sketches(
        Campaign.from_folder(spark, data_dir).raw_events
    )
    return sketches.site_reach(
        Warehouse.scratch(spark).replace(GOLD, "daily_site_reach", daily)
    )


def approx_event_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate clock offset and event revenue percentiles per country, to tune rule thresholds."""
    events = Campaign.from_folder(spark, data_dir).events
    measures = ["clock_offset_min", "event_revenue_eur"]
    return sketches.estimate_quantiles(events, "country_code", measures)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the devices, sites and order ids that account for at least 0.2% of events."""
    events = with_payload_text(Campaign.from_folder(spark, data_dir).raw_events)
    return sketches.find_heavy_hitters(events, ["user_id", "site_id", "af_order_id"])


def normalize_export_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plain name of every header field in ``export_lines.parquet``, and any problem with it."""
    return parse_header_fields(read_table(spark, data_dir, "export_lines"))


def infer_export_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type that all values of each exported column fit, from ``export_lines.parquet``."""
    return Exports.from_lines(
        read_table(spark, data_dir, "export_lines")
    ).inferred_types()


def _keyed_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    campaign = Campaign.from_folder(spark, data_dir)
    return campaign.bronze_tables | {
        "raw_events": with_payload_text(campaign.raw_events)
    }
