"""The silver and gold tables, each derived directly from the bronze feeds."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ordertrail.campaign import Campaign
from ordertrail.tables import billing, deliverables, events


def clean_installs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user and install time, with normalized codes."""
    return Campaign.from_folder(spark, data_dir).installs


def clean_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one CRM line per order, with parsed dates."""
    return Campaign.from_folder(spark, data_dir).billing


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each event's JSON payload into columns and flag malformed payloads."""
    return events.parse_events(
        Campaign.from_folder(spark, data_dir).raw_events.drop("loaded_at")
    )


def apply_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all parsed events with the result of each validation rule."""
    return Campaign.from_folder(spark, data_dir).events.drop(
        "loaded_at", "is_valid", "is_clean"
    )


def order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with a gapless id, validation results and its send number per order."""
    return Campaign.from_folder(spark, data_dir).order_events


def dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all users found in installs or events, with attributes merged from both."""
    return Campaign.from_folder(spark, data_dir).dim_user


def fact_install(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per install, with its keys and attribution date validation result."""
    return Campaign.from_folder(spark, data_dir).fact_install


def fact_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order, linked to its install, user, dates and CRM line."""
    return Campaign.from_folder(spark, data_dir).fact_conversion


def billing_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CRM order's status history (SCD Type 2) for point-in-time reporting."""
    return billing.build_status_history(
        Campaign.from_folder(spark, data_dir).raw_billing
    )


def conversions_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2026, 6, 1, 6)
) -> DataFrame:
    """Build the conversion report from data loaded up to and including ``as_of``.

    Each order uses its latest CRM line at that time, so a later cancellation overrides an approval.
    """
    snapshot = Campaign.from_folder(spark, data_dir).as_of(as_of + datetime.resolution)
    orders = snapshot.numbered_orders("is_valid", *deliverables.ORDER_COLUMNS)
    billed = billing.with_billing(
        orders, billing.get_latest_billing(snapshot.raw_billing), snapshot.policy
    )
    return deliverables.conversion_report(billed, "crm_loaded_at")
