"""Business reports, each derived directly from the bronze feeds."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ordertrail.campaign import Campaign, read_table
from ordertrail.operators.sampling import stratified_sample
from ordertrail.reports import (
    attribution,
    buyers,
    identity,
    kpis,
    reconciliation,
    sites,
    trends,
    validation,
)
from ordertrail.tables.billing import build_status_history


def order_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's user platform, status flags and earned revenue."""
    campaign = Campaign.from_folder(spark, data_dir)
    orders = campaign.numbered_conversions(
        "user_id", "event_revenue", "event_revenue_currency"
    )
    return kpis.order_indicators(orders, campaign.user_platforms, campaign.policy)


def install_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each install led to an order and to an approved order."""
    campaign = Campaign.from_folder(spark, data_dir)
    installs = campaign.fact_install
    orders = campaign.linked_conversions
    return kpis.install_funnel(installs, orders, campaign.user_platforms)


def campaign_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the campaign's twelve top-level KPIs."""
    campaign = Campaign.from_folder(spark, data_dir)
    return kpis.campaign_kpis(campaign.fact_install, campaign.linked_conversions)


def platform_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare Android and iOS on installs, orders, validation and revenue."""
    campaign = Campaign.from_folder(spark, data_dir)
    installs = campaign.fact_install
    orders = campaign.linked_conversions
    return kpis.platform_breakdown(installs, orders, campaign.user_platforms)


def category_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by category: valid or invalid, billed or unbilled."""
    return kpis.category_breakdown(Campaign.from_folder(spark, data_dir).conversions)


def rejection_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders that fail each validation check."""
    campaign = Campaign.from_folder(spark, data_dir)
    return kpis.rejection_breakdown(campaign.orders, campaign.policy)


def rule_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that pass and fail each rule, including resends."""
    return validation.rule_distribution(Campaign.from_folder(spark, data_dir).events)


def currency_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by expected currency and currency validation result."""
    return validation.currency_distribution(
        Campaign.from_folder(spark, data_dir).events
    )


def clock_offset_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by server-to-device clock offset in minutes, to assess the rule thresholds."""
    return validation.clock_offset_histogram(
        Campaign.from_folder(spark, data_dir).events
    )


def rule_failure_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which checks fail together and the paid business lost to each combination."""
    campaign = Campaign.from_folder(spark, data_dir)
    return validation.failure_patterns(campaign.conversions, campaign.policy)


def policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders and revenue that each row of ``campaign_policies.parquet`` would give."""
    campaign = Campaign.from_folder(spark, data_dir)
    policies = read_table(spark, data_dir, "campaign_policies")
    return validation.compare_policies(campaign.conversions, policies, campaign.policy)


def site_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize installs, conversion, validity and revenue per publisher site."""
    campaign = Campaign.from_folder(spark, data_dir)
    return sites.site_scorecard(campaign.fact_install, campaign.linked_conversions)


def top_sites_per_state(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Return the top sites by revenue in each state, with their share of the state's revenue."""
    return sites.top_sites_per_state(
        Campaign.from_folder(spark, data_dir).conversions, count
    )


def touch_to_install_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the time from ad touch to install per site, to detect attribution fraud."""
    return sites.touch_to_install_profile(
        Campaign.from_folder(spark, data_dir).installs
    )


def attribution_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare site revenue under order-reported, last-install and first-install attribution."""
    campaign = Campaign.from_folder(spark, data_dir)
    return attribution.attribution_comparison(
        campaign.fact_install, campaign.linked_conversions
    )


def contested_installs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sites that claim installs attributed to another site."""
    campaign = Campaign.from_folder(spark, data_dir)
    return attribution.contested_installs(campaign.raw_installs, campaign.installs)


def daily_campaign_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return installs, orders and revenue per calendar day, with weekly and cumulative revenue."""
    campaign = Campaign.from_folder(spark, data_dir)
    return trends.daily_trend(
        campaign.fact_install, campaign.conversions, campaign.dim_date
    )


def conversion_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard totals for every combination of month, platform, state and category."""
    return trends.conversion_cube(Campaign.from_folder(spark, data_dir).conversions)


def install_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 1-, 7- and 30-day conversion and revenue for weekly install cohorts."""
    campaign = Campaign.from_folder(spark, data_dir)
    return trends.install_cohorts(campaign.fact_install, campaign.linked_conversions)


def install_retention(
    spark: SparkSession, data_dir: str, as_of: date = date(2026, 7, 1)
) -> DataFrame:
    """Compute the share of each weekly install cohort that orders in each subsequent week."""
    campaign = Campaign.from_folder(spark, data_dir)
    return trends.install_retention(
        campaign.fact_install, campaign.linked_conversions, as_of
    )


def kpi_restatement(
    spark: SparkSession, data_dir: str, reported_at: datetime = datetime(2026, 5, 1)
) -> DataFrame:
    """Show how late-arriving data changed the daily KPIs known at ``reported_at``."""
    campaign = Campaign.from_folder(spark, data_dir)
    return trends.compute_restatement(
        campaign.as_of(reported_at).conversions, campaign.conversions
    )


def buyer_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all buyers by approved revenue, with their order frequency and cumulative share."""
    return buyers.buyer_value_summary(Campaign.from_folder(spark, data_dir).conversions)


def order_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders from devices that placed four or more within ten minutes."""
    campaign = Campaign.from_folder(spark, data_dir)
    orders = campaign.numbered_orders("user_id", "event_time", "event_revenue_eur")
    return buyers.order_bursts(orders)


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster devices linked directly or transitively by shared shop accounts."""
    campaign = Campaign.from_folder(spark, data_dir)
    return identity.identity_clusters(campaign.raw_installs, campaign.raw_events)


def cross_device_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count converted installs per site, including conversions on the person's other devices."""
    campaign = Campaign.from_folder(spark, data_dir)
    device_roots = identity.find_device_roots(
        campaign.raw_installs, campaign.raw_events
    )
    return identity.cross_device_funnel(
        campaign.installs, campaign.conversions, device_roots
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the app with the CRM, reporting discrepancies for every order id in either."""
    campaign = Campaign.from_folder(spark, data_dir)
    return reconciliation.revenue_reconciliation(campaign.orders, campaign.billing)


def unbilled_order_aging(
    spark: SparkSession, data_dir: str, as_of: date = date(2026, 7, 1)
) -> DataFrame:
    """Report the age of valid orders with no CRM line and the revenue at risk, per site."""
    campaign = Campaign.from_folder(spark, data_dir)
    return reconciliation.unbilled_order_aging(
        campaign.orders, campaign.raw_billing, as_of
    )


def billing_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and elapsed time of each CRM status transition."""
    history = build_status_history(Campaign.from_folder(spark, data_dir).raw_billing)
    return reconciliation.status_transitions(history)


def exchange_rate_outliers(
    spark: SparkSession, data_dir: str, tolerance: float = 0.1
) -> DataFrame:
    """Find orders whose implied euro exchange rate is an outlier for their reported currency."""
    campaign = Campaign.from_folder(spark, data_dir)
    return reconciliation.exchange_rate_outliers(
        campaign.orders, campaign.billing, tolerance
    )


def recover_unmatched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely CRM matches for orders with a missing or malformed id."""
    campaign = Campaign.from_folder(spark, data_dir)
    orders = campaign.numbered_orders("user_id", "event_time", "event_revenue")
    return reconciliation.recover_unmatched_orders(orders, campaign.billing)


def stratified_audit_sample(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = 1
) -> DataFrame:
    """Draw a reproducible random sample of orders per conversion category for manual review."""
    columns = ("user_id", "event_time", "site_id", "event_revenue")
    orders = Campaign.from_folder(spark, data_dir).numbered_conversions(*columns)
    orders = orders.select(
        "event_id", "af_order_id", *columns, "crm_status", "conversion_category"
    )
    return stratified_sample(
        orders, "conversion_category", "event_id", size, seed, count="category_orders"
    )
