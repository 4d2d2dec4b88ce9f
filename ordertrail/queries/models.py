"""Models trained on the bronze feeds. Persisted models are saved to a new scratch directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ordertrail.campaign import Campaign
from ordertrail.models import buyers, forecast, fraud, lift, propensity
from ordertrail.sources.scratch import ScratchFolder


def install_conversion_model(
    spark: SparkSession, data_dir: str, test_from: datetime = datetime(2026, 5, 1)
) -> DataFrame:
    """Predict the probability that each install leads to an event within seven days."""
    campaign = Campaign.from_folder(spark, data_dir)
    installs = campaign.installs
    events = campaign.raw_events
    return propensity.score_installs(installs, events, test_from, _model_path(spark))


def billing_approval_model(
    spark: SparkSession, data_dir: str, test_from: datetime = datetime(2026, 5, 1)
) -> DataFrame:
    """Predict the probability of CRM approval for each valid order."""
    conversions = Campaign.from_folder(spark, data_dir).conversions
    return propensity.score_orders(conversions, test_from, _model_path(spark))


def early_value_model(
    spark: SparkSession,
    data_dir: str,
    test_from: datetime = datetime(2026, 3, 1),
    open_from: datetime = datetime(2026, 5, 1),
) -> DataFrame:
    """Predict each buyer's 60-day revenue from their first week."""
    orders = Campaign.from_folder(spark, data_dir).orders
    return buyers.predict_early_value(orders, test_from, open_from, _model_path(spark))


def buyer_segments(
    spark: SparkSession, data_dir: str, as_of: date = date(2026, 7, 1)
) -> DataFrame:
    """Group buyers into five segments by recency, frequency and approved revenue (RFM)."""
    return buyers.segment_buyers(
        Campaign.from_folder(spark, data_dir).conversions, as_of
    )


def daily_order_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2026, 6, 17)
) -> DataFrame:
    """Return a two-week forecast of daily orders per site, alongside the actuals."""
    return forecast.forecast_orders(Campaign.from_folder(spark, data_dir).orders, start)


def adjusted_site_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each site's conversion lift, controlling for platform and device mix."""
    campaign = Campaign.from_folder(spark, data_dir)
    installs = propensity.with_converted(campaign.installs, campaign.raw_events)
    return lift.adjusted_site_lift(installs)


def site_fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sites by how anomalous their timing, conversion, validity and billing metrics are."""
    campaign = Campaign.from_folder(spark, data_dir)
    installs = propensity.with_converted(campaign.installs, campaign.raw_events)
    return fraud.site_fraud_scores(installs, campaign.conversions)


def _model_path(spark: SparkSession) -> str:
    return str(ScratchFolder(spark, "model") / "fitted")
