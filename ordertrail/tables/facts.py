"""Install and conversion fact tables for the star schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, length, substr

from ordertrail.functions.rules import attribution_date_ok
from ordertrail.operators.temporal import join_latest_marker
from ordertrail.policy import CampaignPolicy
from ordertrail.sources.buckets import Bucketed
from ordertrail.tables.calendar import Calendar

_CONVERSION_COLUMNS = """
    event_id install_key user_id site_id event_date_key order_date_key
    af_order_id event_name event_value attributed_touch_time install_time event_time time_local
    state city language device_category device_model is_primary_attribution
    event_revenue event_revenue_currency event_revenue_eur
    attribution_date_ok order_prefix_ok geo_ok expected_currency currency_ok article_ok
    clock_offset_min time_zone_ok is_valid is_clean is_billed
    crm_status crm_reference_month crm_ctry_delivery crm_demand_value_lcy crm_demand_value_eur
    crm_event_revenue crm_event_revenue_currency crm_event_revenue_eur
    is_approved conversion_category
""".split()

# Columns that the conversion fact table needs from the billing join.
_BILLING_COLUMNS = [
    *(name for name in _CONVERSION_COLUMNS if name.startswith("crm_")),
    *"crm_order_date is_billed is_approved conversion_category".split(),
]


def install_key(time_column: str = "install_time") -> Column:
    """Concatenate the user id and install time into a key, which is null if either is null."""
    return concat("user_id", col(time_column).cast("string")).alias("install_key")


def install_time_from_key() -> Column:
    """Extract the install time from ``install_key`` to avoid a join."""
    return substr("install_key", length("user_id") + 1).cast("timestamp_ntz")


def fact_install(
    installs: DataFrame, policy: CampaignPolicy, calendar: Calendar
) -> DataFrame:
    """Return one row per cleaned install, with its keys and attribution date flag."""
    return installs.select(
        install_key(),
        "user_id",
        "site_id",
        calendar.key("install_time").alias("install_date_key"),
        "attributed_touch_time",
        "install_time",
        "event_time",
        "state",
        "city",
        "language",
        "device_category",
        "device_model",
        attribution_date_ok(policy).alias("attribution_date_ok"),
    )


def with_install_key(
    orders: DataFrame, events: DataFrame, installs: DataFrame
) -> DataFrame:
    """Attribute each order to the user's latest install at or before the order time.

    If there is no such install, fall back to the user's earliest install.

    Args:
        orders: The orders to add ``install_key`` to.
        events: Any DataFrame covering the orders' user ids and event times. The as-of join reads
            only those two columns, so the raw feed is cheap when the orders are not materialized.
        installs: User ids and install times. Duplicates do not affect the result.
    """
    attributed_df = _with_attributed_install_time(orders, events, installs)
    return attributed_df.select(*orders.columns, install_key("credited"))


def _with_attributed_install_time(
    orders: DataFrame, events: DataFrame, installs: DataFrame
) -> DataFrame:
    joined_df = join_latest_marker(
        orders.withColumn("at", col("event_time")),
        installs.selectExpr("user_id", "install_time AS at", "install_time AS mark"),
        "user_id",
        traffic=events.selectExpr("user_id", "event_time AS at"),
    )
    return joined_df.withColumn("credited", coalesce("latest_mark", "first_mark"))


def with_date_keys(conversions: DataFrame, calendar: Calendar) -> DataFrame:
    """Add date keys for the app event time and the CRM order date."""
    return conversions.withColumns(
        {
            "event_date_key": calendar.key("event_time"),
            "order_date_key": calendar.key("crm_order_date"),
        }
    )


def fact_conversion(
    conversions: DataFrame, events: Bucketed, installs: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return one row per order, with its install, user and date keys and billing columns.

    ``conversions`` holds the deduplicated ``events`` after ``with_billing``. The billing and
    install joins use only the columns they need, and the results are joined back to the events.
    """
    event_times = events.select("user_id", "event_time").rows
    attributed_df = _with_attributed_install_time(event_times, event_times, installs)
    orders = events.join(
        conversions.select(*events.ids, *_BILLING_COLUMNS),
        attributed_df.select(*events.ids, "credited"),
    )
    keyed_orders = orders.rows.select("*", install_key("credited"))
    return with_date_keys(keyed_orders, calendar).select(*_CONVERSION_COLUMNS)
