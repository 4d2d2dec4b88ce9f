"""Row-level conversion and install reports for the client, with flags formatted as labels."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from ordertrail.functions.rules import CHECKS, RULE_FLAGS, rejection_reasons
from ordertrail.functions.text import format_ok_status, format_yes_no
from ordertrail.functions.times import day_of
from ordertrail.operators.joins import salted_lookup_join, salted_left_join
from ordertrail.policy import CampaignPolicy
from ordertrail.tables.calendar import parse_date_key

# Order columns in the conversion report, excluding the event and order ids and ``is_valid``.
ORDER_COLUMNS = (
    *"""user_id customer_user_id event_time platform state city site_id attributed_touch_time
    install_time is_primary_attribution event_revenue event_revenue_currency event_revenue_eur
    is_clean""".split(),
    *RULE_FLAGS,
)

# Conversion report columns that come from the billing join.
BILLING_COLUMNS = (
    "is_billed",
    "crm_status",
    "crm_event_revenue",
    "crm_event_revenue_eur",
    "is_approved",
    "conversion_category",
)


def conversion_report(conversions: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per order with its rule results, billing status and ``extra_columns``."""
    return conversions.select(
        "event_id",
        "af_order_id",
        "user_id",
        "customer_user_id",
        "event_time",
        day_of("event_time").alias("event_date"),
        "platform",
        "state",
        "city",
        "site_id",
        "attributed_touch_time",
        "install_time",
        "is_primary_attribution",
        "event_revenue",
        "event_revenue_currency",
        "event_revenue_eur",
        *(format_yes_no(flag).alias(flag) for flag in RULE_FLAGS),
        format_ok_status("is_valid").alias("is_valid"),
        format_yes_no("is_clean").alias("is_clean"),
        format_yes_no("is_billed").alias("is_billed"),
        "crm_status",
        "crm_event_revenue",
        "crm_event_revenue_eur",
        format_ok_status("is_approved").alias("is_approved"),
        "conversion_category",
        *extra_columns,
    )


def install_report(
    fact_install: DataFrame,
    fact_conversion: DataFrame,
    dim_user: DataFrame,
    policy: CampaignPolicy,
) -> DataFrame:
    """Left join installs to their attributed orders. Installs without orders appear once.

    The attribution date check comes from the install, so even an install without orders can have
    that rejection reason.
    """
    install_check = "attribution_date_ok"
    installs = salted_lookup_join(
        fact_install.select(
            "install_key",
            "user_id",
            "install_time",
            "attributed_touch_time",
            "site_id",
            install_check,
        ),
        dim_user.select("user_id", "platform", "country_code"),
        ["user_id"],
    )
    orders = fact_conversion.filter(isnotnull("install_key")).select(
        "install_key",
        "event_id",
        "af_order_id",
        col("site_id").alias("order_site_id"),
        col("event_time").alias("order_time"),
        col("event_revenue").alias("order_revenue"),
        col("event_revenue_currency").alias("order_currency"),
        *(check for check in CHECKS if check != install_check),
        "is_valid",
        "is_billed",
        "crm_status",
        "order_date_key",
        "crm_event_revenue",
        "is_approved",
        "conversion_category",
    )
    joined_df = salted_left_join(
        installs, orders.withColumn("is_order", lit(True)), ["install_key"]
    )
    reasons = when(col("is_order"), rejection_reasons(policy)).otherwise(
        rejection_reasons(policy, [install_check])
    )
    return joined_df.select(
        "install_key",
        "user_id",
        "install_time",
        "platform",
        "attributed_touch_time",
        coalesce("site_id", "order_site_id").alias("site_id"),
        "country_code",
        format_yes_no(install_check).alias(install_check),
        format_yes_no(isnotnull("event_id")).alias("has_order"),
        "af_order_id",
        "order_time",
        "order_revenue",
        "order_currency",
        format_ok_status("is_valid").alias("is_valid"),
        reasons.alias("rejection_reasons"),
        format_yes_no("is_billed").alias("is_billed"),
        "crm_status",
        parse_date_key("order_date_key").alias("crm_order_date"),
        "crm_event_revenue",
        format_ok_status("is_approved").alias("is_approved"),
        "conversion_category",
    )
