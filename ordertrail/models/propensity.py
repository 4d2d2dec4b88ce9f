"""Propensity models for install conversion and CRM order approval."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, isnotnull, log2

from ordertrail.functions.json import object_fields
from ordertrail.functions.times import WEEK
from ordertrail.models.training import (
    Features,
    magnitude,
    split_by_time,
    train_classifier,
    with_score,
)
from ordertrail.operators.shape import alias_columns
from ordertrail.operators.temporal import with_followed_flag
from ordertrail.reports.sites import touch_to_install_seconds
from ordertrail.sources.scratch import stage
from ordertrail.tables.installs import has_install_id

# The payload keys that describe an order's checkout.
_CHECKOUT_KEYS = ("payment::method", "cart::size", "cart::coupon", "profile::member")


def with_converted(
    installs: DataFrame, events: DataFrame, horizon: timedelta = WEEK
) -> DataFrame:
    """Flag installs as ``converted`` if an event follows within ``horizon``.

    Installs without a user ID or install time are dropped.
    """
    time_cols = ("install_time", "event_time")
    identified_df = installs.filter(has_install_id())
    return with_followed_flag(
        identified_df, events, "user_id", time_cols, horizon, "converted"
    )


def install_features() -> Features:
    """Return the features of a cleaned install that are available at install time."""
    passthrough_cols = (
        "site_id",
        "platform",
        "device_model",
        "device_category",
        "country_code",
    )
    return {
        **{name: col(name) for name in passthrough_cols},
        "signed_in": isnotnull("customer_user_id"),
        "touch_gap": magnitude(touch_to_install_seconds()),
    }


def with_checkout(orders: DataFrame) -> DataFrame:
    """Add the payload's ``checkout`` details, which ``order_features`` reads."""
    return orders.withColumn(
        "checkout", object_fields(col("event_value"), _CHECKOUT_KEYS)
    )


def order_features() -> Features:
    """Return features derived from the order event alone, without CRM data."""
    checkout = col("checkout")
    return {
        "site_id": col("site_id"),
        "platform": col("platform"),
        "payment_method": checkout["payment::method"],
        "is_member": checkout["profile::member"],
        "has_coupon": checkout["cart::coupon"].isNotNull(),
        "cart_size": floor(log2(checkout["cart::size"].try_cast("int"))).cast("string"),
        "amount": floor(log2("event_revenue")).cast("string"),
    }


def score_installs(
    installs: DataFrame, events: DataFrame, test_from: datetime, model_path: str
) -> DataFrame:
    """Train on installs before ``test_from`` and predict each install's conversion probability."""
    labelled_df = with_converted(installs, events).select(
        "*", split_by_time("install_time", test_from)
    )
    output_cols = ["user_id", "install_time", "split", "converted"]
    return _train_and_score(
        labelled_df, output_cols, install_features(), "converted", model_path
    )


def score_orders(
    conversions: DataFrame, test_from: datetime, model_path: str
) -> DataFrame:
    """Train on orders before ``test_from`` and predict each valid order's approval probability."""
    labelled_df = with_checkout(conversions.filter("is_valid")).select(
        "*",
        split_by_time("event_time", test_from),
        col("is_approved").alias("approved"),
    )
    output_cols = ["af_order_id", "event_time", "split", "approved"]
    return _train_and_score(
        labelled_df, output_cols, order_features(), "approved", model_path
    )


def _train_and_score(
    df: DataFrame,
    output_cols: list[str],
    features: Features,
    label_col: str,
    model_path: str,
) -> DataFrame:
    staged_df = stage(df.select(*output_cols, *alias_columns(features)), "features")
    staged_features = {name: col(name) for name in features}
    train_classifier(
        staged_df.filter("split = 'train'"), staged_features, label_col, model_path
    )
    return with_score(staged_df, staged_features, model_path).select(
        *output_cols, "score"
    )
