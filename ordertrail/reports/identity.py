"""Identity resolution: clusters of devices that share shop accounts, and cross-device conversion."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull, lit, nullif

from ordertrail.functions.numbers import sum_or_zero
from ordertrail.operators.components import connected_components
from ordertrail.operators.joins import salted_lookup_join
from ordertrail.operators.shape import union_by_name
from ordertrail.operators.temporal import with_followed_flag
from ordertrail.reports.buyers import filter_approved_purchases
from ordertrail.sources.scratch import stage


def _build_device_edges(installs: DataFrame, events: DataFrame) -> DataFrame:
    """Link each device to the ``anchor`` (minimum device ID) of each of its accounts.

    Linking devices to an anchor yields the same components as linking every pair. A device seen
    without an account has a row with a null anchor.
    """
    account = nullif("customer_user_id", lit("")).alias("account")
    device_accounts = stage(
        union_by_name(feed.select("user_id", account) for feed in (installs, events))
        .filter(col("user_id") != "")
        .distinct(),
        "device-accounts",
    )
    anchors = device_accounts.groupBy("account").agg(F.min("user_id").alias("anchor"))
    return salted_lookup_join(device_accounts, anchors, ["account"]).drop("account")


def _with_cluster_id(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = salted_lookup_join(
        df, roots.withColumnRenamed("node", "user_id"), ["user_id"]
    )
    return joined.withColumn("cluster_id", coalesce("root", "user_id")).drop("root")


def identity_clusters(installs: DataFrame, events: DataFrame) -> DataFrame:
    """Return each device with its cluster's ID (minimum device ID), device count and account count."""
    edges = _build_device_edges(installs, events)
    roots = connected_components(edges, "user_id", "anchor")
    # Count each account only at its anchor device to avoid double counting.
    devices = edges.groupBy("user_id").agg(
        count_if(col("anchor") == col("user_id")).alias("anchored")
    )
    members = stage(_with_cluster_id(devices, roots), "cluster-members")
    cluster_sizes = members.groupBy("cluster_id").agg(
        count("*").alias("devices"), sum_or_zero("anchored").alias("accounts")
    )
    joined = salted_lookup_join(members, cluster_sizes, ["cluster_id"], "inner")
    return joined.select("user_id", "cluster_id", "devices", "accounts")


def find_device_roots(installs: DataFrame, events: DataFrame) -> DataFrame:
    """Run ``connected_components`` on the device graph of the two raw feeds."""
    return connected_components(
        _build_device_edges(installs, events), "user_id", "anchor"
    )


def cross_device_funnel(
    installs: DataFrame,
    conversions: DataFrame,
    roots: DataFrame,
    horizon: timedelta = timedelta(days=30),
) -> DataFrame:
    """Count installs per site followed by an approved order, both same-device and cluster-wide."""
    has_user_id = col("user_id") != ""
    funnel = _with_cluster_id(
        installs.filter(has_user_id & isnotnull("install_time")), roots
    )
    purchases = stage(
        filter_approved_purchases(conversions)
        .filter(has_user_id)
        .select("user_id", "event_time"),
        "purchases",
    )
    match_scopes = {
        "same_device_installs": ("user_id", purchases),
        "any_device_installs": ("cluster_id", _with_cluster_id(purchases, roots)),
    }
    time_cols = ("install_time", "event_time")
    for name, (join_key, orders) in match_scopes.items():
        funnel = with_followed_flag(funnel, orders, join_key, time_cols, horizon, name)
    return funnel.groupBy("site_id").agg(
        count("*").alias("installs"),
        *(count_if(name).alias(name) for name in match_scopes)
    )
