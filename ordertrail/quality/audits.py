"""Audits for issues masked by deduplication and joins: resends, reinstalls, conflicts, orphans."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from ordertrail.functions.numbers import sum_or_zero
from ordertrail.functions.ordering import sort_key_struct
from ordertrail.functions.rules import holds
from ordertrail.functions.times import HOUR, seconds_between, time_bucket_index
from ordertrail.operators.joins import salted_lookup_join
from ordertrail.operators.running import (
    running_count,
    max_so_far,
    with_running_aggregates,
)
from ordertrail.operators.shape import union_by_name, unpivot_columns
from ordertrail.policy import CampaignPolicy
from ordertrail.quality.keys import find_duplicate_keys
from ordertrail.sources.scratch import stage
from ordertrail.tables.events import build_sortable_sends
from ordertrail.tables.installs import has_install_id


def resend_audit(raw_events: DataFrame, policy: CampaignPolicy) -> DataFrame:
    """Summarize resent orders, flagging those where an invalid first send masks a valid resend.

    The validated events are staged and filtered to duplicate order ids first, so the expensive
    distinct counts run only on that small subset.
    """
    key_cols = ["af_order_id"]
    events = stage(
        build_sortable_sends(raw_events, policy).dropna(subset=key_cols), "sends"
    )
    resent = salted_lookup_join(
        events, find_duplicate_keys(events, key_cols), key_cols, "left_semi"
    )
    first_valid = F.min("send")["is_valid"]
    sends = resent.select("send", "send.*")
    return sends.groupBy(*key_cols).agg(
        count("*").alias("sends"),
        count_distinct("event_value").alias("payloads"),
        count_distinct("user_id").alias("users"),
        count_distinct("site_id").alias("sites"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        first_valid.alias("first_valid"),
        (~first_valid & bool_or("is_valid")).alias("lost_valid_send"),
    )


def reinstall_audit(installs: DataFrame) -> DataFrame:
    """Return each reinstall with the time since the previous install and a site change flag."""
    history = with_running_aggregates(
        installs.filter(has_install_id()).select("user_id", "install_time", "site_id"),
        ["user_id"],
        "install_time",
        slice_by=time_bucket_index("install_time", HOUR),
        install_number=running_count(),
        previous=max_so_far(struct("install_time", "site_id"), inclusive=False),
    )
    gap_seconds = seconds_between("previous.install_time", "install_time")
    return history.filter("install_number > 1").select(
        "user_id",
        "install_time",
        "install_number",
        "site_id",
        col("previous.install_time").alias("previous_install_time"),
        col("previous.site_id").alias("previous_site_id"),
        floor(gap_seconds).cast("long").alias("gap_seconds"),
        (~col("site_id").eqNullSafe(col("previous.site_id"))).alias("site_changed"),
    )


def billing_conflicts(raw_billing: DataFrame, policy: CampaignPolicy) -> DataFrame:
    """Find orders whose CRM lines conflict on status or amount, and flag any effect on approval.

    Deduplication sorts lines by status first, so the retained line has the minimum status. The
    latest line has the minimum status within the most recent load.
    """
    by_status = (
        raw_billing.filter(isnotnull("order_id"))
        .groupBy("order_id", "status")
        .agg(
            count("*").alias("lines"),
            count("event_revenue").alias("priced"),
            F.min("event_revenue").alias("low"),
            F.max("event_revenue").alias("high"),
            F.max("loaded_at").alias("last_load"),
        )
    )
    latest = F.min(sort_key_struct(["status"], newest_first="last_load"))
    orders = by_status.groupBy("order_id").agg(
        F.sum("lines").alias("row_count"),
        count("*").alias("statuses"),
        F.min("low").alias("min_revenue"),
        F.max("high").alias("max_revenue"),
        F.min("status").alias("kept_status"),
        latest["status"].alias("latest_status"),
        F.sum("priced").alias("priced"),
    )
    is_retained_approved = holds(col("kept_status") == policy.approved_status)
    is_latest_approved = holds(col("latest_status") == policy.approved_status)
    return (
        orders.filter(
            "statuses > 1 OR min_revenue < max_revenue OR priced NOT IN (0, row_count)"
        )
        .drop("priced")
        .withColumn("approval_flips", is_retained_approved != is_latest_approved)
    )


def join_coverage(events: DataFrame, raw_billing: DataFrame) -> DataFrame:
    """Count events with matching CRM lines and the output rows of a left join, without joining."""
    order_ids = union_by_name(
        [
            events.select(col("af_order_id").alias("order_id"), lit(1).alias("event")),
            raw_billing.select("order_id", col("order_id").alias("line")),
        ]
    )
    counts = order_ids.groupBy("order_id").agg(
        count("event").alias("sent"), count("line").alias("lines")
    )
    event_count = col("sent")
    line_count = col("lines")
    return counts.agg(
        sum_or_zero(event_count).alias("events"),
        sum_or_zero(when(line_count > 0, event_count)).alias("matched_events"),
        sum_or_zero(when(line_count == 0, event_count)).alias("unmatched_events"),
        sum_or_zero(event_count * greatest(line_count, lit(1))).alias("joined_rows"),
    )


def star_link_coverage(fact_install: DataFrame, conversions: DataFrame) -> DataFrame:
    """Count resolved, null-source and unresolved fact rows for each star schema relationship.

    ``conversions`` must be the linked conversions, which still include the CRM order date.
    """
    install_links = {"install_date": ("install_time", isnotnull("install_date_key"))}
    order_links = {
        "order_install": ("user_id", isnotnull("install_key")),
        "order_billing": ("af_order_id", col("is_billed")),
        "event_date": ("event_time", isnotnull("event_date_key")),
        "order_date": ("crm_order_date", isnotnull("order_date_key")),
    }
    links = _link_counts(fact_install, install_links).union(
        _link_counts(conversions, order_links)
    )
    return links.withColumn("unresolved", expr("row_count - resolved - no_source"))


def _link_counts(
    fact_df: DataFrame, links: Mapping[str, tuple[str, Column]]
) -> DataFrame:
    counts = fact_df.agg(
        *(
            struct(
                count("*").alias("row_count"),
                count_if(is_resolved).alias("resolved"),
                count_if(isnull(source_col)).alias("no_source"),
            ).alias(link)
            for link, (source_col, is_resolved) in links.items()
        )
    )
    by_link = unpivot_columns(
        counts, [], {link: col(link) for link in links}, "link", "counts"
    )
    return by_link.select("link", "counts.*")
