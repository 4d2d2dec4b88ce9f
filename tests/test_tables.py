"""Test silver and gold table business rules on datasets small enough to verify by hand."""

from datetime import datetime, timedelta
from decimal import Decimal

from ordertrail.quality.profiles import payload_key_profile
from ordertrail.reports import kpis
from ordertrail.reports.reconciliation import recover_unmatched_orders
from ordertrail.tables.deliverables import install_report
from ordertrail.tables.users import dim_user
from tests.awkward import generate_edge_case_feeds
from tests.comparison import assert_same_rows, collect_column, records
from tests.rows import (
    INSTALL_TIME,
    LOAD_TIME,
    ORDER_TIME,
    make_campaign,
    make_event,
    make_install,
    make_billing_line,
)
from tests.traffic import TOTAL_PADDING_BYTES, make_large_payload_events, traffic

DAY = timedelta(days=1)


def test_deduplication_keeps_earliest_event_even_if_only_resend_is_valid(spark):
    events = [
        make_event(event_time=ORDER_TIME + DAY),
        make_event(is_primary_attribution=False),
    ]
    assert collect_column(make_campaign(spark, events=events).orders, "is_valid") == [
        False
    ]


def test_events_with_null_order_id_are_separate_unbilled_orders(spark):
    campaign = make_campaign(
        spark, events=[make_event(None)] * 3, billing=[make_billing_line(None)]
    )
    assert collect_column(campaign.conversions, "is_billed") == [False] * 3
    assert sorted(collect_column(campaign.fact_conversion, "event_id")) == [1, 2, 3]


def test_approved_billing_line_takes_precedence_over_later_cancellation(spark):
    billing = [
        make_billing_line(status="Cancelled", loaded_at=LOAD_TIME + DAY),
        make_billing_line(),
        make_billing_line(status=None),
    ]
    assert collect_column(make_campaign(spark, billing=billing).billing, "status") == [
        "Approved"
    ]


def test_orders_are_attributed_to_preceding_install(spark):
    reinstall_time = INSTALL_TIME + 5 * DAY + timedelta(milliseconds=250)
    installs = [
        make_install(),
        make_install(install_time=reinstall_time),
        make_install(install_time=None),
    ]
    event_times = {
        "early": INSTALL_TIME - DAY,
        "undated": None,
        "between": ORDER_TIME,
        "on the dot": reinstall_time,
    }
    events = [
        make_event(order_id, event_time) for order_id, event_time in event_times.items()
    ] + [make_event("stranger", user_id="u2")]
    fact_rows = records(make_campaign(spark, installs, events).fact_conversion)
    assert {row["af_order_id"]: row["install_key"] for row in fact_rows} == {
        "early": "u12026-03-01 10:00:00",
        "undated": "u12026-03-01 10:00:00",
        "between": "u12026-03-01 10:00:00",
        "on the dot": "u12026-03-06 10:00:00.25",
        "stranger": None,
    }


def test_computes_campaign_kpis(spark):
    installs = [
        make_install(),
        make_install(user_id="u2"),
        make_install(user_id="u3", platform="web"),
    ]
    events = [
        make_event("ABR1", event_revenue=Decimal("10.01")),
        make_event("ABR2", event_revenue=None),
        make_event("ABR3", user_id="u2"),
        *(make_event(f"X{i}", user_id=None) for i in range(13)),
    ]
    billing = [
        make_billing_line("ABR1"),
        make_billing_line("ABR2"),
        make_billing_line("ABR3", "approved"),
        make_billing_line("X0"),
    ]
    campaign = make_campaign(spark, installs, events, billing)
    kpis_df = kpis.campaign_kpis(campaign.fact_install, campaign.linked_conversions)
    assert dict(kpis_df.collect()) == {
        "installs": 3,
        "orders": 16,
        "valid_orders": 3,
        "billed_orders": 4,
        "approved_orders": 2,
        "validation_pct": 18.8,
        "valid_billing_pct": 66.7,
        "final_conversion_pct": 12.5,
        "revenue": 10.01,
        "average_order_value": 5.0,
        "installs_with_order_pct": 66.7,
        "installs_with_approved_order_pct": 33.3,
    }


def test_install_without_order_is_rejected_for_touch_time_before_cutoff(spark):
    campaign = make_campaign(
        spark, [make_install(attributed_touch_time=datetime(2025, 5, 7))]
    )
    star_schema_tables = (
        campaign.fact_install,
        campaign.fact_conversion,
        campaign.dim_user,
    )
    (row,) = records(install_report(*star_schema_tables, campaign.policy))
    assert (row["has_order"], row["is_valid"], row["is_billed"]) == ("No", None, None)
    assert row["rejection_reasons"] == "Data de atribuição anterior a 08/05/2025"


def test_user_dimension_is_identical_from_bronze_and_silver(spark):
    campaign = make_campaign(spark, *generate_edge_case_feeds(seed=11))
    assert_same_rows(
        dim_user(campaign.installs, campaign.order_events), campaign.dim_user
    )


def test_payload_is_platform_tiebreaker_only_when_latest_events_conflict(spark):
    installs = [
        make_install(user_id="installed"),
        make_install(user_id="blank install", platform=None),
    ]
    events = [
        make_event(user_id="installed", platform="ios"),
        make_event(user_id="blank install", platform=" IOS"),
        make_event("ABR1", user_id="tie", platform="ios"),
        make_event("ABR2", user_id="tie", platform="android"),
        make_event("ABR1", user_id="tie with null", platform=None),
        make_event("ABR2", user_id="tie with null", platform="android"),
        make_event(user_id="undated", platform="android"),
        make_event(user_id="undated", platform="web", event_time=None),
        make_event(user_id=None),
    ]
    campaign = make_campaign(spark, installs, events)
    expected = {
        "installed": "android",
        "blank install": "ios",
        "tie": "ios",
        "tie with null": None,
        "undated": "web",
    }
    assert sorted(campaign.user_platforms.collect()) == sorted(expected.items())
    dim_user_df = campaign.dim_user.select("user_id", "platform")
    assert dict(dim_user_df.collect()) == expected | {None: None}


def test_duplicate_payload_key_is_profiled_once_with_last_value(spark):
    campaign = make_campaign(
        spark, events=[make_event(event_value='{"a":1,"b":{"c":1,"c":2},"a":"x"}')]
    )
    profile_df = payload_key_profile(campaign.raw_events).select(
        "payload_key", "json_type", "events"
    )
    assert sorted(map(tuple, profile_df.collect())) == [
        ("a", "string", 1),
        ("b", "object", 1),
    ]


def test_splitting_skewed_bucket_preserves_all_candidate_matches(spark):
    events = [make_event(None)] * 9 + [make_event("ABR5", user_id="u2")]
    billing = [make_billing_line(f"L{i}") for i in range(4)] + [
        make_billing_line("abr5", user_id="u2")
    ]
    campaign = make_campaign(spark, events=events, billing=billing)
    orders_df = campaign.numbered_orders()
    pairs = records(
        recover_unmatched_orders(orders_df, campaign.billing, pairs_per_task=5)
    )
    assert (
        len({(pair["event_id"], pair["order_id"]) for pair in pairs})
        == len(pairs)
        == 37
    )
    assert [pair["order_id"] for pair in pairs if pair["is_unique"]] == ["abr5"]


def test_payloads_are_shuffled_only_for_users_with_conflicting_latest_events(spark):
    tied_events = [
        make_event("ABR1", user_id="tie", customer_user_id="middle"),
        make_event("ABR2", user_id="tie", customer_user_id="first"),
        make_event("ABR3", user_id="tie", customer_user_id="third"),
    ]
    campaign = make_campaign(
        spark,
        [make_install(user_id="tie", platform="ios")],
        make_large_payload_events() + tied_events,
    )
    with traffic(spark) as shuffle_metrics:
        users_by_id = {row["user_id"]: row for row in records(campaign.dim_user)}
    assert (users_by_id["tie"]["customer_user_id"], users_by_id["tie"]["platform"]) == (
        "middle",
        "ios",
    )
    assert 0 < shuffle_metrics["bytes"] < TOTAL_PADDING_BYTES / 10
