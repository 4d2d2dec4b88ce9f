"""Boundary tests for each validation rule. The malformed payloads are synthetic."""

from datetime import datetime, timedelta

import pytest

from ordertrail import CampaignPolicy
from ordertrail.functions.rules import RULE_FLAGS, rejection_reasons
from tests.comparison import collect_column, records
from tests.rows import make_campaign, make_event, make_payload

CUTOFF = datetime(2025, 5, 8)
SECOND = timedelta(seconds=1)


def payload_override(overrides: dict) -> dict:
    return {"event_value": make_payload(changes=overrides)}


def clock_skew_override(minutes: int, seconds: float = 0) -> dict:
    return {
        "event_value": make_payload(offset=timedelta(minutes=minutes, seconds=seconds))
    }


# Case -> (overrides for an event that passes every rule, failing rules, is_valid, is_clean).
RULE_CASES = {
    "unchanged": ({}, "", True, True),
    "touched at the cutoff": ({"attributed_touch_time": CUTOFF}, "", True, True),
    "touched too early": (
        {"attributed_touch_time": CUTOFF - SECOND},
        "attribution_date",
        False,
        True,
    ),
    "installed too early": (
        {"attributed_touch_time": None, "install_time": CUTOFF - SECOND},
        "attribution_date",
        False,
        True,
    ),
    "no times": ({"attributed_touch_time": None, "install_time": None}, "", True, True),
    "lower-case id": (
        payload_override({"af_order_id": "abr1"}),
        "order_prefix",
        False,
        False,
    ),
    "no id": (payload_override({"af_order_id": None}), "order_prefix", False, False),
    "event abroad": (payload_override({"event::country": "AR"}), "geo", False, True),
    "untidy profile": (
        payload_override({"profile::countryselected": " br"}),
        "",
        True,
        False,
    ),
    "untidy country": ({"country_code": " br "}, "", True, True),
    "other market": ({"country_code": "PT"}, "geo currency time_zone", False, False),
    "no country": ({"country_code": None}, "geo currency time_zone", False, False),
    "lower-case currency": (
        {"event_revenue_currency": "brl"},
        "currency",
        False,
        False,
    ),
    "no payload currency": (
        payload_override({"af_currency": None}),
        "currency",
        False,
        False,
    ),
    "blocked key": (
        payload_override({"PurchaseCLE::flow": 1}),
        "article",
        False,
        False,
    ),
    "least offset": (clock_skew_override(179), "", True, True),
    "greatest offset": (clock_skew_override(421), "", True, True),
    "offset too small": (
        clock_skew_override(179, -0.000001),
        "time_zone",
        False,
        False,
    ),
    "offset too large": (clock_skew_override(421, 0.000001), "time_zone", False, False),
    "empty object": (
        {"event_value": "{}"},
        "order_prefix geo currency time_zone",
        False,
        False,
    ),
    "no payload": (
        {"event_value": None},
        "order_prefix geo currency time_zone",
        False,
        False,
    ),
    "not primary": ({"is_primary_attribution": False}, "", False, True),
    "primary unknown": ({"is_primary_attribution": None}, "", False, True),
}

NOON = datetime(2026, 3, 2, 12)

# Raw payload -> expected (af_order_id, time_local, parse_error).
PAYLOAD_CASES = {
    '{"af_order_id":"A","af_order_id":"B"}': ("B", None, None),
    '{"af_order_id":"A","af_order_id":null}': (None, None, None),
    '{"previous":{"af_order_id":"A"},"AF_ORDER_ID":"B"}': (None, None, None),
    '{"af_order\\u005fid":" \\u00c1\\"1"}': (' Á"1', None, None),
    '{"af_order_id":123456789012345678901234}': (
        "123456789012345678901234",
        None,
        None,
    ),
    '{"af_order_id" : 1.50}': ("1.50", None, None),
    '{"af_order_id":-0}': ("-0", None, None),
    '{"af_order_id":1e400}': ("1e400", None, None),
    '{"af_order_id":"1.50"}': ("1.50", None, None),
    '{"af_order_id":[1.5,true]}': ("[1.5,true]", None, None),
    '[{"af_order_id":"A"}]': (None, None, None),
    "null": (None, None, None),
    "": (None, None, "bad_json"),
    "{'af_order_id':'A'}": (None, None, "bad_json"),
    '{"af_order_id":"A"': (None, None, "bad_json"),
    '{"af_order_id":"A"}}': (None, None, "bad_json"),
    '{"time::local":"2026-03-02T12:00:00Z"}': (None, NOON, None),
    '{"time::local":"2026-03-02 12:00:00.25-03:00"}': (None, NOON + SECOND / 4, None),
    '{"time::local":"2026-03-02","af_order_id":"A"}': ("A", None, "bad_local_time"),
    '{"time::local":"2026-02-30 12:00:00"}': (None, None, "bad_local_time"),
    '{"time::local":" 2026-03-02 12:00:00"}': (None, None, "bad_local_time"),
    '{"time::local":""}': (None, None, "bad_local_time"),
    '{"time::local":2026}': (None, None, "bad_local_time"),
}


@pytest.fixture(scope="module")
def judged(spark) -> dict[str, dict]:
    events = [
        make_event(event_name=name, **overrides)
        for name, (overrides, *_) in RULE_CASES.items()
    ]
    events += [
        make_event(event_name=payload, event_value=payload) for payload in PAYLOAD_CASES
    ]
    return {
        row["event_name"]: row
        for row in records(make_campaign(spark, events=events).events)
    }


@pytest.mark.parametrize("case", RULE_CASES)
def test_validation_flags(judged, case):
    _, failing_rules, is_valid, is_clean = RULE_CASES[case]
    row = judged[case]
    expected = {
        flag: flag.removesuffix("_ok") not in failing_rules.split()
        for flag in RULE_FLAGS
    }
    assert {flag: row[flag] for flag in RULE_FLAGS} == expected
    assert (row["is_valid"], row["is_clean"]) == (is_valid, is_clean)


@pytest.mark.parametrize("text", PAYLOAD_CASES)
def test_payload_parsing(judged, text):
    row = judged[text]
    assert (row["af_order_id"], row["time_local"], row["parse_error"]) == PAYLOAD_CASES[
        text
    ]


def test_rules_and_rejection_reasons_use_campaign_policy(spark):
    policy = CampaignPolicy(
        order_prefix="A_R", cutoff=datetime(2026, 4, 9), blocked_token="AF_"
    )
    events_df = make_campaign(spark, events=[make_event()], policy=policy).events
    assert collect_column(
        events_df.withColumn("why", rejection_reasons(policy)), "why"
    ) == [
        "Data de atribuição anterior a 09/04/2026, Pedido fora do padrão A_R, Artigo inválido"
    ]
