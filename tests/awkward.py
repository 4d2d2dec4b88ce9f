"""Synthetic edge-case tables with frequent key and value collisions.

Values are sampled from short lists, so ties, duplicates, nulls and exact boundary intervals are
common. The malformed payloads and CSV lines are intentional.
"""

from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from ordertrail import CampaignPolicy
from tests.rows import (
    make_event,
    make_install,
    make_billing_line,
    make_payload,
    make_price,
    write_tables,
)

# In the test session's time zone, 02:00-03:00 on this day is skipped by daylight saving time.
START = datetime(2026, 3, 8, 2, 15)
TIME_OFFSETS = [
    timedelta(seconds=seconds)
    for seconds in (
        0,
        0,
        0.25,
        300,
        600,
        600.5,
        1800,
        2699,
        2700,
        3300,
        3600,
        5400.000001,
    )
]
DAY_OFFSETS = [
    timedelta(days=days) for days in (-70, -7, 0, 0, 0, 0, 1, 7, 30, 60, 105)
]
LOAD_TIMES = [
    datetime(2026, 3, 7, 6) + timedelta(days=days) for days in (0, 7, 8, 30, 31, 60)
]
USERS = ["hub"] * 12 + [None, "", " u1", "U1", "é", "\U0001f600", "\uffee"]
USERS += [f"u{number}" for number in range(14)]
AMOUNTS = [None, *map(Decimal, ("0", "-5.50", "10", "10", "10", "99.99", "250000"))]
EDGE_CASE_PAYLOADS = [None, "", "{}", " {} ", "[]", "null", "7"]
EDGE_CASE_PAYLOADS += ["{'a':1}", '{"af_order_id":"ABR1"', "{} x"]

EXPORTS = {
    "events/plain.csv": [
        "User ID,Event Time,Event Revenue,Is Primary Attribution,Event Value,Note",
        'u1,2026-03-08 02:30:00,10.5,TRUE,"{""a"":""x,\\y""}",1',
        'u1,2026-03-08 02:30:00,10.5,TRUE,"{""a"":""x,\\y""}",1',
        ' u2 ,2026-03-08,-0,false,"",22',
        "",
        ",,,,,",
        "u3,2026-02-30,1,true,,",
        "u3,2026-03-08T10:00:00,1,true,,",
        "u3,2026-03-08,1.234,true,,",
        "u3,2026-03-08, 1,true,,",
        "u3,2026-03-08,1,yes,,",
        "u3,2026-03-08,1,true,",
        "u3,2026-03-08,1,true,,,",
        'u3,2026-03-08,1,true,"cut off,',
        'u3,2026-03-08,1,true,in"side,',
        'u3,2026-03-08,1,true,"closed"early,',
        None,
        "User ID,Event Time,Event Revenue,Is Primary Attribution,Event Value,Note",
        " ",
    ],
    "events/marked and quoted.csv": ['\ufeff"User ID",City', "u1,Rio"],
    "events/nested/100% a+b ç.csv": ['\ufeffRegión,"Site, ＩＤ"', "SA,site1"],
    "events/_hidden.csv": ["User ID", "u9"],
    "events/clash.csv": ["User ID,user-id,City", "a,b,c"],
    "events/nameless.csv": ["User ID,,***", "a,b,c"],
    "events/broken header.csv": ['"User ID,City', "a,b"],
    "events/blank header.csv": ["", "User ID", "a"],
    "events/no header.csv": [None, "User ID", "a"],
    "installs/header only.csv": ["User ID,Install Time"],
    "billing/amounts.csv": [
        "Order ID,Demand Value (LCY)",
        f"A,{'9' * 16}.99",
        f"B,{'9' * 17}",
    ],
    "refunds/unknown.csv": ["Order ID", "A"],
    "loose.csv": ["Order ID", "A"],
}

POLICIES = [
    CampaignPolicy(),
    CampaignPolicy(blocked_token="PURCHASE_", order_prefix="A", min_offset_min=-90),
    CampaignPolicy(order_prefix="A_R", approved_status="Pending"),
    CampaignPolicy(market="PT", currency="EUR"),
    CampaignPolicy(market="CL"),
]


def generate_edge_case_feeds(
    seed: int = 7,
) -> tuple[list[dict], list[dict], list[dict]]:
    """Generate edge-case installs, events and billing lines."""
    rng = Random(seed)
    choice = rng.choice

    def biased_choice(default, *alternatives):
        return default if rng.random() < 0.9 else choice(alternatives)

    def random_timestamp():
        return biased_choice(
            START + choice(DAY_OFFSETS) + choice(TIME_OFFSETS), None, START, START
        )

    def random_order_id():
        return biased_choice(
            f"ABR{rng.randrange(500)}", None, None, "", "abr1", " ABR2", "undefined"
        )

    def random_device_fields() -> dict:
        return {
            "user_id": choice(USERS),
            "customer_user_id": biased_choice(
                None, "", "u1", *(f"c{n}" for n in range(200))
            ),
            "attributed_touch_time": biased_choice(
                START, None, datetime(2025, 5, 7), random_timestamp()
            ),
            "platform": choice(
                ["android", " Android ", "IOS", "ios", "ios\t", "web", None]
            ),
            "country_code": biased_choice(
                choice(["BR", " br "]), "PT", "BR\xa0", "", None
            ),
            "state": choice(["SP", " sp", "rj", "", None]),
            "site_id": choice(["site1", "site1", "SITE1", "site2", "site3", "", None]),
            "region": choice(["SA", "EU", None]),
            "device_model": choice(["m1", "m2", None]),
            "loaded_at": choice(LOAD_TIMES),
        }

    def random_event() -> dict:
        event_time = random_timestamp()
        offset = timedelta(
            minutes=biased_choice(180, 178.99, 179, 180.5, 421, 421.01, -60.5)
        )
        overrides = biased_choice(
            {},
            {"af_order_id": 17},
            {"af_currency": "brl"},
            {"event::country": None},
            {"profile::countryselected": " br"},
            {"time::local": "2026-02-30 10:00:00"},
            {
                "page": "PurchaseCLE",
                "cart": [1, {"af_order_id": "inner"}],
                "member": True,
            },
        )
        payload = biased_choice(
            make_payload(random_order_id(), event_time, offset, overrides),
            *EDGE_CASE_PAYLOADS,
        )
        return make_event(
            event_time=event_time,
            event_value=payload,
            event_revenue=choice(AMOUNTS),
            event_revenue_eur=choice(AMOUNTS),
            event_revenue_currency=biased_choice("BRL", "EUR", None),
            is_primary_attribution=biased_choice(True, False, None),
            **random_device_fields(),
        )

    def random_billing_line() -> dict:
        return make_billing_line(
            random_order_id(),
            choice(["Approved"] * 4 + ["Cancelled", "Pending", "approved", None]),
            order_date=biased_choice(random_timestamp(), datetime(2027, 1, 1)),
            ctry_delivery=choice([" br", "BR", None]),
            demand_value_lcy=choice(AMOUNTS),
            event_revenue=choice(AMOUNTS),
            event_revenue_currency=biased_choice("BRL", "EUR", None),
            user_id=choice(USERS),
            loaded_at=choice(LOAD_TIMES),
        )

    installs = [
        make_install(
            install_time=random_timestamp(),
            operator=choice([" açu ", "", None]),
            **random_device_fields(),
        )
        for _ in range(90)
    ]
    installs += [
        make_install(
            user_id=f"chain{number * 7 % 20}", customer_user_id=f"link{number + step}"
        )
        for number in range(20)
        for step in (0, 1)
    ]
    events = [random_event() for _ in range(700)] + [
        make_event("ABR900", user_id="never installed")
    ]
    # Near-duplicates that differ only in a code that normalization makes equal and in later columns.
    events += [
        row | {"country_code": " BR", "region": "NA", "city": "x"}
        for row in events[:150]
    ]
    billing = [random_billing_line() for _ in range(600)]
    return installs + installs[:9], events + events[100:170], billing + billing[:40]


def write_edge_case_tables(output_dir: Path) -> str:
    prices = [
        make_price(START + DAY_OFFSETS[1], "1.10", "6.25"),
        make_price(START, "9.99", "50.00"),
        make_price(START, "2.00", "0.50"),
        make_price(START + DAY_OFFSETS[-2], "0", "0"),
        make_price(START + TIME_OFFSETS[3], None, "12.35", site_id="site2"),
        make_price(START + DAY_OFFSETS[0], "300.00", None, site_id=""),
    ]
    return write_tables(
        output_dir, *generate_edge_case_feeds(), EXPORTS, POLICIES, prices
    )
