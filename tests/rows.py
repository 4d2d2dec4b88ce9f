"""Test data builders for feed rows. All IDs, locations and amounts are synthetic.

The default install, event and billing line match each other and pass every validation rule.
"""

import json
from collections.abc import Iterable, Mapping
from dataclasses import asdict
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from ordertrail import Campaign, CampaignPolicy
from ordertrail.feeds import BILLING, EVENTS, INSTALLS, Feed

INSTALL_TIME = datetime(2026, 3, 1, 10)
ORDER_TIME = datetime(2026, 3, 2, 15)
LOAD_TIME = datetime(2026, 3, 3, 6)

_LINE_SCHEMA = pa.schema(
    {"file_path": "string", "line_no": "int64", "line_text": "string"}
)
_PRICE_SCHEMA = pa.schema(
    {
        "price_id": pa.int64(),
        "site_id": pa.string(),
        "valid_from": pa.timestamp("us"),
        "install_fee": pa.decimal128(18, 2),
        "commission_pct": pa.decimal128(18, 2),
    }
)


def make_payload(
    order_id="ABR1", event_time=ORDER_TIME, offset=timedelta(hours=3), changes=None
) -> str:
    fields = {
        "af_order_id": order_id,
        "af_currency": "BRL",
        "event::country": "BR",
        "profile::countryselected": "BR",
        "time::local": str((event_time or ORDER_TIME) - offset),
    }
    return json.dumps(fields | (changes or {}))


def make_install(**changes) -> dict:
    return {
        "user_id": "u1",
        "attributed_touch_time": INSTALL_TIME - timedelta(minutes=5),
        "install_time": INSTALL_TIME,
        "event_time": INSTALL_TIME,
        "platform": "android",
        "country_code": "BR",
        "site_id": "site1",
        "loaded_at": LOAD_TIME,
    } | changes


def make_event(order_id="ABR1", event_time=ORDER_TIME, **changes) -> dict:
    return (
        make_install(event_time=event_time)
        | {
            "event_name": "purchase",
            "event_value": make_payload(order_id, event_time),
            "event_revenue": Decimal("100.00"),
            "event_revenue_currency": "BRL",
            "event_revenue_eur": Decimal("16.00"),
            "is_primary_attribution": True,
        }
        | changes
    )


def make_billing_line(order_id="ABR1", status="Approved", **changes) -> dict:
    return {
        "order_id": order_id,
        "status": status,
        "month": datetime(2026, 3, 1),
        "order_date": datetime(2026, 3, 2),
        "demand_value_lcy": Decimal("100.00"),
        "event_revenue": Decimal("100.00"),
        "event_revenue_currency": "BRL",
        "user_id": "u1",
        "loaded_at": LOAD_TIME,
    } | changes


def make_price(
    valid_from, install_fee=None, commission_pct=None, site_id="site1"
) -> dict:
    return {
        "site_id": site_id,
        "valid_from": valid_from,
        "install_fee": install_fee and Decimal(install_fee),
        "commission_pct": commission_pct and Decimal(commission_pct),
    }


def make_arrow_table(feed: Feed, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(feed.bronze_schema))


def from_arrow(spark: SparkSession, table: pa.Table) -> DataFrame:
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def frame(spark: SparkSession, feed: Feed, rows: Iterable[dict]) -> DataFrame:
    return from_arrow(spark, make_arrow_table(feed, rows))


def make_campaign(
    spark: SparkSession, installs=(), events=(), billing=(), **kwargs
) -> Campaign:
    rows_by_feed = {INSTALLS: installs, EVENTS: events, BILLING: billing}
    return Campaign(
        spark, lambda feed: frame(spark, feed, rows_by_feed[feed]), **kwargs
    )


def write_tables(
    data_dir: Path,
    installs=(),
    events=(),
    billing=(),
    exports: Mapping[str, list[str]] | None = None,
    policies: Iterable[CampaignPolicy] = (CampaignPolicy(),),
    prices: Iterable[dict] = (),
) -> str:
    """Write the Parquet input tables for the built-in queries and return the directory path."""
    for feed, rows in {INSTALLS: installs, EVENTS: events, BILLING: billing}.items():
        pq.write_table(make_arrow_table(feed, rows), data_dir / f"{feed.table}.parquet")
    line_rows = [
        {"file_path": path, "line_no": line_no, "line_text": line}
        for path, lines in (exports or {}).items()
        for line_no, line in enumerate(lines, 1)
        if line is not None
    ]
    pq.write_table(
        pa.Table.from_pylist(line_rows, _LINE_SCHEMA), data_dir / "export_lines.parquet"
    )
    policy_rows = [
        {"policy_id": policy_id, "policy_name": f"policy {policy_id}", **asdict(policy)}
        for policy_id, policy in enumerate(policies, 1)
    ]
    pq.write_table(
        pa.Table.from_pylist(policy_rows), data_dir / "campaign_policies.parquet"
    )
    price_rows = [
        row | {"price_id": price_id} for price_id, row in enumerate(prices, 1)
    ]
    pq.write_table(
        pa.Table.from_pylist(price_rows, _PRICE_SCHEMA),
        data_dir / "site_prices.parquet",
    )
    return str(data_dir)


def make_csv_lines(feed: Feed, rows: Iterable[dict]) -> list[str]:
    """Format rows as CSV export lines with a human-readable header."""

    def quote_field(value) -> str:
        return "" if value is None else '"' + str(value).replace('"', '""') + '"'

    header = ",".join(name.replace("_", " ").title() for name in feed.columns)
    return [
        header,
        *(
            ",".join(quote_field(row.get(name)) for name in feed.columns)
            for row in rows
        ),
    ]


def write_exports(
    export_dir: Path, files: Mapping[str, list[str]], ending: str = "\n"
) -> str:
    for path, lines in files.items():
        (export_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (export_dir / path).write_bytes(
            "".join(line + ending for line in lines).encode()
        )
    return str(export_dir)
