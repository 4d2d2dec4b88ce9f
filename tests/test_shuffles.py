"""Tests for shuffle volume in jobs that write warehouse layers, and the bucketing that limits it."""

import pytest
from ordertrail.operators.joins import find_hot_keys
from ordertrail.queries.plain_sql import statement
from tests.comparison import assert_matches_sql
from tests.rows import make_install, make_billing_line, write_tables
from tests.traffic import (
    TOTAL_PADDING_BYTES,
    LARGE_PAYLOAD_ORDER_COUNT,
    make_large_payload_events,
    traffic,
)


@pytest.fixture(autouse=True)
def no_automatic_broadcasts(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(scope="module")
def bulky_dir(tmp_path_factory) -> str:
    installs = [
        make_install(user_id=f"u{i}") for i in range(0, LARGE_PAYLOAD_ORDER_COUNT, 2)
    ]
    billing_lines = [
        make_billing_line(f"ABR{i}") for i in range(0, LARGE_PAYLOAD_ORDER_COUNT, 3)
    ]
    return write_tables(
        tmp_path_factory.mktemp("bulky"),
        installs,
        make_large_payload_events(),
        billing_lines,
    )


def assert_shuffles_payloads_once(spark, job, data_dir: str) -> None:
    with traffic(spark) as shuffle_metrics:
        assert_matches_sql(job(spark, data_dir), statement(job.__name__), data_dir)
    assert TOTAL_PADDING_BYTES < shuffle_metrics["bytes"] < 1.8 * TOTAL_PADDING_BYTES


def test_find_hot_keys_avoids_shuffling_every_key(spark):
    skewed_df = spark.range(90_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    with traffic(spark) as shuffle_metrics:
        assert dict(find_hot_keys(skewed_df, ["key"]).collect()) == {
            0: 30_000,
            None: 30_000,
        }
    assert shuffle_metrics["rows"] < 5_000
