"""Tests for batch job output, validation and failure recovery."""

from dataclasses import replace
from pathlib import Path

import pytest

from ordertrail import Campaign, CampaignPolicy, Warehouse
from ordertrail.errors import DataError, LoadMismatchError, SchemaError
from ordertrail.feeds import BILLING, EVENTS
from ordertrail.plans.gate import PARSED_EVENTS, publish_if_parseable
from ordertrail.plans.refresh import WarehouseRefresh
from ordertrail.quality.keys import compare_tables
from ordertrail.queries.plain_sql import statement
from ordertrail.sources.database import Database, embedded_database
from ordertrail.sources.scratch import RollingCheckpoint, ScratchFolder
from tests.comparison import collect_column
from tests.rows import (
    make_campaign,
    make_event,
    frame,
    make_install,
    make_billing_line,
)


@pytest.fixture
def small(spark) -> Campaign:
    return make_campaign(spark, [make_install()], [make_event()], [make_billing_line()])


def test_refresh_rebuilds_all_tables_when_build_id_policy_or_input_changes(
    spark, small
):
    warehouse = Warehouse.scratch(spark)
    stricter = replace(small, policy=CampaignPolicy(max_offset_min=179))
    appended = make_campaign(
        spark,
        [make_install()],
        [make_event()],
        [make_billing_line()] * 2,
        policy=stricter.policy,
    )
    billing_lines = [make_billing_line(), make_billing_line(status="Pending")]
    corrected = make_campaign(
        spark, [make_install()], [make_event()], billing_lines, policy=stricter.policy
    )
    builds = [
        (small, "a"),
        (small, "b"),
        (stricter, "b"),
        (appended, "b"),
        (corrected, "b"),
    ]
    for campaign, build_id in [*builds, (corrected, None)]:
        refresh = WarehouseRefresh(campaign, warehouse, build_id)
        refresh.silver()
        assert not any(refresh.reused.values())


def test_failed_replace_preserves_existing_table(spark):
    warehouse = Warehouse.scratch(spark)
    warehouse.replace("gold", "numbers", spark.range(2))
    failing_df = spark.range(3).filter("raise_error('power cut')::boolean")
    with pytest.raises(Exception, match="power cut"):
        warehouse.replace("gold", "numbers", failing_df)
    assert warehouse.read("gold", "numbers").count() == 2
    assert warehouse.replace("gold", "numbers", spark.range(5)).count() == 5
    assert (
        warehouse.tables("gold") == ["numbers"]
        and len(warehouse.obsolete_folders()) == 2
    )


def test_from_folder_does_not_modify_session_config(spark, awkward_dir):
    session = spark.newSession()
    original_conf = session.conf.getAll
    Campaign.from_folder(session, awkward_dir).installs.count()
    assert session.conf.getAll == original_conf


def test_rolling_checkpoint_retains_only_latest_table(spark):
    checkpoint = RollingCheckpoint(spark, "relay")
    df = spark.range(3)
    for _ in range(3):
        df = checkpoint.stage(df.selectExpr("id + 1 AS id"))
    assert sorted(collect_column(df, "id")) == [3, 4, 5]
    assert (
        len(list(Path(spark.conf.get("spark.checkpoint.dir")).glob("*-relay-*"))) == 1
    )


def test_silver_is_not_written_when_bronze_column_is_missing(spark, small):
    warehouse = Warehouse.scratch(spark)
    invalid_campaign = replace(
        small, bronze=lambda feed: small.bronze(feed).drop("status")
    )
    with pytest.raises(
        SchemaError, match="raw_billing lacks the columns status:string"
    ):
        WarehouseRefresh(invalid_campaign, warehouse).silver()
    assert warehouse.tables("silver") == []


def test_parse_errors_block_publish_and_preserve_existing_table(spark, caplog):
    warehouse = Warehouse.scratch(spark)
    parseable_events = [
        make_event(),
        make_event(event_value=None),
        make_event(event_value="[]"),
    ]
    assert publish_if_parseable(
        frame(spark, EVENTS, parseable_events), warehouse
    ).published

    # These payloads are intentionally malformed.
    malformed_events = [
        make_event(event_value=payload)
        for payload in ("{bad", "{bad", '{"time::local":"noon"}')
    ]
    published, errors_df = publish_if_parseable(
        frame(spark, EVENTS, [make_event(), *malformed_events]), warehouse
    )
    assert not published and "3 are unreadable" in caplog.text
    assert sorted(collect_column(errors_df, "parse_error")) == [
        "bad_json",
        "bad_json",
        "bad_local_time",
    ]
    assert warehouse.read(*PARSED_EVENTS).count() == 3


def test_database_replace_retries_on_row_count_mismatch(spark, monkeypatch):
    row_counts = iter([2, 1, 2, 2, 2])
    monkeypatch.setattr(Database, "count", lambda *_: next(row_counts))
    billing_df = frame(spark, BILLING, [make_billing_line()])
    with embedded_database(spark) as database:
        database.replace("bronze", "raw_billing", billing_df)
        with pytest.raises(LoadMismatchError, match="holds 2 rows, not 1"):
            database.replace("bronze", "raw_billing", billing_df)


def test_replaced_table_rejects_appends(spark):
    warehouse = Warehouse.scratch(spark)
    warehouse.replace("bronze", "numbers", spark.range(2))
    with pytest.raises(DataError, match="cannot be appended to"):
        warehouse.append("bronze", "numbers", spark.range(1), batch=0)


def test_compare_tables_matches_duplicate_rows_one_to_one(spark):
    source_df = frame(
        spark,
        BILLING,
        [
            make_billing_line(),
            make_billing_line(),
            make_billing_line(),
            make_billing_line(status=None),
        ],
    )
    target_df = frame(
        spark,
        BILLING,
        [
            make_billing_line(),
            make_billing_line(status=None),
            make_billing_line(status=""),
        ],
    )
    assert tuple(compare_tables(source_df, target_df).first()) == (4, 3, 3)


def test_scratch_folder_uses_checkpoint_dir_and_cleanup_preserves_siblings(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    sibling_dir = Path(str(ScratchFolder(spark, "neighbour")))
    with ScratchFolder(spark, "own") as scratch:
        assert scratch.stage(spark.range(3)).count() == 3
        assert Path(str(scratch)).parent == checkpoint_dir
    assert not Path(str(scratch)).exists() and sibling_dir.exists()
