"""Test that streaming results match batch results across micro-batches and restarts."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ordertrail import Campaign, Warehouse, streaming
from ordertrail.feeds import BILLING, EVENTS, FEEDS, INSTALLS
from ordertrail.functions.rules import RULE_FLAGS
from ordertrail.queries.plain_sql import statement
from ordertrail.sources.incremental import UpsertTable
from tests.awkward import LOAD_TIMES, generate_edge_case_feeds
from tests.comparison import (
    assert_same_multiset,
    assert_same_rows,
    collect_column,
    records,
    to_tuples,
)
from tests.rows import (
    make_arrow_table,
    make_campaign,
    make_csv_lines,
    make_event,
    make_billing_line,
    write_exports,
)

ROWS_BY_FEED = dict(zip(FEEDS, generate_edge_case_feeds(seed=31)))


class StreamingJobHarness:
    """Write input files for a streaming job and restart the job on each run."""

    def __init__(self, spark, kind: type[streaming.StreamJob], base_dir: Path):
        self.new_job = lambda: kind(spark, str(base_dir / "job"))
        self.inboxes = {feed: base_dir / feed.name for feed in kind.feeds}
        self.numbers = count()

    def deliver(self, select_rows=lambda rows: rows) -> None:
        for feed, input_dir in self.inboxes.items():
            input_dir.mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(feed, select_rows(ROWS_BY_FEED[feed])),
                input_dir / "_draft",
            )
            (input_dir / "_draft").rename(input_dir / f"{next(self.numbers)}.parquet")

    def run(self) -> streaming.StreamJob:
        job = self.new_job()
        job.follow(*map(str, self.inboxes.values()), files_per_batch=1)
        return job

    def in_thirds(self) -> streaming.StreamJob:
        """Process three out-of-order micro-batches, restarting after the first."""
        self.deliver(lambda rows: rows[0::3])
        self.run()
        self.deliver(lambda rows: rows[1::3])
        self.deliver(lambda rows: rows[2::3])
        return self.run()


@pytest.fixture(scope="module")
def campaign(spark) -> Campaign:
    return make_campaign(spark, *ROWS_BY_FEED.values())


@pytest.fixture(scope="module")
def events(campaign) -> list[dict]:
    return records(campaign.events)


def collect_job_output(job: streaming.StreamJob) -> list[tuple]:
    return to_tuples(job.read().toArrow())


def test_every_event_is_routed_once(spark, tmp_path, events):
    job = StreamingJobHarness(spark, streaming.EventRouter, tmp_path).in_thirds()

    def get_expected_route(row: dict) -> str:
        return (
            "unreadable"
            if row["parse_error"]
            else "valid" if row["is_valid"] else "rejected"
        )

    routed_rows = records(job.read())
    assert Counter(
        (row["af_order_id"], row["event_time"], row["route"]) for row in routed_rows
    ) == (
        Counter(
            (row["af_order_id"], row["event_time"], get_expected_route(row))
            for row in events
        )
    )
    assert all(
        bool(row["rejection_reasons"]) == (row["route"] == "rejected")
        for row in routed_rows
    )
    assert len(list(Path(job.output).glob("route=*"))) == 3


def test_streaming_deduplication_matches_batch_orders(spark, tmp_path, campaign):
    job = StreamingJobHarness(spark, streaming.FirstSends, tmp_path).in_thirds()
    send_counts_df = campaign.events.groupBy("af_order_id").agg(
        F.count("*").alias("sends")
    )
    expected_df = campaign.orders.join(send_counts_df, "af_order_id")
    assert_same_rows(job.read(), expected_df.select(*job.read().columns))
    assert job.without_order_id.read().count() == collect_column(
        campaign.events, "af_order_id"
    ).count(None)


def test_late_events_update_hourly_aggregates(spark, tmp_path, events):
    flags_by_hour = defaultdict(list)
    for row in events:
        if event_time := row["event_time"]:
            is_late = row["loaded_at"] - event_time > timedelta(hours=48)
            flags = [
                True,
                row["is_valid"],
                *(not row[flag] for flag in RULE_FLAGS),
                is_late,
            ]
            flags_by_hour[event_time.replace(minute=0, second=0, microsecond=0)].append(
                flags
            )
    expected = [(hour, *map(sum, zip(*flags))) for hour, flags in flags_by_hour.items()]
    job = StreamingJobHarness(spark, streaming.HourlyRuleMonitor, tmp_path).in_thirds()
    assert_same_multiset(collect_job_output(job), expected)


def test_late_events_extend_and_merge_sessions(spark, tmp_path, events):
    user_events = [
        (row["user_id"], row["event_time"], row["is_valid"]) for row in events
    ]
    sessions = []
    for user_id, event_time, is_valid in sorted(
        row for row in user_events if None not in row
    ):
        if (
            sessions
            and sessions[-1][0] == user_id
            and event_time - sessions[-1][2] <= timedelta(minutes=30)
        ):
            _, session_start, _, event_count, valid_count = sessions.pop()
            sessions.append(
                (
                    user_id,
                    session_start,
                    event_time,
                    event_count + 1,
                    valid_count + is_valid,
                )
            )
        else:
            sessions.append((user_id, event_time, event_time, 1, int(is_valid)))
    job = StreamingJobHarness(spark, streaming.UserSessions, tmp_path).in_thirds()
    assert_same_multiset(collect_job_output(job), sessions)


def test_incremental_user_dimension_matches_full_rebuild(spark, tmp_path, campaign):
    job = StreamingJobHarness(spark, streaming.UserDimension, tmp_path).in_thirds()
    assert_same_rows(job.read(), campaign.dim_user)


def test_polling_job_processes_new_files(spark, tmp_path, events):
    harness = StreamingJobHarness(spark, streaming.EventRouter, tmp_path)
    harness.deliver(lambda rows: rows[:10])
    job = harness.new_job()
    stream_df = streaming.read_feed(spark, EVENTS, f"{tmp_path}/events")
    query = job.start(stream_df, every=timedelta(milliseconds=200))
    try:
        query.processAllAvailable()
        harness.deliver(lambda rows: rows[10:])
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.read().count() == len(events)


def test_install_conversion_is_independent_of_arrival_order(spark, tmp_path, events):
    expected = []
    for user_id, install_time in {
        (row["user_id"], row["install_time"]) for row in ROWS_BY_FEED[INSTALLS]
    }:
        if user_id is not None and install_time:
            user_events = [
                row for row in events if row["user_id"] == user_id and row["event_time"]
            ]
            matches = [
                row
                for row in user_events
                if install_time <= row["event_time"] < install_time + timedelta(days=7)
            ]
            first_event_time = min((row["event_time"] for row in matches), default=None)
            first_valid_time = min(
                (row["event_time"] for row in matches if row["is_valid"]), default=None
            )
            expected.append(
                (
                    user_id,
                    install_time,
                    first_event_time,
                    first_valid_time,
                    bool(matches),
                )
            )
    job = StreamingJobHarness(spark, streaming.InstallConversion, tmp_path).in_thirds()
    assert_same_multiset(collect_job_output(job), expected)


def test_billing_join_emits_each_pair_once_with_out_of_order_loads(
    spark, tmp_path, campaign, events
):
    harness = StreamingJobHarness(spark, streaming.OrderBillingMatch, tmp_path)
    for load_times in (LOAD_TIMES[4:], LOAD_TIMES[:2], LOAD_TIMES[2:4]):
        harness.deliver(
            lambda rows: [row for row in rows if row["loaded_at"] in load_times]
        )
        job = harness.run()

    expected = [
        (
            *(
                event[name]
                for name in ("af_order_id", "user_id", "event_time", "loaded_at")
            ),
            *(billing_line[name] for name in ("loaded_at", "status", "event_revenue")),
            event["is_valid"] and billing_line["status"] == "Approved",
        )
        for billing_line in records(campaign.raw_billing.dropna(subset="order_id"))
        for event in events
        if event["af_order_id"] == billing_line["order_id"]
        and timedelta(days=-7)
        <= billing_line["loaded_at"] - event["loaded_at"]
        <= timedelta(days=30)
    ]
    assert_same_multiset(collect_job_output(job), expected)


@pytest.mark.parametrize("after_the_merge", [False, True])
def test_failed_batch_is_applied_exactly_once_after_restart(
    spark, tmp_path, events, monkeypatch, after_the_merge
):
    harness = StreamingJobHarness(spark, streaming.FirstSends, tmp_path)
    harness.deliver()
    original_upsert = UpsertTable.upsert

    def failing_upsert(table, batch, rows):
        if after_the_merge:
            original_upsert(table, batch, rows)
        raise RuntimeError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(UpsertTable, "upsert", failing_upsert)
        harness.run()
    job = harness.run()
    assert sum(
        collect_column(job.read(), "sends")
    ) + job.without_order_id.read().count() == len(events)


def test_files_are_ingested_exactly_once_after_failure(spark, tmp_path, monkeypatch):
    warehouse = Warehouse.scratch(spark)
    ingestion_job = streaming.ExportLanding(str(tmp_path), warehouse)
    assert ingestion_job.read().count() == 0
    # The last CSV line is intentionally truncated.
    write_exports(
        tmp_path,
        {"events/a.csv": [*make_csv_lines(EVENTS, [make_event()] * 2), '"2026-']},
    )
    original_append = Warehouse.append

    def fail_on_quarantine(self, layer, *args):
        if layer == "quarantine":
            raise RuntimeError("power cut")
        original_append(self, layer, *args)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Warehouse, "append", fail_on_quarantine)
        ingestion_job.start().awaitTermination()
    new_files = {
        "events/b.csv": ["a,A"],
        "billing/a.csv": make_csv_lines(BILLING, [make_billing_line()]),
    }
    write_exports(tmp_path, new_files)
    for _ in range(2):
        ingestion_job.start().awaitTermination()
    assert sorted(map(tuple, ingestion_job.read().collect())) == [
        ("billing", 1, 0, 1, 0),
        ("events", 2, 1, 2, 1),
    ]
    assert collect_column(
        Campaign.from_warehouse(warehouse).conversions, "is_approved"
    ) == [True]


def test_first_sends_upserts_from_files_instead_of_cache(spark, tmp_path, monkeypatch):
    source_files = []
    original_upsert = UpsertTable.upsert

    def upsert_spy(table, batch, rows):
        source_files.append(rows.inputFiles())
        original_upsert(table, batch, rows)

    monkeypatch.setattr(UpsertTable, "upsert", upsert_spy)
    harness = StreamingJobHarness(spark, streaming.FirstSends, tmp_path)
    harness.deliver()
    harness.run()
    assert source_files and all(source_files)
