"""Tests for incremental upserts into stored tables."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error
from ordertrail.feeds import BILLING, EVENTS
from ordertrail.operators.positions import (
    stage_position_bitmaps,
    filter_by_bitmaps,
    with_position,
)
from ordertrail.plans.incremental import CurrentConversions
from ordertrail.queries.plain_sql import statement
from ordertrail.sources.incremental import Batch, UpsertTable
from ordertrail.sources.scratch import ScratchFolder
from tests.comparison import collect_column, records
from tests.rows import make_event, frame, make_billing_line


def make_counter_table(spark, path) -> UpsertTable:
    schema = spark.range(0).selectExpr("id", "id AS hits").schema
    return UpsertTable(
        spark,
        str(path),
        schema,
        lambda df: df.groupBy("id").agg(F.sum("hits").alias("hits")),
    )


def make_hits_df(spark, num_rows: int):
    return spark.range(num_rows).selectExpr("id", "1L AS hits")


def test_upsert_is_idempotent_and_bounds_folder_count(spark, tmp_path):
    reader = make_counter_table(spark, tmp_path)
    assert reader.read().count() == 0
    for batch_id in range(20):
        for _ in range(2):
            make_counter_table(spark, tmp_path).upsert(
                Batch("test", batch_id), make_hits_df(spark, batch_id + 1)
            )
        assert len(reader.storage.folders()) <= 3
    assert dict(reader.read().collect()) == {key: 20 - key for key in range(20)}

    active = reader.storage.folders().values()
    obsolete = reader.storage.obsolete_folders()
    assert sorted([*active, *obsolete]) == sorted(
        map(str, (tmp_path / "data").iterdir())
    )


def test_failed_upsert_preserves_table_and_can_be_retried(spark, tmp_path):
    make_counter_table(spark, tmp_path).upsert(Batch("test", 0), make_hits_df(spark, 2))
    failing_df = make_hits_df(spark, 3).withColumn(
        "hits", raise_error("power cut").cast("long")
    )
    with pytest.raises(Exception, match="power cut"):
        make_counter_table(spark, tmp_path).upsert(Batch("test", 1), failing_df)
    reopened_table = make_counter_table(spark, tmp_path)
    assert dict(reopened_table.read().collect()) == {0: 1, 1: 1}
    reopened_table.upsert(Batch("test", 1), make_hits_df(spark, 3))
    assert dict(reopened_table.read().collect()) == {0: 2, 1: 2, 2: 1}


EARLY, LATE = ({"loaded_at": datetime(2026, 3, day, 6)} for day in (10, 20))

# Each scenario has two consecutive batches of (events, billing lines).
DELIVERY_SCENARIOS = {
    "lagging feed": [([make_event(**LATE)], []), ([], [make_billing_line(**EARLY)])],
    "shared stamp": [([make_event(**LATE)], []), ([], [make_billing_line(**LATE)])],
    "backfilled load": [
        ([make_event(**LATE)], [make_billing_line(**LATE)]),
        (
            [make_event("ABR2", **EARLY), make_event(None, **EARLY)],
            [make_billing_line("ABR2", **EARLY)],
        ),
    ],
    "grown load": [
        ([make_event(None, **LATE)], [make_billing_line(None, **LATE)]),
        (
            [make_event(None, **LATE), make_event(**LATE)],
            [make_billing_line(None, **LATE), make_billing_line(**LATE)],
        ),
    ],
}


def test_only_changed_month_partitions_are_rewritten(spark, tmp_path):
    conversions = CurrentConversions(spark, str(tmp_path))
    january, february, march = (datetime(2026, month, 10, 15) for month in (1, 2, 3))
    loads = ({"loaded_at": datetime(2026, 4, day)} for day in range(1, 30))

    def load_and_get_changed_partitions(events=(), lines=()) -> set[str]:
        folders_before = conversions.table.folders().items()
        load = next(loads)
        conversions.catch_up(
            frame(spark, EVENTS, (row | load for row in events)),
            frame(spark, BILLING, (row | load for row in lines)),
        )
        return {
            month for month, _ in folders_before ^ conversions.table.folders().items()
        }

    initial_events = [make_event("ABR1", january), make_event("ABR3", march)]
    assert load_and_get_changed_partitions(
        initial_events, [make_billing_line("ABR2")]
    ) == {"2026-01", "2026-03", "awaited-2026-03"}
    assert Path(conversions.table.folders()["2026-01"]).name == "event_month=2026-01"
    assert (
        load_and_get_changed_partitions(
            [initial_events[0], make_event("ABR3", march + timedelta(days=1))]
        )
        == set()
    )
    assert load_and_get_changed_partitions(lines=[make_billing_line("ABR1")]) == {
        "2026-01"
    }
    assert load_and_get_changed_partitions([make_event("ABR2", february)]) == {
        "2026-02",
        "awaited-2026-03",
    }
    assert load_and_get_changed_partitions([make_event("ABR3", february)]) == {
        "2026-02",
        "2026-03",
    }

    result_df = conversions.read().orderBy("af_order_id")
    assert collect_column(result_df, "event_time") == [january, february, february]
    assert [row["is_approved"] for row in records(result_df)] == ["OK", "OK", "Not OK"]


def test_position_bitmaps_identify_rows_across_large_files(spark):
    with ScratchFolder(spark, "test") as scratch:
        staged_df = scratch.stage(spark.range(30_000, numPartitions=3))
        bitmaps = stage_position_bitmaps(
            with_position(staged_df).filter("id % 7 = 0 AND id < 15000"), scratch
        )
        matched_ids, unmatched_ids = (
            collect_column(filter_by_bitmaps(staged_df, bitmaps, in_bitmap), "id")
            for in_bitmap in (True, False)
        )
    assert sorted(matched_ids) == list(range(0, 15_000, 7))
    assert sorted(matched_ids + unmatched_ids) == list(range(30_000))
