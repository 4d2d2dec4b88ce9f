"""Helpers for measuring shuffle writes using the Spark session's stage metrics."""

import random
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import SparkSession

from tests.rows import ORDER_TIME, make_event, make_payload

LARGE_PAYLOAD_ORDER_COUNT = 200
_PADDING_BYTES = 10_000

# Lower bound on the bytes written by one shuffle of all large-payload events.
TOTAL_PADDING_BYTES = LARGE_PAYLOAD_ORDER_COUNT * _PADDING_BYTES


def make_large_payload_events() -> list[dict]:
    """Build one order event per user, with payloads padded with synthetic random data."""

    def make_padded_event(index: int) -> dict:
        event_time = ORDER_TIME + timedelta(minutes=index)
        padding = random.Random(index).randbytes(_PADDING_BYTES // 2).hex()
        payload = make_payload(f"ABR{index}", event_time, changes={"noise": padding})
        return make_event(
            event_time=event_time, event_value=payload, user_id=f"u{index}"
        )

    return list(map(make_padded_event, range(LARGE_PAYLOAD_ORDER_COUNT)))


@contextmanager
def traffic(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter populated on exit with the ``bytes`` and ``rows`` shuffled in the block."""
    jvm_context = spark.sparkContext._jsc.sc()
    shuffle_metrics = Counter()

    def get_latest_stage_id() -> int:
        spark.range(1).collect()
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().jobsList(None).head().stageIds().head()

    start_stage_id = get_latest_stage_id()
    yield shuffle_metrics
    tracker = spark.sparkContext.statusTracker()
    for stage_id in filter(
        tracker.getStageInfo, range(start_stage_id, get_latest_stage_id())
    ):
        stage = jvm_context.statusStore().lastStageAttempt(stage_id)
        shuffle_metrics.update(
            bytes=stage.shuffleWriteBytes(), rows=stage.shuffleWriteRecords()
        )
