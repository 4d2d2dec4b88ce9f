"""Streaming jobs that consume only the event feed."""

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when
from pyspark.sql.streaming import DataStreamWriter

from ordertrail.feeds import EVENTS
from ordertrail.functions.rules import RULE_FLAGS, rejection_reasons
from ordertrail.functions.times import HOUR, time_bucket_start
from ordertrail.operators.temporal import merge_sessions
from ordertrail.sources.files import FEED_CODEC
from ordertrail.sources.incremental import UpsertTable, create_append_only_table
from ordertrail.sources.scratch import ScratchFolder
from ordertrail.streaming.job import AppendJob, UpsertJob, micro_batch
from ordertrail.tables.events import build_sortable_sends, parse_and_validate_events


class EventRouter(AppendJob):
    """Routes each event to the ``valid``, ``rejected`` or ``unreadable`` output partition."""

    feeds = (EVENTS,)

    def rows(self, events: DataFrame) -> DataFrame:
        is_parsed = isnull("parse_error")
        route = when(~is_parsed, "unreadable").when(col("is_valid"), "valid")
        return parse_and_validate_events(events, self.policy).select(
            "user_id",
            "event_time",
            "loaded_at",
            "site_id",
            "af_order_id",
            "event_revenue",
            route.otherwise("rejected").alias("route"),
            when(is_parsed, rejection_reasons(self.policy)).alias("rejection_reasons"),
        )

    def sink(self, df: DataFrame) -> DataStreamWriter:
        # Partition a single sink by route so that all three outputs commit atomically.
        return super().sink(df).partitionBy("route")


class FirstSends(UpsertJob):
    """Tracks each order's earliest event and event count, regardless of arrival order."""

    feeds = (EVENTS,)

    @cached_property
    def without_order_id(self) -> UpsertTable:
        """Append-only table of events with a null order id, which are never deduplicated."""
        return create_append_only_table(
            self.spark, f"{self.folder}/without_order_id", self.schema
        )

    def rows(self, events: DataFrame) -> DataFrame:
        return build_sortable_sends(events, self.policy).withColumn(
            "sends", lit(1).cast("long")
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy("af_order_id").agg(
            F.min("send").alias("send"), F.sum("sends").alias("sends")
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        # Stage to files for bounded read splits; a cache would hold each input split uncompressed.
        with ScratchFolder(self.spark, "sends", FEED_CODEC) as scratch:
            staged_df = scratch.stage(batch_df)
            self.without_order_id.upsert(
                micro_batch(batch_id), staged_df.filter("af_order_id IS NULL")
            )
            super().merge(staged_df.filter("af_order_id IS NOT NULL"), batch_id)

    def read(self) -> DataFrame:
        fields = ("user_id", "event_time", "site_id", "event_revenue", "is_valid")
        return self.table.read().select(
            "af_order_id", *(f"send.{name}" for name in fields), "sends"
        )


class HourlyRuleMonitor(UpsertJob):
    """Counts events, rule failures and late arrivals per hour of event time."""

    feeds = (EVENTS,)
    late_after = timedelta(hours=48)

    def rows(self, events: DataFrame) -> DataFrame:
        metric_flags = {
            "events": lit(True),
            "valid_events": col("is_valid"),
            **{flag.replace("_ok", "_failures"): ~col(flag) for flag in RULE_FLAGS},
            "late_events": col("loaded_at") - col("event_time") > lit(self.late_after),
        }
        return parse_and_validate_events(
            events.filter(isnotnull("event_time")), self.policy
        ).select(
            time_bucket_start("event_time", HOUR).alias("hour_start"),
            *(flag.cast("long").alias(name) for name, flag in metric_flags.items()),
        )

    def combine(self, df: DataFrame) -> DataFrame:
        count_columns = df.drop("hour_start").columns
        return df.groupBy("hour_start").agg(
            *(F.sum(name).alias(name) for name in count_columns)
        )


class UserSessions(UpsertJob):
    """Sessionizes events per device. A late event may extend a session or merge two."""

    feeds = (EVENTS,)
    quiet_time = timedelta(minutes=30)

    def rows(self, events: DataFrame) -> DataFrame:
        eligible_events = events.filter(
            "user_id IS NOT NULL AND event_time IS NOT NULL"
        )
        return parse_and_validate_events(eligible_events, self.policy).select(
            "user_id",
            col("event_time").alias("session_start"),
            col("event_time").alias("session_end"),
            lit(1).cast("long").alias("events"),
            col("is_valid").cast("long").alias("valid_events"),
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return merge_sessions(
            df, "user_id", self.quiet_time, ["events", "valid_events"]
        )
