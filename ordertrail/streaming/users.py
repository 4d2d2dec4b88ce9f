"""Streaming jobs that track users across the install and event feeds."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from ordertrail.feeds import EVENTS, INSTALLS
from ordertrail.functions.times import WEEK, time_bucket_index
from ordertrail.operators.joins import lookup_join
from ordertrail.operators.shape import create_empty_df, union_by_name
from ordertrail.operators.temporal import (
    aggregate_markers_by_time,
    find_nearest_markers,
)
from ordertrail.sources.incremental import UpsertTable
from ordertrail.sources.scratch import ScratchFolder
from ordertrail.streaming.job import UpsertJob, micro_batch
from ordertrail.tables import users
from ordertrail.tables.events import parse_and_validate_events


class UserDimension(UpsertJob):
    """Maintains the user dimension incrementally, with the same result as a full rebuild."""

    feeds = (INSTALLS, EVENTS)

    def rows(self, installs: DataFrame, events: DataFrame) -> DataFrame:
        return users.build_user_observations(installs, events)

    def combine(self, df: DataFrame) -> DataFrame:
        return users.select_preferred_observations(df)

    def read(self) -> DataFrame:
        return users.resolve_user_attributes(self.table.read())


class InstallConversion(UpsertJob):
    """Tracks the first event and first valid event within seven days of each install.

    Installs and events may arrive in either order, so the job also stores every user's timeline.
    Each micro-batch reprocesses only the affected and adjacent time buckets for its users.
    """

    feeds = (INSTALLS, EVENTS)
    horizon = WEEK
    firsts = {"first_event_time": "sent", "first_valid_time": "is_valid"}

    @cached_property
    def timelines(self) -> UpsertTable:
        schema = self._timeline(create_empty_df(self.spark, self.schema)).schema
        return UpsertTable(
            self.spark, f"{self.folder}/timelines", schema, self._timeline
        )

    @cached_property
    def table(self) -> UpsertTable:
        schema = self._outcomes(create_empty_df(self.spark, self.schema)).schema
        return UpsertTable(self.spark, self.output, schema, self.combine)

    def rows(self, installs: DataFrame, events: DataFrame) -> DataFrame:
        validated_events = parse_and_validate_events(events, self.policy)
        return union_by_name(
            [
                installs.selectExpr(
                    "user_id", "install_time AS at", "true AS installed"
                ),
                validated_events.selectExpr(
                    "user_id", "event_time AS at", "true AS sent", "is_valid"
                ),
            ]
        )

    def combine(self, df: DataFrame) -> DataFrame:
        min_times = (F.min(name).alias(name) for name in self.firsts)
        return df.groupBy("user_id", "install_time").agg(*min_times)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        with ScratchFolder(self.spark, "timelines") as scratch:
            updates = scratch.stage(self._timeline(batch_df))
            self.timelines.upsert(micro_batch(batch_id), updates)
            self.table.upsert(
                micro_batch(batch_id), self._outcomes(self._stretches_near(updates))
            )

    def read(self) -> DataFrame:
        return self.table.read().withColumn("converted", isnotnull("first_event_time"))

    def _timeline(self, df: DataFrame) -> DataFrame:
        """Aggregate to one row per user and timestamp, sorted by ``slot`` for data skipping."""
        markers = aggregate_markers_by_time(df.drop("slot"), "user_id", "at")
        return markers.withColumn(
            "slot", time_bucket_index("at", self.horizon)
        ).sortWithinPartitions("slot")

    def _stretches_near(self, updates: DataFrame) -> DataFrame:
        affected_slots = updates.selectExpr(
            "user_id", "explode(sequence(slot - 1, slot + 1)) AS slot"
        )
        min_slot, max_slot = affected_slots.agg(F.min("slot"), F.max("slot")).first()
        stored_df = self.timelines.storage.read().filter(
            col("slot").between(min_slot, max_slot)
        )
        return lookup_join(
            stored_df, affected_slots.distinct(), ["user_id", "slot"], "left_semi"
        ).drop("slot")

    def _outcomes(self, timeline: DataFrame) -> DataFrame:
        window_end = col("at") + lit(self.horizon)
        times_in_window = (
            when(col(name) < window_end, col(name)).alias(name) for name in self.firsts
        )
        installs = find_nearest_markers(
            timeline, "user_id", "at", after=self.firsts
        ).filter("installed")
        return installs.select(
            "user_id", col("at").alias("install_time"), *times_in_window
        )
