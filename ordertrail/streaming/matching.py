"""Streaming join that confirms orders once both the app event and CRM billing line arrive."""

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from ordertrail.feeds import BILLING, EVENTS
from ordertrail.functions.rules import holds
from ordertrail.functions.times import day_of
from ordertrail.operators.joins import salted_inner_join
from ordertrail.operators.shape import create_empty_df, union_by_name
from ordertrail.sources.incremental import UpsertTable, create_append_only_table
from ordertrail.sources.scratch import ScratchFolder
from ordertrail.streaming.job import MergeJob, micro_batch
from ordertrail.tables.events import parse_and_validate_events


class OrderBillingMatch(MergeJob):
    """Joins events to billing lines on order id within a load-time window.

    Each micro-batch is joined with itself and with stored rows from the surrounding days. There
    is no watermark, so rows may arrive in any order. Key frequencies are computed per batch, so a
    hot key is salted as soon as it causes skew.
    """

    feeds = (EVENTS, BILLING)
    line_before = timedelta(days=7)
    line_after = timedelta(days=30)

    @cached_property
    def arrivals(self) -> UpsertTable:
        return create_append_only_table(
            self.spark, f"{self.folder}/arrivals", self.schema
        )

    @cached_property
    def pairs(self) -> UpsertTable:
        empty_df = create_empty_df(self.spark, self.schema)
        return create_append_only_table(
            self.spark, self.output, self._new_pairs(empty_df, empty_df).schema
        )

    def rows(self, events: DataFrame, billing: DataFrame) -> DataFrame:
        event_rows = parse_and_validate_events(events, self.policy).selectExpr(
            "af_order_id AS order_id",
            "struct(user_id, event_time, is_valid, loaded_at) AS send",
        )
        billing_rows = billing.selectExpr(
            "order_id", "struct(status, event_revenue, loaded_at) AS line"
        )
        load_day = day_of(coalesce("send.loaded_at", "line.loaded_at"))
        return (
            union_by_name([event_rows, billing_rows])
            .filter(isnotnull("order_id"))
            .withColumn("load_day", load_day)
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write matches before input rows, so a replayed batch cannot add duplicate matches."""
        with ScratchFolder(self.spark, "arrivals") as scratch:
            new_df = scratch.stage(batch_df)
            window_days = max(self.line_before, self.line_after).days + 1
            min_day, max_day = new_df.agg(
                F.min("load_day") - window_days, F.max("load_day") + window_days
            ).first()
            stored_df = self.arrivals.read().filter(
                col("load_day").between(min_day, max_day)
            )
            self.pairs.upsert(micro_batch(batch_id), self._new_pairs(new_df, stored_df))
            self.arrivals.upsert(micro_batch(batch_id), new_df)

    def read(self) -> DataFrame:
        return self.pairs.read()

    def _new_pairs(self, new_df: DataFrame, stored_df: DataFrame) -> DataFrame:
        """Join new events to all billing lines, and stored events to new billing lines only."""

        def build_join_side(column: str, *inputs: tuple[DataFrame, str]) -> DataFrame:
            tagged_dfs = (
                df.withColumn("meeting", lit(join_tag)) for df, join_tag in inputs
            )
            return (
                union_by_name(tagged_dfs)
                .filter(isnotnull(column))
                .select("order_id", "meeting", column)
            )

        event_rows = build_join_side(
            "send", (new_df, "new sends"), (stored_df, "stored sends")
        )
        billing_rows = build_join_side(
            "line",
            (new_df, "new sends"),
            (stored_df, "new sends"),
            (new_df, "stored sends"),
        )
        delay = col("line.loaded_at") - col("send.loaded_at")
        is_approved = holds(
            "send.is_valid", col("line.status") == self.policy.approved_status
        )
        return (
            salted_inner_join(event_rows, billing_rows, ["order_id", "meeting"])
            .filter(delay.between(lit(-self.line_before), lit(self.line_after)))
            .select(
                "order_id",
                "send.user_id",
                "send.event_time",
                col("send.loaded_at").alias("event_loaded_at"),
                col("line.loaded_at").alias("billing_loaded_at"),
                col("line.status").alias("crm_status"),
                col("line.event_revenue").alias("crm_event_revenue"),
                is_approved.alias("is_approved"),
            )
        )
