"""Streaming jobs that maintain the incremental tables by reading only new bronze files."""

from functools import cached_property

from pyspark.sql import DataFrame

from ordertrail.feeds import BILLING, EVENTS
from ordertrail.plans.incremental import CurrentBilling, CurrentConversions
from ordertrail.sources.files import FEED_CODEC
from ordertrail.sources.scratch import ScratchFolder
from ordertrail.streaming.job import MergeJob, micro_batch


class BillingUpkeep(MergeJob):
    """Maintains the latest billing line for each CRM order."""

    feeds = (BILLING,)

    @cached_property
    def table(self) -> CurrentBilling:
        return CurrentBilling(self.spark, self.output)

    def rows(self, billing: DataFrame) -> DataFrame:
        return billing

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.apply(micro_batch(batch_id), batch_df)

    def read(self) -> DataFrame:
        return self.table.read()


class ConversionUpkeep(MergeJob):
    """Updates the conversion table as late events, duplicates and billing lines arrive."""

    feeds = (EVENTS, BILLING)

    @cached_property
    def table(self) -> CurrentConversions:
        return CurrentConversions(self.spark, self.output, self.policy)

    def rows(self, events: DataFrame, billing: DataFrame) -> DataFrame:
        return self.table.arrivals(events, billing)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        with ScratchFolder(self.spark, "arrivals", FEED_CODEC) as scratch:
            self.table.apply(micro_batch(batch_id), scratch.stage(batch_df))

    def read(self) -> DataFrame:
        return self.table.read()
