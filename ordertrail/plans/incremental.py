"""Tables that are updated incrementally instead of being rebuilt.

A load is one feed's data for one day, identified by a content digest. Late-arriving feeds,
backfilled loads and loads that have gained rows are therefore all applied, in any order.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from ordertrail.feeds import BILLING, EVENTS, Feed
from ordertrail.functions.numbers import content_digest
from ordertrail.functions.ordering import NULL_FLAG, sort_key_struct
from ordertrail.functions.text import trim_lower, format_ok_status, format_yes_no
from ordertrail.functions.times import day_of, month_label
from ordertrail.operators.joins import broadcast_if_small
from ordertrail.operators.positions import (
    stage_position_bitmaps,
    filter_by_bitmaps,
    with_position,
)
from ordertrail.operators.shape import create_empty_df, union_by_name
from ordertrail.policy import DEFAULT_POLICY, CampaignPolicy
from ordertrail.sources.files import FEED_CODEC
from ordertrail.sources.incremental import (
    Batch,
    IncrementalTable,
    UpsertTable,
    create_append_only_table,
)
from ordertrail.sources.scratch import ScratchFolder
from ordertrail.tables.billing import billing_flags, normalize_billing_lines
from ordertrail.tables.events import build_sortable_sends

# Broadcast a batch's order ids up to this count to avoid shuffling the stored rows.
_MAX_BROADCAST_IDS = 100_000

_SIDES = ("send", "line")


def get_pending_batches(
    table: IncrementalTable,
    feeds: Mapping[Feed, DataFrame],
    scratch: ScratchFolder,
    prepare: Callable[..., DataFrame] = lambda df: df,
) -> list[tuple[Batch, DataFrame]]:
    """Return a table's unapplied loads as one batch per month of ``loaded_at``, oldest first.

    ``prepare`` combines the feeds' pending rows into one DataFrame, which is partitioned by month
    in a single pass so each batch reads only its own rows. Previously applied loads may be omitted
    from the feeds to avoid scanning them.
    """
    load_date = day_of("loaded_at").cast("string")
    applied_loads = table.loads()
    loads_by_month, pending_dfs = defaultdict(set), []
    for feed, df in feeds.items():
        digests = (
            df.groupBy(load_date)
            .agg(content_digest(feed.bronze_schema.names))
            .collect()
        )
        load_ids = {day: f"{feed.name} {day} {digest}" for day, digest in digests}
        pending_days = [
            day for day, load_id in load_ids.items() if load_id not in applied_loads
        ]
        for day in pending_days:
            loads_by_month[day.rpartition("-")[0]].add(load_ids[day])
        pending_dfs.append(df.filter(load_date.isin(pending_days)))
    prepared = prepare(*pending_dfs).withColumn("load_month", month_label("loaded_at"))
    staged = scratch.stage(prepared, partition_by="load_month")
    return [
        (
            Batch(month, loads=frozenset(loads)),
            staged.filter(col("load_month") == month).drop("load_month"),
        )
        for month, loads in sorted(loads_by_month.items())
    ]


def _get_new_null_key_rows(
    table: IncrementalTable, batch: Batch, df: DataFrame, key: str
) -> DataFrame:
    """Return a batch's null-key rows, excluding those stored by earlier versions of its loads.

    Merging keyed rows is idempotent, but null-key rows are append-only and would be duplicated.
    """
    null_key_rows = df.filter(isnull(key)).select(*table.schema.names)
    applied_feed_days = {load.rpartition(" ")[0] for load in table.loads()}
    if applied_feed_days.isdisjoint(load.rpartition(" ")[0] for load in batch.loads):
        return null_key_rows
    return null_key_rows.exceptAll(table.read().filter(isnull(key)))


class CurrentBilling:
    """The latest billing line per CRM order. Lines without an order id are stored separately."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        schema = self._versions(create_empty_df(spark, BILLING.bronze_schema)).schema
        self.orders = UpsertTable(spark, f"{path}/orders", schema, self._latest)
        self.set_aside = create_append_only_table(
            spark, f"{path}/without_order_id", BILLING.bronze_schema
        )

    def catch_up(self, raw_billing: DataFrame) -> None:
        """Apply all pending loads."""
        with ScratchFolder(self.spark, "loads") as scratch:
            for batch, lines in get_pending_batches(
                self.orders.storage, {BILLING: raw_billing}, scratch
            ):
                self.apply(batch, lines)

    def apply(self, batch: Batch, lines: DataFrame) -> None:
        """Upsert a batch of billing lines. Batches may be replayed or applied out of order."""
        null_key_rows = _get_new_null_key_rows(
            self.set_aside.storage, batch, lines, "order_id"
        )
        self.set_aside.upsert(batch, null_key_rows)
        self.orders.upsert(batch, self._versions(lines.filter("order_id IS NOT NULL")))

    def read(self) -> DataFrame:
        """Return one normalized line per order, with the order's first and last load times."""
        line_cols = (f"line.{name}" for name in BILLING.columns)
        return normalize_billing_lines(
            self.orders.read().select(*line_cols, "first_loaded_at", "last_loaded_at")
        )

    @staticmethod
    def _versions(lines: DataFrame) -> DataFrame:
        return lines.select(
            "order_id",
            sort_key_struct(BILLING.columns, newest_first="loaded_at").alias("line"),
            col("loaded_at").alias("first_loaded_at"),
            col("loaded_at").alias("last_loaded_at"),
        )

    @staticmethod
    def _latest(versions: DataFrame) -> DataFrame:
        return versions.groupBy("order_id").agg(
            F.min("line").alias("line"),
            F.min("first_loaded_at").alias("first_loaded_at"),
            F.max("last_loaded_at").alias("last_loaded_at"),
        )


class CurrentConversions:
    """The incrementally updated conversion table, partitioned by event month.

    Each row holds an order's earliest ``send`` and lowest-sorting billing ``line`` so far, as
    sortable structs that incoming rows can be compared with. A line that arrives before its order
    event is held in a separate partition. A batch scans the ids of the whole table, but reads full
    rows only from partitions that contain one of its orders, and rewrites only those in which a
    row changes. Existing rows for other orders are copied between files without a shuffle.
    """

    def __init__(
        self, spark: SparkSession, path: str, policy: CampaignPolicy = DEFAULT_POLICY
    ):
        self.spark = spark
        self.policy = policy
        empty_feeds = (
            create_empty_df(spark, feed.bronze_schema) for feed in (EVENTS, BILLING)
        )
        self.table = IncrementalTable(spark, path, self.arrivals(*empty_feeds).schema)

    def catch_up(self, raw_events: DataFrame, raw_billing: DataFrame) -> None:
        """Apply all pending loads, skipping those already applied."""

        def prepare(*feeds: DataFrame) -> DataFrame:
            return _drop_null_flags(self.arrivals(*feeds))

        with ScratchFolder(self.spark, "loads", FEED_CODEC) as scratch:
            feeds = {EVENTS: raw_events, BILLING: raw_billing}
            for batch, incoming in get_pending_batches(
                self.table, feeds, scratch, prepare
            ):
                self.apply(batch, _restore_null_flags(incoming, self.table.schema))

    def arrivals(self, raw_events: DataFrame, raw_billing: DataFrame) -> DataFrame:
        """Convert events and billing lines to the table's schema, including ``loaded_at``."""
        lines = raw_billing.filter(isnotnull("order_id")).select(
            col("order_id").alias("af_order_id"),
            sort_key_struct(BILLING.columns).alias("line"),
            "loaded_at",
        )
        return union_by_name(
            [build_sortable_sends(raw_events, self.policy, "loaded_at"), lines]
        )

    def apply(self, batch: Batch, incoming: DataFrame) -> None:
        """Merge a staged batch of ``incoming`` rows, unless the batch was already applied."""
        if self.table.holds(batch):
            return
        key = "af_order_id"
        keyed_rows = incoming.filter(isnotnull(key))
        null_key_rows = _get_new_null_key_rows(self.table, batch, incoming, key)
        existing = with_position(self.table.read()).withColumn(
            "folder", _partition_name()
        )
        with ScratchFolder(self.spark, "changes", FEED_CODEC) as scratch:
            matched = existing.filter(isnotnull(key)).join(
                _distinct_order_ids(keyed_rows), key, "left_semi"
            )
            bitmaps = stage_position_bitmaps(matched, scratch, "folder")
            candidate_rows = self.table.read(
                _collect_partition_names(bitmaps, col("folder"))
            )
            orders = _merge_orders(
                filter_by_bitmaps(candidate_rows, bitmaps, marked=True), keyed_rows
            )
            upserts = union_by_name(
                [orders, null_key_rows.withColumn("is_changed", lit(True))]
            )
            merged = scratch.stage(upserts.withColumn("folder", _partition_name()))

            def build_partition(partition: str) -> DataFrame:
                unmatched = filter_by_bitmaps(
                    self.table.read([partition]), bitmaps, marked=False
                )
                return unmatched.union(
                    merged.filter(col("folder") == partition).select(*unmatched.columns)
                )

            affected_partition = explode(array("folder", "old_folder"))
            changed_partitions = _collect_partition_names(
                merged.filter("is_changed"), affected_partition
            )
            partition_dfs = {
                partition: build_partition(partition)
                for partition in sorted(changed_partitions)
            }
            self.table.replace_parts(batch, partition_dfs, "event_month")

    def read(self) -> DataFrame:
        """Return one row per order, labelled as in the conversion report."""
        orders = (
            self.table.read()
            .filter(isnotnull("send"))
            .withColumns(
                {"is_valid": col("send.is_valid"), "crm_status": col("line.status")}
            )
            .withColumns(billing_flags(isnotnull("line"), self.policy))
        )
        return orders.select(
            "af_order_id",
            "send.user_id",
            "send.event_time",
            day_of("send.event_time").alias("event_date"),
            trim_lower("send.platform").alias("platform"),
            "send.site_id",
            "send.event_revenue",
            "send.event_revenue_currency",
            format_ok_status("is_valid").alias("is_valid"),
            format_yes_no("is_billed").alias("is_billed"),
            "crm_status",
            col("line.event_revenue").alias("crm_event_revenue"),
            format_ok_status("is_approved").alias("is_approved"),
            "conversion_category",
        )


def _drop_null_flags(df: DataFrame) -> DataFrame:
    """Drop the null flags used only for struct comparison, so more rows fit in sort memory."""

    def drop_flags(struct_col: str) -> Column:
        field_names = df.schema[struct_col].dataType.names
        return col(struct_col).dropFields(
            *(name for name in field_names if name.endswith(NULL_FLAG))
        )

    return df.withColumns({struct_col: drop_flags(struct_col) for struct_col in _SIDES})


def _restore_null_flags(df: DataFrame, schema: StructType) -> DataFrame:
    """Restore the fields removed by ``_drop_null_flags``, given the original ``schema``."""

    def build_field(struct_col: str, name: str) -> Column:
        value = col(struct_col)[name.removesuffix(NULL_FLAG)]
        return (value.isNull() if name.endswith(NULL_FLAG) else value).alias(name)

    def restore_flags(struct_col: str) -> Column:
        fields = (
            build_field(struct_col, name) for name in schema[struct_col].dataType.names
        )
        return when(isnotnull(struct_col), struct(*fields))

    return df.withColumns(
        {struct_col: restore_flags(struct_col) for struct_col in _SIDES}
    )


def _merge_orders(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return each order's lowest-sorting send and line, with ``old_folder`` and ``is_changed``."""
    # Ties resolve to the existing row, so an exact duplicate is a no-op.
    candidates = union_by_name(
        [
            existing.withColumns(
                {"is_new": lit(False), "old_folder": _partition_name()}
            ),
            incoming.withColumn("is_new", lit(True)),
        ]
    )
    merged = candidates.groupBy("af_order_id").agg(
        *(
            F.min(when(isnotnull(struct_col), struct(struct_col, "is_new"))).alias(
                f"best_{struct_col}"
            )
            for struct_col in _SIDES
        ),
        F.max("old_folder").alias("old_folder"),
    )
    is_changed = expr("best_send.is_new OR best_line.is_new").alias("is_changed")
    return merged.select(
        "af_order_id", "best_send.send", "best_line.line", "old_folder", is_changed
    )


def _distinct_order_ids(df: DataFrame) -> DataFrame:
    return broadcast_if_small(
        df.select("af_order_id").dropna().distinct(), _MAX_BROADCAST_IDS
    )


@cache
def _partition_name() -> Column:
    """Return the expression for a row's partition name."""

    def month_or_undated(time_col: str) -> Column:
        return coalesce(month_label(time_col), lit("undated"))

    pending_partition = concat(lit("awaited-"), month_or_undated("line.order_date"))
    return when(
        isnotnull("send.is_valid"), month_or_undated("send.event_time")
    ).otherwise(pending_partition)


def _collect_partition_names(df: DataFrame, partition_col: Column) -> list[str]:
    """Collect the distinct partition names in a column. There are at most two per month."""
    return [name for (name,) in df.select(partition_col).dropna().distinct().collect()]
