"""Data profiling for the bronze feeds: size, column statistics, payload keys and late arrivals."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    isnotnull,
    length,
    lit,
    posexplode,
    reverse,
    sequence,
    trim,
    when,
    zeroifnull,
)

from ordertrail.feeds import Feed
from ordertrail.functions.json import object_key_types
from ordertrail.functions.numbers import safe_divide, sum_or_zero
from ordertrail.functions.times import day_of
from ordertrail.operators.shape import (
    create_values_df,
    union_by_name,
    unpivot_columns,
    with_columns_evaluated_once,
)
from ordertrail.sources.scratch import stage
from ordertrail.tables.calendar import Calendar
from ordertrail.tables.events import with_payload_text


def feed_shapes(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return the row, column and load counts of each bronze table."""
    return union_by_name(
        df.agg(
            lit(feed.table).alias("table_name"),
            count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
            count_distinct("loaded_at").alias("loads"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        for feed, df in feeds.items()
    )


def preview_events(raw_events: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return a few arbitrary raw events with the order id and device time from their payloads."""
    parsed = with_payload_text(raw_events)
    return parsed.select(*raw_events.columns, "af_order_id", "time_local_text").limit(
        num_rows
    )


def column_profile(table_name: str, df: DataFrame) -> DataFrame:
    """Profile columns: null and exact distinct counts, plus string blanks, padding and max length.

    All columns are unpivoted and aggregated together by column name and value. A placeholder row
    with no count is added per column, so an empty table still lists its columns.
    """
    value_cols = {name: col(name).cast("string") for name in df.columns}
    placeholders = create_values_df(df.sparkSession, "column_name", df.columns)
    counts = unpivot_columns(df, [], value_cols, "column_name", "value")
    counts = union_by_name(
        [counts.groupBy("column_name", "value").count(), placeholders]
    )

    value, trimmed = col("value"), trim("value")
    is_string = col("column_name").isin(
        [name for name, dtype in df.dtypes if dtype == "string"]
    )

    def count_where(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("count")))

    return counts.groupBy(lit(table_name).alias("table_name"), "column_name").agg(
        sum_or_zero("count").alias("row_count"),
        count_where(value.isNull()).alias("null_count"),
        count(value).alias("distinct_values"),
        when(is_string, count_where(trimmed == "")).alias("blank_count"),
        when(is_string, count_where((trimmed != "") & (trimmed != value))).alias(
            "padded_count"
        ),
        when(is_string, F.max(length(value))).alias("max_length"),
    )


def payload_key_profile(raw_events: DataFrame) -> DataFrame:
    """Count events per top-level payload key and JSON type, with first and last seen times.

    There are few distinct payload schemas, so events are aggregated by schema before exploding.
    """
    seen_aggs = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    payloads = raw_events.selectExpr(
        "event_value", "event_time AS first_seen", "event_time AS last_seen"
    )
    schema_counts = (
        with_columns_evaluated_once(
            payloads, {"shape": object_key_types(col("event_value"))}
        )
        .groupBy("shape")
        .agg(count("*").alias("events"), *seen_aggs)
    )
    # Keep the last occurrence of a duplicate key, which comes first in the reversed array.
    reversed_fields = reverse("shape")
    fields = schema_counts.select(
        "*", posexplode(reversed_fields).alias("index", "member")
    )
    is_last = (
        array_position(reversed_fields["key"], col("member.key")) == col("index") + 1
    )
    return (
        fields.filter(is_last)
        .groupBy(
            col("member.key").alias("payload_key"),
            col("member.type").alias("json_type"),
        )
        .agg(F.sum("events").alias("events"), *seen_aggs)
    )


def feed_calendar(feeds: Mapping[Feed, DataFrame], calendar: Calendar) -> DataFrame:
    """Build a date dimension with daily row counts for each feed.

    Within ``calendar``, every date from the first to the last with data is included, and zero means
    a feed had no rows. Outside it, only observed dates are included, so an outlier date adds just
    one row. Those rows have ``in_star`` set to false because their facts get no date key.
    """
    feed_dates = union_by_name(
        df.select(
            day_of(feed.time_column).alias("calendar_date"), lit(1).alias(feed.name)
        )
        for feed, df in feeds.items()
    )
    count_cols = [f"{feed.name}_rows" for feed in feeds]
    counts = feed_dates.groupBy("calendar_date").agg(
        *(count(feed.name) for feed in feeds)
    )
    daily_counts = stage(
        counts.toDF("calendar_date", *count_cols).dropna(), "feed-days"
    )
    in_star = calendar.key("calendar_date").isNotNull()
    date_spine = daily_counts.filter(in_star).select(
        explode(sequence(F.min("calendar_date"), F.max("calendar_date"))).alias(
            "calendar_date"
        )
    )
    return daily_counts.join(date_spine, "calendar_date", "full").select(
        *calendar.attributes(col("calendar_date")),
        in_star.alias("in_star"),
        *(zeroifnull(name).alias(name) for name in count_cols),
    )


def late_arrival_profile(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count each feed's rows by ingestion delay in days, with the cumulative share."""
    delays = union_by_name(
        df.select(
            lit(feed.table).alias("table_name"),
            datediff(day_of("loaded_at"), day_of(feed.time_column)).alias("delay_days"),
        )
        for feed, df in feeds.items()
    )
    counts = delays.groupBy("table_name", "delay_days").agg(
        count("*").alias("row_count")
    )
    # A null delay sorts first and is excluded from the sum, so its share is null.
    non_null_count = F.sum(when(isnotnull("delay_days"), col("row_count")))
    window = Window.partitionBy("table_name")
    share = safe_divide(
        non_null_count.over(window.orderBy("delay_days")), non_null_count.over(window)
    )
    return counts.withColumn("cumulative_share", share)
