"""Payload parsing, validation and deduplication for in-app events."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, regexp_substr, when

from ordertrail.feeds import EVENTS
from ordertrail.functions import json
from ordertrail.functions.ordering import sort_key_struct
from ordertrail.functions.rules import rule_columns, verdict_columns
from ordertrail.functions.text import trim_lower, trim_upper
from ordertrail.functions.times import CLOCK_PATTERN, DATE_PATTERN
from ordertrail.operators.dedupe import first_per_non_null_key, key_or_surrogate
from ordertrail.operators.numbering import (
    SORT_RANGE,
    add_row_number_bucketed,
    add_row_number,
    sort_derived,
)
from ordertrail.operators.running import running_count, with_running_aggregates
from ordertrail.operators.shape import with_columns_evaluated_once
from ordertrail.policy import CampaignPolicy, PolicyLike
from ordertrail.sources.buckets import BUCKET_COLUMN, Bucketed

# Maps each output column to its top-level payload key; "::" is part of the key.
PAYLOAD_KEYS = {
    "af_order_id": "af_order_id",
    "af_currency": "af_currency",
    "event_country": "event::country",
    "profile_country": "profile::countryselected",
    "time_local_text": "time::local",
}

# Sort key that defines send order. The raw columns break ties to give a total ordering.
SEND_SORT_COLUMNS = list(
    dict.fromkeys(["event_time", "user_id", "af_order_id", *EVENTS.columns])
)

# Join key for orders: the order id or, if it is null, a surrogate that never matches.
ORDER_KEY = "order_key"

# Matches a local timestamp; an optional time zone suffix is ignored.
_LOCAL_TIME_PATTERN = (
    rf"\A{DATE_PATTERN}[ T]{CLOCK_PATTERN}(?:\.\d+)?(?=(?:Z|[+-]\d\d(?::?\d\d)?)?\z)"
)


@cache
def _payload_parsing_steps() -> tuple[dict[str, Column], ...]:
    payload = col("event_value")
    fields = col("_fields")
    keys = list(PAYLOAD_KEYS.values())
    is_non_object = payload.isNotNull() & fields.isNull()
    return (
        {"_fields": json.object_fields(payload, keys)},
        {
            "_exact": json.with_exact_numbers(fields, payload, keys),
            "bad_json": when(is_non_object, ~json.is_json(payload)).otherwise(False),
        },
        {name: col("_exact")[key] for name, key in PAYLOAD_KEYS.items()},
    )


def with_payload_text(events: DataFrame) -> DataFrame:
    """Extract ``PAYLOAD_KEYS`` as strings and set ``bad_json`` if the payload is not strict JSON.

    A typical payload is parsed only once, regardless of downstream filters.
    """
    parse_exprs, recheck_exprs, extract_exprs = _payload_parsing_steps()
    parsed_events = with_columns_evaluated_once(
        events.withColumns(parse_exprs), recheck_exprs
    )
    return parsed_events.withColumns(extract_exprs).drop("_fields", "_exact")


def with_payload(events: DataFrame) -> DataFrame:
    """Add the parsed payload fields and ``parse_error``, leaving raw columns unchanged."""
    parsed_events = with_payload_text(events).withColumn(
        "time_local", _parse_local_time("time_local_text")
    )
    has_invalid_time = isnotnull("time_local_text") & isnull("time_local")
    error = when(col("bad_json"), "bad_json").when(has_invalid_time, "bad_local_time")
    return parsed_events.withColumn("parse_error", error).drop(
        "bad_json", "time_local_text"
    )


def _parse_local_time(column: str) -> Column:
    # Null out malformed values first to avoid the exception overhead of a failed cast.
    return regexp_substr(column, lit(_LOCAL_TIME_PATTERN)).try_cast("timestamp_ntz")


def normalize_codes(events: DataFrame) -> DataFrame:
    """Normalize country and platform. Apply after sorting, since tie-breaking uses raw values."""
    return events.withColumns(
        {"country_code": trim_upper("country_code"), "platform": trim_lower("platform")}
    )


def parse_events(raw_events: DataFrame) -> DataFrame:
    """Parse payloads and normalize codes. Malformed events are kept with a ``parse_error``."""
    return normalize_codes(with_payload(raw_events))


def apply_rules(parsed_events: DataFrame, policy: PolicyLike) -> DataFrame:
    """Add the rule flags to parsed events."""
    return parsed_events.withColumns(rule_columns(policy))


def validate(parsed_events: DataFrame, policy: PolicyLike) -> DataFrame:
    """Add the rule flags, ``is_valid`` and ``is_clean`` to parsed events."""
    return apply_rules(parsed_events, policy).withColumns(verdict_columns(policy))


def parse_and_validate_events(
    raw_events: DataFrame, policy: CampaignPolicy
) -> DataFrame:
    """Parse and validate every event. This requires no shuffle, so it also works on streams."""
    return validate(parse_events(raw_events), policy)


def first_sends(raw_events: DataFrame, policy: CampaignPolicy) -> DataFrame:
    """Return validated orders: the earliest event per order id, plus all events without one.

    This avoids the global sort needed to assign event ids. Prefer it for reports that omit them.
    """
    events = with_payload(raw_events.select(*EVENTS.columns))
    orders = first_per_non_null_key(events, "af_order_id", SEND_SORT_COLUMNS, ORDER_KEY)
    return validate(normalize_codes(orders), policy)


def build_sortable_sends(
    raw_events: DataFrame, policy: CampaignPolicy, *extra_columns: str
) -> DataFrame:
    """Return each event's order id, ``send`` struct and any ``extra_columns``.

    The struct holds the raw columns and ``is_valid`` and sorts in send order, so ``min(send)``
    gives an order's earliest event regardless of how events are batched.
    """
    events = with_payload(raw_events).withColumn(
        "send", sort_key_struct(SEND_SORT_COLUMNS)
    )
    send_struct = col("send").withField("is_valid", col("is_valid")).alias("send")
    return validate(normalize_codes(events), policy).select(
        "af_order_id", send_struct, *extra_columns
    )


def build_numbered_events(
    raw_events: DataFrame, policy: CampaignPolicy, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Validate events and assign a consecutive ``event_id``.

    The rows are staged, so limit ``columns`` to those needed.
    """
    return add_row_number(
        _build_sorted_events(raw_events, policy).select(*columns), "event_id"
    )


def build_bucketed_events(raw_events: DataFrame, policy: CampaignPolicy) -> Bucketed:
    """Like ``build_numbered_events`` with all columns, bucketed to avoid reshuffling payloads."""
    return add_row_number_bucketed(_build_sorted_events(raw_events, policy), "event_id")


def _build_sorted_events(raw_events: DataFrame, policy: CampaignPolicy) -> DataFrame:
    events = sort_derived(
        raw_events.select(*EVENTS.columns), with_payload, SEND_SORT_COLUMNS
    )
    return validate(normalize_codes(events), policy)


def numbered_orders(
    raw_events: DataFrame, policy: CampaignPolicy, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Return deduplicated orders with ``event_id``. ``columns`` must include ``af_order_id``."""
    return deduplicate_numbered_events(
        build_numbered_events(raw_events, policy, columns).drop(SORT_RANGE)
    )


def deduplicate_numbered_events(events: DataFrame) -> DataFrame:
    """Keep the lowest ``event_id`` per order id, plus all events with a null order id."""
    return first_per_non_null_key(events, "af_order_id", ["event_id"], ORDER_KEY)


def order_events(raw_events: DataFrame, policy: CampaignPolicy) -> DataFrame:
    """Build the silver event table with ids, validation flags and per-order sequence numbers."""
    return build_bucketed_order_events(raw_events, policy).rows.drop(BUCKET_COLUMN)


def build_bucketed_order_events(
    raw_events: DataFrame, policy: CampaignPolicy
) -> Bucketed:
    """Build bucketed ``order_events``, computing sequence numbers from the id columns only."""
    events = build_bucketed_events(raw_events, policy)
    ids_df = events.select("af_order_id", SORT_RANGE).rows
    sequenced_df = with_running_aggregates(
        ids_df,
        ["af_order_id"],
        "event_id",
        slice_by=col(SORT_RANGE),
        send=running_count(),
    )
    sequence = when(isnull("af_order_id"), 1).otherwise(col("send"))
    attribute_columns = events.rows.drop(*events.ids, SORT_RANGE).columns
    sequenced_events = events.join(
        sequenced_df.select(*events.ids, sequence.alias("order_event_seq"))
    )
    return sequenced_events.select(*attribute_columns, "order_event_seq")


def drop_resends(silver_events: DataFrame) -> DataFrame:
    """Deduplicate ``order_events`` output to the first event per order and add the join key."""
    orders = silver_events.filter("order_event_seq = 1")
    return orders.withColumn(ORDER_KEY, key_or_surrogate("af_order_id", ["event_id"]))
