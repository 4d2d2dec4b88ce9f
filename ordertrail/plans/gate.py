"""Data quality gate that publishes parsed events only if there are no parse errors."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from ordertrail.sources.warehouse import QUARANTINE, SILVER, Warehouse
from ordertrail.tables.events import parse_events

log = logging.getLogger(__name__)

PARSED_EVENTS = (SILVER, "parsed_events")
UNREADABLE_EVENTS = (QUARANTINE, "unreadable_events")


class GateResult(NamedTuple):
    """Whether the events were published, and any quarantined rows that blocked publishing."""

    published: bool
    offenders: DataFrame


def publish_if_parseable(raw_events: DataFrame, warehouse: Warehouse) -> GateResult:
    """Quarantine unparseable events, and overwrite the parsed events only if there are none."""
    parsed = parse_events(raw_events)
    unparseable = parsed.filter(isnotnull("parse_error")).select(
        "user_id", "event_time", "loaded_at", "event_value", "parse_error"
    )
    quarantined = warehouse.replace(*UNREADABLE_EVENTS, unparseable)
    error_count = quarantined.count()
    if error_count:
        quarantine_path = warehouse.path(*UNREADABLE_EVENTS)
        log.warning(
            "Refusing to publish parsed events: %d are unreadable, see %s",
            error_count,
            quarantine_path,
        )
    else:
        warehouse.replace(*PARSED_EVENTS, parsed.drop("loaded_at"))
    return GateResult(published=not error_count, offenders=quarantined)
