"""Arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` use the session time zone and give wrong
results around daylight saving transitions. These helpers do not depend on the session time zone.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, pmod, substring_index

from ordertrail.functions.text import as_column

EPOCH = datetime(1970, 1, 1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
WEEK = timedelta(weeks=1)

DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
CLOCK_PATTERN = r"\d{2}:\d{2}:\d{2}"


def timestamp_lit(value: datetime | date) -> Column:
    """Create a ``TIMESTAMP_NTZ`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def day_of(timestamp: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def month_label(timestamp: Column | str) -> Column:
    """Format a timestamp or date as ``yyyy-MM``."""
    return substring_index(day_of(timestamp).cast("string"), "-", 2)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed difference ``end - start`` in seconds, with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed difference ``end - start`` in microseconds."""
    return call_function(
        "div", as_column(end) - as_column(start), lit(timedelta.resolution)
    )


def timedelta_to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def epoch_micros(timestamp: Column | str) -> Column:
    """Convert a timestamp to microseconds since 1970-01-01 00:00."""
    return micros_between(timestamp_lit(EPOCH), timestamp)


def time_bucket_index(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains ``timestamp``."""
    micros = epoch_micros(timestamp)
    width_micros = lit(timedelta_to_micros(width))
    return call_function("div", micros - pmod(micros, width_micros), width_micros)


def time_bucket_start(timestamp: Column | str, width: timedelta) -> Column:
    """Return the start of the time bucket that contains ``timestamp``."""
    return timestamp_lit(EPOCH) + lit(width) * time_bucket_index(timestamp, width)
