"""Strict parsing of CSV lines and field values.

Spark's CSV reader assumes that all files share one header and silently repairs malformed quoting.
The exports have schema drift and malformed lines must be reported, so lines are split here.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    transform,
    when,
)
from pyspark.sql.types import DataType, LongType

from ordertrail.feeds import FLAG, MONEY, TIME
from ordertrail.functions.text import full_match
from ordertrail.functions.times import CLOCK_PATTERN, DATE_PATTERN

INTEGER = LongType()

# Matches one RFC 4180 field and its trailing comma, anchored at the end of the previous match.
_NEXT_FIELD = r'\G("(?:[^"]++|"")*+"|[^",]*+),'

# Accepted formats for each type. A cast alone would be too permissive.
_TYPE_PATTERNS = {
    FLAG: "(?i)true|false",
    INTEGER: r"-?\d{1,18}",
    MONEY: r"-?\d{1,16}(?:\.\d{1,2})?",
    TIME: f"{DATE_PATTERN}(?: {CLOCK_PATTERN})?",
}


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quoting is malformed."""
    matches = regexp_extract_all(concat(line, lit(",")), lit(_NEXT_FIELD), 1)
    return transform(
        array(matches),
        lambda fields: when(
            array_join(fields, ",") == line, transform(fields, _unquote)
        ),
    )[0]


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def parse_field(field: Column, data_type: DataType) -> Column:
    """Cast a field to ``data_type``, or return null if it is empty or has an invalid format."""
    return when(full_match(field, _TYPE_PATTERNS[data_type]), field.try_cast(data_type))
