"""String normalization and boolean flag formatting."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    lit,
    lower,
    raise_error,
    trim,
    try_element_at,
    upper,
    when,
)

# Display names of the platforms that reports compare.
PLATFORM_NAMES = {"android": "Android", "ios": "iOS"}


def as_column(column: Column | str) -> Column:
    """Convert a column name to a ``Column`` if needed, as Spark's built-in functions do."""
    return col(column) if isinstance(column, str) else column


def trim_upper(column: Column | str) -> Column:
    """Trim spaces (but not tabs or non-breaking spaces) and convert to uppercase."""
    return upper(trim(column))


def trim_lower(column: Column | str) -> Column:
    """Trim spaces (but not tabs or non-breaking spaces) and convert to lowercase."""
    return lower(trim(column))


def full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def platform_name(platform: Column | str) -> Column:
    """Map a normalized platform code to its display name, or null if it is unknown."""
    names = create_map(*(lit(text) for pair in PLATFORM_NAMES.items() for text in pair))
    return try_element_at(names, as_column(platform))


def format_yes_no(flag: Column | str) -> Column:
    """Format a boolean as ``Yes`` or ``No``, preserving nulls."""
    return _label(as_column(flag), "Yes", "No")


def format_ok_status(flag: Column | str) -> Column:
    """Format a boolean as ``OK`` or ``Not OK``, preserving nulls."""
    return _label(as_column(flag), "OK", "Not OK")


def parse_flag(label: Column | str) -> Column:
    """Parse a ``format_yes_no`` or ``format_ok_status`` label. Non-boolean text fails the job."""
    text = as_column(label)
    normalized = when(text == "OK", "yes").when(text == "Not OK", "no").otherwise(text)
    parse_error = when(text.isNotNull(), raise_error(concat(lit("not a flag: "), text)))
    return coalesce(normalized.try_cast("boolean"), parse_error)


def _label(flag: Column, if_true: str, if_false: str) -> Column:
    return when(flag, if_true).when(~flag, if_false)
