"""The silver install table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull

from ordertrail.feeds import INSTALLS
from ordertrail.functions.text import trim_lower, trim_upper
from ordertrail.functions.times import day_of
from ordertrail.operators.dedupe import first_per_key

INSTALL_ID = ("user_id", "install_time")


def has_install_id() -> Column:
    """Check that both ``user_id`` and ``install_time`` are non-null."""
    return isnotnull("user_id") & isnotnull("install_time")


def clean_installs(raw_installs: DataFrame) -> DataFrame:
    """Deduplicate installs by user and install time, and normalize their codes.

    Among duplicates, the raw row that sorts first is kept, so the result is deterministic
    regardless of input order.
    """
    columns = INSTALLS.columns
    installs = first_per_key(raw_installs.select(*columns), INSTALL_ID, columns)
    column_exprs = {
        name: trim_upper(name)
        for name in ("country_code", "state", "operator", "carrier")
    }
    column_exprs |= {
        "platform": trim_lower("platform"),
        "install_date": day_of("install_time"),
    }
    columns.insert(columns.index("install_time") + 1, "install_date")
    return installs.withColumns(column_exprs).select(*columns)
