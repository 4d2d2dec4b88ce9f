"""Aggregates and ratios. Money uses decimals so that results do not depend on partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    concat_ws,
    isnull,
    lit,
    md5,
    try_divide,
    when,
    xxhash64,
)

from ordertrail.functions.text import as_column

MONEY_TOTAL = "decimal(28,2)"


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def sum_money(amount: Column | str, where: Column | str | None = None) -> Column:
    """Sum an amount over the rows matching ``where``, returning 0 for empty or all-null input."""
    if where is not None:
        amount = when(as_column(where), as_column(amount))
    return sum_or_zero(amount).cast(MONEY_TOTAL)


def content_digest(columns: Sequence[str]) -> Column:
    """Compute an order-independent checksum of the rows, including duplicates."""
    row_hash = xxhash64(*columns, *map(isnull, columns)).cast("decimal(28,0)")
    return md5(concat_ws(" ", F.count("*"), F.sum(row_hash)))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide without rounding, returning null if the denominator is zero."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def rounded_ratio(amount: Column | str, count: Column | str, scale: int) -> Column:
    """Divide ``amount`` by ``count`` and round half to even; null if ``count`` is zero.

    Decimal division ensures that exact halfway values are rounded correctly.
    """
    quotient = try_divide(
        as_column(amount).cast("decimal(24,2)"), as_column(count).cast("decimal(14,0)")
    )
    return bround(quotient, scale).cast("double")


def percentage(count: Column | str, total: Column | str) -> Column:
    """Return ``count`` as a percentage of ``total`` to one decimal; null if ``total`` is zero."""
    return rounded_ratio(as_column(count) * 100, total, 1)
