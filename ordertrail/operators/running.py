"""Running totals, minima and maxima per key, where one key may be too large for a task.

A plain window sends all rows of a key to one task. Here each key is split into slices along its
sort order. One window runs within each slice, a second runs over the per-slice partial
aggregates, and the two results are merged for every row.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    greatest,
    least,
    lit,
    struct,
    zeroifnull,
)

from ordertrail.operators.shape import alias_columns


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows up to the current one, or from it onward if ``ahead``."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    ahead: bool = False
    inclusive: bool = True

    def frame(
        self, partition_cols: Sequence[str], order_by: str, inclusive: bool
    ) -> WindowSpec:
        # Reverse the sort to look ahead, since Spark recomputes a following frame for each row.
        window = Window.partitionBy(*partition_cols).orderBy(
            desc(order_by) if self.ahead else asc(order_by)
        )
        return window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)


def _add(outside: Column, inside: Column) -> Column:
    return zeroifnull(outside) + inside


def running_sum(value: Column) -> RunningAggregate:
    """Sum a non-null value over the current and preceding rows."""
    return RunningAggregate(value, F.sum, _add)


def reverse_running_sum(value: Column) -> RunningAggregate:
    """Sum a non-null value over the current and following rows."""
    return RunningAggregate(value, F.sum, _add, ahead=True)


def running_count() -> RunningAggregate:
    """Count the current and preceding rows, giving a 1-based row number."""
    return running_sum(lit(1))


def max_so_far(value: Column, inclusive: bool = True) -> RunningAggregate:
    """Take the maximum over the preceding rows and, if ``inclusive``, the current row."""
    return RunningAggregate(value, F.max, greatest, inclusive=inclusive)


def min_from_here(value: Column) -> RunningAggregate:
    """Take the minimum over the current and following rows."""
    return RunningAggregate(value, F.min, least, ahead=True)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: str,
    slice_by: Column,
    **aggs: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over each key's rows. Null keys compare equal.

    Args:
        rows: The input. It is read twice, so it should be a materialized table or shuffle output.
        keys: The grouping columns; empty to aggregate over the whole table.
        order_by: A non-null sort column that is unique within each key.
        slice_by: An expression that is non-decreasing in ``order_by``. A window partition holds
            either one slice of a key or one row for each of its slices.
        aggs: The aggregates to add, keyed by output column name.
    """
    sliced_df = rows.withColumn("_slice", slice_by)
    slice_key = struct(*keys, "_slice").alias("_cell")

    partials_df = sliced_df.groupBy(*keys, "_slice").agg(
        *alias_columns({name: agg.aggregate(agg.value) for name, agg in aggs.items()})
    )
    carry_cols = {
        f"_outside_{name}": agg.aggregate(col(name)).over(
            agg.frame(keys, "_slice", inclusive=False)
        )
        for name, agg in aggs.items()
    }
    carry_df = partials_df.select(slice_key, *alias_columns(carry_cols)).dropna(
        how="all", subset=list(carry_cols)
    )

    within_slice_df = sliced_df.select("*", slice_key).withColumns(
        {
            name: agg.aggregate(agg.value).over(
                agg.frame(["_cell"], order_by, agg.inclusive)
            )
            for name, agg in aggs.items()
        }
    )
    merged_cols = {
        name: agg.merge(col(f"_outside_{name}"), col(name))
        for name, agg in aggs.items()
    }
    joined_df = within_slice_df.join(carry_df, "_cell", "left")
    return joined_df.withColumns(merged_cols).drop("_cell", "_slice", *carry_cols)
