"""Deduplication and top-N selection per key.

Spark plans a rank that is filtered by a small constant as a ``WindowGroupLimit`` on both sides of
the shuffle. Each map task emits only its local top rows, so a hot key is never shuffled in full.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    monotonically_increasing_id,
    rank,
    sha2,
    spark_partition_id,
    struct,
    to_json,
    when,
)

_FULL_PRECISION = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def ascending(columns: Sequence[str]) -> list[Column]:
    """Return an ascending, nulls-last sort expression for each column."""
    return [asc_nulls_last(name) for name in columns]


def top_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key, sorted ascending by ``order_by``. Null keys compare equal."""
    tie_breakers = ascending([name for name in order_by if name not in keys])
    return top_per_key(df, keys, tie_breakers, 1, "_rank").drop("_rank")


def key_or_surrogate(key: str, hash_cols: Sequence[str]) -> Column:
    """Return the key as a string or, if null, a hash of ``hash_cols`` and the input partition ID.

    Shuffling by this avoids skew from null-key rows, even when they are duplicates.
    """
    row_json = to_json(struct(spark_partition_id(), *hash_cols), _FULL_PRECISION)
    return coalesce(
        col(key).cast("string"), concat(sha2(row_json, 256), lit(" no key"))
    )


def first_per_non_null_key(
    df: DataFrame, key: str, order_by: Sequence[str], join_key_col: str
) -> DataFrame:
    """Keep the first row per non-null key and all null-key rows, in one pass over the input.

    A null-key row shares a window partition only with rows it ties with, so all of them rank
    first. Ties are broken for non-null keys. ``join_key_col`` holds the ``key_or_surrogate`` value
    by which the result is partitioned and sorted, so a join on it needs no further shuffle.
    """
    tie_breaker = when(isnotnull(key), monotonically_increasing_id())
    keyed_df = df.withColumns(
        {join_key_col: key_or_surrogate(key, order_by), "_copy": tie_breaker}
    )
    window = Window.partitionBy(join_key_col).orderBy(*ascending(order_by), "_copy")
    ranked_df = keyed_df.withColumn("_rank", rank().over(window))
    return ranked_df.filter("_rank = 1").drop("_copy", "_rank")
