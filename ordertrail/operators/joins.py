"""Joins that handle skewed and null join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from ordertrail.operators.shape import union_by_name
from ordertrail.session import get_shuffle_partitions

MAX_BROADCAST_ROWS = 10_000

# Target number of input rows, or joined row pairs, per salt value of a hot key.
ROWS_PER_SALT = 2_000
PAIRS_PER_SALT = 100_000

# Salts are hashed to partitions, so an even distribution needs several per partition.
_SALTS_PER_PARTITION = 16

# Sized so that a hash bucket without hot keys holds a quarter of the hot-key row threshold.
_CELLS_PER_PARTITION = 8


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed or null, to a ``lookup_df`` with one row per key.

    A salt column, ``_lane``, is added to the join keys. Null-key rows match nothing, so they are
    salted with their input partition ID to spread them across tasks. The extra key also forces a
    new shuffle on both sides, which adaptive query execution (AQE) needs to split a hot key: it
    skips skew handling when one side is an aggregate that is already partitioned by the key.
    """
    # With non-nullable keys, a literal 0 would be optimized away along with the extra join key.
    salt = _null_safe_salt(on, 0 * spark_partition_id())
    left = df.withColumn("_lane", salt)
    right = lookup_df.withColumn("_lane", salt)
    return left.join(right, [*on, "_lane"], how).drop("_lane")


def find_hot_keys(
    df: DataFrame, on: Sequence[str], min_rows: int = 2 * ROWS_PER_SALT
) -> DataFrame:
    """Return the keys that would each fill half a shuffle partition, with their ``count``.

    There are at most two per partition, so the result is safe to broadcast. ``df`` is counted
    eagerly, which reads only the file footers for plain Parquet scans. Rows are first counted
    per hash bucket, and only keys in buckets that reach the threshold are shuffled.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    is_hot = col("count") >= max(df.count() // (2 * num_partitions) + 1, min_rows)
    bucket = pmod(xxhash64(*on), lit(_CELLS_PER_PARTITION * num_partitions))
    keys_df = df.select(*on, bucket.alias("_cell"))
    hot_buckets_df = broadcast(keys_df.groupBy("_cell").count().filter(is_hot))
    return (
        keys_df.join(hot_buckets_df, "_cell", "left_semi")
        .groupBy(*on)
        .count()
        .filter(is_hot)
    )


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    rows_per_lane: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join like ``lookup_join``, salting keys that are known to be skewed, such as user IDs.

    The keys of ``df`` are counted first, so it should be cheap to rescan. Hot-key rows are spread
    across multiple salts, and only the rows of ``lookup_df`` with those keys are replicated.
    """
    salted_df, replicated_df = _add_salt(df, lookup_df, on, rows_per_lane)
    return salted_df.join(replicated_df.drop("_lanes"), [*on, "_lane"], how).drop(
        "_lane"
    )


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    rows_per_lane: int = ROWS_PER_SALT,
) -> DataFrame:
    """Left join two DataFrames where ``right`` may have skewed keys.

    Spark cannot split a hot key on the null-supplying side of an outer join, so this is salted
    like ``salted_lookup_join``. A hot key always matches on at least one salt, so its unmatched
    replicas are dropped.
    """
    salted_df, replicated_df = _add_salt(right, left, on, rows_per_lane)
    null_safe_df = replicated_df.withColumn("_lane", _null_safe_salt(on, col("_lane")))
    joined_df = null_safe_df.join(
        salted_df.withColumn("_matched", lit(True)), [*on, "_lane"], "left"
    )
    return joined_df.filter("_matched OR _lanes IS NULL").drop(
        "_lane", "_lanes", "_matched"
    )


def _add_salt(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], rows_per_lane: int
) -> tuple[DataFrame, DataFrame]:
    """Assign each row of ``df`` a salt in ``_lane`` and replicate ``lookup_df`` for every salt.

    The replicated side keeps ``_lanes``, the salt count for hot keys and null for other keys.
    """
    max_salts = get_shuffle_partitions(df.sparkSession)
    hot_keys_df = broadcast(
        find_hot_keys(df, on, 2 * rows_per_lane).select(
            *on, expr(f"int(least(count DIV {rows_per_lane}, {max_salts})) AS _lanes")
        )
    )
    num_salts = coalesce("_lanes", lit(1))
    left = df.join(hot_keys_df, on, "left").withColumn(
        "_lane", _null_safe_salt(on, spark_partition_id() % num_salts)
    )
    right = lookup_df.join(hot_keys_df, on, "left").withColumn(
        "_lane", explode(sequence(lit(0), num_salts - 1))
    )
    return left.drop("_lanes"), right


def salted_inner_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    pairs_per_lane: int = PAIRS_PER_SALT,
) -> DataFrame:
    """Inner join two materialized tables that may both have skewed keys.

    Each key's larger side is salted in proportion to the key's output row count, and its smaller
    side is replicated for every salt. The partition count is fixed because the inputs may be tiny
    relative to the output, and AQE would otherwise coalesce the salted partitions.
    """
    num_partitions = get_shuffle_partitions(left.sparkSession)
    num_salts = ceil(col("_lefts") / pairs_per_lane * col("_rights"))
    hot_keys_df = (
        union_by_name(
            [left.select(*on, lit(1).alias("l")), right.select(*on, lit(1).alias("r"))]
        )
        .groupBy(*on)
        .agg(count("l").alias("_lefts"), count("r").alias("_rights"))
        .withColumn(
            "_lanes", least(num_salts, lit(_SALTS_PER_PARTITION * num_partitions))
        )
        .filter("_lanes > 1")
    )

    def salt_and_repartition(df: DataFrame, is_larger_sql: str) -> DataFrame:
        indexed_df = lookup_join(
            df.withColumn("_row", monotonically_increasing_id()), hot_keys_df, on
        )
        salts = when(
            expr(is_larger_sql), array(pmod(xxhash64("_row"), "_lanes"))
        ).otherwise(sequence(lit(0), coalesce("_lanes", lit(1)) - 1))
        salted_df = indexed_df.select(*df.columns, explode(salts).alias("_lane"))
        return salted_df.repartition(num_partitions, *on, "_lane")

    # A sort-merge join keeps the salts in separate tasks, which a broadcast join would undo.
    salted_right = salt_and_repartition(right, "_rights > _lefts").hint("merge")
    return (
        salt_and_repartition(left, "_lefts >= _rights")
        .join(salted_right, [*on, "_lane"])
        .drop("_lane")
    )


def _null_safe_salt(on: Sequence[str], salt: Column) -> Column:
    null_key_sql = " OR ".join(f"`{key}` IS NULL" for key in on)
    return when(expr(null_key_sql), spark_partition_id()).otherwise(salt)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Count ``df`` and add a broadcast hint if it has at most ``max_rows`` rows."""
    return broadcast(df) if df.count() <= max_rows else df
