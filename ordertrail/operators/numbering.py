"""Global sorting and row numbering without moving all rows to a single partition."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from itertools import accumulate, takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from ordertrail.functions.ordering import sort_key_struct
from ordertrail.operators.dedupe import ascending
from ordertrail.operators.shape import estimate_source_bytes, union_by_name
from ordertrail.session import get_shuffle_partitions
from ordertrail.sources.buckets import Bucketed
from ordertrail.sources.scratch import ScratchFolder, stage

# ``monotonically_increasing_id`` stores a row's index within its partition in this many low bits.
_INDEX_BITS = 33

# Measured on disk. The same rows take at least ten times as much space during the sort.
_BYTES_PER_RANGE = 16 << 20

# Sort keys with fewer rows than this are not worth splitting across partitions.
_MIN_HOT_KEY_ROWS = 4_000

SORT_RANGE = "_sort_range"


def sort_evenly(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Sort globally into range partitions with roughly equal row counts.

    Ties are broken by input partition ID, so even identical rows can span partitions. The
    partition count is derived from the source size and fixed, because adaptive query execution
    uses compressed sizes and would coalesce partitions of identical rows.
    """
    return (
        df.withColumn("_from", spark_partition_id())
        .repartitionByRange(_range_count(df), *order_by, "_from")
        .sortWithinPartitions(*order_by)
        .drop("_from")
    )


def sort_derived(
    df: DataFrame, transform: Callable[[DataFrame], DataFrame], order_by: Sequence[str]
) -> DataFrame:
    """Apply an expensive ``transform`` and sort into balanced partitions, ascending, nulls last.

    Range partitioning evaluates its input twice, first to sample the bounds. This function
    therefore partitions by the leading ``order_by`` columns already in ``df`` and applies
    ``transform`` after the shuffle. Only hot keys that would fill half a partition are also
    transformed beforehand, so that they can be split. There are at most two such keys per
    partition; their hashes are collected to the driver.
    """
    prefix_cols = list(takewhile(df.columns.__contains__, order_by))
    key_hash = xxhash64(*prefix_cols)
    num_partitions = _range_count(df)
    hot_key_threshold = max(df.count() // (2 * num_partitions) + 1, _MIN_HOT_KEY_ROWS)
    hot_keys = (
        df.groupBy(key_hash).count().filter(col("count") >= hot_key_threshold).collect()
    )
    range_keys = ascending(prefix_cols)
    if hot_keys:
        is_hot = key_hash.isin([digest for digest, _ in hot_keys])
        tie_breaker = struct(sort_key_struct(order_by), spark_partition_id()).alias(
            "_within_tie"
        )
        hot_df = transform(df.filter(is_hot)).select(*df.columns, tie_breaker)
        df = union_by_name([df.filter(~is_hot), hot_df])
        range_keys.append(col("_within_tie"))
    partitioned_df = df.repartitionByRange(num_partitions, *range_keys).drop(
        "_within_tie"
    )
    return transform(partitioned_df).sortWithinPartitions(*ascending(order_by))


def _range_count(df: DataFrame) -> int:
    spark = df.sparkSession
    size_bytes = estimate_source_bytes(df)
    num_partitions = (
        get_shuffle_partitions(spark)
        if size_bytes is None
        else size_bytes // _BYTES_PER_RANGE
    )
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def add_row_number(df: DataFrame, output_col: str) -> DataFrame:
    """Add consecutive row numbers, starting at 1, to a sorted DataFrame.

    Rows are staged once with their index within their sort partition, which pins the sampled
    partition bounds. The row number is that index offset by the row counts of the preceding
    partitions; only those counts are collected. Column ``SORT_RANGE`` holds the partition ID. It
    increases with the row number and is evenly distributed, so it is a suitable ``slice_by`` for
    ``with_running_aggregates``.
    """
    indexed_df = stage(
        df.withColumn("_place", monotonically_increasing_id()), output_col
    )
    return _positions_to_row_numbers(indexed_df, output_col)


def add_row_number_bucketed(df: DataFrame, output_col: str) -> Bucketed:
    """Like ``add_row_number``, but bucket by sort partition to avoid reshuffling wide rows."""
    folder = ScratchFolder(df.sparkSession, output_col) / "rows"
    indexed_df = df.withColumn("_place", monotonically_increasing_id())
    Bucketed.by_partition(indexed_df, "_place", _range_count(df)).write(folder)
    bucketed = Bucketed.read(folder, "_place")
    return replace(
        bucketed,
        rows=_positions_to_row_numbers(bucketed.rows, output_col),
        key=output_col,
    )


def _positions_to_row_numbers(df: DataFrame, output_col: str) -> DataFrame:
    df = df.withColumn(SORT_RANGE, shiftright("_place", _INDEX_BITS).cast("int"))
    counts = dict(df.groupBy(SORT_RANGE).count().collect())
    offsets = accumulate(
        (counts.get(part, 0) for part in range(max(counts, default=0))), initial=1
    )
    offset_array = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")
    local_index = col("_place").bitwiseAND((1 << _INDEX_BITS) - 1)
    return df.withColumn(output_col, offset_array[col(SORT_RANGE)] + local_index).drop(
        "_place"
    )
