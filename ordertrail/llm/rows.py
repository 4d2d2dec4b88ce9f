"""Helpers for reading tables, filtering rows by a compact key and bounded sampling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, struct, xxhash64

from ordertrail.operators.joins import broadcast_if_small
from ordertrail.sources.scratch import stage

# Maximum number of fixed-width keys to broadcast. Broadcasting avoids shuffling document text.
BROADCAST_KEYS = 500_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def row_key(docs: DataFrame) -> Column:
    """Build a null-safe join key that distinguishes documents even with null or duplicate ids."""
    return struct(
        docs["doc_id"].alias("doc_id"), xxhash64(docs["text"]).alias("text_hash")
    )


def exclude_rows(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` on ``row_key`` against ``excluded.key``, preserving all columns."""
    keys = broadcast_if_small(
        stage(excluded.select("key").distinct(), "keys"), BROADCAST_KEYS
    )
    return docs.join(keys, row_key(docs) == keys["key"], "left_anti")


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by lowest hash, independent of row order and partitioning.

    Rows very unlikely to be selected are filtered out first, so the final sort receives about
    ``2 * max_rows`` rows in total rather than that many from every partition.
    """
    hash_range = 1 << 53
    row_hash = pmod(xxhash64(*df.columns), lit(hash_range))
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(row_hash < min(fraction, 1.0) * hash_range)
        .orderBy(row_hash)
        .limit(max_rows)
    )
