"""Bucketed tables that allow adding columns to wide rows without shuffling them.

Each partition is written as a Spark bucket, and every row carries its bucket key. Results derived
from a subset of the columns retain that key, so they can be co-partitioned with the original rows.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    first,
    isnotnull,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from ordertrail.operators.shape import create_empty_df, union_by_name
from ordertrail.session import get_shuffle_partitions
from ordertrail.sources.files import FEED_CODEC, SharedPath

BUCKET_COLUMN = "_bucket"

_COUNT_FILE = "_bucket_count"

# Spark's default limit on the number of buckets per table.
_MAX_BUCKETS = 100_000

# Candidate keys per bucket: enough that at least one almost certainly hashes to each bucket.
_LABEL_CANDIDATES = 20


@dataclass(frozen=True)
class Bucketed:
    """Rows with a unique ``key``, hashed on ``BUCKET_COLUMN`` into ``buckets`` buckets."""

    rows: DataFrame
    key: str
    buckets: int

    @classmethod
    def by_partition(cls, df: DataFrame, key: str, num_partitions: int) -> "Bucketed":
        """Assign each partition its own bucket, given the approximate partition count of ``df``."""
        num_buckets = min(num_partitions, _MAX_BUCKETS)
        candidates_df = df.sparkSession.range(
            _LABEL_CANDIDATES * num_buckets, numPartitions=1
        )
        key_rows = (
            candidates_df.groupBy(pmod(F.hash("id"), lit(num_buckets)))
            .min("id")
            .collect()
        )
        bucket_keys = expr(
            f"array({', '.join(f'{bucket_key}L' for _, bucket_key in sorted(key_rows))})"
        )
        bucket_key = bucket_keys[spark_partition_id() % len(key_rows)]
        return cls(df.withColumn(BUCKET_COLUMN, bucket_key), key, num_buckets)

    @classmethod
    def read(cls, path: SharedPath, key: str) -> "Bucketed":
        """Read a Parquet directory. Data written without bucketing is shuffled when joined."""
        spark = path.spark
        df = spark.read.parquet(str(path))
        count_file = path / _COUNT_FILE
        if not count_file.exists():
            return cls(
                df.withColumn(BUCKET_COLUMN, xxhash64(key)),
                key,
                get_shuffle_partitions(spark),
            )
        num_buckets = int(count_file.read_text())
        location = path.qualified().replace("\\", "\\\\").replace("'", "\\'")
        with _temp_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({df.schema.toDDL()}) USING parquet "
                f"CLUSTERED BY ({BUCKET_COLUMN}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
            )
            return cls(spark.table(table_name), key, num_buckets)

    def write(self, path: SharedPath) -> None:
        """Write the rows to a new directory that is also readable as plain Parquet."""
        spark = path.spark
        writer = self.rows.write.bucketBy(self.buckets, BUCKET_COLUMN)
        with _temp_table_name(spark) as table_name:
            writer.saveAsTable(
                table_name, "parquet", path=path.qualified(), compression=FEED_CODEC
            )
        if any(file_name.endswith(".parquet") for file_name in path.names()):
            (path / _COUNT_FILE).write_text(str(self.buckets))
        else:
            # Empty buckets produce no files, so write one for readers to infer the schema from.
            create_empty_df(spark, self.rows.schema).write.mode("append").parquet(
                str(path)
            )

    @property
    def ids(self) -> tuple[str, str]:
        """The columns that identify a row: its bucket key and its unique key."""
        return BUCKET_COLUMN, self.key

    def select(self, *columns: Column | str) -> "Bucketed":
        """Select the given columns along with the ``ids`` columns."""
        return replace(self, rows=self.rows.select(*self.ids, *columns))

    def join(self, left_df: DataFrame, *other_dfs: DataFrame) -> "Bucketed":
        """Left join ``left_df`` with this table and ``other_dfs`` on ``ids``.

        All inputs must have the ``ids`` columns and share no others; ``other_dfs`` must have at
        most one row per key. Uses a union and a window, because bucketing on a subset of ``ids``
        satisfies the window's required distribution. A regular join would also shuffle this table.
        """
        repartitioned_dfs = [
            df.repartition(self.buckets, BUCKET_COLUMN) for df in (left_df, *other_dfs)
        ]
        sides = {
            f"_side{index}": side
            for index, side in enumerate([*repartitioned_dfs, self.rows])
        }
        union_df = union_by_name(
            side.select(*self.ids, struct(*side.drop(*self.ids).columns).alias(name))
            for name, side in sides.items()
        )
        left_side, *right_sides = sides
        key_window = Window.partitionBy(*self.ids)
        merged_df = union_df.withColumns(
            {
                name: first(name, ignorenulls=True).over(key_window)
                for name in right_sides
            }
        )
        joined_df = merged_df.filter(isnotnull(left_side)).select(
            *self.ids, *(f"{name}.*" for name in sides)
        )
        return replace(self, rows=joined_df)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name, since bucketing requires a catalog table.

    The table is dropped on exit. Dropping an external table leaves its files in place.
    """
    table_name = f"spark_catalog.default.ordertrail_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
