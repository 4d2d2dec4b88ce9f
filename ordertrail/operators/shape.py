"""Helpers to create, union and reshape DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, inline, lit, struct
from pyspark.sql.types import StructType

# Size estimate that the optimizer reports for a source of unknown size.
_UNKNOWN_BYTES = (1 << 63) - 1


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def create_values_df(spark: SparkSession, name: str, values: Iterable) -> DataFrame:
    """Create a single-column DataFrame from a small collection of literals."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(values))).alias(name)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def unpivot_columns(
    df: DataFrame,
    id_cols: Sequence[str],
    values: Mapping[str, Column],
    label_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot to one row per input row and ``values`` entry, with its name in ``label_col``."""
    entries = (
        struct(lit(name).alias(label_col), column.alias(value_col))
        for name, column in values.items()
    )
    return df.select(*id_cols, inline(array(*entries)))


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns, evaluating each once per row regardless of downstream use.

    Catalyst pushes a filter below a projection by inlining the projected expression into the
    filter, once per reference. Using a generator blocks that predicate pushdown.
    """
    return df.select("*", inline(array(struct(*alias_columns(columns)))))


def estimate_source_bytes(df: DataFrame) -> int | None:
    """Return the estimated size in bytes of a DataFrame's sources, or None if it is unknown."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = [
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    ]
    return None if max(sizes) >= _UNKNOWN_BYTES else sum(sizes)
