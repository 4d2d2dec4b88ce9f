"""Candidate key profiling, uniqueness checks and duplicate detection."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from ordertrail.errors import DuplicateKeyError
from ordertrail.functions.numbers import sum_or_zero
from ordertrail.operators.dedupe import ascending
from ordertrail.operators.joins import salted_lookup_join
from ordertrail.operators.numbering import sort_evenly
from ordertrail.operators.shape import union_by_name, unpivot_columns


def key_profile(
    tables: Mapping[str, DataFrame],
    keys: Mapping[str, Sequence[str]],
    output_col: str = "distinct_values",
    count_distinct: Callable[[str], Column] = F.count_distinct,
) -> DataFrame:
    """Return each table's row count and the distinct non-null count of each candidate key."""

    def profile_table(table: str) -> DataFrame:
        distinct_counts = (count_distinct(key).alias(key) for key in keys[table])
        counts = tables[table].agg(count("*").alias("row_count"), *distinct_counts)
        value_cols = {key: col(key) for key in keys[table]}
        return unpivot_columns(
            counts, ["row_count"], value_cols, "key_column", output_col
        ).select(lit(table).alias("table_name"), "key_column", "row_count", output_col)

    return union_by_name(map(profile_table, tables))


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count``. Null is treated as a key value."""
    return df.groupBy(*keys).agg(count("*").alias("row_count")).filter("row_count > 1")


def find_duplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate non-null key, sorted by key."""
    duplicates = salted_lookup_join(
        df, find_duplicate_keys(df, keys), keys, "left_semi"
    )
    return sort_evenly(duplicates.select(*df.columns), ascending(keys))


def check_key_uniqueness(
    tables: Mapping[str, DataFrame], keys: Mapping[str, str]
) -> DataFrame:
    """Count rows, null keys and duplicate keys per table. Multiple nulls also fail ``is_unique``."""

    def check_table(table: str) -> DataFrame:
        key = col(keys[table])
        row_count = col("count")
        key_counts = tables[table].groupBy(key).count()
        return key_counts.agg(
            lit(table).alias("table_name"),
            lit(keys[table]).alias("key_column"),
            sum_or_zero(row_count).alias("row_count"),
            sum_or_zero(when(key.isNull(), row_count)).alias("null_keys"),
            count_if(key.isNotNull() & (row_count > 1)).alias("repeated_keys"),
        )

    is_unique = (col("repeated_keys") == 0) & (col("null_keys") <= 1)
    return union_by_name(map(check_table, tables)).withColumn("is_unique", is_unique)


def require_unique_keys(
    tables: Mapping[str, DataFrame], keys: Mapping[str, str]
) -> DataFrame:
    """Run ``check_key_uniqueness`` eagerly and return the results.

    Raises:
        DuplicateKeyError: A non-null key is duplicated. The message lists each affected table.
    """
    check_df = check_key_uniqueness(tables, keys)
    results = check_df.toArrow()
    violations = [row for row in results.to_pylist() if row["repeated_keys"]]
    if violations:
        message_template = (
            "{table_name} repeats {repeated_keys} value(s) of {key_column}"
        )
        raise DuplicateKeyError(
            "; ".join(message_template.format(**row) for row in violations)
        )
    return check_df.sparkSession.createDataFrame(results)


def compare_tables(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return one row with both row counts and the number of rows with no exact one-to-one match."""
    combined = union_by_name(
        df.withColumn("_is_source", lit(is_source))
        for is_source, df in ((True, source), (False, target))
    )
    row_counts = combined.groupBy(*source.columns).agg(
        count_if("_is_source").alias("_sent"),
        count_if(~col("_is_source")).alias("_found"),
    )
    return row_counts.agg(
        sum_or_zero("_sent").alias("source_rows"),
        sum_or_zero("_found").alias("loaded_rows"),
        sum_or_zero(F.abs(col("_sent") - col("_found"))).alias("differing_rows"),
    )
