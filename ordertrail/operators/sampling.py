"""Reproducible random sampling with exact sample sizes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, pmod, xxhash64

from ordertrail.operators.dedupe import top_per_key

# Each stratum is split into this many salt buckets for a partial top-N before the final one.
_SALT_BUCKETS = 64


def stratified_sample(
    df: DataFrame,
    stratum_col: str,
    id_col: str,
    size: int,
    seed: int,
    count: str = "stratum_rows",
) -> DataFrame:
    """Sample ``size`` rows from each non-null stratum, or all rows of a smaller stratum.

    The rows with the smallest seeded hash of their unique ``id_col`` are selected, so the sample
    does not depend on input order or partitioning. Column ``count`` holds the stratum size, and
    ``weight`` the number of rows that each sampled row represents. ``df`` is read twice.
    """
    row_hash = xxhash64(lit(seed), id_col)
    order_by = [col("_lot"), col(id_col)]
    salted_df = df.withColumns(
        {"_lot": row_hash, "_heat": pmod(row_hash, lit(_SALT_BUCKETS))}
    )
    candidates_df = top_per_key(
        salted_df, [stratum_col, "_heat"], order_by, size, "_rank"
    )
    sampled_df = top_per_key(candidates_df, [stratum_col], order_by, size, "_rank")
    counts_df = df.groupBy(stratum_col).agg(F.count("*").alias(count))
    weight = col(count) / least(count, lit(size))
    return sampled_df.join(counts_df, stratum_col).select(
        *df.columns, count, weight.alias("weight")
    )
