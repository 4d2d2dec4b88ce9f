"""Filtering Parquet tables by file path and row index.

Positions are found by joining only the key columns. Encoded as bitmaps, they take one bit per
stored row, so they can be broadcast even when the keys are far too large, and the table's other
columns are not shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bitmap_construct_agg, expr, substring

from ordertrail.operators.joins import broadcast_if_small
from ordertrail.sources.scratch import ScratchFolder

_ROWS_PER_BITMAP = 4096

# Covers about 200 million rows. Larger inputs fall back to a shuffle join.
_MAX_BROADCAST_BITMAPS = 50_000


def with_position(df: DataFrame) -> DataFrame:
    """Add row position columns. ``df`` must be a direct file scan or empty."""
    has_files = bool(df.inputFiles())
    file_path, row_index = (
        ("_metadata.file_path", "_metadata.row_index") if has_files else ("''", "0L")
    )
    return df.selectExpr(
        "*",
        f"{file_path} AS _file",
        f"{row_index} DIV {_ROWS_PER_BITMAP} AS _stretch",
        f"int({row_index} % {_ROWS_PER_BITMAP}) AS _bit",
    )


def stage_position_bitmaps(
    df: DataFrame, scratch: ScratchFolder, *extra_cols: str
) -> DataFrame:
    """Stage bitmaps of the rows from ``with_position``. ``extra_cols`` must be constant per file."""
    bitmap = substring(bitmap_construct_agg("_bit"), 1, _ROWS_PER_BITMAP // 8)
    bitmaps_df = df.groupBy("_file", "_stretch", *extra_cols).agg(
        bitmap.alias("_bitmap")
    )
    return broadcast_if_small(scratch.stage(bitmaps_df), _MAX_BROADCAST_BITMAPS)


def filter_by_bitmaps(df: DataFrame, bitmaps_df: DataFrame, marked: bool) -> DataFrame:
    """Keep the rows set in ``stage_position_bitmaps`` output, or the rest if not ``marked``."""
    join_keys = ["_file", "_stretch"]
    byte_sql = "int(conv(hex(substring(_bitmap, int(_bit DIV 8) + 1, 1)), 16, 10))"
    is_bit_set = expr(f"getbit({byte_sql}, _bit % 8) <=> 1")
    joined_df = with_position(df).join(
        bitmaps_df.select(*join_keys, "_bitmap"), join_keys, "left"
    )
    return joined_df.filter(is_bit_set if marked else ~is_bit_set).select(*df.columns)
