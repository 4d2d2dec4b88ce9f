"""Struct sort keys that let ``min`` select a row with partial aggregation before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Suffix of the null indicator field that sorts a column's nulls last.
NULL_FLAG = "_missing"


def sort_key_struct(
    columns: Sequence[str], newest_first: str | None = None, undated_first: bool = False
) -> Column:
    """Build a struct of ``columns`` that sorts by each in order, ascending with nulls last.

    ``newest_first`` names a timestamp column to use as the leading sort key, in descending order.
    Null timestamps sort last, or first if ``undated_first`` is set.
    """
    fields = [f"`{name}` IS NULL AS `{name}{NULL_FLAG}`, `{name}`" for name in columns]
    if newest_first:
        null_check = "IS NOT NULL" if undated_first else "IS NULL"
        age = f"TIMESTAMP_NTZ '1970-01-01' - `{newest_first}`"
        fields.insert(0, f"`{newest_first}` {null_check} AS comes_later, {age} AS age")
    return expr(f"struct({', '.join(fields)})")
