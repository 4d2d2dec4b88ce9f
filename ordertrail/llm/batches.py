"""Apply Python functions to a column in Arrow batches of bounded size."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays are many times larger than the input, so slice Spark's batches to this size.
SLICE_BYTES = 1 << 20


def bounded_ranges(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totaling at most ``max_size``; an oversized item gets its own."""
    cumulative_sizes = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        limit = cumulative_sizes[start] - sizes[start] + max_size
        stop = max(start + 1, int(np.searchsorted(cumulative_sizes, limit, "right")))
        yield slice(start, stop)
        start = stop


def slice_by_size(values: pa.Array, max_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices bounded by ``max_size``, in bytes for strings or elements for lists."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return bounded_ranges(length_fn(values).fill_null(0).to_numpy(), max_size)


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def to_python_strings(texts: pa.Array) -> list[str]:
    """Decode to Python strings, replacing nulls with ``""`` and invalid UTF-8 with U+FFFD."""
    return [
        (raw or b"").decode(errors="replace")
        for raw in texts.cast(pa.binary()).to_pylist()
    ]


def map_column(
    df: DataFrame, column: str, func: Callable[[pa.Array], Sequence], output_ddl: str
) -> DataFrame:
    """Replace ``column`` with the columns that ``func`` computes from it, one row per input row.

    ``func`` receives a slice of the column and returns one array or list for each field of the
    schema ``output_ddl``.
    """
    new_fields = StructType.fromDDL(output_ddl)
    types = to_arrow_schema(new_fields).types
    schema = StructType(df.drop(column).schema.fields + new_fields.fields)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in map(batch.__getitem__, slice_by_size(batch[column])):
                outputs = map(pa.array, func(chunk[column]), types)
                yield pa.record_batch(
                    [*chunk.drop_columns(column).columns, *outputs], schema.names
                )

    return df.mapInArrow(map_batches, schema)
