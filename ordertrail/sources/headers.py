"""Normalization of human-readable column headers to ASCII snake_case names."""

import re
import unicodedata
from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_remove, size, udf, when

from ordertrail.errors import SchemaError


def _normalizer() -> Callable[[list[str] | None], list[str] | None]:
    # Nested functions are pickled by value, so executors do not need this package installed.
    def normalize_names(headers):
        if headers is None:
            return None
        decomposed = (unicodedata.normalize("NFKD", header) for header in headers)
        ascii_headers = (
            "".join(filter(str.isascii, text)).lower() for text in decomposed
        )
        return ["_".join(re.findall("[a-z0-9]+", text)) for text in ascii_headers]

    return normalize_names


def normalize_column_names(headers: Column) -> Column:
    """Normalize each header in an array: ``Região`` becomes ``regiao``.

    Spark has no Unicode decomposition, so this uses a Python UDF, run on one row per file.
    """
    return udf(_normalizer(), "array<string>", useArrow=True)(headers)


def check_column_name(name: Column, header_names: Column) -> Column:
    """Return ``empty`` for an empty name, ``clash`` for a duplicate in its header, else null."""
    occurrences = size(header_names) - size(array_remove(header_names, name))
    return when(name == "", "empty").when(occurrences > 1, "clash")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Normalize all column names; raise ``SchemaError`` if any result is empty or duplicated."""
    names = _normalizer()(df.columns)
    name_counts = Counter(names)
    invalid_headers = [
        raw for raw, name in zip(df.columns, names) if not name or name_counts[name] > 1
    ]
    if invalid_headers:
        raise SchemaError(
            f"these headers give empty or clashing names: {invalid_headers}"
        )
    return df.toDF(*names)
