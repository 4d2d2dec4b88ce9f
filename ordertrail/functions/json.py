"""Strict JSON parsing with Spark's built-in parser.

``from_json`` stops after the first value and ignores trailing content. To detect it, the input is
wrapped in a two-element array that ends with a sentinel. The parser reaches the sentinel without
an error only when the input is exactly one well-formed value.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    lit,
    map_contains_key,
    map_entries,
    regexp_replace,
    size,
    struct,
    substr,
    transform,
    when,
)

_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# Assumed never to occur in real data. Names the wrapper array and identifies its sentinel element.
_SENTINEL_KEY = "mark_5f0c1d7e9b3a4c62"
_SENTINEL_ITEM = f'{{"{_SENTINEL_KEY}":""}}'

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?\d[\d.eE+-]*+"


def _parse(
    text: Column, item_type: str, is_sentinel: Callable[[Column], Column]
) -> Column:
    """Parse ``text`` into ``[value, sentinel]``; null unless it is one value of ``item_type``."""
    wrapped = concat(lit(f'{{"{_SENTINEL_KEY}":['), text, lit(f",{_SENTINEL_ITEM}]}}"))
    parsed = from_json(
        wrapped, f"{_SENTINEL_KEY} array<{item_type}>, error string", _STRICT_OPTIONS
    )

    def get_items_if_valid(result: Column) -> Column:
        items = result[_SENTINEL_KEY]
        return when(
            result["error"].isNull() & (size(items) == 2) & is_sentinel(items[1]), items
        )

    # Bind the result to a lambda argument to avoid reparsing the JSON on every reference.
    return transform(array(parsed), get_items_if_valid)[0]


def is_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one strict JSON value of any type."""
    return _parse(text, "string", lambda item: item == _SENTINEL_ITEM).isNotNull()


def object_fields(text: Column, keys: Sequence[str]) -> Column:
    """Extract top-level ``keys`` into a struct of strings; null unless ``text`` is a JSON object.

    Strings are unescaped and other values become compact JSON. Duplicate keys use the last value.
    """
    fields = ", ".join(f"`{key}` string" for key in [*keys, _SENTINEL_KEY])
    return _parse(text, f"struct<{fields}>", lambda item: item[_SENTINEL_KEY] == "")[0]


def with_exact_numbers(fields: Column, text: Column, keys: Sequence[str]) -> Column:
    """Restore the original number formatting in the result of ``object_fields``.

    The parser normalizes 1.50 to 1.5 and -0 to 0. Only the rare inputs that may be affected are
    reparsed, with every number at any depth converted to a sentinel-wrapped string. The sentinels
    are then stripped from each field.
    """
    next_number_pattern = rf'\G((?:"{_STRING_BODY}"|[^"\d-]++)*+)({_NUMBER})'
    tagged = regexp_replace(
        text, next_number_pattern, f'$1"{_SENTINEL_KEY}$2{_SENTINEL_KEY}"'
    )

    def strip_sentinels(parsed: Column) -> Column:
        pattern = f'"?{_SENTINEL_KEY}({_NUMBER}){_SENTINEL_KEY}"?'
        names = [*keys, _SENTINEL_KEY]
        return struct(
            *(regexp_replace(parsed[key], pattern, "$1").alias(key) for key in names)
        )

    exact_fields = transform(array(object_fields(tagged, keys)), strip_sentinels)[0]
    needs_reparse = reduce(or_, (_may_be_reformatted(fields[key]) for key in keys))
    return when(needs_reparse, exact_fields).otherwise(fields)


def _may_be_reformatted(value: Column) -> Column:
    is_fraction = value.contains(".") & ~value.contains(":")
    is_nested = value.startswith("{") | value.startswith("[")
    return is_fraction | is_nested | (value == "0") | value.endswith('Infinity"')


def object_key_types(text: Column) -> Column:
    """Return the top-level ``key`` and ``type`` pairs; null unless ``text`` is a JSON object.

    Pairs are in input order, with one entry for each occurrence of a duplicate key.
    """
    # The parser returns the same value for "1" and 1, so prefix strings to distinguish them.
    tagged = regexp_replace(text, f'"({_STRING_BODY})"', '"s$1"')
    members = _parse(
        tagged, "map<string,string>", lambda item: map_contains_key(item, _SENTINEL_KEY)
    )[0]
    return transform(
        map_entries(members),
        lambda member: struct(
            substr(member["key"], lit(2)).alias("key"),
            _type_of(member["value"]).alias("type"),
        ),
    )


def _type_of(tagged_value: Column) -> Column:
    return (
        when(tagged_value.isNull(), "null")
        .when(tagged_value.startswith("s"), "string")
        .when(tagged_value.startswith("{"), "object")
        .when(tagged_value.startswith("["), "array")
        .when(tagged_value.isin("true", "false"), "boolean")
        .otherwise("number")
    )
