"""CSV exports, laid out as ``FEED/NAME.csv``, whose columns may differ from file to file.

Files are read as splittable text, so large files are processed in parallel. Each file's header is
joined to its lines, and fields are mapped by name to the feed's declared schema.
"""

import re
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_position,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_replace,
    substr,
    substring_index,
    transform,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from ordertrail.feeds import FEEDS, FLAG, MONEY, TEXT, TIME, Feed
from ordertrail.functions.csv import INTEGER, parse_field, split_fields
from ordertrail.functions.numbers import sum_or_zero
from ordertrail.operators.joins import broadcast_if_small, lookup_join
from ordertrail.operators.shape import (
    alias_columns,
    union_by_name,
    with_columns_evaluated_once,
)
from ordertrail.sources.files import SharedPath
from ordertrail.sources.headers import normalize_column_names, check_column_name
from ordertrail.sources.scratch import ScratchFolder

# Candidate types for column type inference, narrowest first.
_INFERRED_TYPES = {"boolean": FLAG, "integer": INTEGER, "money": MONEY, "time": TIME}

_BYTE_ORDER_MARK = "\ufeff"
_COMPRESSED_NAME = r"(?i)\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"
_HIDDEN_NAME = re.compile(r"(^|/)[._]|\._COPYING_(/|$)")


def scan_text(reader: DataFrameReader | DataStreamReader, input_dir: str) -> DataFrame:
    """Recursively read all lines under a directory, with their file metadata and split offset."""
    text_reader = reader.format("text").schema("value string")
    return (
        text_reader.options(lineSep="\n", recursiveFileLookup=True)
        .load(input_dir)
        .select(
            col("_metadata.file_path").alias("uri"),
            col("_metadata.file_block_start").alias("split"),
            "_metadata.file_size",
            "value",
        )
    )


def number_lines(
    text_df: DataFrame, input_dir: str, scratch: ScratchFolder
) -> DataFrame:
    """Convert ``scan_text`` rows to a relative ``file_path``, ``line_no`` and ``line_text``.

    A line's number is its position in its split plus the line count of the file's earlier splits.
    Positions are materialized because two scans may split the files differently.

    Spark strips the byte order mark (BOM). It is restored when an uncompressed file is larger than
    its lines by the BOM's three bytes, or by two if the file has no trailing newline.
    """
    path = _relative_path(
        col("uri"), SharedPath(text_df.sparkSession, input_dir).absolute()
    )
    line = col("value")
    line_without_cr = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
    indexed_df = scratch.stage(
        text_df.select(
            path.alias("file_path"),
            "split",
            monotonically_increasing_id().alias("place"),
            line_without_cr.alias("line_text"),
            (octet_length(line) + 1).alias("line_bytes"),
            "file_size",
        )
    )
    split_keys = ["file_path", "split"]
    file_window = Window.partitionBy("file_path")
    cumulative_lines = F.sum("lines").over(file_window.orderBy("split"))
    unread_bytes = col("file_size") - F.sum("bytes").over(file_window)
    offsets_df = (
        indexed_df.groupBy(*split_keys, "file_size")
        .agg(
            count("*").alias("lines"),
            F.sum("line_bytes").alias("bytes"),
            F.max("place").alias("last_place"),
        )
        .select(
            *split_keys,
            (cumulative_lines - col("last_place")).alias("shift"),
            (unread_bytes.isin(2, 3) & ~col("file_path").rlike(_COMPRESSED_NAME)).alias(
                "marked"
            ),
        )
    )
    joined_df = indexed_df.join(
        broadcast_if_small(scratch.stage(offsets_df)), split_keys
    )
    return joined_df.withColumn("line_no", expr("place + shift")).selectExpr(
        "file_path",
        "line_no",
        f"if(marked AND line_no = 1, '{_BYTE_ORDER_MARK}' || line_text, line_text) AS line_text",
    )


def skipped_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the files that ``scan_text`` may skip, with the reason in ``problem``.

    Spark returns no rows for empty files and treats names starting with ``_`` or ``.`` as hidden.
    """
    skip_reasons = {
        path: "hidden_name" if size else "empty_file"
        for path, size in SharedPath(spark, input_dir).file_sizes().items()
        if not size or _HIDDEN_NAME.search(path)
    }
    columns = [
        pa.array(list(values), pa.string())
        for values in (skip_reasons, skip_reasons.values())
    ]
    return spark.createDataFrame(pa.table(columns, ["file_path", "problem"]))


def _relative_path(uri: Column, root: str) -> Column:
    encoded_path = regexp_replace(uri, "^[^/]*(//[^/]*)?", "")
    path = url_decode(F.replace(encoded_path, lit("+"), lit("%2B")))
    return substr(path, lit(len(root.rstrip("/")) + 2))


def _with_header_names(headers_df: DataFrame) -> DataFrame:
    """Add ``raw_names`` and normalized ``names``, both null for an empty or malformed header."""
    line = col("line_text")
    split_df = with_columns_evaluated_once(
        headers_df, {"raw_names": when(line != "", split_fields(line))}
    )
    return with_columns_evaluated_once(
        split_df, {"names": normalize_column_names(col("raw_names"))}
    )


def parse_header_fields(lines_df: DataFrame) -> DataFrame:
    """Return each file's header fields with their normalized names and any validation errors."""
    fields_df = _with_header_names(lines_df.filter("line_no = 1")).select(
        "*", posexplode("names").alias("index", "column_name")
    )
    return fields_df.select(
        "file_path",
        (col("index") + 1).alias("field_no"),
        get("raw_names", col("index")).alias("raw_name"),
        "column_name",
        check_column_name(col("column_name"), col("names")).alias("problem"),
    )


def _describe_files(lines_df: DataFrame) -> DataFrame:
    row_counts_df = lines_df.groupBy("file_path").agg(
        count_if(_is_record()).alias("source_rows")
    )
    files_df = row_counts_df.join(lines_df.filter("line_no = 1"), "file_path", "left")
    feed_name, names = _feed_name(), col("names")
    rejection_reason = (
        when(~feed_name.isin([feed.name for feed in FEEDS]), "unknown_feed")
        .when(names.isNull(), "unreadable_header")
        .when(array_contains(names, ""), "empty_column_name")
        .when(F.size(array_distinct(names)) < F.size(names), "clashing_column_names")
    )
    return _with_header_names(files_df).select(
        "file_path",
        feed_name.alias("feed"),
        rejection_reason.alias("problem"),
        col("line_text").alias("header"),
        "names",
        "source_rows",
    )


def _feed_name() -> Column:
    return substring_index("file_path", "/", 1)


def _is_record() -> Column:
    return (col("line_no") > 1) & (col("line_text") != "")


def _split_records(lines_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Split the given files' records into ``fields``, which is null for malformed records."""
    records_df = lookup_join(
        lines_df.filter(_is_record()),
        broadcast_if_small(files_df),
        ["file_path"],
        "inner",
    )
    split_df = with_columns_evaluated_once(
        records_df, {"fields": split_fields(col("line_text"))}
    )
    return split_df.withColumn(
        "fields", expr("if(size(fields) = size(names), fields, NULL)")
    )


@dataclass(frozen=True)
class Exports:
    """A set of export files.

    Attributes:
        lines: ``file_path``, ``line_no`` and ``line_text`` of every line.
        files: One row per file, with its feed, header, normalized column names, record count, and
            rejection reason (``problem``), if any.
    """

    lines: DataFrame
    files: DataFrame

    @classmethod
    def from_lines(
        cls, lines_df: DataFrame, scratch: ScratchFolder | None = None
    ) -> "Exports":
        scratch = scratch or ScratchFolder(lines_df.sparkSession, "exports")
        return cls(lines_df, scratch.stage(_describe_files(lines_df)))

    @classmethod
    def from_folder(cls, spark: SparkSession, input_dir: str) -> "Exports":
        scratch = ScratchFolder(spark, "exports")
        lines_df = number_lines(scan_text(spark.read, input_dir), input_dir, scratch)
        return cls.from_lines(lines_df, scratch).rejecting(
            skipped_files(spark, input_dir)
        )

    def rejecting(self, skipped_df: DataFrame) -> "Exports":
        """Return a copy that also rejects any ``skipped_files`` from which no lines were read."""
        unread_df = skipped_df.join(self.files, "file_path", "left_anti").withColumns(
            {"feed": _feed_name(), "source_rows": lit(0)}
        )
        return replace(self, files=union_by_name([self.files, unread_df]))

    @property
    def accepted(self) -> DataFrame:
        return self.files.filter(isnull("problem")).select("file_path", "feed", "names")

    @property
    def rejected(self) -> DataFrame:
        return self.files.filter(isnotnull("problem")).drop("names")

    def records(self, feed: Feed) -> DataFrame:
        """Parse a feed's accepted files into typed records.

        Invalid records have ``problem`` set and null values.
        """
        field_indices = transform(
            lit(feed.columns),
            lambda name: array_position("names", name).cast("int") - 1,
        )
        files_df = self.accepted.filter(col("feed") == feed.name).withColumn(
            "places", field_indices
        )
        lines_df = self.lines.filter(col("file_path").startswith(feed.name))
        field_exprs = (
            f"nullif(get(fields, places[{index}]), '') AS {name}"
            for index, name in enumerate(feed.columns)
        )
        raw_df = _split_records(lines_df, files_df).selectExpr("*", *field_exprs)
        cast_types = {
            name: dtype for name, dtype in feed.types.items() if dtype != TEXT
        }
        parsed_df = with_columns_evaluated_once(
            raw_df,
            {
                f"read_{name}": parse_field(col(name), dtype)
                for name, dtype in cast_types.items()
            },
        )
        parse_failed = " OR ".join(
            f"{name} IS NOT NULL AND read_{name} IS NULL" for name in cast_types
        )
        rejection_reason = when(isnull("fields"), "bad_shape").when(
            expr(parse_failed), "bad_value"
        )
        source_columns = {
            name: f"read_{name}" if name in cast_types else name
            for name in feed.columns
        }
        return parsed_df.withColumn("problem", rejection_reason).selectExpr(
            "file_path",
            "line_no",
            "problem",
            *(
                f"if(problem IS NULL, {source}, NULL) AS {name}"
                for name, source in source_columns.items()
            ),
            "line_text",
        )

    def inferred_types(self) -> DataFrame:
        """Count parseable values per feed, column and type, and infer the first type all match."""
        values_df = _split_records(self.lines, self.accepted).select(
            "feed", inline(arrays_zip("names", "fields")).alias("column_name", "value")
        )
        headers_df = self.accepted.select(
            "feed", explode("names").alias("column_name"), lit(1).alias("files")
        )
        parseable_counts = {
            f"{name}_values": count(parse_field(col("value"), dtype))
            for name, dtype in _INFERRED_TYPES.items()
        }
        counts_df = (
            union_by_name([values_df.filter(col("value") != ""), headers_df])
            .groupBy("feed", "column_name")
            .agg(
                sum_or_zero("files").alias("files"),
                count("value").alias("filled"),
                *alias_columns(parseable_counts),
            )
        )
        matching_types = (
            when(expr(f"filled > 0 AND {name}_values = filled"), name)
            for name in _INFERRED_TYPES
        )
        return counts_df.withColumn(
            "inferred_type", coalesce(*matching_types, lit("text"))
        )
