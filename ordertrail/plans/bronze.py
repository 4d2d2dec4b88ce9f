"""Ingestion of feed exports into bronze tables."""

from collections.abc import Mapping
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from ordertrail.errors import LoadMismatchError
from ordertrail.feeds import FEEDS, Feed
from ordertrail.functions.numbers import sum_or_zero
from ordertrail.functions.times import timestamp_lit
from ordertrail.operators.shape import union_by_name
from ordertrail.session import run_concurrently
from ordertrail.sources.exports import Exports
from ordertrail.sources.headers import normalize_headers
from ordertrail.sources.scratch import ScratchFolder
from ordertrail.sources.warehouse import BRONZE, QUARANTINE, TableId, Warehouse

BAD_RECORDS = (QUARANTINE, "bad_records")
REJECTED_FILES = (QUARANTINE, "rejected_files")


def get_load_timestamp() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def with_load_timestamp(df: DataFrame, loaded_at: datetime) -> DataFrame:
    """Add a constant ``loaded_at`` column."""
    return df.withColumn("loaded_at", timestamp_lit(loaded_at))


def build_landing_tables(
    exports: Exports, loaded_at: datetime, scratch: ScratchFolder
) -> dict[TableId, DataFrame]:
    """Build the bronze and quarantine tables for a set of exports, keyed by layer and table name.

    Each line is parsed once and staged in ``scratch``. Only bad records keep their raw text.
    """

    def stage_records(feed: Feed) -> DataFrame:
        bad_line_text = when(isnotnull("problem"), col("line_text"))
        return scratch.stage(
            exports.records(feed).withColumn("line_text", bad_line_text)
        )

    staged = run_concurrently(
        scratch.spark, (partial(stage_records, feed) for feed in FEEDS)
    )
    records_by_feed = dict(zip(FEEDS, staged))
    tables = {
        (BRONZE, feed.table): with_load_timestamp(
            df.filter(isnull("problem")).select(*feed.columns), loaded_at
        )
        for feed, df in records_by_feed.items()
    }
    tables[BAD_RECORDS] = union_by_name(
        df.filter(isnotnull("problem")).select(
            "file_path", lit(feed.name).alias("feed"), "line_no", "problem", "line_text"
        )
        for feed, df in records_by_feed.items()
    )
    tables[REJECTED_FILES] = exports.rejected
    return tables


def ingest_exports(
    folder: str, warehouse: Warehouse, loaded_at: datetime | None = None
) -> DataFrame:
    """Overwrite the bronze and quarantine tables from a folder of CSV exports.

    Returns one summary row per file with its source, bad and landed row counts.

    Raises:
        LoadMismatchError: A feed's source row count does not match bronze plus quarantine.
    """
    exports = Exports.from_folder(warehouse.spark, folder)
    with ScratchFolder(warehouse.spark, "records") as scratch:
        stored = warehouse.replace_all(
            build_landing_tables(exports, loaded_at or get_load_timestamp(), scratch)
        )
    summary = _summarize_files(exports.files, stored[BAD_RECORDS])
    expected_counts = summary.select("feed", col("landed_rows").alias("expected"))
    _reconcile_row_counts(
        expected_counts, {feed: stored[BRONZE, feed.table] for feed in FEEDS}
    )
    return summary


def ingest_tables(
    paths: Mapping[Feed, str], file_format: str, warehouse: Warehouse, **options: str
) -> None:
    """Overwrite bronze tables from files that Spark reads as one table per feed, such as JSON.

    Headers are normalized and columns cast to the declared types. Missing columns are null and
    unknown ones are dropped. There is no quarantine: a value that cannot be cast fails the job.
    """
    loaded_at = get_load_timestamp()
    sources = {}
    for feed, path in paths.items():
        df = normalize_headers(warehouse.spark.read.load(path, file_format, **options))
        sources[feed] = df.select(
            *(
                (col(name) if name in df.columns else lit(None))
                .cast(data_type)
                .alias(name)
                for name, data_type in feed.types.items()
            )
        )
    stored = warehouse.replace_all(
        {
            (BRONZE, feed.table): with_load_timestamp(df, loaded_at)
            for feed, df in sources.items()
        }
    )
    _reconcile_row_counts(
        _count_rows_by_feed(sources, "expected"), dict(zip(sources, stored.values()))
    )


def _summarize_files(files: DataFrame, bad_records: DataFrame) -> DataFrame:
    bad_counts = bad_records.groupBy("file_path").agg(
        *(
            count_if(col("problem") == kind).alias(kind)
            for kind in ("bad_shape", "bad_value")
        )
    )
    is_accepted = isnull("problem")
    bad_shape = zeroifnull("bad_shape")
    bad_value = zeroifnull("bad_value")
    landed_count = when(
        is_accepted, col("source_rows") - bad_shape - bad_value
    ).otherwise(0)
    return files.join(bad_counts, "file_path", "left").select(
        "file_path",
        "feed",
        is_accepted.alias("accepted"),
        "source_rows",
        bad_shape.alias("bad_shape_rows"),
        bad_value.alias("bad_value_rows"),
        landed_count.alias("landed_rows"),
    )


def _count_rows_by_feed(tables: Mapping[Feed, DataFrame], count_col: str) -> DataFrame:
    return union_by_name(
        df.agg(lit(feed.name).alias("feed"), count("*").alias(count_col))
        for feed, df in tables.items()
    )


def _reconcile_row_counts(
    expected_counts: DataFrame, stored: Mapping[Feed, DataFrame]
) -> None:
    mismatches = (
        union_by_name([expected_counts, _count_rows_by_feed(stored, "stored")])
        .groupBy("feed")
        .agg(
            sum_or_zero("expected").alias("expected"),
            sum_or_zero("stored").alias("stored"),
        )
        .filter("expected <> stored")
        .collect()
    )
    if mismatches:
        raise LoadMismatchError(
            "; ".join(
                f"{row.feed}: stored {row.stored} of {row.expected}"
                for row in mismatches
            )
        )
