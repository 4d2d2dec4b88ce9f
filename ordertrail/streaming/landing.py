"""Streaming ingestion of CSV exports."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ordertrail.feeds import FEEDS
from ordertrail.functions.numbers import sum_or_zero
from ordertrail.operators.shape import create_empty_df, union_by_name
from ordertrail.plans.bronze import (
    BAD_RECORDS,
    build_landing_tables,
    get_load_timestamp,
)
from ordertrail.session import run_concurrently
from ordertrail.sources.exports import Exports, number_lines, scan_text, skipped_files
from ordertrail.sources.scratch import ScratchFolder
from ordertrail.sources.warehouse import BRONZE, Warehouse
from ordertrail.streaming.job import create_file_stream_reader, start_writer

SEEN_FILES = (BRONZE, "export_files")

_COUNTS = ("files", "rejected_files", "landed_rows", "bad_rows")


class ExportLanding:
    """Ingests each new file in a folder into the bronze and quarantine tables exactly once.

    Files must appear atomically, for example through a move. Validation is identical to
    ``ingest_exports``. Do not use both on one warehouse, since that job overwrites the tables.
    """

    def __init__(self, folder: str, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.folder = folder
        self.warehouse = warehouse

    def start(
        self, every: timedelta | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start ingestion, resuming from the checkpoint if one exists."""
        reader = create_file_stream_reader(self.spark, files_per_batch)
        writer = scan_text(reader, self.folder).writeStream.foreachBatch(self.land)
        return start_writer(
            writer, f"{self.warehouse.root}/_checkpoints/landing", every
        )

    def land(self, batch_df: DataFrame, batch_id: int) -> None:
        """Ingest a micro-batch of complete files and quarantine any new empty or hidden files."""
        with ScratchFolder(self.spark, "landing") as scratch:
            exports = Exports.from_lines(
                number_lines(batch_df, self.folder, scratch), scratch
            )
            exports = exports.rejecting(self._newly_skipped(scratch))
            tables = build_landing_tables(exports, get_load_timestamp(), scratch)
            run_concurrently(
                self.spark,
                (
                    partial(self.warehouse.append, *target, df, batch_id)
                    for target, df in tables.items()
                ),
            )
            self.warehouse.append(*SEEN_FILES, exports.files, batch_id)

    def _newly_skipped(self, scratch: ScratchFolder) -> DataFrame:
        skipped = skipped_files(self.spark, self.folder)
        if skipped.isEmpty() or SEEN_FILES[1] not in self.warehouse.tables(BRONZE):
            return skipped
        processed_files = self.warehouse.read(*SEEN_FILES)
        return scratch.stage(skipped.join(processed_files, "file_path", "left_anti"))

    def read(self) -> DataFrame:
        """Count files, rejected files, ingested rows and bad rows for each feed received so far."""
        if SEEN_FILES[1] not in self.warehouse.tables(BRONZE):
            schema_ddl = ", ".join(
                ["feed string", *(f"{name} long" for name in _COUNTS)]
            )
            return create_empty_df(self.spark, StructType.fromDDL(schema_ddl))
        files = self.warehouse.read(*SEEN_FILES).selectExpr(
            "feed", "1 AS files", "int(problem IS NOT NULL) AS rejected_files"
        )
        bad_rows = self.warehouse.read(*BAD_RECORDS).selectExpr("feed", "1 AS bad_rows")
        ingested_dfs = (
            self.warehouse.read(BRONZE, feed.table).select(
                lit(feed.name).alias("feed"), lit(1).alias("landed_rows")
            )
            for feed in FEEDS
        )
        metrics = union_by_name([files, bad_rows, *ingested_dfs])
        return metrics.groupBy("feed").agg(
            *(sum_or_zero(name).alias(name) for name in _COUNTS)
        )
