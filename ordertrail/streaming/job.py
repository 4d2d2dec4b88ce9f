"""Base classes and shared source, checkpoint and trigger setup for streaming jobs."""

from abc import ABC, abstractmethod
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from ordertrail.feeds import Feed
from ordertrail.operators.shape import create_empty_df
from ordertrail.policy import DEFAULT_POLICY, CampaignPolicy
from ordertrail.sources.files import SharedPath
from ordertrail.sources.incremental import Batch, UpsertTable


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader that scans a folder recursively and reads each new file once."""
    # By default, Spark skips files more than a week older than the newest file it has seen.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_feed(
    spark: SparkSession, feed: Feed, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder using the feed's bronze schema."""
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(feed.bronze_schema)
        .parquet(folder)
    )


def start_writer(
    writer: DataStreamWriter, checkpoint_path: str, every: timedelta | None
) -> StreamingQuery:
    """Start a query with trigger interval ``every``, or with ``availableNow`` if it is None."""
    if every is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{every.total_seconds()} seconds")
    return writer.option("checkpointLocation", checkpoint_path).start()


def micro_batch(batch_id: int) -> Batch:
    """Return the identifier used to write a micro-batch idempotently.

    Spark replays an uncommitted micro-batch with the same batch id and rows.
    """
    return Batch("stream", batch_id)


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and output in one folder.

    Restarting with the same folder resumes from the checkpoint. Rows are validated on arrival,
    so changing the policy requires a new folder.
    """

    #: Input feeds, in the order that ``start`` expects their streams.
    feeds: tuple[Feed, ...]

    def __init__(
        self, spark: SparkSession, folder: str, policy: CampaignPolicy = DEFAULT_POLICY
    ):
        self.spark = spark
        self.folder = folder
        self.output = f"{folder}/output"
        self.policy = policy

    def start(
        self, *streams: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start the job with one input stream per feed."""
        return start_writer(
            self.sink(self.rows(*streams)), f"{self.folder}/checkpoint", every
        )

    def follow(
        self,
        *folders: str,
        every: timedelta | None = None,
        files_per_batch: int | None = None,
    ) -> None:
        """Process new files from one folder per feed. If ``every`` is set, keep polling."""
        streams = (
            read_feed(self.spark, feed, folder, files_per_batch)
            for feed, folder in zip(self.feeds, folders, strict=True)
        )
        self.start(*streams, every=every).awaitTermination()

    @cached_property
    def schema(self) -> StructType:
        """Schema of the DataFrame returned by ``rows``."""
        return self.rows(
            *(create_empty_df(self.spark, feed.bronze_schema) for feed in self.feeds)
        ).schema

    @abstractmethod
    def rows(self, *streams: DataFrame) -> DataFrame:
        """Transform the input streams into the rows passed to the sink."""

    @abstractmethod
    def sink(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer for ``df`` with exactly-once semantics."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current output."""


class AppendJob(StreamJob):
    """Appends rows using Spark's file sink, whose metadata log excludes uncommitted batches."""

    def sink(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.format("parquet").option("path", self.output)

    def read(self) -> DataFrame:
        if not SharedPath(self.spark, self.output).exists():
            return create_empty_df(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.output)
            .select(*self.schema.names)
        )


class MergeJob(StreamJob):
    """Processes micro-batches with ``foreachBatch``. ``merge`` must be idempotent."""

    @abstractmethod
    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch, unless it has already been applied."""

    def sink(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.foreachBatch(self.merge)


class UpsertJob(MergeJob):
    """Upserts rows into a keyed table.

    These jobs accept arbitrarily late data, so a watermark cannot bound a state store. The target
    table is their only state, and each micro-batch is reduced by key before it is merged.
    """

    @abstractmethod
    def combine(self, df: DataFrame) -> DataFrame:
        """Reduce to one row per key. The reduction must be commutative and associative."""

    @cached_property
    def table(self) -> UpsertTable:
        return UpsertTable(self.spark, self.output, self.schema, self.combine)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(micro_batch(batch_id), batch_df)

    def read(self) -> DataFrame:
        return self.table.read()
