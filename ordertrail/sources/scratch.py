"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table truncates lineage, survives executor loss, and allows column pruning on read.
"""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ordertrail.session import is_local_mode
from ordertrail.sources.files import SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local_mode(spark):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ordertrail-"))
    return sc.getCheckpointDir()


class ScratchFolder(SharedPath):
    """A uniquely named temporary directory, deleted when its ``with`` block or the JVM exits."""

    def __init__(self, spark: SparkSession, label: str, codec: str | None = None):
        super().__init__(
            spark, f"{get_checkpoint_root(spark)}/ordertrail-{label}-{uuid4().hex}"
        )
        self._codec = codec
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def __enter__(self) -> "ScratchFolder":
        return self

    def __exit__(self, *exc_info) -> None:
        self.remove()

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)

    def stage(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Write ``df`` to this directory as Parquet and read it back."""
        path = f"{self.location}/{uuid4().hex}"
        df.write.parquet(path, partitionBy=partition_by, compression=self._codec)
        return self.spark.read.schema(df.schema).parquet(path)


class RollingCheckpoint:
    """Checkpoints a series of DataFrames, each derived from the last, keeping only the latest."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark, self._label = spark, label
        self._latest: ScratchFolder | None = None

    def stage(self, df: DataFrame) -> DataFrame:
        scratch = ScratchFolder(self._spark, self._label)
        staged_df = scratch.stage(df)
        if self._latest is not None:
            self._latest.remove()
        self._latest = scratch
        return staged_df


def stage(df: DataFrame, label: str) -> DataFrame:
    """Eagerly materialize ``df`` for the lifetime of the application and return the result."""
    return ScratchFolder(df.sparkSession, label).stage(df)
