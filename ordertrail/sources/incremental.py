"""Incremental Parquet tables with atomic, idempotent batch commits.

Data directories are immutable. A small commit file lists the table's directories and the batches
applied so far, and is published only after those directories are fully written. A job that fails
midway therefore leaves the previous version intact. Each table supports a single writer.
"""

import json
import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass, field
from functools import partial
from itertools import compress
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordertrail.operators.shape import create_empty_df, union_by_name
from ordertrail.session import run_concurrently
from ordertrail.sources.files import FEED_CODEC, SharedPath

log = logging.getLogger(__name__)


class Batch(NamedTuple):
    """Identifies a batch by its source and either an increasing number or its load names."""

    source: str
    number: int = 0
    loads: frozenset[str] = frozenset()


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    applied: dict[str, int] = field(default_factory=dict)
    parts: dict[str, str] = field(default_factory=dict)
    loads: list[str] = field(default_factory=list)


class IncrementalTable:
    """A table made of named partitions, where each batch replaces a subset of them."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.root = SharedPath(spark, path)
        self.schema = schema
        self._known: _Commit | None = None

    def loads(self) -> set[str]:
        """Return the names of all committed loads."""
        return set(self._current().loads)

    def holds(self, batch: Batch) -> bool:
        last_applied = self._current().applied.get(batch.source)
        return (
            last_applied is not None
            and batch.number <= last_applied
            and batch.loads <= self.loads()
        )

    def folders(self) -> dict[str, str]:
        """Return the current data directory of each partition."""
        return {
            name: f"{self.root}/{data_dir}"
            for name, data_dir in self._current().parts.items()
        }

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the given partitions, or all of them by default."""
        data_dirs = self.folders()
        selected = (
            data_dirs
            if partitions is None
            else [name for name in partitions if name in data_dirs]
        )
        if not selected:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(data_dirs[name] for name in selected)
        )

    def add_part(
        self, batch: Batch, partition: str, df: DataFrame, drop: Iterable[str]
    ) -> None:
        """Commit ``df`` as a new partition, replacing the partitions in ``drop``."""
        data_dir = self._new_folder()
        df.write.parquet(f"{self.root}/{data_dir}", compression=FEED_CODEC)
        self._commit(batch, {partition: data_dir}, drop)

    def replace_parts(
        self, batch: Batch, partitions: Mapping[str, DataFrame], partition_by: str
    ) -> None:
        """Overwrite ``partitions``, using ``COLUMN=VALUE`` directories and dropping empty ones.

        Each partition is written separately, which avoids both a shuffle and a sort.
        """
        version_dir = self._new_folder()
        data_dirs = {
            name: f"{version_dir}/{partition_by}={name}" for name in partitions
        }

        def write_partition(name: str) -> bool:
            path = f"{self.root}/{data_dirs[name]}"
            partitions[name].write.parquet(path, compression=FEED_CODEC)
            return not self.spark.read.schema(self.schema).parquet(path).isEmpty()

        has_rows = run_concurrently(
            self.spark, (partial(write_partition, name) for name in partitions)
        )
        self._commit(batch, dict(compress(data_dirs.items(), has_rows)), partitions)

    def obsolete_folders(self) -> list[str]:
        """List unreferenced directories, which can be deleted once all their readers finish."""
        current = self._current()
        referenced_dirs = {
            data_dir.split("/")[1] for data_dir in current.parts.values()
        }
        return [
            f"{self.root}/data/{name}"
            for name in (self.root / "data").names()
            if name not in referenced_dirs
            and int(name.split("-")[0]) <= current.version
        ]

    def _new_folder(self) -> str:
        return f"data/{self._current().version + 1:010d}-{uuid4().hex[:8]}"

    def _commit_file(self, version: int) -> SharedPath:
        return self.root / f"commits/{version:010d}.json"

    def _current(self) -> _Commit:
        if self._known is None or self._commit_file(self._known.version + 1).exists():
            commits_dir = self.root / "commits"
            names = [name for name in commits_dir.names() if name.endswith(".json")]
            self._known = _Commit(
                **json.loads((commits_dir / names[-1]).read_text()) if names else {}
            )
        return self._known

    def _commit(
        self, batch: Batch, added: dict[str, str], dropped: Iterable[str]
    ) -> None:
        current, dropped = self._current(), set(dropped)
        retained = {
            name: data_dir
            for name, data_dir in current.parts.items()
            if name not in dropped
        }
        applied = current.applied | {batch.source: batch.number}
        loads = sorted(batch.loads.union(current.loads))
        commit = _Commit(current.version + 1, applied, retained | added, loads)
        self._commit_file(commit.version).publish_text(json.dumps(asdict(commit)))
        self._known = commit
        log.info(
            "Committed %s to %s as version %d", batch.source, self.root, commit.version
        )


class UpsertTable:
    """A keyed table in which each batch inserts new keys and updates existing ones.

    ``combine`` reduces rows with the table's schema to one per key. It must be associative and
    commutative, like min, max and sum.

    Rewriting the whole table for every batch would make small batches as expensive as the initial
    load. Instead, a batch is compacted with the newest partitions while their batch counts are
    comparable, so each row is rewritten a logarithmic number of times. The few remaining
    partitions are merged on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        combine: Callable[[DataFrame], DataFrame],
    ):
        self.storage = IncrementalTable(spark, path, schema)
        self.combine = combine

    def upsert(self, batch: Batch, df: DataFrame) -> None:
        """Merge ``df`` into the table, unless the batch has already been committed."""
        if self.storage.holds(batch):
            return
        # Each partition is named after its batch count, which decreases from oldest to newest.
        to_compact, batch_count = [], 1
        for partition in reversed(self.storage.folders()):
            if int(partition) > 2 * batch_count:
                break
            to_compact.append(partition)
            batch_count += int(partition)
        merged_df = self.combine(union_by_name([self.storage.read(to_compact), df]))
        self.storage.add_part(batch, str(batch_count), merged_df, drop=to_compact)

    def read(self) -> DataFrame:
        """Return one row per key, merging across partitions if needed."""
        df = self.storage.read()
        return self.combine(df) if len(self.storage.folders()) > 1 else df


def create_append_only_table(
    spark: SparkSession, path: str, schema: StructType
) -> UpsertTable:
    """Create a table without a key, where every upsert appends all of its rows."""
    return UpsertTable(spark, path, schema, combine=lambda df: df)
