"""Warehouse storage, with one directory per layer and one Parquet directory per table."""

import json
from collections.abc import Iterable, Mapping
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ordertrail.errors import DataError
from ordertrail.session import run_concurrently
from ordertrail.sources.buckets import BUCKET_COLUMN, Bucketed
from ordertrail.sources.files import FEED_CODEC, SharedPath
from ordertrail.sources.scratch import ScratchFolder

BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"
QUARANTINE = "quarantine"
LAYERS = (BRONZE, SILVER, GOLD, QUARANTINE)

# A table's layer and name.
TableId = tuple[str, str]

_COMPLETION_MARKER_DIR = "_complete"
_SPARE = "_spare"
_BATCH_COLUMN = "load_batch"


class Warehouse:
    """Tables under ``root/LAYER/NAME``, each with a completion marker identifying its build."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = SharedPath(spark, root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty temporary warehouse that is deleted when the application exits."""
        return cls(spark, str(ScratchFolder(spark, "warehouse")))

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def ensure_layer(self, layer: str) -> None:
        """Create a layer's directory if it is missing."""
        (self.root / layer).make_folder()

    def tables(self, layer: str) -> list[str]:
        return [
            name
            for name in (self.root / layer).names()
            if not name.startswith(("_", "."))
        ]

    def read(self, layer: str, name: str) -> DataFrame:
        """Read a table. Raises ``DataError`` if it is missing or an overwrite was interrupted."""
        marker = self._record(layer, name)
        if name not in self.tables(layer) or marker.exists() and not marker.read_text():
            raise DataError(f"{layer}.{name} is missing or incomplete")
        return self.spark.read.parquet(self.path(layer, name)).drop(
            _BATCH_COLUMN, BUCKET_COLUMN
        )

    def read_bucketed(self, layer: str, name: str, key: str) -> Bucketed:
        """Read a table, preserving its bucketing. Raises the same errors as ``read``."""
        self.read(layer, name)
        return Bucketed.read(self.root / f"{layer}/{name}", key)

    def read_together(self, layer: str, names: Iterable[str]) -> dict[str, DataFrame]:
        """Read tables from a single build. Raises ``DataError`` if their builds differ."""
        tables = {name: self.read(layer, name) for name in names}
        markers = (self._record(layer, name) for name in tables)
        if len({marker.read_text() for marker in markers if marker.exists()}) > 1:
            raise DataError(f"the {layer} layer is half-built; run its refresh again")
        return tables

    def append(self, layer: str, name: str, rows: DataFrame, batch: int) -> None:
        """Append a numbered batch to a table, unless it has already been written.

        Rows are written to a hidden staging directory and then renamed into place, so an
        interrupted batch adds nothing.
        """
        if self._record(layer, name).exists():
            raise DataError(
                f"{layer}.{name} is replaced as a whole and cannot be appended to"
            )
        table_dir = self.root / f"{layer}/{name}"
        batch_dir = table_dir / f"{_BATCH_COLUMN}={batch}"
        staging_dir = table_dir / f"_draft-{uuid4().hex}"
        if not batch_dir.exists():
            rows.write.parquet(str(staging_dir))
            staging_dir.rename(batch_dir)

    def replace(
        self, layer: str, name: str, rows: DataFrame | Bucketed, build: str = ""
    ) -> DataFrame:
        """Overwrite a table and read it back.

        Rows are staged first, so a failed write leaves the table intact. The completion marker is
        empty only while the directories are swapped. The old files appear in ``obsolete_folders``.
        """
        self.ensure_layer(layer)
        table_dir = self.root / f"{layer}/{name}"
        marker = self._record(layer, name)
        swap_dir = self.root / f"{layer}/{_SPARE}"
        staging_dir = swap_dir / f"{name}-{uuid4().hex}"
        if isinstance(rows, Bucketed):
            rows.write(staging_dir)
            schema = rows.rows.drop(BUCKET_COLUMN).schema
        else:
            rows.write.parquet(str(staging_dir), compression=FEED_CODEC)
            schema = rows.schema
        marker.write_text("")
        if table_dir.exists():
            table_dir.rename(swap_dir / f"{name}-{uuid4().hex}")
        staging_dir.rename(table_dir)
        marker.write_text(_serialize_completion_marker(build))
        return self.spark.read.schema(schema).parquet(self.path(layer, name))

    def replace_all(
        self, tables: Mapping[TableId, DataFrame]
    ) -> dict[TableId, DataFrame]:
        """Overwrite independent tables concurrently."""
        writes = (
            partial(self.replace, *table_id, df) for table_id, df in tables.items()
        )
        return dict(zip(tables, run_concurrently(self.spark, writes)))

    def is_complete(self, layer: str, name: str, build: str) -> bool:
        """Return whether the given build finished writing this table and the table still exists."""
        marker = self._record(layer, name)
        return (
            marker.exists()
            and marker.read_text() == _serialize_completion_marker(build)
            and (self.root / f"{layer}/{name}").exists()
        )

    def obsolete_folders(self) -> list[str]:
        """List replaced tables and failed writes for a retention job to delete when no job runs."""
        swap_dirs = (self.root / f"{layer}/{_SPARE}" for layer in LAYERS)
        return [
            f"{swap_dir}/{name}" for swap_dir in swap_dirs for name in swap_dir.names()
        ]

    def register(self) -> None:
        """Register every table as a Spark SQL view named ``LAYER.NAME``."""
        for layer in LAYERS:
            for name in self.tables(layer):
                source = f"parquet.`{self.path(layer, name)}`"
                is_bucketed = BUCKET_COLUMN in self.spark.table(source).columns
                projection = f"* EXCEPT ({BUCKET_COLUMN})" if is_bucketed else "*"
                self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{layer}`")
                self.spark.sql(
                    f"CREATE OR REPLACE VIEW `{layer}`.`{name}` AS SELECT {projection} FROM {source}"
                )

    def _record(self, layer: str, name: str) -> SharedPath:
        return self.root / f"{layer}/{_COMPLETION_MARKER_DIR}/{name}.json"


def _serialize_completion_marker(build: str) -> str:
    return json.dumps({"build": build})
