"""Write WARC files and read them in parallel splits with verified record boundaries.

A split's first record cannot be identified in isolation, because a payload may contain bytes that
look like a record or an entire archive. Each task therefore first emits every candidate offset in
its split along with its successor. Valid records are the candidates reachable from offset 0, which
pointer jumping resolves in O(log n) iterations for a file with n splits. Records are then read in
a second pass.

Tasks open files through Arrow, so the files must be on a file system that Arrow supports.
"""

import math
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, replace, sequence, url_decode
from pyspark.sql.pandas.types import from_arrow_schema

from ordertrail.llm.warc_files import Split, write_files
from ordertrail.operators.joins import lookup_join
from ordertrail.sources.scratch import ScratchFolder, stage

FILE_BYTES = 1 << 30
SPLIT_BYTES = 4 << 20

_TASK_BYTES = 128 << 20
_FILE_SCHEMA = pa.schema({"path": pa.string(), "size": pa.int64()})
_CANDIDATE_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "successor": pa.int64(),
        "exit": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "block": pa.binary(),
    }
)


def write_records(
    records: DataFrame,
    folder: str,
    gzip_level: int | None = 1,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write the binary ``record`` column to WARC files in a new folder and return the manifest.

    Each task attempt writes its own files. Spark commits the manifest, so it lists only the files
    from one successful attempt per task and excludes orphaned files from lost executors.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw_records = (
            record.as_py() for batch in batches for record in batch["record"]
        )
        yield _to_record_batch(
            list(write_files(raw_records, f"{folder}/files", file_bytes, gzip_level)),
            _FILE_SCHEMA,
        )

    manifest = records.select("record").mapInArrow(
        write_partition, from_arrow_schema(_FILE_SCHEMA)
    )
    manifest.write.parquet(f"{folder}/manifest")
    return read_manifest(records.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` and ``size`` of each file that ``write_records`` wrote to ``folder``."""
    return spark.read.parquet(f"{folder}/manifest")


def list_files(spark: SparkSession, pattern: str) -> DataFrame:
    """List the ``path`` and ``size`` of each file in a folder or glob, for external archives."""
    path = url_decode(replace("path", lit("+"), lit("%2B")))
    files = spark.read.format("binaryFile").load(pattern)
    return files.select(path.alias("path"), col("length").alias("size"))


def read_records(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read each record's ``path``, ``offset``, ``headers`` (with lowercase keys) and ``block``.

    For a truncated or corrupt file, a final row with null headers and block marks the bad offset.
    The rest of the file is skipped because its record boundaries cannot be verified.
    """
    starts = sequence(lit(0).cast("long"), col("size") - 1, lit(split_bytes))
    splits = (
        files.where("size > 0")
        .select("path", explode(starts).alias("offset"))
        .distinct()
    )
    total_size, max_size = (
        size or 1 for size in files.agg(F.sum("size"), F.max("size")).first()
    )
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, math.ceil(total_size / _TASK_BYTES))
    with ScratchFolder(files.sparkSession, "boundaries") as scratch:
        candidates = splits.repartition(n_partitions).mapInArrow(
            partial(_find_candidates, split_bytes), from_arrow_schema(_CANDIDATE_SCHEMA)
        )
        n_rounds = (math.ceil(max_size / split_bytes) - 1).bit_length()
        first_records = _resolve_split_starts(
            scratch.stage(candidates), n_rounds, scratch
        )
        exit_offsets = first_records.select("path", "exit").dropna()
        entry_offsets = stage(
            splits.where("offset = 0").union(exit_offsets), "split-entries"
        )
    return entry_offsets.repartition(n_partitions).mapInArrow(
        partial(_read_splits, split_bytes), from_arrow_schema(_RECORD_SCHEMA)
    )


def _resolve_split_starts(
    candidates: DataFrame, n_rounds: int, scratch: ScratchFolder
) -> DataFrame:
    """Find each split's first valid record and its ``exit`` offset into a later split.

    Only offset 0 and exit targets can be first records. Each round of pointer jumping marks the
    targets of reachable nodes as reachable, then doubles the distance each pointer spans.
    """
    keys = ["path", "offset"]
    targets = candidates.selectExpr("path", "exit AS offset").distinct()
    nodes = candidates.join(targets, keys, "left_semi").union(
        candidates.where("offset = 0")
    )
    nodes = nodes.selectExpr(*keys, "exit", "exit AS jump", "offset = 0 AS reached")
    for _ in range(n_rounds):
        nodes = scratch.stage(nodes)
        reached = nodes.where("reached").selectExpr(
            "path", "jump AS offset", "true AS marked"
        )
        jumps = nodes.selectExpr("path", "offset AS jump", "jump AS further")
        nodes = lookup_join(
            nodes.join(reached, keys, "left"), jumps, ["path", "jump"]
        ).selectExpr(
            *keys, "exit", "further AS jump", "reached OR marked IS NOT NULL AS reached"
        )
    return nodes.where("reached")


def _splits(
    split_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[str, Split]]:
    """For each (``path``, ``offset``) row, open the byte range from the offset to the split end."""
    for batch in batches:
        for path, offset in zip(batch["path"].to_pylist(), batch["offset"].to_pylist()):
            with Split(
                path, offset, offset - offset % split_bytes + split_bytes
            ) as split:
                yield path, split


def _find_candidates(
    split_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each candidate's successor and the ``exit`` offset where its chain leaves the split.

    ``exit`` is null if the chain ends inside the split.
    """
    for path, split in _splits(split_bytes, batches):
        successors, exits = split.candidates(), {}
        for offset, successor in sorted(successors.items(), reverse=True):
            exits[offset] = (
                successor if successor >= split.stop else exits.get(successor)
            )
        yield _to_record_batch(
            [(path, pos, successors[pos], exits[pos]) for pos in successors],
            _CANDIDATE_SCHEMA,
        )


def _read_splits(
    split_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for path, split in _splits(split_bytes, batches):
        offset, rows = split.start, []
        while offset < split.stop:
            record = split.record_at(offset)
            if record is None:
                rows.append((path, offset, None, None))
                break
            rows.append((path, offset, record.headers, record.block))
            offset = record.successor
        yield _to_record_batch(rows, _RECORD_SCHEMA)


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))
