"""Write and read a repository's own pack files on the executors.

A fleet has one pack per server and snapshot, so packs are numerous and mostly small. Spark's file
sources would list, plan and commit each one on the driver. Instead, Spark partitions and sorts the
rows, and each task opens its partition's packs with Arrow. Packs are ordinary Parquet files.
"""

import hashlib
import sys
import uuid
from collections.abc import Iterator
from contextlib import suppress
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfleet.functions.batches import python_values
from snapfleet.functions.paths import first_path_segment
from snapfleet.functions.text import byte_length
from snapfleet.keys import OBJECT_KEY
from snapfleet.plans.tasks import flat_map_rows, threaded_map
from snapfleet.sources.storage import Storage

# Target row group size, exceeded by at most one archive. A reader holds one row group in memory at a time.
ROW_GROUP_BYTES = 8 << 20

_METADATA_COLUMNS = [*OBJECT_KEY, "raw_size", "sha1", "gz_size"]
_WRITE_RESULT_SCHEMA = "server_id bigint, object_path string, raw_size bigint, sha1 string, gz_size bigint, file string, row bigint"
# Archives are already compressed. With dictionary encoding, one corrupt value would affect all identical archives.
_PARQUET_WRITE_OPTIONS = {
    "compression": "none",
    "use_dictionary": False,
    "write_statistics": _METADATA_COLUMNS,
    "store_schema": False,
}
# Read `object_path` as binary because a corrupt path may not be valid UTF-8.
_OBJECT_ARROW_TYPES = {
    "server_id": pa.int64(),
    "object_path": pa.binary(),
    "payload": pa.binary(),
}
# Exceptions raised when reading a corrupt or missing pack.
_CORRUPTION_ERRORS = (OSError, pa.ArrowException, ValueError, KeyError)
# Reads of a pack are assigned to tasks in ranges of at most this many consecutive rows.
_ROWS_PER_RANGE = 10_000


def write_packs(archives: DataFrame, folder: str) -> DataFrame:
    """Lazily write each `payload` to `<folder>/<write>/server=<server_id>/snapshot=<snapshot_name>`.

    Each output row has an archive's key, `raw_size`, `sha1`, `gz_size` and `address`, and is emitted once its
    pack is fully written. A pack holds at most slightly more than one Arrow batch and is named by content hash,
    so a task retry never changes the row at an address. Materialize the result, or reusing it repeats the writes.

    Each task gets its own new `<write>` directory: file systems create entries in a directory serially,
    so tasks sharing one would contend when creating each server's subdirectory.
    """
    storage, run_id = Storage(), uuid.uuid4().hex
    threads = storage.threads_for(folder)

    def write_pack(pack_dir: str, rows: pa.RecordBatch, offsets: np.ndarray) -> str:
        content = _serialize_pack(rows, offsets)
        file = f"{pack_dir}/{hashlib.sha1(content, usedforsecurity=False).hexdigest()}.parquet"
        if storage.retrying(partial(storage.write, file, [content])) != content.size:
            raise OSError(f"{file} was not stored whole")
        return file

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_dir = f"{folder}/{run_id}_{TaskContext.get().partitionId()}"
        for batch in _align_batches_by_owner(batches):
            owner_runs, rows = pc.run_end_encode(batch["owner"]), batch.drop_columns(
                "owner"
            )
            boundaries = np.array([0, *python_values(owner_runs.run_ends)])
            sizes = batch["gz_size"].fill_null(0).to_numpy()
            offsets, run_lengths = np.cumsum(sizes) - sizes, np.diff(boundaries)
            packs = (
                (
                    f"{task_dir}/{owner_dir}",
                    rows[start:end],
                    offsets[start:end] - offsets[start],
                )
                for owner_dir, (start, end) in zip(
                    python_values(owner_runs.values), pairwise(boundaries)
                )
            )
            files = pa.array(
                threaded_map(lambda pack: write_pack(*pack), packs, threads),
                pa.string(),
            )
            pack_indices = np.repeat(np.arange(len(files)), run_lengths)
            address_arrays = files.take(pack_indices), pa.array(
                np.arange(len(batch)) - boundaries[pack_indices]
            )
            yield pa.RecordBatch.from_arrays(
                [*batch.select(_METADATA_COLUMNS).columns, *address_arrays],
                [*_METADATA_COLUMNS, "file", "row"],
            )

    snapshot = F.regexp_replace(
        F.left(first_path_segment("object_path"), F.lit(100)), r"\W", "-"
    )
    owner_dir = F.concat_ws(
        "", F.lit("server="), "server_id", F.lit("/snapshot="), snapshot
    ).alias("owner")
    archives_with_owner = archives.withColumn("gz_size", byte_length("payload")).select(
        *_METADATA_COLUMNS, "payload", owner_dir
    )
    write_results = archives_with_owner.sortWithinPartitions(
        "owner", "object_path"
    ).mapInArrow(write_partition, _WRITE_RESULT_SCHEMA)
    return write_results.select(
        *_METADATA_COLUMNS, F.struct("file", "row").alias("address")
    )


def read_packs(picks: DataFrame, n_tasks: int) -> DataFrame:
    """Add the `payload` at each distinct row's `address`, dropping unreadable rows. Payloads are not shuffled."""
    storage, cached_group = Storage(), (None, range(0), [])

    def read_payload(file: str, row_index: int) -> list[tuple]:
        nonlocal cached_group
        if file != cached_group[0] or row_index >= cached_group[1].stop:
            eof_sentinel = range(sys.maxsize, sys.maxsize), [[]]
            row_range, (payloads,) = next(
                _iter_readable_row_groups(storage, file, ["payload"], row_index),
                eof_sentinel,
            )
            cached_group = file, row_range, payloads
        _, row_range, payloads = cached_group
        return (
            [(payloads[row_index - row_range.start],)] if row_index in row_range else []
        )

    range_key = F.struct(
        "address.file", F.floor(F.col("address.row") / _ROWS_PER_RANGE)
    )
    repartitioned = (
        picks.withColumn("stretch", F.hash(range_key))
        .repartition(n_tasks, "stretch")
        .distinct()
        .drop("stretch")
    )
    address_cols = ["address.file", "address.row"]
    return flat_map_rows(
        repartitioned.sortWithinPartitions(*address_cols),
        read_payload,
        address_cols,
        "payload binary",
    )


def read_all_pack_rows(packs: DataFrame) -> DataFrame:
    """Return the key, `payload` and `address` of every readable row in each `file`."""
    storage = Storage()

    def read_rows(file: str) -> Iterator[tuple]:
        for row_range, columns in _iter_readable_row_groups(
            storage, file, list(_OBJECT_ARROW_TYPES)
        ):
            yield from zip(row_range, *columns)

    output_schema = "row bigint, server_id bigint, object_path binary, payload binary"
    pack_rows = flat_map_rows(packs.select("file"), read_rows, ["file"], output_schema)
    object_path = F.make_valid_utf8(F.col("object_path").cast("string")).alias(
        "object_path"
    )
    return pack_rows.select(
        "server_id", object_path, "payload", F.struct("file", "row").alias("address")
    )


def _align_batches_by_owner(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Move the rows of each sorted batch's last `owner` to the next batch if they fit in one row group."""
    remainder = None
    for batch in filter(len, batches):
        batch = pa.concat_batches([remainder, batch]) if remainder else batch
        start = pc.index(batch["owner"], batch["owner"][-1]).as_py()
        split_index = start if batch[start:].nbytes <= ROW_GROUP_BYTES else len(batch)
        if split_index:
            yield batch[:split_index]
        remainder = batch[split_index:]
    if remainder:
        yield remainder


def _serialize_pack(rows: pa.RecordBatch, offsets: np.ndarray) -> pa.Buffer:
    """Serialize the rows as a Parquet file. `offsets` holds the cumulative archive bytes before each row."""
    sink = pa.BufferOutputStream()
    split_indices = np.flatnonzero(np.diff(offsets // ROW_GROUP_BYTES)) + 1
    with pq.ParquetWriter(sink, rows.schema, **_PARQUET_WRITE_OPTIONS) as writer:
        for start, end in pairwise([0, *split_indices, len(rows)]):
            writer.write_batch(rows[start:end])
    return sink.getvalue()


def _iter_readable_row_groups(
    storage: Storage, file: str, column_names: list[str], first_row: int = 0
) -> Iterator[tuple[range, list]]:
    """Yield the row range and requested columns of each readable row group, starting at the one containing `first_row`."""
    with suppress(*_CORRUPTION_ERRORS), storage.open(file) as stream:
        pack, row_range = pq.ParquetFile(stream), range(0)
        for group_index in range(pack.num_row_groups):
            row_range = range(
                row_range.stop,
                row_range.stop + pack.metadata.row_group(group_index).num_rows,
            )
            if row_range.stop <= first_row:
                continue
            try:
                row_group = pack.read_row_group(
                    group_index, column_names, use_threads=False
                )
                columns = [
                    python_values(row_group[name].cast(_OBJECT_ARROW_TYPES[name]))
                    for name in column_names
                ]
            except _CORRUPTION_ERRORS:
                continue
            if len(row_group) == len(row_range):
                yield row_range, columns
