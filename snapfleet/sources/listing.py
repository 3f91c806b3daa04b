"""List and read directories on the executors.

Spark's `binaryFile` source is unsuitable for backups: it skips empty files and any name
that starts with a dot or an underscore.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfleet.plans.scratch import pin
from snapfleet.plans.tasks import flat_map_rows, parallelism
from snapfleet.sources.storage import Storage

_ENTRIES_PER_TASK = 10_000
_LISTING_SCHEMA = (
    "relative_path string, is_dir boolean, n_bytes bigint, modified_ns bigint"
)


@dataclass(frozen=True)
class PinnedTables:
    """Tables and a materialized listing of their files on `storage`.

    `tables` holds each table's `ddl` and `partition_labels`. `files` holds each file's `file_name`
    and `disk_name`, plus the columns returned by `list_files`.
    """

    tables: DataFrame
    files: DataFrame
    storage: Storage


def list_files(folders: DataFrame, storage: Storage, fan_out: int = 1) -> DataFrame:
    """List all files under each row's `folder`, with `relative_path`, `n_bytes` and `modified_ns`.

    The first `fan_out` levels are listed one at a time, repartitioning after each, so that a single
    large directory tree is traversed by many tasks. A missing folder produces no rows.
    """
    entries = list_levels(folders, storage, fan_out)
    return (
        _expand_folders(entries, storage, recursive=True)
        .where(~F.col("is_dir"))
        .drop("is_dir")
    )


def list_levels(folders: DataFrame, storage: Storage, depth: int) -> DataFrame:
    """List the files up to `depth` levels under each row's `folder`, and the directories at that depth."""
    null_bigint = F.lit(None).cast("bigint")
    entries = folders.withColumns(
        {
            "relative_path": F.lit(""),
            "is_dir": F.lit(True),
            "n_bytes": null_bigint,
            "modified_ns": null_bigint,
        }
    )
    for _ in range(depth):
        entries = _expand_folders(entries, storage, recursive=False)
    return entries


def modified_at() -> Column:
    """Return a listed file's modification time in UTC."""
    seconds = (F.col("modified_ns").cast("decimal(20, 0)") / 1_000_000_000).cast(
        "decimal(18, 6)"
    )
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def _expand_folders(entries: DataFrame, storage: Storage, recursive: bool) -> DataFrame:
    """Replace each directory row with its contents. File rows pass through unchanged."""

    def expand_entry(
        folder: str, path: str, is_dir: bool, *file_stats: int
    ) -> Iterator[tuple]:
        if not is_dir:
            yield path, is_dir, *file_stats
            return
        prefix = f"{path}/" if path else ""
        for child, info in storage.children(f"{folder}/{path}".rstrip("/"), recursive):
            yield prefix + child, info.type == FileType.Directory, info.size, info.mtime_ns

    entries = pin(entries)
    n_tasks = max(
        entries.count() // _ENTRIES_PER_TASK, parallelism(entries.sparkSession)
    )
    repartitioned = entries.repartition(n_tasks, "folder", "relative_path")
    input_cols = ["folder", "relative_path", "is_dir", "n_bytes", "modified_ns"]
    return flat_map_rows(repartitioned, expand_entry, input_cols, _LISTING_SCHEMA)
