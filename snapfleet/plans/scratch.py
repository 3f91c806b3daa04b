"""Scratch folders and materialized intermediate results in the cluster's shared checkpoint directory."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from snapfleet.uris import to_absolute_uri, has_scheme

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Spark reads thousands of rows from a row group at once, so row groups with payloads must stay small
# even when decompressed. By default, Parquet checks row group size only every 100 to 10,000 rows.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "snappy",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_cleanup_lock = threading.Lock()
_default_filesystems: dict[str, str] = {}
_checkpoint_folders: list[str] = []


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch folder path accessible to all executors.

    An application's scratch folders are all located under `snapfleet/<application id>`.
    """
    app_id = spark.sparkContext.applicationId
    return f"{_shared_root(spark)}/snapfleet/{app_id}/{prefix}-{uuid.uuid4().hex}"


def pin(rows: DataFrame, **options: object) -> DataFrame:
    """Checkpoint a DataFrame by writing it to shared storage and reading it back.

    Downstream steps see the same rows even after executor loss, side effects are not repeated, and
    Spark plans with the actual size instead of an estimate. `options` are passed to the Parquet writer.
    """
    return save(rows, new_checkpoint_folder(rows.sparkSession), **options)


def new_checkpoint_folder(spark: SparkSession) -> str:
    """Return a unique folder path for a checkpoint."""
    return (
        f"{_checkpoint_folders[-1]}/{uuid.uuid4().hex}"
        if _checkpoint_folders
        else new_scratch_folder(spark, "pinned")
    )


@contextmanager
def pinning_in(folder: str) -> Iterator[None]:
    """Temporarily use the shared `folder` as the checkpoint root for all `pin` calls in this process."""
    _checkpoint_folders.append(folder)
    try:
        yield
    finally:
        _checkpoint_folders.remove(folder)


def checkpoint_large(rows: DataFrame) -> DataFrame:
    """Checkpoint a shuffle-heavy DataFrame and delete its shuffle files as soon as it is written.

    Spark otherwise retains them until garbage collection, so disk usage would grow with each step of a job.
    """
    conf = rows.sparkSession.conf
    with _cleanup_lock:
        previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
        conf.set(_SHUFFLE_CLEANUP_KEY, "true")
        try:
            return pin(rows)
        finally:
            conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def save(rows: DataFrame, folder: str, **options: object) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. `folder` must not already exist."""
    write_parquet(rows, folder, **options)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def write_parquet(
    rows: DataFrame,
    folder: str,
    partition_by: list[str] | None = None,
    **options: object,
) -> None:
    """Write a DataFrame as Parquet. `folder` must not already exist."""
    options = (_LARGE_ROW_WRITE_OPTIONS if "payload" in rows.columns else {}) | options
    rows.write.options(**options).parquet(folder, partitionBy=partition_by)


def qualify_path(
    spark: SparkSession, path: str, filesystem: FileSystem | None = None
) -> str:
    """Qualify a path so that Spark and `Storage` resolve it to the same location.

    A path without a scheme resolves against Spark's default filesystem, unless `filesystem` is given.
    """
    if has_scheme(path) or filesystem:
        return to_absolute_uri(path)
    app_id = spark.sparkContext.applicationId
    if app_id not in _default_filesystems:
        _default_filesystems[app_id] = spark.sql("SET fs.defaultFS").collect()[0].value
    default_fs = _default_filesystems[app_id]
    is_remote = has_scheme(default_fs) and not default_fs.startswith("file:")
    return (
        default_fs.rstrip("/") + to_absolute_uri(path)
        if is_remote
        else to_absolute_uri(path)
    )


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="snapfleet-")
        sc.setCheckpointDir(root)
    return qualify_path(spark, root)
