"""Streaming sources for fleet tables."""

import math
import re

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from snapfleet.plans.tasks import TASK_BYTES, parallelism
from snapfleet.sources.fleet import SCHEMAS, table_location
from snapfleet.sources.payloads import current_row_address
from snapfleet.sources.tables import TableSet


def read_file_stream(
    spark: SparkSession, table_name: str, path: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive in `path`, using the schema of `table_name`.

    Each batch reads up to `batch_bytes` (default: `TASK_BYTES` per core), but always at least one file.
    Tables with a `payload` column also get an `address` column that locates the payload.
    """
    reader = spark.readStream.schema(SCHEMAS[table_name])
    stream = reader.option(
        "maxBytesPerTrigger", batch_bytes or _default_batch_bytes(spark)
    ).parquet(path)
    return (
        stream.withColumn("address", current_row_address())
        if "payload" in stream.columns
        else stream
    )


def read_backfill_stream(
    spark: SparkSession,
    table_name: str,
    fleet_dir: str,
    staging_dir: str,
    batch_bytes: int | None = None,
    min_batches: int = 3,
) -> DataFrame:
    """Stream a stored table, which may grow between runs, in batches of up to `batch_bytes`.

    Only the first run's backlog uses smaller batches, if needed to reach `min_batches`. Files are read
    in place, except that those larger than a batch are first split, exactly once, into chunks in
    `staging_dir`. Chunks have a separate byte limit, so a batch may be up to twice the size.
    """
    location = table_location(fleet_dir, table_name)
    state = TableSet(spark, staging_dir, {})
    table_df = spark.read.schema(SCHEMAS[table_name]).parquet(location)
    is_first_run = not state.version
    if is_first_run:
        (n_bytes, _, latest_mtime), batch_bytes = _get_table_stats(
            table_df
        ), batch_bytes or _default_batch_bytes(spark)
        backlog_bytes = min(math.ceil(n_bytes / min_batches), batch_bytes)
        state.commit(
            notes={
                "bytes": batch_bytes,
                "backlog_bytes": backlog_bytes,
                "backlog_until": latest_mtime,
            }
        )

    # Use the persisted thresholds so that every run agrees on which files to split.
    regular_bytes = state.note("bytes")
    backlog_bytes = state.note("backlog_bytes", regular_bytes)
    max_file_bytes = F.when(
        _file_modified_micros() <= state.note("backlog_until", 0), backlog_bytes
    ).otherwise(regular_bytes)
    is_oversized = F.col("_metadata.file_size") > max_file_bytes
    trigger_bytes = backlog_bytes if is_first_run else regular_bytes
    n_bytes, n_rows, _ = _get_table_stats(table_df.where(is_oversized))

    # The file source requires a directory or glob, but the table may be a single file.
    source_glob = re.sub(r".\Z", r"[\g<0>]", location)
    chunks_dir = f"{state.root}/pieces"
    chunk_writer = (
        spark.readStream.schema(SCHEMAS[table_name])
        .parquet(source_glob)
        .where(is_oversized)
        .writeStream
    )
    rows_per_chunk = math.ceil(n_rows / math.ceil(n_bytes / trigger_bytes))
    chunk_writer = chunk_writer.options(
        checkpointLocation=f"{state.root}/checkpoint", maxRecordsPerFile=rows_per_chunk
    )
    chunk_writer.trigger(availableNow=True).start(chunks_dir).awaitTermination()
    in_place_stream = read_file_stream(
        spark, table_name, source_glob, trigger_bytes
    ).where(~is_oversized)
    return in_place_stream.union(
        read_file_stream(
            spark, table_name, chunks_dir, 1 if is_first_run else trigger_bytes
        )
    )


def _file_modified_micros() -> Column:
    return F.unix_micros("_metadata.file_modification_time")


def _get_table_stats(df: DataFrame) -> Row:
    """Return a Parquet table's size in bytes, row count and latest file modification time (all 1 if empty)."""
    files_df = df.groupBy(
        "_metadata.file_path",
        "_metadata.file_size",
        _file_modified_micros().alias("modified"),
    ).count()
    return (
        files_df.agg(F.sum("file_size"), F.sum("count"), F.max("modified"))
        .fillna(1)
        .first()
    )


def _default_batch_bytes(spark: SparkSession) -> int:
    return TASK_BYTES * parallelism(spark)
