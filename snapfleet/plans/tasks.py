"""Utilities for running file operations in Spark tasks and submitting Spark actions concurrently."""

import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import batched, groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from snapfleet.functions.batches import python_values

# Target bytes per transfer task, and the cost of opening a file expressed in bytes.
TASK_BYTES = 256 << 20
FILE_COST_BYTES = 32 << 10

_BATCH_ROWS = 10_000
_BATCH_BYTES = 32 << 20
_MAX_CONCURRENT_ACTIONS = 8


def map_rows(
    rows: DataFrame,
    action: Callable[..., tuple],
    input_cols: list[str],
    output_ddl: str,
    n_threads: int = 1,
) -> DataFrame:
    """Apply `action` to each row's `input_cols` and append the result as the columns in `output_ddl`.

    Any input `payload` column is dropped. Spark may retry tasks, so `action` must be idempotent, and
    the caller should checkpoint the result so downstream steps do not rerun it. Regardless of
    `n_threads`, a task holds only one Arrow batch at a time, whose size in bytes Spark limits.
    """

    def apply_action(arg_tuples: Iterable[tuple]) -> Iterator[tuple[int, tuple]]:
        return enumerate(
            threaded_map(lambda args: action(*args), arg_tuples, n_threads)
        )

    return _append_results(rows, apply_action, input_cols, output_ddl)


def read_with(
    reader: Callable[[str], tuple], path: Column, output_ddl: str, n_threads: int = 1
) -> Column:
    """Apply `reader` to each path and return a struct column with the schema `output_ddl`.

    `reader` must have no side effects. Unlike `map_rows`, this returns an expression, so Spark
    evaluates it only for rows that pass the filters and prunes it if the column is unused.
    """
    result_schema = StructType.fromDDL(output_ddl)
    result_type = to_arrow_type(result_schema)

    @F.arrow_udf(result_schema)
    def read(paths: pa.Array) -> pa.Array:
        return pa.array(
            list(threaded_map(reader, python_values(paths), n_threads)), result_type
        )

    return read(path)


def flat_map_rows(
    rows: DataFrame,
    action: Callable[..., Iterable[tuple]],
    input_cols: list[str],
    output_ddl: str,
) -> DataFrame:
    """Like `map_rows`, but `action` yields zero or more results per row."""

    def apply_action(arg_tuples: Iterable[tuple]) -> Iterator[tuple[int, tuple]]:
        for index, args in enumerate(arg_tuples):
            yield from ((index, result) for result in action(*args))

    return _append_results(rows, apply_action, input_cols, output_ddl)


def reduce_sorted_groups(
    rows: DataFrame,
    action: Callable[[tuple, Iterator[tuple]], Iterable[tuple]],
    keys: list[str],
    input_cols: list[str],
    output_ddl: str,
) -> DataFrame:
    """Stream each group of consecutive rows with equal `keys` through `action` without buffering it.

    `rows` must be sorted within partitions. `action` receives the key and an iterator over the group's
    `input_cols` values, and yields tuples matching `output_ddl`. The result also includes the key columns.
    """
    schema = StructType([*rows.select(*keys).schema, *StructType.fromDDL(output_ddl)])
    row_type = to_arrow_type(schema)
    n_keys = len(keys)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row for batch in batches for row in zip(*map(python_values, batch.columns))
        )
        results = (
            key + result
            for key, group in groupby(input_rows, lambda row: row[:n_keys])
            for result in action(key, (row[n_keys:] for row in group))
        )
        for _, chunk in chunk_results(enumerate(results)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return rows.select(*keys, *input_cols).mapInArrow(process_partition, schema)


def force_evaluation(rows: DataFrame) -> None:
    """Evaluate a DataFrame for its side effects and discard the output."""
    rows.write.format("noop").mode("append").save()


def estimate_transfer_tasks(
    files: DataFrame, size: str, least: int | None = None
) -> int:
    """Estimate the number of tasks needed to transfer the files in a materialized file list.

    Uses at least `least` tasks (one per core by default) if there are enough files. AQE sees only the
    small metadata rows and would assign terabytes of file data to a single task.
    """
    n_files, n_bytes = files.agg(F.count("*"), F.sum(size)).first()
    n_tasks = math.ceil(((n_bytes or 0) + n_files * FILE_COST_BYTES) / TASK_BYTES)
    return max(1, min(max(n_tasks, least or parallelism(files.sparkSession)), n_files))


def repartition_for_transfer(files: DataFrame, size: str, path: str) -> DataFrame:
    """Repartition a materialized file list by `path`, with the partition count from `estimate_transfer_tasks`."""
    return files.repartition(estimate_transfer_tasks(files, size), path)


def create_local_df(
    spark: SparkSession, rows: list[tuple] | list[dict], schema: str
) -> DataFrame:
    """Create a DataFrame from a small list. Spark knows its size and scans it without Python workers."""
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_struct_array(pa.array(rows, to_arrow_type(spark_schema)))
    return spark.createDataFrame(table, spark_schema)


def parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before raising the first error, if any.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _append_results(
    rows: DataFrame, run: Callable, input_cols: list[str], output_ddl: str
) -> DataFrame:
    result_schema = StructType.fromDDL(output_ddl)
    passthrough_cols = [
        name
        for name in rows.columns
        if name != "payload" and name not in result_schema.names
    ]
    schema = StructType(
        [*(rows.schema[name] for name in passthrough_cols), *result_schema]
    )
    result_type = to_arrow_type(result_schema)
    col_names = schema.names

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for indices, results in chunk_results(run(_iter_tuples(batch, input_cols))):
                columns = [batch[name].take(indices) for name in passthrough_cols]
                columns += pa.array(results, result_type).flatten()
                yield pa.RecordBatch.from_arrays(columns, col_names)

    return rows.mapInArrow(process_partition, schema)


def threaded_map(function: Callable, values: Iterable, n_threads: int) -> Iterator:
    """Apply `function` to each value using `n_threads` threads and yield the results in order."""
    if n_threads == 1:
        yield from map(function, values)
    else:
        with ThreadPoolExecutor(n_threads) as pool:
            # `pool.map` consumes its input eagerly, so submit small batches.
            for batch in batched(values, 16 * n_threads):
                yield from pool.map(function, batch)


def _iter_tuples(batch: pa.RecordBatch, col_names: list[str]) -> Iterator[tuple]:
    """Iterate over rows as tuples of the given columns or nested fields (`column.field`)."""
    field_paths = (name.partition(".") for name in col_names)
    columns = (
        pc.struct_field(batch[name], field) if field else batch[name]
        for name, _, field in field_paths
    )
    return zip(*map(python_values, columns))


def chunk_results(
    results: Iterable[tuple[int, tuple]],
) -> Iterator[tuple[pa.Array, list]]:
    """Split indexed results into chunks bounded by row count and the total size of binary values."""
    indices, chunk, n_bytes = [], [], 0
    for index, result in results:
        indices.append(index)
        chunk.append(result)
        n_bytes += sum(len(value) for value in result if isinstance(value, bytes))
        if len(chunk) >= _BATCH_ROWS or n_bytes >= _BATCH_BYTES:
            yield pa.array(indices), chunk
            indices, chunk, n_bytes = [], [], 0
    if chunk:
        yield pa.array(indices), chunk
