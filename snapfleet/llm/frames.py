"""DataFrame and Arrow helpers shared by the corpus operators."""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapfleet.functions.batches import python_values
from snapfleet.plans.tasks import parallelism

# Approximate amount of text a Python worker processes at a time, regardless of Spark's batch size.
SLICE_BYTES = 2 << 20


def working_name(purpose: str) -> str:
    """Return a temporary column name that is stable across processes and won't collide with input columns."""
    return f"_{purpose}_{uuid.uuid5(uuid.NAMESPACE_OID, purpose).hex[:12]}"


DOCUMENT_KEY = [working_name("doc_id"), working_name("doc_check")]
DOCUMENT_KEY_SCHEMA = "{} bigint, {} int".format(*DOCUMENT_KEY)

_COMPUTED_COLUMN = working_name("computed")


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def with_document_key(docs: DataFrame) -> DataFrame:
    """Add the `DOCUMENT_KEY` columns, used to join results back to the documents.

    The join key is never null and distinguishes different texts when `doc_id` is null or duplicated.
    """
    key_exprs = F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64("text")), F.hash(
        "text"
    )
    return docs.withColumns(dict(zip(DOCUMENT_KEY, key_exprs)))


def with_computed_columns(
    rows: DataFrame,
    input_col: Column,
    compute_factory: Callable[[], Callable[[pa.Array], list]],
    output_ddl: str,
) -> DataFrame:
    """Add the columns declared in `output_ddl` using an Arrow UDF, replacing any with the same names.

    Each task calls `compute_factory` once to get a function that maps a slice of the string or binary
    `input_col` to one Arrow array per output column. The other columns never leave the JVM.
    """
    output_schema = StructType.fromDDL(output_ddl)
    output_names = output_schema.names

    @F.arrow_udf(output_schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = compute_factory()
        for chunk in _iter_with_memory_cleanup(
            batch[row_slice] for batch in batches for row_slice in slice_by_bytes(batch)
        ):
            yield pa.StructArray.from_arrays(compute(chunk), output_names)

    # Mark the UDF nondeterministic, or predicate pushdown on an output column would evaluate it twice.
    rows = rows.withColumn(
        _COMPUTED_COLUMN, compute_udf.asNondeterministic()(input_col)
    )
    return rows.withColumns(
        {name: F.col(_COMPUTED_COLUMN)[name] for name in output_names}
    ).drop(_COMPUTED_COLUMN)


def slice_by_bytes(values: pa.Array, n_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return consecutive slices of a string or binary array, each spanning at most `n_bytes` plus one value."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy()
    slice_starts = find_run_starts((np.cumsum(sizes) - sizes) // n_bytes)
    return [
        slice(*bounds) for bounds in pairwise([*slice_starts.tolist(), len(values)])
    ]


def split_batches(
    batches: Iterable[pa.RecordBatch],
    col_name: str = "text",
    n_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the byte size of one column, using `slice_by_bytes`."""
    return _iter_with_memory_cleanup(
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch[col_name], n_bytes)
    )


def iter_row_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Iterate over the rows of the batches as tuples of Python values."""
    return (row for batch in batches for row in zip(*map(python_values, batch.columns)))


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def to_list_array(arrays: list[np.ndarray], dtype: type) -> pa.ListArray:
    """Build an Arrow list array with one list per NumPy array."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.concatenate([np.empty(0, dtype), *arrays], dtype=dtype)
    )


def in_groups(
    rows: DataFrame, keys: list[str], work: int | None, task_work: int
) -> DataFrame:
    """Repartition and sort within partitions by `keys`, deriving the partition count from the measured `work`.

    Adaptive query execution would size partitions by bytes, which is a poor proxy for time spent in Python.
    """
    n_partitions = max(
        math.ceil((work or 0) / task_work), parallelism(rows.sparkSession)
    )
    return rows.repartition(n_partitions, *keys).sortWithinPartitions(*keys)


def _iter_with_memory_cleanup(chunks: Iterable) -> Iterator:
    """Yield all chunks, then release unused Arrow memory, since the worker may sit idle while the JVM needs it."""
    yield from chunks
    pa.default_memory_pool().release_unused()
