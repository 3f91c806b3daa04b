"""Helpers for functions that process Arrow batches."""

import pyarrow as pa


def python_values(column: pa.Array | pa.ChunkedArray) -> list:
    """Convert an Arrow column to a list, using the much faster NumPy conversion when it is lossless."""
    is_non_null_integer = pa.types.is_integer(column.type) and not column.null_count
    if is_non_null_integer or column.type in (pa.string(), pa.binary()):
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()
