"""Test helpers for comparing results, inspecting query plans and simulating crashes."""

import io
import math
import re
import threading
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from functools import cache
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

_print_lock = threading.Lock()


def collect_rows(frame) -> list[dict]:
    return frame.toArrow().to_pylist()


def collect_tuples(frame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    return sorted(
        (tuple(row.values()) for row in collect_rows(frame.select(*columns or "*"))),
        key=repr,
    )


@cache
def table_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


@cache
def sql_rows(folder: str, sql: str) -> list[dict]:
    """Run a DuckDB query over the Parquet files in a folder and return its rows."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    result = connection.sql(sql)
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows are equal as multisets, with the same column order and a tolerance for floats."""

    def get_comparison_key(row: dict) -> str:
        return repr(
            [
                (name, float if isinstance(value, float) else value)
                for name, value in row.items()
            ]
        )

    def get_floats(row: dict) -> list[float]:
        return [value for value in row.values() if isinstance(value, float)]

    actual_counts = Counter(map(get_comparison_key, actual))
    expected_counts = Counter(map(get_comparison_key, expected))
    unexpected = sorted(actual_counts - expected_counts)
    missing = sorted(expected_counts - actual_counts)
    assert not (
        unexpected or missing
    ), f"{len(unexpected)} surplus: {unexpected[:2]}; {len(missing)} lacking: {missing[:2]}"
    for actual_row, expected_row in zip(
        *(
            sorted(rows, key=lambda row: (get_comparison_key(row), get_floats(row)))
            for rows in (actual, expected)
        )
    ):
        pairs = zip(get_floats(actual_row), get_floats(expected_row))
        assert all(math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-6) for a, b in pairs), (
            actual_row,
            expected_row,
        )


def formatted_plan(frame) -> str:
    with _print_lock, redirect_stdout(io.StringIO()) as output:
        frame.explain("formatted")
    return output.getvalue()


@contextmanager
def recorded_writes(spark):
    """Capture every DataFrame written inside the `with` block."""
    written_dfs = []
    write_property = property(lambda df: written_dfs.append(df) or DataFrameWriter(df))
    with patch.object(type(spark.range(0)), "write", write_property):
        yield written_dfs


def operator_input_columns(plan: str, operator_pattern: str) -> set[str]:
    """Return the input column names of the matching operators in a formatted plan."""
    inputs = re.findall(rf"\(\d+\) (?:{operator_pattern})\nInput \[\d+\]: (.*)", plan)
    return set(re.findall(r"(\w+)#", " ".join(inputs)))


def count_shuffled_rows(frames: list, column: str) -> int:
    """Execute the DataFrames and count the rows written by shuffles that include `column`."""
    node_stack, n_rows = [], 0
    for frame in frames:
        frame.collect()
        node_stack.append(frame._jdf.queryExecution().executedPlan())
    while node_stack:
        node = node_stack.pop()
        node_type, children = node.getClass().getSimpleName(), node.children()
        node_stack += [children.apply(i) for i in range(children.size())]
        if node_type == "AdaptiveSparkPlanExec":
            node_stack.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            node_stack.append(node.plan())
        elif node_type == "ShuffleExchangeExec" and column in list(
            node.schema().fieldNames()
        ):
            n_rows += node.metrics().apply("shuffleRecordsWritten").value()
    return n_rows


def read_folder_files(folder) -> dict[str, bytes]:
    """Return the contents of every file under a folder, keyed by relative path."""
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stop_at(owner: type, method: str, call: int = 1):
    """Inject a crash on the given call of a method (1-based) and assert that the enclosed job fails."""
    original = getattr(owner, method)
    call_counter = count(1)

    def call_or_crash(*args, **kwargs):
        if next(call_counter) == call:
            raise SimulatedCrash("stopped on purpose")
        return original(*args, **kwargs)

    with patch.object(owner, method, call_or_crash), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield
