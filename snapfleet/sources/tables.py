"""Parquet tables with atomic multi-table commits.

Spark cannot commit several Parquet directories atomically, so data is first staged in new directories
and a small versioned commit record then lists the directories that make up each table. Readers use
the latest record, so a job that stops before writing one leaves the tables unchanged.
"""

import json
import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from snapfleet.plans.scratch import qualify_path, write_parquet
from snapfleet.plans.tasks import run_concurrently, create_local_df
from snapfleet.sources.storage import Storage
from snapfleet.uris import resolve_path

_log = logging.getLogger(__name__)


class ConcurrentCommitError(RuntimeError):
    """Raised when another job commits concurrently or has committed since this one read the tables."""


class TableSet:
    """Named tables under `root`, as of the latest commit at open time or this instance's own last commit.

    Commit records store paths relative to `root`, so the whole directory can be copied or moved.
    """

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, str]) -> None:
        self.spark = spark
        self.root = qualify_path(spark, root)
        self.schemas = schemas
        self._storage = Storage()
        self._is_deferred = False
        self.version, _, record_name = max(self._records(), default=(0, 0, None))
        self._state = (
            self._load(record_name) if record_name else {"parts": {}, "notes": {}}
        )

    def parts(self, name: str) -> list[str]:
        """Return the Parquet directories that make up a table."""
        return [
            resolve_path(self.root, part) for part in self._state["parts"].get(name, [])
        ]

    def parts_ever(self, name: str) -> set[str]:
        """Return a table's directories across the entire commit history."""
        states = (self._load(record_name) for _, _, record_name in self._records())
        return {
            resolve_path(self.root, part)
            for state in states
            for part in state["parts"].get(name, [])
        }

    def note(self, key: str, default: object = None) -> object:
        """Return a small metadata value committed with the tables, such as a job's progress."""
        return self._state["notes"].get(key, default)

    def read(self, name: str, parts: list[str] | None = None) -> DataFrame:
        """Read a table, or the given staged or committed parts of it. The result is empty if there are no parts."""
        schema = self.schemas[name]
        parts = self.parts(name) if parts is None else parts
        return (
            self.spark.read.schema(schema).parquet(*parts)
            if parts
            else create_local_df(self.spark, [], schema)
        )

    def stage(self, name: str, df: DataFrame) -> str:
        """Write `df` as a new part that is invisible to readers until committed."""
        part = f"{self.root}/{name}/{uuid.uuid4().hex}"
        write_parquet(df, part)
        return part

    def stage_all(self, tables: dict[str, DataFrame]) -> dict[str, str]:
        """Stage one part per table concurrently."""
        writes = (partial(self.stage, name, df) for name, df in tables.items())
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def commit(
        self,
        append: dict[str, str | list[str]] | None = None,
        replace: dict[str, list[str]] | None = None,
        notes: dict[str, object] | None = None,
    ) -> None:
        """Atomically `replace` the part lists of some tables, `append` parts and set `notes`.

        Uses optimistic concurrency control: write the record, then roll it back if there is a conflict.
        At most one of two concurrent commits succeeds on any store with list-after-write consistency.
        """
        parts = {**self._state["parts"], **(replace or {})}
        for name, added in (append or {}).items():
            parts[name] = [
                *parts.get(name, []),
                *([added] if isinstance(added, str) else added),
            ]
        parts = {
            name: [part.removeprefix(f"{self.root}/") for part in paths]
            for name, paths in parts.items()
        }
        state = {"parts": parts, "notes": {**self._state["notes"], **(notes or {})}}
        if not self._is_deferred:
            record_name = f"{self.version + 1:012d}-{uuid.uuid4().hex}.json"
            with self._storage.provisional(
                f"{self.root}/commits/{record_name}",
                json.dumps(state, indent=1).encode(),
            ):
                if any(
                    version > self.version and name != record_name
                    for version, _, name in self._records()
                ):
                    raise ConcurrentCommitError(
                        f"{self.root} has changed since version {self.version}"
                    )
            self.version += 1
            _log.info(
                "committed version %d of %s with notes %s",
                self.version,
                self.root,
                state["notes"],
            )
        self._state = state

    @contextmanager
    def one_commit(self) -> Iterator[None]:
        """Apply all commits in the `with` block as one transaction on exit, or discard them if it raises."""
        initial_state, self._is_deferred = self._state, True
        try:
            yield
        finally:
            pending_state, self._state, self._is_deferred = (
                self._state,
                initial_state,
                False,
            )
        self.commit(replace=pending_state["parts"], notes=pending_state["notes"])

    def _load(self, record_name: str) -> dict:
        return json.loads(self._storage.read(f"{self.root}/commits/{record_name}"))

    def _records(self) -> list[tuple[int, int, str]]:
        """List (version, -mtime, name) per record. The older wins if a conflicting writer crashed before rollback."""
        entries = self._storage.children(f"{self.root}/commits")
        return [
            (int(name[:12]), -info.mtime_ns, name)
            for name, info in entries
            if name.endswith(".json")
        ]
