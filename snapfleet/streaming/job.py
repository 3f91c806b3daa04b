"""Base class for streaming jobs, with exactly-once writes to one Parquet directory per batch and table."""

import logging
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from snapfleet.plans.scratch import qualify_path, write_parquet
from snapfleet.plans.tasks import force_evaluation, run_concurrently
from snapfleet.plans.waves import Waves
from snapfleet.sources.fleet import Fleet
from snapfleet.sources.payloads import scan
from snapfleet.sources.storage import Storage

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class OutputTable:
    """An output table of a streaming job.

    Each batch appends rows, or supersedes all earlier batches if `replaces` is set. `merge` is a
    merge-on-read function that reduces rows from any batches to one per key; append-only logs omit it.
    """

    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    replaces: bool = False


class StreamJob(ABC):
    """A streaming job that stores its `outputs` and checkpoint under one directory.

    Each batch attempt writes to `<table>/<batch id>-batch-<attempt>`, then creates an empty commit marker
    with the same name in `finished`. Only committed directories are read, so a batch's tables become
    visible atomically and replaying a batch after a restart is idempotent. The cost of a batch does not
    grow with the number of earlier batches. To restart, create a new job with the same `folder`.
    """

    outputs: ClassVar[dict[str, OutputTable]]
    output_mode: ClassVar[str] = "append"

    def __init__(self, fleet: Fleet, folder: str) -> None:
        self.fleet = fleet
        self.folder = qualify_path(fleet.spark, folder)
        self._storage = Storage()
        commit_markers = self._storage.children(f"{self.folder}/finished")
        self._finished = sorted(
            name for name, _ in commit_markers if not name.startswith(".")
        )
        self._attempt, self._cached = "", []

    @property
    def last_batch_id(self) -> int:
        """The ID of the last committed batch, or -1 if there is none."""
        return int(self._finished[-1].partition("-")[0]) if self._finished else -1

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including stateful ones, that run before `foreachBatch`."""
        return stream

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch and `save` its rows for each of the `outputs`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main output table as of the last committed batch."""

    def start(self, stream: DataFrame, **trigger: object) -> StreamingQuery:
        """Start the job; `trigger` takes the arguments of `DataStreamWriter.trigger`."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._on_batch)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def drain(self, stream: DataFrame) -> DataFrame:
        """Process all available input, compact the outputs with `save_merged`, and return the `result`."""
        self.start(stream, availableNow=True).awaitTermination()
        self.save_merged()
        return self.result()

    def read(self, name: str) -> DataFrame:
        """Read an output table as of the last committed batch."""
        output, attempts = self.outputs[name], []
        for attempt in self._finished:
            if "-batch-" in attempt:
                attempts.append(attempt)
            elif output.merge:
                attempts = [attempt]
        df = self._rows(name, attempts[-1:] if output.replaces else attempts)
        return output.merge(df) if output.merge and len(attempts) > 1 else df

    def save_merged(self) -> None:
        """Compact each keyed table so that reads can skip earlier batches. The stream must be stopped."""
        keyed_tables = [name for name, output in self.outputs.items() if output.merge]
        if keyed_tables and len(self._finished) > 1 and "-batch-" in self._finished[-1]:
            self._begin(self.last_batch_id, "merged")
            self.save(**{name: self.read(name) for name in keyed_tables})
            self.commit()

    def cached(self, df: DataFrame) -> DataFrame:
        """Persist a DataFrame for reuse across writes until the current batch ends."""
        self._cached.append(df.persist())
        return df

    def save(self, **tables: DataFrame | Waves) -> None:
        """Write the current batch's rows to the given output tables concurrently."""

        def write_table(name: str, df: DataFrame) -> None:
            write_parquet(
                df, f"{self.folder}/{name}/{self._attempt}/{uuid.uuid4().hex}"
            )

        write_tasks = (
            partial(Waves.of(data).run, partial(write_table, name))
            for name, data in tables.items()
        )
        run_concurrently(self.fleet.spark, *write_tasks)

    def saved(self, name: str) -> DataFrame:
        """Read back the rows that the current batch has written to an output table."""
        return self._rows(name, [self._attempt])

    def commit(self) -> None:
        """Write the commit marker that makes the current batch's output visible."""
        self._storage.retrying(
            partial(self._storage.write, f"{self.folder}/finished/{self._attempt}", [])
        )
        self._finished.append(self._attempt)

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= self.last_batch_id:
            _log.info("batch %d is already in %s", batch_id, self.folder)
            # Spark only updates its state store if the batch is evaluated.
            force_evaluation(batch_df)
            return
        self._begin(batch_id, "batch")
        try:
            self.write_batch(batch_df, batch_id)
            self.commit()
        finally:
            while self._cached:
                self._cached.pop().unpersist()

    def _begin(self, batch_id: int, kind: str) -> None:
        self._attempt = f"{batch_id:012d}-{kind}-{uuid.uuid4().hex}"

    def _rows(self, name: str, attempts: list[str]) -> DataFrame:
        paths = [f"{self.folder}/{name}/{attempt}" for attempt in attempts]
        return scan(
            self.fleet.spark,
            paths,
            self.outputs[name].schema,
            recursiveFileLookup="true",
        )
