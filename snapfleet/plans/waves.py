"""Compute tables in batches (waves) so that broadcast data does not accumulate across query plans."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from snapfleet.plans.scratch import new_checkpoint_folder, write_parquet
from snapfleet.plans.tasks import run_concurrently


@dataclass(frozen=True)
class Waves:
    """A table split into one or more lazily planned DataFrame batches with the same schema."""

    spark: SparkSession
    plans: tuple[Callable[[], DataFrame], ...]

    @staticmethod
    def of(data: "DataFrame | Waves") -> "Waves":
        """Wrap a DataFrame as a single batch, or return an existing `Waves` unchanged."""
        return (
            data
            if isinstance(data, Waves)
            else Waves(data.sparkSession, (lambda: data,))
        )

    def __add__(self, other: "Waves") -> "Waves":
        return Waves(self.spark, self.plans + other.plans)

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> "Waves":
        """Lazily apply `transform` to each batch."""
        return Waves(
            self.spark,
            tuple(partial(_apply_to_plan, transform, plan) for plan in self.plans),
        )

    def run(self, action: Callable[[DataFrame], object]) -> list:
        """Run an action, such as a write, on each batch with bounded concurrency and return the results."""
        return run_concurrently(
            self.spark, *(partial(_apply_to_plan, action, plan) for plan in self.plans)
        )

    def pinned(self) -> DataFrame:
        """Checkpoint all batches to shared storage and read them back as one DataFrame."""

        def write_batch(batch_df: DataFrame) -> tuple:
            write_parquet(batch_df, folder := new_checkpoint_folder(self.spark))
            return batch_df.schema, folder

        schemas, folders = zip(*self.run(write_batch))
        return self.spark.read.schema(schemas[0]).parquet(*folders)


def _apply_to_plan(
    function: Callable[[DataFrame], object], plan: Callable[[], DataFrame]
) -> object:
    return function(plan())
