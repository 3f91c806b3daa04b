"""Spark session helpers with defaults tuned for this library. Any other session also works."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from snapfleet.plans.scratch import pinning_in, new_scratch_folder
from snapfleet.sources.storage import Storage

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site for every column expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs run many short queries with small hash tables; these two settings reduce their setup overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.buffer.pageSize": "4m",
    # These queries do not need a per-session class loader or a detailed plan description after every stage.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # A manifest row is about 7 bytes on disk, so the 4 MiB default puts too many rows on one core.
    "spark.sql.files.openCostInBytes": "256k",
    # A batch of packs has thousands of paths, and by default Spark would launch one listing task per path.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Streaming jobs keep every event ID in state, so use a disk-backed state store.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def session_builder(app_name: str = "snapfleet") -> SparkSession.Builder:
    """Return a builder with `SPARK_CONF` applied. The caller configures the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONF)


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """Delete the enclosed jobs' intermediate results on exit so that they do not accumulate.

    Committed data is preserved. DataFrames returned by the jobs must be consumed or saved inside
    the block, and jobs on other threads must finish before it exits.
    """
    parent = new_scratch_folder(spark, "job").rpartition("/")[0]
    with Storage().staging_folder(parent) as folder, pinning_in(folder):
        yield
