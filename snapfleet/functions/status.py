"""Failure records and their aggregation into an exit status bitmask."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Exit status bit for each failure kind. Unknown kinds count as `run` failures.
FAILURE_BITS = {
    "run": 1,
    "config": 1,
    "database": 2,
    "table": 4,
    "partition": 8,
    "file": 16,
    "metadata": 32,
    "catalog": 64,
    "freeze": 64,
    "disks": 64,
}

FAILURE_SCHEMA = (
    "server_id bigint, job_mode string, snapshot_name string, db_name string, "
    "table_name string, fail_kind string, message string"
)


def failure_bit(fail_kind: str = "fail_kind") -> Column:
    """Map a failure kind to its exit status bit."""
    bit_by_kind = F.create_map(
        *(F.lit(value) for pair in FAILURE_BITS.items() for value in pair)
    )
    return F.coalesce(bit_by_kind[F.col(fail_kind)], F.lit(FAILURE_BITS["run"]))


def exit_status(bit: Column) -> Column:
    """Aggregate a group's status bits with bitwise OR, returning 0 if there are none."""
    return F.coalesce(F.bit_or(bit), F.lit(0))


def compute_server_statuses(servers: DataFrame, failures: DataFrame) -> DataFrame:
    """Compute each server's `exit_status` from its failures."""
    failure_bits = failures.select("server_id", failure_bit().alias("bit"))
    all_servers = servers.select("server_id").unionByName(
        failure_bits, allowMissingColumns=True
    )
    return all_servers.groupBy("server_id").agg(
        exit_status(F.col("bit")).alias("exit_status")
    )


def to_failure_records(
    df: DataFrame, job_mode: str, fail_kind: Column | str, message: Column | str
) -> DataFrame:
    """Build one failure record per row, filling missing snapshot, database and table columns with null.

    A string `fail_kind` or `message` is treated as a literal, not a column name.
    """
    context_columns = [
        F.col(name) if name in df.columns else F.lit(None).cast("string").alias(name)
        for name in ("snapshot_name", "db_name", "table_name")
    ]
    return df.select(
        "server_id",
        F.lit(job_mode).alias("job_mode"),
        *context_columns,
        F.lit(fail_kind).alias("fail_kind"),
        F.lit(message).alias("message"),
    )
