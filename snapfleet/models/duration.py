"""Predict backup durations."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfleet.functions.names import BACKUP_TYPES, has_type_code
from snapfleet.functions.paths import is_stored_in_own_snapshot
from snapfleet.functions.times import seconds_between
from snapfleet.keys import SERVER_KEY, SNAPSHOT_KEY
from snapfleet.models.training import as_features, fit_log_linear
from snapfleet.operators.accounting import counter_sums
from snapfleet.operators.runs import get_backup_intervals
from snapfleet.operators.snapshots import get_distinct_entries
from snapfleet.plans.joins import lookup_join
from snapfleet.sources.fleet import Fleet

BACKENDS = ("local", "sftp", "webdav")
DEFAULT_WORKERS = 8

_WORKLOAD_COLUMNS = ("n_tables", "n_files", "n_stored", "raw_size", "repo_raw_size")


def predict_durations(fleet: Fleet, cutoff_date: date, output_dir: str) -> DataFrame:
    """Train on snapshots before `cutoff_date` and predict the duration in seconds of the rest.

    Duration is modelled as a power law in the workload (table count, plus total and stored files
    and bytes) and the worker count, multiplied by a factor per backup type and storage backend.
    The model and metrics are saved to `output_dir`.
    """
    workload = (
        get_distinct_entries(fleet, "raw_size", "gz_size", "ref_name")
        .groupBy(*SNAPSHOT_KEY)
        .agg(*counter_sums(), F.count_if(is_stored_in_own_snapshot()).alias("n_stored"))
    )
    table_counts = fleet.manifest_tables.groupBy(*SNAPSHOT_KEY).agg(
        F.count("*").alias("n_tables")
    )
    configs = fleet.server_configs.select(*SERVER_KEY, "backend", "num_workers")
    backups = (
        get_backup_intervals(fleet)
        .join(workload, SNAPSHOT_KEY, "left")
        .join(table_counts, SNAPSHOT_KEY, "left")
    )

    seconds = seconds_between(F.col("started_at"), F.col("stopped_at"))
    n_workers = F.when(F.col("num_workers") >= 1, F.col("num_workers")).otherwise(
        DEFAULT_WORKERS
    )
    examples = lookup_join(backups, configs, SERVER_KEY, "left").select(
        *SNAPSHOT_KEY,
        seconds.alias("duration_seconds"),
        as_features(
            *(F.log1p(column) for column in _WORKLOAD_COLUMNS),
            F.log(n_workers),
            *(F.col("backend") == backend for backend in BACKENDS),
            *(has_type_code(type_code) for type_code in BACKUP_TYPES),
        ),
        F.log(seconds).alias("label"),
        (F.col("snapshot_name") < f"{cutoff_date:%Y%m%d}").alias("is_past"),
    )
    predictions = fit_log_linear(examples, output_dir)
    return predictions.select(
        *SNAPSHOT_KEY,
        "duration_seconds",
        F.exp("prediction").alias("predicted_seconds"),
    )
