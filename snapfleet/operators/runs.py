"""Backup run metrics: exit statuses, failure streaks, and concurrent backups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfleet.functions.names import is_valid_name
from snapfleet.functions.status import exit_status, failure_bit
from snapfleet.functions.text import first_matching_label
from snapfleet.functions.times import epoch_seconds, hour_start
from snapfleet.keys import RUN_KEY, SERVER_KEY, SNAPSHOT_KEY
from snapfleet.operators.snapshots import (
    is_backed_up,
    get_manifest_states,
    get_readable_snapshots,
    get_snapshots_with_times,
)
from snapfleet.plans.intervals import find_overlapping_pairs
from snapfleet.plans.joins import lookup_join, union
from snapfleet.plans.ordered import with_running_sums
from snapfleet.plans.scratch import pin
from snapfleet.sources.fleet import Fleet


def is_event(event_kind: str) -> Column:
    """Return whether a log row has the given event kind: `start`, `copy`, `retry`, `failure` or `finish`."""
    return F.col("event_kind") == event_kind


def event_time(event_kind: str) -> Column:
    """Return `logged_at` for log rows of the given event kind, otherwise null."""
    return F.when(is_event(event_kind), F.col("logged_at"))


def with_backend(fleet: Fleet, df: DataFrame) -> DataFrame:
    """Add the server's storage `backend`, defaulting to `unknown`."""
    backends = fleet.server_configs.select(*SERVER_KEY, "backend")
    return lookup_join(df, backends, SERVER_KEY, "left").fillna("unknown", "backend")


def get_backup_intervals(fleet: Fleet) -> DataFrame:
    """Return readable snapshots with valid start and stop timestamps and a positive duration."""
    return get_snapshots_with_times(fleet).where(
        F.col("stopped_at") > F.col("started_at")
    )


def get_backup_runs(fleet: Fleet) -> DataFrame:
    """Return one row per backup run with `began_at`, the earliest `retried_at` and `failed_at`, and `is_finished`."""
    return (
        fleet.run_log.where(F.col("job_mode") == "backup")
        .groupBy(*RUN_KEY)
        .agg(
            F.min("logged_at").alias("began_at"),
            F.min(event_time("retry")).alias("retried_at"),
            F.min(event_time("failure")).alias("failed_at"),
            F.bool_or(is_event("finish")).alias("is_finished"),
        )
    )


def run_status(fleet: Fleet) -> DataFrame:
    """Return each run's failure count and exit status, a bitmask with one bit per failure kind."""
    return fleet.run_log.groupBy(*RUN_KEY).agg(
        exit_status(F.when(is_event("failure"), failure_bit())).alias("exit_status"),
        F.count_distinct(F.when(is_event("failure"), F.col("log_id"))).alias(
            "n_failures"
        ),
    )


def failure_streaks(fleet: Fleet) -> DataFrame:
    """Find streaks of two or more consecutive failed or unfinished backup runs.

    A streak is `ongoing` if it includes the server's latest run.
    """
    succeeded = F.col("is_finished") & F.col("failed_at").isNull()
    # Gaps and islands: failed runs with the same running success count form one streak.
    runs_with_success_counts = with_running_sums(
        get_backup_runs(fleet),
        SERVER_KEY,
        order=["began_at", "run_id"],
        period=hour_start(F.col("began_at")),
        successes=succeeded.cast("int"),
    )
    return (
        runs_with_success_counts.where(~succeeded)
        .groupBy(*SERVER_KEY, "successes")
        .agg(
            F.min_by("run_id", F.struct("began_at", "run_id")).alias("first_run_id"),
            F.count("*").alias("n_runs"),
            F.min("began_at").alias("began_at"),
            F.max("began_at").alias("last_began_at"),
            (F.col("successes") == F.max("total_successes")).alias("ongoing"),
        )
        .where(F.col("n_runs") > 1)
        .drop("successes")
    )


def run_reconciliation(fleet: Fleet) -> DataFrame:
    """Find snapshots where the run log and repository disagree, which monitoring either alone would miss.

    The `problem` is `unlogged` for a readable snapshot with no backup events, `unfinished` if
    it has no finish event, and `silent_failure` if it has bad tables but no logged failure.
    A backup that finished successfully but is not readable is `lost`, unless it predates every
    snapshot left in the repository, in which case it is assumed to have expired under retention.
    """
    is_backup = (F.col("job_mode") == "backup") & is_valid_name()
    snapshot_records = union(
        fleet.run_log.where(is_backup).select(*SNAPSHOT_KEY, "event_kind"),
        get_readable_snapshots(fleet).select(
            *SNAPSHOT_KEY, F.lit(True).alias("readable")
        ),
        fleet.manifest_tables.where(~is_backed_up()).select(
            *SNAPSHOT_KEY, "table_name"
        ),
    )
    snapshots = snapshot_records.groupBy(*SNAPSHOT_KEY).agg(
        (F.count("readable") > 0).alias("readable"),
        (F.count("event_kind") > 0).alias("logged"),
        (F.count_if(is_event("finish")) > 0).alias("finished"),
        (F.count_if(is_event("failure")) > 0).alias("failed"),
        F.count("table_name").alias("n_bad_tables"),
    )
    oldest_snapshots = (
        get_manifest_states(fleet)
        .groupBy(*SERVER_KEY)
        .agg(F.min("snapshot_name").alias("oldest_name"))
    )
    is_expired = F.coalesce(F.col("snapshot_name") < F.col("oldest_name"), F.lit(False))
    readable = F.col("readable")
    succeeded = F.col("finished") & ~F.col("failed")
    problem = first_matching_label(
        unlogged=readable & ~F.col("logged"),
        unfinished=readable & ~F.col("finished"),
        silent_failure=readable & succeeded & (F.col("n_bad_tables") > 0),
        lost=~readable & succeeded & ~is_expired,
    )
    reconciled_snapshots = lookup_join(
        snapshots, oldest_snapshots, SERVER_KEY, "left"
    ).withColumn("problem", problem)
    return reconciled_snapshots.dropna(subset="problem").select(
        *SNAPSHOT_KEY, "problem", "n_bad_tables"
    )


def overlapping_backups(fleet: Fleet) -> DataFrame:
    """Find pairs of backups that wrote to the same repository concurrently; no lock prevents this."""
    interval = F.struct(
        epoch_seconds(F.col("started_at")).alias("start"),
        epoch_seconds(F.col("stopped_at")).alias("stop"),
        F.col("snapshot_name").alias("name"),
    )
    pairs = find_overlapping_pairs(
        pin(get_backup_intervals(fleet).select(*SERVER_KEY, interval.alias("span"))),
        SERVER_KEY,
    )
    return pairs.select(
        *SERVER_KEY,
        F.least("earlier.name", "later.name").alias("first_name"),
        F.greatest("earlier.name", "later.name").alias("second_name"),
        (F.least("earlier.stop", "later.stop") - F.col("later.start")).alias(
            "overlap_seconds"
        ),
    )


def backend_peak_load(fleet: Fleet) -> DataFrame:
    """Return peak backup concurrency per storage backend and day, and when it was first reached."""
    boundary_events = F.array(
        F.struct(F.col("started_at").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("stopped_at").alias("at"), F.lit(-1).alias("change")),
    )
    load_deltas = (
        with_backend(fleet, get_backup_intervals(fleet))
        .select("backend", F.inline(boundary_events))
        .groupBy("backend", "at")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("n_started"),
        )
    )
    day = F.col("at").cast("date")
    return (
        with_running_sums(
            load_deltas, ["backend"], order=["at"], period=day, load=F.col("change")
        )
        .where(F.col("n_started") > 0)
        .groupBy("backend", day.alias("start_day"))
        .agg(
            F.sum("n_started").alias("n_started"),
            F.max("load").alias("peak_running"),
            F.min_by("at", F.struct(-F.col("load"), "at")).alias("peak_at"),
        )
    )
