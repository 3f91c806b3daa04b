"""Current backup coverage of live tables and daily recovery points."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfleet.functions.text import first_matching_label
from snapfleet.functions.times import add_seconds, seconds_between
from snapfleet.keys import SNAPSHOT_TABLE_KEY, DIRECTORY_KEY, SNAPSHOT_KEY, TABLE_KEY
from snapfleet.operators.catalog import is_user_table
from snapfleet.operators.snapshots import get_table_copies, get_snapshots_with_times
from snapfleet.plans.joins import with_match_flags, lookup_join, union
from snapfleet.sources.fleet import Fleet


def backup_coverage(fleet: Fleet, max_age: timedelta = timedelta(days=7)) -> DataFrame:
    """Compare each live table with its latest copy, ignoring the backup filter.

    `state` is `never` if there is no copy, `stale` if the copy predates the day `max_age` ago,
    `behind` if it is missing any active directory, and `covered` otherwise.
    """
    latest_copies = (
        get_table_copies(fleet)
        .groupBy(*TABLE_KEY)
        .agg(
            F.max("snapshot_name").alias("newest_name"),
            F.max_by("dir_names", "snapshot_name").alias("dir_names"),
        )
    )
    backed_up_dirs = latest_copies.select(
        *TABLE_KEY, F.explode("dir_names").alias("dir_name")
    )
    active_dirs = (
        fleet.live_dirs.where(F.col("is_active") & is_user_table())
        .select(*DIRECTORY_KEY)
        .distinct()
    )
    counts = (
        with_match_flags(active_dirs, DIRECTORY_KEY, is_saved=backed_up_dirs)
        .groupBy(*TABLE_KEY)
        .agg(
            F.count("*").alias("n_dirs"),
            F.count_if(~F.col("is_saved")).alias("n_uncovered"),
        )
    )
    state = first_matching_label(
        "covered",
        never=F.col("newest_name").isNull(),
        stale=F.col("newest_name") < f"{fleet.now - max_age:%Y%m%d}",
        behind=F.col("n_uncovered") > 0,
    )
    return counts.join(latest_copies.drop("dir_names"), TABLE_KEY, "left").select(
        *TABLE_KEY, "newest_name", "n_dirs", "n_uncovered", state.alias("state")
    )


def recovery_points(fleet: Fleet, n_days: int = 31) -> DataFrame:
    """Return each table's recovery point as of each of the last `n_days` midnights.

    The recovery point is the latest copy completed by that time. `age_seconds` is the potential
    data loss window, measured from the start of that backup.
    """
    last_day = fleet.now.date()
    first_day = last_day - timedelta(days=n_days - 1)
    next_midnight = add_seconds(F.col("stopped_at"), 86_399).cast("date")
    completed_snapshots = (
        get_snapshots_with_times(fleet)
        .where(
            (F.col("stopped_at") >= F.col("started_at")) & (next_midnight <= last_day)
        )
        .select(
            *SNAPSHOT_KEY,
            "started_at",
            F.greatest(next_midnight, F.lit(first_day)).alias("usable_from"),
        )
    )
    # Only the latest copy that became usable each day is needed, leaving at most `n_days` rows per table.
    daily_copies = (
        lookup_join(
            get_table_copies(fleet).select(*SNAPSHOT_TABLE_KEY),
            completed_snapshots,
            SNAPSHOT_KEY,
        )
        .groupBy(*TABLE_KEY, "usable_from")
        .agg(
            F.max(F.struct("snapshot_name", "started_at", "usable_from")).alias("copy")
        )
    )
    as_of_day = F.col("as_of_day")
    return (
        union(daily_copies, fleet.manifest_tables.select(*TABLE_KEY).distinct())
        .groupBy(*TABLE_KEY)
        .agg(F.collect_list("copy").alias("copies"))
        .withColumn(
            "as_of_day", F.explode(F.sequence(F.lit(first_day), F.lit(last_day)))
        )
        .withColumn(
            "copy",
            F.array_max(
                F.filter("copies", lambda copy: copy["usable_from"] <= as_of_day)
            ),
        )
        .select(
            *TABLE_KEY,
            as_of_day,
            "copy.snapshot_name",
            seconds_between(
                F.col("copy.started_at"), as_of_day.cast("timestamp_ntz")
            ).alias("age_seconds"),
        )
    )
