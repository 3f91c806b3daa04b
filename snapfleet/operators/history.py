"""Change history of tables and files across consecutive backups.

Windows in this module are partitioned by table or file, so a window partition never has more rows
than a single repository has snapshots, regardless of table or server size.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from snapfleet.functions.ddl import extract_column_names
from snapfleet.functions.names import has_type_code, extract_type_code
from snapfleet.functions.paths import disk_or_default, is_stored_in_own_snapshot
from snapfleet.functions.text import first_matching_label, joined
from snapfleet.keys import (
    SNAPSHOT_TABLE_KEY,
    MANIFEST_ENTRY_KEY,
    FILE_KEY,
    SERVER_KEY,
    SNAPSHOT_KEY,
    TABLE_KEY,
)
from snapfleet.operators.snapshots import (
    get_distinct_entries,
    filter_to_readable_snapshots,
    get_table_copies,
)
from snapfleet.operators.verification import read_archived_definitions
from snapfleet.plans.joins import among_most, lookup_join
from snapfleet.plans.scratch import pin
from snapfleet.sources.fleet import Fleet

# A backup is an anomaly if its share of stored files exceeds the median by more than both
# thresholds: one in permille, the other in median absolute deviations.
ANOMALY_PERMILLE = 200
ANOMALY_SPREADS = 5
# Minimum number of backups per server and type needed to establish a baseline.
MIN_BACKUPS = 5

_CHANGE_TYPES = ("added", "changed", "moved", "same")


def get_ordered_copies(fleet: Fleet) -> DataFrame:
    """Return each copy with its per-table sequence number `seq`, `previous_name` and `next_name`."""
    table_window = _history_window(TABLE_KEY)
    return get_table_copies(fleet).select(
        *SNAPSHOT_TABLE_KEY,
        F.row_number().over(table_window).alias("seq"),
        F.lag("snapshot_name").over(table_window).alias("previous_name"),
        F.lead("snapshot_name").over(table_window).alias("next_name"),
    )


def snapshot_changes(fleet: Fleet) -> DataFrame:
    """Count the file changes between consecutive copies of each table, omitting its first copy.

    A file is `changed` if its hash differs and `moved` if only its disk does. `new_raw_size`
    is the total size of the added and changed files.
    """
    copies = get_ordered_copies(fleet).select(*SNAPSHOT_TABLE_KEY, "previous_name")
    files = fleet.manifest_files.select(
        *MANIFEST_ENTRY_KEY, "sha1", disk_or_default().alias("disk"), "raw_size"
    )
    previous_entry = F.lag(F.struct("snapshot_name", "sha1", "disk")).over(
        _history_window(FILE_KEY)
    )
    change = first_matching_label(
        "same",
        changed=F.col("before.sha1") != F.col("sha1"),
        moved=F.col("before.disk") != F.col("disk"),
    )
    # To shuffle entries only once, aggregate before checking whether a file was last seen in the previous copy.
    totals = (
        among_most(files, get_table_copies(fleet), SNAPSHOT_TABLE_KEY)
        .repartition(*FILE_KEY)
        .distinct()
        .withColumn("before", previous_entry)
        .groupBy(
            *SNAPSHOT_TABLE_KEY,
            F.col("before.snapshot_name").alias("last_seen"),
            change.alias("change"),
        )
        .agg(F.count("*").alias("n_files"), F.sum("raw_size").alias("raw_size"))
    )
    is_added = F.col("last_seen").isNull() | (
        F.col("last_seen") != F.col("previous_name")
    )
    new_bytes = F.when(F.col("change").isin("added", "changed"), F.col("raw_size"))
    counts = (
        totals.join(copies, SNAPSHOT_TABLE_KEY)
        .withColumn("change", F.when(is_added, "added").otherwise(F.col("change")))
        .groupBy(*SNAPSHOT_TABLE_KEY)
        .agg(
            F.sum("n_files").alias("n_files"),
            *(
                F.sum(F.when(F.col("change") == change_type, F.col("n_files"))).alias(
                    f"n_{change_type}"
                )
                for change_type in _CHANGE_TYPES
            ),
            F.sum(new_bytes).alias("new_raw_size"),
        )
    )
    n_retained = F.col("n_files") - F.col("n_added")
    return (
        copies.join(counts, SNAPSHOT_TABLE_KEY, "left")
        .fillna(0)
        .withColumn(
            "n_removed", F.lag("n_files").over(_history_window(TABLE_KEY)) - n_retained
        )
        .dropna(subset="previous_name")
        .select(
            *SNAPSHOT_TABLE_KEY,
            "previous_name",
            *("n_added", "n_removed", "n_changed", "n_moved", "n_same", "new_raw_size"),
        )
    )


def file_version_history(fleet: Fleet) -> DataFrame:
    """Return each file version's validity intervals: the runs of consecutive copies containing it.

    `ended_by` is the table's next copy. A version that reappears starts a new interval.
    """
    version_key = [*FILE_KEY, "sha1"]
    files = lookup_join(
        get_distinct_entries(
            fleet, "sha1", is_stored_in_own_snapshot().alias("is_stored")
        ),
        get_ordered_copies(fleet),
        SNAPSHOT_TABLE_KEY,
    )
    # Gaps and islands: the number of earlier copies missing the version is constant within an interval.
    n_missed = F.col("seq") - F.row_number().over(_history_window(version_key))
    return (
        files.withColumn("n_missed", n_missed)
        .groupBy(*version_key, "n_missed")
        .agg(
            F.min("snapshot_name").alias("first_snapshot"),
            F.max("snapshot_name").alias("last_snapshot"),
            F.max_by("next_name", "seq").alias("ended_by"),
            F.count("*").alias("n_copies"),
            F.count_if("is_stored").alias("n_stored"),
        )
        .select(
            *FILE_KEY,
            "first_snapshot",
            "last_snapshot",
            "ended_by",
            "sha1",
            "n_copies",
            "n_stored",
        )
    )


def definition_changes(fleet: Fleet) -> DataFrame:
    """Detect schema drift: return each copy whose DDL changed, with its added and dropped columns.

    The column lists are null unless both archived definitions are intact. Only the definitions
    immediately before and after a change are read.
    """
    table_window = _history_window(TABLE_KEY)
    sha1 = F.col("ddl_sha1")
    is_changed = sha1 != F.lag(sha1).over(table_window)
    change_boundaries = (
        get_table_copies(fleet)
        .where(sha1 != "")
        .withColumns(
            {
                "is_changed": is_changed,
                "is_replaced": sha1 != F.lead(sha1).over(table_window),
            }
        )
        .where(F.col("is_changed") | F.col("is_replaced"))
    )
    column_names = F.when(F.col("verdict") == "ok", extract_column_names("ddl"))
    return (
        read_archived_definitions(fleet, change_boundaries)
        .select(*SNAPSHOT_TABLE_KEY, "is_changed", column_names.alias("columns"))
        .withColumn(
            "before", F.lag(F.struct("snapshot_name", "columns")).over(table_window)
        )
        .where("is_changed")
        .select(
            *SNAPSHOT_TABLE_KEY,
            F.col("before.snapshot_name").alias("previous_name"),
            joined(F.array_except("columns", "before.columns")).alias("added_columns"),
            joined(F.array_except("before.columns", "columns")).alias(
                "dropped_columns"
            ),
        )
    )


def churn_anomalies(fleet: Fleet) -> DataFrame:
    """Flag differential and incremental backups that stored an unusually large share of their files.

    The baseline is the median share per server and backup type, and the spread is the median
    absolute deviation (MAD). Both are robust to outliers, so mass rewrites do not skew them.
    """
    group_keys = [*SERVER_KEY, "letter"]
    stored_shares = (
        get_distinct_entries(
            fleet,
            is_stored_in_own_snapshot().alias("is_stored"),
            where=has_type_code("DI"),
        )
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.expr("int(1000 * count_if(is_stored) div count(*))").alias(
                "stored_permille"
            )
        )
    )
    readable_shares = pin(
        filter_to_readable_snapshots(fleet, stored_shares).withColumn(
            "letter", extract_type_code()
        )
    )
    baselines = readable_shares.groupBy(*group_keys).agg(
        _lower_median("stored_permille").alias("usual_permille"),
        F.count("*").alias("n_backups"),
    )
    shares_with_baseline = lookup_join(
        readable_shares, baselines.where(F.col("n_backups") >= MIN_BACKUPS), group_keys
    )
    spreads = shares_with_baseline.groupBy(*group_keys).agg(
        _lower_median("abs(stored_permille - usual_permille)").alias("spread_permille")
    )
    deviation = F.col("stored_permille") - F.col("usual_permille")
    is_anomaly = (deviation > ANOMALY_PERMILLE) & (
        deviation > ANOMALY_SPREADS * F.col("spread_permille")
    )
    return lookup_join(shares_with_baseline, spreads, group_keys).select(
        *SNAPSHOT_KEY,
        "stored_permille",
        "usual_permille",
        "spread_permille",
        is_anomaly.alias("is_anomaly"),
    )


def _history_window(partition_keys: list[str]) -> WindowSpec:
    return Window.partitionBy(*partition_keys).orderBy("snapshot_name")


def _lower_median(permille_expr: str) -> Column:
    """Return the exact lower median of a permille expression.

    This is cheap for any group size because Spark keeps counts for at most 1001 distinct values.
    """
    return F.expr(f"int(percentile_disc(0.5) WITHIN GROUP (ORDER BY {permille_expr}))")
