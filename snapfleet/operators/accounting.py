"""Logical size, stored size and references of each snapshot."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapfleet.functions.paths import (
    extract_data_directory,
    holder_name,
    is_stored_in_own_snapshot,
    non_default_disk,
)
from snapfleet.functions.text import (
    first_matching_label,
    joined,
    null_if_empty,
    format_byte_size,
)
from snapfleet.keys import SNAPSHOT_TABLE_KEY, SERVER_KEY, SNAPSHOT_KEY, TABLE_KEY
from snapfleet.operators.snapshots import (
    get_distinct_entries,
    filter_to_readable_snapshots,
    get_readable_snapshots,
)
from snapfleet.plans.joins import among, union
from snapfleet.sources.fleet import Fleet

# Raw and compressed sizes of all files in a snapshot, then of only the files it stores itself.
COUNTERS = ("raw_size", "gz_size", "repo_raw_size", "repo_gz_size")


def counter_sums() -> list[Column]:
    """Return aggregate expressions for `n_files` and the four `COUNTERS` over manifest entries."""
    sizes = [F.col("raw_size"), F.col("gz_size")]
    values = [
        *sizes,
        *(F.when(is_stored_in_own_snapshot(), size).otherwise(0) for size in sizes),
    ]
    sums = [F.sum(value).alias(name) for name, value in zip(COUNTERS, values)]
    return [F.count("*").alias("n_files"), *sums]


def rollup_all_levels(per_table: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate at table, database and snapshot level, labeling each row with `rollup_level`.

    An input row with a null table or database is a placeholder for a possibly empty database or
    snapshot. It guarantees an output row at that level without adding any at lower levels.
    """
    grouping_level = first_matching_label(
        "table",
        snapshot=F.grouping("db_name") == 1,
        database=F.grouping("table_name") == 1,
    )
    grouped = per_table.groupingSets(
        [SNAPSHOT_TABLE_KEY, SNAPSHOT_TABLE_KEY[:-1], SNAPSHOT_KEY], *SNAPSHOT_TABLE_KEY
    )
    key_level = first_matching_label(
        "table",
        snapshot=F.col("db_name").isNull(),
        database=F.col("table_name").isNull(),
    )
    aggregated = grouped.agg(grouping_level.alias("rollup_level"), *aggregates)
    return aggregated.where(F.col("rollup_level") == key_level)


def size_rollup(fleet: Fleet) -> DataFrame:
    """Return the file count and the four `COUNTERS` per table, database and readable snapshot."""
    per_table = (
        get_distinct_entries(fleet, "raw_size", "gz_size", "ref_name")
        .groupBy(*SNAPSHOT_TABLE_KEY)
        .agg(*counter_sums())
    )
    tables = filter_to_readable_snapshots(
        fleet, union(per_table, fleet.manifest_tables.select(*SNAPSHOT_TABLE_KEY))
    )
    sums = (F.zeroifnull(F.sum(name)).alias(name) for name in ("n_files", *COUNTERS))
    return rollup_all_levels(
        union(tables, get_readable_snapshots(fleet).select(*SNAPSHOT_KEY)), *sums
    )


def reference_rollup(fleet: Fleet) -> DataFrame:
    """List the snapshots and non-default disks referenced by each table, database and snapshot.

    References are derived from the manifest entries, not from the manifest header.
    """
    references = fleet.manifest_files.select(
        *SNAPSHOT_TABLE_KEY,
        null_if_empty("ref_name").alias("ref_name"),
        non_default_disk().alias("disk_name"),
    )
    return rollup_all_levels(
        filter_to_readable_snapshots(fleet, references.distinct()),
        F.size(F.collect_set("ref_name")).cast("bigint").alias("n_refs"),
        joined(F.collect_set("ref_name")).alias("ref_names"),
        joined(F.collect_set("disk_name")).alias("disk_names"),
    )


def bytes_by_holder(fleet: Fleet) -> DataFrame:
    """Break down each readable snapshot's file count and raw size by the snapshot storing the files."""
    entries = get_distinct_entries(
        fleet, holder_name().alias("holder_name"), "raw_size"
    )
    totals = entries.groupBy(*SNAPSHOT_KEY, "holder_name").agg(
        F.count("*").alias("n_files"), F.sum("raw_size").alias("raw_size")
    )
    return filter_to_readable_snapshots(fleet, totals)


def directory_holders(fleet: Fleet) -> DataFrame:
    """For each snapshot and data directory, return the latest snapshot storing any of its files."""
    directories = fleet.manifest_files.groupBy(
        *SNAPSHOT_TABLE_KEY, extract_data_directory().alias("dir_name")
    )
    return directories.agg(F.max(holder_name()).alias("holder_name"))


def largest_tables(fleet: Fleet, top: int = 3) -> DataFrame:
    """Return each server's `top` tables by stored size, with their share and compression ratio."""
    copy_sizes = (
        get_distinct_entries(
            fleet, "gz_size", "raw_size", where=is_stored_in_own_snapshot()
        )
        .groupBy(*SNAPSHOT_TABLE_KEY)
        .agg(F.sum("gz_size").alias("gz_size"), F.sum("raw_size").alias("raw_size"))
    )
    table_sizes = (
        filter_to_readable_snapshots(fleet, copy_sizes)
        .groupBy(*TABLE_KEY)
        .agg(
            F.sum("gz_size").alias("repo_gz_size"),
            F.sum("raw_size").alias("repo_raw_size"),
        )
    )
    server_sizes = table_sizes.groupBy(*SERVER_KEY).agg(
        F.sum("repo_gz_size").alias("server_size")
    )
    # Spark keeps only `top` rows per server and task before this window's shuffle.
    size_window = Window.partitionBy(*SERVER_KEY).orderBy(
        F.desc("repo_gz_size"), "db_name", "table_name"
    )
    ranked = table_sizes.withColumn("size_rank", F.row_number().over(size_window))
    return (
        ranked.where(F.col("size_rank") <= top)
        .join(server_sizes, SERVER_KEY)
        .select(
            *TABLE_KEY,
            "size_rank",
            "repo_gz_size",
            "repo_raw_size",
            F.try_divide("repo_gz_size", "server_size").alias("server_share"),
            F.try_divide("repo_gz_size", "repo_raw_size").alias("gz_ratio"),
        )
    )


def snapshot_report(fleet: Fleet, base: int = 1024) -> DataFrame:
    """Report each readable snapshot's type, timestamps and `COUNTERS` in human-readable units.

    Differential and incremental backups list their declared references in `refs_text`. Partition
    backups list their partitions in `partitions_text`.
    """
    snapshots = get_readable_snapshots(fleet)
    sizes = (
        get_distinct_entries(fleet, "raw_size", "gz_size", "ref_name")
        .groupBy(*SNAPSHOT_KEY)
        .agg(*counter_sums())
    )
    is_partition_backup = F.col("backup_type") == "part"
    is_delta_backup = F.col("backup_type").isin("diff", "incr")
    qualified_partition = F.concat(
        "db_name", F.lit("."), "table_name", F.lit(":"), "label"
    )
    partitions = (
        among(fleet.manifest_tables, snapshots.where(is_partition_backup), SNAPSHOT_KEY)
        .withColumn("label", F.explode("partition_labels"))
        .groupBy(*SNAPSHOT_KEY)
        .agg(F.collect_set(qualified_partition).alias("partitions"))
    )

    def format_array(column_name: str) -> Column:
        return F.coalesce(joined(column_name, " "), F.lit(""))

    return (
        snapshots.join(sizes, SNAPSHOT_KEY, "left")
        .join(partitions, SNAPSHOT_KEY, "left")
        .fillna(0, list(COUNTERS))
        .select(
            *SNAPSHOT_KEY,
            "backup_type",
            "start_date",
            "stop_date",
            *(
                format_byte_size(F.col(counter), base).alias(
                    counter.replace("size", "text")
                )
                for counter in COUNTERS
            ),
            F.when(is_delta_backup, format_array("ref_names")).alias("refs_text"),
            F.when(is_partition_backup, format_array("partitions")).alias(
                "partitions_text"
            ),
        )
    )
