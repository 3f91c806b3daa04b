"""Restore planning: snapshot and table selection, disk routing and ATTACH statements."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapfleet.functions.ddl import (
    UNPARTITIONED,
    is_number,
    partition_literal,
    qualified_table_name,
    quote_sql_literal,
)
from snapfleet.functions.paths import (
    DEFAULT_DISK,
    disk_or_default,
    holder_name,
    table_restore_path,
)
from snapfleet.functions.text import first_matching_label, null_if_empty
from snapfleet.keys import (
    SNAPSHOT_TABLE_KEY,
    MANIFEST_ENTRY_KEY,
    SERVER_KEY,
    SNAPSHOT_KEY,
)
from snapfleet.operators.selection import apply_restore_filter
from snapfleet.operators.snapshots import (
    FORMAT_VERSION,
    is_backed_up,
    get_manifest_states,
    get_readable_snapshots,
)
from snapfleet.plans.joins import among, lookup_join
from snapfleet.sources.fleet import Fleet

_TARGET_DISK_KEY = [*SERVER_KEY, "target_disk"]


def restore_point(fleet: Fleet) -> DataFrame:
    """Select each server's restore point: the configured snapshot, or the latest readable one if unset.

    An unusable snapshot never falls back to another; `outcome` reports why none can be restored.
    """
    latest_snapshots = (
        get_readable_snapshots(fleet)
        .groupBy(*SERVER_KEY)
        .agg(F.max("snapshot_name").alias("newest"))
    )
    requested_snapshots = fleet.server_configs.join(
        latest_snapshots, SERVER_KEY, "left"
    ).select(
        *SERVER_KEY,
        F.coalesce(null_if_empty("restore_name"), "newest").alias("snapshot_name")
    )
    outcome = first_matching_label(
        "unsupported_version",
        no_backups=F.col("snapshot_name").isNull(),
        not_found=F.col("readable").isNull(),
        unreadable=~F.col("readable"),
        ok=F.col("format_version") == FORMAT_VERSION,
    )
    selected_name = F.when(F.col("readable"), F.col("snapshot_name"))
    return requested_snapshots.join(
        get_manifest_states(fleet), SNAPSHOT_KEY, "left"
    ).select(
        *SERVER_KEY, selected_name.alias("snapshot_name"), outcome.alias("outcome")
    )


def get_selected_tables(fleet: Fleet) -> DataFrame:
    """Return the tables in `restore_selection` with all their manifest columns."""
    restore_points = restore_point(fleet).where(F.col("outcome") == "ok")
    return apply_restore_filter(
        fleet, among(fleet.manifest_tables, restore_points, SNAPSHOT_KEY)
    )


def restore_selection(fleet: Fleet) -> DataFrame:
    """List the tables in each server's restore point that match its restore filter, including failed ones."""
    return get_selected_tables(fleet).select(*SNAPSHOT_TABLE_KEY, "backup_status")


def get_target_disks(fleet: Fleet) -> DataFrame:
    """Return each server's manually configured disks, or its discovered disks if none are configured."""
    is_configured = F.col("origin") == "config"
    has_configured = F.bool_or(is_configured).over(Window.partitionBy(*SERVER_KEY))
    return (
        fleet.server_disks.where(F.col("origin").isin("config", "target"))
        .withColumn("has_configured", has_configured)
        .where(is_configured == F.col("has_configured"))
        .select(
            *SERVER_KEY,
            F.col("disk_name").alias("target_disk"),
            "root_path",
            "free_bytes"
        )
    )


def route_entries(fleet: Fleet, tables: DataFrame) -> DataFrame:
    """Apply the `storage_routing` rules to the manifest entries of successfully backed-up `tables`."""
    disks = get_target_disks(fleet)

    def build_placement(route: Column) -> Column:
        return F.struct(route.alias("route"), "target_disk", "root_path", "free_bytes")

    same_disk_routes = disks.select(
        *SERVER_KEY,
        F.col("target_disk").alias("disk_name"),
        build_placement(F.lit("own")).alias("own")
    )
    # Files whose disk is missing on the target all take the same route, so resolve it once per server.
    fallback_configs = fleet.server_configs.withColumn(
        "target_disk", F.when(F.col("disk_fallback"), DEFAULT_DISK)
    )
    route = first_matching_label(
        "skip", fallback=F.col("root_path").isNotNull(), abort=F.col("disk_strict")
    )
    missing_disk_routes = (
        fallback_configs.join(disks, _TARGET_DISK_KEY, "left")
        .withColumn("target_disk", F.when(route == "fallback", DEFAULT_DISK))
        .select(*SERVER_KEY, build_placement(route).alias("otherwise"))
    )

    restorable_tables = lookup_join(
        tables.where(is_backed_up()).select(*SNAPSHOT_TABLE_KEY, "db_dir", "table_dir"),
        missing_disk_routes,
        SERVER_KEY,
    )
    files = (
        lookup_join(fleet.manifest_files, restorable_tables, SNAPSHOT_TABLE_KEY)
        .withColumn("disk_name", disk_or_default())
        .distinct()
    )
    return (
        lookup_join(files, same_disk_routes, [*SERVER_KEY, "disk_name"], "left")
        .withColumn("placement", F.coalesce("own", "otherwise"))
        .select(*fleet.manifest_files.columns, "db_dir", "table_dir", "placement.*")
        .withColumn("dest_path", F.concat(table_restore_path("root_path"), "file_name"))
    )


def storage_routing(fleet: Fleet) -> DataFrame:
    """Return the target disk and path of every file to restore.

    A file is routed to its original disk (`own`) if the target has it, or else to the default disk
    (`fallback`) if allowed. Otherwise its route is `abort` if `disk_strict` is set and `skip` if not.
    """
    routed_entries = route_entries(fleet, get_selected_tables(fleet))
    return routed_entries.select(
        *MANIFEST_ENTRY_KEY, "route", "target_disk", "dest_path"
    )


def restore_capacity(fleet: Fleet) -> DataFrame:
    """Report, per target disk, whether the files fit, the bytes to fetch and the source snapshot count."""
    return (
        route_entries(fleet, get_selected_tables(fleet))
        .dropna(subset="target_disk")
        .groupBy(*_TARGET_DISK_KEY)
        .agg(
            F.count("*").alias("n_files"),
            F.count_if(F.col("route") == "fallback").alias("n_fallback"),
            F.sum("raw_size").alias("needed_bytes"),
            F.sum("gz_size").alias("fetch_bytes"),
            F.count_distinct(holder_name()).alias("n_holders"),
            F.max("free_bytes").alias("free_bytes"),
        )
        .withColumn("fits", F.col("needed_bytes") <= F.col("free_bytes"))
    )


def build_attach_statements(tables: DataFrame) -> DataFrame:
    """Build the ATTACH PARTITION statements for the given manifest tables.

    Unpartitioned tables are attached by directory, and partitioned tables by partition label.
    """
    by_dir = F.col("by_dir")
    attach_names = F.when(by_dir, F.col("dir_names")).otherwise(
        F.col("partition_labels")
    )
    name = F.col("attach_name")
    kind = F.col("attach_kind")
    partition_expr = F.when(
        kind == "dir", F.concat(F.lit("ID "), quote_sql_literal(name))
    ).otherwise(partition_literal(name))
    statement = F.format_string(
        "ALTER TABLE %s ATTACH PARTITION %s", qualified_table_name(), partition_expr
    )
    return (
        tables.withColumn(
            "by_dir", F.col("partition_labels") == F.array(F.lit(UNPARTITIONED))
        )
        .select(
            *SNAPSHOT_TABLE_KEY,
            by_dir,
            F.explode(F.array_distinct(attach_names)).alias("attach_name")
        )
        .dropna(subset="attach_name")
        .withColumn(
            "attach_kind",
            first_matching_label("text", dir=by_dir, number=is_number(name)),
        )
        .select(*SNAPSHOT_TABLE_KEY, name, kind, statement.alias("attach_sql"))
    )


def partition_attach(fleet: Fleet) -> DataFrame:
    """Return the ATTACH PARTITION statements that make each server's restored data queryable."""
    return build_attach_statements(get_selected_tables(fleet).where(is_backed_up()))
