"""Live catalog of each server: tables, partitions and DDL."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfleet.functions import ddl
from snapfleet.functions.paths import table_dir_columns
from snapfleet.functions.text import byte_length, matches_pattern
from snapfleet.keys import DIRECTORY_KEY, SERVER_KEY, TABLE_KEY
from snapfleet.plans.joins import lookup_join
from snapfleet.sources.fleet import Fleet

# The server's internal database, which is never backed up.
SYSTEM_DATABASE = "system"


def is_user_table() -> Column:
    """Return whether the row's table is outside the system database."""
    return F.col("db_name") != SYSTEM_DATABASE


def get_active_directories(fleet: Fleet) -> DataFrame:
    """Return the active data directories, deduplicated per `partition_label`."""
    return (
        fleet.live_dirs.where("is_active")
        .select(*DIRECTORY_KEY, "partition_label")
        .distinct()
    )


def get_tables_with_data(fleet: Fleet) -> DataFrame:
    """Return the keys of user tables that have an active directory."""
    return (
        fleet.live_dirs.where(F.col("is_active") & is_user_table())
        .select(*TABLE_KEY)
        .distinct()
    )


def with_partition_match(fleet: Fleet, partitions: DataFrame) -> DataFrame:
    """Add `is_match`: whether `partition_label` matches the server's `partition_arg` pattern."""
    patterns = fleet.server_configs.select(*SERVER_KEY, "partition_arg")
    is_match = matches_pattern("partition_label", "partition_arg")
    flagged = lookup_join(partitions, patterns, SERVER_KEY, "left").withColumn(
        "is_match", is_match
    )
    return flagged.drop("partition_arg")


def catalog_tables(fleet: Fleet) -> DataFrame:
    """Count the active partitions and directories of each table that has data to back up."""
    return (
        fleet.live_dirs.where(F.col("is_active") & is_user_table())
        .groupBy(*TABLE_KEY)
        .agg(
            F.count_distinct("partition_label").alias("n_partitions"),
            F.count_distinct("dir_name").alias("n_dirs"),
        )
    )


def catalog_partitions(fleet: Fleet) -> DataFrame:
    """List the active partitions of all databases, flagging those a partition backup would include."""
    partitions = get_active_directories(fleet).groupBy(*TABLE_KEY, "partition_label")
    flagged = with_partition_match(fleet, partitions.agg(F.count("*").alias("n_dirs")))
    return flagged.select(*TABLE_KEY, "partition_label", "n_dirs", "is_match")


def table_path() -> Column:
    """Return a table's relative data path on each disk, which depends on the database engine."""
    uuid_path = F.concat_ws(
        "/", F.lit("store"), F.substring("table_uuid", 1, 3), "table_uuid"
    )
    name_path = F.concat_ws("/", F.lit("data"), "db_dir", "table_dir")
    return F.when(
        (F.col("db_engine") == "Atomic") & (F.length("table_uuid") >= 3), uuid_path
    ).when(F.col("db_engine") == "Ordinary", name_path)


def definition_metadata() -> dict[str, Column]:
    """Return the size and checksum columns that a manifest records for `ddl`."""
    return {"ddl_size": byte_length("ddl"), "ddl_sha1": F.sha1("ddl")}


def table_definitions(fleet: Fleet) -> DataFrame:
    """Return each table's directory names, data path, and DDL size and checksum."""
    return (
        fleet.live_tables.withColumns(table_dir_columns() | definition_metadata())
        .withColumn("table_path", table_path())
        .select(*TABLE_KEY, "db_dir", "table_dir", "table_path", "ddl_size", "ddl_sha1")
    )


def restorable_definitions(fleet: Fleet) -> DataFrame:
    """Rewrite each table's DDL for a restore, setting `changed` if it differs from the original."""
    rewritten = fleet.live_tables.withColumn("new_ddl", ddl.restorable(F.col("ddl")))
    is_changed = ~F.col("new_ddl").eqNullSafe(F.col("ddl"))
    return rewritten.select(*TABLE_KEY, "new_ddl", is_changed.alias("changed"))


def standalone_definitions(fleet: Fleet) -> DataFrame:
    """Strip replication from each table's DDL for use on a standalone server.

    `lost_variant` warns when other engine behavior, such as replacing rows, is also removed.
    """
    return fleet.live_tables.select(
        *TABLE_KEY,
        ddl.without_replication(F.col("ddl")).alias("new_ddl"),
        ddl.extract_replicated_variant("ddl").alias("lost_variant"),
    )
