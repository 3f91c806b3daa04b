"""Backup and restore filters.

A filter is a list of databases, each with a list of tables. It is normalized into *scopes*: an
empty array for a whole server, `[db]` for a database and `[db, table]` for a table. Each table
belongs to three scopes, so a single equi-join applies the filters for the whole fleet.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfleet.keys import SERVER_KEY, TABLE_KEY
from snapfleet.operators.catalog import get_tables_with_data
from snapfleet.plans.joins import among, with_match_flags, not_among, union
from snapfleet.sources.fleet import Fleet


def backup_selection(fleet: Fleet) -> DataFrame:
    """Return the tables selected for backup on each server.

    A null filter selects everything. A null table list selects the whole database, while an empty
    list selects no tables. If a server's filter has an error, nothing is selected for that server,
    so a misspelled name cannot silently leave a table without backups.
    """
    return not_among(
        apply_backup_filter(fleet), backup_filter_errors(fleet), SERVER_KEY
    )


def apply_backup_filter(fleet: Fleet, tables: DataFrame | None = None) -> DataFrame:
    """Apply the backup filters, including those with errors, to `tables` (default: all tables with data)."""
    scopes = _get_filter_scopes(
        fleet.server_configs, "backup_filter", whole_database=F.col("has_no_list")
    )
    return _filter_by_scope(
        get_tables_with_data(fleet) if tables is None else tables, scopes
    )


def backup_filter_errors(fleet: Fleet) -> DataFrame:
    """Find databases and tables that are listed in a backup filter but have no data on that server.

    Tables in an unknown database are not reported individually.
    """
    catalog = get_tables_with_data(fleet)
    filter_items = _explode_filter_items(fleet.server_configs, "backup_filter")
    unmatched_items = with_match_flags(
        not_among(filter_items, catalog, TABLE_KEY),
        [*SERVER_KEY, "db_name"],
        has_db=catalog,
    )
    return (
        unmatched_items.where(~F.col("has_db") | F.col("names_table"))
        .select(
            *SERVER_KEY,
            "db_name",
            F.when(F.col("has_db"), F.col("table_name")).alias("table_name"),
            F.when(F.col("has_db"), "unknown_table")
            .otherwise("unknown_database")
            .alias("problem"),
        )
        .distinct()
    )


def apply_restore_filter(fleet: Fleet, tables: DataFrame) -> DataFrame:
    """Return the `tables` that match the restore filters.

    Unlike in a backup filter, an empty table list selects the whole database. Unknown names
    are not errors, because an old snapshot may not contain every table.
    """
    scopes = _get_filter_scopes(
        fleet.server_configs, "restore_filter", whole_database=~F.col("names_table")
    )
    return _filter_by_scope(tables, scopes)


def _explode_filter_items(configs: DataFrame, filter_column: str) -> DataFrame:
    """Explode filters into one row per listed table, plus one row per element that lists no tables."""
    elements = configs.select(*SERVER_KEY, F.explode(filter_column).alias("element"))
    items = elements.select(
        *SERVER_KEY,
        "element.db_name",
        F.col("element.table_names").isNull().alias("has_no_list"),
        F.posexplode_outer("element.table_names").alias("position", "table_name"),
    )
    return items.withColumn("names_table", F.col("position").isNotNull()).drop(
        "position"
    )


def _get_filter_scopes(
    configs: DataFrame, filter_column: str, whole_database: Column
) -> DataFrame:
    scope = F.slice(
        F.array("db_name", "table_name"), 1, F.when(whole_database, 1).otherwise(2)
    )
    server_scope = F.array().cast("array<string>")
    return union(
        _explode_filter_items(configs, filter_column).select(
            *SERVER_KEY, scope.alias("scope")
        ),
        configs.where(F.col(filter_column).isNull()).select(
            *SERVER_KEY, server_scope.alias("scope")
        ),
    )


def _filter_by_scope(tables: DataFrame, scopes: DataFrame) -> DataFrame:
    table_scopes = F.array(
        *(F.slice(F.array("db_name", "table_name"), 1, n) for n in range(3))
    )
    scoped_tables = tables.withColumn("scope", F.explode(table_scopes))
    return among(scoped_tables, scopes, [*SERVER_KEY, "scope"]).drop("scope").distinct()
