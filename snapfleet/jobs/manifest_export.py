"""Export flat manifests as nested version 1 JSON, for tools that read that format."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfleet.functions.paths import non_default_disk
from snapfleet.functions.text import joined, null_if_empty
from snapfleet.keys import SNAPSHOT_TABLE_KEY, MANIFEST_ENTRY_KEY, SNAPSHOT_KEY
from snapfleet.operators.accounting import COUNTERS, rollup_all_levels, counter_sums
from snapfleet.operators.snapshots import FORMAT_VERSION, get_readable_snapshots
from snapfleet.plans.joins import among, among_most, union
from snapfleet.plans.scratch import pin, qualify_path
from snapfleet.plans.tasks import map_rows
from snapfleet.sources.fleet import Fleet
from snapfleet.sources.json_trees import json_line, read_lines, write_documents
from snapfleet.sources.manifest_json import (
    JSON_COUNTERS,
    MANIFEST_SCHEMA,
    MANIFEST_FILE,
    FALLBACK_MANIFEST_FILE,
)
from snapfleet.sources.repository import ManifestTables
from snapfleet.sources.storage import Storage

# Closing braces of the objects enclosing a database line, a table line and a file line.
_IN_DBS = "}" * 2
_IN_TABLES = "}" * 4
_IN_FILES = "}" * 6


def export_manifests(
    fleet: Fleet, folder: str, storage: Storage | None = None
) -> DataFrame:
    """Export readable snapshots with `write_json_manifests` and return a summary read back from each file."""
    storage = storage or Storage()
    root = qualify_path(fleet.spark, folder, storage.filesystem)
    manifests = ManifestTables(
        get_readable_snapshots(fleet), fleet.manifest_tables, fleet.manifest_files
    )
    written = write_json_manifests(manifests, root, storage)
    summary_schema = "n_dbs bigint, n_tables bigint, n_files bigint, n_off_default bigint, head string"
    summaries = map_rows(
        written.select(*SNAPSHOT_KEY),
        partial(_summarize_manifest, storage, root),
        SNAPSHOT_KEY,
        summary_schema,
    )
    return (
        pin(summaries)
        .withColumn("head", F.from_json("head", MANIFEST_SCHEMA))
        .withColumns(
            {name: F.col("head")[field] for name, field in JSON_COUNTERS.items()}
        )
        .withColumn("ref_names", F.coalesce(joined("head.reference"), F.lit("")))
        .drop("head")
    )


def write_json_manifests(
    manifests: ManifestTables, root: str, storage: Storage
) -> DataFrame:
    """Return a DataFrame that writes each version 1 manifest to `<root>/<server_id>/<snapshot_name>` when evaluated.

    The fallback copy is written first, and each file is written atomically. Counters and
    reference lists are computed from the entries. A definition's compressed size is its table's
    `ddl_gz_size`, or 0 if that is missing.
    """
    heads = manifests.heads.where(F.col("format_version") == FORMAT_VERSION)
    tables = among(manifests.tables, heads, SNAPSHOT_KEY)
    if "ddl_gz_size" not in tables.columns:
        tables = tables.withColumn("ddl_gz_size", F.lit(0))
    source_columns = [
        null_if_empty("ref_name").alias("ref_name"),
        non_default_disk().alias("disk_name"),
    ]
    files = manifests.files.select(
        *MANIFEST_ENTRY_KEY, "raw_size", "gz_size", "sha1", *source_columns
    )
    # Range partitioning co-locates a table's entries, so they compress well and are pre-aggregated before the next shuffle.
    files = pin(
        among_most(files, tables, SNAPSHOT_TABLE_KEY)
        .repartitionByRange(*MANIFEST_ENTRY_KEY)
        .distinct()
    )
    totals = pin(_aggregate_manifest_totals(heads, tables, files))

    def get_totals(level: str) -> DataFrame:
        return totals.where(F.col("rollup_level") == level)

    lines = union(
        get_totals("snapshot")
        .join(heads, SNAPSHOT_KEY)
        .select(*SNAPSHOT_KEY, F.inline(_snapshot_lines())),
        get_totals("database").select(*SNAPSHOT_KEY, F.inline(_database_lines())),
        get_totals("table")
        .join(tables, SNAPSHOT_TABLE_KEY)
        .select(*SNAPSHOT_KEY, F.inline(_table_lines())),
        files.select(*SNAPSHOT_KEY, F.inline(_file_lines())),
    )
    return write_documents(
        lines,
        files.count(),
        SNAPSHOT_KEY,
        root,
        [FALLBACK_MANIFEST_FILE, MANIFEST_FILE],
        storage,
    )


def _aggregate_manifest_totals(
    heads: DataFrame, tables: DataFrame, files: DataFrame
) -> DataFrame:
    """Aggregate the counters, `reference` and `storages` at every rollup level. Empty lists become null."""

    def collect_sorted_set(name: str) -> Column:
        return F.when(F.count(name) > 0, F.sort_array(F.collect_set(name)))

    totals_by_source = files.groupBy(*SNAPSHOT_TABLE_KEY, "ref_name", "disk_name").agg(
        *counter_sums()
    )
    return rollup_all_levels(
        union(
            totals_by_source,
            tables.select(*SNAPSHOT_TABLE_KEY),
            heads.select(*SNAPSHOT_KEY),
        ),
        *(F.zeroifnull(F.sum(name)).alias(JSON_COUNTERS[name]) for name in COUNTERS),
        collect_sorted_set("ref_name").alias("reference"),
        collect_sorted_set("disk_name").alias("storages"),
    )


def _snapshot_lines() -> Column:
    head = F.struct(
        F.col("snapshot_name").alias("name"),
        F.col("backup_type").alias("type"),
        F.col("format_version").alias("version"),
        *("start_date", "stop_date", *JSON_COUNTERS.values(), "reference"),
    )
    return F.array(
        json_line([], _unclosed_json_object(head, "dbs"), inside="", opens=_IN_DBS),
        json_line(["filter"], '"filter":{', inside="}", opens="}"),
    )


def _database_lines() -> Column:
    db = F.col("db_name")
    record = F.struct(*JSON_COUNTERS.values(), "reference")
    return F.array(
        json_line(
            ["dbs", db],
            _json_member(db, _unclosed_json_object(record, "metadata")),
            _IN_DBS,
            opens="}}",
        ),
        json_line(["dbs", db, "tables"], '"tables":{', _IN_DBS + "}", opens="}"),
        json_line(["filter", db], _json_member(db, F.lit("[")), inside="}}", opens="]"),
    )


def _table_lines() -> Column:
    db, table = F.col("db_name"), F.col("table_name")
    definition = F.struct(
        F.zeroifnull("ddl_size").alias("size"),
        F.zeroifnull("ddl_gz_size").alias("bsize"),
        F.coalesce("ddl_sha1", F.lit("")).alias("sha1"),
    )
    record = F.struct(
        *(
            *JSON_COUNTERS.values(),
            "db_dir",
            "table_dir",
            "backup_status",
            "reference",
            "storages",
        ),
        F.col("partition_labels").alias("partitions"),
        F.col("dir_names").alias("dirs"),
        definition.alias("metadata"),
    )
    return F.array(
        json_line(
            ["dbs", db, "metadata", table],
            _json_member(table, _to_json(definition)),
            _IN_TABLES,
        ),
        json_line(
            ["dbs", db, "tables", table],
            _json_member(table, _unclosed_json_object(record, "files")),
            _IN_TABLES,
            "}}",
        ),
        json_line(["filter", db, table], _to_json_string(table), inside="}}]"),
    )


def _file_lines() -> Column:
    record = F.struct(
        F.col("raw_size").alias("size"),
        F.col("gz_size").alias("bsize"),
        "sha1",
        F.col("ref_name").alias("reference"),
        F.col("disk_name").alias("storage"),
    )
    path = ["dbs", F.col("db_name"), "tables", F.col("table_name"), F.col("file_name")]
    return F.array(
        json_line(path, _json_member(F.col("file_name"), _to_json(record)), _IN_FILES)
    )


def _to_json(value: Column) -> Column:
    return F.to_json(value, {"ignoreNullFields": "true"})


def _to_json_string(text: Column) -> Column:
    return F.btrim(_to_json(F.array(text)), F.lit("[]"))


def _json_member(key: Column, value: Column) -> Column:
    return F.concat(_to_json_string(key), F.lit(":"), value)


def _unclosed_json_object(record: Column, last_field: str) -> Column:
    """Serialize `record` with `last_field` appended as an open object whose members follow on later lines."""
    return F.regexp_replace(_to_json(record), r"\}\z", f',"{last_field}":{{')


def _summarize_manifest(
    storage: Storage, root: str, server_id: int, snapshot_name: str
) -> tuple:
    """Return a written manifest's line counts by type, and its first line as a complete JSON object.

    Quotes inside names are escaped, so the marker substrings cannot match within a name.
    """
    lines = read_lines(storage, f"{root}/{server_id}/{snapshot_name}/{MANIFEST_FILE}")
    head = next(lines)[1].rpartition(',"dbs":{')[0] + "}"
    n_dbs = n_tables = n_files = n_off_default = 0
    for depth, text in lines:
        if depth == len(_IN_FILES):
            n_files += 1
            n_off_default += ',"storage":"' in text
        elif depth == len(_IN_TABLES):
            n_tables += ',"files":{' in text
        elif depth == len(_IN_DBS):
            n_dbs += ',"metadata":{' in text
    return n_dbs, n_tables, n_files, n_off_default, head
