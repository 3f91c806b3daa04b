"""Writable repositories that store the archives and manifests for every server in a fleet.

A repository contains the same tables that a `Fleet` reads, so the rest of the library can list,
audit, verify and restore anything a job writes.
"""

from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import ClassVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapfleet.functions.status import FAILURE_SCHEMA
from snapfleet.functions.times import timestamp_ntz_literal
from snapfleet.keys import OBJECT_KEY, SERVER_KEY, SNAPSHOT_KEY
from snapfleet.plans.joins import (
    among,
    among_few,
    lookup_join,
    never_broadcast,
    not_among,
    not_among_few,
    union,
)
from snapfleet.plans.scratch import pin, qualify_path
from snapfleet.plans.tasks import (
    run_concurrently,
    repartition_for_transfer,
    create_local_df,
)
from snapfleet.plans.waves import Waves
from snapfleet.sources.fleet import SCHEMAS, Fleet, table_location
from snapfleet.sources.listing import list_files, list_levels
from snapfleet.sources.objects import (
    OBJECT_SCHEMA,
    IndexedObjects,
    Objects,
    with_archive_facts,
    with_snapshot_name,
)
from snapfleet.sources.packs import read_all_pack_rows, write_packs
from snapfleet.sources.payloads import (
    ADDRESS_TYPE,
    current_row_address,
    scan_packs,
    with_payloads,
)
from snapfleet.sources.storage import TEMP_FILE_PATTERN, Storage
from snapfleet.sources.tables import TableSet
from snapfleet.uris import normalise_uri

MANIFEST_TABLES = ("manifest_heads", "manifest_tables", "manifest_files")
REPOSITORY_TABLES = ("repo_entries", "repo_objects", *MANIFEST_TABLES)

# Exceptions raised by a failed Spark job or file operation.
JOB_ERRORS = (PySparkException, Py4JJavaError, OSError)

_FALLBACK_TABLES = {name: f"spare_{name}" for name in MANIFEST_TABLES}
_PRIMARY_AND_FALLBACK_TABLES = [*_FALLBACK_TABLES, *_FALLBACK_TABLES.values()]

# Packs are stored at `packs/<write>/server=<server_id>/snapshot=<snapshot_name>/<file>`.
PACKS = "packs"
# Layout that stores JSON manifests alongside the packs, in `manifests/<server_id>/<snapshot_name>`.
DESCRIBED = "described"
_PACK_DEPTH = 5


@dataclass(frozen=True)
class ManifestTables:
    """Flattened manifests for any number of snapshots."""

    heads: DataFrame
    tables: DataFrame
    files: DataFrame


class Repository:
    """A repository that packs its gzip archives into Parquet files.

    Most files in a column store are tiny, so packing saves a file system request and a block per
    file. An index records each object's location. Packs are partitioned by server and snapshot, so
    losing a pack affects only one snapshot. Deletes only update the index; see `reclaimable` for the
    packs they leave unreferenced. Each archive is a single value in a pack, which suits files under 1 GiB.
    """

    schemas: ClassVar[dict[str, str]] = {
        **{name: SCHEMAS[name] for name in REPOSITORY_TABLES},
        **{fallback: SCHEMAS[name] for name, fallback in _FALLBACK_TABLES.items()},
        "repo_objects": f"""
            server_id bigint, object_path string, modified_at timestamp_ntz, gz_size bigint, error string,
            address {ADDRESS_TYPE}""",
        "failures": FAILURE_SCHEMA,
        "quarantined_manifests": "server_id bigint, snapshot_name string, state string, reason string",
        "purge_plan": """
            server_id bigint, snapshot_name string, reason string, n_objects bigint, n_bytes bigint""",
        "purged_objects": "server_id bigint, object_path string, snapshot_name string, n_bytes bigint",
        "mirrored_objects": "server_id bigint, object_path string, sync_pass int",
        "faulty_snapshots": "server_id bigint, snapshot_name string",
        "scrubbed_snapshots": """
            server_id bigint, snapshot_name string, scrubbed_at timestamp_ntz, n_objects bigint, signature bigint""",
        "damaged_objects": "server_id bigint, object_path string, sha1 string, verdict string",
        "synthetic_files": f"{SCHEMAS['manifest_files']}, copied_from string, archive_path string",
    }

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.store = TableSet(spark, root, self.schemas)
        self.storage = Storage()

    @property
    def manifest_root(self) -> str | None:
        """The directory on `storage` for new snapshots' JSON manifests, or None if the layout has none."""
        return (
            f"{self._home}/manifests"
            if self.store.note("layout") == DESCRIBED
            else None
        )

    @staticmethod
    def clone(spark: SparkSession, source_dir: str, root: str) -> "Repository":
        """Return a writable shallow clone of the repository tables in a fleet's directory, created on first use.

        The clone shares the source's files but never writes to them, so the source's repository
        tables must not change while the clone is in use. Use `jobs.mirror` for an independent copy.
        """
        repository = Repository(spark, root)
        if not repository.store.version:
            parts = {
                name: [table_location(qualify_path(spark, source_dir), name)]
                for name in REPOSITORY_TABLES
            }
            fallback_parts = {
                fallback: parts[name] for name, fallback in _FALLBACK_TABLES.items()
            }
            repository.store.commit(
                replace=parts | fallback_parts,
                notes={"shared_objects": parts["repo_objects"]},
            )
        return repository

    def table(self, name: str) -> DataFrame:
        """Read a repository table as of the last commit.

        Selecting `payload` from `repo_objects` reads and may shuffle every payload; jobs use `objects` instead.
        """
        return (
            self._with_payloads() if name == "repo_objects" else self.store.read(name)
        )

    def objects(self) -> Objects:
        """Return the stored objects, as in `Fleet`. A corrupt or missing pack affects only its own objects."""
        return IndexedObjects(self.index(), self._packs)

    def index(self) -> DataFrame:
        """Return object metadata without payloads."""
        file = F.col("address.file")
        root = F.lit(self._packs.removesuffix(PACKS))
        full_path = F.when(
            file.startswith(f"{PACKS}/"), F.concat(root, file)
        ).otherwise(file)
        return self._read("repo_objects").withColumn(
            "address", F.col("address").withField("file", full_path)
        )

    def own_index(self) -> DataFrame:
        """Return the `index`, excluding objects that a clone shares with its source."""
        return self.index().where(F.col("address.file").startswith(f"{self._packs}/"))

    def pack_files(self) -> DataFrame:
        """List all packs in storage, indexed or not, with the `list_files` columns, `file` and the snapshot key."""
        root = create_local_df(self.spark, [(self._packs,)], "folder string")
        server, snapshot = (
            F.regexp_extract("relative_path", r"([^/=]*)/(?:\w+=)?([^/]*)/[^/]*\z", n)
            for n in (1, 2)
        )
        path_columns = {
            "server_id": server.try_cast("bigint"),
            "snapshot_name": snapshot,
            "file": F.concat_ws("/", "folder", "relative_path"),
        }
        return list_files(root, Storage(), fan_out=2).withColumns(path_columns)

    def manifest_documents(self) -> DataFrame:
        """List each snapshot's top-level files in `manifest_root`, as in `list_files`, plus `file_name` and `path`."""
        root = create_local_df(self.spark, [(self.manifest_root,)], "folder string")
        server, snapshot, file_name = (
            F.get(F.split("relative_path", "/"), i) for i in range(3)
        )
        path_columns = {
            "server_id": server.try_cast("bigint"),
            "snapshot_name": snapshot,
            "file_name": file_name,
            "path": F.concat_ws("/", "folder", "relative_path"),
        }
        files = (
            list_levels(root, self.storage, depth=3)
            .where(~F.col("is_dir"))
            .drop("is_dir")
        )
        return files.withColumns(path_columns).dropna(
            subset=[*SNAPSHOT_KEY, "file_name"]
        )

    def pack_contents(self, pack_listing: DataFrame | None = None) -> DataFrame:
        """Return the archive metadata and `address` of every readable object in the packs, indexed or not.

        Pass a freshly materialised `pack_files` result as `pack_listing` to avoid listing storage again.
        """
        packs = (pack_listing or pin(self.pack_files())).where(
            ~F.col("file").rlike(rf"/{TEMP_FILE_PATTERN}\z")
        )
        owned = read_all_pack_rows(repartition_for_transfer(packs, "n_bytes", "file"))
        owned = owned.withColumn("address", _relative_address(F.col("address")))
        shared = scan_packs(
            self.spark, self.store.note("shared_objects", []), OBJECT_SCHEMA
        )
        objects = with_archive_facts(union(owned, shared)).drop("payload")
        return objects.withColumn("is_present", F.lit(True)).withColumnRenamed(
            "actual_gz_size", "gz_size"
        )

    def replace_index(
        self, objects: DataFrame, snapshots: DataFrame, faulty: DataFrame, now: datetime
    ) -> None:
        """Overwrite the index with `objects` and the entries with `snapshots`; retain packs of `faulty` snapshots."""
        modified_at = timestamp_ntz_literal(now).alias("modified_at")
        tables = {
            "repo_objects": objects.select("*", modified_at),
            "repo_entries": _to_directory_entries(snapshots, modified_at),
            "faulty_snapshots": faulty,
        }
        self.store.commit(
            replace={
                name: [part] for name, part in self.store.stage_all(tables).items()
            }
        )

    def behind(self, fleet: Fleet) -> Fleet:
        """Return a fleet with the same servers, backed by this repository."""

        def load_table(name: str) -> DataFrame:
            return (
                self.table(name) if name in REPOSITORY_TABLES else getattr(fleet, name)
            )

        return Fleet(self.spark, load_table, fleet.now, self.objects)

    def as_fleet(self, now: datetime | None = None) -> Fleet:
        """Wrap this repository in a `Fleet`, for queries that do not need server tables."""
        return Fleet(self.spark, self.table, now, self.objects)

    def without_doomed(self, fleet: Fleet) -> Fleet:
        """Return the fleet without the snapshots pending deletion by an interrupted or failed purge."""
        if self.store.note("purge", "complete") == "complete":
            return fleet
        purge_plan = self.table("purge_plan")
        return fleet.replace(
            manifest_heads=not_among(fleet.manifest_heads, purge_plan, SNAPSHOT_KEY),
            repo_entries=not_among(
                with_snapshot_name(fleet.repo_entries), purge_plan, SNAPSHOT_KEY
            ),
        )

    def objects_in(self, snapshots: DataFrame) -> DataFrame:
        """Return the keys of the objects in the given snapshots' directories."""
        return among(with_snapshot_name(self.index()), snapshots, SNAPSHOT_KEY).select(
            *OBJECT_KEY
        )

    def add_archives(
        self,
        archives: DataFrame | Waves,
        snapshots: DataFrame,
        now: datetime,
        replacing: DataFrame | None = None,
    ) -> DataFrame:
        """Store each gzip `payload` at its `object_path` and create directory entries for `snapshots`.

        The same commit deletes the objects in `replacing`. Returns one write result per archive: the
        input `raw_size` and `sha1`, if any, and either the written `gz_size` or the write `error`.
        """
        return self._commit_objects(
            self._store(Waves.of(archives).map(as_archives)), snapshots, now, replacing
        )

    def copy_archives(
        self,
        copy_plan: DataFrame,
        snapshots: DataFrame,
        now: datetime,
        replacing: DataFrame | None = None,
    ) -> DataFrame:
        """Copy each `object_path` in the materialised `copy_plan` byte for byte to its `new_path`.

        Returns the destination key and `error` of each failed copy.
        """
        results = self._commit_objects(
            self._copy(copy_plan.select(*OBJECT_KEY, "new_path")),
            snapshots,
            now,
            replacing,
        )
        expected = (
            copy_plan.select(*SERVER_KEY, "new_path")
            .toDF(*OBJECT_KEY)
            .join(never_broadcast(results), OBJECT_KEY, "left")
        )
        error = F.when(
            F.col("modified_at").isNull(), "the original cannot be read"
        ).otherwise(F.col("error"))
        return expected.select(*OBJECT_KEY, error.alias("error")).dropna(subset="error")

    def add_manifests(self, manifests: ManifestTables, failures: DataFrame) -> None:
        """Write new manifests to the fallback tables, then to the primary tables, and commit.

        The snapshots and any failures from creating them become visible in the same commit.
        """
        self.store.commit(append=self._stage_manifests(manifests, failures=failures))

    def upsert_manifests(self, manifests: ManifestTables, rejected: DataFrame) -> None:
        """Upsert manifests by snapshot key and quarantine `rejected` in a single commit."""
        incoming_keys = manifests.heads.select(*SNAPSHOT_KEY).union(
            rejected.select(*SNAPSHOT_KEY)
        )
        quarantine = not_among(
            self.table("quarantined_manifests"), incoming_keys, SNAPSHOT_KEY
        ).unionByName(rejected)
        new_parts, retained_parts = run_concurrently(
            self.spark,
            partial(self._stage_manifests, manifests, quarantined_manifests=quarantine),
            partial(
                self._stage_all_without,
                _PRIMARY_AND_FALLBACK_TABLES,
                manifests.heads,
                SNAPSHOT_KEY,
            ),
        )
        self.store.commit(
            append=new_parts, replace=retained_parts | {"quarantined_manifests": []}
        )

    def add_failures(self, failures: DataFrame) -> None:
        """Append to the failure log."""
        self.store.commit(append={"failures": self.store.stage("failures", failures)})

    def recover_manifests(self) -> None:
        """Rebuild corrupt manifest tables from their fallback copies."""
        parts = self.store.stage_all(
            {name: self.table(fallback) for name, fallback in _FALLBACK_TABLES.items()}
        )
        self.store.commit(replace={name: [part] for name, part in parts.items()})

    def drop_manifests(self, snapshots: DataFrame) -> None:
        """Delete the given snapshots' manifests in a single commit."""
        self.store.commit(
            replace=self._stage_all_without(
                _PRIMARY_AND_FALLBACK_TABLES, snapshots, SNAPSHOT_KEY
            )
        )

    def drop_rows(
        self, name: str, to_delete: DataFrame, keys: list[str]
    ) -> list[Exception]:
        """Delete objects or entries that match `to_delete` on `keys`, and return any errors.

        `keys` may include `snapshot_name`, which matches the directory. No archives are read or written.
        A table part that cannot be rewritten is left unchanged and does not block deletes in other parts.
        """
        parts, errors = self._stage_without(name, to_delete, keys)
        self.store.commit(replace={name: parts})
        return errors

    def reclaimable(self) -> DataFrame:
        """Return the `path` and `n_bytes` of every file the repository no longer needs.

        The library never deletes files written by an earlier run. To reclaim the space, pass
        this list to the storage system's cleanup tooling while no job is running.
        """
        unused_dirs = [
            (part,) for name in self.schemas for part in self._unused_parts(name)
        ]
        stale_files = list_files(
            create_local_df(self.spark, unused_dirs, "folder string"),
            Storage(),
            fan_out=0,
        )
        files = union(stale_files, self._unneeded_archives())
        return files.select(
            F.concat_ws("/", "folder", "relative_path").alias("path"), "n_bytes"
        )

    @property
    def _home(self) -> str:
        """The base directory for packs: the repository root, unless it has adopted another repository's packs."""
        return self.store.note("home", self.store.root)

    @property
    def _packs(self) -> str:
        return normalise_uri(f"{self._home}/{PACKS}")

    def _own_packs(self) -> list[str]:
        return [self._packs] if Storage().exists(self._packs) else []

    def _with_payloads(self) -> DataFrame:
        return with_payloads(
            self.index(), self._own_packs() + self.store.note("shared_objects", [])
        )

    def _unneeded_archives(self) -> DataFrame:
        """List the JSON manifests of purged snapshots and the packs with no indexed objects.

        Excludes the packs of faulty snapshots and of purged snapshots that a retained snapshot references.
        """
        directories = with_snapshot_name(self.table("repo_entries"))
        referenced = (
            self.table("manifest_files")
            .select(*SERVER_KEY, "ref_name")
            .distinct()
            .toDF(*SNAPSHOT_KEY)
        )
        faulty = among(self.table("faulty_snapshots"), directories, SNAPSHOT_KEY)
        unindexed = not_among(
            self.pack_files(), self.index().select("address.file").distinct(), ["file"]
        )
        packs = not_among(
            unindexed,
            union(not_among(referenced, directories, SNAPSHOT_KEY), faulty),
            SNAPSHOT_KEY,
        )
        if not self.manifest_root:
            return packs
        return union(
            packs,
            not_among(
                self.manifest_documents(), self.table("manifest_heads"), SNAPSHOT_KEY
            ),
        )

    def _unused_parts(self, name: str) -> set[str]:
        table_dir = f"{self.store.root}/{name}"
        return {
            f"{table_dir}/{child}" for child, _ in Storage().children(table_dir)
        } - {*self.store.parts(name)}

    def _read(self, name: str, parts: list[str] | None = None) -> DataFrame:
        """Read rows for rewriting elsewhere; objects shared with a fleet's directory get their source row's address."""
        parts = self.store.parts(name) if parts is None else parts
        df = self.store.read(name, parts)
        if parts and "address" in df.columns:
            df = df.withColumn("address", F.coalesce("address", current_row_address()))
        return (
            df.where(F.col("error").isNull()).drop("error")
            if name == "repo_objects"
            else df
        )

    def _store(self, archives: Waves) -> DataFrame:
        """Write the archives and return the materialised write results."""
        results = archives.map(lambda batch: write_packs(batch, self._packs)).pinned()
        return results.withColumns(
            {
                "error": F.lit(None).cast("string"),
                "address": _relative_address(F.col("address")),
            }
        )

    def _copy(self, copy_plan: DataFrame) -> DataFrame:
        """Copy the objects and return write results for those whose source was readable."""
        sources = lookup_join(
            copy_plan,
            never_broadcast(self.index().select(*OBJECT_KEY, "address")),
            OBJECT_KEY,
        )
        copies = IndexedObjects(
            sources.withColumn("object_path", F.col("new_path")), self._packs
        )
        return self._store(copies.payloads().map(as_archives))

    def _commit_objects(
        self,
        objects: DataFrame,
        snapshots: DataFrame,
        now: datetime,
        replacing: DataFrame | None,
    ) -> DataFrame:
        modified_at = timestamp_ntz_literal(now).alias("modified_at")
        objects = objects.select("*", modified_at)
        directories = _to_directory_entries(
            not_among(
                snapshots, with_snapshot_name(self.table("repo_entries")), SNAPSHOT_KEY
            ),
            modified_at,
        )
        tables_to_rewrite = [] if replacing is None else ["repo_objects"]
        new_parts, retained_parts = run_concurrently(
            self.spark,
            partial(
                self.store.stage_all,
                {"repo_objects": objects, "repo_entries": directories},
            ),
            partial(self._stage_all_without, tables_to_rewrite, replacing, OBJECT_KEY),
        )
        self.store.commit(append=new_parts, replace=retained_parts)
        return self.spark.read.schema(objects.schema).parquet(new_parts["repo_objects"])

    def _stage_manifests(
        self, manifests: ManifestTables, **extra_tables: DataFrame
    ) -> dict[str, str]:
        """Stage the fallback tables, then copy them to the primary tables to verify that they are readable."""
        manifest_dfs = (manifests.heads, manifests.tables, manifests.files)
        fallback_dfs = {
            fallback: df.select(*StructType.fromDDL(self.schemas[fallback]).names)
            for fallback, df in zip(_FALLBACK_TABLES.values(), manifest_dfs)
        }
        staged = self.store.stage_all(fallback_dfs | extra_tables)
        copies = {
            name: self.store.read(fallback, [staged[fallback]])
            for name, fallback in _FALLBACK_TABLES.items()
        }
        return staged | self.store.stage_all(copies)

    def _stage_all_without(
        self, names: list[str], to_delete: DataFrame, keys: list[str]
    ) -> dict[str, list[str]]:
        rewrites = (
            partial(self._stage_without, name, to_delete, keys) for name in names
        )
        results = run_concurrently(self.spark, *rewrites)
        for _, errors in results:
            if errors:
                raise errors[0]
        return {name: parts for name, (parts, _) in zip(names, results)}

    def _stage_without(
        self, name: str, to_delete: DataFrame, keys: list[str]
    ) -> tuple[list[str], list[Exception]]:
        """Stage a copy-on-write delete of matching rows, and return the table's new part list and any errors."""
        parts, errors = self.store.parts(name), []
        owned_parts = {
            part: part.rpartition("/")[2]
            for part in parts
            if part.startswith(f"{self.store.root}/")
        }
        unchanged_parts = set()
        if len(owned_parts) > 1:
            with_part = self.store.read(name).withColumn(
                "part", F.expr("split_part(_metadata.file_path, '/', -2)")
            )
            matches = among_few(with_snapshot_name(with_part), to_delete, keys)
            # Safe to collect: there is at most one part name per commit.
            affected_dirs = {
                part for (part,) in matches.select("part").distinct().collect()
            }
            unchanged_parts = {
                part
                for part, dir_name in owned_parts.items()
                if dir_name not in affected_dirs
            }

        def rewrite_part(part: str) -> str:
            try:
                df = self._read(name, [part])
                return self.store.stage(
                    name,
                    not_among_few(with_snapshot_name(df), to_delete, keys).select(
                        *df.columns
                    ),
                )
            except JOB_ERRORS as error:
                errors.append(error)
                return part

        rewrites = (
            partial(rewrite_part, part) for part in parts if part not in unchanged_parts
        )
        return [
            *sorted(unchanged_parts),
            *run_concurrently(self.spark, *rewrites),
        ], errors


def as_archives(rows: DataFrame) -> DataFrame:
    """Select the stored archive columns from rows with a gzip `payload`, filling missing metadata with nulls."""
    column_types = {"raw_size": "bigint", "sha1": "string"}
    missing = {
        name: F.lit(None).cast(dtype)
        for name, dtype in column_types.items()
        if name not in rows.columns
    }
    return rows.withColumns(missing).select(*OBJECT_KEY, *column_types, "payload")


def _to_directory_entries(snapshots: DataFrame, modified_at: Column) -> DataFrame:
    return snapshots.select(
        *SERVER_KEY,
        F.col("snapshot_name").alias("entry_name"),
        F.lit(True).alias("is_dir"),
        modified_at,
    )


def _relative_address(address: Column) -> Column:
    """Convert a pack row's address to the index's relative form, which stays valid if the repository moves."""
    return address.withField(
        "file", F.substring_index(address["file"], "/", -_PACK_DEPTH)
    )
