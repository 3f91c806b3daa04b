"""Repositories that store archives as individual files on local or remote storage."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfleet.functions.compression import digest_archive, gunzip_text
from snapfleet.functions.paths import (
    archive_path,
    is_stored_in_own_snapshot,
    first_path_segment,
)
from snapfleet.keys import SNAPSHOT_TABLE_KEY, OBJECT_KEY, SERVER_KEY, SNAPSHOT_KEY
from snapfleet.plans.joins import among, with_match_flags, lookup_join, not_among
from snapfleet.plans.scratch import pin, qualify_path
from snapfleet.plans.tasks import repartition_for_transfer, map_rows, read_with
from snapfleet.plans.waves import Waves
from snapfleet.sources.listing import list_files
from snapfleet.sources.manifest_json import (
    MANIFEST_FILE,
    UNCOMPRESSED_MANIFEST_FILE,
    FALLBACK_MANIFEST_FILE,
)
from snapfleet.sources.objects import Objects, with_snapshot_name
from snapfleet.sources.repository import DESCRIBED, Repository, as_archives
from snapfleet.sources.storage import TEMP_FILE_PATTERN, Storage
from snapfleet.sources.tables import TableSet
from snapfleet.sources.transfers import (
    DESTINATION_COLUMNS,
    EXTRACT_RESULT_SCHEMA,
    WRITE_RESULT_SCHEMA,
    read_archive_chunks,
    extract_archive,
    write_file,
)


def object_file(path: Column | str = "object_path") -> Column:
    """Return an object's path relative to the root folder shared by all servers."""
    return F.concat_ws("/", "server_id", path)


def name_in_snapshot() -> Column:
    """Return an object's path relative to its snapshot directory."""
    return F.get(F.split("object_path", "/", 2), 1)


def is_manifest_file() -> Column:
    """Return whether `object_path` refers to one of a snapshot's JSON manifests."""
    return F.coalesce(
        name_in_snapshot().isin(
            MANIFEST_FILE, UNCOMPRESSED_MANIFEST_FILE, FALLBACK_MANIFEST_FILE
        ),
        F.lit(False),
    )


@dataclass(frozen=True)
class FileObjects(Objects):
    """Objects stored as files under `root`, with their `stored_path` and `gz_size` recorded in `index`.

    Inspection and extraction stream each file, so they support archives of any size.
    """

    index: DataFrame
    root: str
    storage: Storage

    def among(self, selection: DataFrame, keys: list[str]) -> "FileObjects":
        return replace(
            self, index=among(with_snapshot_name(self.index), selection, keys)
        )

    def sized(self) -> DataFrame:
        return self.index.select(*OBJECT_KEY, "gz_size")

    def inspected(self, with_text: bool = False) -> DataFrame:
        output_schema = "actual_raw_size bigint, actual_sha1 string" + (
            ", text string" if with_text else ""
        )
        digests = self._read(
            _digest_and_decompress if with_text else digest_archive, output_schema
        )
        return digests.select(
            *OBJECT_KEY, F.col("gz_size").alias("actual_gz_size"), "read.*"
        )

    def payloads(self) -> Waves:
        return Waves.of(self.table().select(*OBJECT_KEY, "payload"))

    def table(self) -> DataFrame:
        """Return the index with each object's `payload`, which is null if the file cannot be read."""
        return self._read(_concat_chunks, "payload binary").select(
            *self.index.columns, "read.payload"
        )

    def extract(
        self, files: DataFrame, storage: Storage, threads: int = 1
    ) -> DataFrame:
        root, source_storage = self.root, self.storage
        target_storage = replace(
            storage,
            attempts=source_storage.attempts,
            pause_seconds=source_storage.pause_seconds,
        )

        def extract_file(source: str, *destination: str) -> tuple:
            return extract_archive(
                target_storage,
                lambda: read_archive_chunks(source_storage, root, source),
                *destination,
            )

        path_overrides = self.index.where("stored_path <> object_path").select(
            *OBJECT_KEY, "stored_path"
        )
        source = object_file(F.coalesce("stored_path", "object_path"))
        resolved = (
            lookup_join(files, path_overrides, OBJECT_KEY, "left")
            .withColumn("source", source)
            .drop("stored_path")
        )
        repartitioned = repartition_for_transfer(resolved, "raw_size", "source")
        threads = max(threads, source_storage.threads_for(root))
        return map_rows(
            repartitioned,
            extract_file,
            ["source", *DESTINATION_COLUMNS],
            EXTRACT_RESULT_SCHEMA,
            threads,
        )

    def _read(
        self,
        process_chunks: Callable[[Iterable[bytes | None]], tuple],
        output_schema: str,
    ) -> DataFrame:
        """Return the index with a `read` struct of each file's `is_present` flag and `process_chunks` output."""
        root, storage = self.root, self.storage

        def read(path: str) -> tuple:
            try:
                return True, *storage.retrying(
                    lambda: process_chunks(read_archive_chunks(storage, root, path))
                )
            except OSError as error:
                return (
                    None if isinstance(error, FileNotFoundError) else True
                ), *process_chunks([None])

        threads = storage.threads_for(root)
        result = read_with(
            read,
            object_file("stored_path"),
            f"is_present boolean, {output_schema}",
            threads,
        )
        return repartition_for_transfer(
            self.index, "gz_size", "object_path"
        ).withColumn("read", result)


class FolderRepository(Repository):
    """A repository with one gzip file per archive, at `<archive_root>/<server_id>/<object_path>`.

    Archives can be stored on any `Storage`, have no size limit and open with plain `gunzip`. Each
    snapshot folder also contains its manifest, so the tables under `root` are only an index. If an
    adopted object is not at the path given by its manifest, `stored_path` records its actual location.
    """

    schemas = Repository.schemas | {"repo_objects": """
            server_id bigint, object_path string, modified_at timestamp_ntz, gz_size bigint, error string,
            stored_path string"""}

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        archive_root: str | None = None,
        storage: Storage | None = None,
    ) -> None:
        super().__init__(spark, root)
        self.storage = storage or Storage()
        self.archive_root = qualify_path(
            spark,
            archive_root or f"{self.store.root}/archives",
            self.storage.filesystem,
        )

    @property
    def manifest_root(self) -> str:
        """Root folder for manifests, which are stored alongside the archives."""
        return self.archive_root

    def objects(self) -> FileObjects:
        """Return an accessor for the archive files. See `Fleet.objects`."""
        return FileObjects(self.index(), self.archive_root, self.storage)

    def index(self) -> DataFrame:
        """Return the object index, with `stored_path` defaulting to `object_path`. See `Repository.index`."""
        return self._read("repo_objects").withColumn(
            "stored_path", F.coalesce("stored_path", "object_path")
        )

    def upload(self, archives: DataFrame | Waves) -> DataFrame:
        """Write each gzip `payload` to its file without indexing it, and return the write results."""
        return self._store(Waves.of(archives).map(as_archives)).select(
            *OBJECT_KEY, "gz_size", "error"
        )

    def register(
        self,
        objects: DataFrame,
        snapshots: DataFrame,
        now: datetime,
        replacing: DataFrame | None = None,
    ) -> None:
        """Index already written objects with their `gz_size`, and register their snapshot directories."""
        metadata_columns = [
            name for name in ("gz_size", "stored_path") if name in objects.columns
        ]
        self._commit_objects(
            objects.select(*OBJECT_KEY, *metadata_columns), snapshots, now, replacing
        )

    def folder_files(self) -> DataFrame:
        """List the files that exist in the server folders, regardless of the index."""
        root = self.spark.range(1).select(F.lit(self.archive_root).alias("folder"))
        key_columns = {
            "server_id": first_path_segment("relative_path").try_cast("bigint"),
            "object_path": F.get(F.split("relative_path", "/", 2), 1),
        }
        # Repartition the listing at each level: server, snapshot, database, table and data directory.
        return (
            list_files(root, self.storage, fan_out=5)
            .withColumns(key_columns)
            .dropna(subset=OBJECT_KEY)
        )

    def archive_files(self) -> DataFrame:
        """Return `folder_files` excluding manifests."""
        return self.folder_files().where(~is_manifest_file())

    def _with_payloads(self) -> DataFrame:
        return self.objects().table()

    def _store(self, archives: Waves) -> DataFrame:
        root, storage = self.archive_root, self.storage

        def write_archive(
            server_id: int, object_path: str, payload: bytes | None
        ) -> tuple:
            return write_file(
                storage, root, f"{server_id}/{object_path}", lambda: [payload or b""]
            )

        input_columns = [*OBJECT_KEY, "payload"]
        threads = storage.threads_for(root)
        return archives.map(
            lambda batch: map_rows(
                batch, write_archive, input_columns, WRITE_RESULT_SCHEMA, threads
            )
        ).pinned()

    def _unneeded_archives(self) -> DataFrame:
        """Find unreferenced files that were logically deleted or left partially written by lost executors.

        Other files that the repository never tracked, such as those awaiting adoption, are excluded.
        """

        def find_deleted_rows(table_name: str, keys: list[str]) -> DataFrame:
            historical_rows = with_snapshot_name(
                self._read(
                    table_name,
                    [
                        *self.store.parts_ever(table_name)
                        & self._unused_parts(table_name)
                    ],
                )
            )
            return not_among(
                historical_rows, with_snapshot_name(self._read(table_name)), keys
            )

        table_dirs = self.table("manifest_tables").select(
            *SNAPSHOT_TABLE_KEY, "db_dir", "table_dir"
        )
        reused = lookup_join(
            self.table("manifest_files").where(~is_stored_in_own_snapshot()),
            table_dirs,
            SNAPSHOT_TABLE_KEY,
            "left",
        )
        unescaped = reused.withColumns(
            {"db_dir": F.col("db_name"), "table_dir": F.col("table_name")}
        )
        referenced = self.index().select(*SERVER_KEY, "stored_path").toDF(*OBJECT_KEY)
        for entries in (reused, unescaped):
            referenced = referenced.union(
                entries.select(*SERVER_KEY, archive_path("ref_name"))
            )

        files = with_snapshot_name(self.folder_files())
        files = with_match_flags(
            files,
            OBJECT_KEY,
            is_dropped=find_deleted_rows("repo_objects", OBJECT_KEY),
            is_needed=referenced,
        )
        files = with_match_flags(
            files,
            SNAPSHOT_KEY,
            is_purged=find_deleted_rows("repo_entries", SNAPSHOT_KEY),
        )
        is_temp_file = F.col("object_path").rlike(rf"/{TEMP_FILE_PATTERN}\z")
        return files.where(
            (F.col("is_dropped") | F.col("is_purged") | is_temp_file)
            & ~F.col("is_needed")
        )

    def _copy(self, moves: DataFrame) -> DataFrame:
        root, storage = self.archive_root, self.storage

        def copy_archive(source_path: str, target_path: str) -> tuple:
            return write_file(
                storage,
                root,
                target_path,
                lambda: read_archive_chunks(storage, root, source_path),
            )

        resolved = lookup_join(moves, self.index(), OBJECT_KEY).withColumn(
            "source", object_file("stored_path")
        )
        files = resolved.withColumn("object_path", F.col("new_path")).withColumn(
            "path", object_file()
        )
        repartitioned = repartition_for_transfer(
            pin(files.drop("stored_path")), "gz_size", "path"
        )
        write_results = map_rows(
            repartitioned,
            copy_archive,
            ["source", "path"],
            WRITE_RESULT_SCHEMA,
            storage.threads_for(root),
        )
        return write_results.select(*OBJECT_KEY, "gz_size", "error")


LAYOUTS = {"packs": Repository, DESCRIBED: Repository, "folders": FolderRepository}


def open_repository(
    spark: SparkSession, root: str, layout: str | None = None
) -> Repository:
    """Open the repository at `root`. Its layout (see `LAYOUTS`) is fixed at creation and defaults to packs."""
    store = TableSet(spark, root, {})
    resolved_layout = (
        store.note("layout", "packs") if store.version else layout or "packs"
    )
    if resolved_layout not in LAYOUTS or layout not in (None, resolved_layout):
        raise ValueError(f"{root} cannot have the layout {layout}")
    if not store.version and resolved_layout != "packs":
        store.commit(notes={"layout": resolved_layout})
    return LAYOUTS[resolved_layout](spark, root)


def _concat_chunks(chunks: Iterable[bytes | None]) -> tuple[bytes | None]:
    chunks = list(chunks)
    return (None if None in chunks else b"".join(chunks),)


def _digest_and_decompress(chunks: Iterable[bytes | None]) -> tuple:
    (archive,) = _concat_chunks(chunks)
    return *digest_archive([archive]), gunzip_text(archive)
