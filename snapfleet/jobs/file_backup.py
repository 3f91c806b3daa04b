"""Back up files from a file system using a pinned file listing.

Spark shuffles only paths, not file contents. Each task streams its files directly to the archive, so
there is no file size limit. If a file is modified or deleted before it is copied, its table's backup fails.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapfleet.functions.compression import gzipped
from snapfleet.functions.names import has_type_code, extract_type_code
from snapfleet.functions.paths import (
    archive_path,
    definition_path,
    is_stored_in_own_snapshot,
    table_dir_columns,
)
from snapfleet.functions.status import to_failure_records
from snapfleet.functions.text import first_matching_label
from snapfleet.jobs.publish import RunClock, publish_snapshots
from snapfleet.jobs.scrub import get_reusable_history
from snapfleet.keys import FILE_KEY, SERVER_KEY, SNAPSHOT_KEY
from snapfleet.operators.delta import (
    match_unchanged,
    get_latest_full_snapshots,
    get_reusable_snapshots,
    get_stored_versions,
)
from snapfleet.plans.joins import (
    among,
    with_match_flags,
    never_broadcast,
    not_among,
    union,
)
from snapfleet.plans.scratch import pin
from snapfleet.plans.tasks import (
    run_concurrently,
    repartition_for_transfer,
    map_rows,
    estimate_transfer_tasks,
)
from snapfleet.sources.fleet import Fleet
from snapfleet.sources.folder_repository import FolderRepository, object_file
from snapfleet.sources.listing import PinnedTables
from snapfleet.sources.objects import with_snapshot_name
from snapfleet.sources.storage import Storage
from snapfleet.sources.transfers import ARCHIVE_RESULT_SCHEMA, archive_file, hash_file


def back_up_files(
    repository: FolderRepository, pinned: PinnedTables, now: datetime
) -> list[str]:
    """Archive pinned tables and files under their `snapshot_name`, one snapshot per server.

    A server's request is rejected if a differential or incremental snapshot has no full snapshot as
    its base, or if a partition snapshot does not contain exactly one table. Rejections are recorded
    as failures, and the distinct reasons are returned. Committed snapshots are skipped, and
    interrupted snapshots are resumed.
    """
    clock = RunClock(now)
    history = get_reusable_history(repository, repository.as_fleet(now))
    requests = pin(_get_pending_requests(history, pinned.tables))
    is_accepted = F.col("refusal").isNull()
    rejections = to_failure_records(
        requests.where(~is_accepted), "backup", "run", F.col("refusal")
    )
    summary = requests.agg(
        F.collect_set(F.when(is_accepted, extract_type_code())).alias("letters"),
        F.collect_set("refusal").alias("refusals"),
        F.bool_or("has_directory").alias("resumes"),
    ).first()
    if not summary.letters:
        repository.add_failures(rejections)
        return summary.refusals

    snapshots = requests.where(is_accepted).select(*SNAPSHOT_KEY)
    tables = among(pinned.tables, snapshots, SERVER_KEY).withColumns(
        table_dir_columns()
    )
    files = _plan_files(history, snapshots, pinned, set(summary.letters))
    needs_copy = is_stored_in_own_snapshot() & F.col("fault").isNull()
    copied_files, definitions = run_concurrently(
        repository.spark,
        partial(_copy, repository, files.where(needs_copy), pinned.storage),
        partial(_upload_definitions, repository, tables),
    )

    existing_objects = repository.objects_in(snapshots) if summary.resumes else None
    repository.register(
        union(copied_files, definitions).where(F.col("error").isNull()),
        snapshots,
        now,
        existing_objects,
    )
    files = union(
        copied_files.withColumn("fault", F.col("error")), files.where(~needs_copy)
    )
    publish_snapshots(
        repository, clock, snapshots, tables, files, definitions, rejections
    )
    return summary.refusals


def _get_pending_requests(history: Fleet, tables: DataFrame) -> DataFrame:
    """Return the uncommitted snapshots of `tables`, with any rejection reason in `refusal`."""
    requests = not_among(
        tables.groupBy(*SNAPSHOT_KEY).count(), history.manifest_heads, SNAPSHOT_KEY
    )
    requests = with_match_flags(
        requests, SNAPSHOT_KEY, has_directory=with_snapshot_name(history.repo_entries)
    )
    rejection_reason = first_matching_label(
        not_one_table=has_type_code("P") & (F.col("count") != 1),
        no_base=has_type_code("DI") & F.col("base_name").isNull(),
    )
    return requests.join(
        get_latest_full_snapshots(history), SERVER_KEY, "left"
    ).withColumn("refusal", rejection_reason)


def _plan_files(
    history: Fleet, snapshots: DataFrame, pinned: PinnedTables, type_codes: set[str]
) -> DataFrame:
    """Return the snapshots' files, each with its `object_path`, any `fault`, and any reusable stored version."""
    duplicate_key_error = F.when(
        F.count("*").over(Window.partitionBy(*FILE_KEY)) > 1, "clash"
    )
    files = (
        among(pinned.files, snapshots, SERVER_KEY)
        .withColumns(table_dir_columns())
        .withColumns({"object_path": archive_path(), "fault": duplicate_key_error})
    )
    if not (delta_type_codes := type_codes & {"D", "I"}):
        return pin(files.withColumn("ref_name", F.lit(None).cast("string")))

    # Files with no stored version of the same name and size cannot be reused; skip hashing to avoid reading them twice.
    versions = pin(
        get_stored_versions(
            history, get_reusable_snapshots(history, snapshots, delta_type_codes)
        )
    )
    known_sizes = never_broadcast(
        versions.withColumn("n_bytes", F.col("held.raw_size"))
    )
    files = with_match_flags(files, [*FILE_KEY, "n_bytes"], is_known=known_sizes)
    storage = pinned.storage

    def hash_if_known(is_known: bool, folder: str, relative_path: str) -> tuple:
        return hash_file(storage, folder, relative_path) if is_known else (None, None)

    repartitioned_files = files.repartition(
        estimate_transfer_tasks(pinned.files, "n_bytes"), "object_path"
    )
    input_columns = ["is_known", "folder", "relative_path"]
    # Each thread buffers its own chunks, and extra threads only help hide the I/O latency of remote storage.
    num_threads = max(
        (
            storage.threads_for(folder)
            for (folder,) in pinned.files.select("folder").take(1)
        ),
        default=1,
    )
    hashed_files = map_rows(
        repartitioned_files,
        hash_if_known,
        input_columns,
        "raw_size bigint, sha1 string",
        num_threads,
    )
    return pin(match_unchanged(hashed_files, versions))


def _upload_definitions(repository: FolderRepository, tables: DataFrame) -> DataFrame:
    archive_columns = {
        "object_path": definition_path(),
        "payload": gzipped(F.col("ddl").cast("binary")),
    }
    return repository.upload(tables.dropna(subset="ddl").withColumns(archive_columns))


def _copy(
    repository: FolderRepository, files: DataFrame, storage: Storage
) -> DataFrame:
    archive_storage = repository.storage
    archive_root = repository.archive_root

    def copy_file(
        folder: str, relative_path: str, n_bytes: int, modified_ns: int, path: str
    ) -> tuple:
        return archive_file(
            storage,
            f"{folder}/{relative_path}",
            (n_bytes, modified_ns),
            archive_storage,
            archive_root,
            path,
        )

    repartitioned_files = repartition_for_transfer(
        files.withColumn("path", object_file()), "n_bytes", "path"
    )
    input_columns = ["folder", "relative_path", "n_bytes", "modified_ns", "path"]
    return pin(
        map_rows(
            repartitioned_files,
            copy_file,
            input_columns,
            ARCHIVE_RESULT_SCHEMA,
            archive_storage.threads_for(archive_root),
        )
    )
