"""Streaming jobs that join files, archives and manifest rows against static tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfleet.functions.compression import gzipped, payload_digest_columns
from snapfleet.functions.paths import holder_name, is_stored_in_own_snapshot
from snapfleet.functions.status import FAILURE_SCHEMA, to_failure_records
from snapfleet.functions.text import first_matching_label
from snapfleet.keys import (
    MANIFEST_ENTRY_KEY,
    FILE_KEY,
    OBJECT_KEY,
    SERVER_KEY,
    SNAPSHOT_KEY,
    TABLE_KEY,
)
from snapfleet.operators.delta import (
    FILE_VERSION_KEY,
    get_chain_members,
    get_stored_versions,
)
from snapfleet.operators.inventory import with_file_names
from snapfleet.operators.selection import backup_selection
from snapfleet.operators.snapshots import get_readable_snapshots
from snapfleet.operators.verification import verdict, with_archive_paths
from snapfleet.plans.joins import (
    among,
    among_most,
    with_match_flags,
    lookup_join,
    never_broadcast,
    split_by_bloom_filter,
    union,
)
from snapfleet.plans.scratch import pin
from snapfleet.plans.tasks import run_concurrently
from snapfleet.sources.fleet import SCHEMAS, Fleet
from snapfleet.sources.objects import TableObjects, with_snapshot_name
from snapfleet.sources.payloads import PayloadSelection
from snapfleet.streaming.job import OutputTable, StreamJob

_PATH_KEY = [*SERVER_KEY, "file_path"]
_FOUND_VERDICTS = ("ok", "corrupt", "mismatch")


def _get_latest_versions(rows: DataFrame) -> DataFrame:
    latest = F.max(F.struct("last_snapshot", "sha1", "raw_size", "holder_name"))
    files_df = rows.groupBy(*FILE_KEY).agg(
        F.min("first_snapshot").alias("first_snapshot"), latest.alias("latest")
    )
    return files_df.select(*FILE_KEY, "first_snapshot", "latest.*")


def _sum_verdict_counts(rows: DataFrame) -> DataFrame:
    count_columns = (name for name in rows.columns if name.startswith("n_"))
    return rows.groupBy(*SNAPSHOT_KEY).agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in count_columns)
    )


class ContinuousBackup(StreamJob):
    """Archives the frozen files of the selected tables as they arrive.

    Each path is marked `reused` if the server's snapshot chain already stores the file, `failed` if
    it is unreadable, and `stored` otherwise. Archive names include the full path to avoid collisions
    between disks, and each archive is committed atomically with its `files` row. Only hashes and row
    addresses go through the streaming state and joins; a second scan fetches the payloads to store.
    """

    outputs = {
        "archives": OutputTable(SCHEMAS["repo_objects"]),
        "files": OutputTable(
            """server_id bigint, db_name string, table_name string, file_path string,
            file_name string, action string, ref_name string, raw_size bigint, sha1 string"""
        ),
        "failures": OutputTable(FAILURE_SCHEMA),
    }

    def __init__(self, fleet: Fleet, folder: str) -> None:
        super().__init__(fleet, folder)
        ref_name = F.col("held.snapshot_name").alias("ref_name")
        versions_df = get_stored_versions(fleet, get_chain_members(fleet)).select(
            *FILE_VERSION_KEY, ref_name
        )
        self._selected, self._versions = run_concurrently(
            fleet.spark,
            partial(pin, backup_selection(fleet)),
            partial(pin, versions_df),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        hashed_df = with_file_names(stream).select(
            *FILE_KEY, "file_path", "modified_at", "address", *payload_digest_columns()
        )
        return hashed_df.dropDuplicates(_PATH_KEY)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        selected_df = lookup_join(self.cached(batch_df), self._selected, TABLE_KEY)
        action = first_matching_label(
            "stored",
            failed=F.col("sha1").isNull(),
            reused=F.col("ref_name").isNotNull(),
        )
        joined_df = selected_df.join(
            among(self._versions, batch_df, FILE_VERSION_KEY), FILE_VERSION_KEY, "left"
        )
        joined_df = self.cached(joined_df.withColumn("action", action))
        files_df = joined_df.select(
            *TABLE_KEY,
            "file_path",
            "file_name",
            "action",
            "ref_name",
            "raw_size",
            "sha1",
        )
        payload_waves = PayloadSelection(
            joined_df.where(F.col("action") == "stored"), SCHEMAS["frozen_files"]
        ).waves()
        object_path = F.format_string("continuous/%s.gz", "file_path").alias(
            "object_path"
        )
        columns = (
            *SERVER_KEY,
            object_path,
            gzipped("payload").alias("payload"),
            "modified_at",
        )
        error_message = F.concat("file_path", F.lit(": unreadable"))
        failures_df = to_failure_records(
            files_df.where(F.col("action") == "failed"), "backup", "file", error_message
        )
        self.save(
            archives=payload_waves.map(lambda df: df.select(*columns)),
            files=files_df,
            failures=failures_df,
        )

    def result(self) -> DataFrame:
        return self.read("files")


class ManifestIngest(StreamJob):
    """Indexes the latest backed-up version of each file from a stream of manifest rows.

    The latest snapshot takes precedence regardless of arrival order. Rows from unreadable snapshots
    and rows with a malformed hash are written to `quarantine` with the rejection reason.
    """

    outputs = {
        "index": OutputTable(
            """server_id bigint, db_name string, table_name string, file_name string,
            first_snapshot string, last_snapshot string, sha1 string, raw_size bigint,
            holder_name string""",
            _get_latest_versions,
        ),
        "quarantine": OutputTable(
            f"{SCHEMAS['manifest_files']}, reason string", lambda df: df.distinct()
        ),
    }

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        reason = first_matching_label(
            snapshot_not_readable=~F.col("is_readable"),
            malformed_sha1=~F.col("sha1").rlike(r"\A[0-9a-f]{40}\z"),
        )
        flagged_df = with_match_flags(
            batch_df, SNAPSHOT_KEY, is_readable=get_readable_snapshots(self.fleet)
        )
        checked_df = flagged_df.withColumn("reason", reason).drop("is_readable")
        snapshot_name = F.col("snapshot_name")
        valid_df = checked_df.where(F.col("reason").isNull()).withColumns(
            {
                "first_snapshot": snapshot_name,
                "last_snapshot": snapshot_name,
                "holder_name": holder_name(),
            }
        )
        self.save(
            index=_get_latest_versions(valid_df),
            quarantine=checked_df.dropna(subset="reason").distinct(),
        )

    def result(self) -> DataFrame:
        return self.read("index")


class ArchiveScrub(StreamJob):
    """Verifies archives as they arrive and counts the verdicts per readable snapshot.

    Archives that fail verification are appended to `alerts`. Objects that match no stored manifest
    entry are ignored, and expected objects are counted as missing until they arrive.
    """

    outputs = {
        "health": OutputTable(
            "server_id bigint, snapshot_name string, n_ok bigint, n_corrupt bigint, n_mismatch bigint",
            _sum_verdict_counts,
        ),
        "alerts": OutputTable(
            """server_id bigint, snapshot_name string, db_name string, table_name string,
            file_name string, object_path string, verdict string"""
        ),
    }

    def __init__(self, fleet: Fleet, folder: str) -> None:
        super().__init__(fleet, folder)
        stored_df = among_most(
            fleet.manifest_files.where(is_stored_in_own_snapshot()),
            get_readable_snapshots(fleet),
            SNAPSHOT_KEY,
        )
        expected_df = with_archive_paths(
            fleet, stored_df.select(*MANIFEST_ENTRY_KEY, "ref_name", "sha1").distinct()
        )
        self._expected = pin(
            expected_df.select(*MANIFEST_ENTRY_KEY, "object_path", "sha1")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        actual_df = self.cached(
            TableObjects(batch_df)
            .inspected()
            .select(*OBJECT_KEY, "is_present", "actual_sha1")
        )
        # Prefilter by snapshot: a stored entry's object is in its own snapshot's directory, and a batch spans few snapshots.
        candidates_df, _ = split_by_bloom_filter(
            self._expected, with_snapshot_name(actual_df), SNAPSHOT_KEY
        )
        matched_df = lookup_join(candidates_df, never_broadcast(actual_df), OBJECT_KEY)
        verdicts_df = self.cached(
            matched_df.select(
                *MANIFEST_ENTRY_KEY, "object_path", verdict().alias("verdict")
            )
        )
        counts = (
            F.count_if(F.col("verdict") == label).alias(f"n_{label}")
            for label in _FOUND_VERDICTS
        )
        self.save(
            health=verdicts_df.groupBy(*SNAPSHOT_KEY).agg(*counts),
            alerts=verdicts_df.where(F.col("verdict") != "ok"),
        )

    def result(self) -> DataFrame:
        expected_df = self._expected.select(*SNAPSHOT_KEY, F.lit(1).alias("n_expected"))
        n_missing = F.col("n_expected") - sum(
            F.col(f"n_{label}") for label in _FOUND_VERDICTS
        )
        return _sum_verdict_counts(union(expected_df, self.read("health"))).withColumn(
            "n_missing", n_missing
        )
