"""Tests for streaming jobs across restarts, micro-batch boundaries and out-of-order input."""

import gzip
import random
from datetime import timedelta

import pytest

from snapfleet import Fleet, Storage
from snapfleet.streaming import repository_sql, run_log_sql
from snapfleet.streaming.repository import (
    ArchiveScrub,
    ContinuousBackup,
    ManifestIngest,
)
from snapfleet.streaming.run_log import (
    CopyThroughput,
    RetryBursts,
    RunProgress,
    StalledRuns,
)
from snapfleet.streaming.source import read_file_stream, read_backfill_stream
from tests import brute_force
from tests.fleets import NOW, sha1, write_table
from tests.helpers import (
    SimulatedCrash,
    assert_same_rows,
    read_folder_files,
    collect_rows,
    sql_rows,
    stop_at,
    table_rows,
    collect_tuples,
)


def check_archives(job, folder):
    stored = {
        (row["server_id"], f"continuous/{row['file_path']}.gz", row["sha1"])
        for row in collect_rows(job.result())
        if row["action"] == "stored"
    }
    archives = [
        (row["server_id"], row["object_path"], sha1(gzip.decompress(row["payload"])))
        for row in collect_rows(job.read("archives"))
    ]
    assert sorted(archives) == sorted(stored)
    assert (
        job.read("failures").count()
        == job.result().where("action = 'failed'").count()
        > 0
    )


def check_quarantine(job, folder):
    rejected = collect_rows(job.read("quarantine"))
    assert {row["reason"] for row in rejected} == {
        "snapshot_not_readable",
        "malformed_sha1",
    }
    assert len(rejected) == len(
        {brute_force.row_key(row, brute_force.ENTRY_KEY) for row in rejected}
    )


def check_alerts(job, folder):
    damaged = [
        row
        for row in brute_force.stored_files_in_readable_snapshots(folder)
        if row["verdict"] in ("corrupt", "mismatch")
    ]
    columns = (*brute_force.ENTRY_KEY, "verdict")
    assert_same_rows(
        collect_rows(job.read("alerts").select(*columns)),
        [brute_force.select_columns(row, columns) for row in damaged],
    )


def check_late_events(job, folder):
    late_events_sql = """SELECT DISTINCT * FROM run_log
        WHERE event_kind = 'copy' AND received_at > logged_at + INTERVAL 1 HOUR"""
    assert_same_rows(
        collect_rows(job.read("late_events")), sql_rows(folder, late_events_sql)
    )


@pytest.mark.parametrize(
    ("job_class", "table", "sql", "check_side_tables"),
    [
        (
            ContinuousBackup,
            "frozen_files",
            repository_sql.CONTINUOUS_BACKUP_SQL,
            check_archives,
        ),
        (
            ManifestIngest,
            "manifest_files",
            repository_sql.LATEST_VERSIONS_SQL,
            check_quarantine,
        ),
        (ArchiveScrub, "repo_objects", None, check_alerts),
        (RunProgress, "run_log", run_log_sql.RUN_PROGRESS_SQL, None),
        (CopyThroughput, "run_log", run_log_sql.COPY_THROUGHPUT_SQL, check_late_events),
        (RetryBursts, "run_log", run_log_sql.RETRY_BURSTS_SQL, None),
        (StalledRuns, "run_log", run_log_sql.STALLED_RUNS_SQL, None),
    ],
    ids=lambda value: value.__name__ if isinstance(value, type) else "",
)
def test_output_is_exactly_once_across_crashes_before_and_after_commit(
    spark, hostile_folder, tmp_path, job_class, table, sql, check_side_tables
):
    rows = random.Random(5).sample(
        table_rows(hostile_folder, table), k=len(table_rows(hostile_folder, table))
    )
    (tmp_path / "in").mkdir()
    for file_index in range(4):
        write_table(tmp_path / f"in/{file_index}.parquet", table, rows[file_index::4])
    fleet = Fleet.read(spark, hostile_folder)
    stream = read_file_stream(spark, table, str(tmp_path / "in"), 1)

    class CrashAfterCommitJob(job_class):
        def commit(self, *args, **kwargs):
            super().commit(*args, **kwargs)
            raise SimulatedCrash("stopped on purpose")

    with stop_at(job_class, "commit", call=2):
        job_class(fleet, str(tmp_path / "out")).drain(stream)
    with pytest.raises(Exception, match="stopped on purpose"):
        CrashAfterCommitJob(fleet, str(tmp_path / "out")).drain(stream)
    job = job_class(fleet, str(tmp_path / "out"))

    expected = (
        sql_rows(hostile_folder, sql)
        if sql
        else brute_force.stream_archive_scrub(hostile_folder)
    )
    assert_same_rows(collect_rows(job.drain(stream)), expected)
    assert job.last_batch_id == 3
    if check_side_tables:
        check_side_tables(job, hostile_folder)


@pytest.fixture
def deliver(spark, empty_folder, tmp_path):
    """Provide a function that streams (run ID, kind, seconds after `NOW`) events to a job and returns its result."""
    (tmp_path / "in").mkdir()
    event_times = []

    def run_job(job_class, *events):
        rows = []
        for run_id, kind, offset_seconds in events:
            logged_at = NOW + timedelta(seconds=offset_seconds)
            rows.append(
                {
                    "log_id": len(event_times),
                    "server_id": 1,
                    "run_id": run_id,
                    "event_kind": kind,
                    "logged_at": logged_at,
                }
            )
            event_times.append(logged_at)
        write_table(tmp_path / f"in/{len(event_times)}.parquet", "run_log", rows)
        job = job_class(Fleet.read(spark, empty_folder), str(tmp_path / "out"))
        return job.drain(read_file_stream(spark, "run_log", str(tmp_path / "in"), 1))

    return run_job


def test_late_retry_merges_two_bursts(deliver):
    assert collect_tuples(
        deliver(RetryBursts, (1, "retry", 0), (1, "retry", 120)), "n_retries"
    ) == [(1,), (1,)]
    assert collect_tuples(deliver(RetryBursts, (2, "retry", 60))) == [
        (1, NOW, NOW + timedelta(seconds=120), 3)
    ]


def test_batch_does_not_list_or_rewrite_earlier_batches(
    spark, hostile_folder, tmp_path, monkeypatch
):
    rows = table_rows(hostile_folder, "run_log")
    listed_uris = []
    original_children = Storage.children
    monkeypatch.setattr(
        Storage,
        "children",
        lambda storage, uri: listed_uris.append(uri) or original_children(storage, uri),
    )
    (tmp_path / "in").mkdir()
    job = RetryBursts(Fleet.read(spark, hostile_folder), str(tmp_path / "out"))
    files_by_run = []
    for file_indices in (range(2), range(2, 5)):
        for file_index in file_indices:
            write_table(
                tmp_path / f"in/{file_index}.parquet", "run_log", rows[file_index::5]
            )
        job.drain(read_file_stream(spark, "run_log", str(tmp_path / "in"), 1))
        files_by_run.append(read_folder_files(tmp_path / "out/bursts"))

    assert len(listed_uris) == 1 and files_by_run[0].items() < files_by_run[1].items()
    folders = sorted(
        folder.name[11:].rpartition("-")[0] for folder in tmp_path.glob("out/bursts/*")
    )
    assert folders == [
        "0-batch",
        "1-batch",
        "1-merged",
        "2-batch",
        "3-batch",
        "4-batch",
        "4-merged",
    ]
    assert all("4-merged-" in file for file in job.result().inputFiles())
    assert_same_rows(
        collect_rows(job.result()),
        sql_rows(hostile_folder, run_log_sql.RETRY_BURSTS_SQL),
    )


def test_advancing_event_time_raises_alerts_and_late_finish_corrects_them(deliver):
    assert deliver(
        StalledRuns, (1, "start", 0), (2, "start", 0), (3, "copy", 1800)
    ).isEmpty()
    assert collect_tuples(
        deliver(StalledRuns, (3, "copy", 1801)), "run_id", "alert"
    ) == [
        (1, "stalled"),
        (2, "stalled"),
    ]
    assert collect_tuples(
        deliver(StalledRuns, (1, "finish", 1800), (2, "finish", 1801)),
        "run_id",
        "alert",
    ) == [(2, "slow")]


@pytest.mark.parametrize("n_files", [1, 6])
def test_backfill_stream_uses_multiple_batches_and_reads_appended_files(
    spark, hostile_folder, tmp_path, n_files
):
    rows = table_rows(hostile_folder, "run_log")
    table_path = tmp_path / "run_log.parquet"
    table_path.mkdir()
    for file_index in range(n_files):
        write_table(
            table_path / f"{file_index}.parquet",
            "run_log",
            rows[50:][file_index::n_files],
        )
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 11)

    def run_backfill() -> RunProgress:
        job = RunProgress(Fleet.read(session, str(tmp_path)), str(tmp_path / "out"))
        job.drain(
            read_backfill_stream(
                session, "run_log", str(tmp_path), str(tmp_path / "batches")
            )
        )
        return job

    assert run_backfill().last_batch_id >= 2
    write_table(table_path / "late.parquet", "run_log", rows[:50])
    assert_same_rows(
        collect_rows(run_backfill().result()),
        sql_rows(hostile_folder, run_log_sql.RUN_PROGRESS_SQL),
    )
    assert spark.read.parquet(f"{tmp_path}/batches/pieces").count() == (
        len(rows) - 50 if n_files == 1 else 0
    )
    assert len(list(tmp_path.glob("out/checkpoint/state/0/[0-9]*"))) == 11


def test_small_initial_backfill_does_not_limit_later_batch_size(
    spark, hostile_folder, tmp_path
):
    rows = table_rows(hostile_folder, "run_log")
    table_path = tmp_path / "run_log.parquet"
    batch_sizes = []
    table_path.mkdir()
    for name, new_rows in {"first": rows[:3], "later": rows[3:303]}.items():
        write_table(table_path / f"{name}.parquet", "run_log", new_rows)
        writer = read_backfill_stream(
            spark, "run_log", str(tmp_path), str(tmp_path / "batches")
        ).writeStream
        writer = writer.foreachBatch(
            lambda batch_df, _: batch_sizes.append(batch_df.count())
        ).trigger(availableNow=True)
        writer.start(checkpointLocation=str(tmp_path / "checkpoint")).awaitTermination()
    assert batch_sizes == [1, 1, 1, 300]


def test_continuous_backup_excludes_payload_from_state(spark, hostile_folder, tmp_path):
    job = ContinuousBackup(Fleet.read(spark, hostile_folder), str(tmp_path / "out"))
    assert (
        "payload"
        not in job.prepare(
            read_file_stream(spark, "frozen_files", str(tmp_path))
        ).columns
    )
