"""Tests for backup job output, failure handling, and restarts."""

import gzip
import re
import threading
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from snapfleet import Fleet, Repository, Storage, queries
from snapfleet.jobs.backup import take_backups, uniform_requests
from snapfleet.jobs.synthetic import synthesize_full_backups
from snapfleet.operators import verification
from snapfleet.sources.tables import ConcurrentCommitError, TableSet
from tests.fleets import NOW, gz, merge_fleets, make_server, write_fleet, write_table
from tests.helpers import (
    read_folder_files,
    formatted_plan,
    recorded_writes,
    stop_at,
    collect_tuples,
)

FULL_SNAPSHOT_NAME = "20250401_000000F"
FILES = {
    "p1/data.bin": b"rows" * 99,
    "p1/.sealed": b"",
    "_p2/words.gz": gz(b"already packed"),
}


def create_fleet(spark, base_dir, *servers, day=0) -> Fleet:
    return Fleet.read(
        spark,
        write_fleet(base_dir / f"day{day}", **merge_fleets(*servers)),
        NOW + timedelta(days=day),
    )


def run_backup(fleet, repository, backup_type="full"):
    return take_backups(fleet, repository, uniform_requests(fleet, backup_type))


def read_object_contents(repository) -> dict[tuple, bytes]:
    objects = collect_tuples(
        repository.table("repo_objects"), "server_id", "object_path", "payload"
    )
    assert len({row[:2] for row in objects}) == len(objects)
    return {
        (server_id, path): gzip.decompress(payload)
        for server_id, path, payload in objects
    }


@pytest.fixture
def repository(spark, tmp_path):
    return Repository(spark, str(tmp_path / "my repository 100%"))


def test_failures_are_recorded_without_aborting_the_run(spark, tmp_path, repository):
    server = make_server(
        1,
        {"in/out": FILES, "hurt": {"p/a": b"1", "p/b": None}, "no ddl": {"p/a": b"2"}},
    )
    server["live_tables"].pop()
    bad_filter_server = make_server(
        2, {"t": FILES}, backup_filter=[{"db_name": "shop", "table_names": ["typo"]}]
    )
    run = run_backup(
        create_fleet(spark, tmp_path, server, bad_filter_server), repository
    )

    stored = read_object_contents(repository)
    assert {
        path: stored.pop((1, f"{FULL_SNAPSHOT_NAME}/shop/in%2Fout/{path}.gz"))
        for path in FILES
    } == FILES
    assert stored.pop((1, f"{FULL_SNAPSHOT_NAME}/shop/in%2Fout.sql.gz")).startswith(
        b"CREATE TABLE shop.`in/out`"
    )
    assert set(stored) == {
        (1, f"{FULL_SNAPSHOT_NAME}/shop/hurt.sql.gz"),
        (1, f"{FULL_SNAPSHOT_NAME}/shop/no%20ddl/p/a.gz"),
    }
    assert collect_tuples(
        repository.table("manifest_tables"), "table_name", "backup_status", "dir_names"
    ) == [
        ("hurt", "bad", None),
        ("in/out", "OK", ["_p2", "p1"]),
        ("no ddl", "OK", ["p"]),
    ]
    assert collect_tuples(
        repository.table("failures"), "server_id", "table_name", "fail_kind", "message"
    ) == [
        (1, "hurt", "table", "p/b: unreadable"),
        (1, "no ddl", "metadata", "no definition"),
        (2, None, "run", "bad_filter"),
    ]
    assert collect_tuples(run.outcomes, "server_id", "outcome") == [
        (1, "done"),
        (2, "bad_filter"),
    ]


def test_incremental_chain_reuses_files_and_merges_into_synthetic_full(
    spark, tmp_path, repository
):
    updated_files = FILES | {"p1/data.bin": b"new rows"}
    for day, (files, backup_type) in enumerate(
        [(FILES, "full"), (updated_files, "incr"), (updated_files, "incr")]
    ):
        run_backup(
            create_fleet(spark, tmp_path, make_server(1, {"t": files}), day=day),
            repository,
            backup_type,
        )

    assert [
        path
        for _, path in sorted(read_object_contents(repository))
        if FULL_SNAPSHOT_NAME not in path
    ] == [
        "20250402_000000I/shop/t.sql.gz",
        "20250402_000000I/shop/t/p1/data.bin.gz",
        "20250403_000000I/shop/t.sql.gz",
    ]
    assert collect_tuples(
        repository.table("manifest_heads"), "snapshot_name", "ref_names"
    )[1:] == [
        ("20250402_000000I", [FULL_SNAPSHOT_NAME]),
        ("20250403_000000I", [FULL_SNAPSHOT_NAME, "20250402_000000I"]),
    ]

    later_fleet = repository.as_fleet(NOW + timedelta(days=3))
    with stop_at(Repository, "add_manifests"):
        synthesize_full_backups(later_fleet, repository)
    first_result = collect_tuples(synthesize_full_backups(later_fleet, repository))
    assert collect_tuples(
        synthesize_full_backups(later_fleet, repository)
    ) == first_result and len(first_result) == len(FILES)
    stored = read_object_contents(repository)
    history = repository.as_fleet()
    assert {
        path: stored[1, f"20250404_000000F/shop/t/{path}.gz"] for path in FILES
    } == updated_files
    assert collect_tuples(
        verification.last_restorable_copy(history), "n_restorable", "restorable_name"
    ) == [(4, "20250404_000000F")]
    assert verification.reference_audit(history).isEmpty()
    assert verification.orphan_archives(history).isEmpty()


def test_restart_reuses_archives_and_rerun_is_idempotent(spark, tmp_path, repository):
    fleet = create_fleet(spark, tmp_path, make_server(1, {"t": FILES}))
    with stop_at(Repository, "add_manifests"):
        run_backup(fleet, repository)
    repository = Repository(spark, repository.store.root)
    archives = read_object_contents(repository)
    assert repository.table("manifest_heads").isEmpty()

    resumed_run = run_backup(fleet, repository)
    assert collect_tuples(resumed_run.archive_actions(), "file_name", "action") == [
        (name, "kept") for name in sorted(FILES)
    ]
    assert read_object_contents(repository) == archives
    assert repository.table("repo_entries").count() == 1

    modified_fleet = Fleet.read(
        spark,
        write_fleet(tmp_path / "other", **make_server(1, {"t": {"p/x": b"x"}})),
        NOW,
    )
    assert collect_tuples(
        run_backup(modified_fleet, repository).files()
    ) == collect_tuples(resumed_run.files())
    assert read_object_contents(repository) == archives


def test_resume_removes_objects_not_referenced_by_manifest(spark, tmp_path):
    rows = make_server(1, {"t": FILES})
    snapshot_name = "20250331_230000F"
    existing_objects = {
        "shop/t/p1/data.bin.gz": gzip.compress(FILES["p1/data.bin"], compresslevel=0),
        "shop/t/p1/.sealed.gz": gz(b"outdated"),
        "shop/t/p1/half.gz.tmp": b"\x1f",
    }
    rows["repo_entries"] = [
        {"server_id": 1, "entry_name": snapshot_name, "is_dir": True}
    ]
    rows["repo_objects"] = [
        {"server_id": 1, "object_path": f"{snapshot_name}/{path}", "payload": payload}
        for path, payload in existing_objects.items()
    ]
    result_df = queries.backup_resume(
        spark, write_fleet(tmp_path / "fleet", **rows), str(tmp_path)
    )

    assert collect_tuples(result_df, "file_name", "action") == [
        ("_p2/words.gz", "written"),
        ("p1/.sealed", "rewritten"),
        ("p1/data.bin", "kept"),
    ]
    history = Repository(spark, str(tmp_path / "repository")).as_fleet()
    assert set(collect_tuples(verification.verify_checksums(history), "verdict")) == {
        ("ok",)
    }
    assert verification.orphan_archives(history).isEmpty()
    assert (len(existing_objects["shop/t/p1/data.bin.gz"]),) in collect_tuples(
        history.manifest_files, "gz_size"
    )


def test_fallback_manifest_is_written_first_and_recovers_primary(
    spark, tmp_path, repository, monkeypatch
):
    staged_tables, original_stage = [], TableSet.stage
    monkeypatch.setattr(
        TableSet,
        "stage",
        lambda self, name, df: (
            original_stage(self, name, df),
            staged_tables.append(name),
        )[0],
    )
    run_backup(
        create_fleet(spark, tmp_path, make_server(1, {"t": FILES}, partition_arg="p_")),
        repository,
        "part",
    )
    assert staged_tables.index("repo_objects") < staged_tables.index(
        "spare_manifest_files"
    )
    assert sorted(staged_tables[-3:]) == [
        "manifest_files",
        "manifest_heads",
        "manifest_tables",
    ]

    (part,) = repository.store.parts("manifest_tables")
    for name in read_folder_files(part):
        (tmp_path / part / name).write_bytes(b"made-up damage")
    repository.recover_manifests()
    assert collect_tuples(
        repository.table("manifest_tables"), "snapshot_name", "partition_labels"
    ) == [("20250401_000000P", ["p1"])]


def test_requests_are_validated_before_any_copy(spark, tmp_path, repository):
    fleet = create_fleet(
        spark, tmp_path, *(make_server(n, {"a": FILES, "b": FILES}) for n in (1, 2, 3))
    )
    request_rows = [
        (1, "nightly"),
        (2, "20250401_000000I"),
        (3, "20250401_000000P"),
        (4, FULL_SNAPSHOT_NAME),
    ]
    requests_df = spark.createDataFrame(
        request_rows, "server_id bigint, snapshot_name string"
    )
    run = take_backups(fleet, repository, requests_df)

    assert collect_tuples(run.failures(), "server_id", "message") == [
        (1, "bad_name"),
        (2, "no_base"),
        (3, "not_one_table"),
        (4, "unknown_server"),
    ]
    assert run.files().isEmpty() and not read_object_contents(repository)
    with pytest.raises(ValueError, match="one backup at a time"):
        take_backups(
            fleet,
            repository,
            requests_df.withColumn("server_id", F.lit(1).cast("bigint")),
        )


def test_stale_writer_raises_concurrent_commit_error(spark, repository):
    stale_writer = Repository(spark, repository.store.root)
    repository.store.commit(notes={"writer": 1})
    with pytest.raises(ConcurrentCommitError):
        stale_writer.store.commit(notes={"writer": 2})


def test_at_most_one_concurrent_commit_succeeds(spark, tmp_path, monkeypatch):
    writers = [TableSet(spark, str(tmp_path), {}) for _ in range(2)]
    barrier = threading.Barrier(2)
    original_write = Storage.write
    with monkeypatch.context() as patcher, ThreadPoolExecutor(2) as pool:
        patcher.setattr(
            Storage, "write", lambda *args: (barrier.wait(30), original_write(*args))[1]
        )
        futures = [
            pool.submit(writer.commit, notes={"writer": writer_id})
            for writer_id, writer in enumerate(writers)
        ]
    committed_ids = [
        writer_id
        for writer_id, future in enumerate(futures)
        if not isinstance(future.exception(), ConcurrentCommitError)
    ]
    reopened_tables = TableSet(spark, str(tmp_path), {})
    assert [reopened_tables.note("writer")] == (committed_ids or [None])
    reopened_tables.commit(notes={"writer": 3})


def test_grouped_commits_are_atomic(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path), {})
    with pytest.raises(TimeoutError), tables.one_commit():
        tables.commit(notes={"lost": True})
        raise TimeoutError
    with tables.one_commit():
        tables.commit(notes={"a": 1})
        assert TableSet(spark, str(tmp_path), {}).version == 0
        tables.commit(notes={"b": 2})
    assert list(map(TableSet(spark, str(tmp_path), {}).note, ("lost", "a", "b"))) == [
        None,
        1,
        2,
    ]


def test_full_backup_scans_each_file_once_and_other_types_prune_files(
    spark, tmp_path, repository
):
    rows = make_server(1, {"t": FILES}, partition_arg="_p2")
    table_path = Path(write_fleet(tmp_path / "fleet", **rows), "frozen_files.parquet")
    table_path.unlink()
    table_path.mkdir()

    def capture_payload_scans(backup_type: str) -> list[tuple]:
        """Run a backup and return (scanned file numbers, uses Python) for each step that reads payloads."""
        for index, row in enumerate(rows["frozen_files"]):
            write_table(table_path / f"{index}.parquet", "frozen_files", [row])
        with recorded_writes(spark) as steps:
            run_backup(
                Fleet.read(spark, str(table_path.parent), NOW), repository, backup_type
            )
        return [
            (
                sorted(
                    Path(file).stem
                    for file in step.inputFiles()
                    if table_path.name in file
                ),
                "Python" in plan,
            )
            for step, plan in zip(steps, map(formatted_plan, steps))
            if re.search(r"(?<!IsNull\(payload\)\])\nReadSchema: .*payload", plan)
        ]

    assert capture_payload_scans("full") == [(["0", "1", "2"], True)]
    assert capture_payload_scans("part") == [(["2"], True)]
    rows["frozen_files"][1]["payload"] = b"changed"
    assert capture_payload_scans("incr") == [(["0", "1", "2"], False), (["1"], True)]


def test_packs_are_partitioned_by_server_and_snapshot_and_include_metadata(
    spark, tmp_path, repository
):
    fleet = create_fleet(
        spark,
        tmp_path,
        *(make_server(n, {"t": FILES}, partition_arg="p1") for n in (1, 2, -3)),
    )
    request_rows = [
        (1, FULL_SNAPSHOT_NAME),
        (2, "20250401_000000P"),
        (-3, FULL_SNAPSHOT_NAME),
    ]
    take_backups(
        fleet,
        repository,
        spark.createDataFrame(request_rows, "server_id bigint, snapshot_name string"),
    )

    packs_dir = Path(repository.store.root, "packs")
    actual = {}
    for path in read_folder_files(packs_dir):
        for row in pq.ParquetFile(packs_dir / path).read().to_pylist():
            assert path.split("/")[1:3] == [
                f"server={row['server_id']}",
                f"snapshot={row['object_path'][:16]}",
            ]
            actual[row["server_id"], row["object_path"]] = content = gzip.decompress(
                row["payload"]
            )
            assert (row["raw_size"], row["gz_size"]) == (
                len(content),
                len(row["payload"]),
            )
    assert actual == read_object_contents(repository) and len(
        read_folder_files(packs_dir)
    ) == 2 * len(request_rows)
