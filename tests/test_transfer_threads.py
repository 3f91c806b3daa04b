"""Tests that a task hashes local files sequentially, holding only one file's chunks in memory. Uses synthetic files."""

from datetime import timedelta

from snapfleet import FolderRepository
from snapfleet.jobs import file_backup
from snapfleet.plans.tasks import map_rows
from snapfleet.warehouse.snapshot import pin_folder, take_snapshot
from tests.fleets import NOW
from tests.helpers import collect_tuples


def test_incremental_backup_of_local_files_is_single_threaded(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "table").mkdir()
    (tmp_path / "table/a").write_bytes(b"unchanged")
    repository = FolderRepository(spark, str(tmp_path / "repository"))
    thread_counts = []
    pinned = pin_folder(spark, str(tmp_path / "table"), "shop", "t", "definition")
    full_name = take_snapshot(repository, pinned, "full", NOW)
    monkeypatch.setattr(
        file_backup,
        "map_rows",
        lambda *args: thread_counts.append(args[-1]) or map_rows(*args),
    )
    incremental_name = take_snapshot(
        repository, pinned, "incr", NOW + timedelta(days=1)
    )
    entries_df = repository.table("manifest_files").where(
        f"snapshot_name = '{incremental_name}'"
    )
    assert collect_tuples(entries_df, "file_name", "ref_name") == [
        ("a", full_name)
    ] and set(thread_counts) == {1}
