"""Tests for jobs on a fleet stored on a filesystem that Spark can read but Arrow cannot."""

import pytest

from snapfleet import Fleet, Repository, Storage, queries
from tests.helpers import collect_tuples

VIEWFS_MOUNT_URI = "viewfs://mounts/fleet"


@pytest.fixture(scope="module")
def session(spark, hostile_folder):
    """Return a session whose ViewFS mount table maps `VIEWFS_MOUNT_URI` to the fleet directory."""
    if Storage().reaches(VIEWFS_MOUNT_URI):
        pytest.skip("Arrow has Hadoop's own client here")
    session = spark.newSession()
    session.conf.set(
        "fs.viewfs.mounttable.mounts.link./fleet", f"file://{hostile_folder}"
    )
    return session


def test_clone_preserves_archives_after_index_rewrite(session, tmp_path):
    repository = Repository.clone(session, VIEWFS_MOUNT_URI, str(tmp_path))
    columns = ["server_id", "object_path", "payload"]
    assert (
        repository.drop_rows(
            "repo_objects", session.range(1, 2).toDF("server_id"), ["server_id"]
        )
        == []
    )
    expected = collect_tuples(
        Fleet.read(session, VIEWFS_MOUNT_URI).repo_objects.where("server_id <> 1"),
        *columns,
    )
    assert collect_tuples(repository.table("repo_objects"), *columns) == expected != []
    assert repository.reclaimable().isEmpty()


def test_scan_only_query_reads_source_without_copying(session):
    assert queries.file_checksums(session, VIEWFS_MOUNT_URI).inputFiles() == [
        f"{VIEWFS_MOUNT_URI}/frozen_files.parquet"
    ]
