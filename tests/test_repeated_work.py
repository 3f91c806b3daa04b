"""Test that backups and restores avoid redundant sorts and shuffles. All data and corruption are synthetic."""

import re

import pytest

from snapfleet import Fleet, Repository
from snapfleet.jobs.scrub import get_reusable_history
from snapfleet.operators.delta import get_stored_versions
from snapfleet.operators.inventory import get_backup_candidates
from snapfleet.plans.tasks import create_local_df
from tests.fleets import merge_fleets, make_server, sha1, write_fleet
from tests.helpers import (
    formatted_plan,
    recorded_writes,
    count_shuffled_rows,
    collect_tuples,
)

SNAPSHOT_NAMES = [f"202503{day}_000000F" for day in range(10, 30)]
FILE_NAMES = [f"p/{n}" for n in range(50)]
N_ENTRIES = len(SNAPSHOT_NAMES) * len(FILE_NAMES)


@pytest.fixture(scope="module")
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def fulls(tmp_path_factory):
    """Write a fleet with one server, one table and manifests for twenty full backups."""
    headers = [{"server_id": 1, "snapshot_name": name} for name in SNAPSHOT_NAMES]
    tables = [header | {"db_name": "shop", "table_name": "t"} for header in headers]
    files = [
        table | {"file_name": name, "sha1": sha1(name.encode())}
        for table in tables
        for name in FILE_NAMES
    ]
    history = {
        "repo_entries": [
            {"server_id": 1, "entry_name": name, "is_dir": True}
            for name in SNAPSHOT_NAMES
        ],
        "manifest_heads": [row | {"format_version": 1} for row in headers],
        "manifest_tables": [row | {"backup_status": "OK"} for row in tables],
        "manifest_files": [row | {"raw_size": 3, "gz_size": 23} for row in files],
    }
    server = make_server(1, {"t": {name: name.encode() for name in FILE_NAMES}})
    return write_fleet(
        tmp_path_factory.mktemp("fulls"), **merge_fleets(server, history)
    )


def test_excluding_damaged_entry_does_not_shuffle_other_entries(
    session, fulls, tmp_path
):
    repository = Repository.clone(session, fulls, str(tmp_path))
    damaged_rows = [(1, f"{SNAPSHOT_NAMES[0]}/shop/t/p/7.gz", sha1(b"p/7"), "corrupt")]
    staged_part = repository.store.stage(
        "damaged_objects",
        create_local_df(session, damaged_rows, Repository.schemas["damaged_objects"]),
    )
    repository.store.commit(
        append={"damaged_objects": staged_part}, notes={"has_damage": True}
    )
    with recorded_writes(session) as written_dfs:
        reusable_df = get_reusable_history(
            repository, repository.as_fleet()
        ).manifest_files
    expected_entries = {
        (snapshot, name) for snapshot in SNAPSHOT_NAMES for name in FILE_NAMES
    } - {(SNAPSHOT_NAMES[0], "p/7")}
    assert collect_tuples(reusable_df, "snapshot_name", "file_name") == sorted(
        expected_entries
    )
    assert (
        count_shuffled_rows([reusable_df, *written_dfs], "file_name") < N_ENTRIES / 20
    )


def count_sorts(df) -> int:
    return len(re.findall(r"^\(\d+\) Sort$", formatted_plan(df), re.MULTILINE))


def test_backup_candidates_are_sorted_once(spark, fulls):
    candidates_df = get_backup_candidates(Fleet.read(spark, fulls).frozen_files)
    assert collect_tuples(candidates_df, "file_name", "fault") == [
        (name, None) for name in sorted(FILE_NAMES)
    ]
    assert count_sorts(candidates_df) == 1


def test_stored_versions_are_sorted_once(spark, fulls):
    fleet = Fleet.read(spark, fulls)
    versions_df = get_stored_versions(fleet, fleet.manifest_heads)
    assert collect_tuples(versions_df, "file_name", "held.snapshot_name") == [
        (name, SNAPSHOT_NAMES[0]) for name in sorted(FILE_NAMES)
    ]
    assert count_sorts(versions_df) == 1
