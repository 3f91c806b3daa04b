"""Test nightly rolling scrubs and subsequent backups. All data and corruption are synthetic."""

import shutil
import zlib
from datetime import datetime, timedelta

import pytest

from snapfleet import Fleet, Repository
from snapfleet.jobs.backup import take_backups, uniform_requests
from snapfleet.jobs.scrub import run_rolling_scrub
from snapfleet.plans.tasks import create_local_df
from snapfleet.sources import payloads
from tests.fleets import NOW, merge_fleets, make_server, write_fleet
from tests.helpers import collect_tuples

FULL = "20250401_000000F"
INCREMENTAL = "20250402_000000I"
SERVERS = range(8)
ROTTING = b"this archive will rot"
TABLES = {"frail": {"p/a": ROTTING}, "firm": {"p/a": b"this one will not"}}


@pytest.fixture(scope="module")
def original(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("scrubbed")
    fleet_path = write_fleet(
        folder / "fleet", **merge_fleets(*(make_server(n, TABLES) for n in SERVERS))
    )
    fleet = Fleet.read(spark, fleet_path)
    repository = Repository(spark, str(folder / "repository"))
    take_backups(fleet, repository, uniform_requests(fleet, "full"))
    assert collect_tuples(run_rolling_scrub(repository)) == [
        (server_id, FULL, "new", NOW, 4, 4, 0) for server_id in SERVERS
    ]
    return fleet_path, repository.store.root


@pytest.fixture
def repository(spark, original, tmp_path):
    return Repository(spark, str(shutil.copytree(original[1], tmp_path / "repository")))


def days_from_now(days: int) -> datetime:
    return NOW + timedelta(days=days)


def test_scrubs_each_directory_once_per_cycle_and_opens_only_due_packs(
    repository, monkeypatch
):
    def is_due(server_id: int, day_offset: int) -> bool:
        return (
            (days_from_now(day_offset) - datetime(1970, 1, 1)).days
            + zlib.crc32(f"{server_id}/{FULL}".encode())
        ) % 3 == 0

    def spy_scan(spark, paths, *args, **kwargs):
        opened_dirs.extend(path.split("/")[-3] for path in paths if "/packs/" in path)
        return original_scan(spark, paths, *args, **kwargs)

    def spy_read_packs(selected_df, n_tasks):
        opened_dirs.extend(
            path.split("/")[-3]
            for (path,) in collect_tuples(selected_df, "address.file")
        )
        return original_read_packs(selected_df, n_tasks)

    original_scan = payloads.scan
    original_read_packs = payloads.read_packs
    opened_dirs = []
    scrubbed_servers = []
    monkeypatch.setattr(payloads, "scan", spy_scan)
    monkeypatch.setattr(payloads, "read_packs", spy_read_packs)
    # Run day 1 twice and skip day 2, so day 3 has to catch up.
    for day_offset, covered_days in [(1, [1]), (1, []), (3, [2, 3])]:
        opened_dirs.clear()
        due_servers = [
            n for n in SERVERS if any(is_due(n, day) for day in covered_days)
        ]
        scrubbed_df = run_rolling_scrub(
            repository, days_from_now(day_offset), cycle_days=3
        ).where("n_checked > 0")
        assert collect_tuples(scrubbed_df) == [
            (server_id, FULL, "turn", days_from_now(day_offset), 4, 4, 0)
            for server_id in due_servers
        ]
        assert set(opened_dirs) == {
            f"server={server_id}" for server_id in due_servers
        } and len(due_servers) < len(SERVERS)
        scrubbed_servers += due_servers
    assert sorted(scrubbed_servers) == list(SERVERS)
    with pytest.raises(ValueError, match="cycle"):
        run_rolling_scrub(repository, cycle_days=0)


def test_dropped_directory_with_dependents_is_detected_immediately(
    spark, original, repository
):
    fleet = Fleet.read(spark, original[0], days_from_now(1))
    take_backups(fleet, repository, uniform_requests(fleet, "incr"))
    to_drop_df = create_local_df(
        spark, [(3, FULL)], "server_id bigint, snapshot_name string"
    )
    repository.drop_manifests(to_drop_df)
    repository.drop_rows("repo_objects", to_drop_df, to_drop_df.columns)
    scrubbed_df = run_rolling_scrub(repository).where(
        f"snapshot_name = '{FULL}' AND n_checked > 0"
    )
    assert collect_tuples(scrubbed_df) == [(3, FULL, "changed", NOW, 2, 2, 2)]
