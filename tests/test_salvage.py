"""Test fallback to older snapshots and repair from source servers. All data and corruption are synthetic."""

import shutil
from datetime import timedelta

import pytest

from snapfleet import Fleet, Repository
from snapfleet.jobs.backup import take_backups, uniform_requests
from snapfleet.jobs.salvage import plan_salvage
from snapfleet.plans.tasks import create_local_df
from tests.fleets import NOW, merge_fleets, make_server, write_fleet
from tests.helpers import collect_tuples
from tests.test_damaged_storage import find_pack_containing

FIRST, SECOND, THIRD = NAMES = (
    "20250401_000000F",
    "20250402_000000I",
    "20250403_000000I",
)
SOUND, LOST_ONE, LOST_TWO, LOST_BASE, LOST_DEFINITION = SERVERS = range(5)
# Each day adds a directory to the table. Day 3 also overwrites the one added on day 2.
FILES_BY_DAY = [
    {"a/data": b"first day"},
    {"a/data": b"first day", "b/data": b"second day"},
    {"a/data": b"first day", "b/data": b"rewritten", "c/data": b"third day"},
]


@pytest.fixture(scope="module")
def original(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("history")
    repository = Repository(spark, str(folder / "repository"))
    for day, files in enumerate(FILES_BY_DAY):
        fleet_path = write_fleet(
            folder / str(day),
            **merge_fleets(*(make_server(n, {"sales": files}) for n in SERVERS))
        )
        fleet = Fleet.read(spark, fleet_path, NOW + timedelta(days=day))
        take_backups(
            fleet, repository, uniform_requests(fleet, "incr" if day else "full")
        )
    return fleet, repository


@pytest.fixture
def damaged(spark, original, tmp_path):
    repository = Repository(
        spark, str(shutil.copytree(original[1].store.root, tmp_path / "damaged"))
    )
    ddl = make_server(0, {"sales": {}})["live_tables"][0]["ddl"].encode()
    for object_to_corrupt in [
        (LOST_ONE, b"third day", THIRD),
        (LOST_TWO, b"third day", THIRD),
        (LOST_TWO, b"second day", SECOND),
        (LOST_BASE, b"first day", FIRST),
        (LOST_DEFINITION, ddl, THIRD),
    ]:
        find_pack_containing(repository, *object_to_corrupt).write_bytes(b"lost")
    return repository


def test_salvage_ignores_later_snapshots_and_prefers_mirror_over_older_copy(
    spark, original, damaged
):
    schema = "server_id bigint, db_name string, table_name string, snapshot_name string"
    tables_df = create_local_df(
        spark,
        [(n, "shop", "sales", SECOND) for n in (SOUND, LOST_TWO, LOST_BASE)],
        schema,
    )

    def get_selected_snapshots(*mirrors: Repository) -> dict[int, str]:
        plan = plan_salvage(damaged.behind(original[0]), tables_df, mirrors)
        return dict(collect_tuples(plan.tables, "server_id", "snapshot_name"))

    assert get_selected_snapshots() == {SOUND: SECOND, LOST_TWO: FIRST}
    assert get_selected_snapshots(original[1]) == {
        SOUND: SECOND,
        LOST_TWO: SECOND,
        LOST_BASE: SECOND,
    }
