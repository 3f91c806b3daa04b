"""Tests for truncated, bit-flipped and missing packs and files. All data and corruption are synthetic."""

import random
import shutil
from datetime import timedelta
from pathlib import Path

import pytest

from snapfleet import Fleet, FolderRepository, Repository
from snapfleet.functions.compression import gzip_bytes
from snapfleet.jobs.backup import take_backups, uniform_requests
from snapfleet.operators.verification import verify_checksums
from snapfleet.plans.scratch import pin
from snapfleet.plans.tasks import create_local_df
from snapfleet.sources.payloads import PayloadSelection
from tests.fleets import NOW, merge_fleets, make_server, sha1, write_fleet
from tests.helpers import collect_tuples

FULL = "20250401_000000F"
INCREMENTAL = "20250402_000000I"
SOUND, CUT, INVERTED, GONE, FLIPPED = SERVERS = range(5)
UNIQUE = b"only one archive has this"
TWIN = b"the incremental has this too"
OLD_TABLES = {"unique": {"p/a": UNIQUE}, "twin": {"p/a": TWIN}}


@pytest.fixture(scope="module")
def original(spark, tmp_path_factory):
    """Return a fleet and its repository, with a full and an incremental backup per server.

    The incremental reuses both tables of the full and adds a third that duplicates the content of one.
    """
    base_dir = tmp_path_factory.mktemp("original")
    repository = Repository(spark, str(base_dir / "repository"))
    for day, (backup_type, tables) in enumerate(
        [("full", OLD_TABLES), ("incr", OLD_TABLES | {"new": {"q/b": TWIN}})]
    ):
        fleet_dir = write_fleet(
            base_dir / backup_type,
            **merge_fleets(*(make_server(n, tables) for n in SERVERS)),
        )
        fleet = Fleet.read(spark, fleet_dir, NOW + timedelta(days=day))
        take_backups(fleet, repository, uniform_requests(fleet, backup_type))
    return fleet, repository


def find_pack_containing(
    repository: Repository, server_id: int, content: bytes, snapshot: str = FULL
) -> Path:
    packs = Path(repository.store.root).glob(
        f"packs/*/server={server_id}/snapshot={snapshot}/*"
    )
    (pack,) = (pack for pack in packs if gzip_bytes(content) in pack.read_bytes())
    return pack


def corrupt_byte(pack: Path, offset: int) -> None:
    content = bytearray(pack.read_bytes())
    content[offset] ^= 0xFF
    pack.write_bytes(content)


@pytest.fixture
def damaged(spark, original, tmp_path):
    repository = Repository(
        spark, str(shutil.copytree(original[1].store.root, tmp_path / "damaged"))
    )
    packs = [
        find_pack_containing(repository, server_id, UNIQUE) for server_id in SERVERS
    ]
    packs[CUT].write_bytes(packs[CUT].read_bytes()[:-1])
    packs[INVERTED].write_bytes(
        bytes(byte ^ 0xFF for byte in packs[INVERTED].read_bytes())
    )
    packs[GONE].unlink()
    corrupt_byte(
        packs[FLIPPED], packs[FLIPPED].read_bytes().index(gzip_bytes(UNIQUE)) + 15
    )
    return repository


def get_failed_checks(checks_df, column: str = "verdict") -> dict[tuple, str]:
    return {
        row[:2]: row[2]
        for row in collect_tuples(checks_df, "server_id", "table_name", column)
        if row[2] != "ok"
    }


EXPECTED_FAILURES = {
    **{
        (server_id, table): "corrupt"
        for server_id in (CUT, INVERTED)
        for table in OLD_TABLES
    },
    **{(GONE, table): "missing" for table in OLD_TABLES},
    (FLIPPED, "unique"): "corrupt",
}


def test_transient_read_error_is_not_reported_as_corruption(
    original, damaged, monkeypatch
):
    original_waves = PayloadSelection.waves
    attempts = []

    def restore_packs_on_retry(selection, *args):
        if attempts:
            shutil.copytree(
                original[1].store.root, damaged.store.root, dirs_exist_ok=True
            )
        attempts.append(selection)
        return original_waves(selection, *args)

    monkeypatch.setattr(PayloadSelection, "waves", restore_packs_on_retry)
    assert get_failed_checks(verify_checksums(damaged.as_fleet())) == {
        (FLIPPED, "unique"): "corrupt"
    }


def test_single_byte_corruption_never_aborts_scrub_or_yields_wrong_checksum(
    spark, tmp_path
):
    repository = Repository(spark, str(tmp_path))
    contents = [b"", UNIQUE, TWIN]
    n_packs = 120
    objects = [
        (f"{FULL}/{index}.gz", gzip_bytes(content))
        for index, content in enumerate(contents)
    ]
    rows = [(server_id, FULL, *obj) for server_id in range(n_packs) for obj in objects]
    archives_df = create_local_df(
        spark,
        rows,
        "server_id bigint, snapshot_name string, object_path string, payload binary",
    )
    repository.add_archives(
        archives_df.coalesce(1), archives_df.dropDuplicates(["server_id"]), NOW
    )
    for pack_index, pack in enumerate(tmp_path.glob("packs/*/*/*/*")):
        corrupt_byte(
            pack,
            int(
                (pack_index + random.Random(pack_index).random())
                * pack.stat().st_size
                / n_packs
            ),
        )

    results = collect_tuples(
        repository.objects().inspected(), "object_path", "is_present", "actual_sha1"
    )
    assert all(
        is_present and actual_sha1 in (None, sha1(contents[int(path[-4])]))
        for path, is_present, actual_sha1 in results
    )
    assert (
        len(results) == len(rows)
        and 0 < sum(actual_sha1 is None for *_, actual_sha1 in results) < len(rows) / 2
    )


def test_indexed_file_absent_from_storage_is_reported_missing(spark, tmp_path):
    repository = FolderRepository(spark, str(tmp_path))
    schema = (
        "server_id bigint, snapshot_name string, object_path string, gz_size bigint"
    )
    index_df = create_local_df(spark, [(1, FULL, f"{FULL}/a.gz", 9)], schema)
    repository.register(index_df, index_df, NOW)
    assert collect_tuples(
        repository.objects().inspected(), "is_present", "actual_sha1"
    ) == [(None, None)]
