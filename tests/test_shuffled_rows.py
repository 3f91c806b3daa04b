"""Tests for manifest entry shuffle volume with automatic broadcast joins disabled, using a synthetic fleet."""

import json

import pytest

from snapfleet import Fleet, queries
from snapfleet.functions.compression import gzip_bytes
from snapfleet.plans import joins
from snapfleet.streaming.repository import ArchiveScrub
from tests.fleets import sha1, write_fleet
from tests.helpers import (
    operator_input_columns,
    formatted_plan,
    recorded_writes,
    count_shuffled_rows,
    collect_tuples,
)

SNAPSHOT_NAMES = [f"2025030{day}_000000F" for day in range(1, 5)]
TABLE_FOLDERS = {f"t{n}": f"t{n}" for n in range(9)} | {"odd name": "odd%20name"}
FILE_NAMES = [f"p/{n}" for n in range(50)]
N_ENTRIES = len(SNAPSHOT_NAMES) * len(TABLE_FOLDERS) * len(FILE_NAMES)


@pytest.fixture(scope="module")
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def fulls(tmp_path_factory):
    """Write four full backups with valid archives and no table definitions, plus another server's JSON manifest."""
    heads = [{"server_id": 1, "snapshot_name": name} for name in SNAPSHOT_NAMES]
    tables = [
        head | {"db_name": "shop", "table_name": name}
        for head in heads
        for name in TABLE_FOLDERS
    ]
    files = [table | {"file_name": name} for table in tables for name in FILE_NAMES]
    paths = (
        f"{row['snapshot_name']}/shop/{TABLE_FOLDERS[row['table_name']]}/{row['file_name']}.gz"
        for row in files
    )
    manifest_json = json.dumps(
        {"version": 1, "dbs": {"shop": {"tables": {"t0": {"files": {"p/0": {}}}}}}}
    ).encode()
    return write_fleet(
        tmp_path_factory.mktemp("fulls"),
        manifest_heads=[row | {"format_version": 1} for row in heads],
        manifest_tables=[
            row | {"table_dir": TABLE_FOLDERS[row["table_name"]], "backup_status": "OK"}
            for row in tables
        ],
        manifest_files=[
            row | {"raw_size": 1, "gz_size": 21, "sha1": sha1(b"x")} for row in files
        ],
        repo_objects=[
            {"server_id": 1, "object_path": path, "payload": gzip_bytes(b"x")}
            for path in paths
        ],
        legacy_manifests=[
            heads[0]
            | {"server_id": 2, "file_name": "backup.json", "payload": manifest_json}
        ],
    )


@pytest.mark.parametrize("n_words", [1, joins.SIEVE_WORDS])
def test_prefiltered_joins_are_exact_regardless_of_filter_saturation(
    session, monkeypatch, n_words
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", n_words)
    left_df = session.range(600).selectExpr(
        "id % 300 AS value", "nullif(id % 100, 7) AS key"
    )
    right_df = session.range(80).selectExpr("nullif(id % 40 * 3, 9) AS key")
    join_pairs = {
        joins.among_few: joins.among,
        joins.among_most: joins.among,
        joins.not_among_few: joins.not_among,
    }
    for prefiltered_join, plain_join in join_pairs.items():
        assert collect_tuples(
            prefiltered_join(left_df, right_df, ["key"])
        ) == collect_tuples(plain_join(left_df, right_df, ["key"]))


def test_verify_checksums_shuffles_entries_once(session, fulls):
    verdicts_df = queries.verify_checksums(session, fulls)
    assert count_shuffled_rows([verdicts_df], "file_name") < 1.2 * N_ENTRIES
    assert [row.verdict for row in verdicts_df.collect()] == ["ok"] * N_ENTRIES


def test_object_selection_shuffles_only_matches_and_does_not_broadcast_paths(
    spark, session, fulls
):
    for spark_session in (spark, session):
        fleet = Fleet.read(spark_session, fulls)
        requested_df = fleet.repo_objects.where("endswith(object_path, '/0.gz')")
        selected_df = (
            fleet.objects().among(requested_df, ["server_id", "object_path"]).index
        )
        assert "object_path" not in operator_input_columns(
            formatted_plan(selected_df), "BroadcastExchange"
        )
        assert (
            count_shuffled_rows([selected_df], "address")
            == selected_df.count()
            == N_ENTRIES / len(FILE_NAMES)
        )


def test_archive_scrub_shuffles_only_entries_of_snapshots_in_batch(
    session, fulls, tmp_path, monkeypatch
):
    job = ArchiveScrub(Fleet.read(session, fulls), str(tmp_path))
    saved_tables = {}
    monkeypatch.setattr(job, "cached", lambda df: df)
    monkeypatch.setattr(job, "save", saved_tables.update)
    job.write_batch(
        job.fleet.repo_objects.where(f"startswith(object_path, '{SNAPSHOT_NAMES[1]}')"),
        0,
    )
    assert collect_tuples(saved_tables["health"]) == [
        (1, SNAPSHOT_NAMES[1], N_ENTRIES / 4, 0, 0)
    ]
    assert count_shuffled_rows([saved_tables["health"]], "sha1") == N_ENTRIES / 4


def test_manifest_export_shuffles_entries_once(session, fulls):
    with recorded_writes(session) as written_dfs:
        manifests_df = queries.manifest_export(session, fulls)
    assert collect_tuples(manifests_df, "n_files") == [(N_ENTRIES / 4,)] * 4
    assert (
        count_shuffled_rows(
            [df for df in written_dfs if "file_name" in df.columns], "file_name"
        )
        < 1.2 * N_ENTRIES
    )


def test_snapshot_changes_shuffles_entries_once(session, fulls):
    changes_df = queries.snapshot_changes(session, fulls)
    assert count_shuffled_rows([changes_df], "file_name") < 1.2 * N_ENTRIES
    assert [(row.n_added, row.n_same) for row in changes_df.collect()] == [
        (0, len(FILE_NAMES))
    ] * 3 * len(TABLE_FOLDERS)
