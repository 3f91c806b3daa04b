"""Test end-to-end backup and restore of live servers using fake connections."""

from dataclasses import replace
from datetime import datetime
from functools import partial
from pathlib import Path

from snapfleet import FolderRepository, Storage
from snapfleet.jobs import capture as capturing
from snapfleet.jobs.capture import capture_servers, ingest_frozen_files
from snapfleet.jobs.live import back_up_servers, restore_servers
from snapfleet.operators.inventory import file_inventory
from snapfleet.sources.fleet import SCHEMAS
from snapfleet.sources.servers import ServerConnector
from tests.fleets import NOW
from tests.helpers import read_folder_files, stop_at, collect_tuples

FILES = {
    "202503_1_1_0/data.bin": b"rows" * 99,
    "202503_1_1_0/.sealed": b"",
    "202504_2_2_0/data.bin": b"more",
}
CATALOG_QUERY_RESULTS = {
    "system.disks": [
        ("source", "default", "/var/db/", 10**9),
        ("source", "unused", "/mnt/cold", 0),
    ],
    "system.tables": [
        (
            "shop",
            name,
            "Atomic",
            f"abc-{name}",
            "MergeTree",
            f"CREATE TABLE shop.{name} ()",
        )
        for name in ("t", "locked")
    ],
    "system.parts": [
        (
            "shop",
            name,
            f"{month}_{n}_{n}_0",
            month,
            "default",
            1,
            5,
            datetime(2025, 3, 9, 2, 30),
        )
        for name in ("t", "locked")
        for n, month in ((1, "202503"), (2, "202504"))
    ],
}


class ServerError(Exception):
    pass


class FakeConnection:
    """Fake connection that stubs catalog queries, logs other statements and writes files on FREEZE."""

    def __init__(self, folder: Path, host_name: str):
        if host_name == "down.invalid":
            raise ConnectionRefusedError("no route")
        self.folder, self.rows = folder, []

    def cursor(self):
        return self

    def execute(self, statement: str):
        self.rows = next(
            (
                rows
                for source, rows in CATALOG_QUERY_RESULTS.items()
                if f"FROM {source}" in statement
            ),
            None,
        )
        if "`locked`" in statement:
            raise ServerError("the table is locked")
        if self.rows is None:
            with open(self.folder / "log", "a") as log:
                print(statement, file=log)
        if " FREEZE " in statement:
            for name, content in FILES.items():
                Storage().write(
                    f"{self.folder}/1/var/db/shadow/20250401000000/store/abc/abc-t/{name}",
                    [content],
                )

    def fetchmany(self, size: int):
        rows, self.rows = self.rows[:size], self.rows[size:]
        return rows

    def close(self):
        self.rows = []


def create_fake_servers(spark, folder: Path, **settings) -> ServerConnector:
    hosts = [
        {"server_id": 1, "host_name": "up.invalid", **settings},
        {"server_id": 2, "host_name": "down.invalid"},
    ]
    configs_df = spark.createDataFrame(hosts, SCHEMAS["server_configs"])
    return ServerConnector(
        configs_df,
        partial(FakeConnection, folder),
        str(folder),
        (ServerError,),
        Storage(pause_seconds=0),
    )


def test_capture_ingests_catalog_and_frozen_files(spark, tmp_path):
    servers = create_fake_servers(spark, tmp_path)
    capture_result = capture_servers(servers, str(tmp_path / "fleet"), NOW)
    assert collect_tuples(
        capture_result.failures, "server_id", "table_name", "fail_kind", "message"
    ) == [
        (1, "locked", "freeze", "the table is locked"),
        (2, None, "catalog", "no route"),
    ]
    assert set(
        collect_tuples(capture_result.fleet.live_dirs, "is_active", "modified_at")
    ) == {(True, datetime(2025, 3, 9, 2, 30))}

    ingest_frozen_files(capture_result, str(tmp_path / "fleet"))
    assert dict(
        collect_tuples(file_inventory(capture_result.fleet), "file_name", "raw_size")
    ) == {name: len(content) for name, content in FILES.items()}


def test_servers_are_frozen_backed_up_unfrozen_and_restored(spark, tmp_path):
    servers = create_fake_servers(spark, tmp_path)
    repository = FolderRepository(spark, str(tmp_path / "repository"))
    assert collect_tuples(
        back_up_servers(servers, repository, str(tmp_path / "fleet"), NOW)
    ) == [(1, 64), (2, 64)]
    for _ in range(2):
        assert collect_tuples(
            restore_servers(servers, repository, str(tmp_path / "restore"))
        ) == [(1, 0), (2, 64)]

    assert read_folder_files(tmp_path / "1/var/db/store/abc/abc-t/detached") == FILES
    assert (tmp_path / "log").read_text().splitlines() == [
        "ALTER TABLE `shop`.`t` FREEZE WITH NAME '20250401000000'",
        "ALTER TABLE `shop`.`t` UNFREEZE WITH NAME '20250401000000'",
        "CREATE DATABASE IF NOT EXISTS `shop`",
        "CREATE TABLE IF NOT EXISTS shop.t ()",
        "ALTER TABLE `shop`.`t` ATTACH PARTITION 202503",
        "ALTER TABLE `shop`.`t` ATTACH PARTITION 202504",
    ]


def test_live_partition_backup_includes_only_matching_partition(spark, tmp_path):
    table_filter = [{"db_name": "shop", "table_names": ["t"]}]
    servers = create_fake_servers(
        spark,
        tmp_path,
        backup_type="part",
        partition_arg="%04",
        backup_filter=table_filter,
    )
    repository = FolderRepository(spark, str(tmp_path / "repository"))
    assert collect_tuples(
        back_up_servers(servers, repository, str(tmp_path / "fleet"), NOW)
    ) == [(1, 0), (2, 64)]
    assert collect_tuples(repository.table("manifest_tables"), "partition_labels") == [
        (["202504"],)
    ]
    assert collect_tuples(
        repository.table("manifest_files"), "snapshot_name", "file_name"
    ) == [("20250401_000000P", "202504_2_2_0/data.bin")]
    assert (tmp_path / "log").read_text().splitlines() == [
        f"ALTER TABLE `shop`.`t` {command} PARTITION 202504 WITH NAME '20250401000000'"
        for command in ("FREEZE", "UNFREEZE")
    ]


def test_capture_unfreezes_tables_when_file_listing_fails(spark, tmp_path):
    with stop_at(capturing, "list_files"):
        capture_servers(
            create_fake_servers(spark, tmp_path), str(tmp_path / "fleet"), NOW
        )
    assert [
        line.split()[3] for line in (tmp_path / "log").read_text().splitlines()
    ] == ["FREEZE", "UNFREEZE"]


def test_backup_fails_on_unmounted_disks_or_file_name_collisions(spark, tmp_path):
    servers = create_fake_servers(spark, tmp_path)
    repository = FolderRepository(spark, str(tmp_path / "repository"))
    back_up_servers(
        replace(servers, disks=str(tmp_path / "unmounted")),
        repository,
        str(tmp_path / "first"),
        NOW,
    )
    assert repository.table("manifest_heads").isEmpty()
    assert "UNFREEZE" in (tmp_path / "log").read_text()

    Storage().write(
        f"{tmp_path}/1/mnt/cold/shadow/20250401000000/store/abc/abc-t/202504_2_2_0/data.bin",
        [b"other"],
    )
    back_up_servers(servers, repository, str(tmp_path / "second"), NOW)
    assert collect_tuples(repository.table("manifest_tables"), "backup_status") == [
        ("bad",)
    ]
    assert collect_tuples(
        repository.table("failures").where("table_name = 't'"), "fail_kind", "message"
    ) == [
        ("disks", "no frozen files found"),
        ("table", "202504_2_2_0/data.bin: clash"),
    ]


def test_failed_step_skips_only_later_steps_for_same_table(spark, tmp_path):
    rows = [
        (1, "shop", "a", 1, "second"),
        (1, "shop", "a", 0, "first `locked`"),
        (1, "shop", "b", 1, "other"),
    ]
    statements_df = spark.createDataFrame(
        rows,
        "server_id bigint, db_name string, table_name string, step int, statement string",
    )
    assert collect_tuples(
        create_fake_servers(spark, tmp_path).execute(statements_df),
        "statement",
        "error",
    ) == [
        ("first `locked`", "the table is locked"),
        ("other", None),
        ("second", "not run, since an earlier step failed"),
    ]
