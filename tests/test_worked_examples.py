"""Small test cases with expected rows computed by hand rather than by reference SQL."""

from datetime import datetime, timedelta

import pytest

from snapfleet import queries
from tests.fleets import NOW, write_fleet
from tests.helpers import collect_tuples

F7 = "20200107_000001F"
I7 = "20200107_000001I"
J7 = "20200107_000002I"
F8 = "20200108_000001F"
F9 = "20200109_000001F"
TABLES = [("a", "x"), ("a", "y"), ("b", "z")]


def rows(columns: str, *values: tuple, **defaults) -> list[dict]:
    return [
        {"server_id": 1, **defaults, **dict(zip(columns.split(), row))}
        for row in values
    ]


@pytest.fixture(scope="module")
def history(tmp_path_factory) -> str:
    """Server 1: three full backups, the oldest with two incrementals. Server 2: that chain and two interrupted backups."""
    chain = [(F7, []), (I7, [F7]), (J7, [F7, I7, "nightly"])]
    heads = rows(
        "snapshot_name ref_names", *chain, (F8, []), (F9, None), format_version=1
    )
    heads += rows("snapshot_name ref_names", *chain, server_id=2, format_version=1)
    entries = [(F8, True, NOW - timedelta(days=2)), ("20201301_000000D", True, NOW)]
    entries += [(F9, False, NOW), ("notes", True, NOW)]
    return write_fleet(
        tmp_path_factory.mktemp("history"),
        server_configs=rows(
            "server_id keep_fulls restore_name",
            (1, 2, None),
            (2, 0, I7),
            (3, 1, F7),
            (4, 1, ""),
        ),
        manifest_heads=heads,
        repo_entries=rows("entry_name is_dir modified_at", *entries, server_id=2),
    )


def test_snapshot_list_and_missing_manifests(spark, history):
    assert collect_tuples(queries.snapshot_list(spark, history)) == [
        (2, F8, "full", datetime(2020, 1, 8, 0, 0, 1), 1),
        (2, "20201301_000000D", "diff", None, 2),
    ]
    overdue = collect_tuples(
        queries.missing_manifests(spark, history), "snapshot_name", "overdue"
    )
    assert overdue == [(F8, True), ("20201301_000000D", False)]


def test_dependency_graph_and_base_chain(spark, history):
    graph_df = queries.dependency_graph(spark, history).where("server_id = 1")
    assert collect_tuples(graph_df, "snapshot_name", "depends_on", "needed_by") == [
        (F7, "", f"{I7},{J7}"),
        (I7, F7, J7),
        (J7, f"{F7},{I7}", ""),
        (F8, "", ""),
        (F9, "", ""),
    ]
    assert collect_tuples(queries.broken_snapshots(spark, history)) == []
    assert collect_tuples(queries.base_chain(spark, history)) == [
        (1, F9, 1),
        (2, F7, 1),
        (2, I7, 2),
        (2, J7, 3),
    ]


def test_retaining_two_full_backups_expires_oldest_and_its_incrementals(spark, history):
    expected_fulls = [
        (1, F7, 3, False),
        (1, F8, 2, True),
        (1, F9, 1, True),
        (2, F7, 1, True),
    ]
    assert collect_tuples(queries.retention_fulls(spark, history)) == expected_fulls
    assert collect_tuples(
        queries.retention_cascade(spark, history).where("server_id = 1")
    ) == [
        *((1, name, "expired", F7) for name in (F7, I7, J7)),
        *((1, name, "kept", name) for name in (F8, F9)),
    ]
    deletions_df = queries.retention_plan(spark, history).where("action = 'delete'")
    assert collect_tuples(deletions_df) == [
        (1, name, "delete", "expired") for name in (F7, I7, J7)
    ]


def test_restore_point_resolves_requested_or_latest_snapshot(spark, history):
    expected = [
        (1, F9, "ok"),
        (2, I7, "ok"),
        (3, None, "not_found"),
        (4, None, "no_backups"),
    ]
    assert collect_tuples(queries.restore_point(spark, history)) == expected


def test_catalog_tables_partitions_and_definitions(spark, tmp_path):
    directories = rows(
        "db_name table_name dir_name partition_label is_active",
        ("a", ".inner.v", "d1", "1970-08-22", True),
        ("a", ".inner.v", "d1", "1970-08-22", True),
        ("a", ".inner.v", "d2", "1970-08-22", True),
        ("a", ".inner.v", "d3", "1971-01-01", True),
        ("a", "gone", "d1", "1", False),
        ("system", "log", "d1", "tuple()", True),
    )
    tables = rows(
        "db_name table_name db_engine table_uuid ddl",
        ("a", "x/y z", "Ordinary", None, "abc"),
        ("é", "t", "Atomic", "123-456", None),
    )
    configs = rows("partition_arg", ("1970%",))
    folder = write_fleet(
        tmp_path, server_configs=configs, live_dirs=directories, live_tables=tables
    )
    assert collect_tuples(queries.catalog_tables(spark, folder)) == [
        (1, "a", ".inner.v", 2, 3)
    ]
    assert collect_tuples(
        queries.catalog_partitions(spark, folder),
        "partition_label",
        "n_dirs",
        "is_match",
    ) == [
        ("1970-08-22", 2, True),
        ("1971-01-01", 1, False),
        ("tuple()", 1, False),
    ]
    assert collect_tuples(queries.table_definitions(spark, folder)) == [
        (
            1,
            "a",
            "x/y z",
            "a",
            "x%2Fy%20z",
            "data/a/x%2Fy%20z",
            3,
            "a9993e364706816aba3e25717850c26c9cd0d89d",
        ),
        (1, "é", "t", "%C3%A9", "t", "store/123/123-456", None, None),
    ]


def test_empty_table_list_selects_none_for_backup_and_all_for_restore(spark, tmp_path):
    cases = [
        (None, "xyz", "xyz"),
        ([], "", ""),
        ([("a", None)], "xy", "xy"),
        ([("a", [])], "", "xy"),
        ([("a", ["x"])], "x", "x"),
        ([("a", ["x", "q"])], "", "x"),
        ([("c", None)], "", ""),
    ]
    table_keys = [
        (server_id, *table) for server_id in range(len(cases)) for table in TABLES
    ]
    common_fields = {"is_active": True, "snapshot_name": F7, "backup_status": "OK"}
    tables = rows("server_id db_name table_name", *table_keys, **common_fields)
    configs = rows(
        "server_id backup_filter restore_filter",
        *((n, case[0], case[0]) for n, case in enumerate(cases)),
    )
    heads = [config | {"snapshot_name": F7, "format_version": 1} for config in configs]
    folder = write_fleet(
        tmp_path,
        server_configs=configs,
        live_dirs=tables,
        manifest_heads=heads,
        manifest_tables=tables,
    )
    for expected_index, query in enumerate(
        (queries.backup_selection, queries.restore_selection), 1
    ):
        expected = [
            (server_id, name)
            for server_id, case in enumerate(cases)
            for name in case[expected_index]
        ]
        assert (
            collect_tuples(query(spark, folder), "server_id", "table_name") == expected
        )
    expected_errors = [
        (5, "a", "q", "unknown_table"),
        (6, "c", None, "unknown_database"),
    ]
    assert (
        collect_tuples(queries.backup_filter_errors(spark, folder)) == expected_errors
    )


def test_storage_routing_falls_back_aborts_or_skips_on_unknown_disk(spark, tmp_path):
    common_fields = {
        "snapshot_name": F7,
        "db_name": "a",
        "table_name": "x",
        "backup_status": "OK",
        "format_version": 1,
    }
    servers = rows(
        "server_id disk_fallback disk_strict",
        (1, True, True),
        (2, False, True),
        (3, None, None),
        **common_fields,
    )
    files = [
        (1, "p/1", ""),
        (1, "p/2", "ssd"),
        *((server_id, "p/3", "sata") for server_id in (1, 2, 3)),
    ]
    disks = [
        (server_id, name, f"/{name}/")
        for server_id in (1, 2, 3)
        for name in ("default", "ssd")
    ]
    folder = write_fleet(
        tmp_path,
        **dict.fromkeys(
            ("server_configs", "manifest_heads", "manifest_tables"), servers
        ),
        manifest_files=rows("server_id file_name disk_name", *files, **common_fields),
        server_disks=rows("server_id disk_name root_path", *disks, origin="target"),
    )
    assert collect_tuples(
        queries.storage_routing(spark, folder),
        "server_id",
        "file_name",
        "route",
        "dest_path",
    ) == [
        (1, "p/1", "own", "/default/data/a/x/detached/p/1"),
        (1, "p/2", "own", "/ssd/data/a/x/detached/p/2"),
        (1, "p/3", "fallback", "/default/data/a/x/detached/p/3"),
        (2, "p/3", "abort", None),
        (3, "p/3", "skip", None),
    ]


def test_size_and_reference_rollups(spark, tmp_path):
    files = rows(
        "db_name table_name file_name raw_size gz_size ref_name disk_name",
        *[("a", "x", "1", 100, 10, None, "default")] * 2,
        ("a", "x", "2", 200, 20, F7, "ssd"),
        ("a", "y", "1", 400, 40, I7, None),
        ("b", "z", "1", 800, 80, "", ""),
        snapshot_name=J7,
    )
    tables = rows("db_name table_name", *TABLES, snapshot_name=J7)
    folder = write_fleet(
        tmp_path,
        manifest_heads=tables[:1],
        manifest_tables=tables,
        manifest_files=files,
    )
    assert collect_tuples(
        queries.size_rollup(spark, folder).drop("server_id", "snapshot_name")
    ) == [
        ("a", "x", "table", 2, 300, 30, 100, 10),
        ("a", "y", "table", 1, 400, 40, 0, 0),
        ("a", None, "database", 3, 700, 70, 100, 10),
        ("b", "z", "table", 1, 800, 80, 800, 80),
        ("b", None, "database", 1, 800, 80, 800, 80),
        (None, None, "snapshot", 4, 1500, 150, 900, 90),
    ]
    references_df = queries.reference_rollup(spark, folder)
    assert [
        row[2]
        for row in collect_tuples(references_df, "db_name", "table_name", "ref_names")
    ] == [
        *(F7, I7, f"{F7},{I7}"),
        *("", "", f"{F7},{I7}"),
    ]
    assert collect_tuples(
        references_df.where("table_name = 'x'"), "n_refs", "disk_names"
    ) == [(1, "ssd")]


def test_exit_status_combines_failure_bits(spark, tmp_path):
    events = [
        (1, "finish", None),
        *[(2, "failure", "file")] * 2,
        (3, "failure", "file"),
        (3, "failure", "metadata"),
    ]
    log = rows(
        "log_id run_id event_kind fail_kind",
        *((log_id, *event) for log_id, event in enumerate(events)),
    )
    statuses_df = queries.run_status(spark, write_fleet(tmp_path, run_log=log))
    assert collect_tuples(statuses_df, "run_id", "exit_status", "n_failures") == [
        (1, 0, 0),
        (2, 16, 2),
        (3, 48, 2),
    ]
