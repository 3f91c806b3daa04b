"""Test pack reads and writes inside Spark tasks. All data and corruption are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq

from snapfleet import Repository
from snapfleet.functions.compression import gzip_bytes
from snapfleet.plans.scratch import pin
from snapfleet.plans.tasks import create_local_df
from snapfleet.sources.packs import ROW_GROUP_BYTES, read_packs, write_packs
from snapfleet.sources.repository import as_archives
from tests.fleets import NOW, sha1
from tests.helpers import read_folder_files, recorded_writes, collect_tuples

FULL_SNAPSHOT_NAME = "20250401_000000F"
OBJECT_SCHEMA = (
    "server_id bigint, snapshot_name string, object_path string, payload binary"
)


def test_driver_does_not_plan_pack_file_scans(spark, tmp_path):
    repository = Repository(spark, str(tmp_path))
    server_ids = range(9)
    archives_df = create_local_df(
        spark,
        [
            (n, FULL_SNAPSHOT_NAME, f"{FULL_SNAPSHOT_NAME}/a.gz", gzip_bytes(b"%d" % n))
            for n in server_ids
        ],
        OBJECT_SCHEMA,
    )
    with recorded_writes(spark) as written_dfs:
        repository.add_archives(archives_df, archives_df, NOW)
        result_dfs = repository.objects().inspected(), pin(repository.pack_contents())
    for result_df in result_dfs:
        assert collect_tuples(result_df, "server_id", "actual_sha1") == [
            (n, sha1(b"%d" % n)) for n in server_ids
        ]
    assert [
        file for df in written_dfs for file in df.inputFiles() if "/packs/" in file
    ] == []


def test_write_is_idempotent_and_read_skips_only_corrupt_row_group(spark, tmp_path):
    rows = [
        (
            1,
            FULL_SNAPSHOT_NAME,
            f"{FULL_SNAPSHOT_NAME}/{n}.gz",
            bytes([n]) * (ROW_GROUP_BYTES // 2),
        )
        for n in range(5)
    ]
    lazy_write_df = write_packs(
        as_archives(create_local_df(spark, rows, OBJECT_SCHEMA)).coalesce(1),
        str(tmp_path),
    )
    write_results_df = pin(lazy_write_df)
    written_files = read_folder_files(tmp_path)
    assert (
        collect_tuples(lazy_write_df) == collect_tuples(write_results_df)
        and read_folder_files(tmp_path) == written_files
    )

    (pack_path,) = (Path(tmp_path, name) for name in written_files)
    page_offset = pq.read_metadata(pack_path).row_group(1).column(5).data_page_offset
    content = bytearray(pack_path.read_bytes())
    content[page_offset : page_offset + 20] = b"\xff" * 20
    pack_path.write_bytes(content)
    result_df = read_packs(
        write_results_df.select("object_path", "address"), 2
    ).selectExpr("object_path", "sha1(payload)")
    assert collect_tuples(result_df) == [
        (rows[n][2], sha1(rows[n][3])) for n in (0, 1, 4)
    ]


def test_each_task_writes_to_its_own_directory(spark, tmp_path):
    columns = (
        "id AS server_id",
        f"'{FULL_SNAPSHOT_NAME}/a.gz' AS object_path",
        "binary('x') AS payload",
    )
    write_results_df = pin(
        write_packs(
            as_archives(spark.range(0, 6, 1, 3).selectExpr(*columns)), str(tmp_path)
        )
    )
    server_dirs = sorted(
        sorted(server_dir.name for server_dir in task_dir.iterdir())
        for task_dir in tmp_path.iterdir()
    )
    assert server_dirs == [[f"server={n}", f"server={n + 1}"] for n in (0, 2, 4)]
    assert collect_tuples(read_packs(write_results_df, 2), "server_id", "payload") == [
        (n, b"x") for n in range(6)
    ]
