"""Test reading selected payloads from a Spark scan in batches (waves)."""

import random
from itertools import chain

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from snapfleet.sources import payloads
from snapfleet.sources.payloads import PayloadSelection, replace_payload_with_address
from tests.helpers import operator_input_columns, formatted_plan, collect_tuples

N_FILES, FILE_ROWS = 6, 700
PAYLOADS = [None if n % 11 == 0 else b"%d" % n for n in range(N_FILES * FILE_ROWS)]


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    """Create a table partitioned by server, with several row groups per file and glob characters in its paths."""
    folder = tmp_path_factory.mktemp("contents") / "table 100% ü+"
    for server_id in range(N_FILES):
        row_ids = range(server_id * FILE_ROWS, (server_id + 1) * FILE_ROWS)
        (folder / f"server_id={server_id}").mkdir(parents=True)
        arrow_table = pa.table(
            {"n": row_ids, "payload": [PAYLOADS[n] for n in row_ids]}
        )
        pq.write_table(
            arrow_table,
            folder / f"server_id={server_id}/[a]{{b}}*.parquet",
            row_group_size=300,
        )
    return spark.read.schema("server_id bigint, n bigint, payload binary").parquet(
        str(folder)
    )


def pick_rows(table, row_ids) -> PayloadSelection:
    return PayloadSelection(
        replace_payload_with_address(table).where(
            f"n IN ({', '.join(map(str, row_ids))})"
        ),
        table.schema,
    )


def collect_rows_by_wave(waves, *columns) -> list[list[tuple]]:
    return waves.run(
        lambda df: collect_tuples(df, "n", "server_id", "payload", *columns)
    )


def stored(row_ids) -> list[tuple]:
    return [(n, n // FILE_ROWS, PAYLOADS[n]) for n in sorted(set(row_ids))]


@pytest.mark.parametrize(
    ("limits", "least_waves"),
    [
        ({}, 1),
        ({"PIECE_MASKS": 8, "WAVE_BYTES": 1100}, 4),
        ({"PIECE_MASKS": 11, "WAVE_FILES": 2}, 3),
    ],
)
def test_reads_same_rows_regardless_of_wave_count(
    table, monkeypatch, limits, least_waves
):
    for name, value in limits.items():
        monkeypatch.setattr(payloads, name, value)
    row_ids = [
        0,
        63,
        64,
        299,
        300,
        699,
        700,
        len(PAYLOADS) - 1,
        *random.Random(1).sample(range(len(PAYLOADS)), 500),
    ]
    rows_by_wave = collect_rows_by_wave(pick_rows(table, row_ids).waves())
    assert (
        sorted(chain(*rows_by_wave)) == stored(row_ids)
        and len(rows_by_wave) >= least_waves
    )


def test_scans_only_matching_files_and_exchanges_only_bitmasks(table):
    ((files, plan),) = (
        pick_rows(table, [701, 1399, 1400])
        .waves()
        .run(lambda df: (df.inputFiles(), formatted_plan(df)))
    )
    assert sorted(file.split("/")[-2] for file in files if "server_id=" in file) == [
        "server_id=1",
        "server_id=2",
    ]
    assert "BroadcastHashJoin LeftSemi" in plan and "Python" not in plan
    assert operator_input_columns(plan, "Exchange|BroadcastExchange") == {
        "file_key",
        "word",
        "bits",
    }


def test_bitmasks_over_size_limit_are_not_broadcast(table, monkeypatch):
    monkeypatch.setattr(payloads, "WAVE_BYTES", 1)
    waves = pick_rows(table, [5, 900]).waves()
    assert sorted(chain(*collect_rows_by_wave(waves))) == stored([5, 900])
    assert not any("Broadcast" in plan for plan in waves.run(formatted_plan))


def test_requests_for_hot_row_are_split_across_waves(table, monkeypatch):
    monkeypatch.setattr(payloads, "PIECE_MASKS", 100)
    monkeypatch.setattr(payloads, "WAVE_BYTES", 10_000)
    requests_df = pick_rows(table, [1]).rows.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(299)))
    )
    rows_by_wave = collect_rows_by_wave(
        PayloadSelection(requests_df, table.schema).waves("copy"), "copy"
    )
    assert (
        sorted(chain(*rows_by_wave)) == [(1, 0, b"1", copy) for copy in range(300)]
        and max(map(len, rows_by_wave)) == 100
    )


def test_reduction_preserves_all_input_rows(table):
    selected_df = pick_rows(table, [10, 11, 1000]).rows.withColumn(
        "address", F.when(F.col("n") < 1000, F.col("address"))
    )
    reduced_df = PayloadSelection(selected_df.union(selected_df), table.schema).reduced(
        lambda df: df.withColumn("size", F.length("payload"))
    )
    assert collect_tuples(reduced_df, "n", "size", "loss") == sorted(
        [(10, 2, None), (11, None, None), (1000, None, "missing")] * 2, key=repr
    )


def test_empty_selection_yields_one_empty_wave(table):
    assert collect_rows_by_wave(pick_rows(table, [-1]).waves()) == [[]]
