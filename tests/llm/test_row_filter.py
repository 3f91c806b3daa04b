"""Tests for filtering rows by position, in one or more batches."""

import pytest
from pyspark.sql import functions as F

from snapfleet.llm import row_filter
from snapfleet.llm.row_filter import PLACE, filter_by_position, with_places
from snapfleet.plans.scratch import save
from tests.helpers import (
    operator_input_columns,
    formatted_plan,
    recorded_writes,
    collect_tuples,
)
from tests.llm.corpora import sort_by_repr, table


@pytest.fixture
def docs(spark, tmp_path):
    """Write six files of 200 rows each, so that each file needs four bitmasks."""
    return save(
        spark.range(1200, numPartitions=6).selectExpr("id", "string(id) AS text"),
        f"{tmp_path}/100% docs",
    )


@pytest.mark.parametrize(
    ("wave_masks", "n_waves"), [(500_000, {1}), (24, {1}), (23, {2}), (6, {4, 5, 6, 7})]
)
def test_any_batch_size_keeps_same_rows_without_shuffling_text(
    spark, docs, monkeypatch, wave_masks, n_waves
):
    monkeypatch.setattr(row_filter, "WAVE_MASKS", wave_masks)
    with recorded_writes(spark) as writes:
        indexed_df = with_places(docs)
        filtered_df = filter_by_position(
            indexed_df, indexed_df.where("id % 3 <> 0").select(PLACE)
        )
    assert collect_tuples(filtered_df) == sort_by_repr(
        (n, str(n)) for n in range(1200) if n % 3
    )
    assert len(writes) in n_waves
    for df in (*writes, filtered_df):
        assert "text" not in operator_input_columns(
            formatted_plan(df), "Exchange|BroadcastExchange"
        )


def test_batch_reads_only_its_own_files(docs, tmp_path):
    indexed_df = with_places(docs)
    filtered_df = filter_by_position(
        indexed_df,
        indexed_df.where("id < 3").select(*PLACE, (F.col("id") % 2).alias("parity")),
    )
    for file in tmp_path.glob("*/part-0000[1-5]*"):
        file.unlink()
    assert collect_tuples(filtered_df) == [(0, "0", 0), (1, "1", 1), (2, "2", 0)]


def test_assigns_unique_positions_to_derived_and_in_memory_rows(spark, docs):
    exploded_df = docs.select("*", F.explode(F.lit([1, 1])).alias("copy"))
    outer_joined_df = docs.join(spark.range(1199, 1201), "id", "right")
    for df in (
        exploded_df,
        outer_joined_df,
        table(spark, [(1, "a"), (1, "a")]).withColumn("_metadata", F.lit(1)),
    ):
        positions = collect_tuples(with_places(df).dropna(subset=PLACE), *PLACE)
        assert len(set(positions)) == df.count()


def test_empty_selection_returns_no_rows(spark, docs):
    for indexed_df in map(with_places, (docs, table(spark, []))):
        filtered_df = filter_by_position(
            indexed_df, indexed_df.where("false").select(PLACE)
        )
        assert (
            collect_tuples(filtered_df) == []
            and filtered_df.columns + PLACE == indexed_df.columns
        )
