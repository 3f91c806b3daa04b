"""Tests for the KD-tree top-k search, using brute force as the reference."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapfleet.llm import queries
from snapfleet.llm import top_k as search
from snapfleet.llm.kd_tree import NO_SCORE, KdTree
from snapfleet.llm.queries_sql import NEAREST_EMBEDDINGS_SQL
from snapfleet.llm.top_k import quantize, top_k
from snapfleet.plans.scratch import pin
from tests.helpers import assert_same_rows, collect_rows, sql_rows, collect_tuples
from tests.llm.corpora import sort_by_repr, table

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(rows: list[tuple], k: int) -> list[tuple]:
    hits = []
    for index, (query_id, query) in enumerate(rows):
        candidates = rows[:index] + rows[index + 1 :] if query_id % 5 == 0 else []
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        hits += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return sort_by_repr(
        (*hit, score if -(2**63) <= score < 2**63 else None) for *hit, score in hits
    )


@pytest.mark.parametrize(
    ("shard_rows", "block_queries"), [(10_000, 10_000), (150, 50), (4, 1000)]
)
def test_top_k_matches_brute_force_with_ties_and_edge_cases(
    spark, shard_rows, block_queries
):
    rng = random.Random(7)
    n_rows = min(4 * shard_rows, 600)
    rows = [
        (n, [rng.randint(-3, 3) for _ in range(4)] if n % 3 else [2, 2, 2, 2])
        for n in range(n_rows)
    ]
    rows += [
        rows[0],
        (1000, []),
        (1005, [1]),
        (1010, [0] * 5 + [9]),
        (1015, [2**30 + 1] * 3),
        (1020, [2**30 - 1] * 3),
    ]
    rows += [(2010, [2**40])]
    invalid_rows = [(None, [9, 9, 9, 9]), (2000, None), (2005, [9, None, 9, 9])]
    result_df = top_k(
        table(spark, rows + invalid_rows, VECTORS_SCHEMA),
        F.col("vec_id") % 5 == 0,
        5,
        None,
        shard_rows,
        block_queries,
    )
    assert collect_tuples(result_df) == brute_force_top_k(rows, 5)


def test_later_waves_prune_hits_despite_many_ties(spark, monkeypatch):
    rng = random.Random(9)
    hit_counts = []
    original_search = search._search
    rows = [
        (n, [rng.randint(-50, 50) for _ in range(4)] if n % 3 else [60] * 4)
        for n in range(1500)
    ]

    def search_and_count_hits(*args):
        hits_df = pin(original_search(*args))
        hit_counts.append(hits_df.count())
        return hits_df

    monkeypatch.setattr(search, "_search", search_and_count_hits)
    monkeypatch.setattr(search, "WAVE_GROWTH", 3)
    result_df = top_k(
        table(spark, rows, VECTORS_SCHEMA), F.col("vec_id") % 5 == 0, 5, shard_rows=56
    )
    assert collect_tuples(result_df) == brute_force_top_k(rows, 5)
    # Without pruning, each of the last wave's 18 shards would return 5 hits for each of 300 queries.
    assert len(hit_counts) == 4 and hit_counts[-1] < 18 * 5 * 300 / 4


@pytest.mark.parametrize("k", [3, 50])
def test_ranking_is_exact_when_scores_overflow_bigint(spark, k):
    rng = random.Random(10)
    magnitudes = [0.0, 2.0**-8, 1.0, 2.0**24, 2.0**55, 2.0**120]
    rows = [
        (
            n,
            [
                rng.randint(-3, 3) * rng.choice(magnitudes[: 3 + n % 4])
                for _ in range(3)
            ],
        )
        for n in range(40)
    ]
    embeddings_df = table(
        spark,
        [*rows, (45, [math.inf]), (46, [math.nan])],
        "vec_id bigint, embedding array<float>",
    )
    vectors_df = embeddings_df.withColumn("vector", quantize(F.col("embedding"), 256))
    expected = brute_force_top_k(
        [(n, [math.floor(256 * x) for x in vector]) for n, vector in rows], k
    )
    assert (
        collect_tuples(top_k(vectors_df, F.col("vec_id") % 5 == 0, k, block_queries=3))
        == expected
    )


def test_top_k_handles_few_or_no_candidates(spark):
    vectors_df = table(spark, [(0, [1]), (1, [-2]), (2, [5])], VECTORS_SCHEMA)
    assert collect_tuples(
        top_k(vectors_df, F.col("vec_id") < 2, 5, is_candidate=F.col("vec_id") == 1)
    ) == [(0, 1, 1, -2)]
    assert (
        collect_tuples(top_k(vectors_df, F.lit(False), 5))
        == collect_tuples(top_k(vectors_df, F.lit(True), 5, F.lit(False)))
        == []
    )
    assert collect_tuples(top_k(table(spark, [], VECTORS_SCHEMA), F.lit(True), 5)) == []


def test_kd_tree_prunes_nodes_and_score_lower_bound_prunes_more():
    points = np.random.default_rng(8).integers(-1000, 1000, (20_000, 3))
    query_vectors = points[:40]
    no_exclusions = np.full(40, -1)
    unbounded_tree = KdTree(points, 32)
    bounded_tree = KdTree(points, 32)
    scores, _ = unbounded_tree.search(
        query_vectors, 5, np.full(40, NO_SCORE), no_exclusions
    )
    assert (scores == -np.sort(-query_vectors @ points.T)[:, :5]).all()
    assert (
        bounded_tree.search(query_vectors, 5, scores[:, -1], no_exclusions)[0] == scores
    ).all()
    assert (
        bounded_tree.n_scored
        < unbounded_tree.n_scored
        < 0.1 * len(query_vectors) * len(points)
    )


@pytest.mark.parametrize("unit", [2.0**15, 2.0**21, 2.0**22, 2.0**900])
def test_kd_tree_pruning_is_scale_invariant(unit):
    points = np.random.default_rng(8).integers(-1000, 1000, (5000, 3))
    tree = KdTree(points, 32)
    scaled_tree = KdTree(points * unit, 32)
    search_args = 5, np.full(20, NO_SCORE), np.arange(20)
    scores, rows = tree.search(points[:20], *search_args)
    scaled_scores, scaled_rows = scaled_tree.search(points[:20] * unit, *search_args)
    assert scaled_scores.tolist() == [
        [int(score) * int(unit) ** 2 for score in query_scores]
        for query_scores in scores
    ]
    assert (
        scaled_rows == rows
    ).all() and scaled_tree.n_scored == tree.n_scored < 0.2 * 20 * len(points)


def test_quantize_floors_components_and_nulls_non_finite_values(spark):
    embeddings_df = table(
        spark,
        [([0.5, -0.001, 0.999, math.nan, -math.inf, None],)],
        "embedding array<float>",
    )
    assert embeddings_df.select(quantize(F.col("embedding"), 256)).first()[0] == [
        128,
        -1,
        255,
        None,
        None,
        None,
    ]


def test_nearest_embeddings_matches_reference_sql(spark, sample_folder):
    actual = collect_rows(queries.nearest_embeddings(spark, sample_folder))
    assert len(actual) == 50
    assert_same_rows(actual, sql_rows(sample_folder, NEAREST_EMBEDDINGS_SQL))
