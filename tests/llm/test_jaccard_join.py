"""Tests for the parity-sketch Jaccard join and connected components, checked against brute force."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snapfleet.llm import jaccard_join, queries
from snapfleet.llm.components import find_component_roots
from snapfleet.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    assign_set_ids,
    find_similar_pairs,
)
from snapfleet.llm.parity_sketch import (
    SimilarityConfig,
    compute_bit_sketches,
    symmetric_difference_size,
)
from snapfleet.plans.tasks import create_local_df
from tests.helpers import table_rows, collect_tuples
from tests.llm.corpora import sort_by_repr, apply_random_edits, prose, table


def shingles(text: str | None, width: int) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width, 0) + 1)
        if words
    )


def groups(rows: list[tuple], similarity: SimilarityConfig) -> list[tuple]:
    shingle_sets, labels = [
        shingles(text, similarity.shingle_words) for _, text in rows
    ], list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        n_shared = len(shingle_sets[a] & shingle_sets[b])
        if n_shared and 100 * n_shared >= similarity.percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    ids = {
        label: [
            row[0]
            for row, row_label in zip(rows, labels)
            if row_label == label and row[0] is not None
        ]
        for label in labels
    }
    return sort_by_repr(
        (row[0], len(shingle_set), min(ids[label], default=None))
        for row, shingle_set, label in zip(rows, shingle_sets, labels)
    )


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Build near-duplicate clusters at each band boundary, a chain of edits, boilerplate, and edge-case rows."""
    rng, texts = random.Random(2), []
    for size in (6, 12, 34, 37, 68, 131, 262):
        base = prose(rng, size)
        texts += [
            apply_random_edits(rng, base, rng.randint(0, 1 + size // 30))
            for _ in range(16)
        ]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 3))
    boilerplate = prose(rng, 60)
    long_doc = prose(rng, 30_000)
    texts += [boilerplate + prose(rng, rng.randint(1, 40)) for _ in range(30)] + [
        long_doc,
        apply_random_edits(rng, long_doc, 200),
    ]
    texts = [
        *map(" ".join, texts),
        "Two  WORDS",
        "two\twords\n",
        "TWO\xa0words",
        "É",
        "é",
        "",
        " \n",
        None,
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (3, texts[3]),
        (3, "same id, other text"),
        (None, texts[4]),
        (None, "no id at all"),
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.integers(1, 700),
    st.integers(0, 90),
    st.integers(0, 90),
    st.sampled_from([30, 80, 85, 100]),
    st.randoms(),
)
def test_similar_sets_share_a_join_key_after_worst_case_pruning(
    n_shared, n_left, n_right, percent, rng
):
    similarity = SimilarityConfig(percent=percent)
    hashes = np.random.default_rng(rng.randrange(1000)).integers(
        0, 2**64, n_shared + n_left + n_right, np.uint64
    )
    left = np.sort(hashes[: n_left + n_shared])
    right = np.sort(hashes[n_left:])
    assert symmetric_difference_size(left, right) == n_left + n_right
    assert (
        np.bitwise_count(np.bitwise_xor(*compute_bit_sketches([left, right]))).sum()
        <= n_left + n_right
    )

    key_sets = [
        {int(key) for keys, _ in similarity.join_keys(side) for key in keys}
        for side in (left, right)
    ]
    shared_keys = key_sets[0] & key_sets[1]

    def prune_keys(side: np.ndarray) -> set[int]:
        worst_case_keys = (
            sorted(keys.tolist(), key=lambda key: (key in shared_keys, key))[
                : len(keys) - n_redundant
            ]
            for keys, n_redundant in similarity.join_keys(side)
        )
        return set().union(*worst_case_keys)

    if 100 * n_shared >= percent * len(hashes):
        assert prune_keys(left) & prune_keys(right)


@pytest.mark.parametrize(
    ("similarity", "slice_shingles"),
    [(SimilarityConfig(4, 85), 700), (SimilarityConfig(), 250_000)],
)
def test_groups_match_brute_force_for_any_bucket_slice_size(
    spark, corpus, similarity, slice_shingles
):
    groups_df = find_near_duplicate_groups(
        table(spark, corpus), similarity, slice_shingles
    )
    assert collect_tuples(groups_df) == groups(corpus, similarity)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, corpus):
    rows, first_ids = corpus[:-4], {}
    for doc_id, text in rows:
        first_ids.setdefault(shingles(text, 5), doc_id)
    pairs = [
        (first_ids[a], first_ids[b], len(a & b), len(a | b))
        for a, b in combinations(first_ids, 2)
        if a & b
    ]
    expected = [pair for pair in pairs if 100 * pair[2] >= 80 * pair[3]]
    assert collect_tuples(
        find_similar_pairs(table(spark, rows), slice_shingles=1500)
    ) == sort_by_repr(expected)


def test_identical_shingle_sets_are_assigned_their_min_doc_id(spark):
    rows = [
        (4, "a b c"),
        (4, "a b c"),
        (2, "C  b a"),
        (None, "a b c"),
        (3, "a b c d"),
        (5, None),
        (6, " "),
    ]
    set_ids_df = assign_set_ids(table(spark, rows), SimilarityConfig(shingle_words=1))
    assert collect_tuples(set_ids_df) == sort_by_repr(
        [(4, 2), (4, 2), (2, 2), (None, 2), (3, 3), (5, None), (6, None)]
    )
    assert collect_tuples(assign_set_ids(table(spark, []))) == []


def test_deduplication_keeps_one_row_per_group_with_inclusive_threshold(spark):
    rows = [
        (7, "a b c d"),
        (2, "a b c d e"),
        (2, "a b c d e"),
        (None, "A b c d"),
        (9, "a b c x y"),
        (4, None),
        (5, ""),
    ]
    docs = table(spark, rows)
    deduplicated_df = drop_near_duplicates(
        docs, SimilarityConfig(shingle_words=1, percent=80)
    )
    assert collect_tuples(deduplicated_df, "doc_id", "text", "node") == [
        (*rows[i], "extra") for i in (1, 5, 6, 4)
    ]


def test_shared_boilerplate_produces_no_candidates(spark):
    rng = random.Random(3)
    boilerplate = prose(rng, 80)
    rows = [(doc_id, " ".join(boilerplate + prose(rng, 80))) for doc_id in range(1500)]
    assert jaccard_join._Join.of(
        table(spark, rows), SimilarityConfig(), 1000
    ).members.isEmpty()


def test_empty_input_has_no_groups(spark):
    assert find_near_duplicate_groups(table(spark, [])).count() == 0


def test_finds_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(4).sample(range(100, 140), 40)
    edges = [
        *zip(path, path[1:]),
        *((99, leaf) for leaf in range(50)),
        (500, 500),
        (path[1], path[0]),
    ]
    roots_df = find_component_roots(create_local_df(spark, edges, "a bigint, b bigint"))
    assert dict(collect_tuples(roots_df)) == dict.fromkeys(
        range(101, 140), 100
    ) | dict.fromkeys([*range(1, 50), 99], 0)


def test_query_matches_brute_force_on_sample_data(spark, sample_folder):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in table_rows(sample_folder, "documents")
    ]
    assert collect_tuples(queries.near_duplicates(spark, sample_folder)) == groups(
        rows, SimilarityConfig(4, 85)
    )
