"""Tests for SimHash grouping, checked against brute-force pairwise comparison. All texts are synthetic."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from snapfleet.llm import queries, simhash
from snapfleet.llm.components import find_component_roots
from snapfleet.llm.simhash import (
    SimHashConfig,
    fingerprint_to_hex,
    build_covering_masks,
    find_simhash_groups,
    find_spanning_edges,
    with_fingerprints,
)
from snapfleet.plans.tasks import create_local_df
from tests.helpers import collect_rows, table_rows, collect_tuples
from tests.llm.corpora import sort_by_repr, apply_random_edits, prose, table

TRIGRAM_SIMHASH = SimHashConfig(shingle_words=3)


def fingerprint(text: str | None, width: int = 3) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    ]
    bit_strings = [
        f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles
    ]
    return sum(
        1 << 63 - i
        for i, bits in enumerate(zip(*bit_strings))
        if 2 * bits.count("1") > len(bit_strings)
    )


def brute_force_components(values: list[int], radius: int) -> dict[int, int]:
    """Map each value to the minimum of its connected component, comparing all pairs by Hamming distance."""
    distinct = np.array(sorted(set(values)), np.uint64)
    roots = {}
    for root in distinct.tolist():
        stack = [root]
        while stack:
            if (value := stack.pop()) not in roots:
                roots[value] = root
                stack += distinct[
                    np.bitwise_count(distinct ^ np.uint64(value)) <= radius
                ].tolist()
    return roots


def expected_groups(
    rows: list[tuple], config: SimHashConfig = TRIGRAM_SIMHASH
) -> list[tuple]:
    fingerprints = [fingerprint(text, config.shingle_words) for _, text in rows]
    roots = brute_force_components(fingerprints, config.radius)
    min_doc_ids = {}
    for (doc_id, _), value in zip(rows, fingerprints):
        if doc_id is not None:
            min_doc_ids[roots[value]] = min(
                doc_id, min_doc_ids.get(roots[value], doc_id)
            )
    return sort_by_repr(
        (doc_id, f"{value:016x}", min_doc_ids.get(roots[value]))
        for (doc_id, _), value in zip(rows, fingerprints)
    )


def groups(docs, config: SimHashConfig = TRIGRAM_SIMHASH, **options) -> list[tuple]:
    return collect_tuples(
        find_simhash_groups(docs, config, **options).withColumn(
            "fingerprint", fingerprint_to_hex()
        )
    )


@pytest.mark.parametrize(
    "bits, radius",
    [(-1, 0), (-1, 1), (-1, 3), (0xF0F0F0F, 4), (0b10111, 3), (-(2**63) + 7, 2)],
)
def test_any_bit_flips_within_radius_are_excluded_by_some_mask(bits, radius):
    masks = build_covering_masks(bits, radius)
    set_bits = [1 << i for i in range(64) if bits >> i & 1]
    assert len(masks) < 2 ** (radius + 1) and all(
        mask and not mask & ~bits for mask in masks
    )
    assert all(
        any(not mask & sum(flipped_bits) for mask in masks)
        for flipped_bits in combinations(set_bits, radius)
    )


def test_every_mask_keeps_at_least_half_of_the_bits():
    assert min((mask % 2**64).bit_count() for mask in build_covering_masks(-1, 3)) >= 32


@pytest.mark.parametrize(
    "scheme",
    [
        TRIGRAM_SIMHASH,
        SimHashConfig(shingle_words=1, radius=5),
        SimHashConfig(radius=0),
    ],
)
def test_groups_match_brute_force(spark, scheme):
    rng = random.Random(1)
    originals = [prose(rng, rng.choice([2, 40, 300, 900])) for _ in range(25)]
    texts = [
        " ".join(apply_random_edits(rng, rng.choice(originals), rng.randrange(6)))
        for _ in range(300)
    ]
    rows = list(enumerate(texts))
    expected = expected_groups(rows, scheme)
    assert groups(table(spark, rows), scheme) == expected
    assert (
        len({row[2] for row in expected}) < len({row[1] for row in expected})
        or scheme.radius == 0
    )


def test_handles_edge_case_rows(spark):
    long_text = " ".join(prose(random.Random(2), 80_000))
    texts = [
        None,
        "",
        " \t\r\n",
        "One",
        "ONE",
        "É a",
        "é a",
        "a b c\x1fd",
        "a b c d",
        "x " * 9,
        long_text,
        "😀 \0",
    ]
    rows = [
        *enumerate(texts),
        (3, "One"),
        (None, "one"),
        (None, "no id at all"),
        (5, "another text under one id"),
    ]
    assert groups(table(spark, rows)) == expected_groups(rows)
    assert groups(table(spark, [])) == []


def test_deduplication_keeps_one_row_per_group(spark):
    rng = random.Random(4)
    originals = [prose(rng, 600) for _ in range(12)]
    rows = [
        (n, " ".join(apply_random_edits(rng, rng.choice(originals), rng.randrange(4))))
        for n in range(100)
    ]
    rows += [
        rows[0],
        (None, rows[1][1]),
        (None, "no id at all"),
        (None, "NO id at all"),
        (101, None),
        (102, " "),
    ]
    group_ids = {group_id for *_, group_id in expected_groups(rows)}
    expected = [row for row in dict.fromkeys(rows) if row[0] in group_ids - {None}]

    docs = table(spark, rows)
    deduplicated = collect_rows(simhash.deduplicate_by_simhash(docs, TRIGRAM_SIMHASH))
    assert [row["text"].lower() for row in deduplicated if row["doc_id"] is None] == [
        "no id at all"
    ]
    assert sort_by_repr(
        row for row in deduplicated if row["doc_id"] is not None
    ) == sort_by_repr(collect_rows(table(spark, expected)))
    assert len(deduplicated) < len({fingerprint(text) for _, text in rows})
    assert collect_rows(simhash.deduplicate_by_simhash(table(spark, []))) == []


def test_fingerprinting_preserves_input_columns(spark):
    docs = table(spark, [(1, "a b c d e f")])
    assert with_fingerprints(docs).columns == [*docs.columns, "fingerprint"]


def test_splitting_skewed_buckets_preserves_connected_components(spark, monkeypatch):
    rng = random.Random(3)
    max_bucket_sizes = []
    original_in_groups = simhash.in_groups

    def record_max_bucket_size(members_df, *args):
        max_bucket_sizes.append(
            max(
                collect_tuples(members_df.groupBy("bucket").count(), "count"),
                default=(0,),
            )[0]
        )
        return original_in_groups(members_df, *args)

    monkeypatch.setattr(simhash, "in_groups", record_max_bucket_size)
    base_fingerprint = rng.getrandbits(63)
    bit_positions = rng.sample(range(63), 22)
    values = {
        base_fingerprint
        ^ sum(1 << i for i in rng.sample(bit_positions, rng.randint(3, 9)))
        for _ in range(1500)
    }
    edges_df = find_spanning_edges(
        create_local_df(spark, [(value,) for value in values], "node bigint"),
        3,
        bucket_nodes=12,
    )

    expected = {
        value: root
        for value, root in brute_force_components(list(values), 3).items()
        if value != root
    }
    assert (
        dict(collect_tuples(find_component_roots(edges_df))) == expected
        and 100 < len(expected) < len(values) - 100
    )
    assert len(max_bucket_sizes) > 1 and max(max_bucket_sizes) <= 12


def test_dense_cluster_produces_bounded_edge_count(spark):
    edges_df = find_spanning_edges(spark.range(1024).toDF("node"), 3)
    assert edges_df.count() < 15 * 1024 and {
        root for _, root in collect_tuples(find_component_roots(edges_df))
    } == {0}


def test_rejects_invalid_settings(spark):
    with pytest.raises(ValueError, match="radius"):
        SimHashConfig(radius=20)
    with pytest.raises(ValueError, match="bucket"):
        find_spanning_edges(spark.range(1).toDF("node"), 3, bucket_nodes=7)


def test_query_matches_brute_force_on_sample_data(spark, sample_folder):
    rows = [
        (row["doc_id"], row["text"]) for row in table_rows(sample_folder, "documents")
    ]
    assert collect_tuples(
        queries.fingerprint_groups(spark, sample_folder)
    ) == expected_groups(rows)
