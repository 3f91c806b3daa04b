"""Group near-duplicates using SimHash (Charikar, STOC 2002) and covering LSH (Pagh, SODA 2016).

1. Hash each text to a 64-bit fingerprint, and merge identical fingerprints into one node.
2. Assign each node to one bucket per mask of a *covering family*. For any two nodes within the
   Hamming radius, some mask excludes all their differing bits, so there are no false negatives.
3. Split oversized buckets with a new covering family over only the bits that vary within them. This
   preserves the guarantee and halves the bits each round, so all buckets are small after a few rounds.
4. Verify candidate pairs in the small buckets and emit a spanning forest instead of every edge.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfleet.functions.batches import python_values
from snapfleet.llm.components import find_component_roots
from snapfleet.llm.frames import (
    in_groups,
    find_run_starts,
    text_or_empty,
    with_computed_columns,
)
from snapfleet.llm.row_filter import PLACE, filter_by_position, with_places
from snapfleet.llm.words import TokenizedTexts, split_on_whitespace
from snapfleet.plans.joins import lookup_join, union
from snapfleet.plans.scratch import pin
from snapfleet.plans.tasks import map_rows

FINGERPRINT_BITS = 64
# A covering family has 2^(radius + 1) - 1 masks, which is impractical beyond this radius.
MAX_RADIUS = 7
# Maximum bucket size for direct pairwise comparison of fingerprints.
NODES_PER_BUCKET = 2048

_SHINGLES_PER_BLOCK = 1 << 15
_NODES_PER_BLOCK = 1 << 16
_COMPARISONS_PER_TASK = 1 << 30
# Cost of shuffling one node, measured in comparisons.
_NODE_COST = 256


@dataclass(frozen=True)
class SimHashConfig:
    """Fingerprinting parameters and the maximum Hamming distance between matching fingerprints."""

    shingle_words: int = 5
    radius: int = 3
    seed: int = 42

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.radius <= MAX_RADIUS:
            raise ValueError(
                f"a shingle needs a word, and the radius must be from 0 to {MAX_RADIUS}"
            )


def with_fingerprints(
    docs: DataFrame, scheme: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Add the SimHash `fingerprint` of each document's full `text` as a signed long.

    Words are split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64
    hash of more than half of the shingles, including duplicates; a tie leaves it unset.
    Text shorter than a shingle counts as one shingle, and null or blank text has fingerprint 0.
    Duplicate rows are preserved, other columns pass through unless named `fingerprint`, and empty
    input gives empty output.
    """
    return with_computed_columns(
        docs,
        text_or_empty(),
        lambda: partial(_compute_fingerprints, scheme),
        "fingerprint bigint",
    )


def find_simhash_groups(
    docs: DataFrame,
    scheme: SimHashConfig = SimHashConfig(),
    bucket_nodes: int = NODES_PER_BUCKET,
) -> DataFrame:
    """Return the `fingerprint` and `component_id` for each row of `doc_id` and `text`.

    `component_id` is the smallest `doc_id` in the row's connected component, including its own. The
    radius is inclusive, and null and blank texts match like any other text with fingerprint 0. Rows
    with a null or duplicate `doc_id` are treated normally, and a group with only null IDs has a null
    `component_id`. Other columns are ignored, and empty input gives empty output.
    """
    fingerprints = pin(
        with_fingerprints(docs.select("doc_id", "text"), scheme).drop("text")
    )
    nodes = pin(
        fingerprints.groupBy(F.col("fingerprint").alias("node")).agg(
            F.min("doc_id").alias("doc_id")
        )
    )
    labelled = _with_component_roots(nodes, scheme.radius, bucket_nodes)
    representatives = labelled.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    components = lookup_join(labelled, representatives, ["root"]).select(
        F.col("node").alias("fingerprint"), "component_id"
    )
    return lookup_join(fingerprints, components, ["fingerprint"], "left").select(
        "doc_id", "fingerprint", "component_id"
    )


def deduplicate_by_simhash(
    docs: DataFrame,
    scheme: SimHashConfig = SimHashConfig(),
    bucket_nodes: int = NODES_PER_BUCKET,
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each group, as defined by `find_simhash_groups`.

    Duplicate rows are reduced to one, and a null-ID row is kept only if its group has no IDs. Null and blank
    texts form one group. Text is never shuffled, all columns pass through, and empty input gives empty output.
    """
    indexed_docs = with_places(docs)
    fingerprints = with_fingerprints(
        indexed_docs.select("doc_id", "text", *PLACE), scheme
    )
    first_row = F.min(
        F.struct(F.col("doc_id").isNull().alias("lacks_id"), "doc_id", *PLACE)
    ).alias("first")
    nodes = pin(fingerprints.groupBy(F.col("fingerprint").alias("node")).agg(first_row))
    representatives = (
        _with_component_roots(nodes, scheme.radius, bucket_nodes)
        .groupBy("root")
        .agg(F.min("first").alias("first"))
    )
    return filter_by_position(
        indexed_docs, representatives.select("first.*").select(PLACE)
    )


def fingerprint_to_hex(fingerprint: Column | str = "fingerprint") -> Column:
    """Format a fingerprint as 16 lowercase hex digits."""
    return F.lower(F.lpad(F.hex(fingerprint), FINGERPRINT_BITS // 4, "0"))


def find_spanning_edges(
    nodes: DataFrame, radius: int, bucket_nodes: int = NODES_PER_BUCKET
) -> DataFrame:
    """Return (`node`, `other`) edges that give the same components as all distinct fingerprint pairs within `radius`."""
    if bucket_nodes < 2**radius:
        raise ValueError(
            f"{2**radius} fingerprints can all link with each other, so a bucket must hold that many"
        )
    edge_dfs = []
    masks = F.lit(build_covering_masks(-1, radius)).cast("array<bigint>")
    pending = nodes.select("node", F.lit(0).alias("bucket"), masks.alias("masks"))
    while True:
        masked = pending.select("node", "bucket", F.explode("masks").alias("mask"))
        members = masked.selectExpr(
            "node", "xxhash64(bucket, mask, node & mask) AS bucket"
        )
        bucket_stats = F.count("*").alias("size"), F.expr(
            "bit_or(node) ^ bit_and(node)"
        ).alias("varying")
        buckets = pin(
            members.groupBy("bucket").agg(*bucket_stats).where("varying <> 0")
        )

        size = F.col("size")
        is_small = F.col("size") <= bucket_nodes
        cost = F.when(is_small, size * (size + _NODE_COST))
        total_cost, n_oversized = buckets.agg(
            F.sum(cost), F.count_if(~is_small)
        ).first()
        small_bucket_members = members.join(
            buckets.where(is_small), "bucket", "left_semi"
        )
        node_lists = (
            in_groups(
                small_bucket_members, ["bucket"], total_cost, _COMPARISONS_PER_TASK
            )
            .groupBy("bucket")
            .agg(F.collect_list("node"))
        )
        edge_dfs.append(
            node_lists.drop("bucket").mapInArrow(
                partial(_link_bucket_batches, radius), "node bigint, other bigint"
            )
        )
        if not n_oversized:
            return union(*edge_dfs)

        bucket_masks = map_rows(
            buckets.where(~is_small),
            lambda bits: (build_covering_masks(bits, radius),),
            ["varying"],
            "masks array<bigint>",
        )
        pending = pin(
            lookup_join(members, bucket_masks.select("bucket", "masks"), ["bucket"])
        )


def build_covering_masks(bits: int, radius: int) -> list[int]:
    """Return submasks of `bits`, as signed longs, such that any `radius` bits are all excluded by some mask.

    Each bit is assigned a nonzero binary vector of length `radius + 1`. Every such vector defines a
    mask of the bits whose vectors have an odd dot product with it. For any `radius` vectors, some
    nonzero vector is orthogonal to all of them. Unit vectors are assigned first so that no mask is
    empty as long as more than `radius` bits are set.
    """
    vectors = sorted(range(1, 2 << radius), key=int.bit_count)
    positions = [
        position for position in range(FINGERPRINT_BITS) if bits >> position & 1
    ]
    masks = {
        sum(
            1 << position
            for i, position in enumerate(positions)
            if (vectors[i % len(vectors)] & vector).bit_count() % 2
        )
        for vector in vectors
    }
    return np.array(sorted(masks), np.uint64).view(np.int64).tolist()


def _with_component_roots(
    nodes: DataFrame, radius: int, bucket_nodes: int
) -> DataFrame:
    roots = find_component_roots(
        find_spanning_edges(nodes.select("node"), radius, bucket_nodes)
    )
    return lookup_join(nodes, roots, ["node"], "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _compute_fingerprints(scheme: SimHashConfig, texts: pa.Array) -> list[pa.Array]:
    words = split_on_whitespace(pc.ascii_lower(texts))
    n_words = np.diff(words.offsets)
    n_shingles = np.maximum(n_words - scheme.shingle_words + 1, n_words > 0)
    shingle_offsets = np.concatenate([[0], np.cumsum(n_shingles)])
    votes = np.zeros((len(texts), FINGERPRINT_BITS), np.int64)
    for block_start in range(0, shingle_offsets[-1], _SHINGLES_PER_BLOCK):
        shingles = np.arange(
            block_start, min(block_start + _SHINGLES_PER_BLOCK, shingle_offsets[-1])
        )
        doc_indices = np.searchsorted(shingle_offsets, shingles, side="right") - 1
        starts = shingles - shingle_offsets[doc_indices] + words.offsets[doc_indices]
        hashes = _hash_shingles(scheme, words, starts, words.offsets[doc_indices + 1])
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(
            -1, FINGERPRINT_BITS
        )
        doc_starts = find_run_starts(doc_indices)
        votes[doc_indices[doc_starts]] += np.add.reduceat(
            bits, doc_starts, dtype=np.uint16
        )
    majority = np.packbits(2 * votes > n_shingles[:, None], bitorder="little")
    return [pa.array(majority.view("<i8"))]


def _hash_shingles(
    scheme: SimHashConfig,
    words: TokenizedTexts,
    starts: np.ndarray,
    text_ends: np.ndarray,
) -> np.ndarray:
    positions = (starts + i for i in range(scheme.shingle_words))
    columns = (
        pa.array(words.codes.take(indices, mode="clip"), mask=indices >= text_ends)
        for indices in positions
    )
    shingles = pc.binary_join_element_wise(
        *map(words.vocabulary.take, columns), " ", null_handling="skip"
    )
    hashes = map(
        xxhash.xxh64_intdigest,
        python_values(shingles.cast(pa.binary())),
        repeat(scheme.seed),
    )
    return np.fromiter(hashes, "<u8", len(starts))


def _link_bucket_batches(
    radius: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        (node_lists,) = batch.columns
        block_starts = find_run_starts(
            node_lists.offsets.to_numpy()[:-1] // _NODES_PER_BLOCK
        )
        for start, end in pairwise([*block_starts.tolist(), len(node_lists)]):
            yield pa.record_batch(
                _spanning_forest(radius, node_lists[start:end]), ["node", "other"]
            )


def _spanning_forest(radius: int, buckets: pa.ListArray) -> list[np.ndarray]:
    """Return the non-root nodes in the buckets and their roots, the smallest node of each component.

    The search is vectorized across buckets: step `n` compares each member with the one `n` positions later.
    """
    members = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    nodes, node_indices = np.unique(members, return_inverse=True)
    roots = np.arange(len(nodes))
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)
    unsigned = members.view(np.uint64)
    active = np.arange(len(members))
    for step in range(1, sizes.max()):
        active = active[active + step < bucket_ends[active]]
        matched = active[
            np.bitwise_count(unsigned[active] ^ unsigned[active + step]) <= radius
        ]
        roots = _union_components(
            roots, node_indices[matched], node_indices[matched + step]
        )
    is_leaf = nodes != nodes[roots]
    return [nodes[is_leaf], nodes[roots[is_leaf]]]


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union each pair of nodes in `left` and `right`, and return the smallest node in each node's component."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
