"""Exact Jaccard similarity self-join on word shingles, using parity sketches.

1. Compute one sketch per size band for each document, and deduplicate identical shingle sets
   into one *node*.
2. Equi-join the sketches on their words. Prefix filtering drops as many of each sketch's most
   frequent words as the pigeonhole principle allows, so boilerplate generates no candidates.
3. Group all sketch words with the same minimum set ID into one *bucket*. Near duplicates share
   hundreds of words, and this avoids comparing them once per word.
4. Process buckets in *tiles* of bounded size, prune candidate pairs by the Hamming distance of
   their bit sketches, and verify the remaining pairs against the shingle sets.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfleet.llm.components import find_component_roots
from snapfleet.llm.frames import (
    DOCUMENT_KEY,
    in_groups,
    to_list_array,
    iter_row_tuples,
    split_batches,
    text_or_empty,
    with_computed_columns,
    with_document_key,
)
from snapfleet.llm.parity_sketch import (
    SimilarityConfig,
    compute_bit_sketches,
    symmetric_difference_size,
)
from snapfleet.llm.row_filter import PLACE, filter_by_position, with_places
from snapfleet.plans.joins import among, lookup_join
from snapfleet.plans.scratch import pin, checkpoint_large

# Target number of shingles per bucket slice. Each tile compares two slices.
SHINGLES_PER_SLICE = 250_000

# Fixed comparison overhead per set, which limits how many tiny sets fit in one slice.
_COST_PER_SET = 100
_COST_PER_TASK = 4_000_000
_TILE_KEY = ["bucket", "left", "right"]
_SKETCH_SCHEMA = "n_shingles bigint, digest binary, sketches array<struct<words: array<bigint>, n_spare: int>>"
_EDGE_COLUMNS = ["node", "other", "n_shared", "n_union"]


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    slice_shingles: int = SHINGLES_PER_SLICE,
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` for each input row of `doc_id` and `text`.

    `component_id` is the minimum `doc_id` in the row's connected component, including its own.
    Text is tokenized on ASCII whitespace, and only A to Z are lowercased. A text shorter than the
    shingle size yields one shingle; a null or blank text yields none and never matches. The
    similarity threshold is inclusive. Rows with a null or duplicate `doc_id` are processed
    normally, and a component with only null IDs has a null `component_id`. Other columns are
    ignored, and empty input returns an empty result.
    """
    rows = _Join.of(docs, similarity, slice_shingles).grouped_rows()
    return rows.select(
        "doc_id",
        "n_shingles",
        F.coalesce("leader.doc_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    slice_shingles: int = SHINGLES_PER_SLICE,
) -> DataFrame:
    """Keep only the row with the minimum `doc_id` in each group from `find_near_duplicate_groups`.

    Identical rows are deduplicated too. Null and blank texts belong to no group and are all kept.
    """
    indexed_docs = with_places(docs)
    rows = _Join.of(indexed_docs, similarity, slice_shingles, PLACE).grouped_rows()
    is_representative = F.expr(
        " AND ".join(f"{key} = leader.{key}" for key in DOCUMENT_KEY)
    )
    is_blank = F.col("n_shingles") == 0
    position = F.struct(*PLACE)
    retained_groups = rows.where(is_blank | is_representative).groupBy(
        *DOCUMENT_KEY, F.when(is_blank, position)
    )
    return filter_by_position(
        indexed_docs,
        retained_groups.agg(F.min(position).alias("place")).select("place.*"),
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    slice_shingles: int = SHINGLES_PER_SLICE,
) -> DataFrame:
    """Return `doc_id`, `other_id`, `n_shared` and `n_union` for each matching pair of distinct shingle sets.

    Each set is identified by its minimum document ID (see `assign_set_ids`), and the smaller ID
    comes first. Unlike the groups, this result is quadratic in a text's number of near duplicates.
    """
    join = _Join.of(docs, similarity, slice_shingles)
    members = join.members.withColumns(
        {"label": F.col("node"), "is_stray": F.lit(True)}
    )
    edges = join.links(join.stray_tiles(members), every_link=True).distinct()
    id_cols = "first_id", "second_id"
    for node_col, id_col in zip(("node", "other"), id_cols):
        edges = lookup_join(
            edges,
            join.nodes.select("node", "leader.doc_id").toDF(node_col, id_col),
            [node_col],
        )
    return edges.select(
        F.least(*id_cols).alias("doc_id"),
        F.greatest(*id_cols).alias("other_id"),
        "n_shared",
        "n_union",
    )


def assign_set_ids(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id` and the `set_id` that identifies its shingle set in `find_similar_pairs`.

    Rows with the same set all match each other. Null and blank texts get a null `set_id`.
    """
    rows = with_computed_columns(
        docs,
        text_or_empty(),
        lambda: partial(_compute_sketches, similarity),
        _SKETCH_SCHEMA,
    )
    rows = pin(rows.select("doc_id", "n_shingles", "digest"))
    set_ids = (
        rows.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("set_id"))
    )
    return lookup_join(rows, set_ids, ["digest"], "left").select("doc_id", "set_id")


@dataclass(frozen=True)
class _Join:
    """Materialized join candidates, with one row per document, per node and per bucket membership."""

    similarity: SimilarityConfig
    slice_shingles: int
    rows: DataFrame
    nodes: DataFrame
    members: DataFrame
    texts: DataFrame

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        similarity: SimilarityConfig,
        slice_shingles: int,
        extra_cols: Iterable[str] = (),
    ) -> "_Join":
        docs = with_document_key(docs.select("doc_id", "text", *extra_cols)).withColumn(
            "text", text_or_empty()
        )
        rows = with_computed_columns(
            docs,
            F.col("text"),
            lambda: partial(_compute_sketches, similarity),
            _SKETCH_SCHEMA,
        )
        rows = pin(
            rows.drop("text").withColumn("row_id", F.monotonically_increasing_id())
        )

        sort_key = F.struct(
            F.col("doc_id").isNull().alias("lacks_id"), "doc_id", *DOCUMENT_KEY
        )
        nodes = rows.where("n_shingles > 0").groupBy(
            "digest", (F.col("n_shingles") + _COST_PER_SET).alias("weight")
        )
        nodes = pin(
            nodes.agg(F.min("row_id").alias("node"), F.min(sort_key).alias("leader"))
        )

        members = checkpoint_large(
            lookup_join(_assign_buckets(rows), nodes.select("node", "weight"), ["node"])
        )
        members = pin(
            among(
                members,
                members.groupBy("bucket").count().where("count > 1"),
                ["bucket"],
            )
        )
        candidate_nodes = among(nodes, members.select("node").distinct(), ["node"])
        candidate_nodes = candidate_nodes.select(
            "node", *(f"leader.{name}" for name in DOCUMENT_KEY)
        )
        texts = (
            lookup_join(docs, candidate_nodes, DOCUMENT_KEY)
            .select("node", "text")
            .distinct()
        )
        return cls(
            similarity, slice_shingles, rows, nodes, members, checkpoint_large(texts)
        )

    def grouped_rows(self) -> DataFrame:
        """Return each document with its component's representative in the `leader` column."""
        nodes = _with_component_labels(self.nodes, self._roots())
        representatives = nodes.groupBy("label").agg(F.min("leader").alias("leader"))
        representatives = lookup_join(
            nodes.select("digest", "label"), representatives, ["label"]
        )
        return lookup_join(self.rows, representatives, ["digest"], "left")

    def _roots(self) -> DataFrame:
        """Find connected components without comparing all pairs in a large bucket.

        The first pass searches each slice separately, together with a pivot, the bucket's most
        typical member. This connects nearly all nodes in a cluster of near duplicates. The second
        pass compares only nodes outside the bucket's largest component (`is_stray`) across slices.
        """
        buckets = self.members.groupBy("bucket").agg(
            F.ceil(F.sum("weight") / self.slice_shingles).alias("n_slices"),
            F.max_by("node", F.struct("n_words", "node")).alias("pivot"),
        )
        members = lookup_join(self.members, buckets, ["bucket"])
        slice_ids = F.expr(
            "if(node = pivot, sequence(0, n_slices - 1), array(pmod(xxhash64(node), n_slices)))"
        )
        tiles = members.withColumn("left", F.explode(slice_ids))
        tiles = tiles.withColumns(
            {"right": F.col("left"), "slice": F.col("left"), "label": F.col("node")}
        )
        roots = find_component_roots(self.links(tiles).select("node", "other"))

        sliced_members = pin(
            _with_component_labels(members.where("n_slices > 1"), roots)
        )
        if sliced_members.isEmpty():
            return roots
        sizes = sliced_members.groupBy("bucket", "label").agg(
            F.sum("weight").alias("weight")
        )
        largest = sizes.groupBy("bucket").agg(
            F.max_by("label", F.struct("weight", "label")).alias("largest")
        )
        sliced_members = lookup_join(sliced_members, largest, ["bucket"]).withColumn(
            "is_stray", F.col("label") != F.col("largest")
        )
        return find_component_roots(
            roots.union(
                self.links(self.stray_tiles(sliced_members)).select("node", "other")
            )
        )

    def stray_tiles(self, members: DataFrame) -> DataFrame:
        """Build tiles that pair each member flagged `is_stray` with every other member of its bucket."""

        def count_slices(condition: str) -> Column:
            return F.ceil(
                F.expr(f"sum(if({condition}, weight, 0))") / self.slice_shingles
            )

        slice_counts = members.groupBy("bucket").agg(
            count_slices("is_stray").alias("n_stray"),
            count_slices("NOT is_stray").alias("n_settled"),
        )
        slice_id = F.expr(
            "if(is_stray, pmod(xxhash64(node), n_stray), n_stray + pmod(xxhash64(node), n_settled))"
        )
        partner_slices = F.expr("sequence(0, n_stray + if(is_stray, n_settled, 0) - 1)")
        tiles = lookup_join(
            members, slice_counts.where("n_stray > 0"), ["bucket"]
        ).withColumn("slice", slice_id)
        tiles = tiles.withColumn("partner", F.explode(partner_slices))
        return tiles.withColumns(
            {
                "left": F.least("slice", "partner"),
                "right": F.greatest("slice", "partner"),
            }
        )

    def links(self, tiles: DataFrame, every_link: bool = False) -> DataFrame:
        """Return the verified edges between labels in each tile: all if `every_link`, else a spanning forest."""
        tiles = pin(tiles.select(*_TILE_KEY, "slice", "label", "node", "weight"))
        tile_texts = lookup_join(tiles, self.texts, ["node"]).select(
            *_TILE_KEY, "slice", "label", "text"
        )
        partitioned = in_groups(
            tile_texts, _TILE_KEY, tiles.agg(F.sum("weight")).first()[0], _COST_PER_TASK
        )
        schema = ", ".join(f"{name} bigint" for name in _EDGE_COLUMNS)
        return partitioned.mapInArrow(
            partial(_search_tiles, self.similarity, every_link), schema
        )


def _with_component_labels(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return (
        lookup_join(rows, roots, ["node"], "left")
        .withColumn("label", F.coalesce("root", "node"))
        .drop("root")
    )


def _assign_buckets(rows: DataFrame) -> DataFrame:
    """Assign each row to its buckets and count its sketch words in each bucket."""
    set_id = F.xxhash64("digest").alias("set_id")
    sketches = rows.select(
        F.col("row_id").alias("node"),
        set_id,
        F.posexplode("sketches").alias("nth", "sketch"),
    )
    words = sketches.select(
        "node",
        "set_id",
        "nth",
        "sketch.n_spare",
        F.explode("sketch.words").alias("word"),
    )
    shared_words = (
        words.groupBy("word")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("set_id").alias("least"),
            F.max("set_id").alias("greatest"),
        )
        .where("least <> greatest")
        .select("word", "n_rows", F.col("least").alias("bucket"))
    )
    # Words unique to one set sort first in the global order, so they do not count toward `n_spare`.
    buckets_by_frequency = F.sort_array(F.collect_list(F.struct("n_rows", "bucket")))[
        "bucket"
    ]
    return (
        words.join(checkpoint_large(shared_words), "word")
        .groupBy("node", "nth", "n_spare")
        .agg(buckets_by_frequency.alias("buckets"))
        .selectExpr(
            "node",
            "explode(slice(buckets, 1, greatest(size(buckets) - n_spare, 0))) AS bucket",
        )
        .groupBy("node", "bucket")
        .agg(F.count("*").alias("n_words"))
    )


def _compute_sketches(similarity: SimilarityConfig, texts: pa.Array) -> list[pa.Array]:
    sizes = []
    digests = []
    offsets = [0]
    words = []
    n_spare = []
    for shingles in similarity.shingle_sets(texts):
        sizes.append(len(shingles))
        digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
        for band_words, band_spare in similarity.join_keys(shingles):
            words.append(band_words)
            n_spare.append(band_spare)
        offsets.append(len(words))
    fields = to_list_array(words, np.int64), pa.array(n_spare, pa.int32())
    sketches = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["words", "n_spare"])
    )
    return [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), sketches]


def _search_tiles(
    similarity: SimilarityConfig, every_link: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    members = (
        (row[:3], *row[3:], shingles)
        for batch in split_batches(batches)
        for row, shingles in zip(
            iter_row_tuples([batch.drop_columns("text")]),
            similarity.shingle_sets(batch["text"]),
        )
    )
    edges = (
        edge
        for (_, left, right), tile in groupby(members, lambda member: member[0])
        for edge in _find_tile_edges(similarity, every_link, left, right, list(tile))
    )
    for chunk in batched(edges, 10_000):
        yield pa.record_batch(list(np.array(chunk, np.int64).T), _EDGE_COLUMNS)


def _find_tile_edges(
    similarity: SimilarityConfig, every_link: bool, left: int, right: int, members: list
) -> Iterator:
    """Yield the verified edges between members of slice `left` and slice `right`."""
    _, slice_ids, labels, shingle_sets = zip(
        *sorted(members, key=lambda member: member[1:3])
    )
    labels = np.array(labels)
    sizes = np.array(list(map(len, shingle_sets)))
    sketches = compute_bit_sketches(shingle_sets)
    right_start = len(slice_ids) - slice_ids.count(right)
    for i in range(slice_ids.count(left)):
        start = max(i + 1, right_start)
        candidates = start + np.flatnonzero(labels[start:] != labels[i])
        distances = np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(
            axis=1, dtype=np.int64
        )
        for j in candidates[
            distances <= similarity.most_difference(sizes[i], sizes[candidates])
        ].tolist():
            if labels[j] == labels[i]:
                continue
            difference = symmetric_difference_size(shingle_sets[i], shingle_sets[j])
            if difference <= similarity.most_difference(sizes[i], sizes[j]):
                n_shared = (sizes[i] + sizes[j] - difference) // 2
                min_label, max_label = sorted(labels[[i, j]])
                yield min_label, max_label, n_shared, n_shared + difference
                if not every_link:
                    labels[labels == max_label] = min_label
