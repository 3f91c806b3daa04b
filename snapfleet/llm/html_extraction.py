"""Extract the main text of web pages using wrapper induction.

Pages are parsed once, in the task that reads them. Each distinct *skeleton* (page structure without text)
of a host is aligned with the most frequent skeleton of its layout, which can run in any task. Slot statistics
are then aggregated per host and joined back to the pages, so each host has one wrapper regardless of its size.
"""

import json
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snapfleet.functions.batches import python_values
from snapfleet.llm import wrapper
from snapfleet.llm.frames import (
    iter_row_tuples,
    split_batches,
    text_or_empty,
    with_computed_columns,
)
from snapfleet.llm.html_tree import Node, parse_page
from snapfleet.llm.tree_matching import Shape, align_slots, text_hash
from snapfleet.plans.joins import with_match_flags, lookup_join, union
from snapfleet.plans.scratch import pin, checkpoint_large
from snapfleet.plans.tasks import map_rows, parallelism

PAGES_PER_BATCH = 64

_SHAPES_PER_TASK = 5000
_LAYOUT, _PAGE, _SHAPE, _SLOT = (
    ["site", name] for name in ("layout", "page", "shape", "slot")
)
_SUM_COLUMNS = ["n_pages", "n_chars", "n_linked", "n_blocks", "prose"]
_PARSED_PAGE_SCHEMA = """
    tree binary, page bigint, marks array<struct<n_phrases: int, ends: array<bigint>>>, layout bigint, skeleton string,
    texts array<
        struct<place: int, text: bigint, block: int, is_first: boolean, n_chars: int, n_linked: int, prose: bigint>
    >,
    blocks array<int>
"""


def extract_main_text(
    pages: DataFrame, cohort_pages: int = PAGES_PER_BATCH
) -> DataFrame:
    """Extract the article from each row's `html`, returning `page_id`, `url` and `text`.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and reader comments are
    removed. Character references are decoded, whitespace within a block is collapsed to one space,
    and blocks are separated by a blank line.

    Null or empty `html` and pages without an article produce an empty string. A page with no host,
    or the only page on its host, is extracted using its own structure alone. Duplicate articles are not
    mistaken for template text, even if their titles differ, and ties between slots go to the first.
    Pages may have any length and nesting depth. Duplicate rows are preserved, other columns are
    ignored, and empty input produces an empty result.

    `cohort_pages` sets the number of pages per output batch and does not affect the result.
    """
    pages = pages.select(
        F.col("page_id").cast("bigint"), F.make_valid_utf8("url"), text_or_empty("html")
    )
    parse = partial(
        _parse_pages, to_arrow_schema(StructType.fromDDL(_PARSED_PAGE_SCHEMA)).types
    )
    trees = with_computed_columns(
        pages.toDF("page_id", "url", "html"),
        F.col("html"),
        lambda: parse,
        _PARSED_PAGE_SCHEMA,
    ).drop("html")
    host = extract_host(F.col("url"))
    site_key = F.xxhash64(host, F.when(host == "", F.col("tree")))
    trees = pin(trees.withColumns({"site": site_key, "shape": F.xxhash64("skeleton")}))

    slots = pin(_align_trees(trees))
    slot_positions = slots.select(*_SHAPE, F.posexplode("slots").alias("place", "slot"))
    slot_positions = lookup_join(
        slot_positions, _aggregate_slot_stats(trees, slots), _SLOT, "left"
    )
    sorted_stats = F.sort_array(F.collect_list(F.struct("place", "sums", "constants")))
    shape_stats = checkpoint_large(
        slot_positions.groupBy(_SHAPE).agg(F.to_json(sorted_stats).alias("totals"))
    )
    pages_with_stats = lookup_join(
        trees.select(*_SHAPE, "page_id", "url", "tree"), shape_stats, _SHAPE
    ).drop(*_SHAPE)
    return pages_with_stats.mapInArrow(
        partial(_extract_page_batches, cohort_pages),
        "page_id bigint, url string, text string",
    )


def extract_host(url: Column) -> Column:
    """Return a URL's lowercased host without user info or port, or an empty string if it has none."""
    return F.coalesce(
        F.lower(
            F.regexp_extract(url, r"^\s*(?:[^:/?#]+:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)
        ),
        F.lit(""),
    )


def _align_trees(trees: DataFrame) -> DataFrame:
    """Align each shape with its layout's pivot and return its `slots`, one per node position.

    The pivot is the most frequent shape, with ties broken by the smallest hash.
    """
    shapes = pin(trees.groupBy(*_LAYOUT, "shape", "skeleton").count())
    pivot = F.min_by("skeleton", F.struct(-F.col("count"), F.sha1("skeleton"))).alias(
        "pivot"
    )
    pairs = lookup_join(shapes, shapes.groupBy(_LAYOUT).agg(pivot), _LAYOUT)
    repartitioned = pairs.repartition(
        max(shapes.count() // _SHAPES_PER_TASK, parallelism(trees.sparkSession)),
        *_SHAPE,
    )

    def align(skeleton: str, pivot_skeleton: str) -> tuple[list[int]]:
        return (align_slots(Shape.parse(skeleton), Shape.parse(pivot_skeleton)),)

    return map_rows(
        repartitioned, align, ["skeleton", "pivot"], "slots array<bigint>"
    ).select(*_SHAPE, "slots")


def _deduplicate_pages(trees: DataFrame) -> DataFrame:
    """Return the keys of pages with enough new content not to count as near-duplicates.

    A block is new if neither of its fingerprints appears on an earlier page of the same site.
    """
    n_page_phrases = F.aggregate(
        "marks.n_phrases", F.lit(0), lambda acc, x: acc + x
    ).alias("n_in_page")
    blocks = trees.select(*_PAGE, "marks", n_page_phrases).select(
        "*", F.posexplode("marks").alias("block", "own")
    )
    occurrence = F.struct("page", "block", "own.n_phrases", "n_in_page").alias("holder")
    fingerprints = blocks.select(
        "site", occurrence, F.posexplode("own.ends").alias("end", "mark")
    )
    first_occurrences = fingerprints.groupBy("site", "end", "mark").agg(
        F.min("holder").alias("holder")
    )
    new_blocks = (
        first_occurrences.groupBy("site", "holder")
        .count()
        .where("count = 2")
        .select("site", "holder.*")
    )

    has_new_block = F.max("n_phrases") >= wrapper.LEAST_NEW_PHRASES
    is_original = has_new_block | (
        F.sum("n_phrases") > wrapper.NEW_SHARE * F.max("n_in_page")
    )
    return checkpoint_large(
        new_blocks.groupBy(_PAGE)
        .agg(is_original.alias("is_original"))
        .where("is_original")
        .select(_PAGE)
    )


def _aggregate_slot_stats(trees: DataFrame, slots: DataFrame) -> DataFrame:
    """Aggregate `sums` and `constants` for each slot across all distinct pages of its site."""
    pages = trees.select(*_PAGE, "shape", "texts", "blocks").dropDuplicates(_PAGE)
    pages = checkpoint_large(
        with_match_flags(
            lookup_join(pages, slots, _SHAPE), _PAGE, votes=_deduplicate_pages(trees)
        )
    )
    get_slot = partial(F.get, "slots")
    block_slots, page_block_slots = (
        pages.select(
            "site",
            F.explode(
                F.transform(positions, lambda position: get_slot(position))
            ).alias("slot"),
        )
        for positions in ("blocks", F.array_distinct("blocks"))
    )
    texts = pages.select("site", "votes", "slots", F.inline("texts"))
    texts = texts.withColumns({"slot": get_slot("place"), "block": get_slot("block")})

    prose_sum = F.sum("prose").alias("prose")
    char_counts = (
        F.sum(F.when(F.col("votes"), F.col(name))).alias(name)
        for name in ("n_chars", "n_linked")
    )
    n_pages = F.count_if(F.col("votes") & F.col("is_first")).alias("n_pages")
    text_slot_stats = pin(
        texts.groupBy(*_SLOT, "block").agg(n_pages, *char_counts, prose_sum)
    )
    text_counts = texts.groupBy(*_SLOT, "text").agg(
        F.count_if("votes").alias("n_holders"), prose_sum
    )
    text_counts = lookup_join(
        text_counts.where(F.col("n_holders") >= wrapper.LEAST_PAGES),
        text_slot_stats.drop("prose"),
        _SLOT,
    )
    constants = checkpoint_large(
        text_counts.where(
            F.col("n_holders") >= wrapper.CONSTANT_SHARE * F.col("n_pages")
        )
    )

    # Weight all prose as varying text, then subtract the excess weight for constant (template) text.
    prose_scores = (
        df.select(
            "site",
            F.col("block").alias("slot"),
            (F.col("prose") * weight).alias("prose"),
        )
        for df, weight in (
            (text_slot_stats, wrapper.VARYING_WEIGHT),
            (constants, 1 - wrapper.VARYING_WEIGHT),
        )
    )
    partial_stats = union(
        *prose_scores,
        block_slots.withColumn("n_blocks", F.lit(1)),
        page_block_slots.withColumn("n_pages", F.lit(1)),
        text_slot_stats.select(*_SLOT, "n_pages", "n_chars", "n_linked"),
        constants.select(*_SLOT, F.struct("text", "n_holders").alias("constant")),
    )
    sums = F.struct(*(F.zeroifnull(F.sum(name)).alias(name) for name in _SUM_COLUMNS))
    return partial_stats.groupBy(_SLOT).agg(
        sums.alias("sums"), F.collect_list("constant").alias("constants")
    )


def _parse_pages(types: list[pa.DataType], pages: pa.Array) -> list[pa.Array]:
    compress = zstandard.ZstdCompressor(level=1).compress
    rows = []
    for tree in map(parse_page, python_values(pages)):
        tree_json = json.dumps(tree, ensure_ascii=False, separators=(",", ":"))
        rows.append(
            (
                compress(tree_json.encode()),
                text_hash(tree_json),
                wrapper.block_fingerprints(tree),
                *wrapper.outline(tree),
            )
        )
    return list(map(pa.array, zip(*rows), types))


def _deserialize_tree(compressed: bytes) -> Node:
    def build_node(
        tag: str, name: str, mark: int, children: list, text: str, n_linked: int
    ) -> Node:
        return Node(
            tag, name, mark, [build_node(*child) for child in children], text, n_linked
        )

    return build_node(*json.loads(zstandard.decompress(compressed)))


def _extract_page_batches(
    cohort_pages: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for page_batch in batched(
        iter_row_tuples(split_batches(batches, "tree")), cohort_pages
    ):
        page_ids, urls, trees, slot_stats = zip(*page_batch)
        texts = [
            wrapper.main_text(_deserialize_tree(tree), json.loads(stats_json))
            for tree, stats_json in zip(trees, slot_stats)
        ]
        columns = (
            pa.array(page_ids, pa.int64()),
            pa.array(urls, pa.string()),
            pa.array(texts),
        )
        yield pa.record_batch(list(columns), ["page_id", "url", "text"])
