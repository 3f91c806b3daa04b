"""Detect benchmark items in a corpus with greedy string tiling, even when they are split and reordered.

A *seed* is the hash of an n-gram of `min_match` tokens.

1. Scan the corpus once and keep the *excerpts* whose seeds pass a Bloom filter of the benchmark's
   seeds. Tiles can only occur within these excerpts, so the full texts are never shuffled.
2. Join excerpts to items on seeds. Each item's most frequent seeds are pruned as long as they alone
   cannot reach the coverage threshold, so common phrases generate no candidates.
3. Tile each candidate pair. Coverage is the fraction of the item's tokens covered by tiles.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfleet.llm.bloom import build_bloom_words, probe_bloom_filter
from snapfleet.llm.frames import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    to_list_array,
    split_batches,
    text_or_empty,
    with_computed_columns,
    with_document_key,
)
from snapfleet.llm.row_filter import PLACE, filter_by_position, with_places
from snapfleet.llm.tiling import greedy_string_tiling
from snapfleet.llm.words import split_and_normalize, window_hashes
from snapfleet.plans.joins import lookup_join, not_among
from snapfleet.plans.scratch import pin
from snapfleet.plans.tasks import map_rows

# The Bloom filter uses one 64-bit word per seed up to this cap (64 MiB). Beyond it, the false positive rate rises.
MAX_FILTER_WORDS = 1 << 23

_SEPARATOR = r"[^\p{L}\p{M}\p{N}]+"
_EXCERPT_SCHEMA = f"{DOCUMENT_KEY_SCHEMA}, excerpt array<bigint>, places array<int>, seeds array<bigint>"
_TILES_SCHEMA = "tiles array<struct<item_start: int, doc_start: int, n_tokens: int>>, coverage double"


@dataclass(frozen=True)
class OverlapThresholds:
    """Leak detection thresholds: matches of at least `min_match` tokens must cover `min_coverage` of an item."""

    min_match: int = 4
    min_coverage: float = 0.5

    def __post_init__(self):
        if self.min_match < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "a match needs a token, and the coverage must be above 0 and at most 1"
            )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: OverlapThresholds = OverlapThresholds(),
) -> DataFrame:
    """Return one row per document (`doc_id`, `text`) and benchmark item (`item_id`, `text`) leaked into it.

    Each row includes `coverage` and `tiles`, both measured in tokens. A token is a lowercased run of
    letters and digits, or a single Han character. Unicode-equivalent tokens compare equal.

    The coverage threshold is inclusive. Null or empty texts and items shorter than `min_match`
    never match. Null IDs are treated like any other ID. Duplicate items are counted once, while
    duplicate documents are each reported. Other columns are ignored, and the result is empty if
    either input is empty.
    """
    keyed_docs = with_document_key(docs.select("doc_id", "text"))
    leaks = lookup_join(
        keyed_docs.drop("text"),
        _find_keyed_leaks(keyed_docs, benchmark, thresholds),
        DOCUMENT_KEY,
    )
    return leaks.select("doc_id", "item_id", "coverage", "tiles")


def build_contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: OverlapThresholds = OverlapThresholds(),
) -> DataFrame:
    """Report whether each document is `contaminated` according to `find_leaks`, and by how many items.

    `item_id`, `coverage` and `n_tiles` describe the item with the highest coverage, with ties broken
    by the smallest ID. For clean documents they are null, 0 and 0.
    """
    keyed_docs = with_document_key(docs.select("doc_id", "text"))
    leak_details = F.struct("item_id", "coverage", F.size("tiles").alias("n_tiles"))
    worst_leak = F.min_by(
        leak_details, F.struct(-F.col("coverage"), leak_details)
    ).alias("worst")
    leak_summary = (
        _find_keyed_leaks(keyed_docs, benchmark, thresholds)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.count("*").alias("n_items"), worst_leak)
    )
    report = lookup_join(keyed_docs.drop("text"), leak_summary, DOCUMENT_KEY, "left")
    report = report.select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        "n_items",
        "worst.*",
    )
    return report.fillna(0, ["n_items", "coverage", "n_tiles"])


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: OverlapThresholds = OverlapThresholds(),
) -> DataFrame:
    """Return the documents in which `find_leaks` detects no leaks, preserving all columns."""
    docs_with_positions = with_places(docs)
    keyed_docs = with_document_key(docs_with_positions.select(*PLACE, "doc_id", "text"))
    contaminated_keys = (
        _find_keyed_leaks(keyed_docs, benchmark, thresholds)
        .select(*DOCUMENT_KEY)
        .distinct()
    )
    return filter_by_position(
        docs_with_positions,
        not_among(keyed_docs.drop("text"), contaminated_keys, DOCUMENT_KEY).select(
            PLACE
        ),
    )


def _find_keyed_leaks(
    keyed_docs: DataFrame, benchmark: DataFrame, thresholds: OverlapThresholds
) -> DataFrame:
    items = benchmark.select("item_id", text_or_empty().alias("text")).distinct()
    token_schema = "tokens array<bigint>, seeds array<bigint>"
    items = with_computed_columns(
        items,
        F.col("text"),
        lambda: partial(_tokenize, thresholds.min_match),
        token_schema,
    )
    items = pin(items.drop("text").withColumn("item", F.monotonically_increasing_id()))
    item_seeds = items.select(
        "item",
        F.size("tokens").alias("n_tokens"),
        F.posexplode("seeds").alias("at", "seed"),
    )

    find_excerpts = partial(
        _find_excerpts, thresholds.min_match, _build_seed_bloom_filter(item_seeds)
    )
    excerpts = keyed_docs.select(
        *DOCUMENT_KEY, text_or_empty().alias("text")
    ).mapInArrow(find_excerpts, _EXCERPT_SCHEMA)
    excerpts = pin(excerpts.dropDuplicates(DOCUMENT_KEY))
    doc_seeds = excerpts.select(*DOCUMENT_KEY, F.explode("seeds").alias("seed"))

    candidates = lookup_join(
        doc_seeds, _select_signature_seeds(item_seeds, doc_seeds, thresholds), ["seed"]
    )
    candidates = lookup_join(
        candidates.select(*DOCUMENT_KEY, "item").distinct(),
        excerpts.drop("seeds"),
        DOCUMENT_KEY,
    )
    candidates = lookup_join(candidates, items.drop("seeds"), ["item"])
    tiled = map_rows(
        candidates,
        partial(_compute_tiling, thresholds.min_match),
        ["tokens", "excerpt", "places"],
        _TILES_SCHEMA,
    )
    leaks = tiled.where(F.col("coverage") >= thresholds.min_coverage)
    return pin(leaks.select(*DOCUMENT_KEY, "item_id", "coverage", "tiles"))


def _build_seed_bloom_filter(item_seeds: DataFrame) -> Broadcast:
    """Build a size-capped blocked Bloom filter of the seeds in Spark and broadcast its 64-bit words."""
    n_words = min(max(1 << item_seeds.count().bit_length(), 1 << 16), MAX_FILTER_WORDS)
    nonzero_words = build_bloom_words(item_seeds, F.col("seed"), n_words).toArrow()
    words = np.zeros(n_words, np.int64)
    words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return item_seeds.sparkSession.sparkContext.broadcast(words)


def _select_signature_seeds(
    item_seeds: DataFrame, doc_seeds: DataFrame, thresholds: OverlapThresholds
) -> DataFrame:
    """Select each item's signature seeds. A document must contain at least one to reach the coverage threshold."""

    def prune_frequent_seeds(
        n_tokens: int, seeds_by_count_desc: list[dict]
    ) -> tuple[list[int]]:
        covered_positions, signature_seeds = set(), set()
        for seed in seeds_by_count_desc:
            new_positions = (
                set(range(seed["at"], seed["at"] + thresholds.min_match))
                - covered_positions
            )
            if (
                len(covered_positions) + len(new_positions)
            ) / n_tokens < thresholds.min_coverage:
                covered_positions |= new_positions
            else:
                signature_seeds.add(seed["seed"])
        return (list(signature_seeds),)

    matched_seeds = lookup_join(item_seeds, doc_seeds.groupBy("seed").count(), ["seed"])
    sorted_seeds = F.sort_array(
        F.collect_list(F.struct("count", "at", "seed")), asc=False
    ).alias("seeds")
    items = matched_seeds.groupBy("item", "n_tokens").agg(sorted_seeds)
    items = map_rows(
        items, prune_frequent_seeds, ["n_tokens", "seeds"], "seeds array<bigint>"
    )
    return items.select("item", F.explode("seeds").alias("seed"))


def _normalize_tokens(tokens: pa.Array) -> pa.Array:
    """Normalize case, ligatures and full-width forms, and strip format characters such as soft hyphens.

    Han characters are padded with spaces because the script has no word separators.
    """
    normalized = pc.replace_substring_regex(
        pc.utf8_normalize(tokens, "NFKD"), r"\p{Cf}", ""
    )
    return pc.replace_substring_regex(pc.utf8_lower(normalized), r"\p{Han}", r" \0 ")


def _tokenize(min_match: int, texts: pa.Array) -> list[pa.Array]:
    words = split_and_normalize(texts, _SEPARATOR, _normalize_tokens)
    tokens = np.split(words.hashes(), words.offsets[1:-1])
    seeds = [window_hashes(text_tokens, min_match) for text_tokens in tokens]
    return [
        to_list_array([hashes.view(np.int64) for hashes in arrays], np.int64)
        for arrays in (tokens, seeds)
    ]


def _find_excerpts(
    min_match: int, seed_filter: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each document with Bloom filter hits, yield the covered tokens, their positions and the matching seeds.

    Non-adjacent token spans are separated by a zero sentinel so that no tile can cross between them.
    """
    for batch in split_batches(batches):
        words = split_and_normalize(batch["text"], _SEPARATOR, _normalize_tokens)
        hashes = words.hashes()
        tokens = hashes.view(np.int64)
        seeds = window_hashes(hashes, min_match).view(np.int64)
        hit_starts = probe_bloom_filter(seed_filter.value, seeds)
        row_indices = np.searchsorted(words.offsets, hit_starts, "right") - 1
        is_within_doc = hit_starts + min_match <= words.offsets[row_indices + 1]
        row_indices, first_hit_indices = np.unique(
            row_indices[is_within_doc], return_index=True
        )
        excerpts, positions, distinct_seeds = [], [], []
        for row_index, doc_hit_starts in zip(
            row_indices, np.split(hit_starts[is_within_doc], first_hit_indices[1:])
        ):
            covered_positions = np.unique(
                doc_hit_starts[:, None] + np.arange(min_match)
            )
            gaps = np.flatnonzero(np.diff(covered_positions) > 1) + 1
            excerpts.append(np.insert(tokens[covered_positions], gaps, 0))
            positions.append(
                np.insert(
                    covered_positions - words.offsets[row_index], gaps, -1
                ).astype(np.int32)
            )
            distinct_seeds.append(np.unique(seeds[doc_hit_starts]))
        list_columns = (
            to_list_array(excerpts, np.int64),
            to_list_array(positions, np.int32),
            to_list_array(distinct_seeds, np.int64),
        )
        keys = batch.select(DOCUMENT_KEY).take(row_indices)
        yield pa.record_batch(
            [*keys.columns, *list_columns],
            [*DOCUMENT_KEY, "excerpt", "places", "seeds"],
        )


def _compute_tiling(
    min_match: int, tokens: list[int], excerpt: list[int], places: list[int]
) -> tuple[list[tuple], float]:
    tiles = sorted(greedy_string_tiling(tokens, excerpt, min_match))
    coverage = sum(tile.length for tile in tiles) / len(tokens)
    return [
        (item_start, places[excerpt_start], length)
        for item_start, excerpt_start, length in tiles
    ], coverage
