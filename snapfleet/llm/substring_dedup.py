"""Exact substring deduplication of a corpus, using suffix arrays over size-bounded shards.

A *window* is any `min_bytes` consecutive bytes of a text. Its *anchor* (minimizer) is the minimum
hash of its substrings of half that length, so identical windows have the same anchor.

1. Count the anchors in Spark. Windows whose anchor occurs once are unique and are filtered out.
2. Shuffle the remaining windows by `home`, the ID of the section where their anchor first occurs.
   Adjacent windows usually share this partition key, so they are shuffled as whole passages.
3. Build a suffix array over the passages of each `home` to find duplicate windows.
4. Split any `home` larger than `shard_bytes` into shards. Each shard emits a 128-bit digest per
   distinct window, which is used to find duplicates across shards.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfleet.llm.frames import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    in_groups,
    iter_row_tuples,
    find_run_starts,
    split_batches,
    with_document_key,
)
from snapfleet.llm.suffix_array import lcp_array, suffix_array
from snapfleet.llm.words import mix64
from snapfleet.plans.joins import among, lookup_join
from snapfleet.plans.scratch import checkpoint_large

SHARD_BYTES = 512 << 10

# Long texts are hashed and shuffled in sections of this many windows, each with its own `home` key.
_SECTION_BYTES = 64 << 10
_TASK_BYTES = 4 << 20
_ANCHOR_SCHEMA = (
    f"{DOCUMENT_KEY_SCHEMA}, first int, n_windows int, anchor bigint, n_places int"
)
_MATCH_SCHEMA = (
    f"{DOCUMENT_KEY_SCHEMA}, start int, end int, digest binary, is_repeated boolean"
)
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return the documents (`doc_id`, `text`) with duplicate spans in `removed` and the other bytes in `kept`.

    A byte of the UTF-8 text is removed if it is in a window of `min_bytes` bytes that also occurs at
    another position, in the same document or another. All occurrences are removed, including the
    first. Spans are maximal, sorted and exclusive of `end`. They may split a multi-byte character,
    so `kept` is binary.

    Every row is returned, regardless of its `doc_id`. Null text is treated as empty, text shorter than
    `min_bytes` is unchanged, and repeated rows count as duplicates of each other. Other columns pass
    through unless they are named `removed` or `kept`. Empty input returns an empty result.
    """
    keyed_docs = with_document_key(docs.drop("removed"))
    text_bytes = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    spans = _find_repeated_spans(
        keyed_docs.select(*DOCUMENT_KEY, text_bytes.alias("text")),
        min_bytes,
        shard_bytes,
    )
    with_spans = lookup_join(keyed_docs, spans, DOCUMENT_KEY, "left").drop(
        *DOCUMENT_KEY
    )
    with_spans = with_spans.withColumn(
        "removed", F.coalesce("removed", F.array().cast(_SPANS_TYPE))
    )
    return with_spans.withColumn(
        "kept",
        _bind_once(text_bytes, lambda text: _remove_spans(text, F.col("removed"))),
    )


def _find_repeated_spans(
    texts: DataFrame, min_bytes: int, shard_bytes: int
) -> DataFrame:
    """Return the `removed` spans for each text that contains a duplicate window."""
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    routes = checkpoint_large(_route_candidate_passages(texts, min_bytes))
    n_bytes = routes.agg(F.sum("n_bytes")).first()[0]
    passages = in_groups(
        _extract_passages(texts, routes, shard_bytes),
        ["home", "shard"],
        n_bytes,
        _TASK_BYTES,
    )
    matches = checkpoint_large(
        passages.mapInArrow(
            partial(_search_shards, min_bytes, shard_bytes), _MATCH_SCHEMA
        )
    )

    digests = matches.where(F.col("digest").isNotNull())
    cross_shard_digests = digests.groupBy("digest").count().where("count > 1")
    duplicates = matches.where(F.col("digest").isNull()).unionByName(
        among(digests.where("NOT is_repeated"), cross_shard_digests, ["digest"])
    )
    starts, ends = (
        F.sort_array(F.collect_list(name)).alias(name) for name in ("start", "end")
    )
    spans = duplicates.groupBy(*DOCUMENT_KEY).agg(starts, ends)
    return checkpoint_large(
        spans.select(
            *DOCUMENT_KEY, _merge_spans(F.col("start"), F.col("end")).alias("removed")
        )
    )


def _route_candidate_passages(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return the passages (`start`, `n_bytes`) that may contain duplicates, with their partition key `home`."""
    anchors = checkpoint_large(
        texts.mapInArrow(partial(_find_anchors, min_bytes), _ANCHOR_SCHEMA)
    )
    anchors = anchors.withColumn("section", F.expr(f"first DIV {_SECTION_BYTES}"))
    repeated_anchors = (
        anchors.groupBy("anchor")
        .agg(F.sum("n_places").alias("n_places"), F.min(_section_id()).alias("home"))
        .where("n_places > 1")
        .select("anchor", "home")
    )
    window_ranges = (
        anchors.join(checkpoint_large(repeated_anchors), "anchor")
        .groupBy(*DOCUMENT_KEY, "section", "home")
        .agg(
            F.sort_array(F.collect_set("first")).alias("starts"),
            F.sort_array(F.collect_set(F.col("first") + F.col("n_windows"))).alias(
                "ends"
            ),
        )
        .select(
            *DOCUMENT_KEY,
            "home",
            F.inline(_merge_spans(F.col("starts"), F.col("ends"))),
        )
    )
    return window_ranges.withColumn(
        "n_bytes", F.col("end") - F.col("start") + min_bytes - 1
    ).drop("end")


def _section_id() -> Column:
    """Return a numeric ID for a text section. Collisions are harmless: the sections just share a `home`."""
    return F.shiftleft(DOCUMENT_KEY[0], 15).bitwiseXOR(F.col("section"))


def _extract_passages(
    texts: DataFrame, routes: DataFrame, shard_bytes: int
) -> DataFrame:
    """Extract the bytes of each routed passage and assign it a `shard` within its `home`."""
    shard_counts = routes.groupBy("home").agg(
        F.ceil(F.sum("n_bytes") / shard_bytes).alias("n_shards")
    )
    route = F.struct(
        "home",
        F.pmod(F.xxhash64(*DOCUMENT_KEY, "start"), "n_shards").alias("shard"),
        (F.col("n_shards") > 1).alias("is_cut"),
        "start",
        "n_bytes",
    )
    doc_routes = (
        lookup_join(routes, shard_counts, ["home"])
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_list(route).alias("routes"))
    )

    def add_passages(text: Column) -> Column:
        return F.transform(
            "routes",
            lambda r: r.withField(
                "passage", F.substring(text, r["start"] + 1, r["n_bytes"])
            ),
        )

    passages = lookup_join(texts, doc_routes, DOCUMENT_KEY).select(
        *DOCUMENT_KEY, F.inline(_bind_once(F.col("text"), add_passages))
    )
    return passages.select("home", "shard", "passage", *DOCUMENT_KEY, "start", "is_cut")


def _bind_once(value: Column, expression: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and apply `expression` to it. Spark would otherwise copy a long text for every span."""
    return F.transform(F.array(value), expression)[0]


def _merge_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent intervals, given their independently sorted `starts` and `ends`."""
    merged_starts = F.filter(
        starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
    )
    merged_ends = F.filter(
        ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
    )
    return F.arrays_zip(merged_starts, merged_ends).cast(_SPANS_TYPE)


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes outside the sorted spans. Casts between binary and string are lossless."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(data))
    gaps = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return F.array_join(gaps, "").cast("binary")


def _find_anchors(
    min_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of windows with the same anchor, with the anchor's occurrence count in that run."""
    for batch in split_batches(batches, n_bytes=_SECTION_BYTES):
        sections = [
            (row_idx, start, text[start : start + _SECTION_BYTES + min_bytes - 1])
            for row_idx, text in enumerate(batch["text"].to_pylist())
            for start in range(0, len(text) - min_bytes + 1, _SECTION_BYTES)
        ]
        for start, section_group in groupby(sections, lambda section: section[1]):
            row_indices, _, section_texts = zip(*section_group)
            section_idx, first_window, *run_stats = _find_anchor_runs(
                section_texts, min_bytes
            )
            keys = batch.select(DOCUMENT_KEY).take(np.array(row_indices)[section_idx])
            names = [*DOCUMENT_KEY, "first", "n_windows", "anchor", "n_places"]
            yield pa.record_batch(
                [*keys.columns, first_window + start, *run_stats], names
            )


def _find_anchor_runs(sections: tuple[bytes, ...], min_bytes: int) -> list[np.ndarray]:
    """Return each run's section index, first window, window count, anchor and anchor occurrence count."""
    width = (min_bytes + 1) // 2
    hashes = _substring_hashes(b"".join(sections), width)
    # Pack the position into the low bits so that the minimum hash also gives its offset.
    position_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    minimizers = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(1, min_bytes - width + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])

    offsets = np.cumsum([0, *map(len, sections)])
    starts = np.union1d(find_run_starts(minimizers), offsets[:-1])
    section_idx = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(minimizers)), offsets[section_idx + 1] - min_bytes + 1
    )
    section_idx, starts, ends = (
        values[starts < ends] for values in (section_idx, starts, ends)
    )
    anchors = hashes[minimizers[starts] & position_mask].view(np.int64)

    run_starts = np.union1d(find_run_starts(anchors), find_run_starts(section_idx))
    n_windows = np.add.reduceat(ends - starts, run_starts).astype(np.int32)
    first_window = (starts - offsets[section_idx])[run_starts].astype(np.int32)
    return [
        section_idx[run_starts],
        first_window,
        n_windows,
        anchors[run_starts],
        np.diff(run_starts, append=len(section_idx)).astype(np.int32),
    ]


def _substring_hashes(data: bytes, width: int) -> np.ndarray:
    """Hash every substring of `width` bytes."""
    item_size = 8 if width >= 8 else 1
    hashes = np.ndarray(
        len(data) - item_size + 1, f"<u{item_size}", data, strides=(1,)
    ).astype(np.uint64)
    for step in _doubling_steps(item_size, width):
        hashes = mix64(hashes[:-step]) + hashes[step:]
    return mix64(hashes)


def _doubling_steps(width: int, target_width: int) -> Iterator[int]:
    """Yield the offsets at which to combine overlapping ranges until they reach `target_width`."""
    while step := min(width, target_width - width):
        yield step
        width += step


def _search_shards(
    min_bytes: int, shard_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search whole shards, batching small ones. Passages are deduplicated before building the suffix array."""
    passage_locations, n_bytes = defaultdict(dict), 0
    for _, shard in groupby(
        iter_row_tuples(split_batches(batches, "passage")), lambda row: row[:2]
    ):
        for row in shard:
            passage, location = row[2], row[3:]
            n_bytes += len(passage) * (passage not in passage_locations)
            passage_locations[passage][location] = (
                passage_locations[passage].get(location, 0) + 1
            )
        if n_bytes >= shard_bytes:
            yield from _find_duplicates(passage_locations, min_bytes)
            passage_locations, n_bytes = defaultdict(dict), 0
    if passage_locations:
        yield from _find_duplicates(passage_locations, min_bytes)


def _find_duplicates(
    passage_locations: dict[bytes, dict[tuple, int]], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Emit the duplicate spans at each location, plus a digest per distinct window if its `home` is sharded."""
    data = b"".join(passage_locations)
    offsets = np.cumsum([0, *map(len, passage_locations)])
    n_copies = np.repeat(
        [sum(counts.values()) for counts in passage_locations.values()],
        np.diff(offsets),
    )
    n_copies[(offsets[1:, None] - np.arange(1, min_bytes)).ravel()] = 0
    is_repeated, is_representative = _mark_duplicate_windows(data, n_copies, min_bytes)

    rows = []
    for (passage, locations), offset in zip(
        passage_locations.items(), offsets.tolist()
    ):
        duplicate_mask = is_repeated[offset : offset + len(passage)]
        runs = (
            np.flatnonzero(np.diff(duplicate_mask, prepend=False))
            .reshape(-1, 2)
            .tolist()
        )
        for *key, start, _ in locations:
            rows += [
                (*key, start + pos, start + end + min_bytes - 1, None, True)
                for pos, end in runs
            ]
        *key, start, is_sharded = next(iter(locations))
        if is_sharded:
            windows = np.flatnonzero(is_representative[offset : offset + len(passage)])
            for pos, is_local_duplicate in zip(
                windows.tolist(), duplicate_mask[windows].tolist()
            ):
                digest = xxhash.xxh3_128_digest(passage[pos : pos + min_bytes])
                rows.append(
                    (
                        *key,
                        start + pos,
                        start + pos + min_bytes,
                        digest,
                        is_local_duplicate,
                    )
                )
        if rows and (len(rows) >= 10_000 or offset + len(passage) == len(data)):
            types = (
                pa.int64(),
                pa.int32(),
                pa.int32(),
                pa.int32(),
                pa.binary(),
                pa.bool_(),
            )
            names = [*DOCUMENT_KEY, "start", "end", "digest", "is_repeated"]
            yield pa.record_batch(list(map(pa.array, zip(*rows), types)), names)
            rows = []


def _mark_duplicate_windows(
    data: bytes, n_copies: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over positions: the duplicate windows, and one representative per distinct window.

    `n_copies` is the number of corpus windows each position represents. It is zero where the
    window would cross into the next passage.
    """
    suffixes = suffix_array(data)
    group_ids = np.cumsum(lcp_array(data, suffixes) < min_bytes)
    is_window = n_copies[suffixes] > 0
    suffixes = suffixes[is_window]
    group_ids = group_ids[is_window]
    is_repeated, is_representative = np.zeros((2, len(data)), bool)
    is_repeated[suffixes] = np.bincount(group_ids, n_copies[suffixes])[group_ids] > 1
    is_representative[suffixes[find_run_starts(group_ids)]] = True
    return is_repeated, is_representative
