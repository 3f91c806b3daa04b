"""Detect and collapse periodic word repetitions, such as loops in generated text.

A *run* is a maximal repetition: a span of words whose smallest period cannot be extended in either
direction. Runs never cross documents, so each task processes its own texts without a shuffle.
"""

import re
from collections.abc import Callable
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfleet.llm.frames import text_or_empty, with_computed_columns, working_name
from snapfleet.llm.lyndon import find_maximal_runs
from snapfleet.llm.words import TokenizedTexts, mix64, split_on_whitespace

RUN_FIELDS = ["start", "length", "period"]

_OUTPUT_SCHEMA = "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
_COLLAPSED_TEXT_COLUMN = working_name("cut")
# Matches a word with its leading whitespace, or the trailing whitespace of a text.
_SPACED_WORD = re.compile(r"\s*\S+|\s+", re.ASCII)


def find_runs(docs: DataFrame, min_periods: int = 4, min_words: int = 6) -> DataFrame:
    """Add `n_words`, `runs` and `collapsed` columns computed from each document's full `text`.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run must span at
    least `min_words` words and `min_periods` full periods. Each run has a `start`, `length` and
    `period`; runs may overlap or nest, and are sorted by start, then period. `collapsed` drops every
    word that falls after the first period of any run and joins the rest with single spaces.

    Null or blank text has no runs and collapses to an empty string. Runtime is nearly linear in the
    text length, even for highly periodic text. Duplicate rows are preserved, other columns pass
    through unless they share a name with an output column, and empty input gives empty output.
    """
    return _apply_run_step(
        docs, _compute_run_columns, min_periods, min_words, _OUTPUT_SCHEMA
    )


def collapse_runs(
    docs: DataFrame, min_periods: int = 4, min_words: int = 6
) -> DataFrame:
    """Reduce each `text` to the words that `find_runs` keeps, preserving the original formatting.

    Words are removed with their leading whitespace, so line and paragraph breaks outside runs remain.
    Text without runs, including null or empty text, is unchanged. Duplicate rows are preserved, all
    other columns pass through, and empty input gives empty output.
    """
    collapsed = _apply_run_step(
        docs,
        _collapse_texts,
        min_periods,
        min_words,
        f"{_COLLAPSED_TEXT_COLUMN} string",
    )
    return collapsed.withColumn(
        "text", F.coalesce(_COLLAPSED_TEXT_COLUMN, "text")
    ).drop(_COLLAPSED_TEXT_COLUMN)


def max_exponent_run(runs: Column | str = "runs") -> Column:
    """Return the first run with the highest exact `length / period`, or null if there are no runs."""

    def max_by_exponent(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), max_by_exponent)


def summarize_runs(docs_with_runs: DataFrame) -> DataFrame:
    """Summarize each `find_runs` row: `doc_id`, `n_runs`, the `max_exponent_run`, and digests of `runs` and `collapsed`."""
    lines = F.transform(
        "runs",
        lambda run: F.format_string("%s,%s,%s\n", *(run[name] for name in RUN_FIELDS)),
    )
    return docs_with_runs.withColumn("strongest", max_exponent_run()).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "strongest.*",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def _apply_run_step(
    docs: DataFrame,
    step: Callable,
    min_periods: int,
    min_words: int,
    output_schema: str,
) -> DataFrame:
    if min_periods < 2:
        raise ValueError("a run has at least two periods")
    return with_computed_columns(
        docs,
        text_or_empty(),
        lambda: partial(step, min_periods, min_words),
        output_schema,
    )


def _compute_run_columns(
    min_periods: int, min_words: int, texts: pa.Array
) -> list[pa.Array]:
    words = split_on_whitespace(texts)
    starts, periods, lengths = _find_word_runs(words, min_periods, min_words)
    run_offsets = np.searchsorted(starts, words.offsets)
    relative_starts = starts - np.repeat(words.offsets[:-1], np.diff(run_offsets))
    runs = pa.StructArray.from_arrays([relative_starts, lengths, periods], RUN_FIELDS)

    keep_mask = _compute_keep_mask(words, starts, periods, lengths)
    offsets = np.concatenate([[0], np.cumsum(keep_mask)])[words.offsets]
    collapsed = pc.binary_join(
        pa.ListArray.from_arrays(
            offsets, words.vocabulary.take(words.codes[keep_mask])
        ),
        " ",
    )
    return [
        pa.array(np.diff(words.offsets)),
        pa.ListArray.from_arrays(run_offsets, runs),
        collapsed,
    ]


def _collapse_texts(
    min_periods: int, min_words: int, texts: pa.Array
) -> list[pa.Array]:
    """Return each text with its runs collapsed, or null if it has no runs."""
    words = split_on_whitespace(texts)
    keep_mask = _compute_keep_mask(
        words, *_find_word_runs(words, min_periods, min_words)
    )

    def collapse(text: pa.Scalar, mask: np.ndarray) -> str | None:
        return (
            None
            if mask.all()
            else "".join(
                compress(_SPACED_WORD.findall(text.as_py()), np.append(mask, True))
            )
        )

    return [
        pa.array(
            [
                collapse(text, keep_mask[start:end])
                for text, (start, end) in zip(texts, words.bounds())
            ],
            pa.string(),
        )
    ]


def _find_word_runs(
    words: TokenizedTexts, min_periods: int, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, period and length of each run, with starts indexed across the whole batch."""
    symbols, positions = _joined(
        words.codes, *_find_candidate_spans(words, min_periods, min_words)
    )
    starts, periods, lengths = find_maximal_runs(symbols, min_periods, min_words).T
    return positions[starts], periods, lengths


def _find_candidate_spans(
    words: TokenizedTexts, min_periods: int, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of disjoint spans that contain all runs.

    A bigram in a run recurs in every subsequent period, so a text can be split at any bigram that is
    too rare in it. Bigrams are counted by hash; a collision can only prevent a split, never lose a run.
    """
    doc_indices = np.repeat(
        np.arange(len(words.offsets) - 1, dtype=np.uint64), np.diff(words.offsets)
    )
    codes = words.codes.astype(np.uint64)
    bigram_hashes = mix64(mix64(mix64(doc_indices[1:]) + codes[:-1]) + codes[1:])
    buckets = (bigram_hashes % np.uint64(4 * len(bigram_hashes) + 1)).astype(np.int64)
    is_candidate = (np.bincount(buckets)[buckets] >= min_periods - 1) & (
        doc_indices[1:] == doc_indices[:-1]
    )
    boundaries = np.flatnonzero(np.diff(is_candidate, prepend=False, append=False))
    starts = boundaries[::2]
    ends = boundaries[1::2] + 1
    is_long_enough = ends - starts >= min_words
    return starts[is_long_enough], ends[is_long_enough]


def _joined(
    codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the spans between unique sentinels and return the symbols and their positions in `codes`."""
    sizes = ends - starts + 1
    boundaries = np.concatenate([[0], np.cumsum(sizes)])
    positions = np.concatenate(
        [[0], np.arange(boundaries[-1]) + np.repeat(starts - boundaries[:-1], sizes)]
    )
    symbols = -1 - np.arange(len(positions))
    is_word = np.ones(len(positions), bool)
    is_word[boundaries] = False
    symbols[is_word] = codes[positions[is_word]]
    return symbols, positions


def _compute_keep_mask(
    words: TokenizedTexts, starts: np.ndarray, periods: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a boolean mask that excludes the words after the first period of each run."""
    opened, closed = (
        np.bincount(starts + offset, minlength=len(words.codes) + 1)
        for offset in (periods, lengths)
    )
    return np.cumsum(opened - closed)[:-1] == 0
