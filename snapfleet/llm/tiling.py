"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

_MODULUS = (1 << 61) - 1
_BASE = 1_000_003


class Tile(NamedTuple):
    """A match of `length` tokens, starting at `pattern_start` in the pattern and `text_start` in the text."""

    pattern_start: int
    text_start: int
    length: int


def greedy_string_tiling(
    pattern: Sequence[int], text: Sequence[int], min_length: int
) -> list[Tile]:
    """Repeatedly mark the longest match of unmarked tokens until none of at least `min_length` remains.

    Ties go to the earliest position in the pattern, then in the text. The search length starts as
    high as possible and is halved on each pass, so long matches are marked before the many short
    matches they contain are scanned.
    """
    marks = bytearray(len(pattern)), bytearray(len(text))
    tiles, search_length = [], min_length << max(
        (min(len(pattern), len(text)) // min_length).bit_length() - 1, 0
    )
    while search_length >= min_length:
        queue = [
            (-match.length, match)
            for match in _find_maximal_matches(pattern, text, marks, search_length)
        ]
        heapq.heapify(queue)
        while queue:
            _, match = heapq.heappop(queue)
            for part in list(_unmarked_parts(match, marks)):
                if part == match:
                    tiles.append(match)
                    for marked, start in zip(marks, match):
                        marked[start : start + match.length] = b"\1" * match.length
                elif part.length >= search_length:
                    heapq.heappush(queue, (-part.length, part))
        search_length //= 2
    return tiles


def _find_maximal_matches(
    pattern: Sequence[int], text: Sequence[int], marks: tuple, min_length: int
) -> Iterator[Tile]:
    """Yield matches of at least `min_length` unmarked tokens that cannot be extended in either direction."""

    def is_unmarked_match(pattern_pos: int, text_pos: int) -> bool:
        in_bounds = 0 <= pattern_pos < len(pattern) and 0 <= text_pos < len(text)
        return (
            in_bounds
            and pattern[pattern_pos] == text[text_pos]
            and not marks[0][pattern_pos]
            and not marks[1][text_pos]
        )

    starts_by_hash = defaultdict(list)
    for pattern_start, window_hash in _rolling_hashes(pattern, marks[0], min_length):
        starts_by_hash[window_hash].append(pattern_start)
    for text_start, window_hash in (
        _rolling_hashes(text, marks[1], min_length) if starts_by_hash else ()
    ):
        for pattern_start in starts_by_hash.get(window_hash, ()):
            if not is_unmarked_match(pattern_start - 1, text_start - 1):
                length = 0
                while is_unmarked_match(pattern_start + length, text_start + length):
                    length += 1
                if length >= min_length:
                    yield Tile(pattern_start, text_start, length)


def _rolling_hashes(
    tokens: Sequence[int], marked: bytearray, width: int
) -> Iterator[tuple[int, int]]:
    """Yield the start offset and Karp-Rabin hash of each window of `width` unmarked tokens."""
    outgoing_factor = pow(_BASE, width, _MODULUS)
    window_hash = 0
    n_unmarked = 0
    for pos, token in enumerate(tokens):
        if marked[pos]:
            window_hash = n_unmarked = 0
            continue
        outgoing = tokens[pos - width] if n_unmarked >= width else 0
        window_hash = (
            window_hash * _BASE + token - outgoing * outgoing_factor
        ) % _MODULUS
        n_unmarked = n_unmarked + 1
        if n_unmarked >= width:
            yield pos - width + 1, window_hash


def _unmarked_parts(match: Tile, marks: tuple) -> Iterator[Tile]:
    """Yield the parts of a match that do not overlap earlier tiles."""
    pattern_start, text_start, length = match
    part_start = 0
    for offset in range(length + 1):
        if (
            offset == length
            or marks[0][pattern_start + offset]
            or marks[1][text_start + offset]
        ):
            if offset > part_start:
                yield Tile(
                    pattern_start + part_start,
                    text_start + part_start,
                    offset - part_start,
                )
            part_start = offset + 1
