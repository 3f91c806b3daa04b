"""Find runs (maximal repetitions) in an integer sequence using Lyndon arrays.

Under one of two opposite symbol orderings, every run contains a period that is the longest Lyndon
word starting at its position (Bannai et al., "The Runs Theorem", 2017). The first phase of Baier's
suffix sorting algorithm (CPM 2016) finds these words for all positions without a full suffix sort.
"""

from array import array

import numpy as np


def compute_lyndon_array(symbols: np.ndarray) -> np.ndarray:
    """Return the length of the longest Lyndon word starting at each position.

    Positions are grouped by a known prefix, initially one symbol, and groups are processed in descending
    order. A group's prefix is final by the time it is processed. It is appended to the prefix of each
    member's nearest predecessor in a lower group, which then moves to a new group just above its old one.
    """
    _, ranks, sizes = np.unique(symbols, return_inverse=True, return_counts=True)
    # `members[bounds[g] : bounds[g + 1]]` holds the initial members of group `g`; some may have since moved.
    group_ids = _to_compact_array(ranks)
    members = _to_compact_array(np.argsort(ranks, kind="stable"))
    bounds = _to_compact_array(np.concatenate([[0], np.cumsum(sizes)]))
    prev_group = _to_compact_array(np.arange(len(sizes)) - 1)
    next_group = _to_compact_array(np.arange(len(sizes)) + 1)
    lengths = _to_compact_array(np.ones_like(ranks))
    predecessors = _to_compact_array(np.arange(-1, len(symbols)))

    group = len(sizes) - 1
    while group >= 0:
        n_appended = {}
        for position in members[bounds[group] : bounds[group + 1]]:
            if group_ids[position] == group:
                predecessor = predecessors[position + lengths[position]] = predecessors[
                    position
                ]
                if predecessor >= 0:
                    lengths[predecessor] += lengths[position]
                    n_appended[predecessor] = n_appended.get(predecessor, 0) + 1
        moves = {}
        for position, n_copies in n_appended.items():
            moves.setdefault((n_copies, group_ids[position]), []).append(position)
        # Prefixes with more appended copies sort higher, so insert those groups first to rank them highest.
        for (_, old_group), moved_positions in sorted(moves.items(), reverse=True):
            new_group = len(prev_group)
            members.extend(moved_positions)
            bounds.append(len(members))
            prev_group.append(old_group)
            next_group.append(next_group[old_group])
            prev_group[next_group[new_group]] = next_group[old_group] = new_group
            for position in moved_positions:
                group_ids[position] = new_group
        group = prev_group[group]
    return np.array(lengths, np.int64)


class LceIndex:
    """Exact longest common extension (LCE) index for a sequence whose first and last symbols are unique.

    Uses prefix doubling: level `k` assigns equal ranks to equal substrings of length 2^k, so a batch of
    queries takes one vectorized step per level. Only the levels needed for the longest repeat are built.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels, keys = [], symbols
        while True:
            unique_keys, ranks = np.unique(keys, return_inverse=True)
            if len(unique_keys) == len(keys):
                break
            width = 1 << len(self._levels)
            self._levels.append(ranks.astype(np.int32))
            keys = ranks[:-width] * len(unique_keys) + ranks[width:]

    def after(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the length of the common prefix starting at each pair of distinct positions."""
        match_lengths = np.zeros(len(left), np.int64)
        for level in reversed(range(len(self._levels))):
            match_lengths += self._agree(
                level, left + match_lengths, right + match_lengths
            ) * (1 << level)
        return match_lengths

    def before(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the length of the common suffix ending just before each pair of distinct positions."""
        match_lengths = np.zeros(len(left), np.int64)
        for level in reversed(range(len(self._levels))):
            offsets = match_lengths + (1 << level)
            match_lengths += self._agree(level, left - offsets, right - offsets) * (
                1 << level
            )
        return match_lengths

    def _agree(self, level: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._levels[level]
        in_bounds = (np.minimum(left, right) >= 0) & (
            np.maximum(left, right) < len(ranks)
        )
        return in_bounds & (
            ranks.take(left, mode="clip") == ranks.take(right, mode="clip")
        )


def find_maximal_runs(
    symbols: np.ndarray, min_periods: int, min_length: int
) -> np.ndarray:
    """Return sorted (start, period, length) rows for runs spanning at least two periods.

    The first and last elements of `symbols` must be unique sentinels. Lyndon words are primitive
    (never a power of a shorter word), so each reported period is the smallest period of its run.
    """
    lce_index, runs = LceIndex(symbols), []
    for signed_symbols in (symbols, -symbols):
        roots, periods = _find_candidate_roots(signed_symbols)
        starts = roots - lce_index.before(roots, roots + periods)
        lengths = roots + periods + lce_index.after(roots, roots + periods) - starts
        is_run = lengths >= np.maximum(min_periods * periods, min_length)
        runs.append(np.column_stack([starts[is_run], periods[is_run], lengths[is_run]]))
    return np.unique(np.concatenate(runs), axis=0)


def _find_candidate_roots(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each longest Lyndon word whose period extends to an adjacent symbol."""
    starts = np.arange(len(symbols))
    ends = starts + compute_lyndon_array(symbols)
    is_extendable = (symbols == symbols.take(ends, mode="clip")) | (
        symbols[starts - 1] == symbols[ends - 1]
    )
    return starts[is_extendable], (ends - starts)[is_extendable]


def _to_compact_array(values: np.ndarray) -> array:
    """Convert to a C int array, which indexes as fast as a list in a tenth of the memory.

    Assumes that texts have fewer than 2^30 words.
    """
    return array("i", values.astype(np.intc).tobytes())
