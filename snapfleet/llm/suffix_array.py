"""Suffix array construction by Lyndon grouping (Baier, "Linear-time suffix sorting", CPM 2016).

The Lyndon prefix of a suffix extends to the next smaller suffix. Suffixes are initially grouped by
their first byte. Groups are then processed in descending order: each appends its prefix to those
of its members' previous smaller suffixes, which move into new groups directly after their old
ones. This produces sorted groups of suffixes with the same Lyndon prefix. A final ascending pass
sorts each group by the suffix after the prefix, which is smaller and therefore already ranked.
The algorithm needs neither lexicographic renaming nor recursion.
"""

from collections import defaultdict
from itertools import pairwise

import numpy as np

from snapfleet.llm.frames import find_run_starts

# For groups of at least this size, vectorized operations are faster than a Python loop.
_LARGE_GROUP_SIZE = 48


def suffix_array(data: bytes) -> np.ndarray:
    """Return the start offsets of all non-empty suffixes, in lexicographic suffix order."""
    groups = _SuffixGroups(data)
    return _sort_group_members(groups.refine(), groups.group_of)[1:]


def lcp_array(data: bytes, suffixes: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each of the sorted `suffixes` and its predecessor.

    If both suffixes are preceded by the same byte, the LCP is that of the previous text position
    minus one. Only the remaining (irreducible) pairs are compared.
    """
    size = len(data)
    symbols = np.append(np.frombuffer(data, np.uint8).astype(np.int16), np.int16(-1))
    predecessor = np.full(size, size, np.int32)
    predecessor[suffixes[1:]] = suffixes[:-1]
    pending = np.flatnonzero(
        (np.roll(symbols, 1)[:size] != symbols[predecessor - 1]) | (predecessor == size)
    )
    match_end = np.zeros(size, np.int64)
    n_equal = 0
    step = 2
    while len(pending):
        offsets = np.arange(n_equal, n_equal + step, dtype=np.int32)
        left, right = (
            symbols.take(pos[:, None] + offsets, mode="clip")
            for pos in (pending, predecessor[pending])
        )
        mismatches = left != right
        match_end[pending] = pending + n_equal + mismatches.argmax(axis=1)
        pending, n_equal, step = (
            pending[~mismatches.any(axis=1)],
            n_equal + step,
            step * 2,
        )
    return np.maximum.accumulate(match_end)[suffixes] - suffixes


class _SuffixGroups:
    """Ordered groups of suffixes. A group's ID is the first rank of its range in the suffix array."""

    def __init__(self, data: bytes):
        symbols = np.append(
            np.frombuffer(data, np.uint8).astype(np.int16), np.int16(-1)
        )
        symbol_order = np.argsort(symbols, kind="stable")
        self.group_of = np.empty(len(symbols), np.int32)
        # Each suffix's previous smaller suffix. Only valid once processing reaches its group.
        self.previous = np.arange(-1, len(data), dtype=np.int32)
        # Size, prefix length and members (in text order) per pending group. Stale members are removed lazily.
        self.waiting: dict[int, list] = {}
        self.first_of = memoryview(np.empty(len(symbols) + 1, np.int32))
        for start, end in pairwise(
            [*find_run_starts(symbols[symbol_order]).tolist(), len(symbols)]
        ):
            self.group_of[symbol_order[start:end]] = start
            self.waiting[start] = [end - start, 1, symbol_order[start:end]]
            self.first_of[end] = start

    def refine(self) -> list[tuple]:
        """Refine the groups in descending order and return each group's ID, prefix length and members."""
        group_of = memoryview(self.group_of)
        previous = memoryview(self.previous)
        refined_groups, group = [], len(group_of)
        while group := self.first_of[group]:
            size, prefix_length, members = self.waiting.pop(group)
            if not isinstance(members, list):
                members = members[self.group_of[members] == group]
                members = members if size >= _LARGE_GROUP_SIZE else members.tolist()
            elif size < len(members):
                members = [suffix for suffix in members if group_of[suffix] == group]
            refined_groups.append((group, prefix_length, members))
            if size >= _LARGE_GROUP_SIZE:
                self._hand_on_wide(group, prefix_length, members)
                continue
            parents = defaultdict(list)
            for suffix in members:
                end = suffix + prefix_length
                parent = previous[end] = previous[suffix]
                if group_of[end] != group:
                    parents[group_of[parent], end - parent].append(parent)
            for key in sorted(parents, reverse=True) if len(parents) > 1 else parents:
                new_group = self._split_off(*key, parents[key])
                for parent in parents[key]:
                    group_of[parent] = new_group
        return refined_groups

    def _hand_on_wide(
        self, group: int, prefix_length: int, members: np.ndarray
    ) -> None:
        """Run one vectorized step of `refine`. Adjacent members share a parent (previous smaller suffix)."""
        is_last = self.group_of[members + prefix_length] != group
        ends = members[is_last] + prefix_length
        parents = self.previous[members[np.concatenate([is_last[-1:], is_last[:-1]])]]
        self.previous[ends] = parents
        keys = self.group_of[parents].astype(np.int64) << 32 | ends - parents
        order = np.argsort(-keys, kind="stable")
        parents, keys = parents[order], keys[order]
        run_starts = find_run_starts(keys)
        bounds = [*run_starts.tolist(), len(parents)]
        new_groups = []
        for key, (start, end) in zip(keys[run_starts].tolist(), pairwise(bounds)):
            moved_members = (
                parents[start:end]
                if end - start >= _LARGE_GROUP_SIZE
                else parents[start:end].tolist()
            )
            new_groups.append(
                self._split_off(key >> 32, key & 0xFFFFFFFF, moved_members)
            )
        self.group_of[parents] = np.repeat(new_groups, np.diff(bounds))

    def _split_off(
        self, group: int, prefix_length: int, moved_members: list[int] | np.ndarray
    ) -> int:
        """Move members whose prefix grew to `prefix_length` into a new group at the end of the group's range."""
        state = self.waiting[group]
        n_moved = len(moved_members)
        state[0] -= n_moved
        new_group = group + state[0]
        self.waiting[new_group] = [n_moved, prefix_length, moved_members]
        if new_group != group:
            self.first_of[new_group] = group
            self.first_of[new_group + n_moved] = new_group
        return new_group


def _sort_group_members(
    refined_groups: list[tuple], group_of: np.ndarray
) -> np.ndarray:
    """Sort the members of each group, processing groups in ascending order.

    Members are ranked by the repeat count of their prefix, then by the suffix after the repeats.
    """
    ranks = group_of.astype(np.int64)
    rank_of = memoryview(ranks)
    repeat_weight = len(ranks)
    for group, prefix_length, members in reversed(refined_groups):
        if len(members) >= _LARGE_GROUP_SIZE:
            next_rank = ranks[members + prefix_length]
            run_ends = np.flatnonzero(next_rank != group)
            run_end_of = np.repeat(run_ends, np.diff(run_ends, prepend=-1))
            indices = np.arange(len(members))
            ranks[
                members[
                    np.argsort(
                        next_rank[run_end_of] + (run_end_of - indices) * repeat_weight
                    )
                ]
            ] = (group + indices)
        elif len(members) > 1:
            keyed_suffixes, key = [], 0
            for suffix in reversed(members):
                next_rank = rank_of[suffix + prefix_length]
                key = key + repeat_weight if next_rank == group else next_rank
                keyed_suffixes.append((key, suffix))
            keyed_suffixes.sort()
            for rank, (_, suffix) in enumerate(keyed_suffixes, group):
                rank_of[suffix] = rank
    suffixes = np.empty(len(ranks), np.int32)
    suffixes[ranks] = np.arange(len(ranks), dtype=np.int32)
    return suffixes
