"""Align the DOM trees of a site's pages using simple tree matching (Yang, 1991).

A page's *shape* is its tree with text removed and repeated siblings merged. All shapes with the same
layout are matched against the most frequent one, the *pivot*, so alignments are independent. A matched
node takes the *slot* ID of its pivot node. An unmatched node derives its slot ID from its path, so
a node missing from the pivot still has the same slot on every page that contains it.
"""

import json
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import nlargest
from itertools import count

from xxhash import xxh3_64_intdigest

from snapfleet.llm.html_tree import Node

# Unnamed elements with these tags can only be distinguished by their contents.
_GENERIC_TAGS = {"div", "table", "tr", "td"}
# A node gets its own group if it has more than this many times the text of any similar sibling.
_DOMINANCE_RATIO = 2


@dataclass(eq=False)
class Shape:
    """A group of merged sibling `nodes`, with the shapes of all their children."""

    label: tuple[str, str]
    children: list["Shape"]
    nodes: list[Node]

    @staticmethod
    def of(*nodes: Node) -> "Shape":
        """Build the shape of a tree or of a group of similar siblings."""
        children = [child for node in nodes for child in node.children]
        by_signature = defaultdict(list)
        for child in children:
            by_signature[
                _node_signature(
                    child[:2], (grandchild[:2] for grandchild in child.children)
                )
            ].append(child)
        positions = {id(child): pos for pos, child in enumerate(children)}
        groups = sorted(
            (
                group
                for siblings in by_signature.values()
                for group in _group_siblings(siblings)
            ),
            key=lambda g: positions[id(g[0])],
        )
        return Shape(nodes[0][:2], [Shape.of(*group) for group in groups], list(nodes))

    @staticmethod
    def parse(skeleton: str) -> "Shape":
        """Deserialize a shape from its JSON `skeleton`, leaving `nodes` empty."""

        def build_shape(tag: str, name: str, children: list) -> Shape:
            return Shape((tag, name), [build_shape(*child) for child in children], [])

        return build_shape(*json.loads(skeleton))

    def skeleton(self) -> str:
        """Serialize the labels and their nesting to JSON."""

        def to_nested_list(shape: Shape) -> list:
            return [*shape.label, list(map(to_nested_list, shape.children))]

        return json.dumps(to_nested_list(self), separators=(",", ":"))

    def layout(self) -> int:
        """Return a hash of the distinct child labels at the shape's first branching point."""
        if len(self.children) == 1:
            return self.children[0].layout()
        return text_hash(repr(sorted({child.label for child in self.children})))

    def walk(self) -> Iterator["Shape"]:
        """Yield this shape and its descendants in preorder. A shape's *place* is its preorder index."""
        stack = [self]
        while stack:
            yield (shape := stack.pop())
            stack += reversed(shape.children)


@dataclass(eq=False)
class _Chain:
    """A child alignment as a linked list: the last pair, the pairs `before` it, and the total matched node count."""

    n_pairs: int
    row: int
    column: int
    before: "_Chain | None"

    def merit(self) -> tuple[int, int, int]:
        """Return the ranking key: the match count, with ties going to the alignment that ends first."""
        return self.n_pairs, -self.row, -self.column

    def pairs(self) -> Iterator[tuple[int, int]]:
        """Yield the (page index, pivot index) of each pair of matched children."""
        chain = self
        while chain.before:
            yield chain.column, chain.row
            chain = chain.before


_EMPTY_CHAIN = _Chain(0, 0, 0, None)


def align_slots(shape: Shape, pivot: Shape) -> list[int]:
    """Align a shape to the pivot and return a unique slot ID for each of its nodes, in preorder."""
    chains, slots = {}, []
    simple_tree_matching(pivot, shape, chains)

    def assign_slots(node: Shape, pivot_node: Shape | None, slot: int) -> None:
        slots.append(slot)
        row_by_column = dict(chains[pivot_node, node].pairs()) if pivot_node else {}
        pivot_slots = _assign_child_slots(
            slot, pivot_node.children if pivot_node else [], set()
        )
        unmatched = [
            child
            for column, child in enumerate(node.children)
            if column not in row_by_column
        ]
        unmatched_slots = iter(
            _assign_child_slots(
                slot, unmatched, {pivot_slots[row] for row in row_by_column.values()}
            )
        )
        for column, child in enumerate(node.children):
            if (row := row_by_column.get(column)) is None:
                assign_slots(child, None, next(unmatched_slots))
            else:
                assign_slots(child, pivot_node.children[row], pivot_slots[row])

    assign_slots(shape, pivot, 0)
    return slots


def simple_tree_matching(pivot: Shape, shape: Shape, chains: dict) -> int:
    """Return the maximum number of nodes that can be matched while preserving order and ancestry.

    Only children with equal labels can match, so only those cells of the dynamic programming table
    are computed. A Fenwick tree over the columns holds the best chain from the previous rows.
    """
    columns_by_label = defaultdict(list)
    fenwick = [_EMPTY_CHAIN] * (len(shape.children) + 1)
    for column, page_child in enumerate(shape.children):
        columns_by_label[page_child.label].append(column)

    def prefix_max(column: int) -> _Chain:
        return (
            max(fenwick[column], prefix_max(column & column - 1), key=_Chain.merit)
            if column
            else _EMPTY_CHAIN
        )

    for row, child in enumerate(pivot.children):
        for column in reversed(columns_by_label.get(child.label, ())):
            previous, idx = prefix_max(column), column + 1
            chain = _Chain(
                previous.n_pairs
                + simple_tree_matching(child, shape.children[column], chains),
                row,
                column,
                previous,
            )
            while idx < len(fenwick):
                fenwick[idx] = max(fenwick[idx], chain, key=_Chain.merit)
                idx += idx & -idx
    chain = chains[pivot, shape] = prefix_max(len(shape.children))
    return chain.n_pairs + 1


def text_hash(text: str) -> int:
    """Hash text to a signed 64-bit integer."""
    return xxh3_64_intdigest(text.encode()) - (1 << 63)


def _is_generic(label: tuple[str, str]) -> bool:
    tag, name = label
    return tag in _GENERIC_TAGS and not name


def _node_signature(
    label: tuple[str, str], child_labels: Iterator[tuple[str, str]]
) -> tuple:
    """Return the key for grouping similar siblings: the label, plus the distinct child labels if it is generic."""
    return (label, *sorted(set(child_labels))) if _is_generic(label) else (label,)


def _group_siblings(siblings: list[Node]) -> list[list[Node]]:
    """Return siblings with the same signature as one group, or two if a generic node dominates by text length."""
    if len(siblings) > 1 and _is_generic(siblings[0][:2]):
        text_lengths = [
            sum(len(descendant.text) for descendant in node.walk()) for node in siblings
        ]
        longest, second_longest = nlargest(2, text_lengths)
        if longest > _DOMINANCE_RATIO * second_longest:
            dominant_idx = text_lengths.index(longest)
            return [
                [siblings[dominant_idx]],
                siblings[:dominant_idx] + siblings[dominant_idx + 1 :],
            ]
    return [siblings]


def _assign_child_slots(
    parent_slot: int, children: list[Shape], used_slots: set[int]
) -> list[int]:
    """Derive each child's slot ID from the parent's slot and the child's signature, skipping `used_slots`."""
    slots = []
    for child in children:
        signature = _node_signature(
            child.label, (grandchild.label for grandchild in child.children)
        )
        candidate_slots = (
            text_hash(repr((parent_slot, signature, salt))) for salt in count()
        )
        slots.append(next(slot for slot in candidate_slots if slot not in used_slots))
        used_slots.add(slots[-1])
    return slots
