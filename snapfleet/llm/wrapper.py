"""Wrapper induction: collect per-page statistics for a site's wrapper and use it to extract articles.

A *slot* groups the aligned nodes that have the same role across pages. Text that appears in a slot on
nearly all pages is boilerplate. The variable slot with the most prose is the main content of the
article, and adjacent variable sections are included with it.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

from xxhash import xxh3_64_intdigest

from snapfleet.llm.html_tree import HEADING_TAGS, PROSE_TAGS, TEXT_TAG, Node
from snapfleet.llm.tree_matching import Shape, text_hash

# Fraction of a slot's pages on which a text must appear to count as constant.
CONSTANT_SHARE = 0.8
# Two matching pages are enough to detect boilerplate when locating the article; removing article text needs three.
LEAST_PAGES, _LEAST_PAGES_IN_ARTICLE = 2, 3
# A page is a near-duplicate unless more than this fraction of its shingles is in new blocks, or one
# new block has at least this many shingles, which rules out dates and counters.
NEW_SHARE, LEAST_NEW_PHRASES = 0.2, 4
# In scripts without spaces, each character counts as a word.
_UNSPACED_SCRIPT_RE = re.compile(r"[\u0e00-\u109f\u1780-\u17ff\u3040-\u9fff]")
# Integer weights keep sums independent of aggregation order.
_ARTICLE_WEIGHT, VARYING_WEIGHT = 4, 100


@dataclass(eq=False)
class _SlotStats:
    """Site-wide statistics for one slot. `constants` maps text hashes to page counts."""

    n_pages: int = 0
    n_chars: int = 0
    n_linked: int = 0
    n_blocks: int = 0
    prose: int = 0
    constants: dict[int, int] = field(default_factory=dict)

    def is_constant(self, text: str, min_pages: int) -> bool:
        return (
            bool(self.constants) and self.constants.get(text_hash(text), 0) >= min_pages
        )

    def is_link_list(self) -> bool:
        return self.n_linked > 0.8 * self.n_chars

    def holds_records(self) -> bool:
        """Return whether the slot's blocks repeat within a page, as comments and teasers do."""
        return self.n_blocks > self.n_pages


def outline(tree: Node) -> tuple[int, str, list[tuple], list[int]]:
    """Return a page's layout, skeleton, text statistics and layout block positions for wrapper induction.

    Each distinct text at a position yields a tuple of the position, the text hash, the position of the
    enclosing layout block, whether it is the first text at that position, and its total, linked and
    prose-weighted character counts.
    """
    shape = Shape.of(tree)
    text_stats = {}
    block_positions = []
    seen_positions = set()
    position_by_node = {
        id(node): position
        for position, subshape in enumerate(shape.walk())
        for node in subshape.nodes
    }
    for node, article, block in _walk_layout(tree):
        position = position_by_node[id(node)]
        if node.tag != TEXT_TAG:
            block_positions.append(position)
            continue
        key = position, text_hash(node.text), position_by_node[id(block)]
        is_first, n_chars, n_linked, prose = text_stats.get(
            key, (position not in seen_positions, 0, 0, 0)
        )
        text_stats[key] = (
            is_first,
            n_chars + len(node.text),
            n_linked + node.n_linked,
            prose + _prose_score(node, article),
        )
        seen_positions.add(position)
    return (
        shape.layout(),
        shape.skeleton(),
        [key + stats for key, stats in text_stats.items()],
        block_positions,
    )


def block_fingerprints(tree: Node) -> list[tuple[int, list[int]]]:
    """Return the three-word shingle count and two fingerprints for each distinct text block.

    The fingerprints are the sums of the two smallest and the two largest shingle hashes. A minor edit
    almost always preserves at least one of them, while unrelated blocks share neither.
    """
    fingerprints = []
    for text in dict.fromkeys(node.text for node in tree.walk() if node.text):
        words = _UNSPACED_SCRIPT_RE.sub(r" \g<0> ", text).encode().split()
        shingles = zip(words, words[1:], words[2:]) if len(words) > 2 else [words]
        hashes = sorted(set(map(xxh3_64_intdigest, map(b" ".join, shingles))))
        fingerprints.append(
            (
                len(hashes),
                [sum(extremes) % (1 << 63) for extremes in (hashes[:2], hashes[-2:])],
            )
        )
    return fingerprints


def main_text(tree: Node, slot_totals: list[dict]) -> str:
    """Extract a page's article text, given the site-wide slot totals for each position in its skeleton."""
    slot_by_node = {}
    for shape, totals in zip(Shape.of(tree).walk(), slot_totals, strict=True):
        constants = {
            constant["text"]: constant["n_holders"]
            for constant in totals.get("constants", ())
        }
        slot_by_node.update(
            dict.fromkeys(
                map(id, shape.nodes),
                _SlotStats(**totals.get("sums", {}), constants=constants),
            )
        )
    return "\n\n".join(
        _extract_article_blocks(
            tree, _find_content_regions(tree, slot_by_node), slot_by_node
        )
    )


def _walk_layout(tree: Node) -> Iterator[tuple[Node, Node | None, Node]]:
    """Yield each text node and layout block with its nearest `article` and layout block (ancestor or self)."""
    stack = [(tree, None, tree)]
    while stack:
        node, article, block = stack.pop()
        if node.tag not in PROSE_TAGS:
            if node.tag != TEXT_TAG:
                article, block = node if node.tag == "article" else article, node
            yield node, article, block
        stack += [(child, article, block) for child in reversed(node.children)]


def _prose_score(node: Node, article: Node | None) -> int:
    return max(len(node.text) - node.n_linked, 0) * (_ARTICLE_WEIGHT if article else 1)


def _find_content_regions(tree: Node, slot_by_node: dict[int, _SlotStats]) -> set[int]:
    """Return the ids of the top-scoring slot's blocks (or their enclosing `article`s) and their continuations."""
    candidates = [
        (node, article or node)
        for node, article, _ in _walk_layout(tree)
        if node.tag != TEXT_TAG
    ]
    best_slot = slot_by_node[
        id(
            max(
                (node for node, _ in candidates),
                key=lambda node: _block_score(node, slot_by_node),
            )
        )
    ]
    regions = [
        region for node, region in candidates if slot_by_node[id(node)] is best_slot
    ]
    node, parent_by_node = regions[0], {
        id(child): parent for parent in tree.walk() for child in parent.children
    }
    while node.tag not in ("article", "main") and (
        parent := parent_by_node.get(id(node))
    ):
        continuations = [
            child
            for child in parent.children
            if _is_continuation(child, node, parent)
            and _has_own_prose(child, slot_by_node)
        ]
        if continuations or parent.tag in ("main", "section"):
            regions += continuations + [
                child
                for child in parent.children + node.children
                if child.tag in PROSE_TAGS
            ]
        node = parent
    return set(map(id, regions))


def _block_score(block: Node, slot_by_node: dict[int, _SlotStats]) -> float:
    """Sum the mean prose scores of a block's own slot (counted twice) and each distinct child slot."""
    own_slot = slot_by_node[id(block)]
    child_slots = dict.fromkeys(slot_by_node[id(child)] for child in block.children)
    return sum(
        slot.prose / slot.n_blocks
        for slot in (own_slot, own_slot, *child_slots)
        if slot.n_blocks
    )


def _is_continuation(block: Node, sibling: Node, parent: Node) -> bool:
    """Return whether the markup indicates that `block` is part of the same text as `sibling`."""
    if (
        block is sibling
        or block.tag in PROSE_TAGS
        or not (block.children and sibling.children)
    ):
        return False
    first_tag = block.children[0].tag
    has_same_heading_tag = (
        first_tag in HEADING_TAGS and first_tag == sibling.children[0].tag
    )
    return (
        parent.tag in ("main", "section")
        or block.tag == sibling.tag
        and (block.tag == "section" or has_same_heading_tag)
    )


def _has_own_prose(block: Node, slot_by_node: dict[int, _SlotStats]) -> bool:
    """Return whether a block contains a non-boilerplate paragraph outside any list of repeated records."""
    slot = slot_by_node[id(block)]
    if block.tag in PROSE_TAGS - HEADING_TAGS:
        texts = (
            (slot_by_node[id(node)], node.text) for node in block.walk() if node.text
        )
        return any(
            not (
                text_slot.is_link_list()
                or text_slot.is_constant(text, _LEAST_PAGES_IN_ARTICLE)
            )
            for text_slot, text in texts
        )
    is_record = slot.holds_records() and block.tag != "section"
    return not is_record and any(
        _has_own_prose(child, slot_by_node) for child in block.children
    )


def _extract_article_blocks(
    tree: Node, region_ids: set[int], slot_by_node: dict[int, _SlotStats]
) -> list[str]:
    """Return the regions' non-boilerplate text, prepending the last preceding headline if they have none."""
    blocks = []
    headline = []
    has_headline = False
    stack = [(tree, tree, False)]
    while stack:
        node, parent, in_region = stack.pop()
        in_region = in_region or id(node) in region_ids
        if node.tag != TEXT_TAG:
            stack += [(child, node, in_region) for child in reversed(node.children)]
            continue
        slot = slot_by_node[id(node)]
        if in_region:
            is_menu = slot.is_link_list() and parent.tag not in HEADING_TAGS
            if not is_menu and not slot.is_constant(node.text, _LEAST_PAGES_IN_ARTICLE):
                blocks.append(node.text)
                has_headline = has_headline or parent.tag == "h1"
        elif (
            parent.tag == "h1"
            and not blocks
            and not slot.is_constant(node.text, LEAST_PAGES)
        ):
            headline = [node.text]
    return blocks if has_headline else headline + blocks
