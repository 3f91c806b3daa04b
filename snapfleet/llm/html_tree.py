"""Parse an HTML page into a tree of block elements, tolerating malformed markup as browsers do."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

TEXT_TAG = "#text"
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Block elements used for prose, and those used for page layout.
PROSE_TAGS = HEADING_TAGS | set(
    "address blockquote caption dd dl dt figcaption figure li ol p pre summary ul".split()
)
_LAYOUT_TAGS = set(
    "article aside center details dialog div fieldset footer form header hgroup main menu nav section "
    "table tbody td tfoot th thead tr".split()
)
_BLOCK_TAGS = PROSE_TAGS | _LAYOUT_TAGS
# Void elements and document-level containers.
_IGNORED_TAGS = set(
    "area base col embed img input link meta param source track wbr html head body".split()
)
# Start tag -> (open tags it implicitly closes, ancestor tags at which the search stops).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
# Taller subtrees are assumed to come from unclosed tags. Their roots are replaced by their children to keep
# recursion safe. This happens after boilerplate removal, so that no text or classification is lost.
_MAX_HEIGHT = 100

# Boilerplate labels based on a block's tag and attributes: content, possible boilerplate, boilerplate.
PLAIN, SUSPECT, FURNITURE = range(3)

# Boilerplate indicators: tag names, and keywords in the class, id or role attribute.
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form header label menu nav select svg video".split()
)
_BOILERPLATE_WORDS = set(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog disclaimer footer header "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended "
    "related replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Words that preserve a boilerplate keyword's meaning, as in `comment-list`. Others may not: `related-work`, `share-price`.
_CONTAINER_WORDS = set(
    "area articles bar block body bottom box buttons container content inner item items left links list panel "
    "posts right section slot stories text thread top unit wrap wrapper".split()
)
# Elements that can be named "header" or "footer" without being the page header or footer.
_CONTENT_HEADER_TAGS = HEADING_TAGS | {"td", "tfoot", "th", "thead", "tr"}

_MARKUP = re.compile(
    r"""
    < (?: !--.*?(?:-->|\Z)
        | (script|style|title|textarea|noscript|iframe|template)(?=[\s/>])[^>]*+>?.*?(?:</\1[^>]*+>?|\Z)
        | (/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
        | [!?/][^>]*+>?
      )
    """,
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RELEVANT_ATTRIBUTE = re.compile(r"(?i)\b(?:class|id|role|style|hidden)\b")
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# Eight digits already exceed the Unicode range, and `html.unescape` fails on references with thousands of digits.
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"(?i)display\s*:\s*none|visibility\s*:\s*hidden")


class Node(NamedTuple):
    """A block element with `children`, or a text node whose `text` has `n_linked` characters inside links.

    `name` is the first class, falling back to the id for layout blocks, with digits removed. `mark` is the
    boilerplate label. A `SUSPECT` block has an ambiguous boilerplate keyword in a name and is classified by its content.
    """

    tag: str
    name: str
    mark: int
    children: list
    text: str = ""
    n_linked: int = 0

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += reversed(node.children)


def parse_page(markup: str) -> Node:
    """Parse HTML into a block tree, leaving boilerplate blocks as empty nodes."""
    builder, position = _TreeBuilder(), 0
    for token in _MARKUP.finditer(markup):
        if token.start() > position:
            builder.add_text(markup[position : token.start()])
        position = token.end()
        _, is_end_tag, tag, attributes = token.groups()
        if is_end_tag:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
    builder.add_text(markup[position:])
    builder.end_text()
    _strip_boilerplate(builder.root)
    _limit_tree_height(builder.root)
    return builder.root


class _TreeBuilder:
    """Builds a block tree from a stream of tags and text. Inline elements do not create nodes."""

    def __init__(self):
        self.root = Node("body", "", PLAIN, [])
        self.open_blocks = [self.root]
        self.n_open = Counter()
        self.pieces, self.n_linked = [], 0
        self.in_link = self.in_code = self.after_break = False
        # The inline boilerplate tag being skipped (one entry per nesting level) and its enclosing block's depth.
        self.skipped, self.skipped_depth = [], 0

    def add_text(self, raw_text: str) -> None:
        if not self.skipped:
            text = (
                html.unescape(_OVERLONG_REFERENCE.sub(r"&#\1", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self.pieces.append(text)
            if self.in_link:
                self.n_linked += len(text.strip())
            self.after_break = self.after_break and not text.strip()

    def end_text(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                self.open_blocks[-1].children.append(
                    Node(TEXT_TAG, "", PLAIN, [], text, self.n_linked)
                )
            self.pieces, self.n_linked = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._open_block(tag, attributes)
        elif tag == "hr" or tag == "br" and self.after_break:
            self.end_text()
        elif tag == "br":
            self.pieces.append(" ")
            self.after_break = True
        elif tag in _IGNORED_TAGS or attributes.endswith("/") and tag != "a":
            return
        elif self.skipped:
            if tag == self.skipped[0]:
                self.skipped.append(tag)
        elif self._described(tag, attributes)[1]:
            self.skipped, self.skipped_depth = [tag], len(self.open_blocks)
        elif tag == "a":
            self.in_link = True
        elif tag == "code":
            self.in_code = True

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_text()
            self._close_blocks(HEADING_TAGS if tag in HEADING_TAGS else {tag}, set())
        elif self.skipped and tag == self.skipped[0]:
            self.skipped.pop()
        elif tag == "a":
            self.in_link = False
        elif tag == "code":
            self.in_code = False

    def _open_block(self, tag: str, attributes: str) -> None:
        self.end_text()
        if tag in _IMPLIED_END_TAGS:
            self._close_blocks(*_IMPLIED_END_TAGS[tag])
        if self.open_blocks[-1].tag == "p":
            self._close_blocks({"p"}, set())
        node = Node(tag, *self._described(tag, attributes), [])
        self.open_blocks[-1].children.append(node)
        self.open_blocks.append(node)
        self.n_open[tag] += 1

    def _close_blocks(self, tags: set[str], boundary_tags: set[str]) -> None:
        if not any(map(self.n_open.get, tags)):
            return
        for depth in range(len(self.open_blocks) - 1, 0, -1):
            if self.open_blocks[depth].tag in tags:
                for block in self.open_blocks[depth:]:
                    self.n_open[block.tag] -= 1
                del self.open_blocks[depth:]
                self.in_link = self.in_code = False
                if depth < self.skipped_depth:
                    self.skipped = []
                return
            if self.open_blocks[depth].tag in boundary_tags:
                return

    def _described(self, tag: str, attributes: str) -> tuple[str, int]:
        """Return an element's name and boilerplate label. Hidden elements count as boilerplate."""
        labels = [FURNITURE if tag in _BOILERPLATE_TAGS else PLAIN]
        if not attributes or not _RELEVANT_ATTRIBUTE.search(attributes):
            return "", labels[0]
        attr_values = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes)
        }
        # Ignore heading ids: they repeat the heading text, which may legitimately mention cookies or menus.
        in_heading = tag in HEADING_TAGS or self.open_blocks[-1].tag in HEADING_TAGS
        classes = attr_values.get("class", "").split()
        ids = [] if in_heading else attr_values.get("id", "").split()
        if not self._in_listing():
            allowed_words = (
                {"header", "footer"}
                if in_heading or tag in _CONTENT_HEADER_TAGS
                else set()
            )
            labels += [
                _classify_class_name(name, allowed_words)
                for name in [*classes, *ids, attr_values.get("role", "")]
            ]
        names = classes if tag in PROSE_TAGS else classes + ids
        return re.sub(r"\d+", "", names[0]) if names else "", (
            FURNITURE if _is_hidden(attr_values) else max(labels)
        )

    def _in_listing(self) -> bool:
        """Return whether the parser is inside `code` or `pre`, where classes like `comment` are syntax highlighting."""
        return self.in_code or self.n_open["pre"] > 0


def _is_hidden(attr_values: dict[str, str]) -> bool:
    return (
        "hidden" in attr_values
        or attr_values.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attr_values.get("style", "")))
    )


def _classify_class_name(name: str, allowed_words: set[str]) -> int:
    """Return the boilerplate label for a class name.

    A boilerplate keyword gives `FURNITURE` if it is the last non-container word, and `SUSPECT` otherwise.
    Generated names, state classes and topic classes are always `PLAIN`.
    """
    if re.match(r"(has|no|with|without|tag|category)[-_]|.*\d[A-Za-z]", name):
        return PLAIN
    words = (
        word
        for word in map(str.lower, _NAME_WORD.findall(name))
        if word not in _CONTAINER_WORDS
    )
    keyword_matches = [
        word in _BOILERPLATE_WORDS and word not in allowed_words for word in words
    ]
    return (
        PLAIN
        if not any(keyword_matches)
        else FURNITURE if keyword_matches[-1] else SUSPECT
    )


def _strip_boilerplate(root: Node) -> None:
    """Clear boilerplate nodes, preserving article containers and headlines. `SUSPECT` nodes are evaluated bottom-up."""
    stack, suspect_nodes = [(root, False)], []
    while stack:
        node, in_article = stack.pop()
        if node.mark and not _wraps_article(node):
            if node.mark == FURNITURE:
                _clear_node(node, in_article)
                continue
            suspect_nodes.append((node, in_article))
        in_article = in_article or node.tag in ("article", "main")
        stack += [(child, in_article) for child in node.children if child.children]
    for node, in_article in reversed(suspect_nodes):
        if not _is_prose_block(node):
            _clear_node(node, in_article)


def _clear_node(node: Node, in_article: bool) -> None:
    is_article_header = in_article and "header" in node.tag + node.name
    descendants = (descendant for child in node.children for descendant in child.walk())
    node.children[:] = (
        [descendant for descendant in descendants if descendant.tag in HEADING_TAGS]
        if is_article_header
        else []
    )


def _is_prose_block(block: Node) -> bool:
    """Return whether a block is a content section (by tag or heading) that has paragraphs and is mostly non-link text."""
    subtree = list(block.walk())
    tags = {node.tag for node in subtree}
    is_section = block.tag in ("article", "section") or not tags.isdisjoint(
        HEADING_TAGS
    )
    return (
        is_section
        and "p" in tags
        and sum(len(node.text) - 2 * node.n_linked for node in subtree) > 0
    )


def _limit_tree_height(root: Node) -> None:
    """Replace blocks taller than `_MAX_HEIGHT` with their children, except for an outermost `article` or `main`."""
    if len(nodes := list(root.walk())) <= _MAX_HEIGHT:
        return
    heights = {}
    for node in reversed(nodes):
        heights[id(node)] = 1 + max(
            (heights[id(child)] for child in node.children), default=0
        )
    parents = [root]
    for parent in parents:
        stack, parent.children[:] = parent.children[::-1], []
        while stack:
            node = stack.pop()
            if heights[id(node)] <= _MAX_HEIGHT:
                parent.children.append(node)
            elif parent is root and node.tag in ("article", "main"):
                parent.children.append(node)
                parents.append(node)
            else:
                stack += reversed(node.children)


def _wraps_article(block: Node) -> bool:
    """Return whether a block appears to contain the main article.

    Some sites wrap the whole page in a form, or in a block named after its sidebar.
    """
    if block.tag in _BOILERPLATE_TAGS and block.tag != "form":
        return False
    tags = [node.tag for node in block.walk()]
    return "main" in tags or "h1" in tags and ("article" in tags or tags.count("p") > 1)
