"""Extract name-value pairs from source code and configuration that may be embedded in prose.

The lexer searches for an assignment prefix and parses a value only at that position, so an
unbalanced quote elsewhere in the text does not affect it.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

_ASSIGNMENT_PREFIX = re.compile(
    r"""
      (?<![\w.-]) -{0,2} (?P<name>[A-Za-z_][\w.-]*+) ["']? \]? [ \t]*+
      (?: :[ \t]*+ &? (?:str|[Ss]tring|bytes|Final|Optional) [\w\[\]?]{0,20} [ \t]*+ (?==) )?     # a type
      (?P<operator> := | => | <- | =(?!=) | :(?![:/]) ) [ \t]*+
    | (?: \#define | \bENV ) [ \t]++ (?P<macro>\w++) [ \t]++ (?!=)
    | (?<!\S) -- (?P<option>[A-Za-z][\w-]*+) [ \t]++ (?!-)
    | (?<=\() ["'] (?P<argument>[A-Za-z_][\w.-]*+) ["'] , \s*+
    | < (?P<element>[A-Za-z_][\w.-]*+) > (?P<content>[^<>\n]++) (?=</(?P=element)>)
    """,
    re.VERBOSE | re.ASCII,
)
_TERM = re.compile(
    r"""
    (?: \( \s*+ )?
    (?: [rbfu@]{0,2} (?P<quote>"{3}|'{3}|`) (?P<block>(?s:.*?)) (?P=quote)
      | [rbfu@]{0,2} " (?P<double>(?:[^"\\\n]|\\.)*+) "
      | [rbfu@]{0,2} ' (?P<single>(?:[^'\\\n]|\\.)*+) '
      | (?P<bare>(?: \$\{[\w.-]++\} | [^\s"'`,;()\[\]{}<>?&] | [?&](?!\w{1,40}=) )++) (?P<call>[(\[])?
    )
    """,
    re.VERBOSE,
)
_CONCAT_OPERATOR = re.compile(
    r"""[ \t]*+(?:\+|\|\||(?<=[ \t])\.\.?)\s*+|[ \t]*+(?:\\\n[ \t]*+)?(?=["'])"""
)
_INTERPOLATION = re.compile(
    r"[$#]?\{\{? ?([A-Za-z_][\w.-]*) ?\}?\}|%\((\w+)\)s|(?<!\w)\$([A-Za-z_]\w*)"
)
_ATTRIBUTE_PATH = re.compile(r"[A-Za-z_]+(?:\.[A-Za-z_]+)+")
_QUOTED_NAME = re.compile(r"""["']([A-Za-z_][\w.-]*+)["']""")
# Name suffixes of functions that take a setting name followed by an optional value or default.
_ACCESSOR = re.compile(r"(?i)(?:define|put|set|get|env|default|property|header)\(\Z")
_YAML_BLOCK_INDICATOR = re.compile(r"[|>][+-]?(?=\r?\n)")
_URL_PASSWORD = re.compile(r"""://[^\s:/@]*+:([^\s/@?#"']++)@""")


class Term(NamedTuple):
    """One part of a value. Resolves to the constant `name` if defined, otherwise to its own text if it is a literal."""

    start: int
    end: int
    name: str | None
    is_literal: bool


class Binding(NamedTuple):
    """A name and the terms of its value. `may_be_prose` is set for a bare word after a colon or an option."""

    name: str
    terms: list[Term]
    may_be_prose: bool


class ConstantResolver:
    """Parses the bindings in a text and resolves each to the literals that make up its value."""

    def __init__(self, text: str):
        self.bindings = [
            *_resolve_key_value_pairs(text, _parse_bindings(text, 0, len(text))),
            *_find_url_passwords(text),
        ]
        self._places = defaultdict(list)
        for index, binding in enumerate(self.bindings):
            self._places[binding.name].append(index)

    def literals(self, index: int, visited: set[int]) -> list[tuple[Term, bool]]:
        """Return the literals in a binding's value, each flagged if it was reached through a reference.

        Bindings in `visited` are not traversed again, which breaks cycles and keeps the running time linear.
        """
        result = []
        stack = [(index, term) for term in reversed(self.bindings[index].terms)]
        while stack:
            owner_index, term = stack.pop()
            source_index = self._definition(term.name, owner_index)
            if source_index is None:
                if term.is_literal:
                    result.append((term, owner_index != index))
            elif source_index not in visited:
                visited.add(source_index)
                stack += [
                    (source_index, source_term)
                    for source_term in reversed(self.bindings[source_index].terms)
                ]
        return result

    def values[T](
        self,
        indices: Iterable[int],
        evaluate: Callable[[Term], T],
        combine: Callable[[list[T]], T],
    ) -> dict[int, T]:
        """Evaluate the given bindings and their transitive dependencies, computing each value once from its parts.

        Bindings in a dependency cycle share one value, combined from all of the cycle's inputs.
        """
        values = {}
        for component in self._sources_first(indices):
            parts = []
            for index in component:
                for term in self.bindings[index].terms:
                    if (source_index := self._definition(term.name, index)) in values:
                        parts.append(values[source_index])
                    elif source_index is None and term.is_literal:
                        parts.append(evaluate(term))
            values.update(dict.fromkeys(component, combine(parts)))
        return values

    def _sources_first(self, indices: Iterable[int]) -> Iterator[list[int]]:
        """Yield the strongly connected components of the binding graph, dependencies first (Gabow, 2000)."""
        depths = {}
        assigned = set()
        path = []
        boundaries = []
        stack = [(None, iter(indices))]
        while stack:
            node, neighbors = stack[-1]
            if (neighbor := next(neighbors, None)) is None:
                stack.pop()
                if stack and boundaries[-1] == depths[node]:
                    component = sorted(path[boundaries[-1] :])
                    del path[boundaries.pop() :]
                    assigned.update(component)
                    yield component
            elif neighbor not in depths:
                depths[neighbor] = len(path)
                boundaries.append(len(path))
                path.append(neighbor)
                stack.append((neighbor, iter(self.sources(neighbor))))
            elif neighbor not in assigned:
                while boundaries[-1] > depths[neighbor]:
                    boundaries.pop()

    def sources(self, index: int) -> set[int]:
        """Return the indices of the bindings that a binding's value references."""
        return {
            self._definition(term.name, index) for term in self.bindings[index].terms
        } - {None}

    def _definition(self, name: str | None, use_index: int) -> int | None:
        """Find the last binding of `name` (or its final attribute) before `use_index`, falling back to the first."""
        indices = name and (
            self._places.get(name) or self._places.get(name.rpartition(".")[2])
        )
        return indices[max(bisect_left(indices, use_index) - 1, 0)] if indices else None


def _parse_bindings(text: str, position: int, end: int) -> Iterator[Binding]:
    """Yield the bindings in a span of text, including those nested in strings such as connection strings."""
    while prefix := _ASSIGNMENT_PREFIX.search(text, position, end):
        position = prefix.end()
        if prefix["element"]:
            yield Binding(
                prefix["element"],
                _parse_interpolated_string(text, *prefix.span("content")),
                False,
            )
            yield from _parse_bindings(text, *prefix.span("content"))
            continue
        if prefix["argument"] and not _ACCESSOR.search(
            text, max(prefix.start() - len("property("), 0), prefix.start()
        ):
            continue
        if prefix["operator"] == ":" and (
            block_span := _find_yaml_block(text, prefix, end)
        ):
            yield Binding(
                prefix["name"], _parse_interpolated_string(text, *block_span), False
            )
            continue
        matches = list(_iter_term_matches(text, position, end))
        is_one_word = len(matches) == 1 and matches[0]["bare"] is not None
        may_be_prose = is_one_word and (
            prefix["operator"] == ":" or prefix["option"] is not None
        )
        # In `Note: key = value` and `--env key=value`, the outer prefix only introduces the actual binding.
        inner_prefix = (
            may_be_prose
            and text[position - 1] != ":"
            and _ASSIGNMENT_PREFIX.match(text, position, end)
        )
        if not matches or inner_prefix and _TERM.match(text, inner_prefix.end(), end):
            continue
        position = matches[-1].end()
        terms = [
            term
            for term_match in matches
            for term in _parse_terms(
                text, term_match, is_code=prefix["argument"] is not None
            )
        ]
        yield Binding(prefix["name"] or prefix[prefix.lastgroup], terms, may_be_prose)
        for match in matches:
            if match["bare"] is None:
                yield from _parse_bindings(text, *match.span(match.lastgroup))


def _resolve_key_value_pairs(
    text: str, bindings: Iterable[Binding]
) -> Iterator[Binding]:
    """Bind each `value` field to the `name` or `key` just before it, since many formats declare settings that way."""
    pending_key = None
    for binding in bindings:
        field, terms = binding.name.lower(), binding.terms
        yield (
            Binding(pending_key, terms, False)
            if pending_key and field == "value"
            else binding
        )
        pending_key = (
            text[terms[0].start : terms[0].end]
            if field in ("name", "key") and len(terms) == 1
            else None
        )


def _find_url_passwords(text: str) -> Iterator[Binding]:
    return (
        Binding("password", _parse_interpolated_string(text, *match.span(1)), False)
        for match in _URL_PASSWORD.finditer(text)
    )


def _find_yaml_block(text: str, prefix: re.Match, end: int) -> tuple[int, int] | None:
    """Return the span of a YAML block scalar: the lines after `|` or `>` that are indented further than the key."""
    if not (indicator := _YAML_BLOCK_INDICATOR.match(text, prefix.end(), end)):
        return None
    n_spaces = prefix.start() - text.rfind("\n", 0, prefix.start())
    indent = rf"\r?\n {{{n_spaces},}}+"
    lines = re.compile(rf"{indent}([^\r\n]++(?:{indent}[^\r\n]++)*+)").match(
        text, indicator.end(), end
    )
    return lines and lines.span(1)


def _iter_term_matches(text: str, position: int, end: int) -> Iterator[re.Match]:
    """Yield a match for each string or bare word in the concatenation starting at `position`."""
    while match := _TERM.match(text, position, end):
        yield match
        operator = _CONCAT_OPERATOR.match(text, match.end(), end)
        if not operator or match["call"] or (match["bare"] and not operator[0].strip()):
            return
        position = operator.end()


def _parse_terms(text: str, match: re.Match, is_code: bool) -> list[Term]:
    """Convert a match into terms.

    A call resolves to the setting it looks up, if any. In code, a bare word is never a literal.
    """
    if match["call"]:
        key = (
            match["call"] == "[" or _ACCESSOR.search(match[0])
        ) and _QUOTED_NAME.match(text, match.end())
        return [Term(*key.span(1), key[1], False)] if key else []
    start, end = match.span(match.lastgroup)
    if match["bare"] and "$" not in match["bare"]:
        return [
            Term(
                start,
                end,
                match["bare"],
                not is_code and not _ATTRIBUTE_PATH.fullmatch(match["bare"]),
            )
        ]
    return _parse_interpolated_string(text, start, end)


def _parse_interpolated_string(text: str, start: int, end: int) -> list[Term]:
    """Split a string into literal segments and interpolated names."""
    terms = []
    for match in _INTERPOLATION.finditer(text, start, end):
        terms += [
            Term(start, match.start(), None, True),
            Term(*match.span(), match[match.lastindex], False),
        ]
        start = match.end()
    return [
        term for term in [*terms, Term(start, end, None, True)] if term.start < term.end
    ]
