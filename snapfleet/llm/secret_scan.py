"""Detect and redact credentials using regex patterns and assignments to sensitive names."""

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfleet.functions.batches import python_values
from snapfleet.llm.assignments import ConstantResolver
from snapfleet.llm.frames import text_or_empty, with_computed_columns, working_name

# Maps each pattern-based secret kind to a regex whose last group captures the secret, and the
# secret's minimum length.
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
# `named` is a literal assigned directly to a sensitive name; `propagated` is assigned via other variables.
SECRET_KINDS = [*SECRET_PATTERNS, "named", "propagated"]

# Confidence that a name holds a secret. Patterns match the name's words joined by spaces.
_SENSITIVE_NAMES = {
    r"pass ?(word|wd|phrase)|\bpwd\b|secret(s|key)?\b": 1.0,
    r"tokens?\b|credential|(api|access|private|signing|encryption|license|master|account|app) ?key": 0.9,
    r"\b(auth|authorization|bearer)$|. pass$": 0.7,
}
# Name suffixes that indicate metadata about a secret rather than the secret itself.
_NON_SENSITIVE_SUFFIXES = set(
    "count dir enabled endpoint env error expiry field file format header hint id label length limit "
    "message name path pattern policy prompt regex size timeout type uri url".split()
)
_PLACEHOLDER = re.compile(
    r"(?is)[<\[].*[>\]]|(your|example|dummy|change.?me|placeholder|redacted).*"
    r"|none|null|true|false|undefined|string|required|optional|password|(bearer|basic) ?"
)
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_NAME_STEM = re.compile("pass|pwd|secret|token|credential|key|auth|bearer|://")
_ASSIGNMENT_MARKERS = ("=", ":", "<", "(", "--", "#define", "ENV")
_WORD_GAP = re.compile(r"\S +(?=\S)")
_LEAST_LENGTH, _LONGEST_WORD = 6, 40
# Bits of entropy needed for the maximum plausibility score, and the distinct character count that guarantees them.
_FULL_BITS, _FULL_CHARACTERS = 64, 16
# Placeholder detection needs at most this many characters from each end of a value.
_END_LENGTH = 16
_SECRET_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "name": pa.string(),
        "score": pa.float64(),
    }
)


class Secret(NamedTuple):
    """A detected secret: its code point span (`end` is exclusive) and the `name` it is assigned to, if known."""

    kind: str
    start: int
    end: int
    name: str | None = None
    score: float = 1.0


class _Value(NamedTuple):
    """A summary with the features needed to score a value, or any concatenation that includes it.

    The summary has bounded size, whereas concatenated values can double in length with each assignment.
    """

    ends: str
    counts: Counter
    words: str

    @classmethod
    def of(cls, literal: str) -> "_Value":
        return cls(literal, Counter(literal), literal)

    @classmethod
    def joined(cls, parts: list["_Value"]) -> "_Value":
        ends = "".join(part.ends for part in parts)
        counts = Counter()
        for part in parts:
            counts.update(part.counts)
        return cls(
            ends[:_END_LENGTH] + ends[_END_LENGTH:][-_END_LENGTH:],
            Counter(
                {
                    char: min(count, 1 << _FULL_BITS)
                    for char, count in counts.most_common(_FULL_CHARACTERS)
                }
            ),
            _condense_words("".join(part.words for part in parts)),
        )


def scan_secrets(
    docs: DataFrame, min_score: float = 0.5, whole_matches: bool = False
) -> DataFrame:
    """Add the `secrets` found in each document's full `text`, sorted by start, then in `SECRET_KINDS` order.

    Spans of different kinds may overlap. Null or empty text has no secrets. All rows are preserved and other
    columns pass through, except that an existing `secrets` column is replaced. Empty input gives empty output.
    An `assign` span covers only the value, or the keyword through the end of the value if `whole_matches` is set.
    """

    def scan(texts: pa.Array) -> list[pa.Array]:
        secrets = [
            find_secrets(text, min_score, whole_matches)
            for text in python_values(texts)
        ]
        return [pa.array(secrets, pa.list_(_SECRET_TYPE))]

    output_schema = "secrets array<struct<kind: string, start: int, end: int, name: string, score: double>>"
    return with_computed_columns(docs, text_or_empty(), lambda: scan, output_schema)


def redact_secrets(
    docs: DataFrame, mask: str = "[SECRET]", min_score: float = 0.5
) -> DataFrame:
    """Replace each contiguous span of secrets in each document's full `text` with `mask`.

    Null and empty texts are unchanged. Duplicate rows are preserved, other columns pass through,
    and empty input gives empty output.
    """

    def redact(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [_redact_text(text, mask, min_score) for text in python_values(texts)],
                pa.string(),
            )
        ]

    masked_column = working_name("masked")
    redacted = with_computed_columns(
        docs, text_or_empty(), lambda: redact, f"{masked_column} string"
    )
    return redacted.withColumn("text", F.coalesce(masked_column, "text")).drop(
        masked_column
    )


def find_secrets(
    text: str, min_score: float = 0.5, whole_matches: bool = False
) -> list[Secret]:
    """Find the secrets in one text. Assigned literals are added unless a pattern already matched the same span."""
    may_assign_secret = any(
        marker in text for marker in _ASSIGNMENT_MARKERS
    ) and _NAME_STEM.search(text.lower())
    matches = [
        (kind, match)
        for kind, (pattern, min_length) in SECRET_PATTERNS.items()
        if may_assign_secret or kind != "assign"
        for match in re.finditer(pattern, text)
        if len(match[match.lastindex]) >= min_length
    ]
    secrets = [
        Secret(kind, *match.span(0 if whole_matches else match.lastindex))
        for kind, match in matches
    ]
    seen_spans = {match.span(match.lastindex) for _, match in matches}
    for secret in _find_assigned_secrets(text) if may_assign_secret else ():
        if secret.score >= min_score and (secret.start, secret.end) not in seen_spans:
            seen_spans.add((secret.start, secret.end))
            secrets.append(secret)
    return sorted(
        secrets, key=lambda secret: (secret.start, SECRET_KINDS.index(secret.kind))
    )


def _find_assigned_secrets(text: str) -> Iterator[Secret]:
    """Yield every literal that flows into a sensitive name, starting with the name whose full value scores highest."""
    resolver = ConstantResolver(text)
    scores = {}
    visited = set()
    weights = {
        index: weight
        for index, binding in enumerate(resolver.bindings)
        if (weight := _score_name_sensitivity(binding.name))
    }
    values = resolver.values(
        weights, lambda term: _Value.of(text[term.start : term.end]), _Value.joined
    )
    for index, weight in weights.items():
        sources, is_prose = resolver.sources(index), False
        if resolver.bindings[index].may_be_prose and not any(
            values[source].ends for source in sources
        ):
            word = "".join(
                text[term.start : term.end]
                for term, _ in resolver.literals(index, sources)
            )
            is_prose = word.rstrip(".!?:").replace("-", "").isalpha()
        scores[index] = round(
            weight * _score_value_plausibility(values[index], is_prose), 3
        )

    # Bindings are processed by descending score, so revisiting a constant cannot improve its score.
    for index in sorted(scores, key=scores.get, reverse=True):
        name = resolver.bindings[index].name
        for term, is_indirect in resolver.literals(index, visited):
            yield Secret(
                "propagated" if is_indirect else "named",
                term.start,
                term.end,
                name,
                scores[index],
            )


def _score_name_sensitivity(name: str) -> float:
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    if not words or words[-1] in _NON_SENSITIVE_SUFFIXES:
        return 0.0
    phrase = " ".join(words)
    return next(
        (
            weight
            for pattern, weight in _SENSITIVE_NAMES.items()
            if re.search(pattern, phrase)
        ),
        0.0,
    )


def _score_value_plausibility(value: _Value, is_prose: bool) -> float:
    """Score how likely a value is to be a credential. The score rises with entropy and is low for prose."""
    if (
        len(value.ends) < _LEAST_LENGTH
        or len(value.counts) == 1
        or _PLACEHOLDER.fullmatch(value.ends)
    ):
        return 0.0
    if is_prose:
        return 0.3
    length = value.counts.total()
    entropy_bits = -sum(
        count * math.log2(count / length) for count in value.counts.values()
    )
    return (
        0.5
        if len(_WORD_GAP.findall(value.words)) > 1
        else 0.6 + 0.4 * min(entropy_bits / _FULL_BITS, 1)
    )


def _condense_words(value: str) -> str:
    """Shorten a value, preserving whether it looks like prose: at least two word gaps and no overlong word."""
    parts = re.split(r"(\s+)", value)
    if max(map(len, parts[::2])) > _LONGEST_WORD:
        return "x" * (_LONGEST_WORD + 1)
    parts[1::2] = ["\n" if gap.strip(" ") else " " for gap in parts[1::2]]
    if inner := parts[2:-2]:
        parts[2:-2] = ["x" + " x" * min(inner.count(" "), 2)]
    return "".join(parts)


def _redact_text(text: str, mask: str, min_score: float) -> str | None:
    """Return the redacted text, or None if it has no secrets, to avoid sending unchanged text back to the JVM."""
    segments, position = [], 0
    for secret in find_secrets(text, min_score):
        if secret.start > position or not segments:
            segments.append(text[position : secret.start])
        position = max(position, secret.end)
    return mask.join([*segments, text[position:]]) if segments else None
