"""Tests for spelling variant grouping, checked against brute-force edit enumeration. All test data is synthetic."""

import random
import re
from collections import Counter
from itertools import product

import pytest

from snapfleet.llm import queries, spelling
from snapfleet.llm.queries_sql import SPELLING_VARIANTS_SQL
from snapfleet.llm.spelling import (
    group_variants,
    find_one_edit_pairs,
    extract_word_occurrences,
)
from snapfleet.plans.tasks import create_local_df
from tests.helpers import sql_rows, table_rows, collect_tuples
from tests.llm.corpora import sort_by_repr, table


def extract_words(text: str | None) -> list[str]:
    return [
        word.encode().lower().decode()
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def find_neighbours(words) -> dict[str, set[str]]:
    neighbours = {word: set() for word in words}
    letters = ["", *set("".join(words))]
    for word in words:
        for candidate in (
            word[:i] + letter + word[i + 1 :]
            for i in range(len(word))
            for letter in letters
        ):
            if candidate != word and candidate in neighbours:
                neighbours[word].add(candidate)
                neighbours[candidate].add(word)
    return neighbours


def expected_variants(
    occurrences, min_length: int = 6, min_count: int = 5, dominance: int = 5
) -> list[tuple]:
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if len(word) >= min_length and n >= min_count
    }
    neighbours = find_neighbours(counts)
    top_neighbours = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    parents = {
        word: other
        for word, other in top_neighbours.items()
        if counts[other] >= dominance * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return sort_by_repr(
        (
            word,
            parents.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(parents.get(word)),
        )
        for word, n in counts.items()
    )


def make_words_df(spark, words):
    return table(spark, [(word,) for word in words], "word string")


def brute_force_pairs(words) -> list[tuple]:
    pairs = (
        (word, other)
        for word, others in find_neighbours(words).items()
        for other in others
    )
    return sort_by_repr(
        (word, other)
        for word, other in pairs
        if (len(other), word) < (len(word), other)
    )


@pytest.mark.parametrize("max_partners", [0, 2, 10**6])
def test_finds_all_pairs_regardless_of_group_splitting(spark, max_partners):
    rng = random.Random(6)
    words = {"".join(rng.choices("aé😀", k=rng.randint(0, 9))) for _ in range(4000)}
    assert collect_tuples(
        find_one_edit_pairs(make_words_df(spark, words), max_partners)
    ) == brute_force_pairs(words)


def test_shared_prefix_does_not_cause_quadratic_comparisons(spark, monkeypatch):
    union_results, original_union = [], spelling.union
    monkeypatch.setattr(
        spelling,
        "union",
        lambda *dfs: union_results.append(original_union(*dfs)) or union_results[-1],
    )
    words = random.Random(7).sample(
        ["counter" + "".join(suffix) for suffix in product("abcdefg", repeat=6)], 3000
    )
    assert collect_tuples(
        find_one_edit_pairs(
            create_local_df(spark, [(word,) for word in words], "word string")
        )
    ) == brute_force_pairs(words)
    group_sizes = collect_tuples(
        union_results[0].where("is_chunked").groupBy("group").count(), "count"
    )
    assert sum(n * n for (n,) in group_sizes) < 30 * len(words)


def test_resolves_canonical_forms_with_ties_and_chains(spark):
    counts = {
        "colour": 700,
        "colours": 140,
        "coloures": 28,
        "colourez": 5,
        "colouz": 141,
        "coloud": 4,
        "color": 900,
    }
    counts |= {"zanana": 30, "ÿanana": 30, "banana": 6, "abanna": 6}
    result_df = group_variants(
        make_words_df(spark, [None, *Counter(counts).elements()])
    )
    assert collect_tuples(result_df) == [
        ("abanna", None, "abanna", 6, 0, None),
        ("banana", "zanana", "zanana", 6, 2, 30),
        ("colour", None, "colour", 700, 2, None),
        ("coloures", "colours", "colour", 28, 2, 140),
        ("colourez", "coloures", "colour", 5, 1, 28),
        ("colours", "colour", "colour", 140, 2, 700),
        ("colouz", None, "colouz", 141, 1, None),
        ("zanana", None, "zanana", 30, 2, None),
        ("ÿanana", None, "ÿanana", 30, 2, None),
    ]


def test_resolves_long_chains_with_custom_thresholds(spark):
    words = [word for size in range(1, 13) for word in ["a" * size] * 2**size]
    assert collect_tuples(
        group_variants(make_words_df(spark, words), 1, 1, 2)
    ) == expected_variants(words, 1, 1, 2)
    with pytest.raises(ValueError, match="circle"):
        group_variants(make_words_df(spark, words), dominance=1)


def test_handles_edge_case_documents(spark):
    texts = [
        None,
        "",
        "123 ...",
        "ÉCOLES écoles Écoles " * 15,
        "a×b÷cdef,aāb3straße " * 5,
        "STRASSE strase " * 3,
    ]
    rows = [
        *enumerate(texts),
        (5, texts[5]),
        (None, "ab" * 2000 + " écoles " * 100_000),
        *[(7, "ab" * 2000)] * 4,
    ]
    expected = expected_variants(
        [word for _, text in rows for word in extract_words(text)]
    )
    assert (
        collect_tuples(group_variants(extract_word_occurrences(table(spark, rows))))
        == expected
    )
    assert ("Écoles", "écoles", "écoles", 30, 1, 100_015) in expected
    assert (
        collect_tuples(group_variants(extract_word_occurrences(table(spark, [])))) == []
    )


def test_handles_very_long_words(spark):
    word = "".join(random.Random(8).choices("abc", k=50_000))
    variants = [word[:-1], "x" + word[1:], word[:25_000] + word[25_001:]]
    actual = collect_tuples(
        find_one_edit_pairs(make_words_df(spark, [word, *variants]))
    )
    assert actual == sort_by_repr((word, variant) for variant in variants)


def test_query_matches_brute_force_and_sql_on_sample_data(spark, sample_folder):
    words = [
        word
        for row in table_rows(sample_folder, "documents")
        for word in extract_words(row["text"])
    ]
    actual = collect_tuples(queries.spelling_variants(spark, sample_folder))
    assert actual == expected_variants(words)
    assert actual == sort_by_repr(
        tuple(row.values()) for row in sql_rows(sample_folder, SPELLING_VARIANTS_SQL)
    )
