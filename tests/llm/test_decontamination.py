"""Test greedy string tiling and benchmark leak detection against a brute-force reference."""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from snapfleet.llm import decontamination, queries
from snapfleet.llm.decontamination import (
    build_contamination_report,
    drop_contaminated,
    find_leaks,
)
from snapfleet.llm.tiling import greedy_string_tiling
from tests.helpers import collect_rows, table_rows, collect_tuples
from tests.llm.corpora import sort_by_repr, apply_random_edits, prose, table

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force_tiles(pattern: list, text: list, min_length: int) -> list[tuple]:
    pattern, text, tiles = [*pattern, "end of pattern"], [*text, "end of text"], []
    while True:
        longest_match = (0, 0, min_length - 1)
        match_starts = [
            (i, j)
            for i, token in enumerate(pattern)
            for j, other in enumerate(text)
            if token == other
        ]
        for pattern_start, text_start in match_starts:
            length = 1
            while pattern[pattern_start + length] == text[text_start + length]:
                length += 1
            longest_match = (
                (pattern_start, text_start, length)
                if length > longest_match[2]
                else longest_match
            )
        pattern_start, text_start, length = longest_match
        if length < min_length:
            return sorted(tiles)
        tiles.append(longest_match)
        (
            pattern[pattern_start : pattern_start + length],
            text[text_start : text_start + length],
        ) = [pattern[-1]] * length, [text[-1]] * length


def tokenize_text(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


@settings(max_examples=500, deadline=None)
@given(*[st.lists(st.integers(1, 2), max_size=45)] * 2, st.integers(1, 5))
def test_greedy_string_tiling_matches_brute_force(pattern, text, min_length):
    assert sorted(greedy_string_tiling(pattern, text, min_length)) == brute_force_tiles(
        pattern, text, min_length
    )


def test_finds_all_leaks_with_saturated_filter(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_FILTER_WORDS", 8)
    rng = random.Random(9)
    shared_prefix = prose(rng, 8)
    items = [
        (n, " ".join(shared_prefix * (n % 2) + prose(rng, rng.randint(4, 30))))
        for n in range(12)
    ]
    items += [(20, None), (21, ""), (22, "too few words"), (None, items[0][1])]
    texts = []
    for _ in range(80):
        words = apply_random_edits(
            rng, rng.choice(items[:12])[1].split(), rng.randint(0, 4)
        )
        chunks = [
            " ".join(words[i : i + 6]).upper() for i in range(0, len(words), 6)
        ] + prose(rng, 5)
        texts.append(", ".join(rng.sample(chunks, len(chunks))))
    docs = [
        *enumerate([*texts, " ".join(shared_prefix), "too few words", None, ""]),
        (None, items[1][1]),
        (0, texts[0]),
    ]

    expected = []
    for (doc_id, text), (item_id, item) in (
        (doc, item) for doc in docs for item in items
    ):
        tiles = brute_force_tiles(tokenize_text(item), tokenize_text(text), 4)
        if (
            tiles
            and (coverage := sum(tile[2] for tile in tiles) / len(tokenize_text(item)))
            >= 0.5
        ):
            spans = [
                dict(zip(("item_start", "doc_start", "n_tokens"), tile))
                for tile in tiles
            ]
            expected.append((doc_id, item_id, coverage, spans))
    assert sum(len(leak[3]) > 2 for leak in expected) > 10
    assert collect_tuples(
        find_leaks(table(spark, docs), table(spark, [*items, items[1]], ITEMS_SCHEMA))
    ) == sort_by_repr(expected)


def test_flags_half_coverage_at_end_of_long_text_and_breaks_ties_by_lowest_item_id(
    spark,
):
    benchmark_df = table(
        spark, [(2, "a b c d e f g h"), (1, "a b c d w x y z")], ITEMS_SCHEMA
    )
    docs_df = table(
        spark,
        [
            (1, "filler " * 400_000 + "A b-c d!"),
            (2, "a b c, then d e f"),
            (3, None),
            (3, None),
        ],
    )
    assert collect_tuples(build_contamination_report(docs_df, benchmark_df)) == [
        (1, True, 2, 1, 0.5, 1),
        *((doc_id, False, 0, None, 0.0, 0) for doc_id in (2, 3, 3)),
    ]
    assert collect_tuples(
        drop_contaminated(docs_df, benchmark_df), "doc_id", "coverage"
    ) == [(n, "extra") for n in (2, 3, 3)]


def test_finds_leaks_in_unicode_variants_and_text_without_spaces(spark):
    benchmark_df = table(
        spark,
        [(1, "the first café opened in 1999"), (2, "小明有三个苹果他吃了一个还剩几个")],
        ITEMS_SCHEMA,
    )
    docs = [
        (1, "So THE ﬁrst café o\xadpened in １９９９!"),
        (2, "请问他吃了一个还剩几个如果小明有三个苹果呢"),
    ]
    docs += [(3, "the first cafe opened in 2000"), (4, "小红有三个橙子她吃了两个")]
    assert collect_tuples(
        find_leaks(table(spark, docs), benchmark_df).drop("tiles")
    ) == [(1, 1, 1.0), (2, 2, 1.0)]


def test_empty_tables_have_no_leaks(spark):
    rows = [(1, "one two three four")]
    assert (
        drop_contaminated(table(spark, rows), table(spark, [], ITEMS_SCHEMA)).count()
        == 1
    )
    assert (
        build_contamination_report(
            table(spark, []), table(spark, rows, ITEMS_SCHEMA)
        ).count()
        == 0
    )


def test_benchmark_leaks_flags_verbatim_copies_with_few_extra_matches(
    spark, sample_folder
):
    items = [
        " ".join(tokenize_text(item["text"]))
        for item in table_rows(sample_folder, "benchmark")
    ]
    texts = {
        doc["doc_id"]: " ".join(tokenize_text(doc["text"]))
        for doc in table_rows(sample_folder, "documents")
    }
    verbatim_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    report = collect_rows(queries.benchmark_leaks(spark, sample_folder))
    flagged_ids = {row["doc_id"] for row in report if row["contaminated"]}
    assert (
        len(report) == len(texts)
        and verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(verbatim_ids)
    )
