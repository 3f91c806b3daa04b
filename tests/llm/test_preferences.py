"""Tests for preference pair formatting. All chat turns are synthetic."""

import random
import re

from snapfleet.llm import queries
from snapfleet.llm.preferences import ChatTemplate, format_preferences
from tests.helpers import collect_rows, collect_tuples
from tests.llm.corpora import table

TURNS_SCHEMA = "pair_id bigint, side string, turn bigint, role string, text string"
SHORT_TEMPLATE = ChatTemplate("<", ":", ">", trained_role="a")


def make_preference_pair(
    pair_id: int | None, chosen: list[tuple], rejected: list[tuple]
) -> list[tuple]:
    sides = {"chosen": chosen, "rejected": rejected}
    return [
        (pair_id, side, index, *turn)
        for side, turns in sides.items()
        for index, turn in enumerate(turns)
    ]


def test_shared_prefix_becomes_prompt_and_loss_mask_covers_only_assistant_turns(spark):
    prompt = [
        ("system", "Be brief."),
        ("user", "Hi"),
        ("assistant", "Hello"),
        ("user", "2+2?"),
    ]
    chosen = [*prompt, ("assistant", "4 😀"), ("user", "Sure?"), ("assistant", "Yes")]
    rows = make_preference_pair(1, chosen, [*prompt, ("assistant", "5")])
    (example,) = collect_rows(
        format_preferences(table(spark, rows[::-1], TURNS_SCHEMA))
    )
    assert example["prompt"] == "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in prompt
    )
    assert example["rejected"] == "<|im_start|>assistant\n5<|im_end|>\n"
    loss_texts = [
        example["chosen"][span["start"] : span["end"]]
        for span in example["chosen_mask"]
    ]
    assert loss_texts == ["4 😀<|im_end|>\n", "Yes<|im_end|>\n"]
    assert (example["n_prompt_turns"], example["is_trainable"]) == (4, True)


def test_handles_edge_case_pairs(spark):
    long_text = "x" * 3_000_000
    rows = (
        make_preference_pair(1, [("u", "q"), ("a", "r")], [("u", "q"), ("a", "r")]) * 2
    )
    rows += make_preference_pair(2, [("u", "q"), ("a", "r")], [("u", "q")])
    rows += make_preference_pair(3, [], [("a", long_text)])
    rows += make_preference_pair(4, [(None, None), ("a", "")], [(None, ""), ("u", "")])
    rows += make_preference_pair(
        5, [("a", "1"), ("u", "same")], [("a", "2"), ("u", "same")]
    )
    rows += [
        (6, "chosen", 0, "u", "b"),
        (6, "chosen", 0, "u", "a"),
        (6, "chosen", None, "u", "first"),
    ]
    rows += [
        *make_preference_pair(None, [("a", "1")], [("a", "2")]),
        (7, None, 0, "a", "x"),
        (7, "other", 0, "a", "x"),
    ]
    examples_df = format_preferences(table(spark, rows, TURNS_SCHEMA), SHORT_TEMPLATE)
    assert collect_tuples(examples_df.drop("chosen_mask", "rejected_mask")) == [
        (1, 2, "<u:q><a:r>", "", "", False),
        (2, 1, "<u:q>", "<a:r>", "", False),
        (3, 0, "", "", f"<a:{long_text}>", False),
        (4, 1, "<unknown:>", "<a:>", "<u:>", False),
        (5, 0, "", "<a:1><u:same>", "<a:2><u:same>", True),
        (6, 0, "", "<u:first><u:a><u:b>", "", False),
    ]
    assert collect_tuples(format_preferences(table(spark, [], TURNS_SCHEMA))) == []


def test_formats_random_pairs_with_non_contiguous_turn_numbers(spark):
    rng, pairs = random.Random(10), []
    for _ in range(150):
        prefix, *suffixes = (
            [(rng.choice("ua"), rng.choice("xé")) for _ in range(rng.randint(0, 8))]
            for _ in "abc"
        )
        pairs.append([prefix + suffix for suffix in suffixes])
    rows = [
        row
        for pair_id, sides in enumerate(pairs)
        for row in make_preference_pair(pair_id, *sides)
    ]
    rows = [
        (pair_id, side, turn * {"chosen": 1000, "rejected": 7}[side], *rest)
        for pair_id, side, turn, *rest in rows
    ]
    examples = collect_rows(
        format_preferences(table(spark, rows, TURNS_SCHEMA), SHORT_TEMPLATE)
    )
    assert len(examples) == sum(map(any, pairs))

    for example in examples:
        chosen, rejected = pairs[example["pair_id"]]
        prefix_len = max(
            n
            for n in range(min(len(chosen), len(rejected)) + 1)
            if chosen[:n] == rejected[:n]
        )
        expected = {
            "prompt": chosen[:prefix_len],
            "chosen": chosen[prefix_len:],
            "rejected": rejected[prefix_len:],
        }
        for column, turns in expected.items():
            assert example[column] == "".join(
                f"<{role}:{text}>" for role, text in turns
            )
            loss_texts = [
                example[column][span["start"] : span["end"]]
                for span in example.get(f"{column}_mask", [])
            ]
            assert loss_texts == [
                f"{text}>" for role, text in turns if role == "a" and column != "prompt"
            ]


def test_query_keeps_long_prompt_with_its_completions(spark, tmp_path):
    prompt = [("user", "?"), ("assistant", "!")] * 1500 + [("user", "?")]
    rows = make_preference_pair(
        1, [*prompt, ("assistant", "yes")], [*prompt, ("assistant", "no")]
    )
    table(spark, rows, TURNS_SCHEMA).write.parquet(
        str(tmp_path / "preferences.parquet")
    )
    (example,) = collect_rows(queries.preference_examples(spark, str(tmp_path)))
    assert (
        example["is_trainable"]
        and example["n_prompt_turns"] == example["prompt"].count("<|im_end|>") == 3001
    )


def test_plan_has_no_python_udfs(spark, capsys):
    format_preferences(
        table(spark, make_preference_pair(1, [("a", "1")], [("a", "2")]), TURNS_SCHEMA)
    ).explain()
    plan = capsys.readouterr().out
    assert "Aggregate" in plan and not re.search("Python|Pandas|Arrow", plan)
