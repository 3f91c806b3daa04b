"""Format preference pairs as a shared prompt and two loss-masked completions, using only Spark SQL."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `opening`, role, `separator`, text and `closing`. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        return F.array_join(
            F.transform(
                turns, lambda turn: F.concat(self._head(turn), self._body(turn))
            ),
            "",
        )

    def loss_spans(self, turns: Column) -> Column:
        """Return the code point spans in `render(turns)` covering the text and closing of each `trained_role` turn."""

        def append_end_offset(ends: Column, turn: Column) -> Column:
            start = F.coalesce(F.try_element_at(ends, F.lit(-1)), F.lit(0))
            return F.array_append(
                ends, start + F.length(self._head(turn)) + F.length(self._body(turn))
            )

        def to_loss_span(turn: Column, end: Column) -> Column:
            bounds = F.struct(
                (end - F.length(self._body(turn))).alias("start"), end.alias("end")
            )
            return F.when(turn["role"] == self.trained_role, bounds)

        return F.array_compact(
            F.zip_with(
                turns,
                F.aggregate(turns, F.array().cast("array<int>"), append_end_offset),
                to_loss_span,
            )
        )

    def _head(self, turn: Column) -> Column:
        return F.concat(F.lit(self.opening), turn["role"], F.lit(self.separator))

    def _body(self, turn: Column) -> Column:
        return F.concat(turn["text"], F.lit(self.closing))


def format_preferences(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Build training examples from rows of `pair_id`, `side` (chosen or rejected), `turn`, `role` and `text`.

    The common prefix of both sides, matched on role and text, is rendered once as `prompt`
    (`n_prompt_turns` turns). The remaining turns become `chosen` and `rejected`, each with a `_mask`
    column of the spans that contribute to the loss. `is_trainable` is true if both have such a span.

    Each pair produces one row with its full prompt, regardless of turn numbering, and the job needs
    one shuffle. The size of a pair is therefore limited only by Spark's maximum row size.

    Turns are sorted by number (nulls first), then by role and text. Duplicate rows count once. A null
    role becomes `unknown` and null text becomes empty. Identical sides give two empty completions,
    and a missing side gives an empty prompt. Rows with a null `pair_id` or an unknown side are dropped.
    Other columns are ignored, and empty input gives empty output.
    """
    turn = F.struct(
        "turn",
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    side_aggs = (
        F.sort_array(F.collect_set(F.when(F.col("side") == side, turn))).alias(side)
        for side in SIDES
    )
    pairs = (
        turns.where(F.col("pair_id").isNotNull() & F.col("side").isin(*SIDES))
        .groupBy("pair_id")
        .agg(*side_aggs)
    )
    turn_matches = F.zip_with(
        *SIDES,
        lambda a, b: a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]),
    )
    pairs = pairs.withColumn(
        "n_prompt_turns",
        F.array_position(F.array_append(turn_matches, False), False).cast("int") - 1,
    )

    n_prompt = F.col("n_prompt_turns")
    split_pairs = pairs.select(
        "pair_id",
        n_prompt,
        F.slice("chosen", 1, n_prompt).alias("prompt"),
        *(F.slice(side, n_prompt + 1, F.size(side)).alias(side) for side in SIDES),
    )
    examples = split_pairs.select(
        "pair_id",
        n_prompt,
        *(template.render(F.col(name)).alias(name) for name in ("prompt", *SIDES)),
        *(template.loss_spans(F.col(side)).alias(f"{side}_mask") for side in SIDES),
    )
    return examples.withColumn(
        "is_trainable", F.least(*(F.size(f"{side}_mask") for side in SIDES)) > 0
    )
