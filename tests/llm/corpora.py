"""Builders for small test corpora. All text is synthetic."""

import random

from pyspark.sql import functions as F

from snapfleet.plans.tasks import create_local_df

DOCS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = (
    "_computed _doc_id _doc_check _key_hash _match _leads _redacted anchor bits block bucket cell cohort "
    "component_id content count coverage decoded digest error floor home host is_query item kept label lang_pred "
    "leader n_shingles n_tokens node part path payload place prompt query_id rank removed row row_id Score "
    "secrets seeds shard tokens tree weight word"
).split()


def table(spark, rows: list[tuple], schema: str = DOCS_SCHEMA):
    """Create a DataFrame with an extra column for each conflicting name and one with a dot in its name."""
    df = create_local_df(spark, rows, schema)
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in [*CONFLICTING_COLUMNS, "a.b"]
            if name not in df.columns
        )
    )


def prose(
    rng: random.Random, n_words: int, syllables: str = "ka lo mi ne su ta ré vi do pü"
) -> list[str]:
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of `words` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = prose(rng, rng.randint(0, 2))
    return words


def sort_by_repr(rows) -> list:
    return sorted(rows, key=repr)
