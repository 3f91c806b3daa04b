"""Join strategies for skewed keys."""

import math
import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfleet.plans.scratch import pin
from snapfleet.plans.tasks import parallelism

# Target number of rows per key and salt bucket on each side of `block_join`.
BLOCK_ROWS = 500
_PAIRS_PER_TASK = 5_000_000
# Maximum Bloom filter size for `split_by_bloom_filter`, in 64-bit words. Suits a few million keys.
SIEVE_WORDS = 1 << 17
# Temporary column names, with random suffixes to avoid collisions with input columns.
_KEY_HASH, _MATCH, _WORD, _BITS = (
    f"_{prefix}_{uuid.uuid4().hex[:8]}"
    for prefix in ("key_hash", "match", "word", "bits")
)


def lookup_join(
    rows: DataFrame, side: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, which may be heavily skewed, to a lookup table `side` with few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both inputs come directly from a
    shuffle and no downstream operator, such as an aggregation or another join on the same keys, relies
    on the join's partitioning. Adding a hash of the keys to the join keys forces dedicated shuffles.

    Spark can still broadcast a small `side`, but never `rows`. An inner join would allow broadcasting
    `rows` when it compresses well, so it is implemented as a left join followed by a filter.
    """
    key_hash = _key_hash(keys)
    join_keys = [*keys, _KEY_HASH]
    rows = rows.selectExpr("*", f"{key_hash} AS {_KEY_HASH}")
    if how != "inner":
        return rows.join(
            side.selectExpr("*", f"{key_hash} AS {_KEY_HASH}"), join_keys, how
        ).drop(_KEY_HASH)
    joined_df = rows.join(
        side.selectExpr("*", f"{key_hash} AS {_KEY_HASH}", f"{key_hash} AS {_MATCH}"),
        join_keys,
        "left",
    )
    # With an IS NOT NULL filter, the optimizer would convert this back to an inner join.
    return joined_df.where(f"{_MATCH} <=> {_KEY_HASH}").drop(_KEY_HASH, _MATCH)


def among(rows: DataFrame, side: DataFrame, keys: list[str]) -> DataFrame:
    """Left semi join `rows` to `side`, which should have few rows per key."""
    return lookup_join(rows, side.select(*keys), keys, "left_semi")


def not_among(rows: DataFrame, side: DataFrame, keys: list[str]) -> DataFrame:
    """Left anti join `rows` to `side`, which should have few rows per key."""
    return lookup_join(rows, side.select(*keys), keys, "left_anti")


def with_match_flags(
    rows: DataFrame, keys: list[str], **lookup_dfs: DataFrame
) -> DataFrame:
    """Add a boolean column per named lookup DataFrame indicating whether it contains the row's keys."""
    flags_df = union(
        *(df.select(*keys, F.lit(True).alias(flag)) for flag, df in lookup_dfs.items())
    )
    flags_df = flags_df.groupBy(*keys).agg(
        *(F.max(flag).alias(flag) for flag in lookup_dfs)
    )
    return lookup_join(rows, flags_df, keys, "left").fillna(False, list(lookup_dfs))


def split_by_bloom_filter(
    rows: DataFrame, side: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches against the keys in `side`.

    A size-bounded Bloom filter is applied map-side, so a subsequent join shuffles only the possible
    matches, however large `side` is. That join must be an outer join, which `lookup_join` uses by default:
    Spark would push a semi or anti join below the filter. Both inputs should be cheap to rescan.
    """
    word_index_expr = f"pmod(shiftright({_KEY_HASH}, 18), {SIEVE_WORDS}) AS {_WORD}"
    bitmask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright({_KEY_HASH}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )

    def with_bloom_columns(df: DataFrame) -> DataFrame:
        return df.selectExpr("*", f"{_key_hash(keys)} AS {_KEY_HASH}").selectExpr(
            "*", word_index_expr, f"{bitmask_expr} AS {_BITS}"
        )

    bloom_filter_df = (
        with_bloom_columns(side).groupBy(_WORD).agg(F.bit_or(_BITS).alias(_MATCH))
    )
    joined_df = with_bloom_columns(rows).join(
        F.broadcast(bloom_filter_df), _WORD, "left"
    )
    may_match = F.expr(f"(coalesce({_MATCH}, 0L) & {_BITS}) = {_BITS}")
    return tuple(
        joined_df.where(condition).drop(_KEY_HASH, _WORD, _BITS, _MATCH)
        for condition in (may_match, ~may_match)
    )


def among_few(rows: DataFrame, side: DataFrame, keys: list[str]) -> DataFrame:
    """Semi join for low match rates: apply a Bloom filter before the shuffle and never broadcast `side`."""
    candidates_df, _ = split_by_bloom_filter(rows, side, keys)
    return lookup_join(
        candidates_df, never_broadcast(side.select(*keys).distinct()), keys
    )


def not_among_few(rows: DataFrame, side: DataFrame, keys: list[str]) -> DataFrame:
    """Anti join for low match rates.

    A Bloom filter lets definite non-matches bypass the shuffle. `side` is not broadcast.
    """
    candidates_df, unmatched_df = split_by_bloom_filter(rows, side, keys)
    return union(
        _anti_join_via_outer(candidates_df, never_broadcast(side), keys), unmatched_df
    )


def among_most(rows: DataFrame, side: DataFrame, keys: list[str]) -> DataFrame:
    """Semi join for high match rates and many rows per key.

    A Bloom filter of the unmatched keys lets definite matches bypass the shuffle.
    """
    side = never_broadcast(side.select(*keys))
    candidates_df, matched_df = split_by_bloom_filter(
        rows, _anti_join_via_outer(rows.select(*keys).distinct(), side, keys), keys
    )
    return union(lookup_join(candidates_df, side.distinct(), keys), matched_df)


def block_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Perform a salted inner join on keys that may have many rows on both sides.

    AQE sizes tasks by their input and cannot detect a join explosion. Each key's rows are therefore
    split into salt buckets on both sides, and every pair of buckets is joined independently.
    """
    sides = {"_left": left, "_right": right}
    flags_df = union(
        *(df.select(*keys, F.lit(True).alias(side)) for side, df in sides.items())
    )
    counts_df = pin(
        flags_df.groupBy(*keys)
        .agg(*(F.count(side).alias(side) for side in sides))
        .where(F.least(*sides) > 0)
    )
    bucket_counts_df = counts_df.withColumns(
        {side: F.ceil(F.col(side) / BLOCK_ROWS) for side in sides}
    )
    n_pairs = (
        counts_df.agg(F.sum(F.col("_left").cast("double") * F.col("_right"))).first()[0]
        or 0
    )
    n_tasks = max(math.ceil(n_pairs / _PAIRS_PER_TASK), parallelism(left.sparkSession))

    def salt_and_repartition(side: str, other_side: str) -> DataFrame:
        salted_df = (
            lookup_join(sides[side], bucket_counts_df, keys)
            .withColumn(side, F.pmod(F.xxhash64(*sides[side].columns), side))
            .withColumn(
                other_side, F.explode(F.sequence(F.lit(0), F.col(other_side) - 1))
            )
            .withColumn("_block", F.struct(*keys, *sides))
        )
        # Any join key type mismatch, even in field nullability, would trigger another shuffle.
        salted_df = salted_df.withColumn(
            "_block", F.col("_block").cast(dict(salted_df.dtypes)["_block"])
        )
        return salted_df.drop(*sides).repartition(n_tasks, "_block")

    salted_right_df = never_broadcast(
        salt_and_repartition("_right", "_left").drop(*keys)
    )
    return (
        salt_and_repartition("_left", "_right")
        .join(salted_right_df, "_block")
        .drop("_block")
    )


def never_broadcast(rows: DataFrame) -> DataFrame:
    """Add a sort-merge hint to one side of a file-to-file join to prevent a broadcast.

    File lists and payloads compress so well that Spark's size estimate, which is based on their
    size on disk, is a poor guide to their size in memory.
    """
    return rows.hint("merge")


def union(*frames: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def _anti_join_via_outer(
    rows: DataFrame, side: DataFrame, keys: list[str]
) -> DataFrame:
    """Perform a left anti join using an outer join and a filter."""
    return (
        with_match_flags(rows, keys, **{_MATCH: side})
        .where(~F.col(_MATCH))
        .drop(_MATCH)
    )


def _key_hash(keys: list[str]) -> str:
    return f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
