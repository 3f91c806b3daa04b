"""An exact set similarity join that avoids enumerating every pair of sets sharing an element.

Uses the prefix filter of Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity Search"
(2007), with the shorter index prefix of Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection" (2008). Identical sets are deduplicated before the join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapfleet.plans.joins import among, block_join, lookup_join, union
from snapfleet.plans.scratch import pin


def find_similar_sets(memberships_df: DataFrame, threshold: float) -> DataFrame:
    """Return all pairs with `owner` < `other_owner` and a Jaccard `similarity` of at least `threshold`.

    `memberships_df` must have one row per (`owner`, `element`) pair. It is scanned multiple times.
    """
    owners_df = pin(_fingerprint_sets(memberships_df))
    sets_df = owners_df.groupBy("set_id", "size").agg(
        F.min("owner").alias("owner"), F.count("*").alias("n_owners")
    )
    elements_df = lookup_join(memberships_df, sets_df, ["owner"]).select(
        "set_id", "size", "element"
    )
    frequencies_df = elements_df.groupBy("element").agg(F.count("*").alias("frequency"))
    # Elements unique to one set cannot match; they only contribute to that set's size.
    shared_df = pin(
        lookup_join(
            elements_df, frequencies_df.where(F.col("frequency") > 1), ["element"]
        )
    )

    scored_df = _scored(_generate_candidate_pairs(shared_df, threshold), shared_df)
    identical_df = sets_df.where(F.col("n_owners") > 1).select(
        "set_id", F.col("set_id").alias("other_id"), F.lit(1.0).alias("similarity")
    )
    return _expand_to_owner_pairs(
        union(scored_df.where(F.col("similarity") >= threshold), identical_df),
        owners_df,
    )


def _fingerprint_sets(memberships_df: DataFrame) -> DataFrame:
    """Compute each owner's set `size` and an order-independent 128-bit fingerprint, `set_id`."""
    hash_parts = (
        F.bit_xor(F.xxhash64(F.lit(part), "element")).alias(part)
        for part in ("high", "low")
    )
    return memberships_df.groupBy("owner").agg(
        F.struct(*hash_parts).alias("set_id"), F.count("*").alias("size")
    )


def _generate_candidate_pairs(shared: DataFrame, threshold: float) -> DataFrame:
    """Return pairs of sets whose prefixes (rarest elements) overlap, with the larger set as `other_id`.

    Elements are bucketed and ordered by frequency and hash byte. A bucket that starts within a
    prefix is included in full, so no task has to sort all elements of a very large set.
    """
    bucket_key = ["set_id", "frequency", "hash_byte"]
    shared = shared.withColumn("hash_byte", F.xxhash64("element").bitwiseAND(255))
    frequency_window = Window.partitionBy("set_id").orderBy(
        F.desc("frequency"), F.desc("hash_byte")
    )
    buckets_df = shared.groupBy(*bucket_key).count()
    buckets_df = buckets_df.select(
        *bucket_key, F.sum("count").over(frequency_window).alias("n_from_here")
    )
    ranked_df = pin(lookup_join(shared, buckets_df, bucket_key))

    def is_in_prefix(min_overlap_ratio: float) -> Column:
        return F.col("n_from_here") >= min_overlap_ratio * F.col("size") - 1e-6

    index_prefix_df = ranked_df.where(is_in_prefix(2 * threshold / (1 + threshold)))
    probe_prefix_df = ranked_df.where(is_in_prefix(threshold)).select(
        "element", F.col("set_id").alias("other_id"), F.col("size").alias("other_size")
    )
    is_canonical_pair = F.struct("size", "set_id") < F.struct(
        F.col("other_size").alias("size"), F.col("other_id").alias("set_id")
    )
    return (
        block_join(
            probe_prefix_df,
            index_prefix_df.select("element", "set_id", "size"),
            ["element"],
        )
        .where(is_canonical_pair & (F.col("size") / F.col("other_size") >= threshold))
        .select("set_id", "other_id", "other_size")
        .distinct()
    )


def _scored(candidates: DataFrame, shared: DataFrame) -> DataFrame:
    candidate_elements_df = lookup_join(shared, candidates, ["set_id"])
    other_elements_df = shared.select(F.col("set_id").alias("other_id"), "element")
    n_common = F.count("*")
    return (
        among(candidate_elements_df, other_elements_df, ["other_id", "element"])
        .groupBy("set_id", "other_id", "size", "other_size")
        .agg(
            (n_common / (F.col("size") + F.col("other_size") - n_common)).alias(
                "similarity"
            )
        )
        .drop("size", "other_size")
    )


def _expand_to_owner_pairs(set_pairs_df: DataFrame, owners_df: DataFrame) -> DataFrame:
    """Expand each pair of sets into all pairs of their owners."""
    set_pairs_df = pin(set_pairs_df)
    owners_df = owners_df.select("set_id", "owner")
    left_df = lookup_join(owners_df, set_pairs_df, ["set_id"])
    right_df = lookup_join(
        owners_df.toDF("other_id", "other_owner"),
        set_pairs_df.drop("similarity"),
        ["other_id"],
    )
    is_canonical_pair = (F.col("set_id") != F.col("other_id")) | (
        F.col("owner") < F.col("other_owner")
    )
    return (
        block_join(left_df, right_df, ["set_id", "other_id"])
        .where(is_canonical_pair)
        .select(
            F.least("owner", "other_owner").alias("owner"),
            F.greatest("owner", "other_owner").alias("other_owner"),
            "similarity",
        )
    )
