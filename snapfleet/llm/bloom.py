"""Blocked Bloom filters built with Spark. Each 64-bit hash selects one word and sets four bits in it."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Offsets of the 6-bit hash fields that each select one bit in the word.
_HASH_BIT_OFFSETS = (40, 46, 52, 58)


def build_bloom_words(df: DataFrame, hash_col: Column, n_words: int) -> DataFrame:
    """Build a Bloom filter over `hash_col` and return its nonzero words as (index, bitmask) rows."""
    return df.groupBy(F.pmod(hash_col, F.lit(n_words))).agg(
        F.bit_or(_hash_to_bitmask(hash_col))
    )


def probe_bloom_filter(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the positions of the hashes that the filter might contain."""
    probed_words = words[hashes % len(words)]
    positions = np.flatnonzero(probed_words)
    for offset in _HASH_BIT_OFFSETS:
        positions = positions[
            probed_words[positions] >> (hashes[positions] >> offset & 63) & 1 == 1
        ]
    return positions


def _hash_to_bitmask(hash_col: Column) -> Column:
    one = F.lit(1).cast("bigint")
    bit_positions = (
        F.shiftright(hash_col, offset).bitwiseAND(63).cast("int")
        for offset in _HASH_BIT_OFFSETS
    )
    mask, *remaining_bits = (
        F.call_function("shiftleft", one, position) for position in bit_positions
    )
    for bit in remaining_bits:
        mask = mask.bitwiseOR(bit)
    return mask
