"""Tokenize batches of text and hash words and n-grams."""

from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from snapfleet.functions.batches import python_values

# 2^64 divided by the golden ratio: an odd multiplier that spreads its input over all bits.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words. `codes[offsets[i]:offsets[i + 1]]` are the `vocabulary` indices for text `i`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return the hash of every word across all texts, in order."""
        return hash_strings(python_values(self.vocabulary))[self.codes]

    def bounds(self) -> list[tuple[int, int]]:
        """Return the (start, end) word offsets of each text."""
        return list(pairwise(self.offsets.tolist()))


def split_on_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace, dropping empty tokens."""
    return _dictionary_encode(pc.ascii_split_whitespace(texts))


def split_and_normalize(
    texts: pa.Array,
    separator: str,
    normalize: Callable[[pa.Array], pa.Array] = pc.utf8_lower,
) -> TokenizedTexts:
    """Split texts into normalized words on whitespace and the `separator` regex.

    `normalize` and the regex are applied once per distinct token rather than to the full texts.
    """
    tokens = split_on_whitespace(texts)
    subtokens = _dictionary_encode(
        pc.split_pattern_regex(normalize(tokens.vocabulary), separator)
    )
    expanded = pa.LargeListArray.from_arrays(subtokens.offsets, subtokens.codes).take(
        tokens.codes
    )
    return TokenizedTexts(
        subtokens.vocabulary,
        expanded.flatten().to_numpy(),
        expanded.offsets.to_numpy()[tokens.offsets],
    )


def hash_strings(strings: list[str]) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, strings)), np.uint64, len(strings)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values."""
    result = values * MULTIPLIER
    result ^= result >> np.uint64(32)
    return result


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` hashes, in order. The result is empty if no full window fits."""
    n_windows = max(len(hashes) - width + 1, 0)
    result = hashes[:n_windows]
    for offset in range(1, width):
        result = mix64(result) + hashes[offset : offset + n_windows]
    return result


def _dictionary_encode(token_lists: pa.ListArray) -> TokenizedTexts:
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    words = tokens.filter(is_word).dictionary_encode()
    word_offsets = np.concatenate([[0], np.cumsum(is_word)])
    return TokenizedTexts(
        words.dictionary,
        words.indices.to_numpy(),
        word_offsets[token_lists.offsets.to_numpy()],
    )
