"""Shingle sets and their parity sketches.

A parity sketch is the XOR of a set's hashed shingles. Shared shingles cancel when two sketches
are XORed, so their Hamming distance is a lower bound on the size of the symmetric difference.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from snapfleet.llm.frames import find_run_starts
from snapfleet.llm.words import mix64, split_on_whitespace, window_hashes

_MIN_BAND = 5


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their shingles of `shingle_words` words have at least `percent` Jaccard similarity."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage must be from 1 to 100"
            )

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct 64-bit shingle hashes of each text."""
        words = split_on_whitespace(pc.ascii_lower(texts))
        hashes, width = words.hashes(), self.shingle_words
        shingles = window_hashes(hashes, width)
        for start, end in words.bounds():
            if end - start < width:
                yield window_hashes(hashes[start:end], max(end - start, 1))
            else:
                sorted_shingles = np.sort(shingles[start : end - width + 1])
                yield sorted_shingles[find_run_starts(sorted_shingles)]

    def most_difference(
        self, size: int, other_size: int | np.ndarray
    ) -> int | np.ndarray:
        """Return the maximum symmetric difference at which sets of these sizes still match."""
        return (100 - self.percent) * (size + other_size) // (100 + self.percent)

    def join_keys(self, shingles: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
        """For each size band, yield the set's sketch words and how many of them prefix filtering may drop.

        Two sets are joined in the smaller set's band. A sketch has more words than can differ between
        matching sets, so by the pigeonhole principle at least one word is equal. This still holds when
        every set drops its trailing spare words under the same global order. Words with no shingles
        carry no information about a set, so they sort last and are emitted only when required.
        """
        size = len(shingles)
        max_band = _size_band(size)
        for band in (
            range(_size_band(-(-size * self.percent // 100)), max_band + 1)
            if size
            else ()
        ):
            band_limit = 1 << band
            n_required = (
                self.most_difference(
                    size,
                    self._largest_partner(size) if band == max_band else band_limit,
                )
                + 1
            )
            n_words = (
                self.most_difference(band_limit, self._largest_partner(band_limit))
                * 9
                // 8
                + 24
            )
            slots = (shingles >> np.uint64(32)) * np.uint64(n_words) >> np.uint64(32)
            slot_starts = find_run_starts(slots)
            words = np.bitwise_xor.reduceat(shingles, slot_starts)
            slots = slots[slot_starts]
            if (n_missing := n_required - len(words)) > 0:
                words = np.append(words, np.zeros(n_missing, np.uint64))
                slots = np.append(
                    slots,
                    np.delete(np.arange(n_words, dtype=np.uint64), slots)[:n_missing],
                )
            yield (words + mix64(slots + np.uint64(band << 32))).view(np.int64), len(
                words
            ) - n_required

    def _largest_partner(self, size: int) -> int:
        return size * 100 // self.percent


def compute_bit_sketches(sets: list[np.ndarray]) -> np.ndarray:
    """Return one row of 64-bit words per set, in which each shingle flips one bit.

    Rows are sized to give an average-sized set about 8 bits per shingle.
    """
    sizes = list(map(len, sets))
    shingles = np.concatenate(sets)
    n_words = len(shingles) // len(sets) // 8 + 1
    indices = np.repeat(np.arange(len(sets)), sizes), (
        (shingles >> np.uint64(6)) % np.uint64(n_words)
    ).view(np.int64)
    sketches = np.zeros((len(sets), n_words), np.uint64)
    np.bitwise_xor.at(sketches, indices, np.uint64(1) << (shingles & np.uint64(63)))
    return sketches


def symmetric_difference_size(left: np.ndarray, right: np.ndarray) -> int:
    """Count the shingles that appear in exactly one of two sorted sets."""
    n_shared = np.count_nonzero(
        left.take(np.searchsorted(left, right), mode="clip") == right
    )
    return len(left) + len(right) - 2 * int(n_shared)


def _size_band(size: int) -> int:
    """Return the smallest band `b`, at least `_MIN_BAND`, such that `size` <= 2^b."""
    return max((size - 1).bit_length(), _MIN_BAND)
