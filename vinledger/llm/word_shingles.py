"""Word shingling and exact Jaccard comparison of shingle sets."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

from vinledger.llm.batches import offsets, unique_counts

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size in words and the minimum Jaccard similarity, in percent, for texts to match."""

    shingle_words: int = 5
    min_percent: int = 75

    def shingles(self, text: bytes | None) -> np.ndarray:
        """Return the sorted 64-bit hashes of the distinct shingles in a UTF-8 text.

        The text is ASCII-lowercased and split on ASCII whitespace. A text with too few words for a
        full shingle yields a single shorter one.
        """
        words = (text or b"").lower().split()
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        shingles = word_hashes
        for offset in range(1, min(self.shingle_words, len(words))):
            shingles = (shingles ^ shingles >> 29)[
                :-1
            ] * _HASH_MULTIPLIER + word_hashes[offset:]
        return unique_counts(shingles)[0]


class ShingleSetIndex:
    """Index for exact Jaccard similarity search over shingle sets.

    Each set is indexed by its symmetric difference from the majority shingles. For unrelated sets
    this is a plain inverted index; for near-duplicates it omits the many shingles they share.
    """

    def __init__(self, shingle_sets: Sequence[np.ndarray], min_percent: int) -> None:
        shingles, counts = unique_counts(np.concatenate(shingle_sets))
        self._majority = shingles[2 * counts > len(shingle_sets)]
        diffs = [self._changes(shingles) for shingles in shingle_sets]
        self._min_percent = min_percent
        self._sizes = np.array([len(shingles) for shingles in shingle_sets])
        self._change_counts = np.array([len(shingles) for shingles in diffs])
        entries = np.concatenate(diffs)
        sort_order = np.argsort(entries)
        self._entries = entries[sort_order]
        self._owners = np.repeat(np.arange(len(shingle_sets)), self._change_counts)[
            sort_order
        ]

    def alike(self, shingles: np.ndarray) -> np.ndarray:
        """Return a mask of the indexed sets whose similarity to `shingles` meets the threshold."""
        query_diff = self._changes(shingles)
        starts = np.searchsorted(self._entries, query_diff)
        lengths = np.searchsorted(self._entries, query_diff, "right") - starts
        bounds = offsets(lengths)
        entry_indices = np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])
        diff_overlaps = np.bincount(
            self._owners[entry_indices], minlength=len(self._sizes)
        )
        sym_diff_sizes = len(query_diff) + self._change_counts - 2 * diff_overlaps
        intersection_sizes = (len(shingles) + self._sizes - sym_diff_sizes) // 2
        return 100 * intersection_sizes >= self._min_percent * (
            intersection_sizes + sym_diff_sizes
        )

    def _changes(self, shingles: np.ndarray) -> np.ndarray:
        return np.setxor1d(shingles, self._majority, assume_unique=True)
