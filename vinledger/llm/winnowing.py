"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Every n-gram of `gram_chars` characters is hashed, and the minimum of each `window` consecutive
hashes is kept with its position. Texts with a common substring of `gram_chars + window - 1`
characters are therefore guaranteed to share a hash, and the positions locate the match.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinledger.llm.batches import offsets, values

_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_LOW_32_MASK = np.uint64(2**32 - 1)
_WINDOW_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class WinnowingConfig:
    """`gram_chars` is the noise threshold. The defaults detect all matches of 35+ characters."""

    gram_chars: int = 12
    window: int = 24


def fingerprint_documents(
    docs: DataFrame, config: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Return `doc_id` and `fingerprint`. Rows are processed independently, regardless of id."""
    return docs.select(
        "doc_id", fingerprint(F.col("text"), config).alias("fingerprint")
    )


def fingerprint(text: Column, config: WinnowingConfig = WinnowingConfig()) -> Column:
    """Return an array of selected `hash` values, each with its zero-based code point `position`.

    Ties within a window go to the rightmost hash. A text shorter than an n-gram or a window is
    treated as a single n-gram or window. Null or empty text yields an empty fingerprint.
    """

    @F.arrow_udf("array<struct<hash: int, position: int>>")
    def winnow_texts(texts: pa.Array) -> pa.Array:
        winnower = Winnower(config)
        selected = [winnower.choose(text or "") for text in values(texts)]
        packed = np.concatenate([np.empty(0, np.uint64), *selected])
        fields = [
            field.astype(np.int32)
            for field in (packed >> 32, _LOW_32_MASK - (packed & _LOW_32_MASK))
        ]
        entries = pa.StructArray.from_arrays(fields, ["hash", "position"])
        return pa.ListArray.from_arrays(
            offsets([len(grams) for grams in selected]), entries
        )

    return winnow_texts(text)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(left["hash"], right["hash"]))
    union_size = F.size(F.array_union(left["hash"], right["hash"]))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


class Winnower:
    """Winnows texts in chunks so that working memory does not grow with text length."""

    def __init__(self, config: WinnowingConfig) -> None:
        self._gram_chars = config.gram_chars
        self._window = config.window
        self._overlap = config.gram_chars + config.window - 2
        self._powers, self._inverse_powers = (
            np.cumprod(np.full(_WINDOW_BATCH_SIZE + self._overlap, factor, np.uint64))
            for factor in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
        )

    def choose(self, text: str) -> np.ndarray:
        """Return the selected n-grams, each packed into a 64-bit integer.

        The high 32 bits hold the hash and the low 32 bits the position's complement, so taking the
        minimum selects the lowest hash and breaks ties by rightmost position.
        """
        if not text:
            return np.empty(0, np.uint64)
        selected = []
        for start in range(0, max(len(text) - self._overlap, 1), _WINDOW_BATCH_SIZE):
            hashes = self.gram_hashes(
                text[start : start + _WINDOW_BATCH_SIZE + self._overlap]
            )
            positions = np.arange(start, start + len(hashes), dtype=np.uint64)
            packed = hashes << 32 | _LOW_32_MASK - positions
            covered = 1
            window = min(self._window, len(packed))
            while covered < window:
                step = min(covered, window - covered)
                packed = np.minimum(packed[:-step], packed[step:])
                covered = covered + step
            selected.append(_drop_consecutive_duplicates(packed))
        return _drop_consecutive_duplicates(np.concatenate(selected))

    def gram_hashes(self, chunk: str) -> np.ndarray:
        """Compute each n-gram's 31-bit rolling hash from a difference of polynomial prefix sums."""
        chars = np.frombuffer(chunk.encode("utf-32-le"), "<u4")
        prefix_sums = np.zeros(len(chars) + 1, np.uint64)
        np.cumsum(chars * self._powers[: len(chars)], out=prefix_sums[1:])
        width = min(self._gram_chars, len(chars))
        hashes = prefix_sums[width:] - prefix_sums[:-width]
        hashes = hashes * self._inverse_powers[: len(hashes)] + np.uint64(width << 32)
        return (hashes ^ hashes >> 31) * _MIX_MULTIPLIER >> 33


def _drop_consecutive_duplicates(array: np.ndarray) -> np.ndarray:
    return np.concatenate([array[:1], array[1:][array[1:] != array[:-1]]])
