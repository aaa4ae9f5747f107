"""Compute character shingles and MinHash signatures of lines using only Spark built-ins."""

import random
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinledger.llm.columns import let
from vinledger.llm.workspace import settings

# Fixed-width code units allow slicing shingles by offset without scanning from the line's start.
_ENCODING, _CHAR_BYTES = "UTF-16LE", 2
_BITMAP_WORDS = 32
_CANDIDATES_PER_BIN = 2.5
_PROBES = 4
_LOW_BITS, _SIGN_BIT = 2**32 - 1, -(2**63)

# Multiplications planned with ANSI mode off skip overflow checks. The lock guards this override.
_UNCHECKED = {"spark.sql.ansi.enabled": "false"}
_UNCHECKED_LOCK = Lock()


@dataclass(frozen=True)
class LineMatchingConfig:
    """Similarity threshold and LSH parameters for near-duplicate line detection.

    Two lines match if their shingle sets have a Jaccard similarity of at least `min_percent`.
    Shingles are `shingle_chars` UTF-16 code units long; a shorter line is a single shingle. With
    the default `bands` and `band_rows`, recall is 99% at 75% similarity and 99.9% at 85%. For
    larger corpora, increase both to reduce collisions between unrelated lines.
    """

    shingle_chars: int = 8
    min_percent: int = 75
    bands: int = 10
    band_rows: int = 3

    def __post_init__(self) -> None:
        if not 1 <= self.bands <= 64:
            raise ValueError("There must be from 1 to 64 bands.")

    def shingles(self, line: Column) -> Column:
        """Return the 64-bit hashes of a line's shingles, including duplicates."""

        def hash_shingles(encoded: Column) -> Column:
            return F.transform(
                self._starts(encoded), lambda start: self._shingle(encoded, start)
            )

        return let(F.encode(line, _ENCODING), hash_shingles)

    def is_link(self, total_size: Column, diff_size: Column) -> Column:
        """Check the Jaccard threshold given two sets' total size and symmetric difference size."""
        threshold = (100 - self.min_percent) * total_size.cast("long")
        return (100 + self.min_percent) * diff_size.cast("long") <= threshold

    def bitmaps(self, lines: DataFrame) -> DataFrame:
        """Return each line's `id` and `bitmap`: its shingle bitset and count, with duplicates."""
        word_index = F.shiftright("shingle", 6).bitwiseAND(_BITMAP_WORDS - 1)
        bitmask_sql = "bit_or(shiftleft(1L, int(shingle & 63)))"
        words = F.array(
            *(
                F.zeroifnull(_aggregate_for_bin(bitmask_sql, i))
                for i in range(_BITMAP_WORDS)
            )
        )
        bitmap = F.struct(F.count("*").alias("shingles"), words.alias("words"))
        by_line = (
            self._shingle_rows(lines, ["id"])
            .withColumn("bin", word_index)
            .groupBy("id")
        )
        return by_line.agg(bitmap.alias("bitmap"))

    def may_link(self, left_bitmap: Column, right_bitmap: Column) -> Column:
        """Check whether two lines could match, with no false negatives.

        Each differing bit implies at least one shingle in the symmetric difference.
        """
        left_words = left_bitmap["words"]
        right_words = right_bitmap["words"]
        xor_words = (
            F.get(left_words, i).bitwiseXOR(F.get(right_words, i))
            for i in range(_BITMAP_WORDS)
        )
        min_diff_size = sum(map(F.bit_count, xor_words))
        return self.is_link(
            left_bitmap["shingles"] + right_bitmap["shingles"], min_diff_size
        )

    def signatures(self, lines: DataFrame, keys: list[str]) -> DataFrame:
        """Return the LSH `buckets`, one per band, for each `line` identified by `keys`.

        Uses one-permutation hashing (Li, Owen and Zhang, 2012). The high bits of a shingle's hash
        select its bin, and the remaining bits give its rank within the bin. Only shingles with a
        low rank relative to the shingle count are candidates for the minima. Empty bins, which are
        the majority for short lines, are densified with an independent MinHash of all candidates.
        The same rule applies at every length, so short and long lines remain comparable. Shingles
        are streamed through generated code and never shuffled.
        """
        bin_bits = max(self.bands * self.band_rows - 1, 1).bit_length()
        shingle = F.col("shingle")
        rank = F.shiftrightunsigned(F.shiftleft(shingle, bin_bits), 32)
        threshold = int(_CANDIDATES_PER_BIN * 2 ** (bin_bits + 32))
        is_candidate = (F.col("start") == 1) | (rank * F.col("variety") < threshold)
        with_cardinality = lines.withColumn("variety", self._variety(F.col("line")))
        candidates = self._shingle_rows(with_cardinality, [*keys, "variety"]).filter(
            is_candidate
        )
        binned = candidates.withColumn(
            "bin", F.shiftrightunsigned(shingle, 64 - bin_bits)
        )
        min_columns = [f"minimum_{n}" for n in range(self.bands * self.band_rows)]
        min_exprs = [
            F.min(_rank_for_bin(shingle, i)).alias(name)
            for i, name in enumerate(min_columns)
        ]
        with _UNCHECKED_LOCK, settings(lines.sparkSession, _UNCHECKED):
            by_line = binned.groupBy(*keys).agg(*min_exprs)
        buckets = [
            F.xxhash64(F.lit(band), *min_columns[band :: self.bands])
            for band in range(self.bands)
        ]
        return by_line.select(*keys, F.array(*buckets).alias("buckets"))

    def _variety(self, line: Column) -> Column:
        """Conservatively estimate the distinct shingle count by probing a few for duplicates."""
        num_chars = F.length(line)
        num_bytes = F.octet_length(line)
        width = F.ceil(F.try_divide(num_bytes, num_chars) * self.shingle_chars).cast(
            "int"
        )

        def slice_bytes(start: Column, length: Column) -> Column:
            return F.substring(line.cast("binary"), start, length).cast("string")

        positions = (
            (num_bytes * ((i + 0.5) / _PROBES)).cast("int") for i in range(_PROBES)
        )
        repeat_flags = (
            slice_bytes(F.lit(1), pos + width - 1).contains(slice_bytes(pos + 1, width))
            for pos in positions
        )
        num_unseen = sum((~is_repeat).cast("int") for is_repeat in repeat_flags)
        return F.floor(F.greatest(num_unseen - 1, F.lit(0)) / (_PROBES - 1) * num_chars)

    def _shingle_rows(self, lines: DataFrame, keys: list[str]) -> DataFrame:
        return (
            lines.select(*keys, F.encode("line", _ENCODING).alias("wide"))
            .withColumn("start", F.explode(self._starts(F.col("wide"))))
            .withColumn("shingle", self._shingle(F.col("wide"), F.col("start")))
        )

    def _starts(self, encoded: Column) -> Column:
        last_start = F.greatest(
            F.length(encoded) - self.shingle_chars * _CHAR_BYTES + 1, F.lit(1)
        )
        return F.sequence(F.lit(1), last_start, F.lit(_CHAR_BYTES))

    def _shingle(self, encoded: Column, start: Column) -> Column:
        return F.xxhash64(
            F.substring(encoded, start, F.lit(self.shingle_chars * _CHAR_BYTES))
        )


def _rank_for_bin(shingle: Column, bin_index: int) -> Column:
    """Rank shingles in the given bin first, then the rest by a bin-specific permutation."""
    # A 32-bit value times a 31-bit multiplier cannot overflow a long.
    multiplier = int(random.Random(bin_index).random() * 2**31) | 1
    permuted = (shingle.bitwiseAND(_LOW_BITS) * multiplier).bitwiseAND(_LOW_BITS)
    return F.when(F.col("bin") == bin_index, shingle.bitwiseOR(_SIGN_BIT)).otherwise(
        permuted
    )


def _aggregate_for_bin(aggregate_sql: str, bin_index: int) -> Column:
    """Aggregate over one `bin`, using a FILTER clause to skip evaluation for other bins."""
    return F.expr(f"{aggregate_sql} FILTER (WHERE bin = {bin_index})")
