"""Fuzzy key matching, implemented with equi-joins to avoid comparing all pairs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinledger.functions.text import plain_key

# Maximum number of segments per key. Keys up to this length get one segment per character.
_MAX_SEGMENTS = 256

# Broadcast signatures up to this measured size to avoid shuffling the other side.
MAX_BROADCAST_BYTES = 64 * 2**20
_ROW_OVERHEAD_BYTES = 64


def match_reformatted(
    left: DataFrame, left_key: str, right: DataFrame, right_key: str
) -> DataFrame:
    """Join rows whose keys are equal and non-empty after normalization with `plain_key`."""
    normalized_left = left.withColumn("_plain", plain_key(F.col(left_key))).filter(
        F.col("_plain") != ""
    )
    normalized_right = right.withColumn("_plain", plain_key(F.col(right_key)))
    return normalized_left.join(normalized_right, "_plain").drop("_plain")


def match_one_edit(
    left: DataFrame, left_key: str, right: DataFrame, right_key: str
) -> DataFrame:
    """Join rows whose keys differ by exactly one character insertion, deletion or substitution.

    Keys must be unique on each side. Each right key is split into segments. An edit affects only
    one segment, so a matching left key shares the prefix and suffix around it, and their hash
    (the signature) serves as the join key. Right keys with the same signature differ only in that
    segment, so a long common prefix, as in serial numbers, causes no skew. `left` is read twice.
    """
    length = F.length(left_key)
    candidate_lengths = F.explode(F.sequence(length - 1, length + 1))
    left_signatures = _segment_signatures(
        left.withColumn("_length", candidate_lengths), left_key
    )
    right_signatures = _segment_signatures(
        right.withColumn("_length", F.length(right_key)), right_key
    )
    # Spark's size estimates ignore that each key explodes into dozens of signatures.
    (size_bytes,) = left_signatures.agg(
        F.sum(F.octet_length(left_key) + _ROW_OVERHEAD_BYTES)
    ).first()
    strategy = "broadcast" if (size_bytes or 0) <= MAX_BROADCAST_BYTES else "merge"
    pairs = left_signatures.hint(strategy).join(
        right_signatures.drop("_head", "_tail"), "_signature"
    )
    matches = pairs.filter(_is_one_edit_apart(left_key, right_key))
    return matches.drop("_signature", "_head", "_tail").distinct()


def _segment_signatures(keys: DataFrame, key: str) -> DataFrame:
    """Hash the prefix and suffix around each segment, given a right key of `_length` characters.

    `_head` and `_tail` are the prefix and suffix lengths.
    """
    length = F.col("_length")
    segment_index = F.col("_piece")
    num_segments = F.least(length, F.lit(_MAX_SEGMENTS))

    def segment_start(index: Column) -> Column:
        return F.floor(index.cast("long") * length / num_segments).cast("int")

    return (
        keys.filter(length > 0)
        .withColumn("_piece", F.explode(F.sequence(F.lit(0), num_segments - 1)))
        .withColumns(
            {
                "_head": segment_start(segment_index),
                "_tail": length - segment_start(segment_index + 1),
            }
        )
        .withColumn(
            "_signature", F.xxhash64(length, segment_index, _remove_segment(key))
        )
        .drop("_length", "_piece")
    )


def _remove_segment(key: str) -> Column:
    return F.concat(F.left(key, "_head"), F.right(key, "_tail"))


def _is_one_edit_apart(left_key: str, right_key: str) -> Column:
    """Check for edit distance 1. `levenshtein` is quadratic, so it runs on the segment only."""
    prefix_len = F.col("_head")
    suffix_len = F.col("_tail")
    segments = (
        F.substr(key, prefix_len + 1, F.length(key) - prefix_len - suffix_len)
        for key in (left_key, right_key)
    )
    return (_remove_segment(left_key) == _remove_segment(right_key)) & (
        F.levenshtein(*segments, 1) == 1
    )
