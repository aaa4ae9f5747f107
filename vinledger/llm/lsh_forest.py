"""Generate near-duplicate candidates with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each document has one label per tree: a sequence of MinHash digits. Sorting the labels flattens the
tree, so documents with a long common prefix become neighbours. The sort is range-partitioned,
which balances the load across tasks even when one region holds a third of all documents.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from vinledger.llm.batches import values
from vinledger.llm.word_shingles import SimilarityConfig
from vinledger.runtime import Materialize

_DIGIT = np.dtype(">u2")
_SHINGLE_BATCH_SIZE = 512
# Maximum probability that the sketch filter rejects a pair exactly at the similarity threshold.
_SKETCH_FALSE_NEGATIVE_RATE = 1e-6


@dataclass(frozen=True)
class LshForestConfig:
    """LSH forest parameters, including the number of `trees` and the label `depth`.

    A document's region is its shortest prefix of at least `min_depth` digits that is shared by at
    most `region_size` documents, so regions are deeper in dense parts of the tree. With the
    defaults, two documents at 75% similarity share no `min_depth` prefix with probability 2e-6.
    """

    trees: int = 24
    depth: int = 8
    min_depth: int = 3
    region_size: int = 8

    def prefixes(self, labels: Column, num_digits: int) -> Column:
        """Return one prefix per tree: the tree index followed by `num_digits` label digits."""
        stride, length = ((1 + n) * _DIGIT.itemsize for n in (self.depth, num_digits))
        return F.array(
            *(F.substring(labels, i * stride + 1, length) for i in range(self.trees))
        )


def compute_signatures(
    docs: DataFrame, similarity: SimilarityConfig, forest: LshForestConfig
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, shingle set hash `set_key`, `labels` and `sketch`.

    The sketch keeps two bits per digit, which is enough to filter out chance collisions.
    """
    num_hashes = forest.trees * forest.depth
    multipliers = (
        np.random.default_rng(0).integers(2**32, size=num_hashes, dtype=np.uint32) | 1
    )

    def compute_signature(text: bytes | None) -> tuple[int, bytes, bytes, bytes]:
        shingles = similarity.shingles(text)
        high_bits = (shingles >> 32).astype(np.uint32)[:, None]
        minhashes = np.full(num_hashes, 2**32 - 1, np.uint32)
        for start in range(0, len(high_bits), _SHINGLE_BATCH_SIZE):
            permuted = high_bits[start : start + _SHINGLE_BATCH_SIZE] * multipliers
            np.minimum(minhashes, permuted.min(axis=0), out=minhashes)
        digits = minhashes * multipliers >> 16
        labels = np.empty((forest.trees, 1 + forest.depth), _DIGIT)
        labels[:, 0], labels[:, 1:] = np.arange(forest.trees), digits.reshape(
            forest.trees, -1
        )
        sketch = np.packbits([digits & 1, digits & 2], axis=1)
        return (
            len(shingles),
            xxh3_128_digest(shingles),
            labels.tobytes(),
            sketch.tobytes(),
        )

    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            signature_columns = map(
                pa.array, zip(*map(compute_signature, values(batch["text"])))
            )
            column_names = ["doc_id", "n_shingles", "set_key", "labels", "sketch"]
            yield pa.record_batch([batch["doc_id"], *signature_columns], column_names)

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    schema = (
        "doc_id long, n_shingles long, set_key binary, labels binary, sketch binary"
    )
    return texts.mapInArrow(compute_batch_signatures, schema)


def candidate_pairs(
    signatures: DataFrame, similarity: SimilarityConfig, forest: LshForestConfig
) -> DataFrame:
    """Return id pairs (`one`, `other`) that are neighbours in a tree and pass the sketch filter.

    Neighbours share a region, or are adjacent in sort order with a common prefix of `min_depth`
    digits. `margin` is the number of matching sketch digits above the required minimum.
    """
    max_distance = _max_sketch_distance(
        forest.trees * forest.depth, similarity.min_percent
    )

    def pair_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        overlap = []
        for batch in filter(len, batches):
            entries = pa.concat_batches([*overlap, batch])
            overlap = [entries.slice(max(len(entries) - 2 * forest.region_size, 0))]
            left, right = find_neighbours(
                _to_matrix(entries["label"]).view(_DIGIT), forest
            )
            sketches = _to_matrix(entries["sketch"]).reshape(len(entries), 2, -1)
            mismatch_bits = np.bitwise_or.reduce(
                sketches[left] ^ sketches[right], axis=1
            )
            margin = max_distance - np.bitwise_count(mismatch_bits).sum(
                axis=1, dtype=np.int64
            )
            doc_ids = entries["doc_id"].to_numpy()
            min_ids, max_ids = np.sort([doc_ids[left], doc_ids[right]], axis=0)
            pairs = pa.record_batch(
                {"one": min_ids, "other": max_ids, "margin": margin}
            )
            yield pairs.filter(pa.array((margin >= 0) & (min_ids != max_ids)))

    label = F.explode(forest.prefixes(F.col("labels"), forest.depth)).alias("label")
    entries = signatures.select(label, "doc_id", "sketch")
    sorted_entries = entries.repartitionByRange("label", "doc_id").sortWithinPartitions(
        "label", "doc_id"
    )
    return sorted_entries.mapInArrow(
        pair_neighbours, "one long, other long, margin long"
    ).distinct()


def find_dense_prefix_documents(
    signatures: DataFrame, forest: LshForestConfig, checkpoint: Materialize
) -> DataFrame:
    """Return each `doc_id` with a `min_depth` prefix shared by more than `region_size` documents.

    Only some of those documents are its neighbours, so `candidate_pairs` alone can miss matches.
    """
    prefix = F.explode(forest.prefixes(F.col("labels"), forest.min_depth)).alias(
        "prefix"
    )
    entries = signatures.select("doc_id", prefix).withColumn(
        "prefix", F.xxhash64("prefix")
    )
    dense_prefixes = checkpoint(
        entries.groupBy("prefix").count().filter(F.col("count") > forest.region_size)
    )
    return (
        entries.join(dense_prefixes, "prefix", "left_semi").select("doc_id").distinct()
    )


def find_neighbours(
    labels: np.ndarray, forest: LshForestConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of neighbour pairs in sorted `labels` (tree index followed by digits)."""
    region_size = forest.region_size
    adjacent_depth = (
        np.logical_and.accumulate(labels[1:] == labels[:-1], axis=1).sum(axis=1) - 1
    )
    # A prefix is dense if at least region_size + 1 documents share it.
    dense_depth = sliding_window_view(
        np.pad(adjacent_depth, region_size), region_size
    ).min(axis=1)
    region_depth = np.maximum(
        sliding_window_view(dense_depth, region_size + 1).max(axis=1) + 1,
        forest.min_depth,
    )
    left = [np.flatnonzero(adjacent_depth >= forest.min_depth)]
    shared_depth = adjacent_depth
    for offset in range(2, region_size):
        shared_depth = np.minimum(shared_depth[:-1], adjacent_depth[offset - 1 :])
        left.append(np.flatnonzero(shared_depth >= region_depth[: len(shared_depth)]))
    right = [indices + offset for offset, indices in enumerate(left, 1)]
    return np.concatenate(left), np.concatenate(right)


def _to_matrix(fixed_width_values: pa.BinaryArray) -> np.ndarray:
    packed = fixed_width_values.cast(pa.binary(len(fixed_width_values[0].as_py())))
    width = packed.type.byte_width
    data = np.frombuffer(
        packed.buffers()[1], np.uint8, len(packed) * width, packed.offset * width
    )
    return data.reshape(-1, width)


def _max_sketch_distance(num_digits: int, min_percent: int) -> int:
    """Return the maximum sketch Hamming distance, in digits, for a Jaccard similarity threshold."""
    p_match = 1 - (1 - min_percent / 100) * 3 / 4
    pmf = (
        math.comb(num_digits, k) * p_match**k * (1 - p_match) ** (num_digits - k)
        for k in range(num_digits)
    )
    return num_digits - sum(
        cdf <= _SKETCH_FALSE_NEGATIVE_RATE for cdf in accumulate(pmf)
    )
