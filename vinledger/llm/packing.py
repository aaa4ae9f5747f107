"""Packs tokenized documents into fixed-length training sequences with little padding.

Documents are hash-partitioned into pools of a few thousand, each a representative sample of lengths.
A pool is tokenized and packed in one task, so texts are shuffled once and token ids never. Packing
uses best-two-fit (Friesen and Langston, "Analysis of a Compound Bin Packing Algorithm", 1991).
"""

import math
from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from vinledger.llm.batches import parts
from vinledger.llm.columns import text_or_empty
from vinledger.llm.tokens import Encoder, Vocabulary

# Each pool gets its own task up to this limit; beyond it, pools share tasks.
_MAX_TASKS = 200_000
_CHUNK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
    }
)


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 2048,
    pool_documents: int = 8192,
) -> DataFrame:
    """Return one row per document chunk, with its position in a sequence of `capacity` tokens.

    Only documents longer than a sequence are split, into full chunks and a remainder. A row has
    `doc_id`, the zero-based chunk index `piece`, its `start` in the document, its `length`, its
    token `ids` as little-endian uint32, a `sequence_id` and its `offset` in that sequence.

    A null or empty text encodes to just the end token. Every row is packed, even if its id is null
    or duplicated, as it is after mixing. A task buffers the remainders of about `pool_documents`
    rows at a time, and the result does not depend on how the input is partitioned.
    """

    def pack_pools(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool_id, pool_docs in groupby(
            _encode_batches(batches, vocabulary), itemgetter(0)
        ):
            # Only skew from many identical rows makes a pool large enough to be packed in parts.
            sequences = _pack_sequences(
                (doc[1:] for doc in pool_docs), capacity, 2 * pool_documents
            )
            for records in batched(
                _assign_sequence_offsets(sequences, first_id=pool_id << 32), 1000
            ):
                yield pa.RecordBatch.from_pylist(records, _CHUNK_SCHEMA)

    n_pools = max(math.ceil(docs.count() / pool_documents), 1)
    texts = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    pooled = texts.withColumn("pool", F.pmod(F.xxhash64("doc_id", "text"), n_pools))
    partitioned = pooled.repartitionById(
        min(n_pools, _MAX_TASKS), F.col("pool").cast("int")
    )
    sorted_docs = partitioned.sortWithinPartitions("pool", "doc_id", "text")
    return sorted_docs.mapInArrow(pack_pools, from_arrow_schema(_CHUNK_SCHEMA))


def best_two_fit(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Yield bins of indices into `lengths`. Each length must be between 1 and `capacity`.

    A bin is filled greedily with the longest item that fits. Its shortest item is then swapped for
    the pair of unpacked items that best fills the resulting space, if that leaves less unused.
    """
    unpacked = _UnpackedItems(lengths)
    while unpacked.lengths:
        bin_items, free_space = [], capacity
        while length := unpacked.longest(free_space):
            bin_items.append(unpacked.take(length))
            free_space -= length
        shortest = lengths[bin_items[-1]]
        pair = unpacked.best_pair(free_space + shortest) if free_space else ()
        if sum(pair) > shortest:
            unpacked.put(bin_items.pop(), shortest)
            bin_items.extend(map(unpacked.take, pair))
        yield bin_items


class _UnpackedItems:
    """Items not yet packed, indexed by length."""

    def __init__(self, lengths: Sequence[int]) -> None:
        self.lengths: list[int] = []
        self._items = defaultdict(list)
        for item, length in enumerate(lengths):
            self.put(item, length)

    def put(self, item: int, length: int) -> None:
        if not self._items[length]:
            insort(self.lengths, length)
        self._items[length].append(item)

    def take(self, length: int) -> int:
        if len(self._items[length]) == 1:
            del self.lengths[bisect_right(self.lengths, length) - 1]
        return self._items[length].pop()

    def longest(self, free_space: int) -> int | None:
        n_fitting = bisect_right(self.lengths, free_space)
        return self.lengths[n_fitting - 1] if n_fitting else None

    def best_pair(self, free_space: int) -> tuple[int, ...]:
        """Return the best-fitting length pair. Ties go to the most balanced, to save short items."""
        best = ()
        for short in reversed(
            self.lengths[: bisect_right(self.lengths, free_space // 2)]
        ):
            long = self.longest(free_space - short)
            if long + short > sum(best) and (
                long > short or len(self._items[short]) > 1
            ):
                best = (long, short)
                if long + short == free_space:
                    break
        return best


def _encode_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[tuple]:
    encoder = None
    for batch in filter(len, batches):
        encoder = encoder or Encoder(vocabulary)
        for sub_batch in parts(batch):
            docs = sub_batch.to_pydict()
            yield from zip(docs["pool"], docs["doc_id"], encoder.encode(docs["text"]))


def _pack_sequences(
    docs: Iterable[tuple[int, np.ndarray]], capacity: int, max_buffered: int
) -> Iterator[list[dict]]:
    """Emit each full chunk immediately as its own sequence; buffer and bin-pack the remainders."""

    def pack_chunks(chunks: list[dict]) -> Iterator[list[dict]]:
        for indices in best_two_fit([chunk["length"] for chunk in chunks], capacity):
            yield [chunks[i] for i in indices]

    remainders = []
    for doc_id, token_ids in docs:
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk_tokens = token_ids[start : start + capacity]
            chunk = {
                "doc_id": doc_id,
                "piece": chunk_index,
                "start": start,
                "length": len(chunk_tokens),
            }
            chunk["ids"] = chunk_tokens.tobytes()
            if len(chunk_tokens) == capacity:
                yield [chunk]
            else:
                remainders.append(chunk)
        if len(remainders) == max_buffered:
            yield from pack_chunks(remainders)
            remainders = []
    yield from pack_chunks(remainders)


def _assign_sequence_offsets(
    sequences: Iterable[list[dict]], first_id: int
) -> Iterator[dict]:
    for sequence_id, chunks in enumerate(sequences, first_id):
        offset = 0
        for chunk in chunks:
            yield chunk | {"sequence_id": sequence_id, "offset": offset}
            offset += chunk["length"]
