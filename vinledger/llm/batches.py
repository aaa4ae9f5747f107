"""Iterate over a task's Arrow batches in chunks small enough to convert to Python objects."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

_PART_BYTES = 4 << 20


def parts[T: (pa.Array, pa.RecordBatch)](data: T) -> Iterator[T]:
    """Yield consecutive slices of at most `_PART_BYTES`; an oversized row gets its own slice."""
    if data.nbytes <= _PART_BYTES or len(data) == 1:
        yield data
    else:
        for start, end in pairwise((0, len(data) // 2, len(data))):
            yield from parts(data.slice(start, end - start))


def values(array: pa.Array) -> Iterator:
    """Yield the elements of an Arrow array as Python objects."""
    for chunk in parts(array):
        yield from chunk.to_pylist()


def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield the rows of all batches as dicts."""
    for batch in batches:
        for chunk in parts(batch):
            yield from chunk.to_pylist()


def offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def unique_counts(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order, along with their counts."""
    sorted_values = np.sort(numbers)
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    (boundaries,) = is_boundary.nonzero()
    return sorted_values[boundaries[:-1]], boundaries[1:] - boundaries[:-1]
