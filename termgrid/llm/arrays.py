"""Small Arrow and NumPy helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the final end index."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the start index of its run of equal values."""
    bounds = run_bounds(values)
    return np.repeat(bounds[:-1], np.diff(bounds))


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes, excluding each slice's last item, sum to less than ``target_size``."""
    for start, end in pairwise(
        run_bounds(sizes_to_offsets(sizes)[:-1] // target_size).tolist()
    ):
        yield slice(start, end)


def byte_lengths(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds roughly ``target_bytes`` of data in ``column``."""
    for batch in batches:
        for row_slice in slice_by_size(byte_lengths(batch[column]), target_bytes):
            yield batch[row_slice]


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one element per slice of ``values`` between consecutive offsets."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(array: pa.Array | pa.ChunkedArray, dtype: str) -> np.ndarray:
    """Decode a binary array into a flat NumPy array of ``dtype``."""
    if isinstance(array, pa.ChunkedArray):
        return np.concatenate(
            [np.zeros(0, dtype), *(from_binary(chunk, dtype) for chunk in array.chunks)]
        )
    if not len(array):
        return np.zeros(0, dtype)
    array = array.cast(pa.large_binary())
    _, offsets, data = array.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [array.offset, array.offset + len(array)]
    ]
    return np.frombuffer(data[start:end], dtype)


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array with one list per slice of ``values`` between consecutive offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert equal-length lists to a float64 matrix with one row per list."""
    return np.asarray(pc.list_flatten(lists), np.float64).reshape(-1, width)


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split texts on ASCII whitespace, returning per-text word counts and a flat array of all words."""
    trimmed = pc.ascii_trim_whitespace(texts.cast(pa.string()))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return (
        pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64),
        word_lists.flatten(),
    )
