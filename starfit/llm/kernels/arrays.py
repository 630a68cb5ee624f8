"""Helpers for converting ragged arrays between Arrow and NumPy, mostly zero-copy."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2**22


def iter_chunks(
    batches: Iterable[pa.Array], limit: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield string arrays in chunks of about ``limit`` bytes to bound task memory usage."""
    for values in batches:
        yield from (values[chunk] for chunk in slice_by_bytes(values, limit))


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], limit: int, size: Callable[[pa.RecordBatch], int]
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables, flushing once the total size reaches ``limit``."""
    buffered, total = [], 0
    for batch in batches:
        buffered.append(batch)
        if (total := total + size(batch)) >= limit:
            yield pa.Table.from_batches(buffered)
            buffered, total = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered)


def slice_by_bytes(values: pa.Array, limit: int = CHUNK_BYTES) -> list[slice]:
    """Return slices of about ``limit`` bytes each, without splitting any string."""
    return slice_by_size(pc.binary_length(values).fill_null(0).to_numpy(), limit)


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Return slices of consecutive items whose sizes sum to about ``limit``."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    ]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each group, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each item."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the rows of each group. Empty groups sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], axis=0)
    return sums


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray, dtype: pa.DataType) -> pa.Array:
    """Build a string or binary array from a byte buffer and offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(dtype, len(offsets) - 1, buffers)


def code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the Unicode code points of a string array and the offsets of each string."""
    text = raw_bytes(strings)[0].tobytes().decode()
    lengths = pc.utf8_length(strings).to_numpy()
    return np.frombuffer(text.encode("utf-32-le"), "<u4"), lengths_to_offsets(lengths)


def flatten(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a list array, treating nulls as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_token_array(ids: np.ndarray, offsets: np.ndarray, packed: bool) -> pa.Array:
    """Return each text's token ids as a list, or as little-endian uint32 bytes if ``packed``."""
    if packed:
        return from_bytes(ids.astype("<u4"), 4 * offsets, pa.binary())
    return to_list_array(ids.astype(np.int32), offsets)
