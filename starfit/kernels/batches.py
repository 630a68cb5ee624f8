"""Helpers for iterating over and building Arrow record batches inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa

Batches = Iterator[pa.RecordBatch]


def to_record_batches(
    rows: Iterable[tuple], size: int, **column_types: pa.DataType
) -> Batches:
    """Convert rows to record batches of at most ``size`` rows."""
    for chunk in batched(rows, size):
        yield pa.record_batch(list(zip(*chunk)), schema=pa.schema(column_types))


def groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Batches]]:
    """Group consecutive rows by a numeric ``key``. Groups are streamed, so they can be any size."""

    def iter_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in filter(len, batches):
            keys = batch[key].to_numpy(zero_copy_only=False)
            offsets = [0, *np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)]
            yield from (
                (keys[start].item(), batch[start:end])
                for start, end in pairwise(offsets)
            )

    for key_value, group in groupby(iter_slices(), itemgetter(0)):
        yield key_value, map(itemgetter(1), group)
