"""Task-local contraction of linked lists, and streaming hashing of long lists."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starfit.kernels.batches import Batches, to_record_batches
from starfit.llm.kernels.arrays import coalesce_batches

ITEMS_PER_CHUNK = 2**19
DIGESTS_PER_BATCH = 10_000


def contract(batches: Batches, weights: Sequence[str]) -> Batches:
    """Yield each ``item`` with its local sublist's ``head`` and exclusive prefix sums of weights.

    Head rows also hold the sublist's totals, as ``all_<weight>``, and the ``next`` item after it.
    """
    for table in coalesce_batches(batches, ITEMS_PER_CHUNK, len):
        items = table["item"].combine_chunks()
        next_items = table["next"].combine_chunks()
        item_weights = np.column_stack([table[name].to_numpy() for name in weights])
        successors = pc.index_in(next_items, items).fill_null(-1).to_numpy()
        non_tails = np.flatnonzero(successors >= 0)
        tails = np.flatnonzero(successors < 0)
        heads = np.arange(len(items))
        prefix_sums = np.zeros_like(item_weights)
        heads[successors[non_tails]], prefix_sums[successors[non_tails]] = (
            non_tails,
            item_weights[non_tails],
        )
        for _ in range(len(items).bit_length()):
            prefix_sums = prefix_sums + prefix_sums[heads]
            heads = heads[heads]

        totals, ends = np.zeros_like(item_weights), np.full(len(items), -1)
        totals[heads[tails]], ends[heads[tails]] = (
            prefix_sums[tails] + item_weights[tails],
            tails,
        )
        if (ends[heads] < 0).any():
            raise ValueError("the links form a cycle")
        columns = {
            "item": items,
            "head": items.take(heads),
            **dict(zip(weights, prefix_sums.T.copy())),
        }
        columns |= {
            f"all_{name}": total for name, total in zip(weights, totals.T.copy())
        }
        yield pa.record_batch(
            {**columns, "next": next_items.take(pa.array(ends, mask=ends < 0))}
        )


def digest_joined(batches: Batches) -> Batches:
    """Return the SHA-256 of each ``node``'s comma-joined ``piece`` values. Rows must be sorted."""

    def iter_digests() -> Iterator[tuple[int, str]]:
        rows = (
            row
            for b in batches
            for row in zip(b["node"].to_pylist(), b["piece"].to_pylist())
        )
        for node, pieces in groupby(rows, itemgetter(0)):
            digest = hashlib.sha256(next(pieces)[1].encode())
            for _, piece in pieces:
                digest.update(f",{piece}".encode())
            yield node, digest.hexdigest()

    return to_record_batches(
        iter_digests(), DIGESTS_PER_BATCH, node=pa.int64(), digest=pa.string()
    )
