"""MaxScore retrieval with term-pair upper bounds, for a query block over a stream of segments.

Within a task, the query rows come first, followed by the index rows sorted by segment. A query's
terms are sorted by ascending weight, and its pairs are the adjacent terms in that order.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starfit.kernels.batches import Batches, to_record_batches, groups
from starfit.llm.kernels.arrays import flatten, ranges
from starfit.llm.kernels.postings import DOC_INDEX_DTYPE, BM25Scorer, Segment

# Sentinel joint maximum for a term pair that has no precomputed posting list.
UNKNOWN = 2**62
ROWS_PER_BATCH = 2048

Segments = Iterator[tuple[int, pa.RecordBatch, Segment]]


@dataclass(frozen=True)
class QueryBlock:
    """Query rows, their distinct ``terms`` and ``weights``, and each query's term ``codes``."""

    rows: pa.RecordBatch
    terms: pa.Array
    weights: np.ndarray
    codes: list[np.ndarray]

    @classmethod
    def of(cls, rows: pa.RecordBatch) -> QueryBlock:
        """Build a block from rows with ``terms`` and ``weights`` columns."""
        encoded = rows["terms"].flatten().dictionary_encode()
        codes, (flat_weights, offsets) = encoded.indices.to_numpy(), flatten(
            rows["weights"]
        )
        weights = np.zeros(len(encoded.dictionary), np.int64)
        weights[codes] = flat_weights
        return cls(rows, encoded.dictionary, weights, np.split(codes, offsets[1:-1]))


def in_segments(
    batches: Batches,
    work: Callable[[QueryBlock, Segments], Batches],
    scoring: BM25Scorer,
) -> Batches:
    """Call ``work`` with each task's query block and an iterator of lazily decoded segments."""
    for _, rows in groups(batches, "task"):
        parts = (
            (segment_id, pa.concat_batches(list(group)))
            for segment_id, group in groups(rows, "segment")
        )
        block = QueryBlock.of(next(parts)[1])
        decoded = (
            (
                segment_id,
                segment_rows,
                Segment.of(segment_rows, block.terms, block.weights, scoring),
            )
            for segment_id, segment_rows in parts
        )
        yield from work(block, decoded)


def intersect(block: QueryBlock, segments: Segments) -> Batches:
    """Return each two-term query's posting intersection, best first, and its ``joint`` maximum."""

    def iter_pair_postings() -> Iterator[tuple]:
        names = block.rows["pairs"].flatten().to_pylist()
        for segment_id, _, segment in segments:
            for name, (common, rare) in zip(names, block.codes):
                if segment.maxima[common] and segment.maxima[rare]:
                    doc_idx, joint_scores = _intersect_postings(segment, rare, common)
                    yield segment_id, name, doc_idx.astype(
                        DOC_INDEX_DTYPE
                    ).tobytes(), joint_scores.max(initial=0)

    types = {
        "segment": pa.int64(),
        "term": pa.string(),
        "places": pa.binary(),
        "joint": pa.int64(),
    }
    return to_record_batches(iter_pair_postings(), ROWS_PER_BATCH, **types)


def rank(block: QueryBlock, segments: Segments, k: int) -> Batches:
    """Yield each query's top ``k`` documents, carrying the score threshold across segments."""
    top_k = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(block.codes)
    pair_offsets = block.rows["pairs"].offsets.to_numpy()
    for _, rows, segment in segments:
        pair_rows = pc.index_in(block.rows["pairs"].values, rows["term"])
        joint_maxima = rows["joint"].take(pair_rows).fill_null(UNKNOWN).to_numpy()
        for query, (start, end) in enumerate(pairwise(pair_offsets)):
            terms, (ids, scores) = block.codes[query], top_k[query]
            if len(scores) == k:
                threshold = scores[-1]
            else:
                threshold = _initial_threshold(
                    segment, terms, rows["places"].take(pair_rows[start:end]), k
                )
            bounds = prefix_upper_bounds(
                segment.maxima[terms].tolist(), joint_maxima[start:end].tolist()
            )
            doc_idx, new_scores = find_docs_above_threshold(
                segment, terms, bounds, threshold
            )
            ids = np.append(ids, segment.doc_ids[doc_idx])
            scores = np.append(scores, new_scores)
            top_idx = np.lexsort((ids, -scores))[:k]
            top_k[query] = ids[top_idx], scores[top_idx]
    ids, scores = map(np.concatenate, zip(*top_k))
    item_ids = (
        block.rows["item_id"].to_numpy().repeat([len(doc_ids) for doc_ids, _ in top_k])
    )
    yield pa.record_batch({"item_id": item_ids, "doc_id": ids, "score": scores})


def prefix_upper_bounds(
    maxima: Sequence[int], joint_maxima: Sequence[int]
) -> list[int]:
    """Return upper bounds on a document's score from the first 0, 1, 2, ... terms of a query.

    A pair contributes at most one term's maximum or the joint maximum, which is often far below the
    sum of both maxima. Each bound uses the tightest split of the terms into pairs and single terms.
    """
    bounds = [0, *maxima[:1]]
    for (prev_max, term_max), joint_max in zip(
        pairwise(maxima), joint_maxima, strict=True
    ):
        bounds.append(
            min(bounds[-1] + term_max, bounds[-2] + max(prev_max, term_max, joint_max))
        )
    return bounds


def find_docs_above_threshold(
    segment: Segment, terms: np.ndarray, bounds: Sequence[int], threshold: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and scores of all documents scoring at least ``threshold`` (must be > 0).

    Leading terms that together cannot reach the threshold are non-essential and generate no
    candidates. Their posting lists, which are the long ones, are only probed for documents that can
    still reach the threshold.
    """
    n_skipped = bisect_left(bounds, threshold) - 1
    starts, ends = (segment.offsets[terms[n_skipped:] + shift] for shift in (0, 1))
    posting_idx = ranges(starts, ends - starts)
    scores = np.zeros(len(segment.doc_ids), np.int64)
    np.add.at(scores, segment.places[posting_idx], segment.impacts[posting_idx])
    doc_idx = np.flatnonzero(scores >= threshold - bounds[n_skipped])
    scores = scores[doc_idx]
    while n_skipped and len(doc_idx):
        n_skipped -= 1
        scores += segment.look_up(terms[n_skipped], doc_idx)
        is_candidate = scores >= threshold - bounds[n_skipped]
        doc_idx = doc_idx[is_candidate]
        scores = scores[is_candidate]
    return doc_idx, scores


def _intersect_postings(
    segment: Segment, rare: int, common: int
) -> tuple[np.ndarray, np.ndarray]:
    doc_idx, impacts = (
        x[segment.postings(rare)] for x in (segment.places, segment.impacts)
    )
    common_impacts = segment.look_up(common, doc_idx)
    joint_scores = (impacts + common_impacts)[common_impacts > 0]
    return (
        doc_idx[common_impacts > 0][np.argsort(-joint_scores, kind="stable")],
        joint_scores,
    )


def _initial_threshold(
    segment: Segment, terms: np.ndarray, pair_postings: pa.Array, k: int
) -> int:
    """Return the ``k``-th best score among each pair's top documents, or 1 if there are too few."""
    top_postings = pc.binary_slice(
        pair_postings.drop_null(), 0, k * DOC_INDEX_DTYPE.itemsize
    ).to_pylist()
    doc_idx = np.unique(np.frombuffer(b"".join(top_postings), DOC_INDEX_DTYPE)).astype(
        np.int64
    )
    if len(doc_idx) < k:
        return 1
    return np.sort(sum(segment.look_up(term, doc_idx) for term in terms))[-k]
