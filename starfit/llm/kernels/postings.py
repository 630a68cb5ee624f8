"""Build size-bounded inverted index segments, and decode their postings with BM25 impacts."""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starfit.kernels.batches import Batches
from starfit.llm.kernels.arrays import (
    from_bytes,
    coalesce_batches,
    offsets_to_group_ids,
    raw_bytes,
)

# A term is a run of ASCII letters, ASCII digits and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Lowercases bytes that can be part of a term, and maps all other bytes to a space.
CASE_FOLD_TABLE = bytes(
    b if re.match(TERM_PATTERN, chr(b)) else ord(" ") for b in bytes(range(256)).lower()
)
DOC_INDEX_BITS = 16
DOC_INDEX_DTYPE = np.dtype("<u2")
# Sentinel term for the row that lists a segment's documents. It cannot occur in any text.
DOCUMENTS_TERM = ""


class BM25Scorer(NamedTuple):
    """BM25 in integer arithmetic, so that scores do not depend on summation order."""

    n_docs: int
    n_terms: int
    length_percent: int = 90
    saturation_tenths: int = 8

    def norms(self, lengths: np.ndarray) -> np.ndarray:
        """Return document lengths as a percentage of the mean length, shrunk towards 100."""
        relative = (
            lengths.astype(object) * (self.length_percent * self.n_docs) // self.n_terms
        )
        return 100 - self.length_percent + relative.astype(np.int64)

    def saturated(self, counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the saturated term frequencies, in millionths of the term's weight."""
        return 10**9 * counts // (1000 * counts + self.saturation_tenths * norms)


def invert(batches: Batches, segment_bytes: int) -> Batches:
    """Yield each segment's document list row, and a row per term with each occurrence's document."""
    tables = coalesce_batches(batches, segment_bytes, lambda batch: batch.nbytes)
    max_docs = 2**DOC_INDEX_BITS
    segments = (
        table[start : start + max_docs]
        for table in tables
        for start in range(0, len(table), max_docs)
    )
    for index, docs in enumerate(segments):
        yield from _build_postings(docs, docs["part"][0].as_py() << 32 | index)


def _build_postings(docs: pa.Table, segment_id: int) -> Batches:
    data, byte_offsets = raw_bytes(docs["text"].combine_chunks())
    folded = np.frombuffer(data.tobytes().translate(CASE_FOLD_TABLE), np.uint8)
    tokens = pc.ascii_split_whitespace(from_bytes(folded, byte_offsets, pa.string()))
    encoded = tokens.flatten().dictionary_encode()
    is_term = pc.binary_length(encoded.dictionary).to_numpy() > 0
    codes = encoded.indices.to_numpy()
    keys = (
        codes.astype(np.int64) << DOC_INDEX_BITS
        | tokens.value_parent_indices().to_numpy()
    )
    keys = np.sort(keys[is_term[codes]])
    if not len(keys):
        return
    doc_idx = keys.astype(DOC_INDEX_DTYPE)
    starts = np.flatnonzero(np.diff(keys >> DOC_INDEX_BITS, prepend=-1))
    lengths = np.bincount(doc_idx, minlength=len(docs))
    postings = {
        "term": encoded.dictionary.filter(is_term),
        "n_docs": np.add.reduceat(np.diff(keys, prepend=-1) != 0, starts),
        "places": from_bytes(
            doc_idx,
            DOC_INDEX_DTYPE.itemsize * np.append(starts, len(keys)),
            pa.binary(),
        ),
    }
    docs_row = {
        "term": DOCUMENTS_TERM,
        "n_docs": np.count_nonzero(lengths),
        "n_terms": len(keys),
    }
    docs_row |= {"doc_ids": docs["doc_id"].to_numpy(), "lengths": lengths}
    tables = [pa.table(postings), pa.Table.from_pylist([docs_row])]
    table = pa.concat_tables(tables, promote_options="default")
    yield from table.add_column(
        0, "segment", pa.repeat(segment_id, len(table))
    ).to_batches(2**15)


@dataclass(frozen=True)
class Segment:
    """Concatenated posting lists with weighted impacts, indexed by term code."""

    doc_ids: np.ndarray
    offsets: np.ndarray
    places: np.ndarray
    impacts: np.ndarray
    maxima: np.ndarray

    @classmethod
    def of(
        cls,
        rows: pa.RecordBatch,
        terms: pa.Array,
        weights: np.ndarray,
        scoring: BM25Scorer,
    ) -> Segment:
        """Decode the postings for ``terms`` from a segment's rows. Missing terms get empty lists."""
        docs_row = rows.filter(pc.equal(rows["term"], DOCUMENTS_TERM))
        doc_ids, lengths = (
            docs_row[name].flatten().to_numpy() for name in ("doc_ids", "lengths")
        )
        data, byte_offsets = raw_bytes(
            rows["places"].take(pc.index_in(terms, rows["term"]))
        )
        keys = offsets_to_group_ids(
            byte_offsets // DOC_INDEX_DTYPE.itemsize
        ) << DOC_INDEX_BITS | data.view(DOC_INDEX_DTYPE)
        run_starts = np.flatnonzero(np.diff(keys, prepend=-1))
        term_idx, doc_idx = np.divmod(keys[run_starts], 2**DOC_INDEX_BITS)
        counts = np.diff(run_starts, append=len(keys))
        impacts = weights[term_idx] * scoring.saturated(
            counts, scoring.norms(lengths)[doc_idx]
        )
        maxima = np.zeros(len(terms), np.int64)
        np.maximum.at(maxima, term_idx, impacts)
        return cls(
            doc_ids,
            term_idx.searchsorted(np.arange(len(terms) + 1)),
            doc_idx,
            impacts,
            maxima,
        )

    def postings(self, term: int) -> slice:
        """Return the slice of ``places`` and ``impacts`` that holds a term's posting list."""
        return slice(self.offsets[term], self.offsets[term + 1])

    def look_up(self, term: int, doc_idx: np.ndarray) -> np.ndarray:
        """Binary search a term's postings for its impact on each document, or 0 if absent."""
        span = self.postings(term)
        if span.start == span.stop:
            return np.zeros_like(doc_idx)
        posting_idx = span.start + self.places[span.start : span.stop - 1].searchsorted(
            doc_idx
        )
        return self.impacts[posting_idx] * (self.places[posting_idx] == doc_idx)
