"""Pack the tokens of consecutive documents into wavelet matrix shards, and query those shards."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from starfit.llm.kernels.arrays import (
    lengths_to_offsets,
    slice_by_bytes,
    to_list_array,
    to_token_array,
)
from starfit.llm.kernels.tokenizing import (
    make_text_encoder,
    library_ids,
    library_word_ids,
)
from starfit.llm.kernels.wavelet import WaveletMatrix

Batches = Iterator[pa.RecordBatch]


def build(
    batches: Batches,
    tokenizer: Tokenizer,
    marks: bytes | None,
    end_id: int,
    shard_tokens: int,
) -> Batches:
    """Tokenize a task's sorted documents and yield one row per shard.

    Documents are never split: a shard ends with the document that reaches ``shard_tokens``.
    """
    tokenize_fn = library_ids if marks is None else library_word_ids
    encode = make_text_encoder(partial(tokenize_fn, tokenizer), marks)
    doc_ids = pa.array([], pa.int64())
    ends = np.zeros(0, np.int64)
    tokens = np.zeros(0, np.int32)
    partition_id = offset = 0
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"], 2**23):
            ids, offsets = encode(batch["text"][chunk])
            partition_id = batch["part"][0].as_py()
            doc_ids = pa.concat_arrays([doc_ids, batch["doc_id"][chunk]])
            ends = np.concatenate(
                [ends, len(tokens) + lengths_to_offsets(np.diff(offsets) + 1)[1:]]
            )
            tokens = np.concatenate([tokens, np.insert(ids, offsets[1:], end_id)])
            while len(tokens) >= shard_tokens:
                n_docs = np.searchsorted(ends, shard_tokens) + 1
                size = int(ends[n_docs - 1])
                yield _build_shard(
                    partition_id, offset, doc_ids[:n_docs], ends[:n_docs], tokens[:size]
                )
                doc_ids = doc_ids[n_docs:]
                ends = ends[n_docs:] - size
                tokens = tokens[size:]
                offset += size
    if len(tokens):
        yield _build_shard(partition_id, offset, doc_ids, ends, tokens)


def _build_shard(
    partition_id: int,
    offset: int,
    doc_ids: pa.Array,
    ends: np.ndarray,
    tokens: np.ndarray,
) -> pa.RecordBatch:
    matrix = WaveletMatrix.of(tokens)
    list_offsets = np.array([0, len(ends)])
    matrix_cols = {
        "planes": [matrix.planes.tobytes()],
        "ranks": [matrix.ranks.tobytes()],
    }
    position_cols = {
        "part": [partition_id],
        "offset": [offset],
        "n_tokens": [len(tokens)],
    }
    doc_cols = {
        "doc_ids": to_list_array(doc_ids, list_offsets),
        "ends": to_list_array(ends, list_offsets),
    }
    return pa.record_batch({**position_cols, **doc_cols, **matrix_cols})


def _deserialize_shards(
    batches: Batches,
) -> Iterator[tuple[WaveletMatrix, dict[str, pa.Scalar]]]:
    for batch in batches:
        for row in range(len(batch)):
            shard = {name: batch[name][row] for name in batch.schema.names}
            buffers = shard["planes"].as_buffer(), shard["ranks"].as_buffer()
            yield WaveletMatrix.from_buffers(shard["n_tokens"].as_py(), *buffers), shard


def documents(batches: Batches, packed: bool) -> Batches:
    """Yield each document's position in the corpus and its token ids."""
    for matrix, shard in _deserialize_shards(batches):
        offsets = np.append(0, shard["ends"].values)
        position_cols = {
            "start": shard["start"].as_py() + offsets[:-1],
            "n_tokens": np.diff(offsets),
        }
        ids = to_token_array(matrix.tokens(), offsets, packed)
        yield pa.record_batch(
            {"doc_id": shard["doc_ids"].values, **position_cols, "token_ids": ids}
        )


def counts(batches: Batches, tokens: Sequence[int]) -> Batches:
    """Count the occurrences of each of the given tokens in each shard."""
    for matrix, _ in _deserialize_shards(batches):
        token_counts = np.array([matrix.count(token) for token in tokens], np.int64)
        yield pa.record_batch(
            {"token_id": np.array(tokens, np.int64), "n": token_counts}
        )


def occurrences(batches: Batches, token: int) -> Batches:
    """Yield the corpus position, document and in-document offset of each occurrence of a token."""
    for matrix, shard in _deserialize_shards(batches):
        positions = matrix.occurrences(token)
        offsets = np.append(0, shard["ends"].values)
        doc_idx = np.searchsorted(offsets, positions, "right") - 1
        doc_ids = shard["doc_ids"].values.take(doc_idx)
        doc_cols = {"doc_id": doc_ids, "offset": positions - offsets[doc_idx]}
        yield pa.record_batch(
            {"position": shard["start"].as_py() + positions, **doc_cols}
        )


def tokens_at(batches: Batches, positions: np.ndarray) -> Batches:
    """Yield the token at each of the given corpus positions."""
    for matrix, shard in _deserialize_shards(batches):
        start = shard["start"].as_py()
        shard_positions = positions[
            (positions >= start) & (positions < start + matrix.length)
        ]
        yield pa.record_batch(
            {
                "position": shard_positions,
                "token_id": matrix.access(shard_positions - start),
            }
        )
