"""Turning batches of texts into token ids and back, by automaton or with the tokenizers library."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import PreTokenizer

from starfit.llm.kernels.arrays import (
    iter_chunks,
    code_points,
    flatten,
    lengths_to_offsets,
    ranges,
    raw_bytes,
    slice_by_size,
    to_list_array,
    to_struct_array,
    to_token_array,
)
from starfit.llm.kernels.automaton import (
    TransitionTable,
    ReverseTokenTrie,
    find_accepted_paths,
)
from starfit.llm.kernels.words import WordCache, EncodedWords

Ids = tuple[np.ndarray, np.ndarray]
WORDS_PER_ENCODE_CALL = 256
# A word that texts hardly ever have, to stand between words that are encoded in one string.
WORD_SEPARATOR = " \x01 "
DECODED_PER_CHUNK = 2**18


def make_text_encoder(
    encode_words: Callable[[list[str]], Ids], marks: bytes | None
) -> Callable[[pa.Array], Ids]:
    """An encoder of whole texts that encodes each distinct word once, if ``marks`` allow cuts."""
    cache = WordCache(encode_words)

    def encode(texts: pa.Array) -> Ids:
        if marks is None:
            return encode_words(texts.to_pylist())
        return cache.encode(EncodedWords.of(texts, marks))

    return encode


def library_ids(tokenizer: Tokenizer, words: list[str]) -> Ids:
    """The ids that the tokenizers library gives each string, and their offsets."""
    # A task has one core, and the library's own threads would only compete for it.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    ids, lengths = [], []
    for some in batched(words, WORDS_PER_ENCODE_CALL):
        encodings = tokenizer.encode_batch_fast(some, add_special_tokens=False)
        ids.extend(chain.from_iterable(encoding.ids for encoding in encodings))
        lengths.extend(map(len, encodings))
    return np.array(ids, np.int32), lengths_to_offsets(lengths)


def library_word_ids(tokenizer: Tokenizer, words: list[str]) -> Ids:
    """``library_ids`` for single words, without the library's cost per string.

    If the tokenizer drops white space, many words share a string and the ids are cut at dividers.
    """
    divider, offsets = library_ids(tokenizer, [" ", WORD_SEPARATOR])
    if offsets.tolist() == [0, 0, 1]:
        strings = [
            WORD_SEPARATOR.join([*some, ""])
            for some in batched(words, WORDS_PER_ENCODE_CALL)
        ]
        ids, _ = library_ids(tokenizer, strings)
        ends = np.flatnonzero(ids == divider)
        if len(ends) == len(words):
            return np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
    return library_ids(tokenizer, words)


@dataclass(frozen=True)
class Encoder:
    """A tokenizer's rules for splitting text, and the automaton that its merges compile to.

    ``symbols`` has the token of each code point, inside a piece and at its end; -1 if there is
    none. Each special token is spelled by one character beyond the alphabet, its entry in
    ``specials``.
    """

    normalizer: Normalizer | None
    pre_tokenizer: PreTokenizer
    specials: Mapping[str, str]
    marks: bytes | None
    symbols: np.ndarray
    arcs: TransitionTable
    spellings: ReverseTokenTrie

    def encode(self, batches: Iterator[pa.Array], packed: bool) -> Iterator[pa.Array]:
        """The ids of each text."""
        encode = make_text_encoder(self.encode_words, self.marks)
        for texts in iter_chunks(batches, 2**21):
            yield to_token_array(*encode(texts), packed)

    def encode_words(self, words: list[str]) -> Ids:
        """The ids of each string, and their offsets."""
        pieces, ends = self._pieces(words)
        coded = pa.array(pieces, pa.string()).dictionary_encode()
        points, offsets = code_points(coded.dictionary)
        is_last = np.zeros(len(points), np.intp)
        is_last[offsets[1:] - 1] = 1
        symbols = self.symbols[is_last, points]
        offsets = lengths_to_offsets(symbols >= 0)[offsets]
        ids, offsets = find_accepted_paths(
            self.arcs, self.spellings, symbols[symbols >= 0], offsets
        )
        codes = coded.indices.to_numpy()
        lengths = np.diff(offsets)[codes]
        return ids[ranges(offsets[codes], lengths)], lengths_to_offsets(lengths)[ends]

    def _pieces(self, words: list[str]) -> tuple[list[str], list[int]]:
        longest_first = sorted(self.specials, key=len, reverse=True)
        special = re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")
        normalize = (
            self.normalizer.normalize_str if self.normalizer is not None else str
        )
        split = self.pre_tokenizer.pre_tokenize_str
        pieces = []
        ends = [0]
        for word in words:
            for part in special.split(word):
                if part in self.specials:
                    pieces.append(self.specials[part])
                elif part:
                    pieces += [piece for piece, _ in split(normalize(part))]
            ends.append(len(pieces))
        return pieces, ends


@dataclass(frozen=True)
class Decoder:
    """The bytes that label each token's arcs, and what is emitted between two labels."""

    labels: pa.Array
    separator: bytes

    def decode(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """The text of each list or packed string of ids; unknown ids are skipped."""
        for column in batches:
            if pa.types.is_nested(column.type):
                ids, offsets = flatten(column)
            else:
                data, offsets = raw_bytes(column)
                ids, offsets = data.view("<u4"), offsets // 4
            for part in slice_by_size(np.diff(offsets), DECODED_PER_CHUNK):
                own = offsets[part.start : part.stop + 1]
                yield self._emit(ids[own[0] : own[-1]], own - own[0])

    def _emit(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        known = np.flatnonzero((ids >= 0) & (ids < len(self.labels)))
        labels = self.labels.take(ids[known].astype(np.int32))
        texts = pc.binary_join(
            to_list_array(labels, np.searchsorted(known, offsets)), self.separator
        )
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )


def round_trip(
    batches: Iterator[pa.Array], encoder: Encoder, decoder: Decoder, packed: bool
) -> Iterator[pa.Array]:
    """Each text's ``ids``, and the text that they are ``decoded`` to."""
    for ids in encoder.encode(batches, packed):
        yield to_struct_array(
            ids=ids, decoded=pa.concat_arrays(list(decoder.decode([ids])))
        )
