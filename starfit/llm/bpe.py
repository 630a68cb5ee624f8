"""Byte-pair encoding (BPE) and decoding using a tokenization automaton.

A tokenizer's merges are compiled once into transition tables of a few megabytes. Tasks pre-tokenize
texts with the tokenizer's own rules, then look up the unique automaton path for each word.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit
from tokenizers import Tokenizer

from starfit.llm.documents import apply_arrow_kernel
from starfit.llm.kernels.automaton import TransitionTable, Merge, ReverseTokenTrie
from starfit.llm.kernels.tokenizing import Decoder, Encoder, round_trip
from starfit.llm.vocabulary import detect_split_marks

UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
ID_TYPES = {False: "ARRAY<INT>", True: "BINARY"}
# Byte-level vocabularies map printable bytes to themselves and the rest, in order, to U+0100 and up.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
CODE_POINT_TO_BYTE = {byte: byte for byte in PRINTABLE_BYTES}
CODE_POINT_TO_BYTE |= dict(
    enumerate(sorted(set(range(256)).difference(PRINTABLE_BYTES)), 0x100)
)


@dataclass(frozen=True)
class BytePairCodec:
    """BPE column functions whose output matches the tokenizers library.

    They never shuffle or read other columns, so duplicate rows get identical results, column names
    cannot collide, and empty input produces empty output.
    """

    encoder: Encoder
    decoder: Decoder

    @classmethod
    def compile(cls, tokenizer: Tokenizer) -> BytePairCodec:
        """Compile a byte-level BPE tokenizer; any other kind raises ``ValueError``."""
        config = json.loads(tokenizer.to_str())
        _check_supported(config)
        model = config["model"]
        n_tokens = max(tokenizer.get_vocab().values()) + 1
        merges = _parse_merges(model)
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        alphabet = [
            chr(code_point) for code_point in range(max(CODE_POINT_TO_BYTE) + 1)
        ]
        symbol_ids = [
            [model["vocab"].get(character + suffix, -1) for character in alphabet]
            + [*added_tokens.values()]
            for suffix in ("", model["end_of_word_suffix"] or "")
        ]
        encoder = Encoder(
            tokenizer.normalizer,
            tokenizer.pre_tokenizer,
            {
                content: chr(code_point)
                for code_point, content in enumerate(added_tokens, len(alphabet))
            },
            detect_split_marks(tokenizer),
            np.array(symbol_ids),
            TransitionTable.of(merges, n_tokens),
            ReverseTokenTrie.of(merges, n_tokens),
        )
        tokens = [tokenizer.id_to_token(token_id) or "" for token_id in range(n_tokens)]
        if config["decoder"] is None:
            return cls(encoder, Decoder(pa.array(tokens, pa.binary()), b" "))
        return cls(
            encoder, Decoder(pa.array(map(_token_to_bytes, tokens), pa.binary()), b"")
        )

    def encode(self, text: Column | str, packed: bool = False) -> Column:
        """Encode the full text to token ids, treating null as empty and adding no special tokens.

        Returns an array, or with ``packed`` a binary of little-endian unsigned 32-bit integers.
        """
        kernel = partial(self.encoder.encode, packed=packed)
        return apply_arrow_kernel(kernel, ID_TYPES[packed], coalesce(text, lit("")))

    def decode(self, ids: Column | str) -> Column:
        """Decode array or packed token ids, treating null as empty and keeping special tokens."""
        return apply_arrow_kernel(self.decoder.decode, "STRING", ids)

    def round_trip(self, text: Column | str, packed: bool = False) -> Column:
        """Encode and decode in a single worker, returning a struct of ``ids`` and ``decoded``."""
        kernel = partial(
            round_trip, encoder=self.encoder, decoder=self.decoder, packed=packed
        )
        schema = f"ids {ID_TYPES[packed]}, decoded STRING"
        return apply_arrow_kernel(kernel, schema, coalesce(text, lit("")))


def _check_supported(config: dict[str, Any]) -> None:
    model = config["model"]
    if model["type"] != "BPE" or '"ByteLevel"' not in json.dumps(
        config["pre_tokenizer"]
    ):
        raise ValueError("the tokenizer is not a byte-level BPE")
    unsupported = [option for option in UNSUPPORTED_OPTIONS if model.get(option)]
    for option in ("lstrip", "rstrip", "single_word", "normalized"):
        unsupported += [
            f"{option} tokens" for token in config["added_tokens"] if token[option]
        ][:1]
    if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"the {config['decoder']['type']} decoder")
    if unsupported:
        raise ValueError(f"the automaton does not support {', '.join(unsupported)}")


def _parse_merges(model: dict[str, Any]) -> list[Merge]:
    vocab = model["vocab"]
    merges = [
        (vocab[left], vocab[right], vocab[left + right])
        for left, right in model["merges"]
    ]
    merge_ranks = {merged: rank for rank, (_, _, merged) in enumerate(merges)}
    for rank, (left, right, merged) in enumerate(merges):
        if (
            not max(merge_ranks.get(left, -1), merge_ranks.get(right, -1))
            < rank
            == merge_ranks[merged]
        ):
            raise ValueError(
                "each token must be made by one merge, from earlier tokens"
            )
    return merges


def _token_to_bytes(label: str) -> bytes:
    if all(ord(character) in CODE_POINT_TO_BYTE for character in label):
        return label.translate(CODE_POINT_TO_BYTE).encode("latin-1")
    return label.encode()
