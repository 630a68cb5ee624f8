"""Loading tokenizers and detecting where their input can be safely split."""

from __future__ import annotations

import os
import re
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from starfit.llm.kernels.tokenizing import make_text_encoder, library_ids

# Trailing punctuation that tokenizers commonly split from the preceding word.
TRAILING_MARKS = b'!"#$%&)*,.:;?]'
# Covers every kind of boundary at which texts are split into words.
PROBE_TEXT = "It's  a\ttest.\n\nOf 12 cuts, \r\n é\u00a0 x\n"
PROBE_TEXT += "".join(f" end{chr(mark)}s of{chr(mark)}" for mark in TRAILING_MARKS)


def load_tokenizer(filename: str, folder: str | None = None) -> Tokenizer:
    """Load a tokenizer from a local folder (default ``TOKENIZER_DIR``), without truncation or padding.

    The tokenizer is serialized with the task closure, so executors need no copy of the file.
    """
    tokenizer = Tokenizer.from_file(
        str(Path(folder or os.environ["TOKENIZER_DIR"], filename))
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def detect_split_marks(tokenizer: Tokenizer) -> bytes | None:
    """Return the punctuation before which, like whitespace, splitting leaves token ids unchanged.

    Return None if tokenization depends on context across such splits and so needs whole texts.
    """
    added_tokens = list(tokenizer.get_added_tokens_decoder().values())
    if any(
        t.lstrip or t.rstrip or t.single_word or re.search(r"\s", t.content)
        for t in added_tokens
    ):
        return None
    marks = bytes(
        m for m in TRAILING_MARKS if not any(chr(m) in t.content for t in added_tokens)
    )
    split_encoding = make_text_encoder(partial(library_ids, tokenizer), marks)(
        pa.array([PROBE_TEXT])
    )
    return (
        marks
        if np.array_equal(split_encoding[0], library_ids(tokenizer, [PROBE_TEXT])[0])
        else None
    )
