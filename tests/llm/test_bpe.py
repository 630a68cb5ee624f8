import json
import random
from functools import cache
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from starfit.llm.bpe import BytePairCodec
from starfit.llm.kernels import words
from starfit.llm.kernels.arrays import lengths_to_offsets
from starfit.llm.kernels.automaton import (
    TransitionTable,
    ReverseTokenTrie,
    find_accepted_paths,
)
from starfit.llm.vocabulary import load_tokenizer, detect_split_marks
from tests.llm.corpus import documents, make_edge_case_rows, generate_prose

TOKENIZER_FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")
EDGE_CASE_FRAGMENTS = [
    *" \n\t\u00a0\u3000\x85.,!'=<|>\u0301\u0338sAΣé1",
    "'ll",
    "the",
    "<|endoftext|>",
]


@cache
def compiled(name):
    tokenizer = load_tokenizer(name)
    return tokenizer, BytePairCodec.compile(tokenizer)


def merge_by_rank(word, merges):
    for left, right, merged in merges:
        result = []
        for token in word:
            if result[-1:] == [left] and token == right:
                result[-1] = merged
            else:
                result.append(token)
        word = result
    return list(word)


@pytest.mark.parametrize("seed", range(30))
def test_automaton_matches_reference_bpe_on_all_short_words(seed):
    rng = random.Random(seed)
    vocab = ["a", "b"]
    merges = []
    while len(merges) < 14:
        left, right = rng.choices(range(len(vocab)), [len(s) ** -2 for s in vocab], k=2)
        if vocab[left] + vocab[right] not in vocab:
            merges.append((left, right, len(vocab)))
            vocab.append(vocab[left] + vocab[right])
    all_words = [
        word for length in range(10) for word in product((0, 1), repeat=length)
    ]
    symbols, offsets = np.array(sum(all_words, ())), lengths_to_offsets(
        [len(word) for word in all_words]
    )
    ids, offsets = find_accepted_paths(
        TransitionTable.of(merges, 16),
        ReverseTokenTrie.of(merges, 16),
        symbols,
        offsets,
    )
    paths = [ids[start:end].tolist() for start, end in pairwise(offsets)]
    assert paths == [merge_by_rank(word, merges) for word in all_words]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_encode_and_decode_match_reference_tokenizer(name, texts):
    tokenizer, codec = compiled(name)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    [ids] = codec.encoder.encode([pa.array(texts)], packed=False)
    assert ids.to_pylist() == expected
    [decoded] = codec.decoder.decode([ids])
    assert decoded.to_pylist() == tokenizer.decode_batch(
        expected, skip_special_tokens=False
    )


@pytest.mark.parametrize(
    "name, packed", [(TOKENIZER_FILES[0], True), (TOKENIZER_FILES[1], False)]
)
def test_handles_edge_case_rows(spark, name, packed):
    tokenizer, codec = compiled(name)
    encoded_df = documents(spark, make_edge_case_rows()).withColumn(
        "ids", codec.encode("text", packed)
    )
    rows = encoded_df.withColumn("decoded", codec.decode("ids")).collect()
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        expected = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == (np.array(expected, "<u4").tobytes() if packed else expected)
        assert row.decoded == tokenizer.decode(expected, skip_special_tokens=False)


def test_encodes_very_long_words():
    tokenizer, codec = compiled(TOKENIZER_FILES[0])
    text = generate_prose(random.Random(0), 20_000)
    texts = [text, "".join(filter(str.isalpha, text)), "a" * 100_001, "!?" * 9999]
    [ids] = codec.encoder.encode([pa.array(texts)], packed=False)
    assert ids.to_pylist() == [
        encoding.ids for encoding in tokenizer.encode_batch(texts)
    ]


def test_decode_handles_nulls_unknown_ids_and_partial_characters():
    tokenizer, codec = compiled(TOKENIZER_FILES[1])
    partial_char_ids = tokenizer.encode("😀").ids[:1]
    [decoded] = codec.decoder.decode(
        [pa.array([None, [64, 10**6, -1, 65], partial_char_ids])]
    )
    assert decoded.to_pylist() == ["", "ab", tokenizer.decode(partial_char_ids)]


def test_word_cache_eviction_does_not_affect_encoding(monkeypatch):
    monkeypatch.setattr(words, "CACHE_BYTES", 1500)
    (tokenizer, codec), rng = compiled(TOKENIZER_FILES[0]), random.Random(0)
    texts = [generate_prose(rng, 60) for _ in range(10)]
    batches = codec.encoder.encode([pa.array([text]) for text in texts], packed=False)
    assert [ids[0].as_py() for ids in batches] == [
        tokenizer.encode(text).ids for text in texts
    ]


def test_context_dependent_tokenizer_receives_unsplit_text():
    tokenizer = load_tokenizer(TOKENIZER_FILES[1])
    assert detect_split_marks(tokenizer)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert detect_split_marks(tokenizer) is None
    [ids] = BytePairCodec.compile(tokenizer).encoder.encode(
        [pa.array(["one,\ntwo"])], packed=False
    )
    assert ids.to_pylist() == [tokenizer.encode("one,\ntwo").ids]


def test_rejects_unsupported_options():
    config = json.loads(compiled(TOKENIZER_FILES[0])[0].to_str())
    config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        BytePairCodec.compile(Tokenizer.from_str(json.dumps(config)))


def test_handles_empty_input(spark):
    _, codec = compiled(TOKENIZER_FILES[0])
    assert (
        documents(spark, []).select(codec.decode(codec.encode("text"))).collect() == []
    )
