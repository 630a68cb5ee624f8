import random

import numpy as np
import pytest

from starfit.llm.kernels.tokenizing import WORD_SEPARATOR, library_ids, library_word_ids
from starfit.llm.kernels.wavelet import WaveletMatrix
from starfit.llm.shards import TokenShards
from starfit.llm.vocabulary import load_tokenizer
from tests.llm.corpus import documents, make_edge_case_rows, generate_prose
from tests.support import sort_rows, collect_sorted

END = 1


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer("word_bpe_49k.json")


@pytest.mark.parametrize(
    "length, largest", [(0, 1), (1, 1), (512, 3), (1500, 300), (4000, 2**17)]
)
def test_wavelet_matrix_queries_match_original_sequence(length, largest):
    rng = np.random.default_rng(length)
    tokens = (rng.random(length) ** 6 * (largest + 1)).astype(int)
    original = WaveletMatrix.of(tokens)
    matrix = WaveletMatrix.from_buffers(
        length, original.planes.tobytes(), original.ranks.tobytes()
    )
    assert (
        matrix.tokens().tolist()
        == matrix.access(np.arange(length)).tolist()
        == tokens.tolist()
    )
    for token in {*tokens[:20].tolist(), 0, largest, 4 * largest, -1}:
        assert (
            matrix.occurrences(token).tolist()
            == np.flatnonzero(tokens == token).tolist()
        )
        assert matrix.count(token) == (tokens == token).sum()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("last_word", [" end", WORD_SEPARATOR.rstrip()])
def test_encoding_concatenated_words_matches_encoding_separately(name, last_word):
    words = ["First", ",", " ", "\n\nit's", " \u0301", "<|endoftext|>"] * 80 + [
        last_word
    ]
    bpe_tokenizer = load_tokenizer(name)
    np.testing.assert_equal(
        library_word_ids(bpe_tokenizer, words), library_ids(bpe_tokenizer, words)
    )


def test_saved_shards_support_reading_counting_and_locating_tokens(
    spark, tokenizer, tmp_path
):
    rng = random.Random(0)
    folder = tmp_path / "shards"
    rows = [
        (n, generate_prose(rng, rng.randint(0, 300)))
        for n in rng.sample(range(-500, 500), 200)
    ]
    TokenShards.write(
        documents(spark, rows), str(folder), tokenizer, END, shard_tokens=3000
    )
    shards = TokenShards.open(spark, str(folder))

    expected, token_rows = [], []
    for doc_id, text in sorted(rows):
        ids = [*tokenizer.encode(text).ids, END]
        expected.append((doc_id, len(token_rows), len(ids), ids))
        token_rows += [(token, doc_id, offset) for offset, token in enumerate(ids)]
    assert collect_sorted(shards.documents()) == expected

    comma_id = tokenizer.token_to_id(",</w>")
    positions = [0, 2999, 3000, 40_000, len(token_rows) - 1]
    occurrences = [
        (n, *row[1:]) for n, row in enumerate(token_rows) if row[0] == comma_id
    ]
    assert collect_sorted(shards.occurrences(comma_id)) == occurrences
    counts = {END: 200, comma_id: len(occurrences), 49_000: 0}
    assert dict(shards.counts(list(counts)).collect()) == counts
    assert collect_sorted(shards.tokens_at([*positions, -1, len(token_rows)])) == [
        (n, token_rows[n][0]) for n in positions
    ]
    assert len(list(folder.glob("*.parquet"))) == shards.rows.count() > 15


def test_edge_case_rows(no_broadcast, tokenizer, tmp_path):
    docs = documents(no_broadcast, make_edge_case_rows())
    folder = str(tmp_path / "shards")
    shards = TokenShards.write(docs, folder, tokenizer, END, shard_tokens=1000)
    rows = shards.documents(packed=True).orderBy("start").collect()
    assert [row.doc_id for row in rows] == [
        doc_id for doc_id, _ in sort_rows(make_edge_case_rows())
    ]
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([row.n_tokens for row in rows[:-1]]),
    ]
    actual = [
        (row.doc_id, np.frombuffer(row.token_ids, "<u4").tolist()) for row in rows
    ]
    expected = [
        (n, [*tokenizer.encode(text or "").ids, END])
        for n, text in make_edge_case_rows()
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_write_scans_input_twice(spark, tokenizer, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = documents(spark, [(n, f"text {n}") for n in range(100)]).select(
        "doc_id", "text"
    )
    TokenShards.write(
        docs.mapInArrow(count_rows, docs.schema), str(tmp_path / "s"), tokenizer, END
    )
    assert rows_read.value == 200


def test_partitions_are_balanced_when_long_documents_are_adjacent(
    spark, tokenizer, tmp_path
):
    cores = spark.sparkContext.defaultParallelism
    rows = [(n, "word " * (2000 if n < 10 * cores else 1)) for n in range(200 * cores)]
    shards = TokenShards.write(
        documents(spark, rows), str(tmp_path / "s"), tokenizer, END
    )
    sizes = [size for _, size in shards.rows.groupBy("part").sum("n_tokens").collect()]
    assert max(sizes) < 1.2 * sum(sizes) / cores


def test_empty_input(spark, tokenizer, tmp_path):
    shards = TokenShards.write(
        documents(spark, []), str(tmp_path / "shards"), tokenizer, END
    )
    assert shards.documents().count() == shards.tokens_at([]).count() == 0
