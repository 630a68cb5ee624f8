import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from starfit.llm import neighbours, queries
from starfit.llm.kernels import prefixes
from starfit.llm.kernels.prefixes import HASH_BITS, Forest
from starfit.llm.neighbours import PrefixForest, nearest_neighbours
from tests.llm.corpus import documents
from tests.support import get_data_folder, collect_sorted

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"


def brute_force_neighbours(ids, matrix, query_rows, k):
    for row in query_rows:
        scores = (matrix.astype(float) * matrix[row]).sum(axis=1)
        top_k = [
            other for other in np.lexsort((ids, -scores))[: k + 1] if other != row
        ][:k]
        yield from (
            (ids[row], rank, ids[n], scores[n]) for rank, n in enumerate(top_k, start=1)
        )


def recall(actual, expected):
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


def test_recall_on_clustered_vectors_with_varying_norms_across_shards(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "FEWEST_COPIES", 1)
    rng = np.random.default_rng(0)
    ids = np.arange(4000)
    matrix = rng.normal(size=(40, 24))[ids % 40] + rng.normal(size=(4000, 24)) * 0.5
    matrix = (matrix * rng.lognormal(0, 0.4, (4000, 1))).astype(np.float32)
    vectors_df = documents(spark, enumerate(matrix.tolist()), VECTORS_SCHEMA)
    index = PrefixForest.of(vectors_df, 24, shard_rows=1000)
    query_df = vectors_df.filter("vec_id % 3 = 0")
    actual = collect_sorted(
        index.search(query_df, 10, index.effort_for(0.95, query_df, 10))
    )
    expected = list(brute_force_neighbours(ids, matrix, ids[::3], 10))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert recall(actual, expected) >= 0.93
    exact_scores = [
        math.fsum(matrix[query].astype(float) * matrix[other])
        for query, _, other, _ in actual
    ]
    assert [row[3] for row in actual] == pytest.approx(exact_scores, rel=1e-13)


def test_nearest_embeddings_meets_recall_target_on_sample_table(spark):
    table = pq.read_table(f"{get_data_folder('sf0.1')}/embeddings.parquet")
    ids = table["vec_id"].to_numpy()
    matrix = np.array(table["embedding"].to_pylist())
    expected = list(
        brute_force_neighbours(ids, matrix, np.flatnonzero(ids % 20 == 0), 20)
    )
    actual = collect_sorted(queries.nearest_embeddings(spark, get_data_folder("sf0.1")))
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.93


@pytest.mark.parametrize("effort", [0, 0.1, 1.5, 100])
def test_candidate_binary_search_matches_linear_search(effort):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 6))
    forest = Forest.plant(np.arange(300), vectors, n_trees=4, seed=0)
    query_vectors = np.vstack([vectors[:5], rng.normal(size=(15, 6))])
    query_hashes = prefixes._compute_lsh_hashes(query_vectors, forest.planes[:, :-1])
    starts, ends = forest.candidates(query_hashes, 5, effort)
    for query, hashes in enumerate(query_hashes.T):
        dropped_bits = np.zeros(4, np.int64)
        for step in range(4 * HASH_BITS):
            matches = (forest.strings ^ hashes[:, None]) >> dropped_bits[:, None] == 0
            max_matches = matches.sum(axis=1).max()
            if max_matches == 300 or max_matches >= 5 and matches.sum() >= effort * 300:
                break
            dropped_bits[step % 4] += 1
        for tree_matches, start, end in zip(matches, starts[:, query], ends[:, query]):
            assert np.flatnonzero(tree_matches).tolist() == list(range(start, end))


def test_clustered_vectors_need_small_candidate_fraction():
    rng = np.random.default_rng(2)
    ids = np.arange(20_000)
    vectors = (
        rng.normal(size=(400, 32))[ids % 400] + rng.normal(size=(20_000, 32)) * 0.3
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    efforts = Forest.plant(ids, vectors, 16, 0).efforts(ids[:100], vectors[:100], 10)[
        "effort"
    ]
    assert np.quantile(efforts, 0.95) < 0.01


def test_duplicate_vectors_and_equal_scores_break_ties_by_smallest_id():
    rng = np.random.default_rng(3)
    vectors = rng.integers(0, 2, (900, 7)) + np.eye(7)[0]
    ids = rng.permutation(900)
    vectors[:300] = 2
    actual = Forest.plant(ids, vectors, 3, 0).nearest(
        ids[::9], vectors[::9], 20, effort=math.inf
    )
    expected = [
        (row[0], *row[2:])
        for row in brute_force_neighbours(ids, vectors, range(0, 900, 9), 20)
    ]
    assert list(zip(*actual.to_pydict().values())) == expected


def test_edge_case_rows(no_broadcast):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [9.0, 9.0]),
        (10, [1.0, 1.0]),
        (10, [1.0, 1.0]),
    ]
    rows += [
        (11, [2.0**127, 0.0]),
        (12, [-1.0, -1.0]),
        (20, [1.0] * 5000),
        (21, [2.0] * 5000),
    ]
    vectors_df = documents(no_broadcast, [*rows, (30, [1.0])], VECTORS_SCHEMA)
    assert collect_sorted(nearest_neighbours(vectors_df, vectors_df, k=5)) == [
        *[
            (10, 1, 11, 2.0**127),
            (10, 2, 12, -2),
            (11, 1, 10, 2.0**127),
            (11, 2, 12, -(2.0**127)),
        ],
        *[
            (12, 1, 10, -2),
            (12, 2, 11, -(2.0**127)),
            (20, 1, 21, 10_000),
            (21, 1, 20, 10_000),
        ],
    ]


def test_empty_input(spark):
    empty_df = documents(spark, [], VECTORS_SCHEMA)
    assert nearest_neighbours(
        empty_df, documents(spark, [(1, [1.0])], VECTORS_SCHEMA), k=3
    ).isEmpty()
