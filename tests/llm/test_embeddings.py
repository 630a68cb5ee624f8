import math

import numpy as np
import pyarrow as pa
import pytest

from starfit.llm.embeddings import (
    bits_tolerated,
    find_embedding_duplicates,
    estimate_required_passes,
)
from starfit.llm.kernels import cosines
from tests.llm.corpus import components, documents
from tests.support import sort_rows, collect_sorted

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT"


def brute_force_duplicates(matrix, labels):
    unit_vectors = matrix / np.linalg.norm(matrix.astype(float), axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    roots = components(range(len(matrix)), np.argwhere(adjacency).tolist())
    return [(n, adjacency[n].sum() - 1, root, n == root) for n, root in roots.items()]


def test_matches_brute_force_when_groups_far_exceed_window(spark):
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(500, 32))
    angles = np.arange(25)[:, None] * 0.12
    groups = [
        base_vectors,
        base_vectors[:150] + rng.normal(size=(150, 32)) * 0.19,
        base_vectors[200]
        + rng.normal(size=(250, 32)) * rng.uniform(0.02, 0.2, (250, 1)),
        np.tile(base_vectors[300], (60, 1)) * rng.choice([1, 2], (60, 1)),
        np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1],
    ]
    matrix = np.concatenate(groups).astype(np.float32)
    labels = (rng.random(len(matrix)) < 0.1).astype(int)
    rows = zip(range(len(matrix)), matrix.tolist(), labels.tolist())
    result_df = find_embedding_duplicates(
        documents(spark, rows, VECTORS_SCHEMA), window=16, block_rows=50
    )
    assert collect_sorted(result_df) == brute_force_duplicates(matrix, labels)


@pytest.mark.parametrize("batch_rows", [3, 50, 1000])
def test_screen_keeps_near_neighbours_across_batch_boundaries(batch_rows):
    signatures = np.random.default_rng(1).integers(
        0, 256, (1000, cosines.SIGNATURE_BYTES), np.uint8
    )
    left_indices = np.arange(20, 980, 29)
    right_indices = left_indices + 1 + left_indices % 8
    signatures[right_indices] = signatures[left_indices] ^ 1
    table = pa.table(
        {
            "place": range(1000),
            "signature": [signature.tobytes() for signature in signatures],
        }
    )
    table = table.append_column("max_bits", [[cosines.SIGNATURE_BYTES] * 1000])
    screened = cosines.screen(table.to_batches(batch_rows), window=8)
    boundary_indices = {
        n for n in range(1000) if not 8 <= n % batch_rows < batch_rows - 8
    }
    candidate_indices = pa.Table.from_batches(screened).drop_null()["place"].to_pylist()
    assert candidate_indices == sorted(
        {*left_indices, *right_indices, *boundary_indices}
    )


def test_signatures_separate_pairs_at_threshold_from_dissimilar_pairs():
    planes = np.linalg.qr(np.random.default_rng(2).normal(size=(2000, 48, 2))).Q

    def compute_signatures(angle):
        vectors = pa.array((planes @ [math.cos(angle), math.sin(angle)]).tolist())
        [signature_lists] = cosines.signatures([vectors], [(0, 0)])
        return [
            int.from_bytes(signature) for [signature] in signature_lists.to_pylist()
        ]

    def hamming_distances(cosine):
        return [
            (a ^ b).bit_count()
            for a, b in zip(
                compute_signatures(0), compute_signatures(math.acos(cosine))
            )
        ]

    assert (
        max(hamming_distances(0.98))
        <= bits_tolerated(0.98)
        < min(hamming_distances(0.5))
    )
    assert (bits_tolerated(1), bits_tolerated(-1)) == (0, cosines.SIGNATURE_BITS)


def test_handles_edge_case_rows(no_broadcast):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0], 2)]
    rows += [(23, [1.0, 1.0, 0.0], 1), (24, [-1.0, -1.0], 1), (None, [1.0, 1.0], 1)]
    expected_singletons = [(n, 0, n, True) for n, _, _ in rows]
    rows += [
        (30, [1.0, 1.0], 1),
        (30, [1.0, 1.0], 1),
        (31, [3e38, 3e38], 1),
        (32, [1e-44] * 2, 1),
    ]
    expected_duplicates = [(n, 3, 30, n == 30) for n in (30, 30, 31, 32)]
    result_df = find_embedding_duplicates(documents(no_broadcast, rows, VECTORS_SCHEMA))
    assert collect_sorted(result_df) == sort_rows(
        expected_singletons + expected_duplicates
    )


@pytest.mark.parametrize("seed", [0, 1])
def test_matches_brute_force_on_sparsely_connected_cluster(spark, seed):
    rng = np.random.default_rng(seed)
    matrix = (np.ones(32) + rng.normal(size=(600, 32)) * 0.2).astype(np.float32)
    expected = brute_force_duplicates(matrix, np.zeros(600))
    assert 20 < sum(is_canonical for *_, is_canonical in expected) < 500
    vectors_df = documents(
        spark,
        [(n, vector, 0) for n, vector in enumerate(matrix.tolist())],
        VECTORS_SCHEMA,
    )
    assert (
        collect_sorted(
            find_embedding_duplicates(vectors_df, window=8, block_rows=100, seed=seed)
        )
        == expected
    )


def make_anisotropic_pairs(rng, n_pairs, dim=128):
    """Generate vector pairs with cosine similarity 0.9805 within a pair and about 0.85 otherwise."""
    bases = np.linalg.qr(rng.normal(size=(n_pairs, dim - 1, 2))).Q
    angle = math.acos((0.9805 - 0.85) / 0.15)
    residuals = np.concatenate(
        [bases @ [1, 0], bases @ [math.cos(angle), math.sin(angle)]]
    )
    return np.column_stack(
        [np.full(len(residuals), math.sqrt(0.85)), residuals * math.sqrt(0.15)]
    )


@pytest.mark.parametrize(
    "n_pairs, n_spread, block_rows", [(1500, 0, 1024), (300, 3000, 100)]
)
def test_finds_isolated_pairs_in_anisotropic_embeddings(
    spark, n_pairs, n_spread, block_rows
):
    rng = np.random.default_rng(3)
    pairs = make_anisotropic_pairs(rng, n_pairs)
    cluster = pairs[0] + rng.normal(size=(150, 128)) * 0.002
    matrix = np.concatenate([pairs, cluster, rng.normal(size=(n_spread, 128))]).astype(
        np.float32
    )
    vectors_df = documents(
        spark,
        [(n, vector, 0) for n, vector in enumerate(matrix.tolist())],
        VECTORS_SCHEMA,
    )
    result_df = find_embedding_duplicates(vectors_df, window=4, block_rows=block_rows)
    assert collect_sorted(result_df) == brute_force_duplicates(
        matrix, np.zeros(len(matrix))
    )


@pytest.mark.parametrize("n_rows", [3, 300])
def test_reach_is_shortest_prefix_with_all_matches_inside_window(n_rows):
    rng = np.random.default_rng(4)
    bits = np.unique(rng.random((n_rows, cosines.SIGNATURE_BITS)) < 0.1, axis=0).repeat(
        rng.choice([1, 1, 1, 9], n_rows), axis=0
    )
    columns = {
        "signature": [np.packbits(row).tobytes() for row in bits],
        "max_bits": [0] * len(bits),
    }
    [screened] = cosines.screen([pa.record_batch(columns)], window=5)
    common_prefix_lengths = (
        (bits[:, None] == bits).cumprod(axis=2, dtype=np.int8).sum(axis=2)
    )
    is_outside_window = np.abs(np.subtract.outer(*[np.arange(len(bits))] * 2)) > 5
    assert (
        screened["reach"].to_pylist()
        == ((common_prefix_lengths + 1) * is_outside_window).max(axis=1).tolist()
    )


def test_finds_pair_on_opposite_sides_of_label_centroid(spark):
    central_pair = np.eye(128)[0] + np.outer([0.099, -0.099], np.eye(128)[1])
    pairs = make_anisotropic_pairs(np.random.default_rng(5), 200)
    matrix = np.concatenate([central_pair, pairs]).astype(np.float32)
    vectors_df = documents(
        spark,
        [(n, vector, 0) for n, vector in enumerate(matrix.tolist())],
        VECTORS_SCHEMA,
    )
    actual = collect_sorted(
        find_embedding_duplicates(vectors_df, window=4, count_links=False)
    )
    assert actual[1] == (1, 0, False)
    assert actual == [
        (n, *group)
        for n, _, *group in brute_force_duplicates(matrix, np.zeros(len(matrix)))
    ]


def test_cosine_threshold_is_inclusive():
    # The first two vectors have integer norms, 1 and 50, so their cosine similarity is 49 / 50.
    vectors = [[1.0, 0.0, 0.0, 0.0], [49.0, 9.0, 3.0, 3.0], [49.0, -9.0, -3.0, -3.001]]
    block = pa.table(
        {"node": range(3), "place": range(3), "label": [0] * 3, "vector": vectors}
    )
    assert cosines.window_links(block, 8, 0.98, 0.98).to_pylist() == [
        {"node": 1, "other": 0}
    ]


def test_returns_only_groups_when_count_links_is_disabled(spark):
    rows = [
        (1, [1.0, 0.0], 1),
        (2, [1.0, 0.15], 1),
        (3, [1.0, 0.3], 1),
        (4, [0.0, 1.0], 1),
    ]
    result_df = find_embedding_duplicates(
        documents(spark, rows, VECTORS_SCHEMA), count_links=False
    )
    assert collect_sorted(result_df) == [
        (1, 1, True),
        (2, 1, False),
        (3, 1, False),
        (4, 4, True),
    ]


@pytest.mark.parametrize(
    "n_vectors, passes", [(0, 1), (128, 1), (5000, 8), (10**9, 37)]
)
def test_required_passes_grow_sublinearly_with_vector_count(n_vectors, passes):
    assert estimate_required_passes(n_vectors, 0.98, 128) == passes


def test_handles_empty_input(spark):
    assert find_embedding_duplicates(documents(spark, [], VECTORS_SCHEMA)).count() == 0
