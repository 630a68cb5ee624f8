import random
import re
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from starfit.llm.hamming import _choose_part_count, find_hamming_links, plan_probes
from starfit.llm.kernels.hamming import allocate_thresholds, bits_to_mask
from starfit.llm.simhash import drop_simhash_duplicates, find_simhash_duplicates
from starfit.llm.text import WORD_PATTERN
from tests.llm.corpus import (
    components,
    documents,
    lower_ascii,
    make_edge_case_rows,
    generate_words,
)
from tests.support import create_df, sort_rows


def fingerprint(text):
    words = re.findall(WORD_PATTERN, lower_ascii(text))
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def find_near_duplicate_components(fingerprints, distance):
    pairs = combinations(set(fingerprints), 2)
    links = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance]
    return components(fingerprints, links)


def table(spark, fingerprints):
    return create_df(spark, [(value,) for value in fingerprints], "fingerprint BIGINT")


def test_matches_brute_force_on_near_duplicates_and_edge_case_rows(spark):
    rng = random.Random(0)
    rows = make_edge_case_rows()
    for _ in range(4):
        words = generate_words(rng, 600)
        for _ in range(12):
            words[rng.randrange(600)] = "changed"
            rows.append((100 + len(rows), " ".join(words)))
    fingerprints = [fingerprint(text) for _, text in rows]
    roots = find_near_duplicate_components(fingerprints, 2)
    assert len(set(roots.values())) < len(roots) - 10

    def get_component_id(value):
        member_ids = [
            n
            for (n, _), other in zip(rows, fingerprints)
            if roots[other] == roots[value]
        ]
        return min((n for n in member_ids if n is not None), default=None)

    docs = documents(spark, rows)
    groups = find_simhash_duplicates(docs).collect()
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups]
    assert sort_rows(actual) == sort_rows(
        (n, v, get_component_id(v)) for (n, _), v in zip(rows, fingerprints)
    )
    deduplicated_df = drop_simhash_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    representatives = [
        (roots[fingerprint(row.text)], row.doc_id) for row in deduplicated_df.collect()
    ]
    assert sort_rows(representatives) == sort_rows(
        (v, get_component_id(v)) for v in set(roots.values())
    )


@pytest.mark.parametrize(
    "distance, n_parts, cell_limit",
    [(0, None, 2048), (2, None, 40), (2, 2, 2048), (2, 5, 2048), (3, 2, 100)],
)
def test_hamming_components_match_brute_force_on_dense_clusters(
    spark, distance, n_parts, cell_limit
):
    rng = random.Random(distance)
    centres = [rng.randrange(-(2**63), 2**63) for _ in range(80)]
    fingerprints = {
        c ^ bits_to_mask(rng.sample(range(64), rng.randint(0, 3))) for c in centres * 4
    }
    varying_bits = range(0, 64, 3)
    fingerprints |= {
        centres[0] ^ bits_to_mask(rng.sample(varying_bits, rng.randint(2, 5)))
        for _ in range(300)
    }
    links = find_hamming_links(
        table(spark, fingerprints), distance, n_parts, cell_limit
    ).collect()
    assert components(fingerprints, links) == find_near_duplicate_components(
        fingerprints, distance
    )


def test_threshold_allocation_minimises_cost_without_missing_pairs():
    costs = np.random.default_rng(0).random((50, 3, 5)).cumsum(axis=2)
    allocations = [units for units in product(range(5), repeat=3) if sum(units) == 4]
    for row_costs, thresholds in zip(costs, allocate_thresholds(costs), strict=True):
        assert tuple(thresholds + 1) == min(
            allocations, key=lambda units: row_costs[range(3), units].sum()
        )


def test_correlated_bits_are_grouped_into_one_part_that_probes_skip(spark):
    rng = random.Random(0)
    correlated = range(0, 64, 3)
    fingerprints = [
        rng.getrandbits(63) & ~bits_to_mask(correlated)
        | bits_to_mask(correlated) * (n % 2)
        for n in range(6000)
    ]
    prober = plan_probes(table(spark, fingerprints), distance=2)
    assert sorted(prober.parts[0]) == list(correlated)
    assert {tuple(row) for row in prober.thresholds(np.array(fingerprints))} <= {
        (-1, 0, 1),
        (-1, 1, 0),
    }


def test_part_count_decreases_for_large_inputs():
    assert [_choose_part_count(n, 2) for n in (10**3, 10**7, 10**10)] == [3, 3, 2]


def test_empty_input(spark):
    assert find_simhash_duplicates(documents(spark, [])).count() == 0
