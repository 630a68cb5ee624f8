"""Test that Bloom filters have no false negatives and cut shuffle in large semi and anti joins."""

import math

import pytest

from starfit.operators.bloom import FILTER_BYTES_KEY, BloomFilter
from starfit.operators.holdout import flag_seen_pairs, scorable, without_leaks
from starfit.operators.lookup import Lookup
from starfit.sources.saved import KeyedTable
from starfit.sources.tables import Tables
from tests.support import (
    get_data_folder,
    get_final_plan,
    create_df,
    sort_rows,
    settings,
    traffic,
    collect_sorted,
)


@pytest.mark.parametrize(
    "limit, is_sharp, most_others",
    [(2**20, True, 0.01), (10_000, False, 0.2), (999, False, 1)],
)
def test_no_false_negatives_and_bounded_false_positives_within_size_limit(
    spark, limit, is_sharp, most_others
):
    keys_df = spark.range(-10_000, 10_000).selectExpr("id * 7 AS id")
    with settings(spark, {FILTER_BYTES_KEY: limit}):
        bloom_filter = BloomFilter.of(keys_df, ["id"])
    assert bloom_filter.is_sharp == is_sharp and bloom_filter.failing(keys_df).isEmpty()
    false_positives_df = bloom_filter.passing(spark.range(10**6, 10**6 + 50_000))
    assert (
        false_positives_df.count() <= 50_000 * most_others
        and "ShuffleQuery" not in get_final_plan(false_positives_df)
    )
    assert (
        bloom_filter.pages is None
        or 8 * sum(len(words) for _, words in bloom_filter.pages.collect()) <= limit
    )


@pytest.mark.parametrize("null_safe", [False, True])
def test_bloom_filtered_join_matches_plain_join(no_broadcast, null_safe):
    lookup_rows = [
        (1, 0.0, "a"),
        (None, 2.0, "b"),
        (3, math.inf, "c"),
        (None, None, "d"),
    ]
    fact_rows = [
        (1, -0.0),
        (1, 0.0),
        (1, 0.0),
        (None, 2.0),
        (2, None),
        (3, math.inf),
        (None, None),
    ]
    fact_rows += [(n, 1.5) for n in range(200)]
    lookup_df = create_df(
        no_broadcast, lookup_rows, "id BIGINT, x DOUBLE, value STRING"
    )
    facts_df = create_df(no_broadcast, fact_rows, "id INT, x FLOAT")
    plain_lookup = Lookup.of(lookup_df, "id", "x", null_safe=null_safe).without_skew()
    bloom_lookup = plain_lookup.sieved()
    for how in ("left", "inner", "left_semi", "left_anti"):
        assert collect_sorted(bloom_lookup.attach(facts_df, how)) == collect_sorted(
            plain_lookup.attach(facts_df, how)
        )


def test_empty_filter_rejects_all_rows(spark):
    assert BloomFilter.of(spark.range(0), ["id"]).passing(spark.range(100)).isEmpty()


def test_holdout_joins_shuffle_under_a_quarter_of_ratings_without_broadcast(
    no_broadcast,
):
    tables = Tables(no_broadcast, get_data_folder("sf0.01"))
    train = collect_sorted(tables.ratings)
    probe = collect_sorted(tables.probe)
    train_rows = set(train)
    train_pairs = {row[:2] for row in train}
    users, movies = map(set, zip(*train_pairs))
    expected_by_transform = {
        without_leaks: [row for row in probe if row[1:] not in train_rows],
        scorable: [row for row in probe if row[1] in users and row[2] in movies],
        flag_seen_pairs: [(*row, row[1:3] in train_pairs) for row in probe],
    }
    for transform, expected in expected_by_transform.items():
        with traffic(no_broadcast) as metrics:
            assert collect_sorted(transform(tables.probe, tables.ratings)) == sort_rows(
                expected
            )
        assert metrics["shuffleWriteRecords"] < len(train) / 4, transform.__name__


@pytest.mark.parametrize("limit", [0, 400])
def test_undersized_filter_does_not_change_results(spark, limit):
    tables = Tables(spark, get_data_folder("sf0.001"))
    input_dfs = tables.read("probe_ratings"), tables.read("ratings")
    with settings(spark, {FILTER_BYTES_KEY: limit}):
        actual_df = without_leaks(*input_dfs)
    assert collect_sorted(actual_df) == collect_sorted(without_leaks(*input_dfs))


def test_upsert_without_broadcast_shuffles_few_existing_rows(no_broadcast, tmp_path):
    table = KeyedTable(no_broadcast, str(tmp_path), ["id"])
    for n_rows, value in ((20_000, 1), (200, 2)):
        table.upsert(no_broadcast.range(n_rows).selectExpr("id", f"{value} AS value"))
    with traffic(no_broadcast) as metrics:
        assert collect_sorted(table.read()) == [
            (n, 2 if n < 200 else 1) for n in range(20_000)
        ]
    assert metrics["shuffleWriteRecords"] < 2000
