"""Check that joins, groupings and rankings stay correct and balanced when one key has half the rows."""

import numpy as np
import pytest
from pyspark.sql.functions import col, count, desc

from starfit.operators.groups import SkewAwareGroups
from starfit.operators.lookup import BROADCAST_BYTES_KEY, Lookup
from starfit.operators.ranking import (
    compute_weighted_quantiles,
    top_k_per_group,
    with_running_total,
)
from starfit.operators.skew import HotKeys
from tests.support import (
    assert_same_rows,
    get_final_plan,
    create_df,
    largest_partition_share,
    settings,
    collect_sorted,
)

N = 120_000


@pytest.fixture
def cluster(no_broadcast):
    """Disable AQE partition coalescing so that small partitions are not merged."""
    with settings(
        no_broadcast, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield no_broadcast


def create_skewed_df(spark, hot_key="0"):
    return spark.range(N, numPartitions=16).selectExpr(
        f"if(id % 2 = 0, {hot_key}, id % 1001) AS key"
    )


def create_lookup_df(spark):
    return spark.range(900).selectExpr("id AS key", "id * 2 AS value")


def test_detects_only_frequent_key_as_hot(spark):
    df = create_skewed_df(spark)
    assert collect_sorted(df.filter(HotKeys.of(df, ["key"]).is_hot()).distinct()) == [
        (0,)
    ]
    assert not HotKeys.of(spark.range(N), ["id"])


def test_lookup_is_broadcast_only_within_size_threshold(cluster):
    text_df = cluster.range(100).selectExpr("id AS key", "repeat('x', 1000) AS text")
    lookup = Lookup.of(text_df, "key")
    assert lookup.size >= 100 * 1000
    for threshold, is_broadcast in [(lookup.size, True), (lookup.size - 1, False)]:
        with settings(cluster, {BROADCAST_BYTES_KEY: threshold}):
            plan = get_final_plan(lookup.attach(cluster.range(10).toDF("key")))
        assert ("BroadcastHashJoin" in plan) == is_broadcast


def test_lookup_size_includes_nested_columns(spark):
    text_expr = "repeat('x', 1000)"
    nested_exprs = (
        f"struct({text_expr}) a",
        f"array({text_expr}, '') b",
        "array_repeat(struct(1, 2), 50) c",
    )
    assert (
        Lookup.of(spark.range(1).selectExpr("id", *nested_exprs), "id").size
        >= 2000 + 50 * 24
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(cluster, how):
    fact_df = create_skewed_df(cluster)
    lookup_df = create_lookup_df(cluster)
    salted_df = Lookup.of(lookup_df, "key").attach(fact_df, how)
    unsalted_df = fact_df.join(lookup_df, "key", how)
    assert_same_rows(salted_df.toArrow(), unsalted_df.toArrow())


@pytest.mark.parametrize("hot", ["0", "5000", "NULL"], ids=["known", "unknown", "null"])
def test_salted_lookup_distributes_hot_key_across_partitions(cluster, hot):
    joined_df = Lookup.of(create_lookup_df(cluster).coalesce(1), "key").attach(
        create_skewed_df(cluster, hot)
    )
    assert largest_partition_share(joined_df) < 0.25


def test_joining_group_aggregates_avoids_partition_skew(cluster):
    df = create_skewed_df(cluster)
    groups = SkewAwareGroups.of(df, "key")
    sizes = groups.transform(
        lambda subset_df: subset_df.groupBy("key").agg(count("*").alias("size"))
    )
    joined_df = groups.join(sizes, "key").rows()
    assert largest_partition_share(joined_df) < 0.25
    group_counts = joined_df.groupBy("key", "size").count().collect()
    assert len(group_counts) == 1001 and all(
        row.size == row["count"] for row in group_counts
    )


def test_running_totals_are_exact_across_range_partitions(cluster):
    ids = cluster.range(5000, numPartitions=7)
    df = ids.selectExpr("id * 37 % 5000 AS key", "id % 9 AS weight")
    totals_df = with_running_total(df, [desc("key")], col("weight"))
    assert largest_partition_share(totals_df) < 0.6
    _, weights, running_totals, grand_totals = zip(*reversed(collect_sorted(totals_df)))
    assert list(running_totals) == np.cumsum(weights).tolist()
    assert set(grand_totals) == {sum(weights)}


@pytest.mark.parametrize("n_values", [1, 4, 3000])
def test_weighted_quantiles_match_numpy(cluster, n_values):
    rng = np.random.default_rng(n_values)
    values = rng.normal(size=n_values)
    weights = rng.integers(1, 4, n_values)
    df = create_df(cluster, zip(values, weights), "x DOUBLE, weight BIGINT")
    probabilities = [0, 0.25, 0.5, 0.75, 1]
    expected = np.quantile(np.repeat(values, weights), probabilities)
    actual, cumulative_weights = zip(
        *compute_weighted_quantiles(df, "x", col("weight"), probabilities)
    )
    assert actual == pytest.approx(expected, abs=1e-12)
    assert list(cumulative_weights) == [
        weights[values <= quantile].sum() for quantile in actual
    ]


def test_top_k_applies_partial_limit_before_shuffle(spark):
    top_k_df = top_k_per_group(
        spark.range(1000).selectExpr("id % 2 AS key", "id"), ["key"], ["id"], 2
    )
    assert collect_sorted(top_k_df) == [(0, 0, 1), (0, 2, 2), (1, 1, 1), (1, 3, 2)]
    assert "row_number(), 2, Partial" in get_final_plan(top_k_df)
