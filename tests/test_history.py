import random
from statistics import fmean

import pytest

from starfit.operators.history import (
    compute_point_in_time_features,
    with_history_features,
)
from tests.long_tail import N_RATINGS, make_long_tail_ratings
from tests.support import (
    create_df,
    largest_partition_share,
    settings,
    traffic,
    collect_sorted,
)


def test_point_in_time_features_match_brute_force(spark):
    rng = random.Random(0)
    timestamps = [0, 9_999_999_999, *[50] * 30, *range(70)]
    pairs = [(rng.randint(1, 40), rng.randint(1, 9)) for _ in range(900)]
    rows = [(*pair, rng.randint(0, 10) / 2, rng.choice(timestamps)) for pair in pairs]
    rows += rows[:50]

    def compute_expected_features(user, movie, _, rated_at):
        prior_rows = [row for row in rows if row[3] < rated_at]
        mu = fmean(row[2] for row in prior_rows) if prior_rows else None
        movie_residuals = [r[2] - mu for r in prior_rows if r[1] == movie]
        user_rows = [r for r in prior_rows if r[0] == user]
        user_features = (
            (fmean(r[2] for r in user_rows), rated_at - max(r[3] for r in user_rows))
            if user_rows
            else (None, None)
        )
        return (
            mu,
            len(movie_residuals),
            sum(movie_residuals) / (len(movie_residuals) + 4),
            len(user_rows),
            *user_features,
        )

    actual = collect_sorted(
        compute_point_in_time_features(create_df(spark, rows).repartition(3), 4)
    )
    assert actual == [
        pytest.approx((*row, *compute_expected_features(*row)), abs=1e-12)
        for row in sorted(rows)
    ]


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_skewed_key_and_timestamp_yield_balanced_partitions_and_exact_counts(
    spark, keys
):
    columns = (
        "if(id % 4 = 0, id, -1) AS key",
        "if(id % 2 = 1, 7, id) AS time",
        "1 AS one",
    )
    df = spark.range(80_000, numPartitions=16).selectExpr(*columns)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = with_history_features(df, "time", "one", {"past": keys})
        assert largest_partition_share(actual.where("past_n >= 0")) < 0.3
    actual = actual.toPandas()
    assert (actual.past_n == actual.groupby(keys or "one").time.rank("min") - 1).all()


def test_point_in_time_features_shuffle_ratings_once(spark):
    with traffic(spark) as metrics:
        actual = compute_point_in_time_features(
            make_long_tail_ratings(spark), 4
        ).toPandas()
    assert metrics["shuffleWriteRecords"] < 1.5 * N_RATINGS
    assert len(actual) == N_RATINGS
    for entity in ("user", "movie"):
        assert (
            actual[f"{entity}_n"]
            == actual.groupby(f"{entity}_id").rated_at.rank("min") - 1
        ).all()
