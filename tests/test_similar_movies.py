import pytest

from starfit.kernels.neighbours import USERS
from starfit.models.additive import fit
from starfit.models.effects import movie_and_user_effects
from starfit.models.similarity import find_similar_movies
from starfit.operators.lookup import size_in_bytes


@pytest.fixture
def task_bytes(spark, monkeypatch):
    """Record the bytes of user rows sent to each tile task, one list per similarity search."""
    df_class = type(spark.range(0))
    sizes_per_search = []

    def record_partition_sizes(
        df, n_partitions, column, repartition=df_class.repartitionById
    ):
        sizes = df.where(df.kind == USERS).groupBy(column).agg(size_in_bytes(df))
        sizes_per_search.append([size for _, size in sizes.collect()])
        return repartition(df, n_partitions, column)

    monkeypatch.setattr(df_class, "repartitionById", record_partition_sizes)
    return sizes_per_search


def make_synthetic_ratings(spark, n_ratings, user_id_expr):
    """Generate ratings round-robin over 30 movies, with user IDs from a SQL expression on ``id``."""
    columns = (
        f"{user_id_expr} user_id",
        "id % 30 movie_id",
        "pmod(hash(id), 10) / 2 rating",
    )
    return spark.range(n_ratings).selectExpr(*columns)


def test_partition_count_scales_with_ratings_regardless_of_cores(spark, monkeypatch):
    df_class = type(spark.range(0))
    partition_counts = []

    def record_partition_count(
        df, n_partitions, column, repartition=df_class.repartitionById
    ):
        partition_counts.append(n_partitions)
        return repartition(df, n_partitions, column)

    monkeypatch.setattr(df_class, "repartitionById", record_partition_count)
    n_shards = 6 * spark.sparkContext.defaultParallelism
    columns = "id div 2 user_id", "id % 2 movie_id", "id div 2 % 10 / 2 rating"
    ratings = spark.range(100 * n_shards).selectExpr(*columns)
    actual = find_similar_movies(
        fit(ratings, movie_and_user_effects()), ratings, 1, entries_per_shard=100
    )
    assert max(partition_counts) >= n_shards
    assert [row.n_common for row in actual.collect()] == [50 * n_shards] * 2


def test_many_low_activity_users_do_not_increase_max_task_size(spark, task_bytes):
    for ratings_per_user in (30, 2):
        ratings = make_synthetic_ratings(spark, 24_000, f"id div {ratings_per_user}")
        find_similar_movies(
            fit(ratings, movie_and_user_effects()), ratings, 1, entries_per_shard=8000
        )
    high_activity_bytes, low_activity_bytes = task_bytes
    assert max(low_activity_bytes) <= max(high_activity_bytes)


def test_single_movie_users_contribute_to_norms_but_are_excluded_from_tiles(
    spark, task_bytes
):
    ratings = make_synthetic_ratings(spark, 6000, "if(id < 3000, id div 30, id)")
    model = fit(ratings, movie_and_user_effects())
    find_similar_movies(model, ratings.where("user_id < 3000"), 1)
    actual = find_similar_movies(model, ratings, 1).collect()
    multi_movie_user_bytes, all_user_bytes = task_bytes
    assert sum(all_user_bytes) == sum(multi_movie_user_bytes)

    residuals = model.with_residual(ratings).toPandas()
    vectors = residuals.pivot(
        index="user_id", columns="movie_id", values="residual"
    ).fillna(0)
    unit_vectors = vectors / (vectors**2).sum() ** 0.5
    cosines = [
        unit_vectors[row.movie_id] @ unit_vectors[row.other_movie_id] for row in actual
    ]
    assert [row.n_common for row in actual] == [100] * 30
    assert [row.similarity for row in actual] == pytest.approx(cosines, abs=1e-9)
