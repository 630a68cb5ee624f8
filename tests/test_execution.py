"""Test Spark scan and shuffle behavior, and recovery from executor data loss."""

import re

import pytest
from pyspark.sql.functions import col

from starfit.models.additive import fit
from starfit.models.backfit import backfit
from starfit.models.effects import movie_and_user_effects, plain
from starfit.models.similarity import find_similar_movies
from starfit.models.sweep import sweep
from starfit.models.tuning import cross_validate
from starfit.operators.enrich import build_category_lookup
from starfit.operators.lookup import BROADCAST_BYTES_KEY, Lookup, size_in_bytes
from starfit.queries import basics, profiles
from starfit.sources.tables import Tables
from starfit.streaming.scoring import ErrorMonitor, Predictions
from tests.support import (
    assert_same_rows,
    get_data_folder,
    get_final_plan,
    settings,
    traffic,
)

SHUFFLE_BY_USER_PATTERN = re.compile(r"- Exchange hashpartitioning\(user_id")


@pytest.fixture
def after_each_checkpoint(spark, monkeypatch):
    """Return a function that registers a callback to run on each checkpointed DataFrame."""
    dataframe_cls = type(spark.range(0))

    def register(callback, original_checkpoint=dataframe_cls.checkpoint):
        def checkpoint_with_callback(df):
            checkpointed_df = original_checkpoint(df)
            callback(df)
            return checkpointed_df

        monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_with_callback)

    return register


def test_filters_are_pushed_down_to_scan(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_final_plan(
            basics.ratings_with_stars(spark, get_data_folder("sf0.001"))
        )
    assert "PushedFilters: [IsNotNull(user_id)" in plan and "Exchange" not in plan
    assert "EqualTo(rating,3.0)" in plan


def test_genre_counts_prunes_title_column(spark, after_each_checkpoint):
    plans = []
    after_each_checkpoint(lambda df: plans.append(get_final_plan(df)))
    profiles.genre_counts(spark, get_data_folder("sf0.001"))
    assert len(plans) == 1 and "title" not in plans[0]


@pytest.mark.parametrize(
    "search",
    [
        lambda tables: sweep(
            tables.ratings, tables.probe, build_category_lookup(tables.movies)
        ),
        lambda tables: cross_validate(tables.ratings),
    ],
    ids=["sweep", "cross-validation"],
)
def test_grid_search_over_41_penalties_shuffles_ratings_once(
    spark, after_each_checkpoint, search
):
    plans = []
    after_each_checkpoint(lambda df: plans.append(get_final_plan(df)))
    plans.append(get_final_plan(search(Tables(spark, get_data_folder("sf0.001")))))
    assert len(SHUFFLE_BY_USER_PATTERN.findall("".join(plans))) == 1
    assert not re.search("Python|Arrow|NestedLoop|Cartesian", "".join(plans))


@pytest.fixture(scope="module")
def many_users(spark, tmp_path_factory):
    """Return a catalog of 100,000 synthetic ratings where movies can be broadcast but users cannot."""
    session = spark.newSession()
    folder = tmp_path_factory.mktemp("many-users")
    session.conf.set(BROADCAST_BYTES_KEY, "150000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rating_exprs = (
        "id % 9973 user_id",
        "id % 101 movie_id",
        "id % 7 / 2 rating",
        "id * 999 rated_at",
    )
    session.range(100_000).selectExpr(*rating_exprs).write.parquet(
        f"{folder}/ratings.parquet"
    )
    movie_exprs = "id movie_id", "'' title", "string(id % 9) genres"
    session.range(100).selectExpr(*movie_exprs).write.parquet(
        f"{folder}/movies.parquet"
    )
    return Tables(session, str(folder))


def get_shuffled_columns(df):
    """Return the input columns of each shuffle exchange in the DataFrame's physical plan."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    plan = explain(df._jdf.queryExecution(), "formatted")
    return re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)


@pytest.mark.parametrize("n_rows", [0, 1000])
def test_lookup_is_materialized_and_sized_in_one_job(spark, n_rows):
    df = spark.range(n_rows).selectExpr(
        "id", "string(id) text", "array(string(id), 'x') texts"
    )
    with traffic(spark) as metrics:
        size = Lookup.of(df, "id").size
    assert metrics["jobs"] <= 1
    assert (
        size == Lookup.of_stored(df, "id").size == df.agg(size_in_bytes(df)).first()[0]
    )


@pytest.mark.parametrize("job_class", [Predictions, ErrorMonitor])
def test_small_batch_does_not_shuffle_large_model(many_users, job_class, tmp_path):
    spark = many_users.spark
    model = fit(many_users.ratings, movie_and_user_effects())
    assert not model.lookup("user").is_small
    batch_df = many_users.ratings.filter("rated_at < 9990").withColumn(
        "probe_id", col("rated_at")
    )
    job = job_class(spark, str(tmp_path), model)
    with traffic(spark) as metrics:
        job.write_batch(batch_df, 0)
    assert metrics["shuffleWriteRecords"] < 100
    assert job.read().count() == job.read().dropna().count() > 0


def test_similar_movies_shuffle_size_does_not_scale_with_shard_count(spark):
    ratings_df = Tables(spark, get_data_folder("sf0.01")).ratings
    shuffle_bytes = []
    model = fit(ratings_df, movie_and_user_effects())
    for entries_per_shard in (10**7, 1000):
        with traffic(spark) as metrics:
            find_similar_movies(
                model, ratings_df, 10, entries_per_shard=entries_per_shard
            ).collect()
        shuffle_bytes.append(metrics["shuffleWriteBytes"])
    assert shuffle_bytes[1] <= 2 * shuffle_bytes[0]


def test_backfit_recovers_from_lost_shuffle_output_and_cached_blocks(
    spark, odd_folder, after_each_checkpoint
):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()

    def simulate_executor_loss(_):
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in list(spark._jsc.getPersistentRDDs()):
            spark_env.blockManager().removeRdd(rdd_id)

    ratings_df = Tables(spark, odd_folder).ratings
    expected = backfit(ratings_df, passes=2).toArrow()
    after_each_checkpoint(simulate_executor_loss)
    assert_same_rows(backfit(ratings_df, passes=2).toArrow(), expected)
