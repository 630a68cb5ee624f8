"""Test that saved splits and models preserve their bucketing for downstream jobs."""

import pytest
from pyspark.sql.functions import col, when

from starfit.models.additive import fit
from starfit.models.effects import movie_and_user_effects
from starfit.operators.enrich import catalogue
from starfit.operators.lookup import BROADCAST_BYTES_KEY
from starfit.plans.prepare import SavedSets, save_nested_split
from starfit.sources.scratch import materialize
from starfit.sources.tables import read_table
from tests import brute_force
from tests.odd_tables import generate_rating_rows
from tests.support import assert_same_rows, create_df, collect_sorted


@pytest.fixture(scope="module")
def session(spark):
    """Return a session whose broadcast limit fits the test movies but not the users."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_KEY, "200000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def ratings(session):
    """Return 60,000 synthetic ratings, skewed so that one user has a third of them."""
    user_expr = "if(id % 3 = 0, 7, id % 11987) user_id"
    other_exprs = (
        "id % 101 movie_id",
        "pmod(hash(id), 10) / 2 rating",
        "id * 999 rated_at",
    )
    return materialize(
        session.range(60_000, numPartitions=4).selectExpr(user_expr, *other_exprs)
    )


@pytest.fixture(scope="module")
def movies(session):
    return session.range(100).selectExpr(
        "id movie_id", "'' title", "string(id % 9) genres"
    )


def test_hot_user_is_stored_outside_buckets_and_still_read(
    session, ratings, tmp_path, address
):
    labeled_df = ratings.withColumn(
        "split", when(col("movie_id") < 9, "a/b").otherwise("c")
    )
    store = SavedSets(session, address(tmp_path)).save(labeled_df)
    groups, _ = store.table.read_groups("split")
    assert (
        groups.ordinary.filter("user_id = 7").isEmpty()
        and len(groups.hot.inputFiles()) > 2
    )
    for df in (groups.rows(), read_table(session, address(tmp_path))):
        assert_same_rows(df.toArrow(), labeled_df.toArrow())


def test_study_reads_unbucketed_splits(spark, tmp_path):
    df = create_df(spark, generate_rating_rows(50, seed=1)).selectExpr(
        "*", "'' genres", "'train' split"
    )
    store = SavedSets(spark, str(tmp_path))
    store.table.replace(df, partition_by="split")
    assert collect_sorted(store.study().split.train) == collect_sorted(df.drop("split"))


@pytest.fixture(scope="module")
def model(ratings):
    return fit(ratings, movie_and_user_effects())
