"""Running aggregates over a stream of ratings. Rows containing nulls are ignored."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count

from starfit.functions.numeric import double
from starfit.models.additive import AdditiveModel
from starfit.models.effects import DEFAULT_PENALTY, movie_and_user_effects
from starfit.operators.enrich import (
    aggregate_by_movie,
    aggregate_rating_totals,
    with_calendar_features,
)
from starfit.operators.genres import explode_genres
from starfit.plans.merge import RECENCY_COLUMNS, current_ratings
from starfit.schemas import USER_MOVIE_KEY
from starfit.sources.saved import KeyedTable
from starfit.sources.tables import filter_complete_ratings
from starfit.streaming.job import AggregateJob, StreamJob, TotalsJob


class LatestRatings(StreamJob):
    """Maintains the latest rating and rating count for each user-movie pair.

    There are nearly as many pairs as ratings, too many for a state store, so state is kept only in
    the output table. The cost of a batch is independent of the table size.
    """

    @cached_property
    def table(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            self.table_folder,
            USER_MOVIE_KEY,
            order=RECENCY_COLUMNS,
            sums=["n"],
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(
            current_ratings(filter_complete_ratings(batch_df), count("*").alias("n")),
            batch_id,
        )


class MovieEffects(AggregateJob):
    """Maintains the global mean and each movie's regularized effect.

    Every rating changes the mean and therefore all effects. The table stores per-movie totals
    instead, so a batch updates only a few rows, and the effects are derived on read.
    """

    keys = ("movie_id",)

    def __init__(
        self, spark: SparkSession, job_dir: str, penalty: float = DEFAULT_PENALTY
    ) -> None:
        super().__init__(spark, job_dir)
        self.effect, _ = movie_and_user_effects(penalty)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return aggregate_rating_totals(filter_complete_ratings(stream_df), "movie_id")

    def read(self) -> DataFrame:
        model = AdditiveModel.from_totals(self.table.read(), self.effect)
        mu = double(model.mean).alias("mu")
        return model.table("movie").select("movie_id", "n", mu, "effect")


class WeeklyRatings(AggregateJob):
    """Maintains rating count and mean per year and week. Late rows update their event-time week."""

    keys = ("rating_year", "week")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        weekly_groups = with_calendar_features(
            filter_complete_ratings(stream_df), *self.keys
        ).groupBy(*self.keys)
        return weekly_groups.agg(
            count("*").alias("n"), avg("rating").alias("mean_rating")
        )


class GenreCounts(TotalsJob):
    """Maintains rating count and mean per individual genre, using a static movie catalogue."""

    keys = ("genre",)

    def __init__(self, spark: SparkSession, job_dir: str, movies: DataFrame) -> None:
        super().__init__(spark, job_dir)
        self.movies = movies

    def totals(self, batch_df: DataFrame) -> DataFrame:
        movie_totals_df = aggregate_by_movie(
            filter_complete_ratings(batch_df), self.movies
        )
        return explode_genres(movie_totals_df).select("genre", "n", "total")

    def read(self) -> DataFrame:
        return self.table.read().selectExpr("genre", "n", "total / n AS mean_rating")
