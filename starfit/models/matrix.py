"""Sparse user-by-movie matrix, partitioned for iterative fitting."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    get,
    lit,
    sort_array,
    struct,
    when,
)

from starfit.models.additive import AdditiveModel
from starfit.operators.groups import SkewAwareGroups
from starfit.operators.lookup import WORD_BYTES, FrequentKeys, Lookup
from starfit.operators.skew import HotKeys
from starfit.schemas import USER_MOVIE_KEY
from starfit.sources.scratch import partition_count

Transform = Callable[[DataFrame], DataFrame]

# Keep the task count low: each task shuffles a partial aggregate for every movie it reads.
TASKS_PER_CORE = 2


@dataclass(frozen=True)
class RatingMatrix:
    """Matrix entries partitioned by user, so each pass only transfers per-movie values.

    If ``head`` is set, only the values of those frequent movies are broadcast. Values of long-tail
    movies are joined as one array per user, which each long-tail entry indexes by ``_place``.
    """

    entries: SkewAwareGroups
    head: FrequentKeys | None = None

    def per_user(self, movies: Lookup, user_step: Transform) -> DataFrame:
        """Join movie values to the entries and aggregate to one row per user."""
        return self._with_values(movies).transform(user_step).rows()

    def through_users(
        self,
        movies: Lookup,
        user_step: Transform,
        movie_step: Transform,
        keep_values: bool = False,
    ) -> DataFrame:
        """Aggregate as in ``per_user``, join the result to the entries, then aggregate by movie.

        With ``keep_values``, the input to ``movie_step`` also includes the movie values.
        """
        enriched = self._with_values(movies)
        joined = (enriched if keep_values else self.entries).join(
            enriched.transform(user_step), "user_id"
        )
        cores = movies.rows.sparkSession.sparkContext.defaultParallelism
        return movie_step(
            joined.transform(lambda df: df.coalesce(TASKS_PER_CORE * cores)).rows()
        )

    def _with_values(self, movies: Lookup) -> SkewAwareGroups:
        if self.head is None:
            return self.entries.transform(lambda df: movies.attach(df, "inner"))
        ordinary = self.entries.ordinary
        hot = self.entries.hot
        values = struct(*movies.rows.drop("movie_id").columns).alias("_values")
        head, tail = self.head.split(movies.select(values))
        tail_arrays = (
            tail.attach(
                ordinary.filter("_place IS NOT NULL").select(*USER_MOVIE_KEY, "_place")
            )
            .repartition(max(partition_count(ordinary), 1), "user_id")
            .groupBy("user_id")
            .agg(sort_array(collect_list(struct("_place", "_values"))).alias("_tail"))
        )
        joined = head.attach(
            ordinary.join(tail_arrays.hint("merge"), "user_id", "left")
        )
        entry_values = coalesce("_values", get("_tail", "_place")["_values"])
        joined = joined.withColumn("_values", entry_values).filter(
            "_values IS NOT NULL"
        )
        if hot is not None:
            hot = replace(movies, head=self.head).attach(hot, "inner")
        return SkewAwareGroups(joined.select(*ordinary.columns, "_values.*"), hot)


@contextmanager
def cached_matrix(
    by_user: SkewAwareGroups, fill: bool = True
) -> Iterator[RatingMatrix]:
    """Persist the entries on the executors for the duration of the context.

    Lineage is preserved, so blocks lost with an executor are recomputed. If ``fill`` is False, the
    caller's first action must read all entries and not depend on their partitioning or sort order.
    """
    entries = by_user.transform(lambda df: df.sortWithinPartitions("user_id").persist())
    try:
        # Spark only uses a cache's partitioning and sort order once the cache is materialized.
        if fill:
            entries.rows().count()
        yield RatingMatrix(entries)
    finally:
        entries.transform(lambda df: df.unpersist())


@contextmanager
def matrix_for_passes(
    by_user: SkewAwareGroups, movies: DataFrame, width: int
) -> Iterator[RatingMatrix]:
    """Yield a ``cached_matrix`` laid out for passes that join ``width`` values per movie.

    ``movies`` must hold each movie's rating count in ``n``.
    """
    head = FrequentKeys.of(
        movies, ["movie_id"], "n", movies.count() * (width + 2) * WORD_BYTES
    )
    if head is not None:
        frequent = broadcast(head.frequent.withColumn("_in_head", lit(True)))
        in_tail = col("_in_head").isNull()
        user_window = Window.partitionBy("user_id").orderBy("movie_id")
        running_count = count_if(in_tail).over(
            user_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        tail_index = when(in_tail, running_count - 1).cast("int")
        indexed = by_user.ordinary.join(frequent, "movie_id", "left").withColumn(
            "_place", tail_index
        )
        hot = by_user.hot and by_user.hot.withColumn("_place", lit(None).cast("int"))
        by_user = SkewAwareGroups(indexed.drop("_in_head"), hot)
    with cached_matrix(by_user) as matrix:
        yield replace(matrix, head=head)


def residuals_by_user(
    model: AdditiveModel, ratings: DataFrame, hot_keys: HotKeys | None = None
) -> SkewAwareGroups:
    """Return each rating's ``residual`` after movie and user effects, using a single shuffle."""
    residuals = model.with_residual_by_user(ratings, hot_keys)
    return residuals.transform(lambda df: df.select(*USER_MOVIE_KEY, "residual"))


def pair_residuals(model: AdditiveModel, ratings: DataFrame) -> SkewAwareGroups:
    """Like ``residuals_by_user``, but averaged to one row per user-movie pair."""
    mean_residual = avg("residual").alias("residual")
    residuals = residuals_by_user(model, ratings)
    return residuals.transform(
        lambda df: df.groupBy(*USER_MOVIE_KEY).agg(mean_residual)
    )
