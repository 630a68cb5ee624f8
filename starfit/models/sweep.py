"""Evaluate the four-effect model's holdout error over a penalty grid with a single shuffle.

Residuals after the movie and user effects are aggregated by split (train or holdout), weekday and
category. The two remaining effects are then fitted and scored on that small table of cells.
"""

from __future__ import annotations

from collections.abc import Sequence
from enum import Enum
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    monotonically_increasing_id,
    when,
)

from starfit.concurrency import run_concurrently
from starfit.functions.aggregates import rmse_from_sse, shifted_sse
from starfit.models.effects import regularized
from starfit.models.grid import PENALTIES, PenaltyGrid, mark_best, compute_movie_stats
from starfit.operators.enrich import with_calendar_features
from starfit.operators.genres import MIN_CATEGORY_SUPPORT
from starfit.operators.groups import SkewAwareGroups
from starfit.operators.lookup import Lookup
from starfit.operators.reshape import union_with_label
from starfit.operators.skew import HotKeys
from starfit.sources.scratch import checkpoint

# A row's category, weekday and split are bit-packed into one integer for the shuffle.
PACKED_CELL_EXPR = (
    "shiftleft(coalesce(category, 0), 4) | shiftleft(day_of_week, 1) | int(is_train)"
)
CELL_FIELD_EXPRS = {
    "category": "nullif(shiftright(cell, 4), 0)",
    "day_of_week": "shiftright(cell, 1) & 7",
    "is_train": "cell & 1 = 1",
}


class SweepConfig(Enum):
    """How the model is fitted at each penalty."""

    # Damped weekday and category effects; categories are fitted on the unregularized residuals.
    STUDY = "study"
    # Damped weekday and category effects, exactly as in the final model.
    FINAL = "final"
    # All four effects use the same shrinkage, so penalty 0 gives the unregularized model.
    SUMMED = "summed"


def sweep(
    train: DataFrame,
    holdout: DataFrame,
    categories: Lookup | None = None,
    penalties: Sequence[float] = PENALTIES,
    form: SweepConfig = SweepConfig.STUDY,
    min_support: int = MIN_CATEGORY_SUPPORT,
) -> DataFrame:
    """Return the holdout ``rmse`` for each ``penalty``, with an ``is_best`` flag.

    Pass ``categories`` if the inputs have no ``genres`` column. Holdout rows with an unseen user or
    movie are not scored; a row with an unseen weekday makes the RMSE null.
    """
    ratings = with_calendar_features(
        union_with_label("is_train", {True: train, False: holdout}), "day_of_week"
    )
    movies, hot_users = run_concurrently(
        train.sparkSession,
        lambda: compute_movie_stats(train),
        lambda: HotKeys.of(ratings, ["user_id"]),
    )
    encoded = _build_category_codes(train, movies, categories, min_support).attach(
        ratings
    )
    return sweep_packed_ratings(
        SkewAwareGroups.around(pack_cells(encoded), hot_users), movies, penalties, form
    )


def pack_cells(df: DataFrame) -> DataFrame:
    """Pack the ``CELL_FIELD_EXPRS`` fields into ``cell`` and keep only the columns a fit needs."""
    return df.select(
        "user_id", "movie_id", "rating", expr(PACKED_CELL_EXPR).alias("cell")
    )


def unpack_cells(df: DataFrame) -> DataFrame:
    """Unpack ``cell`` into one column per field in ``CELL_FIELD_EXPRS``."""
    return df.withColumns({name: expr(sql) for name, sql in CELL_FIELD_EXPRS.items()})


def sweep_packed_ratings(
    by_user: SkewAwareGroups,
    movies: Lookup,
    penalties: Sequence[float],
    form: SweepConfig,
) -> DataFrame:
    """Run ``sweep`` on ``pack_cells`` output, where only categories with an effect have a code."""
    grid = PenaltyGrid([0, *penalties])
    groups = by_user.transform(partial(movies.attach, how="inner"))
    user_effects = groups.transform(
        partial(grid.user_effects, fitted=CELL_FIELD_EXPRS["is_train"])
    )
    cells = checkpoint(
        grid.errors(groups.join(user_effects, "user_id").rows(), "cell")
        .groupBy("cell")
        .agg(
            count("*").alias("n"),
            grid.totals().alias("total"),
            grid.squares().alias("squares"),
        )
    )
    cells = unpack_cells(cells).withColumn("plain_total", get("total", 0))
    errors = _score_cells(grid.unpack(cells, "total", "squares"), form)
    return mark_best(errors, "rmse", penalty=penalties)


def _build_category_codes(
    train: DataFrame, movies: Lookup, categories: Lookup | None, min_support: int
) -> Lookup:
    """Build a lookup of positive ``category`` codes for categories that meet ``min_support``."""

    def assign_codes(df: DataFrame, count_expr: Column) -> Lookup:
        supported = (
            df.groupBy("genres")
            .agg(count_expr.alias("n"))
            .filter(col("n") >= min_support)
        )
        code = (monotonically_increasing_id() + 1).alias("category")
        return Lookup.of(supported.select("genres", code), "genres", null_safe=True)

    if categories is None:
        return assign_codes(train, count("*"))
    movie_genres = categories.attach(movies.rows)
    encoded = assign_codes(movie_genres, F.sum("movie_n")).attach(movie_genres, "inner")
    return Lookup.of(encoded.select("movie_id", "category"), "movie_id")


def _score_cells(cells: DataFrame, form: SweepConfig) -> DataFrame:
    """Fit weekday and category effects on the training cells, and score the holdout cells."""
    *_, weekday, category = regularized(
        min_support=0, damped=form is not SweepConfig.SUMMED
    )
    n, total, unregularized_total, penalty = map(
        col, ("n", "total", "plain_total", "penalty")
    )

    def train_sum(value: Column, key: str) -> Column:
        return F.sum(when(col("is_train"), value)).over(
            Window.partitionBy("index", key)
        )

    day_n = train_sum(n, "day_of_week")
    day_effect = weekday.estimate(train_sum(total, "day_of_week"), day_n, penalty)
    if form is SweepConfig.STUDY:
        residual_total = (
            unregularized_total
            - n * train_sum(unregularized_total, "day_of_week") / day_n
        )
    else:
        residual_total = total - n * day_effect
    category_effect = when(col("category").isNull(), 0.0).otherwise(
        category.estimate(
            train_sum(col("left"), "category"), train_sum(n, "category"), penalty
        )
    )
    sse = shifted_sse(col("squares"), total, n, col("day_effect") + category_effect)
    # The cells are small but CPU-intensive; without a repartition Spark would use a single task.
    parallelism = cells.sparkSession.sparkContext.defaultParallelism
    return (
        cells.repartition(min(parallelism, len(PENALTIES)), "index")
        .withColumns({"day_effect": day_effect, "left": residual_total})
        .withColumn("squares", sse)
        .filter(~col("is_train"))
        .groupBy("index", "penalty")
        .agg(rmse_from_sse(col("squares"), n).alias("rmse"))
        .drop("index")
    )
