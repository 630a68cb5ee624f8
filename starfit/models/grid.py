"""Grid search over penalties for the movie and user effects.

A movie's count and total determine its effect at any penalty, so one pass over the ratings can
compute a column per penalty, and the number of scans does not grow with the grid. The columns are
SQL strings, which are much faster to build when there are hundreds. They are also non-nullable:
without null checks, Spark's generated methods stay small enough for the JVM to compile with up to
about 50 penalties.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    get,
    posexplode,
    row_number,
)

from starfit.functions.numeric import double
from starfit.models.additive import centre
from starfit.operators.enrich import aggregate_rating_totals
from starfit.operators.lookup import Lookup

# 0, 0.25, ..., 10
PENALTIES = tuple(i / 4 for i in range(41))
# Errors equal to this many decimals are tied; smaller differences come from summation order.
ERROR_DECIMALS = 12


def compute_movie_stats(train: DataFrame) -> Lookup:
    """Return the global ``mean``, count ``movie_n`` and centred sum ``movie_total`` per movie."""
    return movie_stats_from_centred(
        *centre(aggregate_rating_totals(train, "movie_id"), "movie_id")
    )


def movie_stats_from_centred(mean: float | None, movies: Lookup) -> Lookup:
    """Build the ``compute_movie_stats`` lookup from the output of ``centre`` on movie totals."""
    n = col("n").alias("movie_n")
    total = col("total").alias("movie_total")
    return movies.select(n, total, double(mean).alias("mean"))


class PenaltyGrid:
    """Per-penalty transformations of ratings joined to the output of ``compute_movie_stats``."""

    def __init__(self, penalties: Iterable[float]) -> None:
        self.penalties = sorted({float(penalty) for penalty in penalties})
        if not self.penalties or self.penalties[0] < 0:
            raise ValueError("give at least one penalty, and none below 0")

    def _each(self, template: str) -> list[str]:
        """Render a SQL template once per penalty.

        ``{p}`` is the penalty, ``{i}`` its index and ``{x}`` the residual after the movie effect.
        """
        template = template.replace(
            "{x}", "(_gap - coalesce(try_divide(_total, _n + {p}), 0D))"
        )
        return [template.format(i=i, p=f"{p}D") for i, p in enumerate(self.penalties)]

    @staticmethod
    def _with_terms(df: DataFrame, condition: str = "true") -> DataFrame:
        return df.selectExpr(
            "*",
            f"coalesce(if({condition}, rating - mean, NULL), 0D) AS _gap",
            f"coalesce(if({condition}, movie_total, NULL), 0D) AS _total",
            "coalesce(double(movie_n), 1D) AS _n",
        )

    def user_effects(
        self, df: DataFrame, *keys: str, fitted: str = "true"
    ) -> DataFrame:
        """Return ``user_n`` and the user effect at each penalty, grouped by user and ``keys``.

        Rows that fail the ``fitted`` condition are ignored. Filtering them out first would give
        the same result, but would prevent fitting and scoring from reusing the same shuffle.
        """
        n = f"count_if({fitted})"
        effects = self._each(
            "coalesce(try_divide(sum({x}), " + n + " + {p}), 0D) AS user_{i}"
        )
        by_user = self._with_terms(df, fitted).groupBy("user_id", *keys)
        return by_user.agg(*map(expr, [f"{n} AS user_n", *effects])).filter(
            "user_n > 0"
        )

    def attach_effects(self, train: DataFrame, holdout: DataFrame) -> DataFrame:
        """Inner-join movie stats and user effects to the holdout, as input for ``errors``.

        This materializes a row of effects per user, so it is best suited to small grids.
        """
        movies = compute_movie_stats(train)
        users = Lookup.of(self.user_effects(movies.attach(train, "inner")), "user_id")
        return users.attach(movies.attach(holdout, "inner"), "inner")

    def errors(
        self, df: DataFrame, *keep_cols: str, user_penalty: str | None = None
    ) -> DataFrame:
        """Select ``keep_cols`` and the error at each penalty from rows joined to ``user_effects``.

        User effects use the movie penalty unless ``user_penalty`` names a column to use instead.
        """
        rescale = (
            f" * (user_n + {{p}}) / (user_n + {user_penalty})" if user_penalty else ""
        )
        errors = self._each("{x} - user_{i}" + rescale + " AS error_{i}")
        return self._with_terms(df).selectExpr(*keep_cols, *errors)

    def totals(self) -> Column:
        """Aggregate the ``errors`` columns into an array of sums, one per penalty."""
        return expr(f"array({', '.join(self._each('sum(error_{i})'))})")

    def squares(self) -> Column:
        """Aggregate the ``errors`` columns into an array of sums of squares, one per penalty."""
        return expr(f"array({', '.join(self._each('sum(error_{i} * error_{i})'))})")

    def values(self) -> Column:
        """Return the penalties as an array column."""
        return expr(f"array({', '.join(self._each('{p}'))})")

    def unpack(self, df: DataFrame, *array_cols: str) -> DataFrame:
        """Explode each row by ``penalty``, replacing each array with its element at ``index``."""
        exploded = df.select("*", posexplode(self.values()).alias("index", "penalty"))
        return exploded.withColumns({name: get(name, "index") for name in array_cols})

    def rmse_by(self, errors: DataFrame, key: str) -> DataFrame:
        """Compute ``rmse`` per ``key`` and ``penalty`` from the output of ``errors``."""
        stats = errors.groupBy(key).agg(
            count("*").alias("n"), self.squares().alias("squares")
        )
        return self.unpack(stats, "squares").selectExpr(
            key, "penalty", "sqrt(squares / n) AS rmse"
        )


def mark_best(errors: DataFrame, error_col: str, **axes: Iterable[float]) -> DataFrame:
    """Return every grid point, even those without scored rows, with its errors and ``is_best``.

    The best point has the lowest error, with ties broken by the lowest penalties.
    """
    points = errors.sparkSession.range(1, numPartitions=1)
    for name, penalties in axes.items():
        points = points.withColumn(name, explode(PenaltyGrid(penalties).values()))
    # Safe to broadcast: at most one row per grid point, regardless of the number of ratings.
    results = points.drop("id").join(broadcast(errors), list(axes), "left")
    window = Window.orderBy(F.round(error_col, ERROR_DECIMALS).asc_nulls_last(), *axes)
    return results.withColumn("is_best", row_number().over(window) == 1).orderBy(*axes)


def get_best_penalty(errors: DataFrame) -> float:
    """Return the ``penalty`` selected by ``mark_best``."""
    return errors.filter("is_best").first()["penalty"]
