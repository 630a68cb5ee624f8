"""Top-k recommendations of unrated movies from the additive model.

The model ranks movies in the same order for every user, so a user's recommendations are the top of
one global ranking, excluding the movies they rated. This avoids a cross join of users and movies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bit_or,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    posexplode,
    sequence,
    transform,
    when,
)

from starfit.functions.numeric import clamp, round_for_ranking, double
from starfit.models.additive import fit
from starfit.models.effects import DEFAULT_PENALTY, movie_and_user_effects
from starfit.operators.lookup import Lookup
from starfit.operators.ranking import top_k_per_group, with_place
from starfit.operators.reshape import union_tables
from starfit.sources.scratch import checkpoint

# Movies per page of the ranking; one BIGINT bitmask records which of them a user has rated.
PAGE_SIZE = 64


def recommend_unseen(
    ratings: DataFrame,
    movies: DataFrame,
    k: int,
    penalty: float = DEFAULT_PENALTY,
    by_popularity: bool = False,
) -> DataFrame:
    """Return each user's top ``k`` unrated catalogue movies by predicted rating.

    The scan that fits the user effects also builds each user's bitmask for the ranking's first
    page, which is enough for most users. Later pages are only checked for users with fewer than
    ``k`` unrated movies on the first. With ``by_popularity``, movies are ranked by rating count
    instead of movie effect.
    """
    movie_effect, user_effect = movie_and_user_effects(penalty)
    model = fit(ratings, [movie_effect])
    score = col("n") if by_popularity else round_for_ranking(col("effect"))
    ranking = _rank_movies(
        model.table("movie").join(movies, "movie_id", "left_semi"), score
    )
    ranked_ratings = ranking.select("position").attach(ratings)
    users = checkpoint(
        model.with_residual(ranked_ratings)
        .groupBy("user_id")
        .agg(
            user_effect.estimate(F.sum("residual"), count("*")).alias("user_effect"),
            bit_or(
                when(col("position") < PAGE_SIZE, _position_bitmask()).otherwise(0)
            ).alias("rated"),
            least(count("position"), F.max("position") + 1).alias("most_rated"),
        )
    )
    fits_first_page = PAGE_SIZE - bit_count("rated") >= k
    top_unrated = posexplode(F.slice(_unrated_positions(lit(0), k), 1, k)).alias(
        "index", "position"
    )
    recs = users.filter(fits_first_page).select("user_id", "user_effect", top_unrated)
    recs = recs.withColumn("place", col("index") + 1)
    if not users.filter(~fits_first_page).isEmpty():
        recs = union_tables(
            [
                recs,
                _recommend_for_heavy_users(
                    users.filter(~fits_first_page).drop("rated"), ranked_ratings, k
                ),
            ]
        )

    # The inner join drops positions past the end of the ranking, so a user may get fewer than k.
    joined = ranking.derive(ranking.rows, "position").attach(recs, "inner")
    prediction = clamp(double(model.mean) + col("effect") + col("user_effect"))
    return joined.select("user_id", "place", "movie_id", prediction.alias("prediction"))


def _rank_movies(effects: DataFrame, score: Column) -> Lookup:
    """Return each movie's ``effect`` and zero-based ``position`` by descending score."""
    candidates = effects.withColumn("merit", score)
    ranked = with_place(candidates, [desc("merit"), "movie_id"], dtype="bigint")
    return Lookup.of(
        ranked.selectExpr("movie_id", "effect", "place - 1 AS position"), "movie_id"
    )


def _position_bitmask() -> Column:
    return expr(f"shiftleft(1L, int(position % {PAGE_SIZE}))")


def _unrated_positions(page: Column, k: int) -> Column:
    """Return a page's first positions not set in ``rated``: at least ``k``, or all if fewer."""
    offsets = sequence(lit(0), least(bit_count("rated") + k, lit(PAGE_SIZE)) - 1)
    unrated = F.filter(offsets, lambda offset: bit_get("rated", offset) == 0)
    return transform(unrated, lambda offset: (page * PAGE_SIZE + offset).cast("bigint"))


def _recommend_for_heavy_users(
    users: DataFrame, ranked_ratings: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` unrated positions for users who need more than the first page.

    For a user who rated ``r`` ranked movies, only the first ``r + k`` positions need checking.
    """
    bitmasks = (
        Lookup.of(users.select("user_id"), "user_id")
        .attach(ranked_ratings, "left_semi")
        .groupBy("user_id", expr(f"position div {PAGE_SIZE}").alias("page"))
        .agg(bit_or(_position_bitmask()).alias("rated"))
    )
    last_page = expr(f"(most_rated + {k - 1}) div {PAGE_SIZE}")
    candidates = (
        users.withColumn("page", explode(sequence(lit(0), last_page)))
        .join(bitmasks, ["user_id", "page"], "left")
        .fillna({"rated": 0})
        .select(
            "user_id",
            "user_effect",
            explode(_unrated_positions(col("page"), k)).alias("position"),
        )
    )
    return top_k_per_group(candidates, ["user_id"], ["position"], k)
