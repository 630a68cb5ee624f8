"""Sketch-based approximate aggregations, for cases where exact results would need a full shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
)

from starfit.functions.text import distinct_genres
from starfit.operators.enrich import with_calendar_features
from starfit.operators.lookup import Lookup

# HyperLogLog with 2**14 registers has a standard error below 1%.
HLL_PRECISION = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
HEAVY_HITTER_MIN_SHARE = 0.005


def estimate_genre_reach(
    ratings: DataFrame, movies: DataFrame, precision: int = HLL_PRECISION
) -> DataFrame:
    """Estimate the number of distinct users and movies per individual genre and year.

    Rows with a null year cover all years and are computed by merging the yearly sketches.
    """
    genres = movies.select(
        "movie_id", explode(distinct_genres(col("genres"))).alias("genre")
    )
    yearly = (
        Lookup.of_stored(genres, "movie_id")
        .attach(with_calendar_features(ratings, "rating_year"), "inner")
        .groupBy("genre", "rating_year")
        .agg(
            count("*").alias("n"),
            hll_sketch_agg("user_id", precision).alias("users"),
            hll_sketch_agg("movie_id", precision).alias("movies"),
        )
    )
    return yearly.groupingSets(
        [["genre", "rating_year"], ["genre"]], "genre", "rating_year"
    ).agg(
        F.sum("n").alias("n"),
        hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
        hll_sketch_estimate(hll_union_agg("movies")).alias("approx_movies"),
    )


def approx_percentiles(
    df: DataFrame, key: str, column: str, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return the group size and approximate percentile of ``column`` per ``key`` and ``pct``."""
    estimates = percentile_approx(
        column, [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    groups = df.groupBy(key).agg(
        count("*").alias("n"),
        lit(list(percentiles)).alias("pct"),
        estimates.alias(column),
    )
    exploded = groups.select(key, "n", inline(arrays_zip("pct", column)))
    return exploded.select(key, "pct", "n", column)


def find_heavy_hitters(
    ratings: DataFrame, min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Return the movies and users with at least ``min_share`` of all ratings, and their counts.

    The first pass finds candidates with a fixed number of Misra-Gries counters, which gives no
    false negatives. The second pass counts only those candidates, which avoids shuffling all IDs.
    """
    candidates = ratings.freqItems(["movie_id", "user_id"], min_share / 2).first()

    def mask_non_candidates(kind: str) -> Column:
        key = col(f"{kind}_id")
        entity = when(key.isin(candidates[f"{kind}_id_freqItems"]), key)
        return struct(lit(kind).alias("kind"), entity.alias("entity_id"))

    counts = (
        ratings.select(
            inline(array(mask_non_candidates("movie"), mask_non_candidates("user")))
        )
        .groupBy("kind", "entity_id")
        .agg(count("*").alias("approx_n"))
        .withColumn(
            "share",
            col("approx_n") / F.sum("approx_n").over(Window.partitionBy("kind")),
        )
    )
    return counts.filter(
        col("entity_id").isNotNull() & (col("share") >= min_share)
    ).drop("share")
