"""User segmentation by preference for the main genres."""

from __future__ import annotations

import math
import warnings
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lit, var_pop, when

from starfit.models.additive import AdditiveModel
from starfit.models.convergence import ConvergenceWarning
from starfit.models.effects import DEFAULT_PENALTY
from starfit.operators.genres import MAIN_GENRES
from starfit.operators.lookup import Lookup
from starfit.sources.scratch import checkpoint

# K-means converges once no centroid moves by this fraction of the preferences' standard deviation.
CONVERGENCE_TOLERANCE = 0.005


def compute_genre_preferences(
    model: AdditiveModel,
    ratings: DataFrame,
    movies: DataFrame,
    genres: Sequence[str] = MAIN_GENRES,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Return each user's regularized mean residual per genre, with one column for each genre.

    A movie counts towards every genre that its ``genres`` string contains.
    """
    flags = {genre.lower(): col("genres").contains(genre) for genre in genres}
    genre_lookup = Lookup.of_stored(
        movies.withColumns(flags).select("movie_id", *flags), "movie_id"
    )

    def preference(name: str) -> Column:
        total = F.sum(when(col(name), col("residual")).otherwise(0.0))
        return (total / (count_if(name) + penalty)).alias(name)

    return (
        model.with_residual(genre_lookup.attach(ratings))
        .groupBy("user_id")
        .agg(*map(preference, flags))
    )


def segment_users(
    preferences: DataFrame, k: int, seed: int = 1, max_iter: int = 300
) -> DataFrame:
    """Add ``segment``, 0 to ``k - 1``, by running k-means on all columns except ``user_id``.

    Iterates until the centroids converge, and emits a warning if ``max_iter`` is reached.
    """
    preferences = checkpoint(preferences)
    feature_cols = preferences.drop("user_id").columns
    variance = preferences.agg(sum(map(var_pop, feature_cols))).first()[0]
    if not variance:
        return preferences.withColumn("segment", lit(0))
    features = preferences.withColumn("features", array_to_vector(array(*feature_cols)))
    stop_params = {
        "maxIter": max_iter,
        "tol": CONVERGENCE_TOLERANCE * math.sqrt(variance),
    }
    # MLlib's default solver fails when there are fewer distinct points than segments.
    kmeans = KMeans(
        k=k, seed=seed, solver="row", predictionCol="segment", **stop_params
    ).fit(features)
    if kmeans.summary.numIter >= max_iter:
        message = f"the segments had not settled after {max_iter} passes"
        warnings.warn(message, ConvergenceWarning, stacklevel=2)
    return kmeans.transform(features).drop("features")
