"""Retrain on deliveries and promote the new model only if it is no worse than the serving model.

The registry folder holds the current ``ratings`` and ``movies``, each model and its movie catalogue
under ``models``, and promotion decisions under ``serving``. A decision is committed atomically after
everything it references, so an interrupted run leaves a complete model serving.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, sqrt, struct, when

from starfit.concurrency import run_concurrently
from starfit.functions.numeric import RANKING_DECIMALS
from starfit.models.additive import fit
from starfit.models.effects import Effect, regularized
from starfit.models.store import model_of, save_model
from starfit.operators.enrich import build_category_lookup
from starfit.operators.holdout import flag_seen_pairs
from starfit.operators.reshape import create_literal_df
from starfit.plans import merge
from starfit.schemas import RATING_COLUMNS
from starfit.sources.scratch import compute_metrics, materialize
from starfit.sources.tables import Tables
from starfit.sources.versions import Version, VersionedFolder

COMPARISON_SCHEMA = (
    "model STRING, n_fitted BIGINT, n_scored BIGINT, n_common BIGINT, rmse DOUBLE, "
    "is_serving BOOLEAN"
)


class ModelRegistry:
    """A folder of versioned models that tracks which version is serving."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.ratings = merge.open_ratings_table(spark, f"{folder}/ratings")
        self.movies = merge.open_movies_table(spark, f"{folder}/movies")
        self.models = VersionedFolder(spark, f"{folder}/models")
        self.decisions = VersionedFolder(spark, f"{folder}/serving")

    def serving(self) -> Version:
        """Return the saved version of the serving model."""
        number = self.decisions.latest().notes["model"]
        return next(
            version for version in self.models.versions() if version.number == number
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add the serving model's ``prediction`` column without reading the stored ratings."""
        return _with_prediction(self.serving(), df, "prediction")

    def retrain(
        self,
        initial_tables: Tables,
        rating_lines: DataFrame,
        movie_lines: DataFrame,
        holdout: DataFrame,
    ) -> DataFrame:
        """Upsert both deliveries, refit the serving model's effects, and serve the better model.

        The first run seeds the folder and trains the first serving model from ``initial_tables``.
        Both models are evaluated on the ``holdout`` rows without nulls that both can score and whose
        user-movie pair neither was trained on. Returns one row each for ``old`` and ``new``. If the
        deliveries change nothing, such as on a replay, the previous comparison is returned.
        """
        if not self.decisions.exists():
            self._decide(
                self._train(
                    initial_tables.ratings, initial_tables.movies, regularized()
                ),
                [],
                {},
            )
        if not self.ratings.exists():
            merge.create_ratings_table(initial_tables.ratings, self.ratings.folder.path)
        if not self.movies.exists():
            self.movies.replace(initial_tables.movies)
        run_concurrently(
            self.spark,
            lambda: merge.merge_rating_lines(self.ratings, rating_lines),
            lambda: merge.merge_movie_lines(self.movies, movie_lines),
        )
        tables = {"ratings": self.ratings, "movies": self.movies}
        table_versions = {
            name: table.folder.latest().number for name, table in tables.items()
        }
        if table_versions != self.decisions.latest().notes["judged"]:
            old, ratings = self.serving(), self.ratings.read()
            # Upserts never delete, so the current ratings include every pair from earlier training runs.
            new, unseen = run_concurrently(
                self.spark,
                lambda: self._train(
                    ratings, self.movies.read(), list(model_of(old).tables)
                ),
                lambda: materialize(
                    flag_seen_pairs(holdout, ratings).filter("NOT pair_seen")
                ),
            )
            self._decide(*_compare_models(old, new, unseen), table_versions)
        return self.decisions.latest().read("comparison")

    def _train(
        self, ratings: DataFrame, movies: DataFrame, effects: Sequence[Effect]
    ) -> Version:
        model = fit(ratings, effects, build_category_lookup(movies))
        [n_fitted] = compute_metrics(model.table("movie").select("n"), F.sum("n"))
        metadata = {"n_fitted": n_fitted or 0}
        return save_model(
            self.spark, model, self.models.path, {"catalogue": movies}, metadata
        )

    def _decide(
        self, model: Version, comparison: list[tuple], table_versions: Mapping[str, int]
    ) -> None:
        df = create_literal_df(self.spark, comparison, COMPARISON_SCHEMA).coalesce(1)
        self.decisions.publish(
            {"comparison": df}, {"model": model.number, "judged": table_versions}
        )


def _with_prediction(version: Version, df: DataFrame, output_column: str) -> DataFrame:
    inputs = df.drop(output_column)
    with_genres = build_category_lookup(version.read("catalogue")).attach(
        inputs.select(struct("*").alias("_row"), "user_id", "movie_id", "rated_at")
    )
    return (
        model_of(version)
        .predict(with_genres)
        .select("_row.*", col("prediction").alias(output_column))
    )


def _compare_models(
    old: Version, new: Version, holdout: DataFrame
) -> tuple[Version, list[tuple]]:
    """Return the model version to serve and the comparison rows matching ``COMPARISON_SCHEMA``."""
    models = {"old": old, "new": new}
    scored = holdout.select(*RATING_COLUMNS)
    for name, version in models.items():
        scored = _with_prediction(version, scored, name)
    is_common = col("old").isNotNull() & col("new").isNotNull()
    squared_errors = [
        when(is_common, (col("rating") - col(name)) ** 2) for name in models
    ]
    n_common, old_rmse, new_rmse, *n_scored = compute_metrics(
        scored,
        count_if(is_common),
        *[sqrt(avg(e)) for e in squared_errors],
        *map(count, models),
    )
    should_promote = n_common and round(new_rmse, RANKING_DECIMALS) <= round(
        old_rmse, RANKING_DECIMALS
    )
    selected = new if should_promote else old
    return selected, [
        (name, version.notes["n_fitted"], n, n_common, rmse, version is selected)
        for (name, version), n, rmse in zip(
            models.items(), n_scored, (old_rmse, new_rmse)
        )
    ]
