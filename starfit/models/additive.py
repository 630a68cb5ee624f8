"""The additive model: the global mean rating plus sequentially fitted effects.

Each effect is fitted once, on the residuals of the mean and the preceding effects. This is not a
joint least-squares fit; ``starfit.models.backfit`` approximates one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starfit.functions.calendar import CALENDAR_FEATURES
from starfit.functions.numeric import STAR_RANGE, clamp, double
from starfit.models.effects import Effect
from starfit.operators.enrich import (
    aggregate_rating_totals,
    roll_up_totals,
    with_calendar_features,
)
from starfit.operators.groups import SkewAwareGroups
from starfit.operators.lookup import Lookup, size_in_bytes
from starfit.operators.skew import HotKeys
from starfit.sources.scratch import checkpoint_with_metrics


@dataclass(frozen=True)
class AdditiveModel:
    """The global mean and one lookup table per effect, in fitting order."""

    mean: float | None
    tables: Mapping[Effect, Lookup]

    @classmethod
    def from_totals(cls, totals: DataFrame, effect: Effect) -> AdditiveModel:
        """Fit the mean and a first effect from ``aggregate_rating_totals`` on that effect's key."""
        return cls.from_centred(*centre(totals), effect)

    @classmethod
    def from_centred(
        cls, mean: float | None, centred_totals: Lookup, effect: Effect
    ) -> AdditiveModel:
        """Like ``from_totals``, but takes the output of ``centre``."""
        effect_df = build_effect_table(centred_totals.rows, effect)
        return cls(
            mean,
            {
                effect: centred_totals.derive(
                    effect_df, effect.key, null_safe=effect.is_coarse
                )
            },
        )

    @property
    def is_movie_and_user(self) -> bool:
        """Whether the model has exactly the movie and user effects."""
        return {e.name: e.key for e in self.tables} == {
            "movie": "movie_id",
            "user": "user_id",
        }

    def lookup(self, name: str) -> Lookup:
        """Return the named effect's lookup of ``n``, ``mean_residual`` and ``effect`` by key."""
        return {effect.name: table for effect, table in self.tables.items()}[name]

    def table(self, name: str) -> DataFrame:
        """Return the named effect's key, ``n`` and ``effect`` columns."""
        return self.lookup(name).rows.drop("mean_residual")

    def attach(self, df: DataFrame, known_only: bool = False) -> DataFrame:
        """Join each effect's value ``<name>_effect`` and support ``<name>_n`` onto ``df``.

        With ``known_only``, drop rows whose user or movie was not seen in training.
        """
        tables = {effect: table.near(df) for effect, table in self.tables.items()}
        # Join broadcast tables first, so that their keys need not be carried through a shuffle.
        for effect, table in sorted(
            tables.items(), key=lambda item: not item[1].is_small
        ):
            join_type = "inner" if known_only and not effect.is_coarse else "left"
            effect_cols = col("effect").alias(effect.column), col("n").alias(
                f"{effect.name}_n"
            )
            df = table.select(*effect_cols).attach(
                _with_keys(df, [effect.key]), join_type
            )
            if effect.unseen is not None:
                df = df.fillna({effect.column: effect.unseen})
        return df

    def prediction(self, n_effects: int | None = None) -> Column:
        """Sum the mean and the first ``n_effects`` effects (default all) on the output of ``attach``."""
        effects = list(self.tables)[:n_effects]
        return sum((col(effect.column) for effect in effects), double(self.mean))

    def predict(
        self,
        df: DataFrame,
        known_only: bool = False,
        bounds: tuple[float, float] = STAR_RANGE,
    ) -> DataFrame:
        """Add the effect columns, ``raw_prediction``, and ``prediction`` clamped to ``bounds``."""
        scored = self.attach(df, known_only).withColumn(
            "raw_prediction", self.prediction()
        )
        return scored.withColumn("prediction", clamp(col("raw_prediction"), bounds))

    def predict_by_user(
        self, user_groups: SkewAwareGroups, bounds: tuple[float, float] = STAR_RANGE
    ) -> DataFrame:
        """Run ``predict`` on rows partitioned by user, moving the user effects instead of the rows."""
        tables = {
            effect: (
                table.without_skew()
                if effect.key == "user_id"
                else table.skewed_like("n")
            )
            for effect, table in self.tables.items()
        }
        scored = replace(self, tables=tables).predict(
            user_groups.ordinary, bounds=bounds
        )
        if user_groups.hot is None:
            return scored
        return scored.unionByName(
            self.restricted_to(user_groups.hot).predict(user_groups.hot, bounds=bounds)
        )

    def with_residual(self, ratings: DataFrame) -> DataFrame:
        """Add the model's ``residual``, keeping only ratings of users and movies seen in training."""
        scored = self.attach(ratings, known_only=True)
        return scored.withColumn("residual", col("rating") - self.prediction())

    def with_residual_by_user(
        self, ratings: DataFrame, hot_keys: HotKeys | None = None
    ) -> SkewAwareGroups:
        """Like ``with_residual`` for movie and user effects only, partitioned by user in one shuffle."""
        movie_effects = (
            self.lookup("movie")
            .long_tailed("n")
            .select(col("effect").alias("movie_effect"))
        )
        user_effects = self.table("user").select(
            "user_id", col("effect").alias("user_effect")
        )
        residual = col("rating") - self.prediction()
        hot_keys = (
            HotKeys.of(ratings, ["user_id"]) if hot_keys is None else hot_keys
        ).in_small_partitions()
        groups = SkewAwareGroups.with_lookup(ratings, hot_keys, movie_effects)
        joined = groups.join(SkewAwareGroups.around(user_effects, hot_keys), "user_id")
        return joined.transform(lambda df: df.withColumn("residual", residual))

    def residual_totals(self, ratings: DataFrame, *keys: str) -> DataFrame:
        """Aggregate the rating count ``n`` and residual sum ``total`` by ``keys``."""
        return aggregate_rating_totals(
            self.with_residual(_with_keys(ratings, keys)), *keys, of="residual"
        )

    def next_effect(self, ratings: DataFrame, effect: Effect) -> DataFrame:
        """Compute the ``table`` for an additional effect without materializing it."""
        totals = self.residual_totals(ratings, effect.key)
        return build_effect_table(totals, effect).drop("mean_residual")

    def plus(self, effect: Effect, table: Lookup) -> AdditiveModel:
        """Return a copy of the model with ``effect`` appended."""
        return replace(self, tables={**self.tables, effect: table})

    def plus_coarse(self, effects: Sequence[Effect], totals: Lookup) -> AdditiveModel:
        """Return a copy with coarse effects fitted from residual totals grouped by all their keys."""
        model, residual_totals = self, totals.rows
        for effect in effects:
            effect_df = build_effect_table(
                roll_up_totals(residual_totals, effect.key), effect
            )
            model = model.plus(
                effect, totals.derive(effect_df, effect.key, null_safe=True)
            )
            sums = [
                F.sum(name).over(Window.partitionBy(effect.key))
                for name in ("total", "n")
            ]
            residual_totals = residual_totals.withColumn(
                "total", col("total") - col("n") * effect.estimate(*sums)
            )
        return model

    def for_rows_like_fitted(self) -> AdditiveModel:
        """Return a copy that infers hot keys from training counts, for training or holdout data."""
        tables = {
            effect: (
                table.long_tailed("n")
                if effect.key == "movie_id"
                else table.skewed_like("n")
            )
            for effect, table in self.tables.items()
        }
        return replace(self, tables=tables)

    def restricted_to(self, df: DataFrame) -> AdditiveModel:
        """Prune large effect tables to the keys in ``df``, to avoid shuffling them for a few rows."""

        def prune(table: Lookup) -> Lookup:
            keys, null_safe = table.keys, table.null_safe
            required_keys = Lookup.of(
                df.select(*keys).distinct(), *keys, null_safe=null_safe
            )
            matched = required_keys.without_skew().attach(table.rows, "left_semi")
            return Lookup.of(matched, *keys, null_safe=null_safe)

        tables = {effect: table.near(df) for effect, table in self.tables.items()}
        return replace(
            self, tables={e: t if t.is_small else prune(t) for e, t in tables.items()}
        )

    def without_coarse_effects(self) -> AdditiveModel:
        """Return a copy with only movie and user effects, which need no timestamps or catalogue."""
        return replace(
            self, tables={e: t for e, t in self.tables.items() if not e.is_coarse}
        )

    def with_fallback(self, default: float | None = 0.0) -> AdditiveModel:
        """Return a copy that uses ``default`` for unseen keys; None gives a null prediction."""
        return replace(
            self, tables={replace(e, unseen=default): t for e, t in self.tables.items()}
        )


def _with_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    missing = [
        key for key in keys if key in CALENDAR_FEATURES and key not in df.columns
    ]
    return with_calendar_features(df, *missing) if missing else df


def build_effect_table(totals: DataFrame, effect: Effect) -> DataFrame:
    """Build an effect's table from the per-group count ``n`` and residual sum ``total``."""
    total, n = col("total"), col("n")
    estimate = effect.estimate(total, n)
    return totals.select(
        effect.key, n, (total / n).alias("mean_residual"), estimate.alias("effect")
    )


def centre(totals: DataFrame, *keys: str) -> tuple[float | None, Lookup]:
    """Return the global mean and mean-centred totals, given per-group ``n`` and rating ``total``.

    The mean is collected while checkpointing the totals, so it needs no extra scan.
    """
    metrics = F.sum("total") / F.sum("n"), size_in_bytes(totals)
    totals, [mean, size_bytes] = checkpoint_with_metrics(totals, *metrics)
    return mean, Lookup(to_residual_totals(mean, totals), keys, size_bytes)


def to_residual_totals(mean: float | None, totals: DataFrame) -> DataFrame:
    """Convert each group's ``total`` from a sum of ratings to a sum of deviations from ``mean``."""
    return totals.withColumn("total", col("total") - col("n") * double(mean))


def fit(
    ratings: DataFrame, effects: Sequence[Effect], category_lookup: Lookup | None = None
) -> AdditiveModel:
    """Fit effects in order on complete ratings.

    Each effect takes one scan, except that trailing coarse effects share one. Pass
    ``category_lookup`` if the ratings lack ``genres``; it is joined only in the scans that need it.
    """
    first, *remaining = effects
    df = (
        category_lookup.attach(ratings)
        if category_lookup and first.key == "genres"
        else ratings
    )
    totals = aggregate_rating_totals(_with_keys(df, [first.key]), first.key)
    return fit_additional_effects(
        AdditiveModel.from_totals(totals, first), ratings, remaining, category_lookup
    )


def fit_additional_effects(
    model: AdditiveModel,
    ratings: DataFrame,
    effects: Sequence[Effect],
    category_lookup: Lookup | None = None,
) -> AdditiveModel:
    """Like ``fit``, but extends a model that was already fitted on the same ratings."""
    pending = list(effects)

    def aggregate_residuals(*keys: str) -> DataFrame:
        # Join genres as late as possible to avoid shuffling the genre strings.
        has_genre_effect = any(effect.key == "genres" for effect in model.tables)
        df = (
            category_lookup.attach(ratings)
            if category_lookup and has_genre_effect
            else ratings
        )
        if model.is_movie_and_user and not model.lookup("user").is_small:
            df = model.with_residual_by_user(_with_keys(df, keys)).rows()
        else:
            df = model.for_rows_like_fitted().with_residual(_with_keys(df, keys))
        if category_lookup and "genres" in keys and not has_genre_effect:
            df = category_lookup.attach(df)
        return aggregate_rating_totals(df, *keys, of="residual")

    while not all(effect.is_coarse for effect in pending):
        effect = pending.pop(0)
        table = build_effect_table(aggregate_residuals(effect.key), effect)
        model = model.plus(
            effect, Lookup.of(table, effect.key, null_safe=effect.is_coarse)
        )
    keys = [effect.key for effect in pending]
    return (
        model.plus_coarse(pending, Lookup.of(aggregate_residuals(*keys), *keys))
        if pending
        else model
    )
