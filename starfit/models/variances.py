"""Estimate each effect's penalty from variance components, with no holdout set or grid search.

Each residual is modelled as a group offset plus noise, both normal with mean 0. The best estimate
of the offset is then the group's total divided by ``n + noise variance / group variance``, so that
variance ratio is the penalty. The likelihood of the two variances depends on the data only through
two sums per group size. N ratings have fewer than sqrt(2N) distinct group sizes, so Spark needs
only one pass over the group totals per effect.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, var_pop

from starfit.functions.aggregates import rmse
from starfit.functions.numeric import double
from starfit.models.additive import AdditiveModel, centre, build_effect_table
from starfit.models.effects import Effect, regularized
from starfit.operators.enrich import with_calendar_features
from starfit.operators.genres import MIN_CATEGORY_SUPPORT
from starfit.operators.lookup import Lookup
from starfit.operators.reshape import summarise

# A within-group variance below this is treated as floating-point noise.
VARIANCE_EPSILON = 1e-20
# The group variance is treated as 0 if even the largest group's shrinkage weight is below this.
WEIGHT_EPSILON = 1e-9
BRACKETS_PER_DECADE = 16
BISECTION_STEPS = 50


@dataclass(frozen=True)
class VarianceComponents:
    """Group and noise variances; both are None if there is no within-group variation."""

    group: float | None
    noise: float | None

    @property
    def penalty(self) -> float | None:
        """The noise-to-group variance ratio, or None if the groups should have no effect."""
        return self.noise / self.group if self.group else None


def estimate_variances(groups: DataFrame) -> VarianceComponents:
    """Estimate maximum-likelihood variances from each group's ``n``, ``total`` and ``spread``.

    Given the variance ratio, the optimal noise variance has a closed form. That leaves one
    equation, the EM fixed point. It is solved by bisection, because EM converges slowly when the
    group variance is near 0, and may stop at a local maximum if group sizes are unbalanced.
    """
    between = (col("total") ** 2 / col("n")).alias("between")
    sums = groups.select("n", lit(1), between, "spread").groupBy("n").sum().toArrow()
    sizes, n_rows, n_groups, between_ss, within_ss = (
        column.to_numpy() for column in sums.columns
    )
    n = int(n_rows.sum())
    total_within_ss = within_ss.sum()
    if total_within_ss <= n * VARIANCE_EPSILON:
        return VarianceComponents(None, None)

    def noise_variance(ratio: float) -> float:
        return float(total_within_ss + np.sum(between_ss / (1 + sizes * ratio))) / n

    def deviance(ratio: float) -> float:
        return n * math.log(noise_variance(ratio)) + n_groups @ np.log1p(sizes * ratio)

    def is_decreasing(ratio: float) -> bool:
        inflation = 1 + sizes * ratio
        return np.sum(n_rows / inflation) * noise_variance(ratio) < np.sum(
            sizes * between_ss / inflation**2
        )

    def find_minimum(low: float, high: float) -> float:
        for _ in range(BISECTION_STEPS):
            middle = (low + high) / 2
            low, high = (middle, high) if is_decreasing(middle) else (low, middle)
        return float(low)

    # The deviance can only increase beyond the upper bound.
    lower = WEIGHT_EPSILON / sizes.max()
    upper = 1 + 2 * n * between_ss.sum() / total_within_ss
    bounds = np.geomspace(
        lower, upper, math.ceil(BRACKETS_PER_DECADE * math.log10(upper / lower))
    )
    decreasing = np.array([is_decreasing(bound) for bound in bounds])
    local_minima = [
        find_minimum(*bounds[i : i + 2])
        for i in np.flatnonzero(decreasing[:-1] > decreasing[1:])
    ]
    ratio = min([0.0, *local_minima], key=deviance)
    return VarianceComponents(ratio * noise_variance(ratio), noise_variance(ratio))


@dataclass(frozen=True)
class SelfTunedModel:
    """An additive model and the variance components behind its penalties, keyed by effect name."""

    model: AdditiveModel
    variances: dict[str, VarianceComponents]

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        categories: Lookup,
        min_support: int = MIN_CATEGORY_SUPPORT,
    ) -> SelfTunedModel:
        """Fit the four effects on complete ratings, using the same three scans as a regular fit.

        Unseen groups get an effect of 0, the expected value of their offset.
        """
        movie, user, *coarse_effects = regularized(
            min_support=min_support, damped=False
        )
        mean, movies = centre(_compute_moments(ratings, "rating", movie.key))
        tuned = cls(AdditiveModel(mean, {}), {})._plus(movie, movies)
        tuned = tuned._plus(
            user,
            Lookup.of(_compute_moments(tuned._left(ratings), "residual", user.key)),
        )

        residuals = categories.attach(
            tuned._left(with_calendar_features(ratings, "day_of_week"))
        )
        moments = Lookup.of(
            _compute_moments(
                residuals, "residual", *[effect.key for effect in coarse_effects]
            )
        )
        cells = moments.rows
        n = col("n")
        total = col("total")
        for effect in coarse_effects:
            group_total, group_n = (
                F.sum(x).over(Window.partitionBy(effect.key)) for x in (total, n)
            )
            within_ss = col("spread") + n * (total / n - group_total / group_n) ** 2
            sums = [F.sum(name).alias(name) for name in ("n", "total", "spread")]
            groups = (
                cells.withColumn("spread", within_ss).groupBy(effect.key).agg(*sums)
            )
            tuned = tuned._plus(effect, moments.derive(groups))
            *_, fitted_effect = tuned.model.tables
            cells = cells.withColumn(
                "total", total - n * fitted_effect.estimate(group_total, group_n)
            )
        return tuned

    def errors(self, holdout: DataFrame) -> DataFrame:
        """Return the variances, penalty and ``rmse`` after adding each ``kind`` of effect.

        Expects complete holdout ratings with ``genres``. Unseen users and movies are not scored.
        """
        effect_metrics = [
            {
                "kind": kind,
                "group_variance": double(components.group),
                "noise_variance": double(components.noise),
                "penalty": double(components.penalty),
                "rmse": rmse(col("rating"), self.model.prediction(n_effects)),
            }
            for n_effects, (kind, components) in enumerate(
                self.variances.items(), start=1
            )
        ]
        return summarise(self.model.attach(holdout, known_only=True), effect_metrics)

    def _left(self, ratings: DataFrame) -> DataFrame:
        return self.model.for_rows_like_fitted().with_residual(ratings)

    def _plus(self, effect: Effect, groups: Lookup) -> SelfTunedModel:
        variances = estimate_variances(groups.rows)
        effect = replace(effect, penalty=variances.penalty or math.inf, unseen=0.0)
        effect_table = build_effect_table(groups.rows, effect)
        model = self.model.plus(
            effect, groups.derive(effect_table, effect.key, null_safe=effect.is_coarse)
        )
        return SelfTunedModel(model, {**self.variances, effect.name: variances})


def _compute_moments(df: DataFrame, value_col: str, *keys: str) -> DataFrame:
    """Return ``n``, ``total`` and ``spread`` (the sum of squared deviations) for each group."""
    n = count("*")
    within_ss = (var_pop(value_col) * n).alias("spread")
    return df.groupBy(*keys).agg(
        n.alias("n"), F.sum(value_col).alias("total"), within_ss
    )
