"""Smooth annual seasonality, fitted to the residuals of an additive model.

Weekly means are noisy and discontinuous, and week 53 has only a day or two. Instead, the curve is a
cyclic cubic spline with a second-difference penalty (Eilers and Marx, "Flexible smoothing with
B-splines and penalties", 1996). Ratings on the same day of the year have identical rows in the
design matrix, so one aggregation into 366 groups gives the exact normal equations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit

from starfit.functions.aggregates import rmse
from starfit.functions.calendar import day_of_year
from starfit.functions.numeric import clamp
from starfit.models.additive import AdditiveModel
from starfit.operators.reshape import create_literal_df
from starfit.sources.scratch import compute_metrics

DAYS_IN_LEAP_YEAR = 366
N_KNOTS = 12
SMOOTHING_PENALTY = 1000.0
CURVE_SCHEMA = (
    "day_of_year INT, n BIGINT, effect DOUBLE, baseline_rmse DOUBLE, rmse DOUBLE"
)


def cyclic_spline_basis(n_knots: int) -> np.ndarray:
    """Return the cyclic cubic B-spline basis: a row per day, a column per evenly spaced knot."""
    if n_knots < 4:
        raise ValueError(f"a cyclic cubic spline needs at least 4 knots, not {n_knots}")
    offsets = np.arange(DAYS_IN_LEAP_YEAR)[
        :, None
    ] * n_knots / DAYS_IN_LEAP_YEAR - np.arange(n_knots)
    distance = np.abs((offsets + n_knots / 2) % n_knots - n_knots / 2)
    return (np.maximum(2 - distance, 0) ** 3 - 4 * np.maximum(1 - distance, 0) ** 3) / 6


@dataclass(frozen=True)
class SeasonalModel:
    """An additive model plus daily effects and training rating counts, indexed from 1 January."""

    base: AdditiveModel
    effects: np.ndarray
    counts: np.ndarray

    @classmethod
    def fit(
        cls,
        base: AdditiveModel,
        ratings: DataFrame,
        n_knots: int = N_KNOTS,
        smoothing: float = SMOOTHING_PENALTY,
    ) -> SeasonalModel:
        """Fit the curve in one scan of the complete ratings that ``base`` was fitted on.

        Minimizes the squared residuals plus ``smoothing`` times the squared second differences of
        the spline weights. Days without ratings are interpolated; empty input gives a zero curve.
        """
        basis = cyclic_spline_basis(n_knots)
        counts = np.zeros(DAYS_IN_LEAP_YEAR, np.int64)
        totals = np.zeros(DAYS_IN_LEAP_YEAR)
        by_day = base.for_rows_like_fitted().residual_totals(ratings, "day_of_year")
        for day, n, total in by_day.collect():
            counts[day - 1], totals[day - 1] = n, total
        identity = np.eye(n_knots)
        second_diff = (
            np.roll(identity, 1, axis=1) - 2 * identity + np.roll(identity, -1, axis=1)
        )
        normal_matrix = (
            basis.T @ (counts[:, None] * basis)
            + smoothing * second_diff.T @ second_diff
        )
        return cls(
            base, basis @ np.linalg.lstsq(normal_matrix, basis.T @ totals)[0], counts
        )

    def effect(self) -> Column:
        """Return the seasonal effect for a row's ``rated_at``."""
        return get(lit(self.effects), day_of_year(col("rated_at")) - 1)

    def predict(self, df: DataFrame, known_only: bool = False) -> DataFrame:
        """Like ``AdditiveModel.predict``, but also applies a ``season_effect``."""
        scored = self.base.attach(df, known_only).withColumn(
            "season_effect", self.effect()
        )
        raw_prediction = self.base.prediction() + col("season_effect")
        return scored.withColumns(
            {"raw_prediction": raw_prediction, "prediction": clamp(raw_prediction)}
        )

    def curve(self, holdout: DataFrame) -> DataFrame:
        """Return each day's ``n`` and ``effect``, and the holdout RMSE without and with the curve.

        Expects complete holdout ratings. Only users and movies seen in training are scored.
        """
        baseline = self.base.prediction().alias("baseline")
        scored = self.predict(holdout, known_only=True).select(
            "rating", baseline, "raw_prediction"
        )
        errors = compute_metrics(
            scored, *[rmse(col("rating"), col(c)) for c in scored.columns[1:]]
        )
        days = zip(
            range(1, DAYS_IN_LEAP_YEAR + 1), self.counts.tolist(), self.effects.tolist()
        )
        return create_literal_df(
            holdout.sparkSession, [(*day, *errors) for day in days], CURVE_SCHEMA
        )
