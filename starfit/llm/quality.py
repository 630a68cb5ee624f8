"""Text quality scoring with Gaussian kernel ridge regression over text statistics.

Random Fourier features reduce the problem to linear ridge regression, whose normal equations are
accumulated per partition. Isotonic regression then calibrates the scores into probabilities.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    count,
    floor,
    greatest,
    least,
    lit,
    pmod,
    stddev_pop,
)

from starfit.llm.documents import annotate_documents
from starfit.llm.kernels import quality as kernel
from starfit.llm.kernels.quality import STATISTICS, FourierFeatures, QualityModel
from starfit.llm.training import get_labelled_texts
from starfit.sources.scratch import materialize

N_FOLDS = 4
# Number of bins between 0 and 1 that ridge scores are grouped into before calibration.
CALIBRATION_STEPS = 1000
# Floor on the standard deviation, so near-constant training statistics do not dominate distances.
MIN_SPREAD = 0.05


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` columns, computed on the full text; all 0 for null or empty text."""
    return annotate_documents(
        docs, kernel.describe, ", ".join(f"{name} DOUBLE" for name in STATISTICS)
    )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "quality",
    n_features: int = 256,
    bandwidth: float = 4.0,
    ridge: float = 0.05,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on all documents labelled 0 or 1 in ``column``; see ``get_labelled_texts``.

    ``bandwidth`` is in standard deviations of each statistic. The normal equations are accumulated
    per fold, so calibration uses out-of-fold scores without an extra pass. Duplicate texts are
    assigned to the same fold. Texts far from the training data get ridge scores near 0. If there
    are no labels, all scores are 0.5.
    """
    fold = pmod("text_hash", lit(N_FOLDS)).alias("fold")
    text_stats = with_text_statistics(get_labelled_texts(docs, labels, column))
    train_df = materialize(text_stats.select(fold, "label", *STATISTICS))
    stddevs = train_df.agg(
        *[greatest(stddev_pop(name), lit(MIN_SPREAD)) for name in STATISTICS]
    )
    features = FourierFeatures.draw(
        bandwidth * np.array(stddevs.first()), n_features, seed
    )

    def solve_ridge(equations: np.ndarray) -> np.ndarray:
        return np.linalg.solve(
            equations[:, :-1] + ridge * np.eye(n_features), equations[:, -1]
        )

    fold_equations = _compute_normal_equations(train_df, features)
    total_equations = fold_equations.sum(axis=0)
    fold_weights = np.array(
        [solve_ridge(total_equations - held_out) for held_out in fold_equations]
    )
    scorer = partial(kernel.score_out_of_fold, features=features, weights=fold_weights)
    calibration = _fit_calibration(
        train_df.mapInArrow(scorer, "label INT, ridge_score DOUBLE")
    )
    return QualityModel(features, solve_ridge(total_equations), *calibration)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (the probability of label 1) and the uncalibrated ``ridge_score`` to each row.

    Scores depend only on the text, which is never truncated. Null text is treated as empty, and
    duplicate rows get the same scores. Existing columns with these names are overwritten, and empty
    input returns an empty result. Does not shuffle.
    """
    return annotate_documents(docs, model.score, "score DOUBLE, ridge_score DOUBLE")


def isotonic_regression(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Fit a non-decreasing sequence to weighted values with the pool adjacent violators algorithm."""
    blocks: list[tuple[float, float, int]] = []
    for value, weight in zip(values, weights, strict=True):
        length = 1
        while blocks and blocks[-1][0] > value:
            prev_value, prev_weight, prev_length = blocks.pop()
            value = (prev_value * prev_weight + value * weight) / (prev_weight + weight)
            weight, length = weight + prev_weight, length + prev_length
        blocks.append((value, weight, length))
    return np.repeat(
        [value for value, _, _ in blocks], [length for _, _, length in blocks]
    )


def _compute_normal_equations(
    train_df: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Compute each fold's normal equations, summing on executors and collecting only the totals."""
    schema = "equation BIGINT, terms ARRAY<DOUBLE>"
    n_features = len(features.phases)
    partial_sums = train_df.mapInArrow(
        partial(features.normal_equations, folds=N_FOLDS), schema
    )
    totals = (
        partial_sums.repartition("equation")
        .mapInArrow(kernel.add_equations, schema)
        .toArrow()
    )
    equations = np.zeros((N_FOLDS * n_features, n_features + 1))
    terms = totals["terms"].combine_chunks().flatten().to_numpy()
    equations[totals["equation"].to_numpy()] = terms.reshape(-1, n_features + 1)
    return equations.reshape(N_FOLDS, n_features, n_features + 1)


def _fit_calibration(scored: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the calibration curve as ascending ridge scores and their probabilities."""
    clipped_score = least(greatest("ridge_score", lit(0.0)), lit(1.0))
    bins = scored.groupBy(floor(clipped_score * CALIBRATION_STEPS).alias("step"))
    bin_stats = sorted(bins.agg(avg(clipped_score), avg("label"), count("*")).collect())
    _, scores, positive_rates, counts = np.array(bin_stats or [(0, 0.0, 0.5, 1)]).T
    return scores, isotonic_regression(positive_rates, counts)
