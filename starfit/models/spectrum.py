"""Principal components of user preferences: the top singular vectors of the residual matrix A.

Uses block Lanczos iteration on A^T A with thick restarts. The basis is a DataFrame with one row per
movie and stays distributed; only its small Gram matrix is collected to the driver.
"""

from __future__ import annotations

import math
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat, expr, get, lit, posexplode

from starfit.functions.numeric import signed_noise
from starfit.kernels.vectors import inner_products, multiply
from starfit.models.additive import AdditiveModel
from starfit.models.matrix import RatingMatrix, matrix_for_passes, pair_residuals
from starfit.operators.lookup import Lookup
from starfit.sources.scratch import checkpoint

# Extra dimensions per block beyond the k requested, and the number of blocks kept between passes.
OVERSAMPLING_DIMS = 5
MAX_RETAINED_BLOCKS = 6
# Maximum relative error of a singular value. The actual error is usually near its square.
TOLERANCE = 1e-3
MAX_PASSES = 200
# Squared norms below this fraction of the reference scale are treated as floating-point noise.
NOISE_THRESHOLD = 1e-12


class _EigenpairEstimates(NamedTuple):
    """Eigenpair estimates. Vectors are linear combinations of the columns of the basis table."""

    values: np.ndarray
    vectors: np.ndarray
    errors: np.ndarray
    next_block: np.ndarray


def compute_principal_components(
    model: AdditiveModel,
    ratings: DataFrame,
    k: int,
    tolerance: float = TOLERANCE,
    seed: int = 1,
) -> DataFrame:
    """Return the singular value and loading per ``component`` (1 to ``k``) and rated movie."""
    movies = model.table("movie")
    block_size = k + OVERSAMPLING_DIMS
    random_cols = [
        signed_noise(seed, lit(i), col("movie_id")) for i in range(block_size)
    ]
    initial_vectors = movies.select("movie_id", array(*random_cols).alias("vector"))
    with matrix_for_passes(
        pair_residuals(model, ratings), movies, block_size
    ) as matrix:
        eigenvalues, vectors = _compute_top_eigenpairs(
            matrix, initial_vectors, k, 2 * tolerance
        )
    singular_values = lit(np.sqrt(eigenvalues.clip(0)).tolist()).cast("array<double>")
    return vectors.select(
        "movie_id", posexplode("vector").alias("index", "loading")
    ).select(
        (col("index") + 1).alias("component"),
        "movie_id",
        get(singular_values, "index").alias("singular_value"),
        "loading",
    )


def _compute_top_eigenpairs(
    matrix: RatingMatrix, vectors_df: DataFrame, k: int, tolerance: float
) -> tuple[np.ndarray, DataFrame]:
    """Return the top ``k`` eigenvalues and eigenvectors of A^T A.

    Each pass starts from an orthonormal basis: the current estimates followed by a new block.
    """
    gram = _compute_gram_matrix(vectors_df)
    values = np.empty(0)
    if not gram.size:
        return values, vectors_df
    coefficients = _compute_orthonormal_transform(gram, gram.trace())
    max_retained = MAX_RETAINED_BLOCKS * len(gram)
    for _ in range(MAX_PASSES):
        basis = checkpoint(_multiply_vectors(vectors_df, coefficients))
        vectors_df = _append_products(
            matrix, basis, block=range(len(values), coefficients.shape[1])
        )
        values, vectors, errors, next_block = _estimate_eigenpairs(
            _compute_gram_matrix(vectors_df), values, max_retained
        )
        max_errors = tolerance * np.maximum(values, NOISE_THRESHOLD * values[0])
        if not next_block.size or np.all(errors[:k] <= max_errors[:k]):
            return values[:k], _multiply_vectors(vectors_df, vectors[:, :k])
        coefficients = np.hstack([vectors, next_block])
    raise ArithmeticError(f"the components did not converge in {MAX_PASSES} passes")


def _estimate_eigenpairs(
    gram: np.ndarray, previous_values: np.ndarray, max_retained: int
) -> _EigenpairEstimates:
    """Compute Rayleigh-Ritz estimates from the Gram matrix of the ``_append_products`` output."""
    n_previous = len(previous_values)
    n_new = (len(gram) - n_previous) // 2
    n_basis = n_previous + n_new
    cross_gram = gram[:n_basis, n_basis:]
    product_gram = gram[n_basis:, n_basis:]
    # Reorthonormalize the basis; otherwise rounding error would grow from pass to pass.
    inv_cholesky = np.linalg.inv(np.linalg.cholesky(gram[:n_basis, :n_basis])).T

    projected = np.hstack([np.eye(n_basis, n_previous) * previous_values, cross_gram])
    projected[n_previous:] = cross_gram.T
    values, vectors = np.linalg.eigh(inv_cholesky.T @ projected @ inv_cholesky)
    values = values[::-1][:max_retained]
    vectors = inv_cholesky @ vectors[:, ::-1][:, :max_retained]

    # The products' component orthogonal to the basis gives both the error and the next block.
    projection_coeffs = inv_cholesky @ inv_cholesky.T @ cross_gram
    residual_gram = product_gram - cross_gram.T @ projection_coeffs
    new_block_coeffs = vectors[n_previous:]
    directions = _compute_orthonormal_transform(residual_gram, product_gram.trace())
    return _EigenpairEstimates(
        values=values,
        vectors=np.vstack([vectors, np.zeros((n_new, len(values)))]),
        errors=np.sqrt(
            np.diag(new_block_coeffs.T @ residual_gram @ new_block_coeffs).clip(0)
        ),
        next_block=np.vstack([-projection_coeffs @ directions, directions]),
    )


def _append_products(matrix: RatingMatrix, basis: DataFrame, block: range) -> DataFrame:
    """Append the product of A^T A and a block of the basis to each movie's vector, in one pass."""

    def multiply_by_matrix(key: str, df: DataFrame) -> DataFrame:
        return df.groupBy(key).agg(
            *[expr(f"sum(residual * x{i}) AS x{i}") for i in block]
        )

    block_df = basis.selectExpr("movie_id", *[f"vector[{i}] AS x{i}" for i in block])
    block_lookup = Lookup.of_stored(block_df, "movie_id")
    steps = partial(multiply_by_matrix, "user_id"), partial(
        multiply_by_matrix, "movie_id"
    )
    extended = concat("vector", array(*[f"x{i}" for i in block]))
    # Force a sort-merge join, or Spark might broadcast either side via the driver on every pass.
    joined = basis.join(
        matrix.through_users(block_lookup, *steps).hint("merge"), "movie_id"
    )
    return checkpoint(joined.select("movie_id", extended.alias("vector")))


def _compute_gram_matrix(vectors_df: DataFrame) -> np.ndarray:
    partial_sums = vectors_df.select("vector").mapInArrow(
        inner_products, "products ARRAY<DOUBLE>"
    )
    entries = sorted(
        partial_sums.select(posexplode("products")).groupBy("pos").sum("col").collect()
    )
    size = math.isqrt(len(entries))
    return np.reshape([total for _, total in entries], (size, size))


def _multiply_vectors(vectors_df: DataFrame, coefficients: np.ndarray) -> DataFrame:
    return vectors_df.mapInArrow(
        partial(multiply, by=coefficients), "movie_id BIGINT, vector ARRAY<DOUBLE>"
    )


def _compute_orthonormal_transform(gram: np.ndarray, scale: float) -> np.ndarray:
    """Return the matrix that orthonormalizes columns with the given Gram matrix.

    Linearly dependent directions are dropped.
    """
    values, vectors = np.linalg.eigh(gram)
    independent = values > NOISE_THRESHOLD * scale
    return vectors[:, independent] / np.sqrt(values[independent])
