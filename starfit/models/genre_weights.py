"""Ridge regression of ratings on individual genres.

The normal equations are solved by preconditioned conjugate gradients, with one pass over the
categories (genre combinations) per iteration. The preconditioner solves the block of the most rated
genres exactly, so for a typical catalogue the initial guess only needs a convergence check, and a
long tail of rare genres takes a few iterations.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    sort_array,
)

from starfit.functions.numeric import double
from starfit.functions.text import GENRE_SEPARATOR, distinct_genres
from starfit.models.additive import centre
from starfit.models.effects import DEFAULT_PENALTY
from starfit.operators.enrich import aggregate_by_movie, roll_up_totals
from starfit.operators.lookup import Lookup
from starfit.operators.ranking import with_place
from starfit.sources.scratch import checkpoint

# Name of the intercept term. The separator cannot collide with a genre name.
INTERCEPT = GENRE_SEPARATOR
INVERTED_TERMS = 1024
# Convergence threshold, relative to the residual norm when all weights are 0.
TOLERANCE = 1e-12
MAX_STEPS = 1000

LinearOperator = Callable[[np.ndarray], np.ndarray]


def predict_from_genres(
    ratings: DataFrame, movies: DataFrame, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Return the rating count ``n`` and genre-only ``prediction`` for every catalogue movie.

    The intercept is not penalized. Raises ``ArithmeticError`` if the solver does not converge.
    """
    mean, movie_totals = centre(
        aggregate_by_movie(ratings, movies.select("movie_id", "genres"))
    )
    catalogue = movies.join(
        movie_totals.rows.select("movie_id", "n"), "movie_id", "left"
    ).fillna({"n": 0})
    if mean is None:
        return catalogue.select("movie_id", "n", double(None).alias("prediction"))

    term_col = explode(array_append(distinct_genres(col("genres")), INTERCEPT)).alias(
        "term"
    )
    category_terms = roll_up_totals(movie_totals.rows, "genres").select("*", term_col)
    order = [col("term") != INTERCEPT, desc("n"), "term"]
    ranked = with_place(roll_up_totals(category_terms, "term"), order, dtype="bigint")
    terms = Lookup.of(ranked.withColumn("index", col("place") - 1), "term")
    indexes = terms.select("index")
    weights = _vector_to_lookup(
        terms,
        _solve_weights(checkpoint(indexes.attach(category_terms)), terms, penalty),
    )

    # Sum in sorted order so identical genre sets get identical floating-point results.
    weight_sum = aggregate(
        sort_array(collect_list("value")), lit(0.0), lambda acc, x: acc + x
    )
    weighted = weights.attach(
        indexes.attach(catalogue.select("movie_id", "n", term_col), "inner")
    )
    return weighted.groupBy("movie_id", "n").agg(
        (weight_sum + mean).alias("prediction")
    )


def conjugate_gradients(
    matvec: LinearOperator, precondition: LinearOperator, rhs: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system, given its matrix-vector product and a preconditioner."""
    solution = precondition(rhs)
    threshold = TOLERANCE**2 * (rhs @ solution)
    residual = rhs - matvec(solution)
    direction = 0.0
    prev_error = 1.0
    for _ in range(MAX_STEPS):
        correction = precondition(residual)
        if (error := residual @ correction) <= threshold:
            return solution
        direction = correction + error / prev_error * direction
        prev_error = error
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
    raise ArithmeticError(f"the genre weights did not converge in {MAX_STEPS} steps")


def _solve_weights(
    category_terms: DataFrame, terms: Lookup, penalty: float
) -> np.ndarray:
    """Solve for the weights, given one row per category and term.

    Only a few values per term and the preconditioner block are collected to the driver.
    """
    totals = terms.rows.select("index", "n", "total").toArrow().sort_by("index")
    penalties = np.where(np.arange(len(totals)) == 0, 0.0, penalty)
    diagonal = totals["n"].to_numpy() + penalties
    block_size = min(len(totals), INVERTED_TERMS)

    term_pairs = _aggregate_per_category(
        category_terms.filter(col("index") < block_size)
    ).withColumn("other", explode("all"))
    pair_counts = (
        term_pairs.groupBy("index", "other").agg(F.sum("n").alias("n")).toArrow()
    )
    block = np.diag(penalties[:block_size])
    block[
        pair_counts["index"].to_numpy(), pair_counts["other"].to_numpy()
    ] += pair_counts["n"].to_numpy()
    solve_block = partial(np.linalg.solve, block)

    def precondition(vector: np.ndarray) -> np.ndarray:
        return np.append(
            solve_block(vector[:block_size]),
            vector[block_size:] / diagonal[block_size:],
        )

    def matvec(vector: np.ndarray) -> np.ndarray:
        fitted = _aggregate_per_category(
            _vector_to_lookup(terms, vector).attach(category_terms),
            "sum(value) AS fitted",
        )
        sums = fitted.groupBy("index").agg(expr("sum(n * fitted) AS product"))
        return (
            sums.toArrow().sort_by("index")["product"].to_numpy() + penalties * vector
        )

    return conjugate_gradients(matvec, precondition, totals["total"].to_numpy())


def _aggregate_per_category(category_terms: DataFrame, *aggregates: str) -> DataFrame:
    """Return a row per category and ``index``, with the category's aggregates and ``all`` indexes."""
    agg_exprs = map(expr, ["collect_list(index) AS all", *aggregates])
    return (
        category_terms.groupBy("genres", "n")
        .agg(*agg_exprs)
        .withColumn("index", explode("all"))
    )


def _vector_to_lookup(terms: Lookup, vector: np.ndarray) -> Lookup:
    table = pa.table({"index": np.arange(len(vector)), "value": vector})
    return terms.derive(terms.rows.sparkSession.createDataFrame(table), "index")
