"""Test that sketch and bootstrap estimates stay within their documented error bounds."""

import math
from collections import Counter

import numpy as np
import pytest

from starfit.models.additive import fit
from starfit.models.bootstrap import rmse_intervals
from starfit.models.effects import movie_and_user_effects
from starfit.operators.sketches import PERCENTILES, find_heavy_hitters
from starfit.queries import profiles, scoring
from starfit.queries.shared_sql import (
    UNNEST_DISTINCT_GENRES,
    RATED_CTE,
    REGULARIZED_MODEL_CTE,
    score_with_two_effects,
)
from starfit.sources.tables import Tables
from tests.odd_tables import generate_rating_rows
from tests.support import (
    assert_same_rows,
    get_data_folder,
    connect_duckdb,
    create_df,
    sort_rows,
    collect_sorted,
)


@pytest.fixture(params=["odd", "sample"])
def folder(request, odd_folder):
    return odd_folder if request.param == "odd" else get_data_folder("sf0.01")


def test_distinct_counts_are_within_five_percent(spark, folder):
    exact = connect_duckdb(folder).sql(
        f"""WITH {RATED_CTE}
        SELECT genre, rating_year, count(*), count(DISTINCT user_id), count(DISTINCT movie_id)
        FROM (SELECT *, {UNNEST_DISTINCT_GENRES} AS genre FROM rated) GROUP BY genre, ROLLUP (rating_year)"""
    )
    actual = collect_sorted(profiles.approx_distinct_counts(spark, folder))
    for approx_row, exact_row in zip(actual, sort_rows(exact.fetchall()), strict=True):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


def test_residual_percentile_rank_error_is_within_half_a_percent(spark, folder):
    query = f"WITH {REGULARIZED_MODEL_CTE} SELECT rating_year, list(residual) FROM shrunk_residuals GROUP BY 1"
    exact = {
        year: np.array(values)
        for year, values in connect_duckdb(folder).sql(query).fetchall()
    }
    actual = collect_sorted(scoring.approx_residual_quantiles(spark, folder))
    expected_counts = [
        (year, pct, len(exact[year])) for year in sorted(exact) for pct in PERCENTILES
    ]
    assert [row[:3] for row in actual] == expected_counts
    for year, pct, n, residual in actual:
        assert (exact[year] < residual - 1e-9).sum() <= n * (pct + 0.5) / 100 + 1
        assert (exact[year] <= residual + 1e-9).sum() >= n * (pct - 0.5) / 100 - 1


@pytest.mark.parametrize("direction", [1, -1], ids=["first", "last"])
def test_finds_heavy_hitters_regardless_of_row_order(spark, direction):
    rows_at_threshold = [(9001, 9002, 3.0, 0)] * 100
    rows = (
        rows_at_threshold
        + generate_rating_rows(19_900, seed=1, n_users=8000, n_movies=5000)
    )[::direction]
    expected = [
        (kind, key, n)
        for kind, column_index in (("movie", 1), ("user", 0))
        for key, n in sorted(Counter(row[column_index] for row in rows).items())
        if n >= 100
    ]
    assert collect_sorted(find_heavy_hitters(create_df(spark, rows))) == expected


def test_bootstrap_intervals_match_normal_approximation(spark, folder):
    squared_errors = connect_duckdb(folder).sql(f"""WITH {REGULARIZED_MODEL_CTE}
        SELECT (rating - mu) ** 2 AS mean, (rating - mu - movie_effect) ** 2 AS movie,
               (rating - by_two) ** 2 AS movie_user
        FROM {score_with_two_effects("shrunk", "probe")}""").df()
    actual = scoring.rmse_bootstrap(spark, folder).collect()
    assert [row.model for row in actual] == list(squared_errors)
    for model, n, rmse, low, high in actual:
        assert (n, rmse) == (
            len(squared_errors),
            pytest.approx(math.sqrt(squared_errors[model].mean())),
        )
        half_width = 0.98 * squared_errors[model].std() / (rmse * math.sqrt(n))
        interval = rmse - half_width, rmse + half_width
        assert (low, high) == pytest.approx(interval, abs=half_width / 2)


def test_bootstrap_samples_do_not_depend_on_partitioning(spark, odd_folder):
    tables = Tables(spark, odd_folder)
    model = fit(tables.ratings, movie_and_user_effects())
    results = [
        rmse_intervals(model, tables.probe.repartition(n)).toArrow() for n in (1, 5)
    ]
    assert_same_rows(*results)
