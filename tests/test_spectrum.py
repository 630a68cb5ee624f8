import numpy as np
import pytest

from starfit.models.additive import fit
from starfit.models.effects import movie_and_user_effects
from starfit.models.spectrum import compute_principal_components
from tests import brute_force
from tests.long_tail import make_long_tail_ratings
from tests.support import broadcasts


def test_pca_iterations_broadcast_only_popular_movie_vectors(spark):
    ratings = make_long_tail_ratings(spark, 1_000_000)
    model = fit(ratings, movie_and_user_effects())
    with broadcasts(spark) as broadcast_sizes:
        actual = compute_principal_components(model, ratings, 1).toPandas()
    # Movie effects are broadcast twice: once for regular users and once for the shared account.
    assert 0 < sum(broadcast_sizes) < 3 * len(actual)
    matrix = brute_force.residuals(ratings.collect()).pivot_table(
        "residual", "user_id", "movie_id"
    )
    expected = np.linalg.norm(matrix.fillna(0), 2)
    assert actual.singular_value.unique() == pytest.approx([expected], rel=1e-3)
