import numpy as np
import pandas as pd
import pytest
from starfit.models.variances import VarianceComponents, estimate_variances
from tests import plain_models as plain
from tests.support import create_df


def estimate_from_groups(spark, groups):
    moments = [
        (len(group), float(np.sum(group)), float(np.var(group) * len(group)))
        for group in groups
    ]
    return estimate_variances(
        create_df(spark, moments, "n BIGINT, total DOUBLE, spread DOUBLE")
    )


def dense_deviance(groups, group_variance, noise_variance):
    values = np.concatenate(groups)
    group_ids = np.repeat(range(len(groups)), list(map(len, groups)))
    covariance = group_variance * (
        group_ids[:, None] == group_ids
    ) + noise_variance * np.eye(len(group_ids))
    return np.linalg.slogdet(covariance)[1] + values @ np.linalg.solve(
        covariance, values
    )


def estimate_variances_by_em(residuals, keys):
    values = residuals.to_numpy()
    group_ids = pd.factorize(keys)[0]
    sizes = np.bincount(group_ids)
    totals = np.bincount(group_ids, values)
    variances = (1.0, 1.0)
    for _ in range(3000):
        posterior_variances = 1 / (sizes / variances[1] + 1 / variances[0])
        posterior_means = totals * posterior_variances / variances[1]
        noise_variance = np.mean(
            (values - posterior_means[group_ids]) ** 2
        ) + sizes @ posterior_variances / len(values)
        variances = np.mean(posterior_means**2 + posterior_variances), noise_variance
    return variances


@pytest.mark.parametrize(
    "groups",
    [
        [
            np.random.default_rng(n).normal(n % 3 - 1, 0.7, 1 + n * n % 11)
            for n in range(14)
        ],
        # Large groups create a local likelihood maximum at 0; singleton outliers put the global one far away.
        [[-1.0, 1.0] * 15, [-1.0, 1.0] * 15, [9.0], [-8.0]],
        [[-1.0, 1.1], [2.0, -2.0, 0.3], [0.5]],
    ],
    ids=["one peak", "two peaks", "no group variance"],
)
def test_variance_estimates_maximize_likelihood(spark, groups):
    estimate = estimate_from_groups(spark, groups)
    fitted_deviance = dense_deviance(groups, estimate.group, estimate.noise)
    scale_factors = 0.999, 1, 1.001
    local_grid = [
        (estimate.group * a, estimate.noise * b)
        for a in scale_factors
        for b in scale_factors
    ]
    global_grid = [
        (a, b)
        for a in (0, *np.geomspace(1e-4, 100, 25))
        for b in np.geomspace(0.1, 10, 15)
    ]
    assert all(
        fitted_deviance <= dense_deviance(groups, *candidate)
        for candidate in local_grid + global_grid
    )
    assert (estimate.penalty is None) == (estimate.group == 0) == (len(groups) == 3)


@pytest.mark.parametrize("groups", [[], [[1.0], [2.0]], [[0.1] * 7, [0.3] * 3]])
def test_estimates_are_none_without_within_group_variance(spark, groups):
    assert estimate_from_groups(spark, groups) == VarianceComponents(None, None)
