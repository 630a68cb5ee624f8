"""Poisson bootstrap confidence intervals for holdout errors.

Each row gets a Poisson(1) weight in each resample. The weight is derived from a hash of the row id
and resample number, so resamples are never materialized or shuffled, and results are deterministic
across runs and task retries.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    percentile,
    sequence,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from starfit.functions.aggregates import sum_where
from starfit.models.additive import AdditiveModel
from starfit.operators.reshape import summarise

DEFAULT_RESAMPLES = 400
DEFAULT_CONFIDENCE = 0.95
# The probability of a larger Poisson(1) count is below double precision.
MAX_POISSON_COUNT = 18


def poisson_count(random_bits: Column) -> Column:
    """Map a uniformly distributed BIGINT to a Poisson(1) count using the inverse CDF."""
    pmf = (math.exp(-1) / math.factorial(k) for k in range(MAX_POISSON_COUNT))
    thresholds = [(cdf - 0.5) * 2.0**64 for cdf in accumulate(pmf)]
    count = when(random_bits < thresholds[0], 0)
    for k in range(1, MAX_POISSON_COUNT):
        count = count.when(random_bits < thresholds[k], k)
    return count.otherwise(MAX_POISSON_COUNT)


def rmse_intervals(
    model: AdditiveModel,
    holdout: DataFrame,
    n_resamples: int = DEFAULT_RESAMPLES,
    confidence: float = DEFAULT_CONFIDENCE,
    seed: int = 1,
) -> DataFrame:
    """Return ``rmse`` and its confidence interval for the mean alone and after each added effect.

    All models are evaluated on the same resamples. Resample 0 is the original holdout.
    """
    names = [
        "mean",
        *accumulate((effect.name for effect in model.tables), "{}_{}".format),
    ]
    errors = {name: col("rating") - model.prediction(i) for i, name in enumerate(names)}
    is_original = col("resample") == 0
    weight = when(is_original, 1).otherwise(poisson_count(col("random_bits")))
    weighted_sse = [F.sum(col(name) * col("weight")).alias(name) for name in names]
    resampled = (
        model.attach(holdout, known_only=True)
        .select(
            "probe_id", *[(error * error).alias(name) for name, error in errors.items()]
        )
        .withColumn("resample", explode(sequence(lit(0), lit(n_resamples))))
        .withColumn("random_bits", xxhash64(lit(seed), "probe_id", "resample"))
        .withColumn("weight", weight)
        .groupBy("resample")
        .agg(F.sum("weight").alias("n"), *weighted_sse)
    )
    tail_prob = (1 - confidence) / 2

    def build_interval_aggs(name: str) -> dict:
        rmse = sqrt(try_divide(name, "n"))
        return {
            "model": name,
            "n": sum_where(is_original, col("n")),
            "rmse": F.max(when(is_original, rmse)),
            "rmse_low": percentile(when(~is_original, rmse), tail_prob),
            "rmse_high": percentile(when(~is_original, rmse), 1 - tail_prob),
        }

    return summarise(resampled, map(build_interval_aggs, names))
