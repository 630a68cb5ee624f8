"""Aggregate expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, greatest, lit, sqrt, try_divide, when


def rmse(label: Column, prediction: Column) -> Column:
    """Return the root mean squared error, or null if any row lacks a prediction.

    A plain ``avg`` would skip those rows and understate the error of a model that scores only the
    easy ones.
    """
    error = label - prediction
    return when(F.count(error) == F.count("*"), sqrt(avg(error * error)))


def rmse_from_sse(sse: Column, n: Column) -> Column:
    """Return the RMSE from pre-aggregated groups, each with a sum of squared errors over ``n`` rows.

    The result is null if there are no rows or any group's ``sse`` is null.
    """
    mse = try_divide(greatest(F.sum(sse), lit(0.0)), F.sum(n))
    return when(F.count(sse) == F.count("*"), sqrt(mse))


def shifted_sse(sse: Column, residual_sum: Column, n: Column, shift: Column) -> Column:
    """Return a group's sum of squared errors after adding ``shift`` to its ``n`` predictions."""
    return sse - 2 * shift * residual_sum + n * shift * shift


def sum_where(condition: Column, count: Column) -> Column:
    """Sum ``count`` over the rows that match a condition, returning 0 if there are none."""
    return coalesce(F.sum(when(condition, count)), lit(0))
