"""Point-in-time features computed from strictly earlier rows, to avoid look-ahead leakage.

A window over a key's full history would put a hot key, or the whole table, into one task. Time is
therefore split into periods with roughly equal row counts, and each task evaluates all windows for
one period. Each key in a period gets an opening row holding its totals from all earlier periods.
Rows exactly on a period boundary share a timestamp, so they are not in each other's history and
need no window. This keeps even a heavily skewed timestamp distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from starfit.functions.arrays import constant_array
from starfit.operators.lookup import Lookup
from starfit.operators.reshape import union_tables
from starfit.operators.skew import MAX_PARTITION_ROWS, SAMPLE_FRACTION
from starfit.sources.scratch import checkpoint

HISTORY_FIELDS = ("n", "total", "last")
MIN_PERIODS = 8


def with_history_features(
    df: DataFrame, time_col: str, value_col: str, groupings: Mapping[str, Sequence[str]]
) -> DataFrame:
    """For each named grouping, add aggregates over strictly earlier rows in the same group.

    Adds the row count ``<name>_n``, the sum ``<name>_total`` of ``value_col`` and the latest
    timestamp ``<name>_last``; the last two are null if there are no earlier rows. Rows with the
    same timestamp are excluded from each other's history. Timestamps must be integers, and the
    time, value and key columns must not be null. The rows are shuffled once.
    """
    boundaries = _sample_period_boundaries(df, time_col)
    period_df = _with_period(df, time_col, boundaries)
    boundary_df = period_df.filter("_is_cut")
    window_inputs = [period_df.filter("NOT _is_cut")]
    for grouping_id, (name, keys) in enumerate(groupings.items()):
        opening_totals = _compute_opening_totals(period_df, time_col, value_col, keys)
        window_inputs.append(
            opening_totals.filter("NOT _is_cut").withColumn("_opens", lit(grouping_id))
        )
        renames = {
            column: f"{name}_{field}"
            for column, field in zip(("_n", "_total", time_col), HISTORY_FIELDS)
        }
        boundary_totals = (
            opening_totals.filter("_is_cut").drop("_is_cut").withColumnsRenamed(renames)
        )
        boundary_df = Lookup.of_stored(boundary_totals, *keys, "_period").attach(
            boundary_df
        )

    interior_df = union_tables(window_inputs).repartitionById(
        len(boundaries) + 1, "_period"
    )
    for grouping_id, (name, keys) in enumerate(groupings.items()):
        is_included = col("_opens").isNull() | (col("_opens") == grouping_id)
        exprs = coalesce("_n", lit(1)), coalesce("_total", value_col), col(time_col)
        prior_aggs = _prior_row_aggregates(
            [when(is_included, expr) for expr in exprs],
            ["_period", *keys],
            col(time_col),
        )
        interior_df = interior_df.withColumns(
            {f"{name}_{field}": agg for field, agg in zip(HISTORY_FIELDS, prior_aggs)}
        )
    boundary_df = boundary_df.drop("_period", "_is_cut")
    result = (
        interior_df.filter("_opens IS NULL")
        .select(*boundary_df.columns)
        .unionByName(boundary_df)
    )
    return result.fillna({f"{name}_n": 0 for name in groupings})


def _compute_opening_totals(
    period_df: DataFrame, time_col: str, value_col: str, keys: Sequence[str]
) -> DataFrame:
    """Compute a key's prior count, total and latest time for each period or boundary it recurs in."""
    agg_names = ("_n", "_total", time_col)
    aggs = (count("*"), F.sum(value_col), F.max(time_col))
    group_cols = [*keys, "_period", "_is_cut"]
    period_totals = (
        period_df.groupBy(*group_cols).agg(*aggs).toDF(*group_cols, *agg_names)
    )
    order = 2 * col("_period") + col("_is_cut").cast("int")
    prior_totals = period_totals.withColumns(
        dict(
            zip(
                agg_names, _prior_row_aggregates(list(map(col, agg_names)), keys, order)
            )
        )
    )
    return checkpoint(prior_totals.filter("_n > 0"))


def _prior_row_aggregates(
    exprs: Sequence[Column], keys: Sequence[str], order: Column
) -> list[Column]:
    """Return window aggregates for ``HISTORY_FIELDS`` over strictly earlier rows with equal keys."""
    prior_window = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return [
        agg_func(expr).over(prior_window)
        for agg_func, expr in zip((F.sum, F.sum, F.max), exprs)
    ]


def compute_point_in_time_features(ratings: DataFrame, penalty: float) -> DataFrame:
    """Add the point-in-time global mean ``mu``, movie effect and user stats to non-null ratings."""
    groupings = {"all": [], "movie": ["movie_id"], "user": ["user_id"]}
    mu = try_divide("all_total", "all_n")
    movie_n = col("movie_n")
    movie_effect = when(
        movie_n > 0, (col("movie_total") - movie_n * mu) / (movie_n + penalty)
    )
    return with_history_features(ratings, "rated_at", "rating", groupings).select(
        *ratings.columns,
        mu.alias("mu"),
        movie_n,
        movie_effect.otherwise(0.0).alias("movie_effect"),
        "user_n",
        try_divide("user_total", "user_n").alias("user_mean"),
        (col("rated_at") - col("user_last")).alias("user_idle_seconds"),
    )


def _sample_period_boundaries(df: DataFrame, time_col: str) -> list[int]:
    """Return sorted time quantiles of a sample. They affect only partitioning, never results."""
    sample_df = df.sample(SAMPLE_FRACTION, seed=0)
    required_periods = int(sample_df.count() / SAMPLE_FRACTION) // MAX_PARTITION_ROWS
    n_periods = max(
        required_periods, MIN_PERIODS, df.sparkSession.sparkContext.defaultParallelism
    )
    probabilities = constant_array(
        [i / n_periods for i in range(1, n_periods)], "double"
    )
    return sorted(
        set(
            sample_df.agg(
                percentile_approx(time_col, probabilities, 16 * n_periods)
            ).first()[0]
            or []
        )
    )


def _with_period(df: DataFrame, time_col: str, boundaries: Sequence[int]) -> DataFrame:
    """Add ``_period``, the number of earlier boundaries, and ``_is_cut``, true on a boundary."""
    boundary_array = constant_array(boundaries, "bigint")
    period = col("_period")
    df = df.withColumn("_period", lit(0))
    # Unrolled binary search: unlike a loop over an array, one projection per step supports codegen.
    for step in (2**k for k in reversed(range(len(boundaries).bit_length()))):
        is_after_boundary = get(boundary_array, period + step - 1) < col(time_col)
        df = df.withColumn(
            "_period", when(is_after_boundary, period + step).otherwise(period)
        )
    return df.withColumn("_is_cut", col(time_col).isin(list(boundaries)))
