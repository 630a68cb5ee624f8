"""Global running totals, ranks and quantiles that avoid sorting a large table in one partition."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    exists,
    floor,
    lit,
    row_number,
    spark_partition_id,
)

from starfit.operators.reshape import create_literal_df
from starfit.sources.scratch import checkpoint, is_single_task

SortOrder = Sequence[Column | str]


def with_running_total(rows: DataFrame, order: SortOrder, weight: Column) -> DataFrame:
    """Add ``running_total``, the inclusive cumulative sum of ``weight``, and ``grand_total``.

    ``order`` must have no ties. The rows are range-partitioned and summed in parallel, and each
    partition is then offset by the total of the preceding partitions.
    """
    # Adaptive query execution coalesces to a single partition only if the data is small.
    if is_single_task(rows) or is_single_task(rows := checkpoint(rows)):
        return _with_single_partition_totals(rows, order, weight)

    # Range boundaries are sampled, so checkpoint to give both sides of the join the same partitions.
    partitioned = rows.repartitionByRange(*order).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = checkpoint(partitioned)
    partition_totals = partitioned.groupBy("_range").agg(F.sum(weight).alias("weight"))
    # One row per shuffle partition, regardless of table size.
    offsets = _with_single_partition_totals(
        partition_totals, ["_range"], col("weight")
    ).select(
        "_range", (col("running_total") - col("weight")).alias("_offset"), "grand_total"
    )
    cumulative_window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = col("_offset") + F.sum(weight).over(cumulative_window)
    return partitioned.join(broadcast(offsets), "_range").select(
        *rows.columns, running_total.alias("running_total"), "grand_total"
    )


def _with_single_partition_totals(
    small_df: DataFrame, order: SortOrder, weight: Column
) -> DataFrame:
    window = Window.orderBy(*order)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return small_df.withColumns(
        {
            "running_total": F.sum(weight).over(cumulative_window),
            "grand_total": F.sum(weight).over(unbounded_window),
        }
    )


def with_place(
    rows: DataFrame, order: SortOrder, name: str = "place", dtype: str = "int"
) -> DataFrame:
    """Add a global 1-based row number. ``order`` must have no ties."""
    numbered = with_running_total(rows, order, lit(1))
    return numbered.select(*rows.columns, col("running_total").cast(dtype).alias(name))


def top(rows: DataFrame, order: SortOrder, k: int) -> DataFrame:
    """Return the top ``k`` rows with their rank in ``place``. Each task emits only its local top k."""
    top_rows = rows.orderBy(*order).limit(k)
    return top_rows.withColumn("place", row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    """Return each group's top ``k`` rows with their rank in ``place``.

    Spark also applies the limit before the shuffle, so a large group does not overload one task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", rank).filter(col("place") <= k)


def compute_order_statistics(
    rows: DataFrame,
    group_col: str,
    value_col: str,
    bin_expr: Column,
    rank_func: Callable[[int], int],
) -> dict[int, float]:
    """Return the ``rank_func(n)``-th smallest value, if any, for each group of n rows.

    Expects a small number of groups with integer IDs. ``bin_expr`` must map the values to a bounded
    number of order-preserving bins. Rows are counted per bin, and only the bin containing each
    group's target rank is sorted.
    """
    binned = rows.select(
        col(group_col).alias("group"), bin_expr.alias("bin"), value_col
    )
    bin_counts = sorted(binned.groupBy("group", "bin").count().collect())
    targets = []
    offset = 0
    for group_id, group_bins in groupby(bin_counts, lambda row: row.group):
        bin_sizes = {row.bin: row["count"] for row in group_bins}
        remaining_rank = rank_func(sum(bin_sizes.values()))
        for bin_id, bin_size in bin_sizes.items():
            if remaining_rank <= bin_size:
                targets.append((group_id, bin_id, offset + remaining_rank))
                offset += bin_size
                break
            remaining_rank -= bin_size
    targets_df = create_literal_df(
        rows.sparkSession, targets, "group BIGINT, bin BIGINT, place BIGINT"
    )
    grouped_candidates = binned.join(broadcast(targets_df), ["group", "bin"]).groupBy(
        "group", value_col, "place"
    )
    cumulative_counts = with_running_total(
        grouped_candidates.count(), ["group", value_col], col("count")
    )
    matches = cumulative_counts.filter(
        "place BETWEEN running_total - count + 1 AND running_total"
    )
    return dict(matches.select("group", value_col).collect())


class Quantile(NamedTuple):
    """A quantile value and the number of rows less than or equal to it."""

    value: float
    n_up_to: int


def compute_weighted_quantiles(
    rows: DataFrame, column: str, weight: Column, probabilities: Sequence[float]
) -> list[Quantile]:
    """Compute exact, linearly interpolated quantiles of a column with frequency weights.

    Returns an empty list for empty input. Only the values adjacent to a quantile are collected to
    the driver, so the column may have any cardinality.
    """
    counts = rows.groupBy(col(column).alias("value")).agg(F.sum(weight).alias("n"))
    is_neighbour = exists(
        array(*[(col("grand_total") - 1) * float(p) for p in probabilities]),
        lambda position: (floor(position) < col("running_total"))
        & (ceil(position) >= col("running_total") - col("n")),
    )
    neighbours = (
        with_running_total(counts, ["value"], col("n")).filter(is_neighbour).collect()
    )
    if not neighbours:
        return []

    def get_value_at(position: int) -> float:
        return min(row.value for row in neighbours if row.running_total > position)

    def interpolate(position: float) -> Quantile:
        lower = get_value_at(math.floor(position))
        upper = get_value_at(math.ceil(position))
        value = lower + (upper - lower) * (position % 1)
        return Quantile(
            value, max(row.running_total for row in neighbours if row.value <= value)
        )

    return [interpolate((neighbours[0].grand_total - 1) * p) for p in probabilities]
