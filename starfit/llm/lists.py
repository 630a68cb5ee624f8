"""Distributed list ranking for linked lists whose items are spread across partitions.

Each task contracts its local sublists into single items, and the shortened list is repartitioned
(Reid-Miller, "List ranking and list scan on the Cray C-90", 1994). Items are range-partitioned by
a pivot: their own id or their successor's, whichever has the higher hash. This keeps a third of the
links of any list within a partition, and nearly all of them if neighbours mostly have nearby ids.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when, xxhash64

from starfit.llm.kernels.lists import ITEMS_PER_CHUNK, contract
from starfit.operators.lookup import Lookup
from starfit.sources.scratch import materialize_with_metrics

# Finish the contraction in a single task once at most this many sublists remain.
MAX_LOCAL_ITEMS = 2**16


def exclusive_prefix_sums(
    links: DataFrame, weights: Sequence[str], last_items: int = MAX_LOCAL_ITEMS
) -> DataFrame:
    """Return each ``item`` with the sums of the weights of all preceding items in its list.

    ``links`` should be materialized, with columns ``item``, ``next`` (null at the tail) and integer
    weights. Each contraction level is materialized, and total work is linear in the number of items.
    """
    columns = ["item", "head", *weights, *[f"all_{name}" for name in weights], "next"]
    schema = ", ".join(f"{name} BIGINT" for name in columns)
    is_head = col("item") == col("head")
    parallelism = links.sparkSession.sparkContext.defaultParallelism
    levels, n_items, n_links = [], links.count(), None
    while n_links != 0:
        if levels and n_items <= last_items:
            partitioned_df = links.coalesce(1)
        else:
            partitioned_df = _partition_by_pivot(
                links,
                max(parallelism, math.ceil(n_items / ITEMS_PER_CHUNK)),
                seed=len(levels),
            )
        contracted_df = partitioned_df.mapInArrow(
            partial(contract, weights=weights), schema
        )
        level_df, [n_items, n_links] = materialize_with_metrics(
            contracted_df, count_if(is_head), count("next")
        )
        levels.append(level_df)
        links = level_df.filter(is_head).selectExpr(
            "item", "next", *[f"all_{w} {w}" for w in weights]
        )

    sums_df = levels.pop()
    for level_df in reversed(levels):
        head_lookup = Lookup.of(
            sums_df.selectExpr("item head", *[f"{w} head_{w}" for w in weights]), "head"
        )
        joined_df = head_lookup.without_skew().attach(level_df)
        sums_df = joined_df.withColumns(
            {name: col(name) + col(f"head_{name}") for name in weights}
        )
    return sums_df.select("item", *weights)


def _partition_by_pivot(links: DataFrame, n_partitions: int, seed: int) -> DataFrame:
    item_hash, next_hash = (xxhash64(lit(seed), column) for column in ("item", "next"))
    pivot = coalesce(when(next_hash > item_hash, col("next")), col("item"))
    return links.repartitionByRange(n_partitions, pivot).sortWithinPartitions(pivot)
