"""Connected components for near-duplicate graphs of any size and topology."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from starfit.llm.kernels.forest import LINKS_PER_CHUNK, thin
from starfit.operators.lookup import Lookup
from starfit.sources.scratch import materialize

LINKS_SCHEMA = "node BIGINT, other BIGINT"


def with_connected_components(
    nodes: DataFrame, links: DataFrame, max_local_links: int = LINKS_PER_CHUNK
) -> DataFrame:
    """Add a ``component`` id to each ``node``, shared by all nodes connected through ``links``.

    Uses randomised graph contraction. Each round draws a new pseudo-random order and merges every
    node into the minimum of itself and its neighbours, which shrinks even a path graph by a constant
    factor. Once at most ``max_local_links`` links remain, a single task resolves them. Each round
    is materialized.
    """
    merge_maps = []
    links = materialize(links.select("node", "other"))
    while links.count() > min(max_local_links, LINKS_PER_CHUNK):
        merge_maps.append(_choose_merge_targets(links, seed=len(merge_maps)))
        relabelled_df = _relabel_nodes(
            _relabel_nodes(links, "node", merge_maps[-1]), "other", merge_maps[-1]
        )
        endpoints = greatest("node", "other").alias("node"), least(
            "node", "other"
        ).alias("other")
        links = materialize(
            relabelled_df.filter("node != other").select(*endpoints).distinct()
        )
    roots = Lookup.of(
        links.coalesce(1).mapInArrow(thin, LINKS_SCHEMA).toDF("guest", "host"), "guest"
    )
    for merge_map in reversed(merge_maps):
        resolved_df = _relabel_nodes(
            merge_map.rows.toDF("member", "root"), "root", roots
        )
        roots = Lookup.of(resolved_df.toDF("guest", "host"), "guest")
    return _relabel_nodes(
        nodes.withColumn("component", col("node")), "component", roots
    )


def _choose_merge_targets(links: DataFrame, seed: int) -> Lookup:
    endpoints = explode(array("node", "other"))
    neighbours = links.withColumn("guest", endpoints).select(
        "guest", endpoints.alias("other")
    )
    merge_target = min_by("other", xxhash64(lit(seed), "other"))
    return Lookup.of(
        neighbours.groupBy("guest").agg(merge_target.alias("host")), "guest"
    )


def _relabel_nodes(df: DataFrame, column: str, merge_map: Lookup) -> DataFrame:
    joined_df = merge_map.attach(df.withColumn("guest", col(column)))
    return joined_df.withColumn(column, coalesce("host", column)).drop("guest", "host")
