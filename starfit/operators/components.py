"""Connected components of the bipartite user-movie graph, in which each rating is an edge.

Each user is first merged into their most-rated movie, which leaves a much smaller movie graph. That
graph is contracted until no edges remain: every node merges into its minimum neighbour under a new
pseudo-random ordering, which shrinks even a long chain by a constant factor per iteration
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    log2,
    min_by,
)

from starfit.functions.numeric import signed_noise
from starfit.operators.groups import SkewAwareGroups
from starfit.operators.lookup import Lookup
from starfit.operators.ranking import with_place
from starfit.operators.reshape import union_tables
from starfit.sources.scratch import checkpoint, materialize


def find_connected_components(ratings: DataFrame) -> DataFrame:
    """Return user, movie and rating counts per component; ``component_id`` is its lowest user ID."""
    edges, node_stats = _build_movie_graph(ratings)
    for seed in count():
        parents = _select_parent_nodes(edges, seed)
        if parents.size == 0:
            break
        edges = materialize(
            _deduplicate_edges(
                _relabel_nodes(_relabel_nodes(edges, "node", parents), "other", parents)
            )
        )
        node_stats = checkpoint(
            _aggregate_node_stats(_relabel_nodes(node_stats, "node", parents))
        )
    return node_stats.drop("node")


def _build_movie_graph(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the movie graph's edges and node statistics, numbering nodes by descending popularity."""
    movie_counts = ratings.groupBy("movie_id").agg(F.count("*").alias("n"))
    node_lookup = Lookup.of(
        with_place(movie_counts, [desc("n"), "movie_id"], "node", "bigint"), "movie_id"
    )

    def get_most_rated_node(df: DataFrame) -> DataFrame:
        return df.groupBy("user_id").agg(F.min("node").alias("other"))

    def get_user_node_pairs(df: DataFrame) -> DataFrame:
        return node_lookup.attach(df, "inner").select("user_id", "node").distinct()

    user_nodes = SkewAwareGroups.of(ratings, "user_id").transform(get_user_node_pairs)
    edges = materialize(
        user_nodes.join(user_nodes.transform(get_most_rated_node), "user_id")
        .rows()
        .groupBy("node", "other")
        .agg(F.min("user_id").alias("component_id"), F.count("*").alias("n_users"))
    )
    # Each user contributes exactly one self-loop, on their most-rated movie.
    partial_stats = [
        edges.filter("node = other"),
        node_lookup.rows.withColumn("n_movies", lit(1)),
    ]
    return edges.filter("node != other"), checkpoint(
        _aggregate_node_stats(union_tables(partial_stats))
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("node", "other").alias("node"), greatest("node", "other").alias(
        "other"
    )
    return edges.filter(col("node") != col("other")).select(*endpoints).distinct()


def _select_parent_nodes(edges: DataFrame, seed: int) -> Lookup:
    """Map each node with an edge to the first of itself and its neighbours in a randomised order.

    Much more popular nodes always sort first, so a hub absorbs its neighbours in one iteration.
    """
    sort_key = log2("other") + signed_noise(seed, col("other"))
    endpoints = explode(array("node", "other"))
    neighbours = edges.withColumn("guest", endpoints).select(
        "guest", endpoints.alias("other")
    )
    parents = neighbours.groupBy("guest").agg(min_by("other", sort_key).alias("host"))
    return Lookup.of(parents, "guest")


def _relabel_nodes(df: DataFrame, column: str, parents: Lookup) -> DataFrame:
    joined = parents.attach(df.withColumn("guest", col(column)))
    return joined.withColumn(column, coalesce("host", column)).drop("guest", "host")


def _aggregate_node_stats(node_stats: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("n_users", "n_movies", "n")]
    return node_stats.groupBy("node").agg(
        F.min("component_id").alias("component_id"), *sums
    )
