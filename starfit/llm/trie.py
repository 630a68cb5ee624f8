"""A trie of shared conversation prefixes, used to measure the savings from prefix caching.

A node is a prefix of turns identified by a 128-bit hash, which avoids shuffling its text. Subtree
aggregates use the Euler tour technique (Tarjan and Vishkin, "An efficient parallel biconnectivity
algorithm", 1985): each node has an entry arc and an exit arc, the arcs form one linked list, and a
subtree is the range between its root's two arcs. The number of steps is therefore independent of
both the depth and the fan-out of the trie.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    first,
    floor,
    lead,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sha2,
    sort_array,
    struct,
    when,
    xxhash64,
)

from starfit.llm.kernels.lists import digest_joined
from starfit.llm.lists import exclusive_prefix_sums
from starfit.llm.text import WORD_PATTERN, text_or_empty
from starfit.operators.lookup import Lookup, size_in_bytes
from starfit.operators.ranking import with_place
from starfit.operators.reshape import union_tables
from starfit.sources.scratch import (
    checkpoint_with_metrics,
    materialize,
    materialize_with_metrics,
)

HALVES = ("high", "low")
# Chunk size: the maximum number of turns per conversation, or ids per node, in a single group.
STRETCH = 2**16
TOUR_WEIGHTS = ("arcs", "leaves", "saved")


@dataclass(frozen=True)
class PrefixTrie:
    """A trie's ``nodes``, the ``paths`` of its conversations, and the source ``turns``.

    Each node has an id (``node``), ``parent``, ``depth``, conversation count (``n_convs``), minimum
    ``conv_id``, ``parent_conv_id``, ``n_children``, and the ``n_words`` of its last turn. Its
    subtree aggregates are ``n_leaves`` and ``saved_tokens``, the words saved by sharing prefixes.
    A node is a descendant of another if its ``enter`` is between the other's ``enter`` and
    ``exit``. A path has one row per step, with ``conv_id``, ``depth``, ``node`` and ``is_end``.
    """

    nodes: DataFrame
    paths: DataFrame
    turns: DataFrame

    @classmethod
    def of(cls, turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
        """Build the trie from rows with ``conv_id``, ``turn``, ``role`` and ``text``.

        Turns are ordered by ``turn``, nulls first, and then by role and text. A null role or text
        is treated as empty, texts are never truncated, and duplicate rows count as separate turns.
        Rows with a null ``conv_id`` and any extra columns are ignored. ``conversations`` may supply
        additional ids, which end at the root if they have no turns. Empty input gives no nodes, not
        even a root.
        """
        conv_id = col("conv_id").cast("bigint").alias("conv_id")
        role = coalesce(col("role").cast("string"), lit("")).alias("role")
        turns = turns.select(conv_id, "turn", role, text_or_empty().alias("text"))
        turns = turns.filter("conv_id IS NOT NULL")
        ids = union_tables(
            df.select(conv_id) for df in (turns, conversations) if df is not None
        )
        steps, [n_steps] = materialize_with_metrics(
            _compute_prefix_hashes(turns, ids.dropna().distinct()), count("*")
        )
        paths, nodes = _merge_shared_prefixes(steps)
        arcs = materialize(_build_euler_tour(nodes, math.isqrt(n_steps) + 1))
        return cls(_with_subtree_stats(nodes, arcs), paths, turns)

    def with_texts(self) -> DataFrame:
        """Return the nodes with the ``role`` and ``text`` of their last turn, null for the root."""
        join_keys = ["conv_id", "turn_hash"]
        texts = self.turns.select(
            "conv_id", _turn_hash("high").alias("turn_hash"), "role", "text"
        )
        return self.nodes.join(texts.distinct(), join_keys, "left")

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, a digest of the conversations that end at each.

        The digest covers their comma-separated ids in ascending order. Chunks of ids are serialized
        in parallel; only the hashing of each node's chunks is sequential.
        """
        path_ends = self.paths.filter("is_end")
        chunk_id = expr(f"conv_id div {STRETCH} AS stretch")
        joined_ids = array_join(
            sort_array(collect_list("conv_id")).cast("array<string>"), ","
        )
        chunks = path_ends.groupBy("node", chunk_id).agg(joined_ids.alias("piece"))
        sorted_chunks = chunks.repartition("node").sortWithinPartitions(
            "node", "stretch"
        )
        digests = sorted_chunks.mapInArrow(digest_joined, "node BIGINT, digest STRING")
        digest = coalesce("digest", sha2(lit(""), 256))
        nodes = self.nodes.join(digests.hint("merge"), "node", "left")
        return nodes.withColumn("ends_sha256", digest).drop("digest")


def _turn_hash(half: str) -> Column:
    return xxhash64(lit(half), "role", "text")


def _compute_prefix_hashes(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """Return one row per conversation and depth from 0, with its prefix hash and row index ``place``.

    A prefix's hash is the XOR of its turns' hashes, each salted with its depth. XOR is associative,
    so very long conversations can be hashed in chunks.
    """
    counts = turns.groupBy("conv_id", "turn").count()
    tied_turns = Lookup.of(
        counts.filter("count > 1"), "conv_id", "turn", null_safe=True
    )
    # Duplicate rows are interchangeable. A unique id lets range partitioning split them up.
    tiebreaker = struct("role", "text", monotonically_increasing_id())
    turn_hashes = tied_turns.attach(turns).select(
        "conv_id",
        struct("turn", when(col("count") > 1, tiebreaker)).alias("order"),
        regexp_count("text", lit(WORD_PATTERN)).cast("bigint").alias("n_words"),
        *[_turn_hash(half).alias(half) for half in HALVES],
    )
    indexed = with_place(
        union_tables([turn_hashes, ids]), ["conv_id", "order"], dtype="bigint"
    )
    spans = indexed.groupBy("conv_id").agg(
        F.min("place").alias("root"), count("order").alias("n")
    )
    spans, [size_bytes, max_turns] = checkpoint_with_metrics(
        spans, size_in_bytes(spans), F.max("n")
    )

    depth = col("place") - col("root")
    steps = Lookup(spans, ["conv_id"], size_bytes).skewed_like("n").attach(indexed)
    steps = steps.select(
        "conv_id",
        "place",
        depth.alias("depth"),
        (depth == col("n")).alias("is_end"),
        floor(depth / STRETCH).alias("stretch"),
        coalesce("n_words", lit(0)).alias("n_words"),
        col("high").alias("turn_hash"),
        *[xxhash64(depth, half).alias(f"own_{half}") for half in HALVES],
    )
    running_window = Window.partitionBy("conv_id", "stretch").orderBy("depth")
    hashed = steps.withColumns(
        {half: bit_xor(f"own_{half}").over(running_window) for half in HALVES}
    )
    if (max_turns or 0) < STRETCH:
        return hashed
    preceding_window = Window.partitionBy("conv_id").orderBy("stretch")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    carry_hashes = [
        bit_xor(bit_xor(f"own_{h}")).over(preceding_window).alias(f"past_{h}")
        for h in HALVES
    ]
    chunk_lookup = Lookup.of(
        steps.groupBy("conv_id", "stretch").agg(*carry_hashes), "conv_id", "stretch"
    )
    full_hashes = {half: expr(f"{half} ^ coalesce(past_{half}, 0)") for half in HALVES}
    return chunk_lookup.without_skew().attach(hashed).withColumns(full_hashes)


def _merge_shared_prefixes(steps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the paths and the materialized nodes. A node's id is the minimum ``place`` of its steps.

    Only prefixes shared by several conversations need a lookup; every other step is its own node.
    """
    min_aggs = F.min("place").alias("first"), F.min("conv_id").alias("first_conv")
    prefixes = steps.groupBy(*HALVES).agg(*min_aggs, count("*").alias("members"))
    shared_prefixes = Lookup.of(prefixes.filter("members > 1"), *HALVES).skewed_like(
        "members"
    )
    paths = shared_prefixes.attach(steps).withColumn("node", coalesce("first", "place"))
    node_cols = "node", "conv_id", "depth", "n_words", "turn_hash"
    keyed_by_parent = paths.filter("node = place").selectExpr(
        *node_cols,
        "coalesce(members, 1) n_convs",
        *[f"{half} ^ own_{half} {half}" for half in HALVES],
    )
    nodes = shared_prefixes.attach(keyed_by_parent).selectExpr(
        *node_cols,
        "n_convs",
        "if(depth = 0, NULL, coalesce(first, node - 1)) parent",
        "if(depth = 0, NULL, coalesce(first_conv, conv_id)) parent_conv_id",
    )
    return paths.select("conv_id", "depth", "node", "is_end"), materialize(nodes)


def _build_euler_tour(nodes: DataFrame, width: int) -> DataFrame:
    """Build a linked list of arcs with ``TOUR_WEIGHTS``: arc 2n enters node n and 2n + 1 exits it.

    Siblings are linked first within buckets of ``width`` ids and then across buckets, so that no
    window partition holds all children of a node. Entry arcs also carry the node's ``n_children``.
    """
    bucket_window = Window.partitionBy("parent", expr(f"node div {width}")).orderBy(
        "node"
    )
    children = nodes.select(
        "parent",
        "node",
        lead("node").over(bucket_window).alias("sibling"),
        first("node").over(bucket_window).alias("eldest"),
        count("*").over(bucket_window).alias("n"),
    )
    sibling_arcs = children.filter("sibling IS NOT NULL")
    sibling_arcs = sibling_arcs.selectExpr("2 * node + 1 item", "2 * sibling next")

    # Each partition holds the parent (null ``node``, so it sorts first) and each bucket's last child.
    parents = nodes.selectExpr("node parent", "(n_convs - 1) * n_words saved")
    parent_window = Window.partitionBy("parent")
    is_parent = col("node").isNull()
    n_children = when(is_parent, coalesce(F.sum("n").over(parent_window), lit(0)))
    next_bucket_head = lead("eldest").over(parent_window.orderBy("node"))
    boundary_arcs = union_tables([parents, children.filter("sibling IS NULL")]).select(
        coalesce(2 * col("node") + 1, 2 * col("parent")).alias("item"),
        coalesce(2 * next_bucket_head, 2 * col("parent") + 1).alias("next"),
        n_children.alias("n_children"),
        "saved",
    )
    weight_exprs = "1L", "bigint(n_children <=> 0)", "coalesce(saved, 0)"
    return union_tables([sibling_arcs, boundary_arcs]).withColumns(
        dict(zip(TOUR_WEIGHTS, map(expr, weight_exprs)))
    )


def _with_subtree_stats(nodes: DataFrame, arcs: DataFrame) -> DataFrame:
    def prefix_sum_at(parity: int, weight_col: str) -> Column:
        return F.max(when(col("item") % 2 == parity, col(weight_col)))

    child_counts = arcs.filter("n_children IS NOT NULL").select("item", "n_children")
    arc_stats = union_tables(
        [exclusive_prefix_sums(arcs.drop("n_children"), TOUR_WEIGHTS), child_counts]
    )
    subtree_stats = arc_stats.groupBy(expr("item div 2 AS node")).agg(
        F.max("n_children").alias("n_children"),
        (prefix_sum_at(1, "leaves") - prefix_sum_at(0, "leaves")).alias("n_leaves"),
        (prefix_sum_at(1, "saved") - prefix_sum_at(0, "saved")).alias("saved_tokens"),
        prefix_sum_at(0, "arcs").alias("enter"),
        prefix_sum_at(1, "arcs").alias("exit"),
    )
    return nodes.join(subtree_stats.hint("merge"), "node")
