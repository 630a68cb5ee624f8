"""Near-duplicate detection for embeddings using multi-pass sorted-neighbourhood LSH.

Each pass sorts the vectors by a random-hyperplane bit signature. Similar vectors tend to share a
long prefix, so they sort close together, and each vector is compared with a bounded window of its
successors (Charikar, "Similarity estimation techniques from rounding algorithms", 2002). The
verified pairs from all passes form connected components. A dense cluster that overflows the window
is initially treated as one component, and the links within each component are then computed exactly.

Windows are prefiltered by Hamming distance, and a pass fetches only the vectors that still have a
candidate match. A vector with no near-duplicates thus costs 32 bytes per pass at any dimension.

Real embeddings often share a dominant direction, so hyperplanes through the origin split them
unevenly. The hyperplanes instead pass through the centroid of each label's unit vectors, which
preserves all distances. The initial passes measure the prefix length that each vector's window
actually covers. That length and the distance to the centroid determine how many passes the vector
needs. Dense regions therefore get more passes, never larger windows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cache, partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asin,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    log1p,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from starfit.functions.arrays import constant_array
from starfit.llm.documents import apply_arrow_kernel
from starfit.llm.graph import LINKS_SCHEMA, with_connected_components
from starfit.llm.kernels import cosines
from starfit.llm.vectors import dot, is_valid_vector
from starfit.operators.lookup import Lookup
from starfit.operators.ranking import with_place
from starfit.operators.reshape import union_tables
from starfit.sources.scratch import (
    compute_metrics,
    materialize,
    materialize_with_metrics,
)

# Target false-negative rate for a pair exactly at the threshold, with the default number of passes.
MISS_RATE = 1e-4
# Probability that one pass's Hamming-distance prefilter rejects such a pair. It can be higher for
# centred vectors, which always get several passes.
SCREEN_MISS_RATE = 1e-6
CENTRED_SCREEN_MISS_RATE = 1e-3
# Passes batched into one shuffle. A vector with near-duplicates is replicated up to this many times.
PASSES_PER_SHUFFLE = 8
# Small inputs batch more passes per shuffle, up to these limits on total signatures and on passes.
SIGNATURES_PER_SHUFFLE = 2**22
MAX_PASSES_PER_SHUFFLE = 128
DIGEST_COLUMNS = ("high", "low")
# A vector is hashed relative to its label's centroid, the origin, or both. Each variant is a "view".
VIEW_KEYS = ("node", "is_centred")
CELL_KEYS = ("width", "label", "is_centred")
ORDER = ("pass", *CELL_KEYS, "signature", "node")
LINK_COUNTS_SCHEMA = f"{LINKS_SCHEMA}, n BIGINT"


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.98,
    window: int = 128,
    passes: int | None = None,
    block_rows: int = 1024,
    seed: int = 0,
    count_links: bool = True,
) -> DataFrame:
    """Link rows with the same ``label`` whose ``embedding`` cosine similarity reaches ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` to other rows, ``component_id`` (the
    smallest id in the connected component) and ``kept``, which flags that id. No link is below the
    threshold. By default the number of passes adapts per vector to keep recall constant at any
    data size and density. Counting a group's links takes quadratic time unless the group is tightly
    clustered; ``count_links=False`` skips that step and omits ``n_links``.

    A row gets no links if its id, label or vector is null, or its vector is empty, zero, or has a
    null or non-finite element. Vectors of different dimensions never link. Identical vectors are
    searched once, and duplicate rows link to each other. Other columns are ignored, and empty input
    produces empty output.
    """
    df = vectors.select(
        col("vec_id").cast("bigint").alias("vec_id"),
        col("embedding").alias("vector"),
        "label",
    )
    is_valid = (
        col("vec_id").isNotNull() & col("label").isNotNull() & is_valid_vector("vector")
    )
    digests = {name: xxhash64(lit(name), "label", "vector") for name in DIGEST_COLUMNS}
    df = df.withColumns(
        {name: when(is_valid, digest) for name, digest in digests.items()}
    )
    aggs = F.min("vec_id").alias("first_id"), count("*").alias("copies")
    distinct_df = (
        df.filter("high IS NOT NULL")
        .groupBy(*DIGEST_COLUMNS, "label", "vector")
        .agg(*aggs)
    )
    nodes = materialize(distinct_df.withColumn("node", monotonically_increasing_id()))

    # Vectors with a common neighbour are at most twice the threshold angle apart.
    cluster_threshold = (
        math.cos(min(2 * math.acos(threshold), math.pi)) if count_links else threshold
    )
    components_df = _SortedNeighbourhoodSearch(
        nodes, threshold, cluster_threshold, window, block_rows, seed
    ).components(passes)

    members = materialize(_filter_duplicate_components(components_df))
    assignments = members.select("node", *DIGEST_COLUMNS, "component_id")
    link_count_cols = []
    if count_links:
        partial_counts = materialize(
            _compute_exact_links(members, threshold, block_rows)
        )
        links = (
            partial_counts.filter("node != other").select("node", "other").distinct()
        )
        nodes = with_connected_components(
            members.select("node", *DIGEST_COLUMNS, "first_id", "copies"), links
        )
        match_counts = partial_counts.groupBy("node").agg(F.sum("n").alias("n"))
        assignments = (
            _filter_duplicate_components(nodes)
            .select(*assignments.columns)
            .join(match_counts, "node")
        )
        link_count_cols = [coalesce(col("n") - 1, lit(0)).alias("n_links")]
    component_id = coalesce("component_id", "vec_id")
    component_cols = component_id.alias("component_id"), component_id.eqNullSafe(
        col("vec_id")
    ).alias("kept")
    joined_df = Lookup.of(assignments.drop("node"), *DIGEST_COLUMNS).attach(
        df.select("vec_id", *DIGEST_COLUMNS)
    )
    return joined_df.select("vec_id", *link_count_cols, *component_cols)


def estimate_required_passes(n_vectors: int, threshold: float, window: int) -> int:
    """Estimate the passes needed to miss a pair at the threshold with probability ``MISS_RATE``.

    Assumes uniformly distributed vectors, where a pair falls in the same window if its signatures
    agree on the first ``log2(n_vectors / window)`` bits.
    """
    prefix_bits = math.log2(max(n_vectors / window, 1))
    collision_prob = (1 - math.acos(threshold) / math.pi) ** prefix_bits
    return (
        1
        if collision_prob >= 1
        else math.ceil(math.log(MISS_RATE) / math.log(1 - collision_prob))
    )


@cache
def bits_tolerated(threshold: float, miss_rate: float = SCREEN_MISS_RATE) -> int:
    """Return the Hamming distance a pair at the threshold exceeds with probability <= ``miss_rate``."""
    n = cosines.SIGNATURE_BITS
    p = math.acos(threshold) / math.pi
    cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
    return sum(prob < 1 - miss_rate for prob in cdf)


def _max_differing_bits(miss_rate: float) -> Column:
    """Look up ``bits_tolerated`` for each row's bit-flip probability, ``flip``."""
    n_steps = cosines.SIGNATURE_BITS
    tolerances = [
        bits_tolerated(math.cos(math.pi * n / n_steps), miss_rate)
        for n in range(n_steps + 1)
    ]
    return get(
        constant_array(tolerances, "int"), ceil(col("flip") * n_steps).cast("int")
    )


def _filter_duplicate_components(nodes: DataFrame) -> DataFrame:
    """Keep nodes whose ``component`` has multiple rows, adding its smallest id as ``component_id``."""
    aggs = F.min("first_id").alias("component_id"), F.sum("copies").alias("n_rows")
    duplicate_components = Lookup.of(
        nodes.groupBy("component").agg(*aggs).filter("n_rows > 1"), "component"
    )
    return duplicate_components.attach(nodes, "inner")


@dataclass(frozen=True)
class _SortedNeighbourhoodSearch:
    """Multi-pass sorted-neighbourhood search over materialized, deduplicated vectors."""

    nodes: DataFrame
    threshold: float
    in_crowds: float
    window: int
    block_rows: int
    seed: int

    def components(self, passes: int | None) -> DataFrame:
        """Return the nodes with a ``component`` derived from verified pairs and dense clusters."""
        nodes = self.nodes.withColumn("width", array_size("vector"))
        centroids = _compute_centroids(nodes, "label", "width")
        views = self._views(centroids.attach(nodes))
        metrics = F.max("n_vectors"), F.sum("n_vectors")
        max_group_size, n_nodes = (
            n or 0
            for n in compute_metrics(centroids.rows.select("n_vectors"), *metrics)
        )
        min_passes = passes or estimate_required_passes(
            max_group_size, self.threshold, self.window
        )

        passes_done = min(min_passes, PASSES_PER_SHUFFLE)
        screened_df = self._screened(
            views.withColumn("passes", lit(passes_done)), range(passes_done)
        )
        link_dfs = [self._links(screened_df)]
        components_df = with_connected_components(self.nodes, link_dfs[0])
        target_passes = lit(passes) if passes else greatest("passes", lit(min_passes))
        pass_plan = self._needs(views, screened_df, components_df).withColumn(
            "passes", target_passes
        )
        pass_plan, [max_passes] = materialize_with_metrics(
            pass_plan.filter(col("passes") > passes_done), F.max("passes")
        )
        signature_budget = max(PASSES_PER_SHUFFLE * n_nodes, SIGNATURES_PER_SHUFFLE)
        while passes_done < (max_passes or 0):
            pending_df = pass_plan.filter(col("passes") > passes_done)
            batch_size = min(
                signature_budget // pending_df.count(),
                MAX_PASSES_PER_SHUFFLE,
                max_passes - passes_done,
            )
            pending_views = (
                Lookup.of_stored(pending_df, *VIEW_KEYS)
                .without_skew()
                .attach(views, "inner")
            )
            link_dfs.append(
                self._links(
                    self._screened(
                        pending_views, range(passes_done, passes_done + batch_size)
                    )
                )
            )
            passes_done += batch_size
        return (
            with_connected_components(self.nodes, union_tables(link_dfs).distinct())
            if max_passes
            else components_df
        )

    def _views(self, nodes: DataFrame) -> DataFrame:
        """Return one row per view, with the ``point`` to hash and its bit-flip probability, ``flip``.

        Near the centroid, even a close pair subtends a wide angle. The centred search therefore
        only covers pairs with at least one vector far enough from the centroid, and vectors that
        are too close also get an uncentred view.
        """
        chord = math.sqrt(2 - 2 * self.threshold)
        angle = math.acos(self.threshold)
        df = nodes.withColumn("norm", sqrt(dot("vector", "vector")))
        centred_vector = zip_with(
            "vector", "centre", lambda x, c: try_divide(x, "norm") - c
        )
        projection = try_divide(dot("vector", "centre"), "norm")
        radius = sqrt(F.abs(1 - 2 * projection + col("centre_norm") ** 2))
        min_radius = math.sqrt(2) * chord
        centred_flags = when(col("n_vectors") <= self.window, lit([False]))
        centred_flags = centred_flags.when(
            col("radius") > min_radius, lit([True])
        ).otherwise(lit([True, False]))
        df = df.withColumn("radius", radius).withColumn(
            "is_centred", explode(centred_flags)
        )

        is_centred = col("is_centred")
        is_far = col("radius") > min_radius
        centred_angle = when(is_far, asin(chord / col("radius"))).otherwise(math.pi / 4)
        return df.select(
            "node",
            *CELL_KEYS,
            "n_vectors",
            (is_far | ~is_centred).alias("is_seeker"),
            (when(is_centred, centred_angle).otherwise(angle) / math.pi).alias("flip"),
            when(is_centred, centred_vector).otherwise(col("vector")).alias("point"),
        )

    def _needs(
        self, views: DataFrame, screened_df: DataFrame, components_df: DataFrame
    ) -> DataFrame:
        """Compute the ``passes`` each view needs to reach a false-negative rate of ``MISS_RATE``.

        Members of a dense cluster are already connected. Like centred views too close to the
        centroid, they only participate while another view with the same ``CELL_KEYS`` does.
        """
        prefix_lengths = screened_df.groupBy(*VIEW_KEYS).agg(
            avg("reach").alias("reach")
        )
        component_sizes = components_df.groupBy("component").count()
        dense_clusters = Lookup.of(
            component_sizes.filter(col("count") > self.window), "component"
        )
        dense_nodes = dense_clusters.attach(components_df, "inner").select(
            "node", "count"
        )
        df = (
            views.drop("point")
            .join(prefix_lengths, list(VIEW_KEYS))
            .join(dense_nodes, "node", "left")
        )

        baseline_prob = self.window / col("n_vectors")
        collision_prob = greatest((1 - col("flip")) ** col("reach"), baseline_prob)
        view_passes = when(
            collision_prob < 1, ceil(math.log(MISS_RATE) / log1p(-collision_prob))
        ).otherwise(1)
        needs_search = (col("is_seeker") & col("count").isNull()).alias("seeks")
        df = materialize(
            df.select("node", *CELL_KEYS, needs_search, view_passes.alias("own"))
        )
        max_passes = F.max(col("own") * col("seeks").cast("int")).alias("most")
        cell_passes = Lookup.of(df.groupBy(*CELL_KEYS).agg(max_passes), *CELL_KEYS)
        return cell_passes.attach(df).select(
            *VIEW_KEYS, least("own", "most").alias("passes")
        )

    def _screened(self, views: DataFrame, pass_ids: range) -> DataFrame:
        """Compute and sort the signatures for the given passes, then apply ``cosines.screen``."""
        signature_kernel = partial(
            cosines.signatures, seeds=[(self.seed, pass_id) for pass_id in pass_ids]
        )
        signatures_df = views.withColumn(
            "signatures", apply_arrow_kernel(signature_kernel, "ARRAY<BINARY>", "point")
        )
        centred_max_bits = when(
            col("is_centred"), _max_differing_bits(CENTRED_SCREEN_MISS_RATE)
        )
        max_bits = centred_max_bits.otherwise(_max_differing_bits(SCREEN_MISS_RATE))
        pass_signatures = posexplode(
            F.slice("signatures", 1, (col("passes") - pass_ids.start).cast("int"))
        )
        columns = max_bits.alias("max_bits"), pass_signatures.alias("pass", "signature")
        keys_df = signatures_df.select("node", *CELL_KEYS, *columns)
        sorted_df = keys_df.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
        schema = f"{keys_df.schema.toNullable().toDDL()}, reach INT"
        return materialize(
            sorted_df.mapInArrow(partial(cosines.screen, window=self.window), schema)
        )

    def _links(self, screened_df: DataFrame) -> DataFrame:
        """Return links that preserve the connectivity of these passes' pairs and dense clusters.

        Dropping rows with no candidate match moves the remaining rows closer together. The sorted
        rows are split into blocks that overlap by one window, which bounds the work per task
        regardless of label skew and avoids truncating windows at partition boundaries.
        """
        link_params = self.window, self.threshold, self.in_crowds
        ranked_df = with_place(
            screened_df.filter("signature IS NOT NULL"), ORDER, dtype="bigint"
        )
        node_positions = Lookup.of(
            ranked_df.groupBy("node").agg(collect_list("place").alias("all")), "node"
        )
        candidates_df = node_positions.without_skew().attach(self.nodes, "inner")
        width = array_size("vector").alias("width")
        position = explode("all").alias("place")
        candidates_df = candidates_df.select("node", "label", "vector", width, position)
        block_size = max(self.block_rows, self.window)
        block_ids = expr(
            f"explode(sequence((place - {self.window}) div {block_size}, place div {block_size}))"
        )

        def compare_block(block: pa.Table) -> pa.Table:
            return cosines.window_links(block, *link_params)

        blocks = candidates_df.withColumn("block", block_ids).groupBy("block", "width")
        return materialize(blocks.applyInArrow(compare_block, LINKS_SCHEMA))


def _compute_centroids(df: DataFrame, *keys: str) -> Lookup:
    """Compute each group's ``n_vectors``, its unit-vector centroid ``centre`` and ``centre_norm``."""
    df = df.withColumn("norm", sqrt(dot("vector", "vector")))
    exploded_df = df.select(*keys, "norm", posexplode("vector").alias("axis", "x"))
    mean = coalesce(avg(try_divide("x", "norm")), lit(0.0))
    axis_means = exploded_df.groupBy(*keys, "axis").agg(
        mean.alias("x"), count("*").alias("n")
    )
    centroid = sort_array(collect_list(struct("axis", "x")))["x"]
    centroids = axis_means.groupBy(*keys).agg(
        centroid.alias("centre"), F.max("n").alias("n_vectors")
    )
    centroids = centroids.withColumn("centre_norm", sqrt(dot("centre", "centre")))
    return Lookup.of(centroids, *keys).skewed_like("n_vectors")


def _compute_exact_links(
    members: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Return ``node``-``other`` links with the connectivity of all similar pairs in each component.

    Summing ``n`` per node gives the number of rows it is similar to, including its own.

    A window cannot hold every match in a large group of near-duplicates, so matches are counted
    here rather than enumerated. Vectors within half the threshold angle of their component's
    centroid (the core) are all similar to each other. Only the remaining vectors (the rim) need
    comparisons, which run block by block.
    """
    columns = ("node", "component", "copies", "vector")
    members = materialize(_with_core_flag(members.select(*columns), threshold))
    component_stats = members.groupBy("component").agg(
        F.sum(when(col("is_core"), col("copies"))).alias("core_rows"),
        F.min(when(col("is_core"), col("node"))).alias("core_node"),
        ceil(count_if(~col("is_core")) / block_rows).alias("rim_blocks"),
        ceil(count("*") / block_rows).alias("blocks"),
    )
    members = Lookup.of(component_stats, "component").attach(members)

    def replicate_to_tiles(
        df: DataFrame, is_first: bool, block_col: str, other_block_col: str
    ) -> DataFrame:
        """Replicate each vector to every tile that pairs its block with a block of the other side."""
        block = pmod(xxhash64("node"), block_col).alias(block_col)
        other_blocks = explode(sequence(lit(0), col(other_block_col) - 1)).alias(
            other_block_col
        )
        return df.select(
            *columns, "is_core", lit(is_first).alias("is_first"), block, other_blocks
        )

    def compare_tile(tile: pa.Table) -> pa.Table:
        return cosines.tile_links(tile, threshold)

    rim_df = replicate_to_tiles(
        members.filter("NOT is_core"), True, "rim_blocks", "blocks"
    )
    all_members_df = replicate_to_tiles(
        members.filter("rim_blocks > 0"), False, "blocks", "rim_blocks"
    )
    tiles = rim_df.unionByName(all_members_df).groupBy(
        "component", "rim_blocks", "blocks"
    )
    core_links = members.filter("is_core").select("node", "core_node", "core_rows")
    return tiles.applyInArrow(compare_tile, LINK_COUNTS_SCHEMA).union(core_links)


def _with_core_flag(members: DataFrame, threshold: float) -> DataFrame:
    norm_product = sqrt(dot("vector", "vector")) * col("centre_norm")
    cosine = try_divide(dot("vector", "centre"), norm_product)
    # The margins exclude a vector from the core when rounding or overflow makes the test unreliable.
    is_core = cosine.between(math.cos(math.acos(threshold) / 2) + 1e-9, 1 + 1e-9)
    joined_df = _compute_centroids(members, "component").attach(members)
    return joined_df.select(
        *members.columns, coalesce(is_core, lit(False)).alias("is_core")
    )
