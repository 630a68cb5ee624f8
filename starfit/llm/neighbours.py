"""Approximate maximum inner product search with an LSH forest.

Each tree sorts the vectors by a long random-hyperplane hash, and a query's candidates are the
vectors that share a hash prefix with it. The prefix length is adaptive: longer in dense regions and
shorter in sparse ones (Bawa, Condie and Ganesan, "LSH forest", 2005). Vectors are range-partitioned
by norm, so angular similarity approximates the inner product within a shard (Yan et al.,
"Norm-ranging LSH", 2018). Each shard has its own trees and query blocks are replicated to every
shard, so vectors are not duplicated per tree. Search effort is calibrated against brute force.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    size,
    spark_partition_id,
    xxhash64,
)

from starfit.llm.documents import set_default_arrow_batch_size
from starfit.llm.kernels.prefixes import QueryHandler, Forest, in_shards
from starfit.llm.vectors import dot, is_valid_vector
from starfit.operators.ranking import top_k_per_group
from starfit.operators.reshape import union_tables, union_with_label
from starfit.sources.scratch import materialize, materialize_with_metrics
from starfit.sources.versions import VersionedFolder

# Approximate per-shard limits on rows and vector components. Smaller inputs are still split across
# cores when there are enough rows per core.
SHARD_ROWS = 2**16
SHARD_COMPONENTS = 2**22
ROWS_WORTH_A_CORE = 2048
# After replication to all shards, a query block has up to about max(index rows, this value) rows.
FEWEST_COPIES = 2**24
RECALL = 0.95
FOUND = "query_id BIGINT, vec_id BIGINT, score DOUBLE"


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, recall: float = RECALL
) -> DataFrame:
    """Index the vectors and return each query's top ``k`` at approximately the given recall."""
    return PrefixForest.of(vectors).nearest(queries, k, recall)


@dataclass(frozen=True)
class PrefixForest:
    """A sharded vector index. Tasks rebuild the trees, which is faster than reading them."""

    shards: DataFrame
    n_rows: int
    n_shards: int
    n_trees: int
    seed: int

    @classmethod
    def of(
        cls,
        vectors: DataFrame,
        n_trees: int = 64,
        shard_rows: int = SHARD_ROWS,
        seed: int = 0,
    ) -> PrefixForest:
        """Build an index of the ``embedding`` column, keyed by ``vec_id``.

        Rows are skipped if the id is null, or if the vector is null, empty, all zeros or has a null
        or non-finite component. Duplicate rows are indexed once, but distinct vectors with the same
        id are all indexed. Other columns are ignored, and empty input produces an empty index.
        """
        valid_vectors = _filter_valid_vectors(vectors)
        n_cores = vectors.sparkSession.sparkContext.defaultParallelism
        n_rows, n_components = (
            x or 1 for x in vectors.agg(count("*"), F.sum(size("embedding"))).first()
        )
        shard_estimates = (
            n_rows / shard_rows,
            n_components / SHARD_COMPONENTS,
            min(n_cores, n_rows / ROWS_WORTH_A_CORE),
        )
        n_shards = math.ceil(max(shard_estimates))
        by_norm = valid_vectors.withColumn("length", dot("vector", "vector"))
        by_norm = by_norm.repartitionByRange(n_shards, "length", "vec_id").distinct()
        shards = by_norm.select("vec_id", "vector", spark_partition_id().alias("shard"))
        shards, [max_shard_id] = materialize_with_metrics(shards, F.max("shard"))
        return cls(shards, n_rows, (max_shard_id or 0) + 1, n_trees, seed)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> PrefixForest:
        """Load the latest committed version of the index from ``folder``."""
        version = VersionedFolder(spark, folder).latest()
        if "shards" not in version.schemas:
            raise ValueError(f"{folder} holds no index of vectors")
        return cls(version.read("shards"), **version.notes)

    def save(self, folder: str) -> None:
        """Save the index as a new version in ``folder``, searchable without the source vectors."""
        metadata = {
            name: value for name, value in vars(self).items() if name != "shards"
        }
        VersionedFolder(self.shards.sparkSession, folder).publish(
            {"shards": self.shards}, metadata
        )

    def nearest(self, queries: DataFrame, k: int, recall: float = RECALL) -> DataFrame:
        """Run ``search`` with the effort calibrated to approximately the given recall."""
        return self.search(queries, k, self.effort_for(recall, queries, k))

    def search(self, queries: DataFrame, k: int, effort: float) -> DataFrame:
        """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id``, ``score``.

        A query returns ``k`` rows if the index has that many vectors of the same dimension,
        excluding its own id. The score is the exact inner product, and ties are broken by the
        smaller id. Queries have the same schema and validation as the indexed rows, and are
        deduplicated by id, keeping the greatest vector. ``effort`` is the number of candidates,
        summed over all trees, divided by the number of indexed vectors.
        """
        unique_queries, [n_queries] = materialize_with_metrics(
            _deduplicate_queries(queries), count("*")
        )
        n_blocks = max(
            1, math.ceil(n_queries * self.n_shards / max(self.n_rows, FEWEST_COPIES))
        )
        block_id = pmod(xxhash64("vec_id"), lit(n_blocks))
        handler = partial(Forest.nearest, k=k, effort=effort)
        blocks = (unique_queries.filter(block_id == i) for i in range(n_blocks))
        return union_tables(
            materialize(self._top(block, handler, FOUND, k)) for block in blocks
        )

    def efforts(self, queries: DataFrame, k: int, n_queries: int = 256) -> np.ndarray:
        """Return the effort needed to find each true neighbour of ``n_queries`` sampled queries.

        The ground truth is computed by brute force, so the fraction of returned values at or below
        a given effort is the measured recall at that effort.
        """
        sample = materialize(
            _deduplicate_queries(queries).orderBy(xxhash64("vec_id")).limit(n_queries)
        )
        ground_truth = self._top(
            sample, partial(Forest.efforts, k=k), f"{FOUND}, effort DOUBLE", k
        )
        return ground_truth.select("effort").toArrow()["effort"].to_numpy()

    def effort_for(
        self, recall: float, queries: DataFrame, k: int, n_queries: int = 256
    ) -> float:
        """Return the minimum effort that achieves ``recall`` on ``n_queries`` sampled queries."""
        efforts = self.efforts(queries, k, n_queries)
        return (
            float(np.quantile(efforts, recall, method="higher"))
            if len(efforts)
            else 0.0
        )

    def _top(
        self, asked: DataFrame, answer: QueryHandler, schema: str, k: int
    ) -> DataFrame:
        set_default_arrow_batch_size(asked.sparkSession)
        shard_ids = explode(sequence(lit(0), lit(self.n_shards - 1)))
        replicated_queries = asked.withColumn("shard", shard_ids)
        search_shards = partial(
            in_shards, answer=answer, n_trees=self.n_trees, seed=self.seed
        )
        candidates = (
            union_with_label("is_query", {False: self.shards, True: replicated_queries})
            .repartitionById(self.n_shards, "shard")
            .sortWithinPartitions("shard", "is_query")
            .mapInArrow(search_shards, schema)
        )
        top_k = top_k_per_group(candidates, ["query_id"], [desc("score"), "vec_id"], k)
        return top_k.select(
            "query_id", col("place").alias("rank"), *candidates.columns[1:]
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(col("vec_id").cast("bigint"), col("embedding").alias("vector"))
    return df.filter(col("vec_id").isNotNull() & is_valid_vector("vector"))


def _deduplicate_queries(queries: DataFrame) -> DataFrame:
    return (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )
