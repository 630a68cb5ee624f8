"""Ranked lexical search, for example to detect benchmark contamination in a corpus.

The inverted index is built per input partition in bounded segments, so even the most frequent term
never has a single large posting list. Documents are scored with BM25, and the exact top k are
retrieved with MaxScore (Turtle and Flood, "Query evaluation: strategies and optimizations", 1995).
Precomputed intersection lists for term pairs from a query log tighten the score upper bounds,
because two terms rarely reach their maximum scores in the same document.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    floor,
    get,
    lit,
    ln,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from starfit.llm.documents import set_default_arrow_batch_size
from starfit.llm.kernels import maxscore
from starfit.llm.kernels.postings import (
    DOCUMENTS_TERM,
    TERM_PATTERN,
    BM25Scorer,
    invert,
)
from starfit.llm.text import lower_ascii, text_or_empty
from starfit.operators.lookup import Lookup
from starfit.operators.ranking import top_k_per_group
from starfit.operators.reshape import union_tables
from starfit.sources.saved import SavedTable
from starfit.sources.scratch import checkpoint_with_metrics, compute_metrics
from starfit.sources.versions import VersionedFolder

POSTINGS = (
    "segment BIGINT, term STRING, n_docs BIGINT, places BINARY, "
    "n_terms BIGINT, doc_ids ARRAY<BIGINT>, lengths ARRAY<BIGINT>"
)
PAIR_LISTS = "segment BIGINT, term STRING, places BINARY, joint BIGINT"
SEGMENT_BYTES = 12 * 2**20
# Approximate total number of query terms per task.
TERMS_PER_BLOCK = 2**17


@dataclass(frozen=True)
class SearchIndex:
    """A persisted inverted index. Pair lists are keyed by their two terms joined with a space."""

    postings: DataFrame
    pair_lists: SavedTable
    scoring: BM25Scorer
    n_segments: int

    @classmethod
    def write(
        cls, docs: DataFrame, folder: str, segment_bytes: int = SEGMENT_BYTES
    ) -> SearchIndex:
        """Index the full text of each document as a new version in ``folder``, without a shuffle.

        Only ASCII letters are lowercased. Null and empty texts have no terms and are excluded from
        the document count. A text is never split across segments, regardless of length. Each row is
        a separate document, so duplicate rows are counted and returned separately. Rows with a null
        ``doc_id`` are skipped, and other columns are ignored.
        """
        spark = docs.sparkSession
        set_default_arrow_batch_size(spark)
        columns = col("doc_id").cast("bigint"), text_or_empty(), spark_partition_id()
        texts = (
            docs.filter("doc_id IS NOT NULL")
            .select(*columns)
            .toDF("doc_id", "text", "part")
        )
        postings = texts.mapInArrow(
            partial(invert, segment_bytes=segment_bytes), POSTINGS
        )
        VersionedFolder(spark, folder).publish({"postings": postings})
        return cls.open(spark, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> SearchIndex:
        """Load the latest committed version of the index from ``folder``."""
        version = VersionedFolder(spark, folder).latest()
        postings = version.read("postings")
        segment_stats = postings.filter("n_terms IS NOT NULL").select(
            "n_docs", "n_terms"
        )
        n_segments, *totals = compute_metrics(
            segment_stats, count("*"), *map(F.sum, segment_stats.columns)
        )
        pair_lists = SavedTable(spark, f"{version.path}/pairs")
        return cls(
            postings, pair_lists, BM25Scorer(*[n or 0 for n in totals]), n_segments
        )

    def prepare_pairs(self, log: DataFrame) -> SearchIndex:
        """Precompute intersection lists for term pairs in a query log, replacing existing ones.

        The lists only speed up searches and never affect results.
        """
        bigrams = self._weighted(log).select(
            "*", posexplode(_term_bigrams()).alias("at", "pair")
        )
        pair_cols = [
            F.slice(name, col("at") + 1, 2).alias(name) for name in ("terms", "weights")
        ]
        pairs = bigrams.select(xxhash64("pair").alias("item_id"), *pair_cols).distinct()
        self.pair_lists.replace(
            self._visit(self.postings, pairs, maxscore.intersect, PAIR_LISTS)
        )
        return self

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the ``rank``, ``doc_id`` and ``score`` of the top ``k`` documents per ``item_id``.

        Each distinct term in a query's full ``text`` counts once, and rows with the same id are
        merged into one query. Only positive scores are returned, so a query with no indexed terms
        produces no rows. Ties are broken by the smaller ``doc_id``. Rows with a null ``item_id``
        are skipped, and other columns are ignored.
        """
        posting_lists = [self.postings.withColumn("joint", lit(None).cast("bigint"))]
        if self.pair_lists.exists():
            posting_lists.append(self.pair_lists.read())
        ranker = partial(maxscore.rank, k=k)
        schema = "item_id BIGINT, doc_id BIGINT, score BIGINT"
        hits = self._visit(
            union_tables(posting_lists), self._weighted(queries), ranker, schema
        )
        top_k = top_k_per_group(hits, ["item_id"], [desc("score"), "doc_id"], k)
        return top_k.select("item_id", col("place").alias("rank"), "doc_id", "score")

    def _weighted(self, queries: DataFrame) -> DataFrame:
        """Return each query's indexed ``terms`` and their IDF ``weights``, by ascending weight."""
        terms = array_distinct(
            regexp_extract_all(lower_ascii(text_or_empty()), lit(TERM_PATTERN), 0)
        )
        query_terms = queries.select(
            col("item_id").cast("bigint"), explode(terms).alias("term")
        )
        query_terms = Lookup.of(query_terms.dropna().distinct(), "term").sieved()
        idf_ratio = (2 * self.scoring.n_docs + 2) / (2 * F.sum("n_docs") + 1)
        by_term = query_terms.attach(self.postings, "left_semi").groupBy("term")
        weights = Lookup.of(
            by_term.agg(floor(1000 * ln(idf_ratio)).alias("weight")), "term"
        )
        entries = sort_array(collect_list(struct("weight", "term"))).alias("entries")
        items = (
            weights.attach(query_terms.rows, "inner").groupBy("item_id").agg(entries)
        )
        return items.selectExpr(
            "item_id", "entries.term terms", "entries.weight weights"
        )

    def _visit(
        self, posting_lists: DataFrame, items: DataFrame, work: Callable, schema: str
    ) -> DataFrame:
        """Co-partition each query block with only the posting lists it needs, then apply ``work``.

        Each task handles one query block and one bucket of segments (the ``lane`` column), so
        frequent terms do not cause skew.
        """
        items, [n_terms] = checkpoint_with_metrics(items, F.sum(array_size("terms")))
        n_blocks = math.ceil((n_terms or 1) / TERMS_PER_BLOCK)
        n_partitions = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_buckets = max(1, min(self.n_segments, n_partitions))
        block_id = pmod(xxhash64("item_id"), lit(n_blocks))
        items = items.withColumns({"block": block_id, "pairs": _term_bigrams()})
        required_terms = explode(
            concat(array(lit(DOCUMENTS_TERM)), "terms", "pairs")
        ).alias("term")
        block_terms = Lookup.of(
            items.select("block", required_terms).distinct(), "term"
        ).sieved()

        bucket_id = (shiftright("segment", 32) + col("segment") % 2**32) % n_buckets
        all_buckets = explode(sequence(lit(0), lit(n_buckets - 1))).alias("lane")
        task_inputs = [
            block_terms.attach(posting_lists, "inner")
            .withColumn("lane", bucket_id)
            .drop("n_docs", "n_terms"),
            items.select("*", all_buckets, lit(-1).alias("segment")),
        ]
        return (
            union_tables(task_inputs)
            .withColumn("task", expr(f"int(block * {n_buckets} + lane)"))
            .drop("block", "lane")
            .repartitionById(n_blocks * n_buckets, "task")
            .sortWithinPartitions("task", "segment")
            .mapInArrow(
                partial(maxscore.in_segments, work=work, scoring=self.scoring), schema
            )
        )


def _term_bigrams() -> Column:
    """Return a space-joined key for each pair of adjacent elements in ``terms``."""
    next_terms = F.slice("terms", 2, array_size("terms"))
    return transform(next_terms, lambda term, i: concat_ws(" ", get("terms", i), term))
