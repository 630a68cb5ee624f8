"""Store a tokenized corpus as one sequence of token ids, split into wavelet matrix shards.

Each shard is a single-row Parquet file containing its bit planes, their rank directory and the end
offsets of its documents. Before compression, a token takes the bit width of the largest id plus
1/16 overhead. Spark writes the files, so failed or retried tasks leave no partial output.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    exists,
    lit,
    octet_length,
    spark_partition_id,
    struct,
)
from tokenizers import Tokenizer

from starfit.functions.arrays import constant_array, count_below
from starfit.llm.documents import (
    DOC_KEY_COLUMNS,
    select_with_doc_key,
    set_default_arrow_batch_size,
)
from starfit.llm.kernels import shards as kernel
from starfit.llm.text import text_or_empty
from starfit.llm.vocabulary import detect_split_marks
from starfit.operators.lookup import Lookup
from starfit.operators.ranking import with_running_total
from starfit.sources.scratch import checkpoint_with_metrics

# ``part`` is the range partition written by one task; ``offset`` is the shard's token offset in it.
SHARD_SCHEMA = (
    "part BIGINT, offset BIGINT, n_tokens BIGINT, doc_ids ARRAY<BIGINT>, ends ARRAY<BIGINT>, "
    "planes BINARY, ranks BINARY"
)
# Target text bytes per task. Each task tokenizes a distinct word only once, so large partitions
# reduce the total work.
PART_BYTES = 160 * 2**20
WRITE_OPTIONS = {
    "maxRecordsPerFile": "1",
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class TokenShards:
    """Persisted token shards, one per row, each with its global token offset in ``start``."""

    rows: DataFrame

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        tokenizer: Tokenizer,
        end_id: int,
        shard_tokens: int = 2**22,
    ) -> TokenShards:
        """Tokenize each full text, append ``end_id`` and write to a new folder in ``doc_id`` order.

        Each shard holds about ``shard_tokens`` tokens, and a document is never split across shards,
        regardless of length. Null text is treated as empty and produces only ``end_id``. Ids sort
        ascending with nulls first, ties are broken by text hash, and duplicate rows are all
        written. Other columns are ignored, and empty input produces no shards.
        """
        spark = docs.sparkSession
        set_default_arrow_batch_size(spark)
        # Use the input partition id as the last range key so heavily duplicated rows can be split.
        input_partition = spark_partition_id().alias("origin")
        texts = select_with_doc_key(
            docs, text_or_empty().alias("text"), input_partition
        )
        sorted_texts = (
            texts.repartitionById(*_parts(texts))
            .sortWithinPartitions(*DOC_KEY_COLUMNS)
            .select("doc_id", "text", spark_partition_id().alias("part"))
        )
        build_options = {
            "marks": detect_split_marks(tokenizer),
            "end_id": end_id,
            "shard_tokens": shard_tokens,
        }
        shards = sorted_texts.mapInArrow(
            partial(kernel.build, tokenizer=tokenizer, **build_options), SHARD_SCHEMA
        )
        shards.write.options(**WRITE_OPTIONS).parquet(folder)
        return cls.open(spark, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> TokenShards:
        """Open the shards in ``folder``, reading only token counts to compute partition offsets."""
        shards = spark.read.schema(SHARD_SCHEMA).parquet(folder)
        part_sizes = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
        part_ends = with_running_total(part_sizes, ["part"], col("n"))
        part_starts = part_ends.selectExpr("part", "running_total - n AS start")
        joined = Lookup.of(part_starts, "part").attach(shards)
        return cls(joined.withColumn("start", col("start") + col("offset")))

    def documents(self, packed: bool = False) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``.

        The ids include the end id. They are returned as an array, or as a binary of little-endian
        unsigned 32-bit integers if ``packed`` is true.
        """
        ids_type = "BINARY" if packed else "ARRAY<INT>"
        schema = f"doc_id BIGINT, start BIGINT, n_tokens BIGINT, token_ids {ids_type}"
        return self.rows.mapInArrow(partial(kernel.documents, packed=packed), schema)

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return each ``token_id`` and its count ``n``, using two rank queries per plane and shard."""
        count_tokens = partial(kernel.counts, tokens=sorted(set(token_ids)))
        shard_counts = self.rows.mapInArrow(count_tokens, "token_id BIGINT, n BIGINT")
        return shard_counts.groupBy("token_id").agg(F.sum("n").alias("n"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return each ``position`` of a token, with its ``doc_id`` and in-document ``offset``."""
        schema = "position BIGINT, doc_id BIGINT, offset BIGINT"
        return self.rows.mapInArrow(partial(kernel.occurrences, token=token_id), schema)

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return the ``token_id`` at each in-range ``position``, pruning unrelated shards."""
        unique_positions = np.unique(np.array(positions, np.int64))
        first = col("start")
        last = col("start") + col("n_tokens") - 1
        has_position = exists(
            lit(unique_positions), lambda position: position.between(first, last)
        )
        shard_keys = self.rows.filter(has_position).agg(
            collect_set("part"), collect_set("offset")
        )
        parts, offsets = shard_keys.first()
        matching_shards = self.rows.filter(
            col("part").isin(parts) & col("offset").isin(offsets)
        )
        read_tokens = partial(kernel.tokens_at, positions=unique_positions)
        return matching_shards.mapInArrow(
            read_tokens, "position BIGINT, token_id BIGINT"
        )


def _parts(texts: DataFrame) -> tuple[int, Column]:
    """Return the partition count and partition id expression for ranges balanced by text size.

    The boundaries are computed from a single pass that keeps only the keys and text sizes.
    """
    range_key = struct(*DOC_KEY_COLUMNS, "origin")
    n_cores = texts.sparkSession.sparkContext.defaultParallelism
    sizes = texts.select(
        *DOC_KEY_COLUMNS, "origin", (octet_length("text") + 1).alias("size")
    )
    sizes, [n_bytes] = checkpoint_with_metrics(sizes, F.sum("size"))
    n_parts = n_cores * math.ceil((n_bytes or 1) / PART_BYTES / n_cores)
    part_bytes = (n_bytes or 0) // n_parts + 1
    totals = with_running_total(sizes, [*DOC_KEY_COLUMNS, "origin"], col("size"))
    boundary_rows = totals.filter(
        f"running_total div {part_bytes} > (running_total - size) div {part_bytes}"
    )
    bounds = [
        bound
        for _, bound in sorted(
            boundary_rows.select("running_total", range_key).collect()
        )
    ]
    key_type = texts.select(range_key).schema[0].dataType.simpleString()
    return n_parts, count_below(
        constant_array(bounds, key_type), len(bounds), range_key
    )
