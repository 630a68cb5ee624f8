"""Bloom filters for dropping rows that cannot match before a large join.

All bits of a key lie in one 64-bit word (Putze, Sanders and Singler, "Cache-, hash- and
space-efficient Bloom filters", 2007). A filter is therefore built with a regular ``bit_or``
aggregate and probed with one broadcast join, both within Spark's generated code.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    get,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from starfit.sources.scratch import checkpoint

FILTER_BYTES_KEY = "spark.starfit.filterBytes"
DEFAULT_FILTER_BYTES = 64 * 2**20
# These settings give a false positive rate of about 1 in 250.
BITS_PER_KEY = 16
MAX_HASHES = 6
# With fewer bits, most non-matching keys would pass and the filter would not be worth its cost.
MIN_BITS_PER_KEY = 1.5
WORDS_PER_PAGE = 64


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter capped at ``spark.starfit.filterBytes``, regardless of the number of keys.

    There are no false negatives, even for null keys. Once the keys exceed the filter's capacity,
    the false positive rate rises and ``is_sharp`` is false. Below ``MIN_BITS_PER_KEY``, the filter
    has no ``pages`` and passes every row at no cost.
    """

    keys: StructType
    n_words: int
    n_hashes: int
    is_sharp: bool
    pages: DataFrame | None = None

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> BloomFilter:
        """Build a filter from the ``keys`` columns of ``df``, which is scanned twice."""
        max_bytes = int(
            df.sparkSession.conf.get(FILTER_BYTES_KEY, str(DEFAULT_FILTER_BYTES))
        )
        df = df.select(*keys)
        n_keys = max(df.count(), 1)
        n_words = min(math.ceil(n_keys * BITS_PER_KEY / 64), max_bytes // 8)
        bits_per_key = 64 * n_words / n_keys
        n_hashes = min(MAX_HASHES, math.ceil(bits_per_key / 2))
        passthrough = cls(df.schema, n_words, n_hashes, bits_per_key >= BITS_PER_KEY)
        if bits_per_key < MIN_BITS_PER_KEY:
            return passthrough

        words = (
            passthrough._placed(df).groupBy("_word").agg(bit_or("_mask").alias("bits"))
        )
        entries = sort_array(collect_list(struct(_page_slot().alias("slot"), "bits")))
        sparse_pages = words.groupBy(_page().alias("_page")).agg(
            entries.alias("entries")
        )
        dense_pages = sparse_pages.select(
            "_page", _to_dense_words(col("entries")).alias("_words")
        )
        return replace(passthrough, pages=checkpoint(dense_pages))

    def passing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the set, without shuffling them."""
        return self._judged(df).filter("_passes").drop("_passes")

    def failing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the set."""
        return self._judged(df).filter("NOT _passes").drop("_passes")

    def _judged(self, df: DataFrame) -> DataFrame:
        if self.pages is None:
            return df.withColumn("_passes", lit(True))
        joined = self._placed(df).join(
            broadcast(self.pages), _page() == col("_page"), "left"
        )
        might_contain = (
            get("_words", _page_slot())
            .bitwiseAND(col("_mask"))
            .eqNullSafe(col("_mask"))
        )
        return joined.withColumn("_passes", might_contain).drop(
            "_word", "_mask", "_page", "_words"
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        """Hash each row's key to a ``_word`` index and a bit ``_mask`` within that word."""
        # Cast to the filter's key types: equal numbers of different types join but hash differently.
        key_cols = [col(field.name).try_cast(field.dataType) for field in self.keys]
        bit_positions = [
            f"int(shiftright(xxhash64(_hash), {6 * i}) & 63)"
            for i in range(self.n_hashes)
        ]
        mask = expr(
            " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
        )
        probe_cols = {"_word": pmod("_hash", lit(self.n_words)), "_mask": mask}
        return (
            df.withColumn("_hash", xxhash64(*key_cols))
            .withColumns(probe_cols)
            .drop("_hash")
        )


def _page() -> Column:
    return expr(f"_word div {WORDS_PER_PAGE}")


def _page_slot() -> Column:
    return expr(f"int(_word % {WORDS_PER_PAGE})")


def _to_dense_words(entries: Column) -> Column:
    """Expand sorted entries into an array of ``bits`` indexed by ``slot``, zero-filling gaps."""

    def pad_entry(entry: Column, index: Column) -> Column:
        gap = entry["slot"] - coalesce(get(entries, index - 1)["slot"] + 1, lit(0))
        return array_append(array_repeat(lit(0).cast("bigint"), gap), entry["bits"])

    return flatten(transform(entries, pad_entry))
