"""Many-to-one joins that are safe for any table size and any key distribution."""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    get,
    lit,
    octet_length,
    sequence,
    transform,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from starfit.operators.bloom import BloomFilter
from starfit.operators.skew import HotKeys
from starfit.sources.scratch import checkpoint, checkpoint_with_metrics, compute_metrics

BROADCAST_BYTES_KEY = "spark.starfit.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20
WORD_BYTES = 8
# The head (most frequent keys) may be broadcast repeatedly, so cap it at this share of the threshold.
HEAD_BROADCAST_FRACTION = 1 / 16
# Below this row count, shuffling a key's rows is cheaper than broadcasting the key to every executor.
MIN_HEAD_ROWS = 8


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum size, in bytes, of a table that is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES)))


def size_in_bytes(df: DataFrame) -> Column:
    """Return an aggregate estimating the in-memory size of scalars, strings, arrays and structs."""
    return coalesce(F.sum(_estimate_row_bytes(df)), lit(0))


def _estimate_row_bytes(df: DataFrame) -> Column:
    return lit(
        _estimate_struct_bytes(
            [(col(field.name), field.dataType) for field in df.schema]
        )
    )


def _estimate_struct_bytes(fields: Sequence[tuple[Column, DataType]]) -> Column | int:
    return sum(
        (_estimate_variable_length_bytes(*field) for field in fields),
        WORD_BYTES * (len(fields) + 1),
    )


def _estimate_variable_length_bytes(value: Column, dtype: DataType) -> Column | int:
    """Estimate a value's variable-length bytes, as a plain int if the type has a fixed size."""
    if isinstance(dtype, (StringType, BinaryType)):
        return coalesce(octet_length(value), lit(0))
    if isinstance(dtype, StructType):
        return _estimate_struct_bytes(
            [(value[field.name], field.dataType) for field in dtype]
        )
    if isinstance(dtype, ArrayType):
        element_type = dtype.elementType
        if isinstance(
            element_bytes := _estimate_variable_length_bytes(
                get(value, 0), element_type
            ),
            Column,
        ):
            element_bytes = array_max(
                transform(
                    value, lambda x: _estimate_variable_length_bytes(x, element_type)
                )
            )
        return coalesce(
            (array_size(value).cast("bigint") + 2) * (element_bytes + WORD_BYTES),
            lit(0),
        )
    return 0


@dataclass(frozen=True)
class FrequentKeys:
    """The most frequent keys that fit the broadcast budget (the head); all others are the tail.

    Ratings are long-tailed: a few movies account for most of them. However large a movie table
    grows, only the few ratings with tail keys need to be shuffled to join it.
    """

    frequent: DataFrame
    hot_in_tail: HotKeys

    @classmethod
    def of(
        cls, counts: DataFrame, keys: Sequence[str], count_col: str, size: int
    ) -> FrequentKeys | None:
        """Select the head keys for a table of ``size`` bytes. Return None if all or no keys fit."""
        budget_bytes = (
            get_broadcast_threshold(counts.sparkSession) * HEAD_BROADCAST_FRACTION
        )
        if size <= budget_bytes or not (
            max_keys := budget_bytes and int(counts.count() * budget_bytes / size)
        ):
            return None
        candidates = counts.filter(col(count_col) >= MIN_HEAD_ROWS).select(
            *keys, count_col
        )
        frequent = checkpoint(
            candidates.orderBy(desc(count_col), *keys).limit(max_keys).drop(count_col)
        )
        tail_counts = counts.join(broadcast(frequent), list(keys), "left_anti")
        return cls(frequent, HotKeys.of_counts(tail_counts, keys, col(count_col)))

    def part(self, df: DataFrame) -> list[DataFrame]:
        """Split a DataFrame into head-key rows and tail-key rows without a shuffle."""
        keys = self.frequent.columns
        frequent = broadcast(self.frequent)
        subsets = (df.join(frequent, keys, how) for how in ("left_semi", "left_anti"))
        return [subset.select(df["*"]) for subset in subsets]

    def split(self, lookup: Lookup) -> tuple[Lookup, Lookup]:
        """Split a lookup into a head that is always broadcast and a tail that never is."""
        (head_df, tail_df), threshold = self.part(lookup.rows), get_broadcast_threshold(
            lookup.rows.sparkSession
        )
        tail_lookup = Lookup(
            tail_df, lookup.keys, max(lookup.size, threshold + 1), hot=self.hot_in_tail
        )
        return Lookup(head_df, lookup.keys, min(lookup.size, threshold)), tail_lookup


@dataclass(frozen=True)
class Lookup:
    """A cheaply rescanned table with one or a few rows per key, and a bound on its size in bytes.

    Tables up to ``spark.starfit.broadcastBytes`` are broadcast, so the fact rows are not shuffled.
    Larger tables use a sort-merge join, with each hot key salted across several tasks. Unless the
    ``hot`` keys are provided, each such join first detects them in the fact rows.

    With ``null_safe``, null keys match each other. With a ``sieve`` (Bloom filter), only the rows
    that pass it are shuffled. With a ``head``, only the rows with tail keys are shuffled.
    """

    rows: DataFrame
    keys: Sequence[str]
    size: int
    null_safe: bool = False
    hot: HotKeys | None = None
    sieve: BloomFilter | None = None
    head: FrequentKeys | None = None

    @classmethod
    def of(cls, df: DataFrame, *keys: str, null_safe: bool = False) -> Lookup:
        """Build a lookup by checkpointing a derived table and estimating its size in the same pass."""
        checkpointed, [size] = checkpoint_with_metrics(df, size_in_bytes(df))
        return cls(checkpointed, keys, size, null_safe)

    @classmethod
    def of_stored(cls, df: DataFrame, *keys: str, null_safe: bool = False) -> Lookup:
        """Build a lookup from an already persisted table, estimating its size."""
        [size] = compute_metrics(
            df.select(_estimate_row_bytes(df).alias("size")), F.sum("size")
        )
        return cls(df, keys, size or 0, null_safe)

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.size <= get_broadcast_threshold(self.rows.sparkSession)

    def derive(self, df: DataFrame, *keys: str, null_safe: bool = False) -> Lookup:
        """Build a lookup from rows derived from this table, reusing its size estimate.

        ``df`` must not have more rows or longer strings; the estimate is scaled for extra columns.
        """
        width_ratio = max(1.0, len(df.columns) / len(self.rows.columns))
        return Lookup(df, keys, math.ceil(self.size * width_ratio), null_safe)

    def select(self, *value_cols: Column | str) -> Lookup:
        """Project the keys and the given value columns, subject to the constraints of ``derive``."""
        projected = self.rows.select(*self.keys, *value_cols)
        derived = self.derive(projected, *self.keys, null_safe=self.null_safe)
        return replace(derived, hot=self.hot, sieve=self.sieve, head=self.head)

    def skewed_like(self, count_col: str) -> Lookup:
        """Precompute hot keys from a column that approximates each key's frequency in the facts."""
        if self.is_small:
            return self
        return replace(
            self, hot=HotKeys.of_counts(self.rows, self.keys, col(count_col))
        )

    def long_tailed(self, count_col: str) -> Lookup:
        """Like ``skewed_like``, for facts that are cheap to scan twice and dominated by few keys."""
        head = (
            None
            if self.is_small
            else FrequentKeys.of(self.rows, self.keys, count_col, self.size)
        )
        return replace(self, head=head) if head else self.skewed_like(count_col)

    def without_skew(self) -> Lookup:
        """Skip hot-key detection, for facts that are known not to be skewed."""
        return replace(self, hot=HotKeys(self.keys, partitions=1, tasks_by_hash={}))

    def sieved(self) -> Lookup:
        """Add a Bloom pre-filter, for facts that are cheap to scan twice and rarely match."""
        return (
            self
            if self.is_small
            else replace(self, sieve=BloomFilter.of(self.rows, self.keys))
        )

    def near(self, facts: DataFrame) -> Lookup:
        """Prune the table to the part needed for ``facts``. A no-op unless the table is bucketed."""
        return self

    def attach(self, facts: DataFrame, how: str = "left") -> DataFrame:
        """Join facts to the table: ``left``, ``inner``, ``left_semi`` or ``left_anti``."""
        if self.head is not None:
            (head, tail), (head_facts, tail_facts) = self.head.split(
                self
            ), self.head.part(facts)
            return head.attach(head_facts, how).unionByName(
                tail.attach(tail_facts, how)
            )
        if self.is_small:
            return self._join(facts, broadcast(self.rows), self.keys, how)
        if self.sieve is not None:
            joined = replace(self, sieve=None).attach(self.sieve.passing(facts), how)
            if how in ("inner", "left_semi"):
                return joined
            return joined.unionByName(
                self.sieve.failing(facts), allowMissingColumns=True
            )
        hot_keys = HotKeys.of(facts, self.keys) if self.hot is None else self.hot
        if not hot_keys:
            return self._join(facts, self.rows.hint("merge"), self.keys, how)
        facts = facts.withColumn("_salt", hot_keys.salt(facts))
        salted_df = self.rows.withColumn(
            "_salt", explode(sequence(lit(0), hot_keys.tasks() - 1))
        )
        return self._join(
            facts, salted_df.hint("merge"), [*self.keys, "_salt"], how
        ).drop("_salt")

    def _join(
        self, facts: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
    ) -> DataFrame:
        key_aliases = {key: f"_lookup_{key}" for key in keys}
        equality_op = "<=>" if self.null_safe else "="
        conditions = [
            expr(f"`{key}` {equality_op} `{alias}`")
            for key, alias in key_aliases.items()
        ]
        joined = facts.join(
            lookup_df.withColumnsRenamed(key_aliases),
            reduce(operator.and_, conditions),
            how,
        )
        return joined.drop(*key_aliases.values())
