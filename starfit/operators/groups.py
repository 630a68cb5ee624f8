"""Run multiple per-key transformations with a single shuffle."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, struct

from starfit.operators.lookup import Lookup
from starfit.operators.reshape import union_tables
from starfit.operators.skew import HotKeys


@dataclass(frozen=True)
class SkewAwareGroups:
    """Rows partitioned so that per-key aggregates can be computed and joined back in place.

    Rows with ordinary keys are hash-partitioned once, while they are still narrow; aggregates,
    windows and joins on the key then need no further shuffle, however many columns are added. Rows
    with hot keys keep their input partitioning, and only their partial aggregates are shuffled.
    """

    ordinary: DataFrame
    hot: DataFrame | None = None

    @classmethod
    def of(cls, df: DataFrame, *keys: str) -> SkewAwareGroups:
        """Detect hot keys and partition the remaining rows by key."""
        return cls.around(df, HotKeys.of(df, keys))

    @classmethod
    def around(cls, df: DataFrame, hot_keys: HotKeys) -> SkewAwareGroups:
        """Partition rows by key, using precomputed hot keys."""
        if not hot_keys:
            return cls(df.repartition(hot_keys.partitions, *hot_keys.keys))
        ordinary = df.filter(~hot_keys.is_hot()).repartition(
            hot_keys.partitions, *hot_keys.keys
        )
        return cls(ordinary, df.filter(hot_keys.is_hot()))

    @classmethod
    def with_lookup(
        cls, df: DataFrame, hot_keys: HotKeys, lookup: Lookup
    ) -> SkewAwareGroups:
        """Partition like ``around`` and inner-join a lookup table on a different join key.

        Broadcastable lookup rows are joined after the shuffle to reduce shuffle size. The rest are
        joined before it, since a later shuffle join would destroy the partitioning.
        """
        if lookup.is_small and lookup.head is None:
            return cls.around(df, hot_keys).transform(
                lambda subset: lookup.attach(subset, "inner")
            )
        if lookup.head is None:
            return cls.around(lookup.attach(df, "inner"), hot_keys)
        value_struct = struct(*lookup.rows.drop(*lookup.keys).columns)
        (head, tail), (head_df, tail_df) = lookup.head.split(lookup), lookup.head.part(
            df
        )
        shuffle_input = union_tables(
            [head_df, tail.select(value_struct.alias("_tail")).attach(tail_df, "inner")]
        )

        def with_lookup_values(subset: DataFrame) -> DataFrame:
            joined = head.select(value_struct.alias("_head")).attach(subset)
            coalesced = joined.withColumn("_values", coalesce("_head", "_tail"))
            return coalesced.select(*df.columns, "_values.*")

        return cls.around(shuffle_input, hot_keys).transform(with_lookup_values)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> SkewAwareGroups:
        """Apply a transformation, which must not combine rows with different keys."""
        return SkewAwareGroups(
            func(self.ordinary), None if self.hot is None else func(self.hot)
        )

    def join(self, summary: SkewAwareGroups, *keys: str) -> SkewAwareGroups:
        """Inner-join a co-partitioned summary that has one or a few rows per key."""
        ordinary = self.ordinary.join(summary.ordinary.hint("merge"), list(keys))
        if self.hot is None:
            return SkewAwareGroups(ordinary)
        return SkewAwareGroups(
            ordinary, Lookup.of(summary.hot, *keys).attach(self.hot, "inner")
        )

    def rows(self) -> DataFrame:
        """Return the union of the ordinary-key and hot-key rows."""
        return (
            self.ordinary if self.hot is None else self.ordinary.unionByName(self.hot)
        )
