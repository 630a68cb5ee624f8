"""Exact sets of 64-bit ids that can be stored, merged and counted without their source rows.

Each set is a sparse bitmap with one row per non-zero word: ``word`` holds the upper 58 bits of the
ids, and ``bits`` is a bitmask over their lower six bits. A single id takes 16 bytes, compared with
4 KiB in Spark's built-in bitmaps. Sets stay distributed regardless of their size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, expr

from starfit.operators.lookup import Lookup
from starfit.operators.reshape import union_tables


def with_bitmap_columns(df: DataFrame, id_column: str) -> DataFrame:
    """Add ``word`` and ``bits`` columns that encode each row's id as a single-element bitmap."""
    word = f"shiftright(bigint({id_column}), 6)"
    bits = f"shiftleft(1L, int({id_column} & 63))"
    return df.withColumns({"word": expr(word), "bits": expr(bits)})


def merged(bitmaps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the union of the bitmaps for each key."""
    return bitmaps.groupBy(*keys, "word").agg(bit_or("bits").alias("bits"))


def cardinality() -> Column:
    """Return an aggregate expression that counts the ids in a merged bitmap."""
    return F.sum(bit_count("bits"))


def difference(bitmaps: DataFrame, known: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the per-key set difference of the materialized, merged ``bitmaps`` and ``known``.

    Only the known words that also occur in ``bitmaps`` are shuffled. Key matching is null-safe.
    """
    word_lookup = Lookup.of_stored(
        bitmaps.select(*keys, "word"), *keys, "word", null_safe=True
    )
    matched = word_lookup.without_skew().sieved().attach(known, "left_semi")
    grouped = union_tables(
        [bitmaps, matched.withColumnRenamed("bits", "known")]
    ).groupBy(*keys, "word")
    return grouped.agg(
        expr("bit_or(bits) & ~coalesce(bit_or(known), 0) AS bits")
    ).filter("bits != 0")
