"""Exact deduplication using an extendible hash index on shared storage.

The leading bits of a text's hash select a directory slot, which points to the bucket for that key
range (Fagin, Nievergelt, Pippenger and Strong, "Extendible hashing", 1979). Each bucket is handled
by one task, which compares texts with the same key byte by byte, chains hash collisions, and writes
the bucket's file. Texts are never considered equal based on their hashes alone.

A text with a unique key needs no comparison. Unless the index is persisted for later lookups, a
bitmap of duplicate keys lets such rows shuffle only their key and id. The bitmap has a fixed size
and saturates on the order of a hundred million duplicate keys; then every text is shuffled once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    nvl,
    octet_length,
    row_number,
    sha2,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
    zeroifnull,
)

from starfit.llm.documents import (
    DOC_KEY_COLUMNS,
    select_with_doc_key,
    filter_kept_documents,
)
from starfit.llm.text import lower_ascii, text_or_empty
from starfit.operators.lookup import Lookup
from starfit.sources.scratch import checkpoint, new_folder, materialize
from starfit.sources.versions import VersionedFolder

KEY_BITS = 63
MIN_BUCKET_BYTES = 2**20
MAX_BUCKET_BYTES = 2**28
BUCKETS_PER_CORE = 4
# Per-entry overhead, excluding the text.
ENTRY_BYTES = 64
# Cap each key's load at this fraction of a bucket, or a huge text would split its bucket forever.
# Hot keys, whose duplicates exceed the cap, are pre-aggregated before the shuffle to their bucket.
KEY_SHARE = 1 / 16
# A lookup that needs at most this many buckets filters on their ids, so other files are skipped.
NAMED_BUCKETS = 1000
# Number of 64-bit words in the duplicate-key bitmap. Stored as rows, they take at most 48 MiB.
BITMAP_WORDS = 2**21


@dataclass(frozen=True)
class HashIndex:
    """A persisted index of distinct normalised texts.

    ``directory`` maps each ``slot`` to its ``bucket`` and that bucket's ``local_depth``.
    ``entries`` holds each ``text`` with its ``bucket`` and ``key``, its position ``link`` in the
    collision chain, the ``chain_length``, and the ``keep_id`` and ``group_size`` of its rows.
    """

    directory: DataFrame
    entries: DataFrame
    depth: int
    key_bits: int

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> HashIndex:
        """Open the latest complete index that ``find_exact_duplicates`` wrote to a folder."""
        version = VersionedFolder(spark, folder).latest()
        return cls(version.read("directory"), version.read("entries"), **version.notes)

    def find(self, docs: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with its text's ``keep_id`` and ``group_size``, null if not indexed."""
        return self._matched(_with_hash_key(docs, self.key_bits)).select(
            "doc_id", "keep_id", "group_size"
        )

    def _matched(self, keyed_df: DataFrame) -> DataFrame:
        """Join rows to entries on key and exact text, shuffling only entries with a matching key."""
        keys = Lookup.of(keyed_df.select("key").distinct(), "key")
        entries = self.entries
        buckets_df = _assign_buckets(
            keys.rows, self.directory, self.depth, self.key_bits
        ).select("bucket")
        bucket_ids = [
            bucket for (bucket,) in buckets_df.distinct().take(NAMED_BUCKETS + 1)
        ]
        if len(bucket_ids) <= NAMED_BUCKETS:
            entries = entries.filter(col("bucket").isin(bucket_ids))
        matching_entries = keys.without_skew().attach(entries, "left_semi")
        candidates_df = matching_entries.select("key", "text", "keep_id", "group_size")
        return Lookup.of(candidates_df, "key", "text").attach(keyed_df)


def find_exact_duplicates(
    docs: DataFrame,
    folder: str | None = None,
    bucket_bytes: int | None = None,
    key_bits: int = KEY_BITS,
) -> DataFrame:
    """Group texts that are identical after ASCII lowercasing, keeping the largest id per group.

    If ``folder`` is given, the index is persisted there with all texts for ``HashIndex.open``;
    otherwise it goes to scratch storage. ``bucket_bytes`` is the target size per task, by default
    chosen to give a few buckets per core. Neither these nor ``key_bits`` affect the results.

    Returns one row per input row: ``doc_id``, ``text_hash``, ``keep_id``, ``group_size``, ``kept``
    and the ``text_sha256`` of the normalised text. Null text is treated as empty, and texts of any
    length are compared in full. Duplicate rows all count towards ``group_size`` and get the same
    flag. A null id is kept only if its group has no other id. Other columns are ignored, and empty
    input produces empty output.
    """
    keyed_df = _with_hash_key(docs, key_bits).withColumn(
        "text_sha256", sha2("text", 256)
    )
    keys = materialize(
        keyed_df.withColumn("n_bytes", octet_length("text")).drop("text")
    )
    index = _build_index(docs, keys, folder, bucket_bytes, key_bits)

    # A chain of length one means no hash collision: all texts with that key are byte-identical.
    chain_heads = index.entries.filter(
        "link = 1 AND (group_size > 1 OR chain_length > 1)"
    )
    duplicate_keys = Lookup.of(
        chain_heads.select("key", "chain_length", "keep_id", "group_size"), "key"
    )
    singleton_defaults = {
        "keep_id": nvl("keep_id", "doc_id"),
        "group_size": nvl("group_size", lit(1)),
    }
    columns = (*DOC_KEY_COLUMNS, "keep_id", "group_size", "text_sha256")
    collision_free_df = duplicate_keys.attach(keys).filter("nvl(chain_length, 1) = 1")
    groups_df = collision_free_df.withColumns(singleton_defaults).select(*columns)
    colliding_keys = duplicate_keys.derive(
        duplicate_keys.rows.filter("chain_length > 1"), "key"
    )
    if not colliding_keys.rows.isEmpty():
        groups_df = groups_df.union(
            index._matched(colliding_keys.attach(keyed_df, "left_semi")).select(
                *columns
            )
        )
    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    return groups_df.select(
        *DOC_KEY_COLUMNS, "keep_id", "group_size", is_kept, "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep exactly one row, with all its columns, per ``find_exact_duplicates`` group."""
    return filter_kept_documents(docs, find_exact_duplicates(docs))


def _with_hash_key(docs: DataFrame, key_bits: int) -> DataFrame:
    normalised_df = select_with_doc_key(
        docs, lower_ascii(text_or_empty()).alias("text")
    )
    return normalised_df.withColumn(
        "key", shiftrightunsigned(xxhash64("text"), 64 - key_bits)
    )


def _directory_slot(depth: int, key_bits: int) -> Column:
    return shiftright("key", key_bits - depth).alias("slot")


def _assign_buckets(
    rows: DataFrame, directory: DataFrame, depth: int, key_bits: int
) -> DataFrame:
    """Add the ``bucket`` that each row's key maps to."""
    bucket_lookup = Lookup.of_stored(directory.select("slot", "bucket"), "slot")
    return bucket_lookup.attach(rows.select("*", _directory_slot(depth, key_bits)))


def _build_index(
    docs: DataFrame,
    keys: DataFrame,
    folder: str | None,
    bucket_bytes: int | None,
    key_bits: int,
) -> HashIndex:
    spark = docs.sparkSession
    counts = checkpoint(keys.groupBy("key", "n_bytes").count())
    duplicate_bitmap = None if folder else _build_duplicate_key_bitmap(counts)
    counts = _nullify_for_unique_keys(counts, "n_bytes", duplicate_bitmap)
    entry_size = zeroifnull("n_bytes").cast("bigint") + ENTRY_BYTES
    if bucket_bytes is None:
        n_buckets = BUCKETS_PER_CORE * spark.sparkContext.defaultParallelism
        avg_bucket_bytes = (counts.agg(F.sum(entry_size)).first()[0] or 0) // n_buckets
        bucket_bytes = min(max(avg_bucket_bytes, MIN_BUCKET_BYTES), MAX_BUCKET_BYTES)
    max_key_bytes = lit(bucket_bytes * KEY_SHARE)
    key_loads = counts.select("key", least(entry_size, max_key_bytes).alias("load"))
    directory, depth = _grow_directory(key_loads, bucket_bytes, key_bits)

    hot_keys = counts.filter((col("count") - 1) * entry_size > max_key_bytes)
    groups_df = _nullify_for_unique_keys(
        _preaggregate_hot_keys(docs, hot_keys, key_bits), "text", duplicate_bitmap
    )
    bucketed_df = _assign_buckets(groups_df, directory, depth, key_bits)
    chain_window = Window.partitionBy("bucket", "key")
    entries = _merge_duplicate_groups(
        bucketed_df.repartitionById(2**depth, "bucket"), "bucket", "key"
    ).select(
        "*",
        row_number().over(chain_window.orderBy("text")).alias("link"),
        count("*").over(chain_window).alias("chain_length"),
    )
    tables = {"directory": directory, "entries": entries}
    folder = folder or new_folder(spark, "hash-index")
    VersionedFolder(spark, folder).publish(
        tables, {"depth": depth, "key_bits": key_bits}
    )
    return HashIndex.open(spark, folder)


def _bitmap_word_index() -> Column:
    return (shiftright("key", 6) % BITMAP_WORDS).alias("word")


def _build_duplicate_key_bitmap(counts: DataFrame) -> Lookup | None:
    """Build a bitmap of the keys that occur in multiple rows, or None if it cannot be broadcast."""
    duplicate_keys = (
        counts.groupBy("key").agg(F.sum("count").alias("n")).filter("n > 1")
    )
    bits = bit_or(expr("shiftleft(1L, int(key % 64))")).alias("bits")
    bitmap = Lookup.of(duplicate_keys.groupBy(_bitmap_word_index()).agg(bits), "word")
    return bitmap if bitmap.is_small else None


def _nullify_for_unique_keys(
    rows: DataFrame, column: str, duplicate_bitmap: Lookup | None
) -> DataFrame:
    """Set a column to null in rows whose key the bitmap proves to be unique."""
    if duplicate_bitmap is None:
        return rows
    masked_value = when(expr("getbit(bits, int(key % 64)) = 1"), col(column))
    joined_df = duplicate_bitmap.attach(rows.select("*", _bitmap_word_index()))
    return joined_df.withColumn(column, masked_value).select(*rows.columns)


def _grow_directory(
    key_loads: DataFrame, bucket_bytes: int, key_bits: int
) -> tuple[DataFrame, int]:
    """Double the directory and split overflowing buckets until all fit; return it and its depth.

    Starts at the minimum depth that the total load requires, so a few passes suffice at any scale.
    An unsplit bucket keeps both halves of each of its slots and uses its first slot as its id.
    """
    total_load = key_loads.agg(F.sum("load")).first()[0] or 0
    depth = min(max(int(total_load // bucket_bytes).bit_length() - 1, 0), key_bits)
    slots = (
        key_loads.sparkSession.range(2**depth)
        .toDF("slot")
        .withColumn("local_depth", lit(depth))
    )
    while depth < key_bits:
        slot_loads = key_loads.groupBy(_directory_slot(depth, key_bits)).agg(
            F.sum("load").alias("load")
        )
        overflowing_slots = Lookup.of(
            slot_loads.filter(col("load") > bucket_bytes), "slot"
        )
        if overflowing_slots.size == 0:
            break
        slots = overflowing_slots.attach(slots).select(
            explode(array(col("slot") * 2, col("slot") * 2 + 1)).alias("slot"),
            (col("local_depth") + col("load").isNotNull().cast("int")).alias(
                "local_depth"
            ),
        )
        depth += 1
    first_slot = expr(f"slot - slot % shiftleft(1L, {depth} - local_depth)").cast("int")
    return checkpoint(slots.withColumn("bucket", first_slot)), depth


def _preaggregate_hot_keys(docs: DataFrame, hot: DataFrame, key_bits: int) -> DataFrame:
    """Return each row as a singleton group, but combine identical texts of hot keys map-side."""

    def to_singleton_groups(df: DataFrame) -> DataFrame:
        group_cols = col("doc_id").alias("keep_id"), lit(1).cast("bigint").alias(
            "group_size"
        )
        return _with_hash_key(df, key_bits).select("key", "text", *group_cols)

    hot_keys = Lookup.of(hot, "key", "n_bytes")
    if hot_keys.size == 0:
        return to_singleton_groups(docs)
    n_bytes = octet_length(text_or_empty()).alias("n_bytes")
    # Prefilter by length, which rules out nearly all texts before they are normalised and hashed again.
    hot_lengths = hot_keys.derive(hot_keys.rows.select("n_bytes").distinct(), "n_bytes")
    candidates_df = hot_lengths.attach(
        docs.select("doc_id", "text", n_bytes), "left_semi"
    )
    hot_df = hot_keys.attach(
        to_singleton_groups(candidates_df).select("*", n_bytes), "inner"
    )
    non_hot_df = hot_keys.attach(to_singleton_groups(docs).select("*", n_bytes)).filter(
        col("count").isNull()
    )
    return non_hot_df.drop("n_bytes", "count").unionByName(
        _merge_duplicate_groups(hot_df, "key")
    )


def _merge_duplicate_groups(groups_df: DataFrame, *keys: str) -> DataFrame:
    aggs = F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    return groups_df.groupBy(*keys, "text").agg(*aggs)
