"""Near-duplicate detection with SimHash: similar texts' fingerprints differ in only a few bits."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct

from starfit.llm.documents import (
    DOC_KEY_COLUMNS,
    apply_arrow_kernel,
    select_with_doc_key,
    filter_kept_documents,
)
from starfit.llm.graph import with_connected_components
from starfit.llm.hamming import find_hamming_links
from starfit.llm.kernels.simhash import fingerprint_texts
from starfit.llm.text import text_or_empty
from starfit.operators.lookup import Lookup
from starfit.sources.scratch import checkpoint, materialize


def compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash`` and 64-bit SimHash ``fingerprint``.

    ASCII letters are lowercased, and each shingle of ``shingle_words`` space-joined words is hashed
    with XXH64. A fingerprint bit is set if it is set in more than half of the shingle hashes. A
    text with fewer words forms a single shingle, and a text with no words has fingerprint 0.
    """
    kernel = partial(fingerprint_texts, shingle_words=shingle_words)
    return select_with_doc_key(
        docs, apply_arrow_kernel(kernel, "BIGINT", text_or_empty()).alias("fingerprint")
    )


def find_simhash_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group documents into connected components of fingerprints within ``max_distance`` bits.

    Returns one row per input row: ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` (the
    smallest id in the group) and ``kept``, which flags the document with that id. The Hamming
    search is exact and runs on deduplicated fingerprints.

    Null and blank texts are matched like any other, and texts are never truncated. Duplicate rows
    get the same flag. If different texts share the smallest id, only one is kept. A null id is kept
    only if its group has no non-null id. Other columns are ignored, and empty input returns an
    empty result. Texts are read once and never shuffled.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    sort_key = struct(col("doc_id").isNull().alias("lacks_id"), *DOC_KEY_COLUMNS)
    unique_fingerprints = checkpoint(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("n")
        )
    )
    nodes = unique_fingerprints.withColumnRenamed("fingerprint", "node")
    nodes = with_connected_components(
        nodes, find_hamming_links(unique_fingerprints, max_distance)
    )
    groups = nodes.groupBy("component").agg(
        F.min("first").alias("keeper"), F.sum("n").alias("n")
    )
    members = Lookup.of(groups.filter("n > 1").drop("n"), "component").attach(
        nodes, "inner"
    )
    canonical_lookup = Lookup.of(
        members.select(col("node").alias("fingerprint"), "keeper"), "fingerprint"
    )
    canonical_key = coalesce("keeper", sort_key)
    dedup_cols = canonical_key["doc_id"].alias("component_id"), (
        canonical_key == sort_key
    ).alias("kept")
    return canonical_lookup.attach(fingerprints).select(
        *DOC_KEY_COLUMNS, "fingerprint", *dedup_cols
    )


def drop_simhash_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, per ``find_simhash_duplicates`` group."""
    return filter_kept_documents(
        docs, find_simhash_duplicates(docs, shingle_words, max_distance)
    )
