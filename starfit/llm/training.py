"""Helpers for joining documents to their labels and assigning evaluation folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32

from starfit.llm.documents import select_with_doc_key
from starfit.llm.text import text_or_empty
from starfit.operators.lookup import Lookup


def in_fold(folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, mod ``folds``, is ``fold``; false for null."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def get_labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``text`` and ``label`` for the rows labelled 0 or 1.

    Labels are deduplicated, and documents with conflicting labels are dropped.
    """
    label = col(label_col).cast("int")
    consistent_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )
    texts = select_with_doc_key(docs, text_or_empty().alias("text"))
    return Lookup.of(consistent_labels, "doc_id").attach(texts, "inner")
