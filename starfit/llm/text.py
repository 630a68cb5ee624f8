"""Column expressions for text. A word is a run of characters other than ASCII whitespace."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    translate,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A to Z and leave all other characters unchanged."""
    # Fast path: on ASCII-only text, ``lower`` gives the same result many times faster.
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def words(text: Column) -> Column:
    """Split text into an array of words, preserving their order."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)
