"""String expressions for delimited lines, titles and genres."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    when,
)

FIELD_SEPARATOR = "::"
GENRE_SEPARATOR = "|"


def split_fixed(
    line: Column, n_fields: int, separator: str = FIELD_SEPARATOR
) -> list[Column]:
    """Split a line into exactly ``n_fields``. The last holds the remainder; missing ones are empty."""
    fields = split(line, re.escape(separator), n_fields)
    padding = when(line.isNotNull(), "")
    return [coalesce(get(fields, index), padding) for index in range(n_fields)]


def replace_separator(line: Column, new: str, old: str = FIELD_SEPARATOR) -> Column:
    """Replace all non-overlapping occurrences of the separator, from left to right."""
    return replace(line, lit(old), lit(new))


def regex_matches(text: Column, pattern: str) -> Column:
    """Check whether a regex matches anywhere in the text. A dot matches any character except LF."""
    return text.rlike(f"(?d){pattern}")


def char_ngrams(text: Column, length: int) -> Column:
    """Extract all overlapping character n-grams of the given ``length``."""
    return regexp_extract_all(text, lit(f"(?s)(?=(.{{{length}}}))"))


def release_year(title: Column) -> Column:
    """Extract the parenthesized year that ends a title, or null. Trailing spaces are ignored."""
    return regexp_extract(title, r"\(([0-9]{4})\) *\z", 1).try_cast("int")


def split_genres(genres: Column) -> Column:
    """Split a pipe-delimited genre string, keeping empty and duplicate values."""
    return split(genres, re.escape(GENRE_SEPARATOR))


def distinct_genres(genres: Column) -> Column:
    """Return a movie's distinct non-empty genres, or an empty array for a null string."""
    return array_distinct(array_remove(split_genres(coalesce(genres, lit(""))), ""))
