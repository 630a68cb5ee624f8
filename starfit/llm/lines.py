"""Deduplicate runs of lines across a corpus, such as menus and licence notices.

Only hashes and positions are shuffled. The texts are scanned twice: once to hash the lines and once
to remove the duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    flatten,
    get,
    lit,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from starfit.llm.documents import DOC_KEY_COLUMNS, select_with_doc_key, row_struct
from starfit.llm.text import WORD_PATTERN
from starfit.operators.lookup import Lookup
from starfit.sources.scratch import materialize

SPANS_TYPE = "ARRAY<STRUCT<start: INT, end: INT>>"


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Remove every run of ``window`` consecutive lines that duplicates an earlier occurrence.

    Lines are split on line feeds and compared exactly. Occurrences are ordered by ``doc_id`` (nulls
    first), then by position. Whitespace-only windows are never treated as duplicates.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_lines`` before removal,
    ``n_removed``, and ``removed``, the merged zero-based, half-open spans of line numbers.
    A null text stays null and has zero lines; texts shorter than a window are unchanged. Rows with
    the same id and text are treated as one document and get the same result, while different texts
    sharing an id are ordered by their hash. Every window is checked, regardless of text length.
    Other columns are ignored, and empty input gives empty output.
    """
    return _remove_duplicate_spans(docs, window).drop("row")


def drop_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Deduplicate ``text`` as ``remove_repeated_lines`` does, preserving all rows and columns."""
    updated_row = col("row").withField("text", col("text")).alias("row")
    return _remove_duplicate_spans(docs, window).select(updated_row).select("row.*")


def _remove_duplicate_spans(docs: DataFrame, window: int) -> DataFrame:
    lines_df = select_with_doc_key(
        docs, split("text", "\n").alias("lines"), row_struct()
    )
    duplicates_df = _find_duplicate_windows(
        materialize(_hash_line_windows(lines_df, window))
    )
    starts_df = duplicates_df.groupBy(*DOC_KEY_COLUMNS).agg(
        sort_array(collect_set("start")).alias("starts")
    )
    spans_df = starts_df.select(
        *DOC_KEY_COLUMNS, _merge_spans(col("starts"), window).alias("removed")
    )
    joined_df = Lookup.of(spans_df, *DOC_KEY_COLUMNS, null_safe=True).attach(lines_df)

    lines = col("lines")
    removed = coalesce("removed", array().cast(SPANS_TYPE))
    remaining = when(col("removed").isNull(), lines).otherwise(
        _lines_outside_spans(lines, removed)
    )
    n_removed = aggregate(
        removed, lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return joined_df.select(
        "doc_id",
        array_join(remaining, "\n").alias("text"),
        coalesce(array_size(lines), lit(0)).alias("n_lines"),
        n_removed.alias("n_removed"),
        removed.alias("removed"),
        "row",
    )


def _hash_line_windows(lines_df: DataFrame, window: int) -> DataFrame:
    """Return each window's position and 128-bit hash.

    A 64-bit hash would collide frequently at a trillion windows.
    """
    last_start = array_size("lines") - window
    starts = when(last_start >= 0, sequence(lit(0), last_start))
    window_text = concat_ws(
        "\n", *[get("lines", col("start") + i) for i in range(window)]
    )
    hash_columns = xxhash64(window_text).alias("high"), xxhash64(
        lit(1), window_text
    ).alias("low")
    windows_df = lines_df.withColumn("start", explode(starts)).filter(
        window_text.rlike(WORD_PATTERN)
    )
    return windows_df.select(*DOC_KEY_COLUMNS, "start", *hash_columns)


def _find_duplicate_windows(windows_df: DataFrame) -> DataFrame:
    position = struct(*DOC_KEY_COLUMNS, "start")
    first_position = F.min(position).alias("first")
    counts_df = windows_df.groupBy("high", "low").agg(
        first_position, count("*").alias("n")
    )
    duplicate_lookup = Lookup.of(counts_df.filter("n > 1").drop("n"), "high", "low")
    return duplicate_lookup.attach(windows_df, "inner").filter(position > col("first"))


def _merge_spans(starts: Column, window: int) -> Column:
    """Merge overlapping or adjacent windows into spans; ``starts`` must be sorted ascending."""

    def has_gap(prev_start: Column, next_start: Column) -> Column:
        return coalesce(next_start - prev_start > window, lit(True))

    first_starts = F.filter(starts, lambda start, i: has_gap(get(starts, i - 1), start))
    last_starts = F.filter(starts, lambda start, i: has_gap(start, get(starts, i + 1)))
    return zip_with(
        first_starts, last_starts, lambda first, last: struct(first, last + window)
    ).cast(SPANS_TYPE)


def _lines_outside_spans(lines: Column, spans: Column) -> Column:
    """Return the lines not covered by any span, in time linear in the number of lines."""
    gaps = zip_with(
        array_prepend(spans["end"], 0),
        array_append(spans["start"], array_size(lines)),
        lambda start, end: when(start < end, sequence(start, end - 1)).otherwise(
            array()
        ),
    )
    return transform(flatten(gaps), lambda index: get(lines, index))
