"""Read and parse headerless ``::``-delimited rating and movie files.

The parsers accept any batch or streaming DataFrame with a ``raw_line`` column and pass its other
columns through. They never fail on malformed input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    monotonically_increasing_id,
    regexp_replace,
    size,
    split,
    trim,
    when,
)

from starfit.functions.text import FIELD_SEPARATOR, replace_separator, split_fixed
from starfit.operators.lookup import Lookup
from starfit.operators.ranking import with_running_total
from starfit.sources.files import file_name, list_files, read_files, decode_uri
from starfit.sources.scratch import materialize

ID_PATTERN = "[0-9]{1,18}"
# Name, data type and validation regex of each field in a rating line, in order.
RATING_FIELDS = (
    ("user_id", "bigint", ID_PATTERN),
    ("movie_id", "bigint", ID_PATTERN),
    ("rating", "double", r"[0-9]{1,2}(?:\.[0-9]+)?"),
    ("rated_at", "bigint", "[0-9]{1,10}"),
)


def _matches_field_patterns(text: Column, *patterns: str) -> Column:
    """Check that the text has exactly one matching field per pattern, allowing space padding."""
    return text.rlike(
        r"\A" + FIELD_SEPARATOR.join(f" *{p} *" for p in patterns) + r"\z"
    )


def is_rating_line(line: Column) -> Column:
    """Check whether a line is a valid rating. The result is never null."""
    return line.isNotNull() & _matches_field_patterns(
        line, *[pattern for _, _, pattern in RATING_FIELDS]
    )


def parse_rating_lines(lines_df: DataFrame) -> DataFrame:
    """Parse the valid rating lines, replacing ``raw_line`` with four typed columns."""
    fields = split("raw_line", FIELD_SEPARATOR)
    typed_cols = {
        name: get(fields, index).try_cast(dtype)
        for index, (name, dtype, _) in enumerate(RATING_FIELDS)
    }
    return (
        lines_df.filter(is_rating_line(col("raw_line")))
        .withColumns(typed_cols)
        .drop("raw_line")
    )


def get_rejected_rating_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines that ``parse_rating_lines`` rejects, with a ``reason`` column.

    The reason is ``blank``, ``field_count`` or the name of the first invalid field.
    """
    line = col("raw_line")
    fields = split(line, FIELD_SEPARATOR)
    reason = when(line.isNull() | (trim(line) == ""), "blank")
    reason = reason.when(size(fields) != len(RATING_FIELDS), "field_count")
    for index, (name, _, pattern) in enumerate(RATING_FIELDS):
        reason = reason.when(
            ~_matches_field_patterns(get(fields, index), pattern), name
        )
    return lines_df.filter(~is_rating_line(line)).withColumn("reason", reason)


def parse_movie_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``raw_line`` into ``movie_id``, ``title`` and ``genres``, dropping invalid IDs.

    The format has no quoting, so a CSV reader would misread titles that start with a quote.
    """
    movie_id, title, genres = split_fixed(col("raw_line"), 3)
    typed_cols = {
        "movie_id": movie_id.try_cast("bigint"),
        "title": title,
        "genres": genres,
    }
    return (
        lines_df.filter(_matches_field_patterns(movie_id, ID_PATTERN))
        .withColumns(typed_cols)
        .drop("raw_line")
    )


def to_tab_separated(lines_df: DataFrame) -> DataFrame:
    """Replace ``raw_line`` with a tab-separated ``tab_line`` for all lines, valid or not."""
    return lines_df.withColumn(
        "tab_line", replace_separator(col("raw_line"), "\t")
    ).drop("raw_line")


def write_lines(lines_df: DataFrame, column: str, output_dir: str) -> None:
    """Write a column's non-null values as text files. The output directory must not exist."""
    lines_df.select(column).filter(col(column).isNotNull()).write.text(output_dir)


def _raw_line_column() -> Column:
    return regexp_replace("value", r"\r\z", "").alias("raw_line")


def text_columns() -> list[Column]:
    """Return the ``file_name`` and ``raw_line`` columns for a text source split on line feeds."""
    return [
        decode_uri(col("_metadata.file_name")).alias("file_name"),
        _raw_line_column(),
    ]


def _read_lines_with_position(spark: SparkSession, input_path: str) -> DataFrame:
    """Read lines with their ``path``, split offset (``block``) and an increasing ``position``."""
    paths = [file.path for file in list_files(spark, input_path)]
    position = monotonically_increasing_id().alias("position")
    lines_df = read_files(spark, paths, "text", lineSep="\n")
    return lines_df.select(file_name(), _raw_line_column(), "path", "block", position)


def read_lines(
    spark: SparkSession, input_path: str, with_path: bool = False
) -> DataFrame:
    """Recursively read LF- or CRLF-terminated lines as ``file_name`` and ``raw_line``.

    Accepts a directory, file or glob, and reads all files except Hadoop markers and checksums.
    ``with_path`` adds ``path`` to distinguish files with the same name in different subdirectories.
    """
    lines_df = _read_lines_with_position(spark, input_path).select(
        "file_name", "raw_line", "path"
    )
    return lines_df if with_path else lines_df.drop("path")


def read_numbered_lines(spark: SparkSession, input_path: str) -> DataFrame:
    """Read lines like ``read_lines``, adding a sequential ``line_id`` across files in path order.

    The text is materialized once but not shuffled: each file split is offset by the number of
    lines in the preceding splits.
    """
    split_keys = ("path", "block")
    lines_df = materialize(_read_lines_with_position(spark, input_path))
    splits_df = lines_df.groupBy(*split_keys).agg(
        count("*").alias("n"), F.max("position").alias("last")
    )
    offsets_df = with_running_total(splits_df, split_keys, col("n")).select(
        *split_keys, (col("running_total") - col("last")).alias("offset")
    )
    line_id = (col("position") + col("offset")).alias("line_id")
    return (
        Lookup.of(offsets_df, *split_keys)
        .attach(lines_df)
        .select(line_id, "file_name", "raw_line")
    )
