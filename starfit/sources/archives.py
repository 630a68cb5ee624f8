"""Readers for ZIP archives that each contain a ratings file and its movie catalogue.

An archives DataFrame has ``archive_id`` and ``file_name`` columns. The content is either stored in
``zip_bytes`` or, if ``read_archive_folder`` found it too large for a row, referenced by
``large_file``.
"""

from __future__ import annotations

import posixpath
from collections import Counter
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode_outer,
    expr,
    get,
    lit,
    min_by,
    nullif,
    posexplode,
    sha2,
    sort_array,
    split,
    struct,
    when,
)

from starfit.kernels import unzip
from starfit.operators.lookup import Lookup
from starfit.operators.reshape import create_literal_df, union_tables
from starfit.sources import files
from starfit.sources.lines import is_rating_line, parse_movie_lines, parse_rating_lines
from starfit.sources.scratch import checkpoint, materialize


class Members(NamedTuple):
    """Full paths of the ratings and movies members within an archive."""

    ratings: str
    movies: str

    @classmethod
    def inside(cls, folder: str) -> Members:
        """Return the default member paths under ``folder`` in the archive."""
        return cls(
            posixpath.join(folder, "ratings.dat"), posixpath.join(folder, "movies.dat")
        )


EXPORT_FOLDER = "export"
EXPORT_MEMBERS = Members.inside(EXPORT_FOLDER)


def read_archive_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the files in a folder or glob as archives, assigning IDs in path order.

    Large files are never fully loaded into memory, so there is no file size limit.
    """
    input_files = files.list_files(spark, folder)
    max_bytes = files.get_max_binary_row_bytes(spark)
    listing_rows = [
        (archive_id, file.path, file.size)
        for archive_id, file in enumerate(input_files, start=1)
    ]
    listing = create_literal_df(
        spark, listing_rows, "archive_id BIGINT, path STRING, size BIGINT"
    )
    small_files = files.read_files(
        spark, [f.path for f in input_files if 0 < f.size <= max_bytes], "binaryFile"
    )
    archive_dfs = [
        Lookup.of_stored(listing, "path").without_skew().attach(small_files),
        listing.filter("size = 0").withColumn("content", lit(b"")),
        listing.filter(col("size") > max_bytes).withColumn(
            "large_file", struct("path", "size")
        ),
    ]
    content = col("content").alias("zip_bytes")
    return union_tables(archive_dfs).select(
        "archive_id", files.file_name(), content, "large_file"
    )


def _read_text_blocks(
    archives: DataFrame, members: Sequence[str], checked: Sequence[str] = ()
) -> DataFrame:
    """Decompress members into blocks of complete lines and repartition them across the cluster.

    A member must be decompressed by a single task, but repartitioning its blocks parallelizes
    parsing and downstream work regardless of archive size. Rows with null text are markers: one
    per readable archive, with a null member, and one per member found. An archive is readable if
    none of the ``members`` or ``checked`` members it contains is corrupt.
    """
    blocks = archives.select("archive_id", "zip_bytes").mapInArrow(
        partial(unzip.inflate, members=list(members), checked=list(checked)),
        unzip.BLOCK_SCHEMA,
    )
    if large_files := _list_large_files(archives):
        blocks = blocks.union(
            _stream_text_blocks(archives.sparkSession, large_files, members, checked)
        )
    return blocks.repartition("archive_id", "first_line")


def _list_large_files(archives: DataFrame) -> list[Row]:
    """Collect the ``archive_id``, ``path`` and ``size`` of each large file.

    The values come from the file listing, so no file is read.
    """
    if "large_file" not in archives.columns:
        return []
    return (
        archives.filter("large_file IS NOT NULL")
        .select("archive_id", "large_file.*")
        .collect()
    )


def _stream_text_blocks(
    spark: SparkSession,
    large_files: Sequence[Row],
    members: Sequence[str],
    checked: Sequence[str],
) -> DataFrame:
    """Read text blocks from large files, in the same format as ``_read_text_blocks``.

    Only ``members`` and ``checked`` are fetched, and each member is decompressed once.
    """
    marker_rows, entries, byte_ranges = [], [], []
    for archive_id, path, size in large_files:
        with files.open_file(spark, path, size) as archive_file:
            member_locations = unzip.locate_members(archive_file, {*members, *checked})
        if member_locations is None:
            continue
        marker_rows.append((archive_id, None, None, None))
        for entry, offset in member_locations:
            if entry.filename in members:
                marker_rows.append((archive_id, entry.filename, None, None))
            entries.append((archive_id, entry))
            byte_ranges.append(files.ByteRange(path, offset, entry.compress_size))
    markers = create_literal_df(spark, marker_rows, unzip.BLOCK_SCHEMA)
    if not byte_ranges:
        return markers
    chunks = files.read_byte_ranges(spark, byte_ranges).repartitionById(
        len(byte_ranges), expr("int(number)")
    )
    decompress = partial(unzip.inflate_pieces, entries=entries, members=list(members))
    sorted_chunks = chunks.sortWithinPartitions("number", "offset")
    blocks = materialize(sorted_chunks.mapInArrow(decompress, unzip.BLOCK_SCHEMA))
    corrupt_archives = blocks.filter(col("first_line") == unzip.DAMAGED).select(
        "archive_id"
    )
    return Lookup.of(corrupt_archives, "archive_id").attach(
        markers.union(blocks), "left_anti"
    )


def _explode_lines(blocks: DataFrame) -> DataFrame:
    lines = blocks.select(
        "*", posexplode(split("text", "\n")).alias("offset", "raw_line")
    )
    line_no = col("first_line") + col("offset")
    return lines.select("archive_id", "member", line_no.alias("line_no"), "raw_line")


def member_lines(
    archives: DataFrame, members: Sequence[str] = EXPORT_MEMBERS
) -> DataFrame:
    """Return a row per archive, member and line, skipping missing members and corrupt archives."""
    return _explode_lines(_read_text_blocks(archives, members))


def archived_ratings(
    archives: DataFrame, members: Members = EXPORT_MEMBERS
) -> DataFrame:
    """Return every valid rating in the readable archives, with its ``archive_id``."""
    lines = _explode_lines(
        _read_text_blocks(archives, [members.ratings], checked=[members.movies])
    )
    return parse_rating_lines(lines.select("archive_id", "raw_line"))


def read_archived_movies(
    archives: DataFrame, members: Members = EXPORT_MEMBERS
) -> Lookup:
    """Return a lookup of title and genres by archive and movie, keeping the first occurrence."""
    movies = (
        parse_movie_lines(member_lines(archives, [members.movies]))
        .groupBy("archive_id", "movie_id")
        .agg(min_by(struct("title", "genres"), "line_no").alias("first"))
    )
    return Lookup.of(
        movies.select("archive_id", "movie_id", "first.*"), "archive_id", "movie_id"
    )


def audit_archives(archives: DataFrame, members: Members = EXPORT_MEMBERS) -> DataFrame:
    """Report each archive's status, line count, valid rating count and the archive it duplicates.

    The status is the first of ``unreadable``, ``no_ratings``, ``no_movies`` and ``ok`` that
    applies. ``copy_of`` is the lowest ID among byte-identical archives, or null if that is the
    archive's own ID.
    """
    member, line = col("member"), col("raw_line")
    rating_text = when(member == members.ratings, col("text"))
    has_ratings = count_if(member == members.ratings) > 0
    has_movies = count_if(member == members.movies) > 0
    status = (
        when(~has_ratings, "no_ratings").when(~has_movies, "no_movies").otherwise("ok")
    )
    archive_stats = (
        _read_text_blocks(archives, members)
        .withColumn("raw_line", explode_outer(split(rating_text, "\n")))
        .groupBy("archive_id")
        .agg(
            status.alias("status"),
            when(has_ratings, count(line)).alias("n_lines"),
            when(has_ratings, count_if(is_rating_line(line))).alias("n_valid"),
        )
    )
    return (
        _flag_duplicate_archives(archives)
        .join(archive_stats, "archive_id", "left")
        .fillna({"status": "unreadable"})
        .select("archive_id", "file_name", "status", "n_lines", "n_valid", "copy_of")
    )


def _flag_duplicate_archives(archives: DataFrame) -> DataFrame:
    """Flag duplicate archives by SHA-256 digest, which avoids shuffling their content."""
    digests = archives.select(
        "archive_id", "file_name", sha2("zip_bytes", 256).alias("digest")
    )
    large_files = _list_large_files(archives)
    size_counts = Counter(file.size for file in large_files)
    if same_size_files := [file for file in large_files if size_counts[file.size] > 1]:
        digests = _compute_chunked_digests(
            archives.sparkSession, same_size_files
        ).attach(digests)
        digests = digests.withColumn("digest", coalesce("digest", "of_pieces"))
    digests = checkpoint(digests)
    originals = (
        digests.groupBy("digest")
        .agg(F.min("archive_id").alias("original"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    copy_of = nullif(col("original"), col("archive_id")).alias("copy_of")
    return (
        Lookup.of(originals, "digest")
        .attach(digests)
        .select("archive_id", "file_name", copy_of)
    )


def _compute_chunked_digests(spark: SparkSession, large_files: Sequence[Row]) -> Lookup:
    """Hash file chunks in parallel and combine them into one ``of_pieces`` digest per archive."""
    chunks = files.read_byte_ranges(
        spark, [files.ByteRange(path, 0, size) for _, path, size in large_files]
    )
    archive_id = get(
        lit([file.archive_id for file in large_files]), col("number").cast("int")
    )
    chunk_hashes = chunks.select(
        "number", struct("offset", sha2("content", 256)).alias("piece")
    )
    digest = sha2(sort_array(collect_list("piece")).cast("string"), 512).alias(
        "of_pieces"
    )
    return Lookup.of(
        chunk_hashes.groupBy(archive_id.alias("archive_id")).agg(digest), "archive_id"
    )
