"""Exact counts of ratings, users and movies, updated incrementally with each delivery.

The summary stores each movie's user IDs as bitmaps, with all users under a null ``movie_id``. A
delivery appends only the new bits, whose cardinality is the increase in the distinct counts.
Bitmaps, counts and the list of processed files are published atomically, so an interrupted run
leaves the counts unchanged.
"""

from __future__ import annotations

from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    lit,
    try_divide,
    when,
    xxhash64,
)

from starfit.operators import bitmaps
from starfit.operators.enrich import roll_up_totals
from starfit.operators.lookup import Lookup
from starfit.operators.reshape import create_literal_df, union_tables, union_with_label
from starfit.sources.lines import parse_rating_lines
from starfit.sources.scratch import compute_metrics, materialize
from starfit.sources.versions import Version, VersionedFolder

MOVIE = ["movie_id"]
COUNTS = "n_before", "users_before", "n", "users", "total"
FILES = "file_name STRING, n_lines BIGINT, checksum DECIMAL(38, 0)"
# Number of deliveries after which the delta bitmaps are compacted into one table.
DELIVERIES_PER_COMPACTION = 32


class RatingCounts:
    """A rating summary persisted in a folder. Ratings are append-only and never deduplicated."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = VersionedFolder(spark, folder)

    def exists(self) -> bool:
        """Return whether the summary has been initialised."""
        return self.folder.exists()

    def start(self, ratings: DataFrame) -> RatingCounts:
        """Build a new summary from ratings without nulls, using them as the ``before`` baseline."""
        words = _build_bitmap_summary(ratings)
        counts = _compute_count_deltas(words, words).selectExpr(
            "*", "n n_before", "users users_before"
        )
        grand_total = create_literal_df(self.spark, [(None,)], "movie_id BIGINT")
        self._publish(
            words,
            union_tables([counts, grand_total]),
            create_literal_df(self.spark, [], FILES),
        )
        return self

    def add(self, lines: DataFrame) -> RatingCounts:
        """Update the counts with the valid lines from a delivery's unprocessed files.

        Files are identified by name and content, so deliveries may overlap or be replayed and file
        names may be reused. A file must not be appended to after delivery. Files with the same name
        in one delivery need distinct ``path`` values.
        """
        if "path" not in lines.columns:
            lines = lines.withColumn("path", col("file_name"))
        new_files = self._uncounted_files(lines)
        if not new_files.size:
            return self
        incoming = _build_bitmap_summary(
            parse_rating_lines(new_files.attach(lines, "left_semi"))
        )
        new_raters = materialize(
            bitmaps.difference(incoming, self._read("words"), MOVIE)
        )
        versions = self._versions()
        counts = union_tables(
            [versions[0].read("counts"), _compute_count_deltas(incoming, new_raters)]
        )
        self._publish(
            new_raters, counts, new_files.rows.drop("path"), first=versions[-1].number
        )
        if len(versions) >= DELIVERIES_PER_COMPACTION:
            self.compact()
        return self

    def compact(self) -> None:
        """Write the summary as a full snapshot, so earlier versions are no longer needed."""
        words = bitmaps.merged(self._read("words"), MOVIE)
        self._publish(words, self.folder.latest().read("counts"), self._read("files"))

    def report(self) -> DataFrame:
        """Return the baseline and current counts of ratings, users and movies for each movie.

        The row with a null ``movie_id`` holds the grand totals.
        """
        counts = self.folder.latest().read("counts")
        movie_id = col("movie_id")
        states = {"before": ("n_before", "users_before"), "after": ("n", "users")}
        rated_flags = [movie_id.isNotNull() & (col(n) > 0) for n, _ in states.values()]
        totals = compute_metrics(counts, *map(count_if, rated_flags))
        columns = []
        for (state, (n, users)), is_rated, total in zip(
            states.items(), rated_flags, totals
        ):
            n_movies = when(movie_id.isNull(), total).otherwise(is_rated.cast("bigint"))
            metrics = {"n": col(n), "users": col(users), "movies": n_movies}
            columns += [
                metric.alias(f"{name}_{state}") for name, metric in metrics.items()
            ]
        return counts.select(
            movie_id, *columns, try_divide("total", "n").alias("mean_after")
        )

    def audiences(self, members: DataFrame, group_key: str) -> DataFrame:
        """Return the exact ``n_users`` for each movie group with ratings, using only the bitmaps.

        ``members`` maps ``group_key`` to ``movie_id``; a movie may belong to multiple groups.
        """
        group_lookup = Lookup.of(
            members.select("movie_id", group_key).distinct(), "movie_id"
        )
        raters = bitmaps.merged(
            group_lookup.attach(self._read("words"), "inner"), [group_key]
        )
        return raters.groupBy(group_key).agg(bitmaps.cardinality().alias("n_users"))

    def _uncounted_files(self, lines: DataFrame) -> Lookup:
        """Return the unprocessed files keyed by ``path``, keeping the lowest path among duplicates."""
        checksum = F.sum(xxhash64("raw_line").cast("decimal(28, 0)")).alias("checksum")
        files = lines.groupBy("path", "file_name").agg(
            count("*").alias("n_lines"), checksum
        )
        processed = self._read("files")
        by_file = union_with_label("is_new", {True: files, False: processed}).groupBy(
            *processed.columns
        )
        file_status = by_file.agg(
            F.min("path").alias("path"), bool_and("is_new").alias("is_new")
        )
        return Lookup.of(
            file_status.filter("is_new").drop("is_new"), "path", null_safe=True
        )

    def _versions(self) -> list[Version]:
        """Return the versions back to and including the last full snapshot, newest first."""
        latest = self.folder.latest()
        snapshot_number = latest.notes["first"] or latest.number
        return list(
            takewhile(
                lambda version: version.number >= snapshot_number,
                self.folder.versions(),
            )
        )

    def _read(self, name: str) -> DataFrame:
        latest, *earlier = self._versions()
        return latest.read(name, *earlier)

    def _publish(
        self,
        words: DataFrame,
        counts: DataFrame,
        files: DataFrame,
        first: int | None = None,
    ) -> None:
        sums = [coalesce(F.sum(name), lit(0)).alias(name) for name in COUNTS]
        tables = {
            "words": words.select(*MOVIE, "word", "bits").sortWithinPartitions(
                *MOVIE, "word"
            ),
            "counts": counts.groupBy(*MOVIE).agg(*sums),
            "files": files,
        }
        self.folder.publish(tables, {"first": first})


def _build_bitmap_summary(ratings: DataFrame) -> DataFrame:
    """Build the per-movie and overall user bitmaps, with ``n`` and ``total`` for each bitmap word."""
    aggregates = (
        bit_or("bits").alias("bits"),
        count("*").alias("n"),
        F.sum("rating").alias("total"),
    )
    keys = [*MOVIE, "word"]
    encoded = bitmaps.with_bitmap_columns(ratings, "user_id")
    return materialize(encoded.groupingSets([keys, ["word"]], *keys).agg(*aggregates))


def _compute_count_deltas(summary: DataFrame, new_raters: DataFrame) -> DataFrame:
    """Return the deltas for each movie's ``n``, ``total`` and ``users``, as rows to be summed."""
    user_deltas = new_raters.groupBy(*MOVIE).agg(bitmaps.cardinality().alias("users"))
    return union_tables([roll_up_totals(summary, *MOVIE), user_deltas])
