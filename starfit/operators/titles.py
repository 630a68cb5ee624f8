"""Search and count ratings by movie title."""

from __future__ import annotations

from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    contains,
    desc,
    explode,
    left,
    lit,
    when,
)

from starfit.functions.text import char_ngrams, regex_matches
from starfit.operators.lookup import Lookup
from starfit.operators.ranking import with_place
from starfit.operators.reshape import create_literal_df, union_tables
from starfit.sources.scratch import checkpoint

# Maximum length of the character n-grams used as the join key between titles and fragments.
ANCHOR_LENGTH = 4
# Number of regular expressions evaluated per scan of the titles. Each is compiled once per task.
PATTERNS_PER_PASS = 100


def search_titles(ratings: DataFrame, movies: DataFrame, pattern: str) -> DataFrame:
    """Return the ratings, with ``title``, of movies whose title matches a regular expression."""
    matched_movies = movies.filter(regex_matches(col("title"), pattern)).select(
        "movie_id", "title"
    )
    return Lookup.of_stored(matched_movies, "movie_id").attach(ratings, "inner")


def count_candidate_ratings(
    per_movie: DataFrame, candidates: DataFrame, regex: bool = False
) -> DataFrame:
    """Return each candidate's rating count ``n`` across titles that contain its ``fragment``.

    Fragments are literal substrings or, if ``regex`` is set, regular expressions as in
    ``search_titles``. A null fragment matches nothing. ``is_top`` flags the most rated candidate,
    with ties broken by the lowest ``candidate_id``.
    """
    matched = (_match_patterns if regex else _match_fragments)(per_movie, candidates)
    counts = matched.groupBy("candidate_id").agg(F.sum("n").alias("n"))
    candidate_counts = candidates.join(counts, "candidate_id", "left").select(
        "candidate_id", "label", coalesce("n", lit(0)).alias("n")
    )
    ranked = with_place(candidate_counts, [desc("n"), "candidate_id"])
    return ranked.withColumn("is_top", col("place") == 1).drop("place")


def _match_fragments(per_movie: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return one row per movie and candidate where the title contains the candidate's fragment.

    To avoid a cross join, each title's distinct character n-grams are equi-joined to the fragment
    prefixes. Only the resulting pairs get the full substring check.
    """
    anchored = candidates.withColumn("anchor", left("fragment", lit(ANCHOR_LENGTH)))
    lengths = {ANCHOR_LENGTH, *anchored.agg(collect_set(F.length("anchor"))).first()[0]}
    ngrams = concat(*[char_ngrams(col("title"), length) for length in lengths])
    title_ngrams = per_movie.withColumn("anchor", explode(array_distinct(ngrams)))
    return title_ngrams.join(anchored, "anchor").filter(contains("title", "fragment"))


def _match_patterns(per_movie: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the candidates whose regex matches any title, with those titles' rating count ``n``.

    A regex has no literal join key, so the distinct patterns are evaluated in batches. Each batch
    scans the distinct titles in place, and only its totals are shuffled and checkpointed. Patterns
    are compiled on the driver first, so syntax errors are raised before any task evaluates them.
    """
    spark = per_movie.sparkSession
    rating_count = F.sum("n").alias("n")

    def build_match_column(pattern: str) -> Column:
        spark._jvm.java.util.regex.Pattern.compile(pattern)
        return when(regex_matches(col("title"), pattern), pattern)

    titles = checkpoint(per_movie.groupBy("title").agg(rating_count))
    patterns = candidates.select("fragment").dropna().distinct().toLocalIterator()
    totals = [create_literal_df(spark, [], "fragment STRING, n BIGINT")]
    for batch in batched(patterns, PATTERNS_PER_PASS):
        match_columns = [build_match_column(row.fragment) for row in batch]
        matches = titles.select(
            explode(array(*match_columns)).alias("fragment"), "n"
        ).dropna()
        totals.append(checkpoint(matches.groupBy("fragment").agg(rating_count)))
    return candidates.select("candidate_id", "fragment").join(
        union_tables(totals), "fragment"
    )
