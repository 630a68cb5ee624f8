"""Compare a holdout with its training set: cold-start IDs, overlapping pairs and leakage.

Only ``without_leaks`` accepts ratings with nulls. The training set is pre-filtered with a Bloom
filter built from the holdout, so only its few candidate matches are ever shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    posexplode,
    when,
)

from starfit.functions.aggregates import sum_where
from starfit.operators.bloom import BloomFilter
from starfit.operators.lookup import Lookup, size_in_bytes
from starfit.operators.reshape import union_tables, union_with_label, summarise
from starfit.schemas import USER_MOVIE_KEY, RATING_COLUMNS
from starfit.sources.scratch import checkpoint_with_metrics


def flag_seen(holdout: DataFrame, train: DataFrame) -> DataFrame:
    """Add ``user_seen`` and ``movie_seen``: whether each occurs anywhere in the training set."""
    return _with_seen_flags(holdout, _find_cold_start_ids(holdout, train))


def flag_seen_from_pool(holdout: DataFrame, all_ratings: DataFrame) -> DataFrame:
    """Like ``flag_seen``, given a table of all ratings in which ``held_out`` flags the holdout."""
    return _with_seen_flags(
        holdout, _find_holdout_only_ids(_explode_entity_ids(all_ratings, "held_out"))
    )


def _explode_entity_ids(ratings: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode each rating into two ``id`` rows: ``side`` 0 for the user and 1 for the movie."""
    return ratings.select(
        posexplode(array(*USER_MOVIE_KEY)).alias("side", "id"), *extra_cols
    )


def _find_cold_start_ids(holdout: DataFrame, train: DataFrame) -> list[Lookup]:
    candidates = BloomFilter.of(_explode_entity_ids(holdout), ["side", "id"]).passing(
        _explode_entity_ids(train)
    )
    ids = union_with_label(
        "held_out", {True: _explode_entity_ids(holdout), False: candidates}
    )
    return [lookup.sieved() for lookup in _find_holdout_only_ids(ids)]


def _find_holdout_only_ids(ids: DataFrame) -> list[Lookup]:
    """Return lookups of the users and movies absent from training, a small fraction of all IDs."""
    unseen = (
        ids.groupBy("side", "id")
        .agg(bool_and("held_out").alias("unseen"))
        .filter("unseen")
    )
    metrics = size_in_bytes(unseen), count("*"), count_if(col("side") == 0)
    unseen, [total_bytes, n_ids, n_users] = checkpoint_with_metrics(unseen, *metrics)
    user_bytes = total_bytes * n_users // max(n_ids, 1)
    return [
        Lookup(
            unseen.filter(col("side") == side).selectExpr(f"id {key}", "unseen"),
            [key],
            side_bytes,
        )
        for side, (key, side_bytes) in enumerate(
            zip(USER_MOVIE_KEY, (user_bytes, total_bytes - user_bytes))
        )
    ]


def _with_seen_flags(
    holdout: DataFrame, cold_start_lookups: Sequence[Lookup]
) -> DataFrame:
    for flag_col, lookup in zip(
        ("user_seen", "movie_seen"), cold_start_lookups, strict=True
    ):
        holdout = (
            lookup.attach(holdout)
            .withColumn(flag_col, col("unseen").isNull())
            .drop("unseen")
        )
    return holdout


def scorable(holdout: DataFrame, train: DataFrame) -> DataFrame:
    """Return holdout rows whose user and movie both occur in training, not necessarily as a pair."""
    return (
        flag_seen(holdout, train)
        .filter("user_seen AND movie_seen")
        .select(*holdout.columns)
    )


def repair_cold_start(train: DataFrame, holdout: DataFrame) -> DataFrame:
    """Return all rows with a ``split`` label, reassigning cold-start holdout rows to ``train``.

    Rows are evaluated once, against the original training set before any reassignment.
    """
    split = when(col("user_seen") & col("movie_seen"), "holdout").otherwise("train")
    labelled_holdout = flag_seen(holdout, train).select(
        *holdout.columns, split.alias("split")
    )
    return union_tables([labelled_holdout, train.withColumn("split", lit("train"))])


def _find_overlap_candidates(
    holdout: DataFrame, train: DataFrame, columns: Sequence[str]
) -> Lookup:
    """Return a null-safe lookup of training keys also in the holdout, plus a few false positives."""
    bloom_filter = BloomFilter.of(holdout, columns)
    candidates = bloom_filter.passing(train.select(*columns))
    if not bloom_filter.is_sharp:
        holdout_keys = Lookup.of(
            holdout.select(*columns).distinct(), *columns, null_safe=True
        )
        candidates = holdout_keys.attach(candidates, "left_semi")
    return Lookup.of(candidates.distinct(), *columns, null_safe=True).sieved()


def flag_seen_pairs(holdout: DataFrame, train: DataFrame) -> DataFrame:
    """Add ``pair_seen``: whether the user-movie pair occurs in the training set."""
    pairs = _find_overlap_candidates(holdout, train, USER_MOVIE_KEY).select(
        lit(True).alias("pair_seen")
    )
    return pairs.attach(holdout).fillna({"pair_seen": False})


def without_leaks(holdout: DataFrame, train: DataFrame) -> DataFrame:
    """Drop holdout rows that exactly match a training row. Duplicates within the holdout are kept."""
    return _find_overlap_candidates(holdout, train, RATING_COLUMNS).attach(
        holdout, "left_anti"
    )


def flag_overlap(holdout: DataFrame, train: DataFrame) -> DataFrame:
    """Add ``pair_seen``, ``user_seen`` and ``movie_seen``."""
    return _with_seen_flags(
        flag_seen_pairs(holdout, train), _find_cold_start_ids(holdout, train)
    )


def coverage(holdout: DataFrame, train: DataFrame) -> DataFrame:
    """Return holdout counts for all four combinations of ``user_seen`` and ``movie_seen``."""
    count_exprs = {
        "n": count("*"),
        "n_users": count_distinct("user_id"),
        "n_movies": count_distinct("movie_id"),
        "n_pair_seen": count_if("pair_seen"),
    }
    observed_counts = (
        flag_overlap(holdout, train)
        .groupBy("user_seen", "movie_seen")
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
    )

    def build_record(user_seen: bool, movie_seen: bool) -> dict:
        is_match = (col("user_seen") == user_seen) & (col("movie_seen") == movie_seen)
        totals = {name: sum_where(is_match, col(name)) for name in count_exprs}
        return {"user_seen": user_seen, "movie_seen": movie_seen, **totals}

    return summarise(
        observed_counts,
        [build_record(*flags) for flags in product((True, False), repeat=2)],
    )
