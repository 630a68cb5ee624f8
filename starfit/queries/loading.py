"""Queries that ingest text files and archives and merge them into stored tables."""

from pyspark.sql import DataFrame, SparkSession

from starfit.operators.enrich import catalogue, join_movie_metadata
from starfit.operators.genres import explode_genres
from starfit.operators.reshape import union_with_label
from starfit.plans import merge
from starfit.plans.counts import RatingCounts
from starfit.plans.deliveries import apply_deliveries
from starfit.plans.prepare import SavedSets, prepare_sets
from starfit.plans.questions import answer_questions
from starfit.plans.serving import ModelRegistry
from starfit.sources import archives, lines
from starfit.sources.saved import SavedTable
from starfit.sources.scratch import new_folder
from starfit.sources.tables import Tables


def scan_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the raw rating lines into four typed columns, dropping malformed lines."""
    return lines.parse_rating_lines(Tables(spark, folder).read("rating_lines")).drop(
        "file_name"
    )


def rejected_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the malformed rating lines and return them with their rejection reasons."""
    quarantine = SavedTable(spark, new_folder(spark, "quarantine"))
    quarantine.append(
        lines.get_rejected_rating_lines(Tables(spark, folder).read("rating_lines"))
    )
    return quarantine.read()


def scan_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the raw movie lines into ID, title and genres, dropping lines with an invalid ID."""
    return lines.parse_movie_lines(Tables(spark, folder).read("movie_lines")).drop(
        "file_name"
    )


def convert_delimiter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw rating lines in tab-separated format, also writing them to text files."""
    converted = lines.to_tab_separated(Tables(spark, folder).read("rating_lines"))
    lines.write_lines(converted, "tab_line", new_folder(spark, "tab-separated"))
    return converted.drop("file_name")


def scan_zip_member(spark: SparkSession, folder: str) -> DataFrame:
    """Return the numbered lines of the ratings and movies files in each readable archive."""
    return archives.member_lines(Tables(spark, folder).read("rating_archives"))


def archive_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Flag corrupt, incomplete or duplicate archives, and count the ratings per archive."""
    return archives.audit_archives(Tables(spark, folder).read("rating_archives"))


def prepare_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Join the archives' ratings with titles and save them as working and validation sets."""
    rating_archives = Tables(spark, folder).read("rating_archives")
    return prepare_sets(rating_archives, new_folder(spark, "sets")).read()


def archives_to_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the standard summary statistics using only the archives' saved working set."""
    tables = Tables(spark, folder)
    split_store = prepare_sets(
        tables.read("rating_archives"), new_folder(spark, "sets")
    )
    return answer_questions(
        split_store.read_set("working"), None, tables.read("title_candidates")
    )


def enrich_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Add the movie title and genres to every rating, including incomplete rows."""
    tables = Tables(spark, folder)
    return join_movie_metadata(tables.read("ratings"), tables.movies)


def snapshot_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Save all ratings and probe ratings as working and validation sets, then read them back."""
    tables = Tables(spark, folder)
    probe = tables.read("probe_ratings").drop("probe_id")
    splits = union_with_label(
        "split", {"working": tables.read("ratings"), "validation": probe}
    )
    return (
        SavedSets(spark, new_folder(spark, "sets"))
        .save(splits, catalogue(tables.movies))
        .read()
    )


def merge_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the incoming rating lines and return the latest rating per user and movie."""
    tables = Tables(spark, folder)
    target_table = merge.create_ratings_table(
        tables.ratings, new_folder(spark, "current-ratings")
    )
    changes = merge.merge_rating_lines(target_table, tables.read("rating_lines"))
    return merge.with_merge_outcomes(target_table, changes)


def merge_movie_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the incoming movie lines and return the updated movies table."""
    tables = Tables(spark, folder)
    target_table = merge.create_movies_table(
        tables.movies, new_folder(spark, "catalogue")
    )
    changes = merge.merge_movie_lines(target_table, tables.read("movie_lines"))
    return merge.with_merge_outcomes(target_table, changes)


def deliveries_to_genre_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each genre's count and mean of current ratings before and after both upserts."""
    tables = Tables(spark, folder)
    batches = tables.read("rating_lines"), tables.read("movie_lines")
    return apply_deliveries(tables, *batches, new_folder(spark, "deliveries"))


def deliveries_to_serving_model(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the serving model with one retrained on both batches, flagging the one selected."""
    tables = Tables(spark, folder)
    batches = tables.read("rating_lines"), tables.read("movie_lines")
    registry = ModelRegistry(spark, new_folder(spark, "serving"))
    return registry.retrain(tables, *batches, holdout=tables.probe)


def _build_updated_counts(tables: Tables) -> RatingCounts:
    counts = RatingCounts(tables.spark, new_folder(tables.spark, "counts"))
    return counts.start(tables.ratings).add(tables.read("rating_lines"))


def deliveries_to_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Report exact per-movie and total counts before and after a batch, from saved aggregates."""
    return _build_updated_counts(Tables(spark, folder)).report()


def genre_audiences(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact distinct user counts per genre after a batch, from saved aggregates."""
    tables = Tables(spark, folder)
    return _build_updated_counts(tables).audiences(
        explode_genres(tables.movies), "genre"
    )
