"""Queries that sample holdout sets and validate them against their training sets."""

from pyspark.sql import DataFrame, SparkSession

from starfit.operators import holdout, sampling, splitting
from starfit.plans.prepare import save_nested_split
from starfit.sources.scratch import new_folder
from starfit.sources.tables import Tables


def stratified_split(spark: SparkSession, folder: str, seed: int = 1) -> DataFrame:
    """Assign each rating to a quartile stratum and flag a 10% sample of each stratum."""
    ratings = Tables(spark, folder).ratings
    return sampling.stratified_split(ratings, splitting.VALIDATION.fraction, seed)


def nested_split(spark: SparkSession, folder: str) -> DataFrame:
    """Label each rating as train, test or validation (about 72/18/10) and save each split."""
    tables = Tables(spark, folder)
    return save_nested_split(
        tables.ratings, tables.movies, new_folder(spark, "sets")
    ).read()


def split_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize size, rating balance and overlap with train for each ``nested_split`` set."""
    return splitting.split_balance(
        splitting.stored_split(Tables(spark, folder).ratings)
    )


def cold_start_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Union the ratings and probe ratings, reassigning cold-start probe rows to train."""
    tables = Tables(spark, folder)
    return holdout.repair_cold_start(tables.ratings, tables.probe)


def holdout_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count probe rows by whether their user and their movie appear in the training data."""
    tables = Tables(spark, folder)
    return holdout.coverage(tables.probe, tables.ratings)


def holdout_without_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the probe rows, including incomplete ones, that are not also in the ratings table."""
    tables = Tables(spark, folder)
    return holdout.without_leaks(tables.read("probe_ratings"), tables.read("ratings"))
