"""Build and persist rating splits from downloaded archives, then run studies and reports on them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starfit.concurrency import run_concurrently
from starfit.operators.enrich import catalogue
from starfit.operators.groups import SkewAwareGroups
from starfit.operators.lookup import Lookup
from starfit.operators.skew import HotKeys
from starfit.operators.splitting import (
    TEST,
    VALIDATION,
    Holdout,
    Split,
    hold_out,
    hold_out_by_user,
    nested_split,
)
from starfit.plans.report import write_report
from starfit.plans.study import Study
from starfit.sources.archives import (
    EXPORT_MEMBERS,
    Members,
    read_archived_movies,
    archived_ratings,
    read_archive_folder,
)
from starfit.sources.saved import SavedTable
from starfit.sources.scratch import new_folder

# When sampling holdouts, break ties between identical ratings from different archives by archive ID.
ARCHIVE_TIEBREAKERS = ("archive_id",)


class SavedSets:
    """Rating splits that are saved together and can be read individually.

    Rows are bucketed by user, with hot users stored separately. The one shuffle that models need
    therefore happens at write time rather than in each study.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = SavedTable(spark, folder)

    def exists(self) -> bool:
        """Return whether a save has completed."""
        return self.table.exists()

    def save(
        self,
        labelled: DataFrame,
        titles: Lookup | None = None,
        hot_keys: HotKeys | None = None,
    ) -> SavedSets:
        """Overwrite the saved splits with rows labelled by a ``split`` column.

        If given, ``titles`` is joined to the rows, after the shuffle where possible.
        If ``hot_keys`` is omitted, hot users are first detected by sampling.
        """

        def with_titles(df: DataFrame) -> DataFrame:
            df = df if titles is None else titles.attach(df)
            return df.select(*df.drop("split").columns, "split")

        if "user_id" not in labelled.columns:
            self.table.replace(with_titles(labelled), partition_by="split")
            return self
        hot_keys = HotKeys.of(labelled, ["user_id"]) if hot_keys is None else hot_keys
        if titles is None or titles.is_small:
            groups = SkewAwareGroups.around(labelled, hot_keys).transform(with_titles)
        else:
            groups = SkewAwareGroups.around(with_titles(labelled), hot_keys)
        self.table.replace_groups(groups, hot_keys, "split")
        return self

    def read(self) -> DataFrame:
        """Read all splits, including the ``split`` column."""
        return self.table.read()

    def read_set(self, name: str) -> DataFrame:
        """Read one split, using partition pruning to skip the others.

        In a three-way split, the ``working`` set is the union of train and test.
        """
        names = [name, "train", "test"] if name == "working" else [name]
        return self.read().filter(col("split").isin(names)).drop("split")

    def study(self) -> Study:
        """Build a study of the saved splits, dividing the working set into train and test if needed.

        Genres are stored per row, so a scored category may be unseen in training; its effect is 0.
        """
        if (bucketed := self.table.read_groups("split")) is None:
            spark = self.table.folder.spark
            return SavedSets(spark, new_folder(spark, "sets")).save(self.read()).study()
        splits, hot_keys = bucketed

        def select_splits(*names: str) -> SkewAwareGroups:
            return splits.transform(
                lambda df: df.filter(df.split.isin(*names)).drop("title")
            )

        working = select_splits("working", "train", "test")
        validation = select_splits("validation")
        if not self.read().filter("split = 'working'").isEmpty():
            tiebreakers = [
                name for name in ARCHIVE_TIEBREAKERS if name in splits.ordinary.columns
            ]
            unlabelled = working.transform(lambda df: df.drop("split"))
            working = hold_out_by_user(unlabelled, hot_keys, TEST, "train", tiebreakers)
        labelled = working.rows().unionByName(validation.rows())
        return Study(Split(labelled, working, validation), unseen_category=0.0)


def save_nested_split(ratings: DataFrame, movies: DataFrame, folder: str) -> SavedSets:
    """Split ratings without nulls into train, test and validation, and save them with titles."""
    labelled, titles, hot_keys = run_concurrently(
        ratings.sparkSession,
        lambda: nested_split(ratings),
        lambda: catalogue(movies),
        lambda: HotKeys.of(ratings, ["user_id"]),
    )
    return SavedSets(ratings.sparkSession, folder).save(labelled, titles, hot_keys)


def prepare_sets(
    archives: DataFrame,
    folder: str,
    members: Members = EXPORT_MEMBERS,
    holdouts: Sequence[Holdout] = (VALIDATION,),
    remainder_label: str = "working",
) -> SavedSets:
    """Combine the valid ratings of all readable archives, and save the holdouts and the remainder.

    Each archive's titles are joined only at write time, to keep rows narrow during the split.
    """
    spark = archives.sparkSession
    ratings = archived_ratings(archives, members)
    labelled, movies = run_concurrently(
        spark,
        lambda: hold_out(ratings, holdouts, remainder_label, ARCHIVE_TIEBREAKERS),
        lambda: read_archived_movies(archives, members),
    )
    return SavedSets(spark, folder).save(labelled, movies)


def run_archive_study(
    spark: SparkSession,
    load_archives: Callable[[], DataFrame],
    output: str,
    members: Members = EXPORT_MEMBERS,
) -> DataFrame:
    """Run the study on archives, writing the splits to ``sets`` and error metrics to ``results``.

    The archives are not reloaded if a previous run finished saving the splits.
    """
    folder = f"{output}/sets"
    store = SavedSets(spark, folder)
    if not store.exists():
        prepare_sets(load_archives(), folder, members)
    results = SavedTable(spark, f"{output}/results")
    with store.study() as study:
        results.replace(study.results())
    return results.read()


def run_archive_folder_study(
    spark: SparkSession,
    archive_folder: str,
    output: str,
    members: Members = EXPORT_MEMBERS,
) -> DataFrame:
    """Call ``run_archive_study`` on a folder of ZIP files."""
    load_archives = partial(read_archive_folder, spark, archive_folder)
    return run_archive_study(spark, load_archives, output, members)


def build_archive_report(
    spark: SparkSession,
    load_archives: Callable[[], DataFrame],
    output: str,
    members: Members = EXPORT_MEMBERS,
) -> DataFrame:
    """Write the train, test and validation splits to ``sets``, and their full report to ``report``.

    The archives are not reloaded if a previous run finished saving the splits.
    """
    folder = f"{output}/sets"
    store = SavedSets(spark, folder)
    if not store.exists():
        prepare_sets(load_archives(), folder, members, (VALIDATION, TEST), "train")
    with store.study() as study:
        return write_report(study, f"{output}/report")
