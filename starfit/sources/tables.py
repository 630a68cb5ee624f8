"""Parquet input tables for the named queries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from starfit import schemas
from starfit.sources.files import resolve_hadoop_path
from starfit.sources.saved import open_table
from starfit.sources.versions import VersionedFolder


def read_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a Parquet file, directory or saved table, selecting the ``schema`` columns if given.

    Raises an error for a directory whose data is not readable, such as an uncommitted write.
    """
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    is_dir = fs.isDirectory(hadoop_path)
    if is_dir and VersionedFolder(spark, path).is_used():
        df = open_table(spark, path).read()
        return df.select(*StructType.fromDDL(schema).names) if schema else df
    df = spark.read.load(path, "parquet", schema)
    if is_dir and not df._jdf.inputFiles():
        if fs.getContentSummary(hadoop_path).getDirectoryCount() > 1:
            raise ValueError(
                f"{path} has no Parquet files of its own; name one of its subfolders"
            )
    return df


def filter_complete_ratings(ratings_df: DataFrame) -> DataFrame:
    """Keep the rows with a non-null user, movie, rating and timestamp.

    Unlike ``dropna``, the explicit predicate is pushed down to the Parquet scan.
    """
    return ratings_df.filter(
        expr(" AND ".join(f"{c} IS NOT NULL" for c in schemas.RATING_COLUMNS))
    )


@dataclass(frozen=True)
class Tables:
    """A directory of tables, each stored as ``<name>.parquet`` or as a saved table ``<name>``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return a table's path, preferring the saved table, which jobs seed from the plain one."""
        saved_path = f"{self.folder}/{name}"
        fs, hadoop_path = resolve_hadoop_path(self.spark, saved_path)
        is_saved = (
            fs.exists(hadoop_path) and VersionedFolder(self.spark, saved_path).exists()
        )
        return saved_path if is_saved else f"{saved_path}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read an unfiltered table using its declared schema."""
        return read_table(self.spark, self.path(name), schemas.TABLE_SCHEMAS[name])

    @property
    def ratings(self) -> DataFrame:
        """The training ratings, excluding rows with nulls."""
        return filter_complete_ratings(self.read("ratings"))

    @property
    def probe(self) -> DataFrame:
        """The separately collected evaluation ratings, excluding rows with nulls."""
        return filter_complete_ratings(self.read("probe_ratings"))

    @property
    def movies(self) -> DataFrame:
        """The movie catalogue, with one row per movie."""
        return self.read("movies")
