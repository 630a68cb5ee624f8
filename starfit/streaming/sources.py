"""Structured Streaming file sources."""

from __future__ import annotations

import math
import warnings

from pyspark.sql import DataFrame, SparkSession

from starfit import schemas
from starfit.sources.files import ListedFile, list_hidden_files
from starfit.sources.lines import text_columns
from starfit.sources.scratch import new_folder
from starfit.sources.tables import Tables
from starfit.sources.versions import VersionedFolder

FILES_PER_BATCH = 1000
REPLAY_BATCHES = 3
REPLAY_FILES_PER_BATCH = 3


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a folder recursively, using the table's declared schema."""
    reader = spark.readStream.schema(schemas.TABLE_SCHEMAS[table_name]).option(
        "recursiveFileLookup", True
    )
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def read_text_stream(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream text files from a folder recursively, as ``file_name`` and ``raw_line`` columns."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(folder, lineSep="\n", recursiveFileLookup=True).select(
        *text_columns()
    )


def warn_about_pending_files(spark: SparkSession, folder: str) -> list[ListedFile]:
    """Warn about and return hidden files, which streams skip as partial uploads until renamed."""
    if hidden_files := list_hidden_files(spark, folder):
        summary = f"{len(hidden_files)} files in {folder} are not read, like {hidden_files[0].below}"
        reason = "a name in their path starts with an underscore or a point"
        warnings.warn(f"{summary}: {reason}", stacklevel=2)
    return hidden_files


def replay(
    catalog: Tables, table_name: str, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Stream a stored table in roughly ``n_batches`` micro-batches to backfill a streaming job.

    An unversioned table with enough files is read in place. Any other table is first
    rewritten as multiple files in a scratch folder.
    """
    spark = catalog.spark
    df = catalog.read(table_name)
    folder = catalog.path(table_name)
    if VersionedFolder(spark, folder).is_used() or len(df.inputFiles()) < max(
        n_batches, 2
    ):
        folder = new_folder(spark, "replay")
        rows_per_file = math.ceil(df.count() / (n_batches * REPLAY_FILES_PER_BATCH))
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
        df = spark.read.schema(df.schema).parquet(folder)
    files_per_batch = math.ceil(len(df.inputFiles()) / n_batches)
    return spark.readStream.load(
        folder, "parquet", df.schema, maxFilesPerTrigger=files_per_batch
    )
