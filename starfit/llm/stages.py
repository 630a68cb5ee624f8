"""Resumable pipeline execution: an interrupted run restarts after its last completed stage."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, count, count_distinct, lit, xxhash64

from starfit.operators.reshape import union_tables
from starfit.sources.versions import VersionedFolder

Stage = tuple[str, Callable[[DataFrame], DataFrame]]


def run_stages(
    docs: DataFrame, stages: Sequence[Stage], folder: str, lineage_key: str
) -> dict[str, DataFrame]:
    """Run the stages in order and return their outputs by stage name.

    Each output is written as Parquet to a subfolder and read back as the next stage's input.
    ``lineage_key`` identifies the input and the settings. A saved output is reused only if it is
    complete and was derived from the same key through the same upstream versions, so recomputing
    a stage invalidates all downstream stages. Existing versions are never overwritten.
    """
    results = {}
    for name, stage in stages:
        stage_folder = VersionedFolder(docs.sparkSession, f"{folder}/{name}")
        version = next(stage_folder.versions(), None)
        if version is None or version.notes.get("origin") != lineage_key:
            version = stage_folder.publish(
                {"rows": stage(docs)}, {"origin": lineage_key, "id": uuid.uuid4().hex}
            )
        docs = results[name] = version.read("rows")
        lineage_key = version.notes["id"]
    return results


def fingerprint_input_files(df: DataFrame) -> int:
    """Hash the paths, sizes and modification times of a DataFrame's source files."""
    files = df.select(df.metadataColumn("_metadata").alias("file"))
    file_hash = xxhash64(
        "file.file_path", "file.file_size", "file.file_modification_time"
    )
    return (
        files.select(file_hash.alias("stamp"))
        .distinct()
        .agg(bit_xor("stamp"))
        .first()[0]
        or 0
    )


def summarize_stage_counts(results: Mapping[str, DataFrame]) -> DataFrame:
    """Count output rows (``n_rows``) and distinct ids (``n_ids``) per ``step`` and ``stage``."""
    count_aggs = count("*").alias("n_rows"), count_distinct("doc_id").alias("n_ids")
    stage_counts = [
        df.agg(lit(step).alias("step"), lit(name).alias("stage"), *count_aggs)
        for step, (name, df) in enumerate(results.items())
    ]
    return union_tables(stage_counts).orderBy("step")
