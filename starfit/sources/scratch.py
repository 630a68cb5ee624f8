"""Persist intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Set up and return the checkpoint directory configured by ``spark.checkpoint.dir``.

    The directory may be left unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="starfit-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/starfit-{purpose}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage. Intended for aggregates."""
    ensure_checkpoint_dir(df.sparkSession)
    df = df.checkpoint()
    # Marking a small result as single-partition lets downstream operations avoid a shuffle.
    return df.coalesce(1) if partition_count(df) <= 1 else df


def checkpoint_with_metrics(
    df: DataFrame, *metrics: Column
) -> tuple[DataFrame, list[Any]]:
    """Run ``checkpoint`` and also return aggregate metrics collected by the same tasks."""
    observed_df, observation = _observe_metrics(df, metrics)
    return checkpoint(observed_df), list(observation.get.values())


def compute_metrics(df: DataFrame, *metrics: Column) -> list[Any]:
    """Compute aggregates in one job without a shuffle. All columns are read, so select first."""
    observed_df, observation = _observe_metrics(df, metrics)
    observed_df.write.format("noop").mode("append").save()
    return list(observation.get.values())


def _observe_metrics(
    df: DataFrame, metrics: tuple[Column, ...]
) -> tuple[DataFrame, Observation]:
    """Attach an observation. Spark counts each final-stage task once, so retries are safe."""
    observation = Observation()
    named_metrics = [
        metric.alias(f"value_{index}") for index, metric in enumerate(metrics)
    ]
    return df.observe(observation, *named_metrics), observation


def is_single_task(df: DataFrame) -> bool:
    """Return whether the plan has one output partition, as when built on a small checkpoint."""
    plan = df._jdf.queryExecution().executedPlan()
    if plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.executedPlan()
    return plan.outputPartitioning().numPartitions() == 1


def partition_count(materialized_df: DataFrame) -> int:
    """Return the number of partitions in a materialized DataFrame."""
    return materialized_df._jdf.queryExecution().toRdd().getNumPartitions()


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back to truncate its lineage.

    Intended for tables as large as the ratings, where later scans benefit from column pruning.
    """
    spark = df.sparkSession
    path = new_folder(spark, "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, *metrics: Column
) -> tuple[DataFrame, list[Any]]:
    """Run ``materialize`` and also return aggregate metrics collected by the write tasks."""
    observed_df, observation = _observe_metrics(df, metrics)
    return materialize(observed_df), list(observation.get.values())
