"""SparkSession setup with defaults tuned for the library. The settings do not affect results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    # Iterative fits write one checkpoint per iteration; let Spark clean up unreferenced ones.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Grouping sketches by genre and year exceeds the default threshold for sort-based fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # A study uses several hundred codegen classes, many of them more than once.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of each column operator costs milliseconds per operator.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, leaving the master to ``spark-submit`` unless one is given."""
    builder = SparkSession.builder.appName("starfit").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
