"""Streaming ingestion of rating files into the enriched ratings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starfit.operators.enrich import catalogue
from starfit.sources.lines import parse_rating_lines, get_rejected_rating_lines
from starfit.sources.saved import SavedTable
from starfit.streaming.job import StreamJob


class IngestRatings(StreamJob):
    """Appends valid ratings, enriched with title and genres, and quarantines invalid lines."""

    def __init__(self, spark: SparkSession, job_dir: str, movies: DataFrame) -> None:
        super().__init__(spark, job_dir)
        self.catalogue = catalogue(movies)
        self.quarantine = SavedTable(spark, f"{job_dir}/quarantine")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.append(get_rejected_rating_lines(batch_df), batch_id)
        self.table.append(self.catalogue.attach(parse_rating_lines(batch_df)), batch_id)
