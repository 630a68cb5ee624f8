"""Streaming jobs that score records with a static model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sqrt, try_divide

from starfit.models.additive import AdditiveModel
from starfit.operators.enrich import with_calendar_features
from starfit.sources.tables import filter_complete_ratings
from starfit.streaming.job import StreamJob, TotalsJob


class Predictions(StreamJob):
    """Appends a prediction for every row. Null or unseen IDs contribute 0 and set ``is_cold``."""

    def __init__(self, spark: SparkSession, job_dir: str, model: AdditiveModel) -> None:
        super().__init__(spark, job_dir)
        self.model = model.with_fallback()

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        is_cold = col("movie_n").isNull() | col("user_n").isNull()
        scored_df = (
            self.model.restricted_to(batch_df)
            .predict(batch_df)
            .withColumn("is_cold", is_cold)
        )
        self.table.append(
            scored_df.select("probe_id", "prediction", "is_cold"), batch_id
        )


class ErrorMonitor(TotalsJob):
    """Tracks the model's prediction coverage, mean error and RMSE per rating month."""

    keys = ("rating_month",)

    def __init__(self, spark: SparkSession, job_dir: str, model: AdditiveModel) -> None:
        super().__init__(spark, job_dir)
        self.model = model

    def totals(self, batch_df: DataFrame) -> DataFrame:
        error = col("rating") - col("prediction")
        ratings_df = with_calendar_features(
            filter_complete_ratings(batch_df), "rating_month"
        )
        scored_df = self.model.restricted_to(ratings_df).predict(ratings_df)
        return scored_df.groupBy("rating_month").agg(
            count("*").alias("n"),
            count(error).alias("n_scored"),
            F.sum(error).alias("total"),
            F.sum(error * error).alias("squares"),
        )

    def read(self) -> DataFrame:
        return self.table.read().select(
            "rating_month",
            "n",
            "n_scored",
            try_divide("total", "n_scored").alias("mean_error"),
            sqrt(try_divide("squares", "n_scored")).alias("rmse"),
        )
