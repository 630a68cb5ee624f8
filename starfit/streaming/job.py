"""Base classes for streaming jobs: directory layout, checkpointing and exactly-once writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starfit.operators.reshape import create_literal_df
from starfit.sources.saved import KeyedTable, SavedTable
from starfit.streaming.sources import warn_about_pending_files

# At this batch interval, compact the table if the delta-to-base size ratio exceeds the threshold.
BATCHES_PER_COMPACTION = 32
COMPACTION_GROWTH_RATIO = 0.5
# How often ``follow`` polls the input directory for files that the stream skips.
INSPECTION_INTERVAL_SECONDS = 60


class StreamJob(ABC):
    """Maintains a table from a stream, storing the table and checkpoint in one job directory.

    A job restarted on the same directory resumes from the checkpoint. Spark may then replay the
    last batch, so ``write_batch`` must be idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        self.spark = spark
        self.table_folder = f"{job_dir}/table"
        self.checkpoint_folder = f"{job_dir}/checkpoint"
        self.waiting = SavedTable(spark, f"{job_dir}/waiting")

    @cached_property
    def table(self) -> SavedTable:
        """The job's output table."""
        return SavedTable(self.spark, self.table_folder)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the incremental, possibly stateful, streaming transformations."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream to the table."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering at an interval like ``1 minute`` or else ``availableNow``."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._handle_batch)
            .option("checkpointLocation", self.checkpoint_folder)
            .trigger(**trigger)
            .start()
        )

    def follow(
        self, stream_df: DataFrame, input_dir: str, trigger_interval: str | None = None
    ) -> None:
        """Run the query until it terminates, tracking pending files in ``input_dir``.

        The stream treats names that start with an underscore or a dot as incomplete uploads. Each
        such file triggers a warning, and its ``path`` and ``size`` stay in the ``waiting`` table
        until it is renamed, which lets the stream read it.
        """
        query = self.start(stream_df, trigger_interval)
        recorded_files = None
        terminated = False
        try:
            while True:
                pending_files = [
                    (f.path, f.size)
                    for f in warn_about_pending_files(self.spark, input_dir)
                ]
                if pending_files != recorded_files:
                    self.waiting.replace(
                        create_literal_df(
                            self.spark, pending_files, "path STRING, size LONG"
                        )
                    )
                if terminated:
                    return
                recorded_files, terminated = pending_files, query.awaitTermination(
                    INSPECTION_INTERVAL_SECONDS
                )
        finally:
            query.stop()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input and return the results."""
        self.start(stream_df).awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        """Read the results as of the last committed batch. Safe to call while the job runs."""
        return self.table.read()

    def _handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.write_batch(batch_df, batch_id)
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            self.table.compact(min_growth=COMPACTION_GROWTH_RATIO)


class AggregateJob(StreamJob):
    """Maintains a streaming aggregate by upserting changed groups on ``keys`` after each batch.

    No watermark is set, because late ratings must always be counted.
    """

    output_mode = "update"
    keys: tuple[str, ...]

    @cached_property
    def table(self) -> KeyedTable:
        return KeyedTable(self.spark, self.table_folder, self.keys)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df)


class TotalsJob(StreamJob):
    """Maintains running sums for low-cardinality keys, using the output table as state.

    Unlike a streaming aggregate, ``totals`` may use any batch operator, such as a skew-safe join.
    """

    keys: tuple[str, ...]

    @abstractmethod
    def totals(self, batch_df: DataFrame) -> DataFrame:
        """Return one batch's partial aggregates: the ``keys`` plus additive columns."""

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        totals_df = self.totals(batch_df)
        if self.table.exists():
            totals_df = totals_df.unionByName(self.table.read())
        sums = [
            F.sum(name).alias(name)
            for name in totals_df.columns
            if name not in self.keys
        ]
        self.table.replace(totals_df.groupBy(*self.keys).agg(*sums), batch_id)
