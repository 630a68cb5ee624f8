"""Hot key detection and salting for skewed data."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    desc,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from starfit.schemas import USER_MOVIE_KEY
from starfit.sources.scratch import partition_count

# Fraction of rows sampled to estimate key frequencies. The estimate only affects partitioning:
# every row contributes to the result, regardless of which keys are classified as hot.
SAMPLE_FRACTION = 0.01
# Keys with fewer rows are too small to cause straggler tasks.
MIN_HOT_ROWS = 10_000
# Below this partition size, scheduling overhead outweighs processing time.
MIN_PARTITION_ROWS = 250_000
# A task can sort and aggregate this many rows in memory, even after columns have been added.
MAX_PARTITION_ROWS = 500_000


@dataclass(frozen=True)
class HotKeys:
    """Skewed keys that would each fill more than half of a shuffle partition.

    There are at most twice as many hot keys as partitions. Keys are identified by hash, so
    composite and null keys need no special handling. ``partitions`` is the target partition count:
    the session setting, or fewer for small inputs.
    """

    keys: Sequence[str]
    partitions: int
    tasks_by_hash: Mapping[int, int]
    n_rows: int = field(default=0, compare=False)

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Estimate from a sample which keys are hot and how many tasks each needs."""
        sample = df.sample(SAMPLE_FRACTION, seed=0)
        return cls.of_counts(sample, keys, lit(round(1 / SAMPLE_FRACTION)))

    @classmethod
    def of_counts(cls, df: DataFrame, keys: Sequence[str], weight: Column) -> HotKeys:
        """Detect hot keys in a DataFrame where each row represents ``weight`` input rows."""
        conf = df.sparkSession.conf
        initial_partitions = conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
        )
        max_partitions = int(
            initial_partitions or conf.get("spark.sql.shuffle.partitions")
        )
        counts = dict(
            df.select(xxhash64(*keys).alias("hash"), weight.alias("n"))
            .rollup("hash")
            .agg(F.sum("n").alias("n"))
            .orderBy(desc("n"))
            .take(2 * max_partitions + 1)
        )
        n_rows = counts.pop(None, 0)
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = min(max_partitions, max(cores, n_rows // MIN_PARTITION_ROWS))
        threshold = max(n_rows // (2 * partitions), MIN_HOT_ROWS)
        # Powers of two limit the distinct task counts, and therefore the branches in ``tasks``.
        tasks = {
            key: 2 ** (4 * n // threshold).bit_length()
            for key, n in counts.items()
            if n > threshold
        }
        return cls(keys, partitions, tasks, n_rows)

    def in_small_partitions(self) -> HotKeys:
        """Return a copy with enough partitions to avoid spills, even above the session setting."""
        return replace(
            self, partitions=max(self.partitions, self.n_rows // MAX_PARTITION_ROWS)
        )

    def __bool__(self) -> bool:
        return bool(self.tasks_by_hash)

    def is_hot(self) -> Column:
        """Return a non-null boolean column indicating whether each row's key is hot."""
        return xxhash64(*self.keys).isin(list(self.tasks_by_hash))

    def tasks(self) -> Column:
        """Return the number of tasks to distribute each row's key across; 1 for non-hot keys."""
        hashes_by_task_count = defaultdict(list)
        for hot_hash, n_tasks in self.tasks_by_hash.items():
            hashes_by_task_count[n_tasks].append(hot_hash)
        key_hash = xxhash64(*self.keys)
        return coalesce(
            *[when(key_hash.isin(h), n) for n, h in hashes_by_task_count.items()],
            lit(1),
        )

    def salt(self, df: DataFrame) -> Column:
        """Return each row's salt, in the range ``[0, tasks)`` for its key.

        The salt includes the input partition ID so that even duplicate rows are distributed. It is
        deterministic, so a retried task routes its rows the same way as the failed attempt.
        """
        id_columns = [name for name in USER_MOVIE_KEY if name in df.columns]
        row_hash = F.hash(*self.keys, *id_columns).cast("bigint")
        return pmod(row_hash + spark_partition_id(), self.tasks())


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan to the default parallelism if it would use fewer than half of the cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * partition_count(df) < cores else df
