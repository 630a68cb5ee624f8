"""Read and write Parquet directories that are hash-bucketed by a key.

Spark tracks bucketing only in its catalog. A directory is registered as an external table only
while it is being written or opened, so the layout persists in the files and needs no metastore.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from starfit.sources.files import resolve_hadoop_path

# Spark's default limit on the number of buckets.
MAX_BUCKETS = 100_000


class BucketSpec(NamedTuple):
    """A layout of ``n`` hash buckets, each matching one partition of ``repartition(n, key)``."""

    key: str
    n: int

    def write(self, df: DataFrame, path: str, partition_by: str | None = None) -> None:
        """Write a new directory. Input already partitioned by bucket yields one file per bucket."""
        spark = df.sparkSession
        writer = df.write.bucketBy(self.n, self.key).sortBy(self.key)
        with _temp_table_name(spark) as table_name:
            writer.saveAsTable(
                table_name,
                "parquet",
                partitionBy=partition_by,
                path=_qualify_path(spark, path),
            )

    def read(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        bucket_ids: Collection[int] | None = None,
    ) -> DataFrame:
        """Recursively read a directory as a bucketed table, optionally pruned to ``bucket_ids``."""
        bucket_glob = (
            "*"
            if bucket_ids is None
            else "{" + ",".join(f"{bucket_id:05}" for bucket_id in bucket_ids) + "}"
        )
        location = _qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
        with _temp_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
                f"OPTIONS (recursiveFileLookup 'true', pathGlobFilter '*_{bucket_glob}.*') "
                f"CLUSTERED BY (`{self.key}`) INTO {self.n} BUCKETS LOCATION '{location}'"
            )
            return spark.table(table_name)

    def holding(self, df: DataFrame, schema: StructType) -> list[int]:
        """Return the bucket IDs that the keys in ``df`` hash to in a table with ``schema``."""
        key = col(self.key).try_cast(schema[self.key].dataType)
        bucket_ids = df.filter(key.isNotNull()).select(pmod(F.hash(key), lit(self.n)))
        return sorted(bucket_id for (bucket_id,) in bucket_ids.distinct().collect())


def _qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify a path, as the catalog resolves relative ones in its warehouse directory."""
    return resolve_hadoop_path(spark, path)[1].toString()


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit, leaving its files intact."""
    table_name = f"starfit_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
