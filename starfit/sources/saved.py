"""Output tables on plain Parquet that support overwrite, append and upsert."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, struct, substring_index, when
from pyspark.sql.types import StructType

from starfit.operators.groups import SkewAwareGroups
from starfit.operators.lookup import Lookup
from starfit.operators.reshape import union_tables
from starfit.operators.skew import HotKeys
from starfit.sources.buckets import BucketSpec
from starfit.sources.files import decode_uri
from starfit.sources.versions import Version, VersionedFolder

ROWS_TABLE = "rows"
HOT_ROWS_TABLE = "hot_rows"


class SavedTable:
    """A table stored as its latest full snapshot plus the deltas written since.

    Writers may pass an increasing ``batch_id``. Batches that are already committed are skipped, so
    replaying a batch after a stream restart is idempotent.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.folder = VersionedFolder(spark, path)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.folder.exists()

    def replace(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        partition_by: str | None = None,
    ) -> None:
        """Replace the table's contents with a new full snapshot."""
        self._write(df, batch_id, is_full=True, partition_by=partition_by)

    def replace_groups(
        self, groups: SkewAwareGroups, hot_keys: HotKeys, partition_by: str
    ) -> None:
        """Replace the table with rows partitioned ``around`` hot keys, preserving their layout.

        Each non-skewed partition becomes a bucket. Hot-key rows are stored separately, without
        repartitioning.
        """
        tables = {ROWS_TABLE: groups.ordinary} | (
            {HOT_ROWS_TABLE: groups.hot} if hot_keys else {}
        )
        latest = next(self.folder.versions(), None)
        metadata = {
            "is_full": True,
            "last_batch": latest.notes["last_batch"] if latest else -1,
        }
        metadata |= {
            "rule": self._rule(),
            "hot_keys": list(hot_keys.tasks_by_hash.items()),
        }
        self.folder.publish(
            tables,
            metadata,
            partition_by,
            {ROWS_TABLE: BucketSpec(*hot_keys.keys, hot_keys.partitions)},
        )

    def read_groups(self, partition_by: str) -> tuple[SkewAwareGroups, HotKeys] | None:
        """Read the output of ``replace_groups`` without a shuffle; None after any other write."""
        version = self.folder.latest()
        spark = self.folder.spark
        if (bucket_spec := version.buckets(ROWS_TABLE)) is None:
            return None
        file_schema = StructType(
            [
                field
                for field in version.schema(ROWS_TABLE)
                if field.name != partition_by
            ]
        )
        # Read all partitions in one scan, since a union would not reliably preserve the bucketing.
        df = bucket_spec.read(spark, f"{version.path}/{ROWS_TABLE}", file_schema)
        raw_value = substring_index(
            substring_index("_metadata.file_path", "=", -1), "/", 1
        )
        partition_value = when(
            raw_value.contains("%"), decode_uri(decode_uri(raw_value))
        ).otherwise(raw_value)
        hot_keys = HotKeys(
            [bucket_spec.key], bucket_spec.n, dict(version.notes["hot_keys"])
        )
        non_skewed_df = df.withColumn(partition_by, partition_value)
        return (
            SkewAwareGroups(
                non_skewed_df, version.read(HOT_ROWS_TABLE) if hot_keys else None
            ),
            hot_keys,
        )

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append rows to the table."""
        self._write(df, batch_id, is_full=False)

    def read(self) -> DataFrame:
        """Read the table's current state. Later writes do not affect the returned DataFrame."""
        base_df, delta_df = self._parts()
        return base_df if delta_df is None else self._combine(base_df, delta_df)

    def compact(self, min_growth: float = 0.0) -> None:
        """Merge the deltas into a new snapshot if they exceed ``min_growth`` times the base size.

        A positive ``min_growth`` keeps the total rewrite cost proportional to the rows added.
        """
        *deltas, base = self._current_versions()
        if sum(version.size for version in deltas) > min_growth * base.size:
            self.replace(self.read())

    def superseded(self) -> list[str]:
        """List the version paths that new readers no longer need, for use in a retention policy."""
        base_number = self._current_versions()[-1].number
        return [
            version.path
            for version in self.folder.versions()
            if version.number < base_number
        ]

    def _rule(self) -> dict[str, Any] | None:
        """Return the merge rule that readers need to combine the versions, if any."""
        return None

    def _combine(self, base_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        return base_df.unionByName(delta_df)

    def _parts(self) -> tuple[DataFrame, DataFrame | None]:
        *deltas, base = self._current_versions()
        base_df = union_tables(
            base.read(name)
            for name in (ROWS_TABLE, HOT_ROWS_TABLE)
            if name in base.schemas
        )
        return base_df, deltas[0].read(ROWS_TABLE, *deltas[1:]) if deltas else None

    def _current_versions(self) -> list[Version]:
        versions = []
        for version in self.folder.versions():
            versions.append(version)
            if version.notes["is_full"]:
                break
        return versions or [self.folder.latest()]

    def _write(
        self,
        df: DataFrame,
        batch_id: int | None,
        is_full: bool,
        partition_by: str | None = None,
    ) -> None:
        latest = next(self.folder.versions(), None)
        last_batch_id = latest.notes["last_batch"] if latest else -1
        if batch_id is None or batch_id > last_batch_id:
            metadata = {
                "is_full": is_full,
                "last_batch": last_batch_id if batch_id is None else batch_id,
            }
            self.folder.publish(
                {ROWS_TABLE: df}, {**metadata, "rule": self._rule()}, partition_by
            )


class KeyedTable(SavedTable):
    """A merge-on-read table that keeps the latest row for each non-null key.

    With ``order``, the row with the greatest values in those columns is kept instead. Columns in
    ``sums`` are summed. An upsert writes only a delta, which is merged with the base on read. To
    avoid shuffling the base, either the upserted keys or a filter built from them is broadcast.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order: Sequence[str] = (),
        sums: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path)
        self.keys = list(keys)
        self.order = list(order)
        self.sums = list(sums)

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Insert or update rows. The input must have one row per key."""
        if self.exists():
            self.append(
                df.withColumn("_after", lit(self.folder.latest().number)), batch_id
            )
        else:
            self.replace(df, batch_id)

    def keep_cheap_to_read(self) -> None:
        """Compact the table if there are too many upserted keys to broadcast."""
        _, delta_df = self._parts()
        if delta_df is not None and not self._touched(delta_df).is_small:
            self.compact()

    def _rule(self) -> dict[str, Any]:
        return {"keys": self.keys, "order": self.order, "sums": self.sums}

    def _touched(self, delta_df: DataFrame) -> Lookup:
        return Lookup.of_stored(delta_df.select(*self.keys), *self.keys).without_skew()

    def _combine(self, base_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        upserted_keys = self._touched(delta_df).sieved()
        if self.order or self.sums:
            delta_df = union_tables(
                [delta_df, upserted_keys.attach(base_df, "left_semi")]
            )
        values = struct(*base_df.drop(*self.keys, *self.sums).columns)
        latest_values = max_by(values, struct(*self.order, "_after")).alias("winner")
        merged_df = delta_df.groupBy(*self.keys).agg(
            latest_values, *[F.sum(c).alias(c) for c in self.sums]
        )
        merged_df = merged_df.select(*self.keys, *self.sums, "winner.*")
        return upserted_keys.attach(base_df, "left_anti").unionByName(merged_df)


def open_table(spark: SparkSession, path: str) -> SavedTable:
    """Open a saved table using the merge rule recorded by the job that wrote it."""
    latest = VersionedFolder(spark, path).latest()
    if ROWS_TABLE not in latest.schemas:
        raise ValueError(f"{path} holds {', '.join(latest.schemas)}, not one table")
    if merge_rule := latest.notes.get("rule"):
        return KeyedTable(spark, path, **merge_rule)
    if "_after" in latest.schema(ROWS_TABLE).names:
        raise ValueError(
            f"the upserts in {path} do not name their keys; open it as a KeyedTable"
        )
    return SavedTable(spark, path)
