"""Versioned Parquet output with atomic commits, so interrupted jobs never expose partial data.

Each write goes to a new version directory and is committed by a small manifest. Directories without
a manifest are ignored. Nothing is overwritten or deleted, so concurrent readers are unaffected.
Only one writer at a time is supported per versioned directory.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starfit.sources.buckets import BucketSpec
from starfit.sources.files import HADOOP_PATH_CLASS, resolve_hadoop_path, write_text

MANIFEST_FILE = "_manifest.json"
VERSION_DIGITS = 10


@dataclass(frozen=True)
class Version:
    """A committed version: named Parquet tables, their size in bytes, and writer metadata."""

    spark: SparkSession
    path: str
    number: int
    size: int
    schemas: Mapping[str, Any]
    notes: Mapping[str, Any]
    layouts: Mapping[str, tuple[str, int]] = field(default_factory=dict)

    def schema(self, name: str) -> StructType:
        """Return the schema that a table was written with."""
        return StructType.fromJson(self.schemas[name])

    def read(self, name: str, *other_versions: Version) -> DataFrame:
        """Read a table from this version and any ``other_versions`` into one DataFrame."""
        schema = self.schema(name)
        paths = [f"{version.path}/{name}" for version in (self, *other_versions)]
        columns = [f"`{column.replace('`', '``')}`" for column in schema.names]
        return self.spark.read.schema(schema).parquet(*paths).select(*columns)

    def buckets(self, name: str) -> BucketSpec | None:
        """Return a table's bucket spec, or None if it is not bucketed."""
        return BucketSpec(*self.layouts[name]) if name in self.layouts else None

    def read_buckets(
        self, name: str, bucket_ids: Collection[int] | None = None
    ) -> DataFrame:
        """Read a bucketed table with its partitioning intact, or only the given ``bucket_ids``."""
        return self.buckets(name).read(
            self.spark, f"{self.path}/{name}", self.schema(name), bucket_ids
        )


class VersionedFolder:
    """A directory of numbered versions on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._to_path = getattr(spark._jvm, HADOOP_PATH_CLASS)
        self._files, _ = resolve_hadoop_path(spark, self.path)
        self._known = range(0)

    def publish(
        self,
        tables: Mapping[str, DataFrame],
        metadata: Mapping[str, Any] | None = None,
        partition_by: str | None = None,
        bucket_specs: Mapping[str, BucketSpec] | None = None,
    ) -> Version:
        """Atomically commit the tables as a new version, bucketing those in ``bucket_specs``."""
        number = self._numbers().stop
        metadata = dict(metadata or {})
        bucket_specs = dict(bucket_specs or {})
        path = self._version_path(number)
        self._files.mkdirs(self._to_path(path))
        for name, df in tables.items():
            if name in bucket_specs:
                bucket_specs[name].write(df, f"{path}/{name}", partition_by)
            else:
                df.write.parquet(f"{path}/{name}", partitionBy=partition_by)
        schemas = {name: df.schema.jsonValue() for name, df in tables.items()}
        size = self._files.getContentSummary(self._to_path(path)).getLength()
        manifest = {
            "size": size,
            "schemas": schemas,
            "notes": metadata,
            "layouts": bucket_specs,
        }
        self._write_atomically(f"{path}/{MANIFEST_FILE}", json.dumps(manifest))
        return Version(self.spark, path, number, **manifest)

    def versions(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for number in reversed(self._numbers()):
            path = self._version_path(number)
            if (manifest := self._read_text(f"{path}/{MANIFEST_FILE}")) is not None:
                yield Version(self.spark, path, number, **json.loads(manifest))

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return next(self.versions(), None) is not None

    def is_used(self) -> bool:
        """Return whether any version directory exists, committed or not."""
        return bool(self._numbers())

    def latest(self) -> Version:
        """Return the latest committed version."""
        for version in self.versions():
            return version
        raise FileNotFoundError(f"nothing has been saved completely in {self.path}")

    def _version_path(self, number: int) -> str:
        return f"{self.path}/v{number:0{VERSION_DIGITS}d}"

    def _numbers(self) -> range:
        """Return the range of version numbers, including uncommitted versions.

        The directory is listed once. Numbers are sequential, so newer ones are found by probing.
        """
        if not (self._known and self._has(self._known[-1])):
            statuses = self._files.globStatus(
                self._to_path(f"{self.path}/v{'[0-9]' * VERSION_DIGITS}")
            )
            if not statuses:
                return range(1, 1)
            first, last = (
                int(statuses[i].getPath().getName()[1:]) for i in (0, len(statuses) - 1)
            )
            self._known = range(first, last + 1)
        while self._has(self._known.stop):
            self._known = range(self._known.start, self._known.stop + 1)
        return self._known

    def _has(self, number: int) -> bool:
        return self._files.exists(self._to_path(self._version_path(number)))

    def _read_text(self, path: str) -> str | None:
        hadoop_path = self._to_path(path)
        if not self._files.exists(hadoop_path):
            return None
        stream = self._files.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _write_atomically(self, path: str, text: str) -> None:
        temp_path = self._to_path(write_text(self.spark, f"{path}.draft", text))
        if not self._files.rename(temp_path, self._to_path(path)):
            raise OSError(f"could not publish {path}")
