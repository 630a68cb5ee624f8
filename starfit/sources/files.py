"""List and read input files of any name, size or depth on any Spark-supported file system.

Files are listed and opened through the session's Hadoop file systems, so their mounts, endpoints
and credentials apply. Spark's readers skip names that start with an underscore or a dot, and cannot
split binary files. Both limits are avoided without copying data: a file with an unsafe name is
mounted under a safe alias, and a large file is exposed as a Hadoop archive with an entry per chunk.
"""

from __future__ import annotations

import io
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import IO, Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    replace,
    split,
    substring_index,
    unhex,
    url_decode,
)

from starfit.sources.scratch import new_folder

# Non-data files created by Hadoop writers: markers, checksums and uncommitted output.
METADATA_FILE_PATTERN = re.compile(
    r"(?s)_SUCCESS|_temporary|_spark_metadata|\..*\.crc|.*\._COPYING_"
)
# Paths that Spark would skip, interpret as a glob, or fail to find a checksum file for.
UNSAFE_PATH_PATTERN = re.compile(r"[{}\[\]*?\\]|(/[_.]|:)[^/]*\Z")
# Names like ``_key=value`` are not hidden, because Spark treats them as partition directories.
HIDDEN_PATH_PATTERN = re.compile(r"(^|/)(\.|_[^/=]*(/|\Z))")
# Maximum number of bytes of a binary file to load into a single row.
MAX_ROW_BYTES = 2**25
READ_AHEAD_BYTES = 2**16
HADOOP_PATH_CLASS = "org.apache.hadoop.fs.Path"


class ListedFile(NamedTuple):
    """A file's full ``path``, path relative to the listing root (``below``) and size in bytes."""

    path: str
    below: str
    size: int


class ByteRange(NamedTuple):
    """A contiguous range of bytes in a file."""

    path: str
    start: int
    size: int


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop file system and fully qualified path, as Spark would resolve them."""
    hadoop_path = getattr(spark._jvm, HADOOP_PATH_CLASS)(path)
    fs = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs, fs.makeQualified(hadoop_path)


def list_files(spark: SparkSession, input_path: str) -> list[ListedFile]:
    """Recursively list the files for a directory, file or glob, sorted by path.

    As with Spark's own readers, only the file listing is collected on the driver.
    """
    fs, root = resolve_hadoop_path(spark, input_path)
    matches = [fs.getFileStatus(root)] if fs.exists(root) else fs.globStatus(root)
    if not matches:
        raise FileNotFoundError(f"there is nothing at {input_path}")

    def walk(statuses: Iterable[Any]) -> Iterator[ListedFile]:
        for status in statuses:
            hadoop_path = status.getPath()
            path = hadoop_path.toString()
            if METADATA_FILE_PATTERN.fullmatch(posixpath.basename(path)):
                continue
            if status.isDirectory():
                yield from walk(fs.listStatus(hadoop_path))
            else:
                yield ListedFile(path, path.removeprefix(prefix), status.getLen())

    prefix = f"{root.toString()}/"
    return sorted(set(walk(matches)))


def list_hidden_files(spark: SparkSession, input_path: str) -> list[ListedFile]:
    """Return the files from ``list_files`` that Spark's own listing skips as hidden."""
    return [
        file
        for file in list_files(spark, input_path)
        if HIDDEN_PATH_PATTERN.search(file.below)
    ]


def read_files(
    spark: SparkSession, paths: Iterable[str], file_format: str, **options: str
) -> DataFrame:
    """Read exactly the given files with Spark's reader for ``file_format``.

    Adds the source file's ``path`` and the start offset of the file split (``block``) to each row.
    """

    def load(
        load_paths: list[str], path_col: Column, mount_options: Mapping[str, str]
    ) -> DataFrame:
        df = spark.read.load(
            load_paths,
            file_format,
            recursiveFileLookup=True,
            **options,
            **mount_options,
        )
        return df.withColumns(
            {"path": path_col, "block": col("_metadata.file_block_start")}
        )

    safe_paths, links = [], {}
    for path in paths:
        if UNSAFE_PATH_PATTERN.search(path):
            # Keep the extension, which Spark uses to infer the compression codec.
            extension = "".join(re.findall(r"\.\w+\Z", path, re.ASCII))
            links[path.encode().hex() + extension] = path
        else:
            safe_paths.append(path)
    df = load(safe_paths, decode_uri(col("_metadata.file_path")), {})
    if not links:
        return df
    mount_table, mount_options = _build_mount_table(spark, links)
    original_path = unhex(substring_index("_metadata.file_name", ".", 1)).cast("string")
    return df.unionByName(
        load(
            [f"viewfs://{mount_table}/{name}" for name in links],
            original_path,
            mount_options,
        )
    )


def get_max_binary_row_bytes(spark: SparkSession) -> int:
    """Return the maximum size of a binary file that is read as a single row."""
    return min(
        MAX_ROW_BYTES, int(spark.conf.get("spark.sql.sources.binaryFile.maxLength"))
    )


def read_byte_ranges(spark: SparkSession, ranges: Sequence[ByteRange]) -> DataFrame:
    """Read byte ranges as ``content`` chunks, keyed by range index (``number``) and ``offset``.

    Tasks fetch the chunks in parallel and read only the requested bytes.
    """
    chunk_size = get_max_binary_row_bytes(spark)
    entries = {
        f"{range_index}-{offset}": f"part{range_index} {start + offset} {min(chunk_size, size - offset)}"
        for range_index, (_, start, size) in enumerate(ranges)
        for offset in range(0, size, chunk_size)
    }
    # Build the two index files of a version 3 Hadoop archive (HAR). The plus-separated fields are
    # an entry's modification time, permissions, owner and group.
    har_index = f"%2F dir 0+365+none+none 0 0 {' '.join(entries)} \n"
    har_index += "".join(
        f"%2F{name} file {location} 0+292+none+none \n"
        for name, location in entries.items()
    )
    index_files = {
        "_index": har_index,
        "_masterindex": f"3 \n0 {2**31 - 1} 0 {len(har_index)} \n",
    }

    index_dir = new_folder(spark, "ranges")
    links = {
        f"ranges.har/part{range_index}": byte_range.path
        for range_index, byte_range in enumerate(ranges)
    }
    for name, text in index_files.items():
        links[f"ranges.har/{name}"] = write_text(spark, f"{index_dir}/{name}", text)
    mount_table, mount_options = _build_mount_table(spark, links)
    name = split("_metadata.file_name", "-").cast("array<bigint>")
    chunks_df = spark.read.load(
        f"har://viewfs-{mount_table}/ranges.har", "binaryFile", **mount_options
    )
    return chunks_df.select(name[0].alias("number"), name[1].alias("offset"), "content")


def open_file(spark: SparkSession, path: str, size: int) -> IO[bytes]:
    """Open a listed file on the driver for small random reads, such as a table of contents."""
    mount_table, mount_options = _build_mount_table(spark, {"file": path})
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    for key, value in mount_options.items():
        hadoop_conf.set(key, value)
    link = getattr(spark._jvm, HADOOP_PATH_CLASS)(f"viewfs://{mount_table}/file")
    stream = link.getFileSystem(hadoop_conf).open(link)
    return io.BufferedReader(HadoopFile(stream, size), READ_AHEAD_BYTES)


def write_text(spark: SparkSession, path: str, text: str) -> str:
    """Create a small text file, without overwriting, and return its fully qualified path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    return hadoop_path.toString()


def file_name() -> Column:
    """Return the base name of the ``path`` column."""
    return substring_index("path", "/", -1).alias("file_name")


def decode_uri(uri: Column) -> Column:
    """Percent-decode a URI, preserving plus signs, which mean spaces only in form encoding."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))


class HadoopFile(io.RawIOBase):
    """A seekable Hadoop stream wrapper. Storage failures raise Java exceptions, never OSError."""

    def __init__(self, stream: Any, size: int) -> None:
        self.stream = stream
        self.size = size
        self.position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self.position, self.size)[whence]
        if position < 0:
            raise OSError("cannot seek before the start of a file")
        self.position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        if self.position >= self.size:
            return 0
        self.stream.seek(self.position)
        data = self.stream.readNBytes(min(len(buffer), MAX_ROW_BYTES))
        buffer[: len(data)] = data
        self.position += len(data)
        return len(data)

    def close(self) -> None:
        if not self.closed:
            self.stream.close()
        super().close()


def _build_mount_table(
    spark: SparkSession, links: Mapping[str, str]
) -> tuple[str, dict[str, str]]:
    """Return the name and options of a new ViewFs mount table, scoped to a single reader."""
    mount_table = f"starfit{uuid.uuid4().hex}"
    to_path = getattr(spark._jvm, HADOOP_PATH_CLASS)
    mount_options = {
        f"fs.viewfs.mounttable.{mount_table}.link./{name}": to_path(path)
        .toUri()
        .toString()
        for name, path in links.items()
    }
    # The default local file system cannot build a checksum path for a file name with a colon.
    if any(":" in posixpath.basename(path) for path in links.values()):
        mount_options["fs.file.impl"] = "org.apache.hadoop.fs.RawLocalFileSystem"
    return mount_table, mount_options
