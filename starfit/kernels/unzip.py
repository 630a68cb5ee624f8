"""Decompress ZIP members, which Spark cannot read natively."""

from __future__ import annotations

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from typing import IO, NamedTuple

import pyarrow as pa

from starfit.kernels.batches import Batches, to_record_batches, groups

BLOCK_SCHEMA = "archive_id BIGINT, member STRING, first_line BIGINT, text STRING"
BLOCK_TYPES = {
    "archive_id": pa.int64(),
    "member": pa.string(),
    "first_line": pa.int64(),
    "text": pa.string(),
}
BLOCK_BYTES = 2**18
BLOCKS_PER_BATCH = 128
# Sentinel ``first_line`` value for the final row of a streamed member that was found to be corrupt.
DAMAGED = 0
# ZIP local file header. It precedes a member's data and ends with the name and extra field lengths.
LOCAL_HEADER = struct.Struct("<26xHH")
# Maximum text buffered in memory until its checksum is verified. Anything larger is decompressed
# twice: once to verify it and once to read it.
HELD_BYTES = 2**26
# Exceptions the standard library raises for truncated, corrupt, encrypted or unsupported archives.
DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class CompressedMember(NamedTuple):
    """A member's central directory entry and the byte offset of its compressed data."""

    entry: zipfile.ZipInfo
    start: int


class _ConcatenatedStream(io.RawIOBase):
    """A readable stream over an iterator of byte chunks."""

    def __init__(self, pieces: Iterator[bytes]) -> None:
        self.pieces, self.rest = pieces, memoryview(b"")

    def readinto(self, buffer: memoryview) -> int:
        self.rest = self.rest or memoryview(next(self.pieces, b""))
        chunk, self.rest = self.rest[: len(buffer)], self.rest[len(buffer) :]
        buffer[: len(chunk)] = chunk
        return len(chunk)


def read_line_blocks(stream: IO[bytes]) -> Iterator[tuple[int, str]]:
    """Yield blocks of complete LF-separated lines, each with its starting line number."""
    first_line = 1
    while block := stream.read(BLOCK_BYTES) + stream.readline():
        block = block.replace(b"\r\n", b"\n").removesuffix(b"\n")
        yield first_line, block.decode(errors="replace")
        first_line += block.count(b"\n") + 1


def _blocks(archive: zipfile.ZipFile, members: Iterable[str]) -> Iterator[tuple]:
    yield None, None, None
    for member in sorted(members):
        yield member, None, None
        with archive.open(member) as stream:
            yield from ((member, *block) for block in read_line_blocks(stream))


def _read_verified_blocks(
    fileobj: IO[bytes], members: Sequence[str], checked: Sequence[str]
) -> Iterable[tuple]:
    """Return text blocks only if all listed members pass their checksums, to avoid partial reads."""
    try:
        archive = zipfile.ZipFile(fileobj)
        names = set(archive.namelist())
        to_read = names.intersection(members)
        fits_in_memory = (
            sum(archive.getinfo(member).file_size for member in to_read) <= HELD_BYTES
        )
        verify_only = names.intersection(checked) - to_read
        for member in verify_only if fits_in_memory else verify_only | to_read:
            with archive.open(member) as stream:
                while stream.read(BLOCK_BYTES):
                    continue
        return (
            list(_blocks(archive, to_read))
            if fits_in_memory
            else _blocks(archive, to_read)
        )
    except DAMAGE:
        return []


def inflate(
    batches: Batches, members: Sequence[str], checked: Sequence[str] = ()
) -> Batches:
    """Decompress the archives in the ``zip_bytes`` column into batches of bounded text blocks."""
    blocks = (
        (archive_id, *block)
        for batch in batches
        for zip_bytes, archive_id in zip(
            batch["zip_bytes"], batch["archive_id"].to_pylist()
        )
        for block in _read_verified_blocks(
            io.BytesIO(zip_bytes.as_py() or b""), members, checked
        )
    )
    return to_record_batches(blocks, BLOCKS_PER_BATCH, **BLOCK_TYPES)


def locate_members(
    fileobj: IO[bytes], members: Iterable[str]
) -> list[CompressedMember] | None:
    """Locate the requested members that exist, reading only metadata. Return None if corrupt."""
    try:
        archive, located = zipfile.ZipFile(fileobj), []
        for entry in map(
            archive.getinfo, sorted(set(archive.namelist()).intersection(members))
        ):
            archive.open(entry).close()
            fileobj.seek(entry.header_offset)
            field_lengths = LOCAL_HEADER.unpack(fileobj.read(LOCAL_HEADER.size))
            located.append(CompressedMember(entry, fileobj.tell() + sum(field_lengths)))
    except DAMAGE:
        return None
    file_size = fileobj.seek(0, io.SEEK_END)
    return (
        located
        if all(start + entry.compress_size <= file_size for entry, start in located)
        else None
    )


def inflate_pieces(
    batches: Batches,
    entries: Sequence[tuple[int, zipfile.ZipInfo]],
    members: Sequence[str],
) -> Batches:
    """Like ``inflate``, but read the compressed bytes of archive ``entries`` from sorted chunks.

    The checksum is verified last, so a corrupt entry may yield blocks before its ``DAMAGED`` row.
    Entries that are not in ``members`` are only verified.
    """

    def iter_blocks() -> Iterator[tuple]:
        for entry_index, entry_batches in groups(batches, "number"):
            archive_id, entry = entries[entry_index]
            compressed = _ConcatenatedStream(
                chunk.as_py() for batch in entry_batches for chunk in batch["content"]
            )
            try:
                for block in read_line_blocks(
                    zipfile.ZipExtFile(compressed, "r", entry)
                ):
                    if entry.filename in members:
                        yield archive_id, entry.filename, *block
            except DAMAGE:
                yield archive_id, entry.filename, DAMAGED, None

    return to_record_batches(iter_blocks(), BLOCKS_PER_BATCH, **BLOCK_TYPES)
