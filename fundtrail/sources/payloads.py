"""Access to file payloads, stored either inline in a `content` column or by reference in a `path` column.

A file referenced by path is streamed by the task that reads it, so it may have any size. Inline content can be sent to
Python with `split_into_chunks`, so that the worker does not have to hold the whole file in memory either.
"""

import io
from collections.abc import Collection, Iterator
from tempfile import TemporaryFile
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    length,
    lit,
    sequence,
    substring,
    substring_index,
)

Payload = bytes | str | io.RawIOBase

CHUNK_BYTES = 2**20
_CHUNK_START, _ENDS_FILE = "_chunk_start", "_ends_file"

LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class StorageError(Exception):
    """A file system failure. Unlike a corrupt file, this fails the task so that Spark retries it."""


def get_payload_column(columns: Collection[str]) -> str:
    return "content" if "content" in columns else "path"


def select_file_metadata(listing_df: DataFrame) -> DataFrame:
    """Select `file_name`, `modified_at` and `path` from Spark's binaryFile source without opening any files."""
    file_name = substring_index("path", "/", -1)
    return listing_df.select(
        file_name.alias("file_name"),
        col("modificationTime").alias("modified_at"),
        "path",
    )


def split_into_chunks(files_df: DataFrame) -> DataFrame:
    """Split each `content` value into consecutive rows. Do not shuffle the result before `reassemble_files`."""
    if get_payload_column(files_df.columns) == "path":
        return files_df.withColumn(_ENDS_FILE, lit(True))
    # Use a minimum size of 1 so that an empty file still produces a row.
    size = greatest(length("content"), lit(1))
    start = col(_CHUNK_START)
    offsets_df = files_df.withColumn(
        _CHUNK_START, explode(sequence(lit(1), size, lit(CHUNK_BYTES)))
    )
    chunk_columns = {
        "content": substring("content", start, CHUNK_BYTES),
        _ENDS_FILE: size - start < CHUNK_BYTES,
    }
    return offsets_df.withColumns(chunk_columns).drop(_CHUNK_START)


def reassemble_files(
    chunks: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Iterator[Payload]]]:
    """For each batch from `split_into_chunks`, yield the metadata and payloads of any files that end in it.

    All payloads must be consumed, in order. A multi-chunk file is reassembled in a temporary file, which is deleted
    when the next payload is requested.
    """
    spool = None

    def iter_payloads(values: pa.Array, eof_mask: pa.Array) -> Iterator[Payload]:
        nonlocal spool
        for value, is_last_chunk in zip(values, eof_mask.to_pylist()):
            if is_last_chunk and spool is None:
                yield value.as_py()
                continue
            spool = spool or TemporaryFile()
            spool.write(value.as_buffer())
            if is_last_chunk:
                with spool:
                    spool.flush()
                    spool.seek(0)
                    yield _SpooledFile(spool)
                spool = None

    for batch in chunks:
        column, eof_mask = get_payload_column(batch.schema.names), batch[_ENDS_FILE]
        yield batch.drop_columns([column, _ENDS_FILE]).filter(eof_mask), iter_payloads(
            batch[column], eof_mask
        )


def open_payload(payload: Payload) -> BinaryIO:
    if isinstance(payload, bytes):
        return io.BytesIO(payload)
    return io.BufferedReader(
        payload if isinstance(payload, io.RawIOBase) else _ArrowFileReader(payload),
        2**20,
    )


class _SpooledFile(io.RawIOBase):
    """A task-local temporary file. Read failures raise `StorageError` so they are not mistaken for corruption."""

    def __init__(self, file: BinaryIO):
        self._file = file

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._file.seek(offset, whence)

    def readinto(self, buffer: memoryview) -> int:
        try:
            return self._file.readinto(buffer)
        except OSError as error:
            raise StorageError("Cannot read a temporary file") from error


class _ArrowFileReader(io.RawIOBase):
    """A reader that opens a path from a Spark file listing through Arrow's file systems."""

    def __init__(self, path: str):
        self._path, self._position = path, 0
        try:
            file_system, location = FileSystem.from_uri(
                quote(path, safe="/:@").replace("s3a:", "s3:", 1)
            )
            self._file = file_system.open_input_file(location)
        except (OSError, ValueError) as error:
            raise StorageError(f"Cannot open {path}") from error

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._position = max(offset + (0, self._position, self._file.size())[whence], 0)
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        try:
            data = self._file.read_at(
                len(buffer), min(self._position, self._file.size())
            )
        except OSError as error:
            raise StorageError(f"Cannot read {self._path}") from error
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)
