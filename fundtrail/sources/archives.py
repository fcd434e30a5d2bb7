"""Read a downloaded ZIP archive of CSVs, or a plain CSV, inside a task. Spark has no built-in ZIP reader."""

import csv
import io
import lzma
import zlib
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import attrgetter
from typing import BinaryIO, NamedTuple
from zipfile import BadZipFile, ZipFile, ZipInfo

from fundtrail.sources.csv_blocks import CsvBlock, read_blocks
from fundtrail.sources.payloads import Payload, open_payload

_CORRUPT_FILE_ERRORS = (
    csv.Error,
    BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)


class UnreadableFileError(Exception):
    """A CSV cannot be decompressed, is not UTF-8, has an unclosed quote or has more fields than its header."""


class CsvSplit(NamedTuple):
    """A block packaged as a standalone CSV, with the file-level metadata needed to decode it."""

    content: bytes
    member_name: str | None
    records_before: int
    file_columns: list[str]


class BlockRange(NamedTuple):
    """The byte range of a block within the uncompressed CSV at index `csv`."""

    csv: int
    start: int
    size: int
    records: int


class FileLayout(NamedTuple):
    """The result of a full file scan: header names in order of appearance, and block ranges."""

    columns: list[str]
    cuts: list[BlockRange]


class DownloadedFile:
    """A downloaded file. The format is detected from its content because file names are unreliable."""

    def __init__(self, payload: Payload):
        self._file = open_payload(payload)
        self.size = self._file.seek(0, io.SEEK_END)
        try:
            self._archive = ZipFile(self._file)
        except _CORRUPT_FILE_ERRORS:
            self.format, self.csvs = ("csv", [None]) if self.size else ("empty", [])
            self.other_members, self.unpacked_bytes = 0, self.size
        else:
            members = self._archive.infolist()
            self.format = "zip"
            self.csvs = [
                member for member in members if member.filename.endswith(".csv")
            ]
            self.other_members = len(members) - len(self.csvs)
            self.unpacked_bytes = sum(member.file_size for member in self.csvs)

    def content(self) -> bytes:
        return self._open(None).read()

    def blocks(self) -> Iterator[tuple[ZipInfo | None, CsvBlock]]:
        """Yield each block in order, with its ZIP member if any. Raises `UnreadableFileError` on reaching bad data."""
        try:
            for member in self.csvs:
                for block in read_blocks(self._open(member)):
                    yield member, block
        except _CORRUPT_FILE_ERRORS as error:
            raise UnreadableFileError(str(error)) from error

    def outline(
        self, on_block: Callable[[CsvBlock], object] = lambda block: None
    ) -> FileLayout:
        """Scan the file for its layout, calling `on_block` for each block. Raises `UnreadableFileError` if corrupt.

        This is the only step that cannot be split across tasks: distinguishing quoted newlines from record boundaries
        requires a sequential scan, and corruption even at the very end invalidates the whole file.
        """
        member_indices = {member: index for index, member in enumerate(self.csvs)}
        columns = {}
        block_ranges = []
        for member, block in self.blocks():
            columns |= dict.fromkeys(block.header)
            block_ranges.append(
                BlockRange(
                    member_indices[member],
                    block.span.start,
                    len(block.span),
                    len(block.records),
                )
            )
            on_block(block)
        return FileLayout(list(columns), block_ranges)

    def pieces(self, layout: FileLayout | None = None) -> Iterator[CsvSplit]:
        """Split the file at record boundaries for parallel decoding. Pass a known `layout` to skip parsing."""
        columns, block_ranges = layout or self.outline()
        record_offset = 0
        for member_index, member_ranges in groupby(block_ranges, attrgetter("csv")):
            member, header = self.csvs[member_index], None
            stream = self._open(member)
            for block in member_ranges:
                header = header or stream.read(block.start)
                yield CsvSplit(
                    header + stream.read(block.size),
                    member and member.filename,
                    record_offset,
                    columns,
                )
                record_offset += block.records

    def _open(self, member: ZipInfo | None) -> BinaryIO:
        self._file.seek(0)
        return self._archive.open(member) if member else self._file
