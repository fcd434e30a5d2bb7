"""Read a source CSV inside a task, in blocks of complete records.

Arrow's reader is several times faster than Python's, but has a higher startup cost and rejects records with missing
fields. Python's reader handles small blocks and is the fallback for blocks that Arrow rejects.
"""

import csv
import io
from collections.abc import Iterable, Iterator
from contextlib import suppress
from functools import partial
from itertools import chain, zip_longest
from typing import BinaryIO, NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.csv as arrow_csv

from fundtrail.functions.parsing import NULL_MARKERS

BLOCK_BYTES = 2**20
MIN_ARROW_BYTES = 2**15
MAX_FIELD_CHARACTERS = 2**31 - 1
LINES_TRIED_FOR_A_CLOSING_QUOTE = 1_000

_END_SENTINEL = "end"
_NULL_MARKERS = pa.array(NULL_MARKERS)
_NULL = pa.scalar(None, pa.string())


class CsvBlock(NamedTuple):
    """Consecutive records from the Arrow or Python reader, with their byte range."""

    header: list[str]
    records: pa.Table | list[list[str]]
    span: range

    def columns(self, names: Iterable[str | None]) -> dict[str, pa.Array]:
        """Return the requested columns that exist, with missing values as nulls. For duplicate names, use the first."""
        indices = {
            name: self.header.index(name) for name in names if name in self.header
        }
        if isinstance(self.records, pa.Table):
            return {
                name: self.records[index].combine_chunks()
                for name, index in indices.items()
            }
        # Including the header pads short records to full width. One flat array is much cheaper than one per column.
        column_values = list(zip_longest(*self.records, self.header))
        num_rows = len(self.records)
        flattened = pa.array(
            list(
                chain.from_iterable(column_values[index] for index in indices.values())
            ),
            pa.string(),
        )
        flattened = pc.if_else(pc.is_in(flattened, _NULL_MARKERS), _NULL, flattened)
        return {
            name: flattened.slice(i * (num_rows + 1), num_rows)
            for i, name in enumerate(indices)
        }


def read_blocks(stream: BinaryIO) -> Iterator[CsvBlock]:
    """Yield blocks of CSV records, skipping blank lines. A header-only file yields one empty block."""
    csv.field_size_limit(MAX_FIELD_CHARACTERS)
    header, text = _read_to_record_end(stream, within_quotes=False)
    if not header:
        return
    span = range(len(text))
    read_next_block = partial(_read_block_bytes, stream)
    for text in chain([read_next_block()], iter(read_next_block, b"")):
        records = _parse_records(text, len(header))
        if records is None:
            text += _read_to_record_end(stream, within_quotes=True)[1]
            records = _parse_records(text, len(header))
        span = range(span.stop, span.stop + len(text))
        yield CsvBlock(header, records, span)


def _read_block_bytes(stream: BinaryIO) -> bytes:
    """Read the next block of complete lines, balancing quotes so that it usually ends on a record boundary."""
    lines = [stream.read(BLOCK_BYTES), stream.readline()]
    quote_count = sum(line.count(b'"') for line in lines)
    while (
        quote_count % 2 and lines[-1] and len(lines) < LINES_TRIED_FOR_A_CLOSING_QUOTE
    ):
        lines.append(stream.readline())
        quote_count += lines[-1].count(b'"')
    return b"".join(lines)


def _read_to_record_end(
    stream: BinaryIO, within_quotes: bool
) -> tuple[list[str], bytes]:
    """Read exactly to the next record boundary and return the parsed fields and the bytes consumed."""
    consumed = []

    def iter_lines() -> Iterator[str]:
        yield '"' if within_quotes else ""
        while line := stream.readline():
            consumed.append(line)
            yield line.decode(
                "utf-8" if within_quotes or len(consumed) > 1 else "utf-8-sig"
            )
        consumed.append(b"")

    fields = next(filter(None, csv.reader(iter_lines())), [])
    if fields and not consumed[-1]:
        raise csv.Error("a quote is left open")
    return fields, b"".join(consumed)


def _parse_records(text: bytes, num_columns: int) -> pa.Table | list[list[str]] | None:
    """Parse the records in `text`, or return None if it ends inside a quoted field.

    A sentinel record is appended to detect this: after an unclosed quote, it is parsed as part of that field. The
    leading newline prevents Arrow from treating the first character as a byte order mark.
    """
    data_with_sentinel = b"\n".join(
        [b"", text, b",".join([_END_SENTINEL.encode()] * num_columns)]
    )
    if len(text) >= MIN_ARROW_BYTES:
        with suppress(pa.ArrowInvalid):
            return _parse_with_arrow(data_with_sentinel, num_columns)
    return _parse_with_python(data_with_sentinel, num_columns)


def _parse_with_arrow(data_with_sentinel: bytes, num_columns: int) -> pa.Table | None:
    string_types = {str(index): pa.string() for index in range(num_columns)}
    table = arrow_csv.read_csv(
        pa.BufferReader(data_with_sentinel),
        arrow_csv.ReadOptions(
            column_names=list(string_types),
            block_size=len(data_with_sentinel),
            use_threads=False,
        ),
        arrow_csv.ParseOptions(newlines_in_values=True),
        arrow_csv.ConvertOptions(
            column_types=string_types,
            null_values=NULL_MARKERS,
            strings_can_be_null=True,
        ),
    )
    return table[:-1] if table[-1][-1].as_py() == _END_SENTINEL else None


def _parse_with_python(
    data_with_sentinel: bytes, num_columns: int
) -> list[list[str]] | None:
    *records, last_record = filter(
        None, csv.reader(io.StringIO(data_with_sentinel.decode("utf-8"), newline=""))
    )
    if max(map(len, records), default=0) > num_columns:
        raise csv.Error("a record has more fields than its header")
    return records if last_record[-1] == _END_SENTINEL else None
