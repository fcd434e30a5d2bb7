"""Read downloaded files as DataFrames. `files` needs `file_id` and `content` or `path`; other columns pass through.

Files are decompressed in parallel on the executors, and Spark handles all downstream processing.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from contextlib import suppress
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, first, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructType

from fundtrail.functions.roles import Role
from fundtrail.scaling.parallel import repartition_if_small
from fundtrail.schema import build_schema
from fundtrail.sources.archives import (
    BlockRange,
    DownloadedFile,
    FileLayout,
    CsvSplit,
    UnreadableFileError,
)
from fundtrail.sources.csv_blocks import CsvBlock
from fundtrail.sources.payloads import (
    split_into_chunks,
    get_payload_column,
    reassemble_files,
)

# Files whose uncompressed size exceeds this are split and decoded across the cluster.
MAX_UNCUT_BYTES = 4 * 2**20

_FILE_LAYOUT_SCHEMA = build_schema(
    {
        "columns": ArrayType(StringType()),
        "cuts": ArrayType(build_schema(dict.fromkeys(BlockRange._fields, LongType()))),
    }
)

INSPECTION_SCHEMA = build_schema(
    {
        "format": StringType(),
        "problem": StringType(),
        "csv_members": LongType(),
        "other_members": LongType(),
        "records": LongType(),
        "columns": ArrayType(StringType()),
        "filled": ArrayType(LongType()),
        "outline": _FILE_LAYOUT_SCHEMA,
    }
)

_SPLIT_SCHEMA = build_schema(
    {
        "content": BinaryType(),
        "member_name": StringType(),
        "records_before": LongType(),
        "file_columns": ArrayType(StringType()),
        "piece_no": LongType(),
    }
)

# A task flushes its buffer at any of these limits, so memory use does not grow with partition size.
_BATCH_BYTES = 7 * 2**18
_BATCH_FILES = 512
_BATCH_RECORDS = 8_192
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]
Fields = Mapping[str, str | Role]


def inspect_files(files: DataFrame, count_filled: bool = False) -> DataFrame:
    """Return one row per `file_id` with `deliveries` and the `INSPECTION_SCHEMA` columns. Corrupt files do not raise.

    `format` is 'zip', 'csv', 'empty' or 'unreadable', with any error message in `problem`. `columns` lists header names
    in first-seen order. With `count_filled`, `filled` holds each column's non-null count. For large files, `outline`
    holds the layout. Files are inspected where they are read, and only the results are deduplicated.
    """
    inspect = partial(
        _inspect_batches,
        schema=to_arrow_schema(INSPECTION_SCHEMA),
        count_filled=count_filled,
    )
    results = _map_in_batches(
        split_into_chunks(repartition_if_small(files)),
        inspect,
        _build_output_schema(files, INSPECTION_SCHEMA),
    )
    files = results.groupBy("file_id").agg(
        first(struct("*")).alias("found"), count("*").alias("deliveries")
    )
    return files.select("found.*", "deliveries")


def decode_records(files: DataFrame, fields: Fields) -> DataFrame:
    """Decode each distinct file into rows with a 1-based `record_no`, `member_name` and a string column per field.

    A field is a header name, or a `Role` that resolves to one per file; the resolved name is added as `<field>_column`.
    Missing columns and values are null, and unreadable files produce no rows. Files with an `outline` from
    `inspect_files` are split without being parsed again. A single shuffle, with no sort, distributes the splits and
    co-locates duplicate deliveries.
    """
    split_files = partial(_split_large_files, schema=to_arrow_schema(_SPLIT_SCHEMA))
    splits = _map_in_batches(
        split_into_chunks(files),
        split_files,
        _build_output_schema(files, _SPLIT_SCHEMA),
    )
    splits = splits.repartition("file_id", "piece_no")

    role_cols = [
        f"{name}_column" for name, field in fields.items() if isinstance(field, Role)
    ]
    schema = build_schema(
        {"record_no": LongType()}
        | dict.fromkeys(["member_name", *role_cols, *fields], StringType())
    )
    return _map_in_batches(
        splits,
        partial(_decode_batches, fields=dict(fields)),
        _build_output_schema(files, schema),
    )


def _map_in_batches(
    files: DataFrame, transform: Callable[[Batches], Batches], schema: StructType
) -> DataFrame:
    """Apply `transform` to all files in small Arrow batches.

    By default Spark sends a Python worker 64 MB at once, and the worker retains that memory after its task. The Arrow
    batch size is therefore set here unless already configured. It is not restored, because evaluation is lazy.
    """
    conf = files.sparkSession.conf
    conf.set(_BATCH_BYTES_SETTING, conf.get(_BATCH_BYTES_SETTING, str(_BATCH_BYTES)))
    return files.mapInArrow(lambda batches: transform(_slice_batches(batches)), schema)


def _slice_batches(batches: Batches) -> Batches:
    return (
        batch.slice(start, _BATCH_FILES)
        for batch in batches
        for start in range(0, len(batch), _BATCH_FILES)
    )


def _get_passthrough_columns(columns: list[str]) -> list[str]:
    return [
        name for name in columns if name not in (get_payload_column(columns), "outline")
    ]


def _build_output_schema(files: DataFrame, added_schema: StructType) -> StructType:
    return StructType(
        [files.schema[name] for name in _get_passthrough_columns(files.columns)]
        + added_schema.fields
    )


def _is_large(download: DownloadedFile) -> bool:
    return max(download.size, download.unpacked_bytes) > MAX_UNCUT_BYTES


def _concat_columns(left: pa.RecordBatch, right: pa.RecordBatch) -> pa.RecordBatch:
    return pa.record_batch(
        left.columns + right.columns, names=left.schema.names + right.schema.names
    )


def _inspect_batches(
    batches: Batches, schema: pa.Schema, count_filled: bool
) -> Batches:
    for batch, payloads in reassemble_files(batches):
        results = [
            _inspect_file(DownloadedFile(payload), count_filled) for payload in payloads
        ]
        yield _concat_columns(
            batch.select(_get_passthrough_columns(batch.schema.names)),
            pa.RecordBatch.from_pylist(results, schema),
        )


def _inspect_file(download: DownloadedFile, count_filled: bool) -> dict:
    non_null_counts = Counter()

    def count_non_nulls(block: CsvBlock) -> None:
        for name, values in block.columns(block.header).items():
            non_null_counts[name] += len(values) - values.null_count

    try:
        layout = (
            download.outline(count_non_nulls) if count_filled else download.outline()
        )
    except UnreadableFileError as error:
        return dict(
            format="unreadable",
            problem=str(error),
            csv_members=0,
            other_members=0,
            records=0,
            columns=[],
        )
    return dict(
        format=download.format,
        csv_members=len(download.csvs),
        other_members=download.other_members,
        records=sum(block_range.records for block_range in layout.cuts),
        columns=layout.columns,
        filled=(
            [non_null_counts[name] for name in layout.columns] if count_filled else None
        ),
        outline=layout if _is_large(download) else None,
    )


def _split_large_files(batches: Batches, schema: pa.Schema) -> Batches:
    """Split large files at record boundaries, and emit each small file as a single split."""

    def build_batch(passthrough: pa.RecordBatch, splits: list[dict]) -> pa.RecordBatch:
        return _concat_columns(passthrough, pa.RecordBatch.from_pylist(splits, schema))

    for batch, payloads in reassemble_files(batches):
        passthrough, small_files, byte_count = (
            batch.select(_get_passthrough_columns(batch.schema.names)),
            {},
            0,
        )
        for row_index, download in enumerate(map(DownloadedFile, payloads)):
            if not _is_large(download):
                small_files[row_index] = dict(
                    content=download.content(), records_before=0, piece_no=0
                )
                byte_count += download.size
                if byte_count >= _BATCH_BYTES:
                    yield build_batch(
                        passthrough.take(list(small_files)), list(small_files.values())
                    )
                    small_files, byte_count = {}, 0
                continue
            raw_layout = (
                batch["outline"][row_index].as_py()
                if "outline" in batch.schema.names
                else None
            )
            layout = raw_layout and FileLayout(
                raw_layout["columns"], [BlockRange(**r) for r in raw_layout["cuts"]]
            )
            with suppress(UnreadableFileError):
                for split_index, split in enumerate(download.pieces(layout)):
                    yield build_batch(
                        passthrough.slice(row_index, 1),
                        [dict(split._asdict(), piece_no=split_index)],
                    )
        if small_files:
            yield build_batch(
                passthrough.take(list(small_files)), list(small_files.values())
            )


def _decode_batches(batches: Batches, fields: Fields) -> Batches:
    """Deduplicate and decode splits, combining records from small files to amortize Arrow's per-batch overhead."""
    seen = set()
    for batch in batches:
        passthrough = batch.drop_columns(_SPLIT_SCHEMA.names)
        blocks = []
        record_count = 0
        byte_count = 0
        for row_index, scalars in enumerate(
            zip(*batch.select(["file_id", "piece_no", *CsvSplit._fields]).columns)
        ):
            file_id, split_index, *split_values = (scalar.as_py() for scalar in scalars)
            if (file_id, split_index) in seen:
                continue
            seen.add((file_id, split_index))
            for block in _decode_split(row_index, CsvSplit(*split_values), fields):
                blocks.append(block)
                record_count += len(block.numbers)
                byte_count += block.unpacked_bytes
            if record_count >= _BATCH_RECORDS or byte_count >= _BATCH_BYTES:
                yield _build_record_batch(passthrough, blocks)
                blocks, record_count, byte_count = [], 0, 0
        if record_count:
            yield _build_record_batch(passthrough, blocks)


class _DecodedBlock(NamedTuple):
    """Consecutive records from the split at batch index `row`, with shared metadata and per-record field values."""

    row: int
    numbers: np.ndarray
    shared: dict[str, str | None]
    fields: dict[str, pa.Array]
    unpacked_bytes: int


def _decode_split(
    row_index: int, split: CsvSplit, fields: Fields
) -> Iterator[_DecodedBlock]:
    try:
        blocks = list(DownloadedFile(split.content).blocks())
    except UnreadableFileError:
        return
    columns = split.file_columns or [
        name for _, block in blocks for name in block.header
    ]
    resolved_roles = {
        name: field.pick(columns)
        for name, field in fields.items()
        if isinstance(field, Role)
    }
    source_columns = {**fields, **resolved_roles}
    record_no = split.records_before + 1
    for member, block in blocks:
        metadata = {"member_name": member.filename if member else split.member_name}
        metadata |= {
            f"{name}_column": column for name, column in resolved_roles.items()
        }
        num_rows, arrays = len(block.records), block.columns(source_columns.values())
        null_array = pa.nulls(num_rows, pa.string())
        values = {
            name: arrays.get(column, null_array)
            for name, column in source_columns.items()
        }
        yield _DecodedBlock(
            row_index,
            np.arange(record_no, record_no + num_rows),
            metadata,
            values,
            len(block.span),
        )
        record_no += num_rows


def _build_record_batch(
    passthrough: pa.RecordBatch, blocks: list[_DecodedBlock]
) -> pa.RecordBatch:
    block_indices = np.repeat(
        np.arange(len(blocks)), [len(block.numbers) for block in blocks]
    )
    arrays = {"record_no": np.concatenate([block.numbers for block in blocks])}
    for name in blocks[0].shared:
        arrays[name] = pa.array(
            [block.shared[name] for block in blocks], pa.string()
        ).take(block_indices)
    for name in blocks[0].fields:
        arrays[name] = pa.concat_arrays([block.fields[name] for block in blocks])
    return _concat_columns(
        passthrough.take([block.row for block in blocks]).take(block_indices),
        pa.record_batch(arrays),
    )
