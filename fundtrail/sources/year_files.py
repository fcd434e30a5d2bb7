"""Read yearly Parquet files from earlier loads, handling schema drift between files.

Spark's native reader rejects conflicting types and nanosecond timestamps, so tasks open the files with PyArrow. Each
column is passed to Spark in one of a few wide, lossless transport types, which Spark then coalesces into one type.
`files_df` has a `file_name` column and either `content` or `path`.
"""

import json
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    every,
    expr,
    isnotnull,
    lit,
    regexp_extract,
    when,
    year,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fundtrail.functions import roles
from fundtrail.functions.parsing import parse_amount, parse_iso_date
from fundtrail.scaling.parallel import repartition_if_small
from fundtrail.schema import MONEY_TYPE, YEAR
from fundtrail.sources.column_names import disambiguate_column_names
from fundtrail.sources.payloads import (
    Payload,
    select_file_metadata,
    open_payload,
    get_payload_column,
)
from fundtrail.workspace import materialize

_BATCH_ROWS = 16_384
_CORRUPT_FILE_ERRORS = (pa.ArrowException, OSError, ValueError)
_TRANSPORT_TYPES = {
    "text": pa.string(),
    "day": pa.date32(),
    "floating": pa.float64(),
    "exact": pa.decimal128(38, 12),
}
_VALIDATION_SCHEMA = pa.schema(
    {
        "row_count": pa.int64(),
        "columns": pa.list_(pa.string()),
        "untypable": pa.list_(pa.string()),
    }
)

Batches = Iterator[pa.RecordBatch]


def list_parquet_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `file_name` and `path` of each Parquet file in a folder."""
    return select_file_metadata(
        spark.read.load(folder, "binaryFile", pathGlobFilter="*.parquet")
    ).select("file_name", "path")


def filter_by_kind(files_df: DataFrame, kind: str) -> DataFrame:
    """Keep files named `..._fy<year>_<kind>.parquet` and extract the year as `named_year`."""
    pattern = rf"_fy(\d{{4}})_{kind}\.parquet\z"
    named_year = (
        regexp_extract("file_name", pattern, 1).try_cast("int").alias("named_year")
    )
    return files_df.where(col("file_name").rlike(pattern)).select(
        "file_name", named_year, get_payload_column(files_df.columns)
    )


def split_by_row_group(files_df: DataFrame) -> DataFrame:
    """Distribute files from `filter_by_kind` as splits: one per `row_group` for paths, one per file for inline content."""
    if "content" in files_df.columns:
        return repartition_if_small(files_df).withColumn(
            "row_group", lit(None).cast("int")
        )
    group_counts_df = files_df.mapInArrow(
        _count_row_groups, "file_name string, named_year int, path string, groups int"
    )
    splits_df = materialize(
        group_counts_df.withColumn(
            "row_group", expr("explode(sequence(0, groups - 1))")
        ).drop("groups")
    )
    return splits_df.repartition(
        int(splits_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )


def inventory(splits_df: DataFrame) -> DataFrame:
    """Return each file's `row_count` (null if any split cannot be decoded) and the `columns` in its footer.

    `untypable` lists the columns that are named like a date or an amount but have a nested type.
    """
    schema = "file_name string, named_year int, row_count bigint, columns array<string>, untypable array<string>"
    row_count = when(every(isnotnull("row_count")), F.sum("row_count")).alias(
        "row_count"
    )
    splits_by_file = splits_df.mapInArrow(_validate_splits, schema).groupBy(
        "file_name", "named_year"
    )
    return splits_by_file.agg(
        row_count,
        F.max("columns").alias("columns"),
        F.max("untypable").alias("untypable"),
    )


def read_rows(splits_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Read `file_name`, `row_no`, the fiscal year and the typed `columns` from the splits of readable files.

    A file's fiscal year column takes precedence over the year in its name, and missing columns are null. Columns other
    than dates and amounts are cast to strings, with nested values serialized as JSON and invalid UTF-8 bytes escaped.
    """
    aliases = {YEAR: YEAR} | disambiguate_column_names(
        name for name in columns if name != YEAR
    )
    fields = {
        f"{transport_type}_{index}": (name, transport_type)
        for index, name in enumerate(aliases)
        for transport_type in _get_transport_types(name)
    }
    arrow_types = {
        field: _TRANSPORT_TYPES[transport_type]
        for field, (_, transport_type) in fields.items()
    }
    schema = from_arrow_schema(
        pa.schema({"file_name": pa.string(), "row_no": pa.int64()} | arrow_types)
    )
    transport_df = splits_df.mapInArrow(partial(_read_splits, fields=fields), schema)
    typed_columns = (
        _to_typed_column(index, name).alias(aliases[name])
        for index, name in enumerate(aliases)
    )
    return transport_df.select("file_name", "row_no", *typed_columns)


def _get_transport_types(name: str) -> tuple[str, ...]:
    """Return the transport types that can be used to pass a column to Spark."""
    if roles.DATE.fits(name):
        return "day", "text"
    return (
        ("exact", "floating", "text")
        if name == YEAR or roles.AMOUNT.fits(name)
        else ("text",)
    )


def _to_typed_column(index: int, name: str) -> Column:
    *values, text = (
        col(f"{transport_type}_{index}")
        for transport_type in _get_transport_types(name)
    )
    if name == YEAR:
        return coalesce(
            *(when(value % 1 == 0, value).try_cast("int") for value in values),
            text.try_cast("int"),
        )
    if roles.DATE.fits(name):
        return coalesce(
            when(year(values[0]).between(1, 9999), values[0]), parse_iso_date(text)
        )
    amounts = [value.try_cast(MONEY_TYPE.simpleString()) for value in values]
    return coalesce(*amounts, parse_amount(text)) if amounts else text


def _cast_to_transport_type(
    values: pa.Array, transport_types: Sequence[str]
) -> tuple[str, pa.Array]:
    """Return the first compatible transport type and the values cast to it.

    Timestamps in date columns are truncated to dates without time zone conversion.
    """
    if pa.types.is_dictionary(values.type):
        values = values.dictionary_decode()
    if pa.types.is_timestamp(values.type) and "day" in transport_types:
        values = values.cast(pa.timestamp(values.type.unit)).cast(
            pa.date32(), safe=False
        )
    dtype = values.type
    fits_decimal = (
        pa.types.is_decimal(dtype)
        and dtype.scale <= 12
        and dtype.precision - dtype.scale <= 26
    )
    is_compatible = {
        "day": pa.types.is_date(dtype),
        "exact": pa.types.is_integer(dtype) or fits_decimal,
        "floating": pa.types.is_floating(dtype),
    }
    transport_type = next(
        (candidate for candidate in transport_types if is_compatible.get(candidate)),
        "text",
    )
    return transport_type, (
        _cast_to_string(values)
        if transport_type == "text"
        else values.cast(_TRANSPORT_TYPES[transport_type])
    )


def _cast_to_string(values: pa.Array) -> pa.Array:
    def to_string(value: object) -> str:
        return (
            value.decode(errors="backslashreplace")
            if isinstance(value, bytes)
            else str(value)
        )

    try:
        return values.cast(pa.string())
    except pa.ArrowException:
        serialize = (
            partial(json.dumps, default=to_string, ensure_ascii=False)
            if pa.types.is_nested(values.type)
            else to_string
        )
        return pa.array(
            [
                None if value is None else serialize(value)
                for value in values.to_pylist()
            ],
            pa.string(),
        )


def _open(payload: Payload) -> pq.ParquetFile:
    return pq.ParquetFile(
        pa.BufferReader(payload)
        if isinstance(payload, bytes)
        else open_payload(payload)
    )


def _open_split(part: dict) -> tuple[pq.ParquetFile, range]:
    """Open a split's Parquet file and return it with the split's row group range."""
    file = _open(part[get_payload_column(part)])
    row_groups = range(file.num_row_groups)
    return file, (
        row_groups if part["row_group"] is None else row_groups[part["row_group"] :][:1]
    )


def _count_row_groups(batches: Batches) -> Batches:
    def count_groups(path: str) -> int:
        try:
            return max(_open(path).num_row_groups, 1)
        except _CORRUPT_FILE_ERRORS:
            return 1

    for batch in batches:
        yield batch.append_column(
            "groups", pa.array(map(count_groups, batch["path"].to_pylist()), pa.int32())
        )


def _validate_split(part: dict) -> dict:
    try:
        file, row_groups = _open_split(part)
        row_count = (
            sum(map(len, file.iter_batches(_BATCH_ROWS, row_groups, use_threads=False)))
            if row_groups
            else 0
        )
        nested_columns = [
            field.name for field in file.schema_arrow if pa.types.is_nested(field.type)
        ]
    except _CORRUPT_FILE_ERRORS:
        return {}
    incompatible_columns = [
        name for name in nested_columns if _get_transport_types(name) != ("text",)
    ]
    return dict(
        row_count=row_count,
        columns=file.schema_arrow.names,
        untypable=incompatible_columns,
    )


def _validate_splits(batches: Batches) -> Batches:
    for batch in batches:
        results = pa.RecordBatch.from_pylist(
            list(map(_validate_split, batch.to_pylist())), _VALIDATION_SCHEMA
        )
        yield results.add_column(0, "file_name", batch["file_name"]).add_column(
            1, "named_year", batch["named_year"]
        )


def _read_splits(batches: Batches, fields: dict[str, tuple[str, str]]) -> Batches:
    """Read splits, combining rows from small files into larger Arrow batches to amortize per-batch overhead."""
    transport_types = {name: _get_transport_types(name) for name, _ in fields.values()}
    buffer, row_count = [], 0
    for batch in batches:
        for part in batch.to_pylist():
            for split_batch in _read_split(part, fields, transport_types):
                buffer.append(split_batch)
                row_count += split_batch.num_rows
                if row_count >= _BATCH_ROWS:
                    yield pa.concat_batches(buffer)
                    buffer, row_count = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _read_split(
    part: dict,
    fields: dict[str, tuple[str, str]],
    transport_types: dict[str, tuple[str, ...]],
) -> Batches:
    file, row_groups = _open_split(part)
    next_row_no = 1 + sum(
        file.metadata.row_group(group).num_rows for group in range(row_groups.start)
    )
    for batch in (
        file.iter_batches(
            _BATCH_ROWS, row_groups, list(transport_types), use_threads=False
        )
        if row_groups
        else ()
    ):
        num_rows, cast_arrays = batch.num_rows, {}
        source_arrays = {YEAR: pa.repeat(part["named_year"], num_rows)} | dict(
            zip(batch.schema.names, batch.columns)
        )
        for name, values in source_arrays.items():
            transport_type, values = _cast_to_transport_type(
                values, transport_types.get(name, ())
            )
            cast_arrays[name, transport_type] = values
        lineage = {
            "file_name": pa.repeat(part["file_name"], num_rows),
            "row_no": np.arange(next_row_no, next_row_no + num_rows),
        }
        null_arrays = {
            transport_type: pa.nulls(num_rows, dtype)
            for transport_type, dtype in _TRANSPORT_TYPES.items()
        }
        yield pa.record_batch(
            lineage
            | {
                field: cast_arrays.get(key, null_arrays[key[1]])
                for field, key in fields.items()
            }
        )
        next_row_no += num_rows
