"""Tests for decoding individual files, especially large ones. The corrupt files are synthetic."""

import csv
import io
from contextlib import suppress

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from fundtrail.functions import roles
from fundtrail.session import temporary_settings
from fundtrail.sources import csv_blocks, extracts
from fundtrail.sources.archives import DownloadedFile, UnreadableFileError
from fundtrail.sources.payloads import StorageError
from fundtrail.sources.tables import read_table
from tests.builders import RAW_COLUMNS, csv_bytes, zip_bytes
from tests.compare import assert_same_rows, to_sorted_rows

CSV_FRAGMENTS = [*'a ,,""\n\n\\é\x00\N{BYTE ORDER MARK}', "\r\n", "NA", "end", ',"\n"']
ZIP_ARCHIVE = zip_bytes(
    {"a.csv": csv_bytes(["x", "y"], *[["some", "text"]] * 20), "b.csv": b"z\n1\n"}
)


def records_of(content: bytes) -> list[dict[str, str]]:
    tables = (
        pa.table(block.columns(block.header))
        for _, block in DownloadedFile(content).blocks()
    )
    records = (record for table in tables for record in table.to_pylist())
    return [
        {name: value for name, value in record.items() if value is not None}
        for record in records
    ]


def parse_csv_in_chunks(content: bytes) -> list[dict[str, str]]:
    return [
        record
        for chunk in DownloadedFile(content).pieces()
        for record in records_of(chunk.content)
    ]


def parse_whole_csv(text: str) -> list[dict[str, str]] | None:
    """Parse the full text with csv.reader. Return None for an unclosed quote or a record with too many fields."""
    *rows, last_row = csv.reader([*io.StringIO(text, newline=""), "\n"])
    header, *records = list(filter(None, rows)) or [[]]
    if last_row or any(len(record) > len(header) for record in records):
        return None
    record_dicts = (dict(reversed(list(zip(header, record)))) for record in records)
    return [
        {name: value for name, value in fields.items() if value not in ("", "NA")}
        for fields in record_dicts
    ]


def test_large_file_is_decoded_in_parallel_unless_last_line_is_malformed(spark):
    n_records = 200_000
    long_text = 'a "long",\r\ntext\\' * 300_000
    content = csv_bytes(
        ["n", "padding"], *([n, "x" * 300] for n in range(1, n_records)), [long_text]
    )
    file_rows = [(1, zip_bytes({"n.csv": content}))] * 2 + [
        (2, zip_bytes({"n.csv": content + b'"open'}))
    ]
    records_df = extracts.decode_records(
        spark.createDataFrame(file_rows, "file_id int, content binary"), {"n": "n"}
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_sizes = [
            count
            for _, count in records_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == n_records and max(partition_sizes) < n_records / 4
    assert to_sorted_rows(records_df.filter("n != string(record_no)")) == [
        (1, n_records, "n.csv", long_text)
    ]


def test_inspected_file_is_split_without_reparsing(monkeypatch):
    outline = DownloadedFile(ZIP_ARCHIVE).outline()
    chunks = list(DownloadedFile(ZIP_ARCHIVE).pieces())
    monkeypatch.delattr(DownloadedFile, "blocks")
    assert list(DownloadedFile(ZIP_ARCHIVE).pieces(outline)) == chunks


def test_missing_file_raises_storage_error(tmp_path):
    with pytest.raises(StorageError):
        DownloadedFile(f"file:{tmp_path}/absent.zip")


def test_splitting_files_into_chunks_preserves_records(
    spark, awkward_folder, monkeypatch
):
    files_df = read_table(spark, awkward_folder, "extract_files")
    fields = {name: name for name in RAW_COLUMNS} | {
        "program": roles.PROGRAM,
        "outlay": roles.OUTLAY,
    }
    unsplit_records = extracts.decode_records(files_df, fields).collect()
    monkeypatch.setattr(extracts, "MAX_UNCUT_BYTES", 0)
    monkeypatch.setattr(csv_blocks, "BLOCK_BYTES", 400)
    assert_same_rows(extracts.decode_records(files_df, fields), unsplit_records)


@settings(database=None, deadline=None, max_examples=2_000)
@given(
    header=st.sampled_from(["", "x\n", "x,y,z\n", '\n"x\ny",x,x,\r\n']),
    body=st.lists(st.sampled_from(CSV_FRAGMENTS), max_size=40),
    block_bytes=st.sampled_from([1, 7, 16, 1_000]),
    lines_tried=st.sampled_from([0, 1_000]),
    arrow_from=st.sampled_from([0, 1_000]),
)
def test_block_and_chunk_parsing_match_whole_file_parsing(
    header, body, block_bytes, lines_tried, arrow_from
):
    text = header + "".join(body)
    content = zip_bytes({"a.csv": text.encode("utf-8-sig")})
    expected = parse_whole_csv(text)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(csv_blocks, "BLOCK_BYTES", block_bytes)
        patch.setattr(csv_blocks, "LINES_TRIED_FOR_A_CLOSING_QUOTE", lines_tried)
        patch.setattr(csv_blocks, "MIN_ARROW_BYTES", arrow_from)
        if expected is None:
            pytest.raises(UnreadableFileError, records_of, content)
        else:
            assert records_of(content) == parse_csv_in_chunks(content) == expected


@settings(database=None, deadline=None, max_examples=500)
@given(st.integers(0, len(ZIP_ARCHIVE)), st.integers(0, 40), st.binary(max_size=8))
def test_corrupt_archive_raises_only_unreadable_file_error(
    offset, n_removed, inserted_bytes
):
    with suppress(UnreadableFileError):
        records_of(
            ZIP_ARCHIVE[:offset] + inserted_bytes + ZIP_ARCHIVE[offset + n_removed :]
        )
