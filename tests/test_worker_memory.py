"""Test that Python worker memory stays bounded regardless of the number of files per task. All files are synthetic."""

import tracemalloc
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, length, lit, size

from fundtrail.plans import extracts
from fundtrail.schema import AMOUNT, DESCRIPTION, PROGRAM
from fundtrail.sources import payloads
from fundtrail.sources.archives import DownloadedFile
from fundtrail.sources.extracts import decode_records, inspect_files
from tests.builders import (
    csv_bytes,
    make_extract_file,
    make_df,
    request,
    write_tables,
    zip_bytes,
)
from tests.compare import assert_same_rows

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BATCH_BYTES = 3 * 2**20


@pytest.fixture
def watched(spark, monkeypatch) -> Iterator[SparkSession]:
    """Yield the session with the Arrow batch size unset and `mapInArrow` patched to fail on oversized input or output batches."""
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def check_batch_sizes(batches):
        for batch in batches:
            if batch.nbytes > MAX_BATCH_BYTES:
                raise MemoryError(f"A batch has {batch.nbytes} bytes")
            yield batch

    def map_with_size_checks(df, func, schema):
        return original_map_in_arrow(
            df,
            lambda batches: check_batch_sizes(func(check_batch_sizes(batches))),
            schema,
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_with_size_checks)
    spark.conf.unset(BATCH_BYTES_CONFIG_KEY)
    yield spark
    spark.conf.unset(BATCH_BYTES_CONFIG_KEY)


def make_long_text_csv(program: str) -> bytes:
    """Build a CSV with ten records totaling about 100 kB."""
    return csv_bytes(
        [PROGRAM, AMOUNT, DESCRIPTION], *[[program, "1.50", "x" * 10_000]] * 10
    )


def test_profile_loaded_extracts_limits_batch_size_for_many_files(watched, tmp_path):
    files = [
        make_extract_file(file_id, 1, make_long_text_csv("10.868"))
        for file_id in range(400)
    ]
    input_dir = write_tables(
        tmp_path, extract_files=files + files[:50], download_requests=[request(1, 2023)]
    )
    profile_df = extracts.profile_loaded_extracts(watched, input_dir)
    assert profile_df.select("list_name", "row_count", "total").collect() == [
        ("profile", 4_000, 6_000.0)
    ]


def test_explain_load_filter_limits_batch_size_for_many_files_without_matches(
    watched, tmp_path
):
    files = [
        make_extract_file(
            file_id, 1, make_long_text_csv("10.001" if file_id % 4 else "10.002")
        )
        for file_id in range(400)
    ]
    input_dir = write_tables(
        tmp_path, extract_files=files + files[:50], download_requests=[request(1, 2023)]
    )
    result_df = extracts.explain_load_filter(watched, input_dir).orderBy("code_rank")
    actual = result_df.select(
        "program_code", "record_count", "records_read", "rows_stored"
    ).collect()
    assert actual == [("10.001", 3_000, 4_000, 0), ("10.002", 1_000, 4_000, 0)]


def test_explain_load_filter_limits_batch_size_for_large_files(watched, tmp_path):
    def make_large_csv(program: str) -> bytes:
        return csv_bytes([PROGRAM, DESCRIPTION], *[[program, "x" * 10_000]] * 800)

    files = [
        make_extract_file(1, 1, make_large_csv("10.868")),
        make_extract_file(2, 2, make_large_csv("10.001")),
    ]
    input_dir = write_tables(
        tmp_path,
        extract_files=files * 2,
        download_requests=[request(1, 2023), request(2, 2024)],
    )
    result_df = extracts.explain_load_filter(watched, input_dir).orderBy("request_id")
    actual = result_df.select(
        "program_code", "record_count", "records_read", "rows_stored"
    ).collect()
    assert actual == [(None, None, 800, 800), ("10.001", 800, 800, 0)]


def test_reassembles_chunks_without_loading_whole_file_into_memory(spark):
    content = csv_bytes(["text"], *[["x" * 1_000]] * 40_000)
    chunks = payloads.split_into_chunks(
        spark.createDataFrame([(1, content)], "file_id int, content binary")
    ).toArrow()
    tracemalloc.start()
    try:
        batches = payloads.reassemble_files(chunks.to_batches(3))
        (outline,) = [
            DownloadedFile(payload).outline()
            for _, completed_files in batches
            for payload in completed_files
        ]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        sum(split.records for split in outline.cuts) == 40_000
        and peak_bytes < len(content) / 4
    )


@pytest.mark.parametrize("chunk_bytes", [1, 4, 100])
def test_inspection_and_decoding_are_independent_of_chunk_and_batch_boundaries(
    watched, monkeypatch, chunk_bytes
):
    csv_content = csv_bytes(["x", "y"], *([i, 'é "a",\r\nb'] for i in range(30)))
    archive = zip_bytes(
        {"a.csv": csv_content, "notes.txt": b"other", "b.csv": b"y\n1\n"}
    )
    # Simulate corruption: a truncated archive, an archive with missing bytes and an unclosed CSV quote.
    corrupt_contents = [
        archive[:-30],
        archive[:50] + archive[60:],
        csv_content + b'"open',
    ]
    contents = [
        csv_content,
        b"",
        b"x\n1",
        b"x\n12",
        b"x\n123",
        archive,
        *corrupt_contents,
        b"x",
    ]
    files_df = watched.createDataFrame(
        list(enumerate(contents)) * 3, "file_id int, content binary"
    )

    def inspect_and_decode():
        return inspect_files(files_df, count_filled=True).drop(
            "problem"
        ), decode_records(files_df, {"x": "x", "y": "y"})

    baseline_results = [df.collect() for df in inspect_and_decode()]
    monkeypatch.setattr(payloads, "CHUNK_BYTES", chunk_bytes)
    watched.conf.set(BATCH_BYTES_CONFIG_KEY, "150")
    for df, expected in zip(inspect_and_decode(), baseline_results):
        assert_same_rows(df, expected)


def test_unreadable_temp_file_raises_storage_error_instead_of_reporting_corruption(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        payloads, "TemporaryFile", lambda: open(tmp_path / "write_only", "wb")
    )
    content = b"x\n" * payloads.CHUNK_BYTES
    chunks = payloads.split_into_chunks(
        spark.createDataFrame([(1, content)], "file_id int, content binary")
    ).toArrow()
    ((_, completed_files),) = payloads.reassemble_files(
        chunks.combine_chunks().to_batches()
    )
    with pytest.raises(payloads.StorageError):
        DownloadedFile(next(completed_files))


@pytest.mark.parametrize("packed", [False, True])
def test_decode_records_limits_batch_size_for_files_referenced_by_path(
    watched, tmp_path, packed
):
    path = tmp_path / "extract"
    path.write_bytes(
        zip_bytes({"a.csv": make_long_text_csv("10.868")})
        if packed
        else make_long_text_csv("10.868")
    )
    files_df = watched.range(0, 400, 1, 1).select(
        col("id").alias("file_id"), lit(f"file:{path}").alias("path")
    )
    records_df = decode_records(files_df, {"text": DESCRIPTION})
    totals_df = records_df.agg(
        count_distinct("file_id", "record_no"), F.sum(length("text"))
    )
    assert totals_df.first() == (4_000, 40_000_000)


def test_inspect_files_limits_batch_size_for_small_files_with_wide_headers(watched):
    content = zip_bytes(
        {"a.csv": csv_bytes([f"{'long_' * 20}{i}" for i in range(30)], ["1"])}
    )
    files_df = watched.range(0, 12_000, 1, 8).select(
        col("id").alias("file_id"), lit(content).alias("content")
    )
    assert inspect_files(files_df).agg(
        F.sum("records"), F.sum(size("columns"))
    ).first() == (12_000, 360_000)


def test_preserves_configured_arrow_batch_size(watched):
    watched.conf.set(BATCH_BYTES_CONFIG_KEY, "1000")
    files_df = make_df(
        watched,
        "extract_files",
        [make_extract_file(1, 1, make_long_text_csv("10.868"))] * 2,
    )
    assert decode_records(files_df, {"text": DESCRIPTION}).count() == 10
    assert watched.conf.get(BATCH_BYTES_CONFIG_KEY) == "1000"
