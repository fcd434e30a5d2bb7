"""Test that streaming results match batch results, regardless of micro-batch boundaries or a failure after a write."""

from collections.abc import Callable
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from fundtrail.jobs.ingest import IngestFilter, ingest
from fundtrail.plans.catalog import cast_output_types, render_sql
from fundtrail.plans.settings import PROGRAMS
from fundtrail.schema import AWARD_ID, KINDS, TRANSACTIONS
from fundtrail.sources.extract_store import ExtractStore
from fundtrail.sources.tables import read_ledger, stream_table
from fundtrail.streaming.awards import award_table, track_awards
from fundtrail.streaming.expiration import read_expiration, track_expiration
from fundtrail.streaming.extracts import ingest_as_ready
from fundtrail.streaming.monthly import read_monthly_totals, track_monthly_totals
from fundtrail.streaming.runner import RunningStream
from tests.builders import (
    make_transaction,
    csv_bytes,
    append_table_file,
    make_extract_file,
    with_sequence_numbers,
    read_rows,
    request,
)
from tests.compare import assert_same_rows, connect_duckdb


@pytest.fixture
def run_with_a_stop(spark, awkward_folder, tmp_path: Path, monkeypatch):
    """Feed a table to a job in three shuffled batches. The second is written, fails to commit and is replayed."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError("stopped by the test")

        return original_foreach_batch(writer, process_then_fail)

    def run(table: str, start_stream: Callable[..., RunningStream]) -> str:
        rows = read_rows(awkward_folder, table)
        output_dir = str(tmp_path / "out")
        Random(0).shuffle(rows)

        def append_batch_and_run(batch_index: int) -> None:
            append_table_file(tmp_path / "in", table, rows[batch_index::3])
            start_stream(
                stream_table(spark, str(tmp_path / "in"), table), output_dir
            ).wait()

        append_batch_and_run(0)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
            append_batch_and_run(1)
        append_batch_and_run(2)
        return output_dir

    return run


def assert_equals_sql(actual_df, input_dir: str, query_name: str) -> None:
    expected = connect_duckdb(input_dir).sql(render_sql(query_name))
    assert_same_rows(
        cast_output_types(actual_df).select(*expected.columns), expected.fetchall()
    )


def test_monthly_totals(spark, awkward_folder, run_with_a_stop):
    original_conf = spark.conf.getAll
    output_dir = run_with_a_stop("award_transactions", track_monthly_totals)
    assert_equals_sql(
        read_monthly_totals(spark, output_dir), awkward_folder, "monthly_totals"
    )
    assert spark.conf.getAll == original_conf


def test_award_status(spark, awkward_folder, run_with_a_stop):
    original_conf = spark.conf.getAll
    output_dir = run_with_a_stop("award_transactions", track_awards)
    assert_equals_sql(
        award_table(spark, output_dir).read(), awkward_folder, "stream_award_status"
    )
    assert spark.conf.getAll == original_conf


def test_expiration_report(spark, awkward_folder, run_with_a_stop):
    ledger_df = read_ledger(spark, awkward_folder)
    output_dir = run_with_a_stop(
        "refetched_transactions",
        lambda stream_df, path: track_expiration(ledger_df, stream_df, path),
    )
    assert_equals_sql(
        read_expiration(spark, output_dir), awkward_folder, "stream_refresh_expiration"
    )


def test_extracts(spark, awkward_folder, run_with_a_stop, tmp_path):
    ingest_filter = IngestFilter(PROGRAMS)
    append_table_file(
        tmp_path / "in",
        "download_requests",
        read_rows(awkward_folder, "download_requests"),
    )
    output_dir = run_with_a_stop(
        "extract_files",
        lambda _, path: ingest_as_ready(spark, f"{tmp_path}/in", path, ingest_filter),
    )
    stream_store = ExtractStore(spark, output_dir)
    batch_store = ingest(spark, awkward_folder, str(tmp_path / "batch"), ingest_filter)
    for kind in KINDS:
        assert_same_rows(
            stream_store.read_as_delivered(kind), batch_store.read_as_delivered(kind)
        )


@pytest.mark.parametrize("n_files", [1, 2])
def test_early_arriving_file_is_deferred_until_request_completes(
    spark, tmp_path, n_files
):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    files = [
        make_extract_file(file_id, 1, csv_bytes([AWARD_ID], [f"award {file_id}"]))
        for file_id in range(n_files)
    ]
    append_table_file(input_dir, "download_requests", [])
    append_table_file(input_dir, "extract_files", files[:1])
    ingest_as_ready(spark, str(input_dir), output_dir, IngestFilter()).wait()
    append_table_file(input_dir, "download_requests", [request(1, 2024)])
    for file in files[1:]:
        append_table_file(input_dir, "extract_files", [file])
    for _ in range(2):
        ingest_as_ready(spark, str(input_dir), output_dir, IngestFilter()).wait()
    batch_df = ingest(
        spark, str(input_dir), str(tmp_path / "batch"), IngestFilter()
    ).read_as_delivered(TRANSACTIONS)
    assert batch_df.count() == n_files
    assert_same_rows(
        ExtractStore(spark, output_dir).read_as_delivered(TRANSACTIONS), batch_df
    )


@pytest.mark.parametrize("every", [None, "1 second"])
def test_buffered_upserts_are_flushed_to_award_table_when_stream_is_idle(
    spark, tmp_path, every
):
    def start_stream(trigger_interval: str | None) -> RunningStream:
        return track_awards(
            stream_table(spark, f"{tmp_path}/in", "award_transactions"),
            f"{tmp_path}/out",
            trigger_interval,
        )

    append_table_file(
        tmp_path / "in",
        "award_transactions",
        with_sequence_numbers(make_transaction(str(i), 2024, 1) for i in range(50)),
    )
    start_stream(None).wait()
    append_table_file(
        tmp_path / "in",
        "award_transactions",
        with_sequence_numbers([make_transaction("0", 2024, 100)], first=51),
    )
    stream = start_stream(every)
    stream.query.processAllAvailable()
    RunningStream(stream.query, lambda: (stream.settle(), stream.query.stop())).wait(
        idle_seconds=1
    )
    assert (
        spark.read.parquet(f"{tmp_path}/out/current")
        .groupBy()
        .sum("net_obligations")
        .first()[0]
        == 150
    )
