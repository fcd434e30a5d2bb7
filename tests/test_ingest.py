"""Tests for extract ingestion: partition overwrites, idempotency and crash recovery. Corrupt files are synthetic."""

import os
from datetime import date
from decimal import Decimal

import pytest

from fundtrail.jobs.ingest import IngestFilter, ingest, load_extracts
from fundtrail.jobs.load_log import explain_filter
from fundtrail.jobs.store_profile import profile_store
from fundtrail.schema import (
    AMOUNT,
    AWARD_ID,
    AWARDS,
    PROGRAM,
    SEQUENCE,
    TRANSACTIONS,
    YEAR,
)
from fundtrail.sources import landing
from fundtrail.sources.extract_store import ExtractStore, with_load_order
from fundtrail.sources.store import PartitionedTable
from tests.builders import (
    csv_bytes,
    list_data_files,
    make_extract_file,
    make_df,
    request,
    write_tables,
    zip_bytes,
)
from tests.compare import to_sorted_rows

TRACKED_SELECTION = IngestFilter(programs=["10.868"])
REQUESTS = [
    request(1, 2022),
    request(2, 2023),
    request(3, 2023),
    request(4, 2023, status="failed"),
    request(5, 2024),
]


def extract(*award_ids: str, program: str = "10.868") -> bytes:
    return csv_bytes(
        [AWARD_ID, PROGRAM], *([award_id, program] for award_id in award_ids)
    )


@pytest.fixture
def store(spark, tmp_path):
    return ExtractStore(spark, str(tmp_path / "store"))


def load(store, *files, selection=TRACKED_SELECTION):
    spark = store.spark
    load_extracts(
        make_df(spark, "extract_files", files),
        make_df(spark, "download_requests", REQUESTS),
        store,
        selection,
    )


def stored(store):
    return to_sorted_rows(
        store.spark.read.parquet(f"{store.folder}/{TRANSACTIONS}").select(
            YEAR, AWARD_ID
        )
    )


def test_only_newer_request_overwrites_year_partition(store, tmp_path):
    load(
        store,
        make_extract_file(1, 1, extract("a")),
        make_extract_file(2, 2, extract("old")),
    )
    fy2022_files = list_data_files(tmp_path / "store/transactions/fiscal_year=2022")
    load(
        store,
        make_extract_file(3, 3, extract("new")),
        make_extract_file(4, 4, extract("failed")),
    )
    load(store, make_extract_file(5, 2, extract("old and late")))
    assert stored(store) == [(2022, "a"), (2023, "new")]
    assert (
        fy2022_files
        and list_data_files(tmp_path / "store/transactions/fiscal_year=2022")
        == fy2022_files
    )


def test_empty_request_keeps_partition_but_fully_filtered_request_clears_it(store):
    load(store, make_extract_file(1, 2, extract("old")))
    load(store, make_extract_file(2, 3, extract()), make_extract_file(3, 3, b"\xff"))
    assert stored(store) == [(2023, "old")]
    load(store, make_extract_file(4, 3, extract("other", program="10.870")))
    assert stored(store) == []
    assert to_sorted_rows(
        store.contents().select("request_id", "files", "records_read", "rows_stored")
    ) == [(3, 3, 1, 0)]


def test_load_is_idempotent(store, tmp_path):
    files = [
        make_extract_file(1, 1, extract("a", "a")),
        make_extract_file(1, 1, extract("a", "a")),
    ]
    load(store, *files)
    files_before = list_data_files(tmp_path / "store/transactions")
    load(store, *files)
    assert list_data_files(tmp_path / "store/transactions") == files_before
    assert stored(store) == [(2022, "a"), (2022, "a")]


def test_recovers_from_partial_data_write_without_loss_or_duplication(
    store, monkeypatch
):
    first_batch = [
        make_extract_file(1, 1, extract("a")),
        make_extract_file(2, 2, extract("old")),
    ]
    second_batch = [
        make_extract_file(3, 1, extract("b", "c", "c")),
        make_extract_file(4, 3, extract("new")),
    ]
    load(store, *first_batch)
    original_append = PartitionedTable.append

    def append_partially_and_interrupt(table, df):
        original_append(table, df.filter("record_no = 2"))
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(PartitionedTable, "append", append_partially_and_interrupt)
        load(store, *first_batch, *second_batch)
    load(store, *first_batch, *second_batch)
    assert stored(store) == [
        (2022, "a"),
        (2022, "b"),
        (2022, "c"),
        (2022, "c"),
        (2023, "new"),
    ]


def test_recovers_from_partial_journal_write_without_loss_or_duplication(
    store, monkeypatch
):
    files = [
        make_extract_file(1, 1, extract("a")),
        make_extract_file(2, 1, extract("b")),
        make_extract_file(3, 2, extract("c")),
    ]
    original_replace = store.journal.replace
    with monkeypatch.context() as patch:
        patch.setattr(
            store.journal,
            "replace",
            lambda df, runs: original_replace(df.filter("file_id = 1"), runs),
        )
        load(store, *files)
    load(store, *files)
    assert stored(store) == [(2022, "a"), (2022, "b"), (2023, "c")]
    assert to_sorted_rows(store.journal.read().select("file_id", "run_no")) == [
        (1, 1),
        (2, 2),
        (3, 2),
    ]


def test_existing_store_rejects_different_program_filter(store):
    load(
        store,
        make_extract_file(1, 1, extract("a", program="x")),
        selection=IngestFilter(),
    )
    assert stored(store) == [(2022, "a")]
    with pytest.raises(ValueError, match="another folder"):
        load(store, make_extract_file(2, 1, extract("b")))


def test_ingest_filter_rejects_arguments_that_would_silently_match_nothing():
    with pytest.raises(TypeError, match="list of codes"):
        IngestFilter(programs="10.868")
    with pytest.raises(ValueError, match="Unknown kinds"):
        IngestFilter(kinds=["award"])


def test_all_source_columns_are_stored_and_typed(store):
    header = [
        "Award_ID_FAIN",
        AWARD_ID,
        "fiscal_year",
        "loan.value",
        "signed_date",
        "consolidated_flag",
    ]
    record = ["X", "a", "1999", "1e2", "01/05/2022", "Y"]
    members = {"1.csv": csv_bytes(header, record), "2.csv": csv_bytes([AMOUNT], ["$5"])}
    load(store, make_extract_file(7, 1, zip_bytes(members)))
    df = store.read_as_delivered(TRANSACTIONS).orderBy("record_no")
    source_columns = [
        "Award_ID_FAIN_2",
        AWARD_ID,
        "fiscal_year_2",
        "loan.value",
        "signed_date",
        "consolidated_flag",
        AMOUNT,
    ]
    assert df.columns == ["request_id", "file_id", "record_no", YEAR, *source_columns]
    assert list(map(tuple, df.collect())) == [
        (1, 7, 1, 2022, "X", "a", "1999", Decimal(100), date(2022, 1, 5), "Y", None),
        (1, 7, 2, 2022, *[None] * 7),
    ]


def test_ingest_filters_by_kind_and_year_and_logs_results(spark, tmp_path, caplog):
    archive = zip_bytes(
        {"1.csv": extract("a"), "2.csv": extract("b", program="10.8680")}
    )
    files = [
        make_extract_file(1, 1, archive),
        make_extract_file(2, 2, archive),
        make_extract_file(4, 6, archive),
    ]
    files += [make_extract_file(3, 5, archive[:-30])]
    folder = write_tables(
        tmp_path / "in",
        extract_files=files,
        download_requests=[*REQUESTS, request(6, 2022, AWARDS)],
    )
    with caplog.at_level("INFO", "fundtrail"):
        store = ingest(
            spark,
            folder,
            str(tmp_path / "store"),
            IngestFilter(["10.868"], [TRANSACTIONS], [2022, 2024]),
        )
    assert stored(store) == [(2022, "a")]
    assert store.years(AWARDS).partitions() == []
    assert (
        "FY2022 transactions processed from request 1: 2 records before the program filter, 1 after"
        in caplog.text
    )
    assert "FY2024 transactions failed" in caplog.text
    assert "unreadable file file3.zip" in caplog.text


def test_logs_total_unreadable_file_count(store, caplog):
    load(store, *(make_extract_file(file_id, 1, b"\xff") for file_id in range(25)))
    assert "FY2022 transactions: skipped 25 unreadable files" in caplog.text


def test_logs_diagnostics_for_empty_years_and_missing_program_column(store, caplog):
    header = [f"c{i}" for i in range(22)]
    files_without_program = [
        make_extract_file(file_id, 1, csv_bytes(header, ["x"], ["y"]))
        for file_id in (1, 2)
    ]
    load(
        store,
        *files_without_program,
        make_extract_file(3, 2, extract("a", program="10.870")),
    )
    assert (
        f"2 files that have no program column; their columns begin with {header[:20]}"
        in caplog.text
    )
    load(store, make_extract_file(4, 2, extract("b", "c", program="NA")))
    assert "FY2023 transactions: no record passed the program filter" in caplog.text
    assert "the commonest codes are 'nan' (2), '10.870' (1)" in caplog.text
    expected = [
        (2022, None, 1, 4, 4, 2, 4, None, None),
        (2023, "10.870", 2, 3, 0, 0, 0, 1, 2),
    ]
    assert to_sorted_rows(explain_filter(store, "10.").drop("kind")) == expected


def test_oversized_header_in_superseded_file_does_not_fail_load(store):
    wide_csv = csv_bytes([f"column_{i}" for i in range(25_000)], ["x"])
    load(
        store,
        make_extract_file(1, 2, wide_csv),
        make_extract_file(2, 3, extract("new")),
    )
    assert stored(store) == [(2023, "new")]


def test_streams_landing_file_larger_than_2_gib(spark, store, tmp_path):
    (tmp_path / "in").mkdir()
    # ZIP allows leading bytes, so pad the file with a sparse region that uses no disk space.
    with open(tmp_path / "in/a 100%_fy2022_transactions.zip", "wb") as file:
        file.seek(2**31)
        file.write(zip_bytes({"a.csv": extract("a", "b")}))
    files_df = landing.read_landed_files(spark, str(tmp_path / "in"))
    load_extracts(files_df, landing.infer_requests(files_df), store, TRACKED_SELECTION)
    assert stored(store) == [(2022, "a"), (2022, "b")]


def test_profile_store_infers_column_roles_per_year(store):
    header = [
        "Award ID",
        "RecipientName",
        "total_obligation",
        "candidate",
        "bad_date",
        "enddate",
    ]
    fy2022_csv = csv_bytes(
        header,
        ["a", "Mill", "5", "Y", "TBD", "2024-01-02"],
        ["a", "Farm", "7", "N", "", "01/01/2024"],
    )
    fy2023_csv = csv_bytes(
        ["award_amount", "state_code", YEAR], ["3", "IA", "1"], ["$9", "IA", "1"]
    )
    load(
        store, make_extract_file(1, 1, fy2022_csv), make_extract_file(2, 2, fy2023_csv)
    )
    assert to_sorted_rows(profile_store(store).drop("kind")) == [
        (
            2022,
            "profile",
            0,
            "enddate",
            12,
            2,
            7,
            1,
            date(2024, 1, 1),
            date(2024, 1, 2),
        ),
        (2022, "recipient", 1, "Farm", 7, *[None] * 5),
        (2022, "recipient", 2, "Mill", 5, *[None] * 5),
        (2023, "profile", 0, None, None, 2, 3, None, None, None),
        (2023, "state", 1, "IA", 3, *[None] * 5),
    ]


def test_loads_latest_landing_file_per_year_and_kind(spark, store, tmp_path):
    (tmp_path / "in").mkdir()
    filenames = [
        "z_fy2022_transactions.zip",
        "a_fy2022_transactions.csv",
        "a_fy2023_transactions.zip",
        "notes.txt",
    ]
    for filename, mtime in zip(
        filenames, [1_700_000_000, 1_700_000_001, 1_700_000_001, 1_700_000_002]
    ):
        (tmp_path / "in" / filename).write_bytes(extract(filename))
        os.utime(tmp_path / "in" / filename, (mtime, mtime))
    files_df = landing.read_landed_files(spark, str(tmp_path / "in"))
    load_extracts(files_df, landing.infer_requests(files_df), store, TRACKED_SELECTION)
    assert stored(store) == [(2022, filenames[1]), (2023, filenames[2])]


@pytest.mark.parametrize("file_ids", [(-3, 0, 8), (-(2**63), 5, 2**63 - 1)])
def test_load_order_follows_file_id_and_record_number(spark, file_ids):
    keys = [(file_id, record_no) for file_id in file_ids for record_no in (1, 2, 900)]
    ordered_df = with_load_order(
        spark.createDataFrame(keys[::-1], "file_id long, record_no long")
    ).orderBy(SEQUENCE)
    assert [(row.file_id, row.record_no) for row in ordered_df.collect()] == keys
    assert ordered_df.select(SEQUENCE).distinct().count() == len(keys)
