import os
from datetime import date, datetime
from decimal import Decimal
from itertools import permutations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from fundtrail.jobs import exports, refresh
from fundtrail.jobs.report import read_stored_years
from fundtrail.jobs.year_files import import_years, load_ledger
from fundtrail.operators.awards import rollup
from fundtrail.operators.status import aggregate_funded_awards
from fundtrail.schema import AMOUNT, AWARD_ID, LEDGER_SCHEMA, SEQUENCE, YEAR
from fundtrail.sources import csv_files, keyed, year_files
from fundtrail.sources.keyed import BufferedTable, KeyedTable
from fundtrail.sources.store import (
    DataNotLoadedError,
    PartitionedTable,
    open_year_store,
)
from tests.awkward import TEXTS
from tests.builders import (
    make_transaction,
    list_data_files,
    make_download,
    make_df,
    make_ledger_df,
    parquet_bytes,
    request,
)
from tests.compare import assert_same_rows, to_sorted_rows

LEDGER_ROWS = (
    make_transaction("A", 2022, 100, 10, "2022-01-01"),
    make_transaction("B", 2023, 50),
    make_transaction("C", 2023, 5),
)


@pytest.fixture
def ledger(spark):
    return make_ledger_df(spark, *LEDGER_ROWS)


@pytest.fixture
def store(spark, ledger, tmp_path):
    store = refresh.get_ledger_table(spark, str(tmp_path))
    refresh.seed_years(store, ledger)
    return store


def test_read_prunes_partitions_to_requested_years(store):
    selected_df = store.read([2019, 2023])
    assert to_sorted_rows(selected_df.select(AWARD_ID)) == [("B",), ("C",)]
    assert all("fiscal_year=2023" in path for path in selected_df.inputFiles())
    assert store.read([2019]).isEmpty()


def test_reading_missing_store_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(
        DataNotLoadedError, match=r"No fiscal_year out of \[2022\] is stored"
    ):
        open_year_store(spark, str(tmp_path), "awards").read([2022])


@pytest.mark.parametrize("order", list(permutations(range(3))))
def test_apply_downloads_handles_out_of_order_partial_and_duplicate_batches(
    spark, store, ledger, tmp_path, order
):
    batches = [
        make_download(1, 90, make_transaction("older", 2023, 1)),
        make_download(
            2, 1, make_transaction("newer", 2023, 1), make_transaction("added", 2024, 1)
        ),
        make_download(2, 3, make_transaction("newer", 2023, 1)),
    ]
    files_before = list_data_files(tmp_path / "transactions/fiscal_year=2022")
    for index in (*order, order[0]):
        refresh.apply_downloads(
            store, make_df(spark, "refetched_transactions", batches[index])
        )
    refresh.seed_years(store, ledger)
    assert to_sorted_rows(store.read().select(YEAR, AWARD_ID)) == [
        (2022, "A"),
        (2023, "newer"),
        (2023, "newer"),
        (2024, "added"),
    ]
    assert (
        files_before
        and list_data_files(tmp_path / "transactions/fiscal_year=2022") == files_before
    )


def test_append_does_not_commit_orphaned_task_output(spark, store, tmp_path):
    first_df, second_df = (
        make_df(
            spark,
            "refetched_transactions",
            make_download(1, n, make_transaction("new", 2023, 1)),
        )
        for n in (1, 2)
    )
    refresh.apply_downloads(store, first_df)
    # Simulate a killed application: a task finished writing its output, but the job never committed.
    second_df.write.partitionBy(YEAR).parquet(
        str(tmp_path / "transactions/_temporary/0/task_1_0001_m_000000")
    )
    refresh.apply_downloads(store, second_df)
    assert to_sorted_rows(store.read([2023]).select(SEQUENCE)) == [(1,), (2,)]


def test_sync_award_status_matches_full_rebuild_and_is_idempotent(
    spark, ledger, tmp_path
):
    table = refresh.get_status_table(spark, str(tmp_path))
    refresh.sync_award_status(table, ledger)
    corrected_df = make_ledger_df(
        spark,
        LEDGER_ROWS[0],
        make_transaction("B", 2024, 50),
        make_transaction("C", 2023, -5),
        make_transaction("D", 2023, 1),
    )
    changes_df = refresh.sync_award_status(table, corrected_df)
    expected = [
        ("A", "unchanged", 2022),
        ("B", "updated", 2023),
        ("C", "deleted", 2023),
        ("D", "inserted", None),
    ]
    assert (
        to_sorted_rows(changes_df.select(AWARD_ID, "change", "previous_fy")) == expected
    )
    assert_same_rows(
        table.read(),
        aggregate_funded_awards(corrected_df).select(*refresh.AWARD_STATUS.names),
    )
    files_before = list_data_files(tmp_path)
    assert to_sorted_rows(
        refresh.sync_award_status(table, corrected_df).select("change").distinct()
    ) == [("unchanged",)]
    assert list_data_files(tmp_path) == files_before


def test_merge_recovers_unchanged_rows_after_interrupted_partition_swap(
    spark, tmp_path
):
    schema = StructType.fromDDL("key string, value int")
    table = KeyedTable(spark, str(tmp_path), schema, "key", buckets=1)
    # Simulate an interrupted swap: the merged bucket is staged, but the table has neither the old nor the new bucket.
    for staging_id, value in (("of-an-earlier-stop", 0), ("last", 1)):
        staged_df = spark.createDataFrame([("kept", value), ("changed", 2)], schema)
        staged_df.write.parquet(
            str(tmp_path / f"current/.spark-staging-{staging_id}/bucket_of_1=0")
        )
    table.merge(spark.createDataFrame([("changed", 2)], schema))
    assert to_sorted_rows(table.read()) == [("changed", 2), ("kept", 1)]
    table.merge(
        spark.createDataFrame([("kept", None), ("changed", None)], schema),
        is_deletion="value IS NULL",
    )
    assert table.read().isEmpty()
    with pytest.raises(ValueError, match="partitioned by bucket_of_1"):
        KeyedTable(spark, str(tmp_path), schema, "key", buckets=2)


def test_spark_staging_directory_matches_recovery_prefix(spark, tmp_path):
    path = str(tmp_path / "table")

    def list_directory_during_write(batches):
        for batch in batches:
            yield pa.record_batch(
                {"seen": [" ".join(os.listdir(path))], "part": batch["id"]}
            )

    df = spark.range(1).mapInArrow(
        list_directory_during_write, "seen string, part long"
    )
    PartitionedTable(spark, path, "part").replace(df)
    assert spark.read.parquet(path).first().seen.startswith(keyed._STAGING_PREFIX)


def test_small_upserts_are_visible_immediately_and_compacted_only_at_threshold(
    spark, tmp_path
):
    schema = StructType.fromDDL("key int, value string")
    table = BufferedTable(spark, str(tmp_path), schema, "key")
    expected = {}
    rewrites = []
    for changes in (
        dict.fromkeys(range(15), "first"),
        {1: "a", 99: "new"},
        {},
        {1: None},
        {2: "b"},
        {1: "c"},
    ):
        files_before = list_data_files(tmp_path / "current")
        table.upsert(spark.createDataFrame(list(changes.items()), schema))
        expected |= changes
        assert dict(table.read().collect()) == expected
        rewrites.append(list_data_files(tmp_path / "current") != files_before)
    assert rewrites == [True, False, False, False, True, False]


def test_load_ledger_unions_files_by_column_name_and_writes_inventory(
    spark, tmp_path, caplog
):
    contents = {
        "x_fy2022_awards.parquet": parquet_bytes({AMOUNT: [1, 2]}),
        "x_fy2023_awards.parquet": parquet_bytes(
            {"Row_No": [7], AMOUNT: [0.5], YEAR: [2030.0], "tags": [["a"]]}
        ),
        # Simulate corruption: this file is not valid Parquet.
        "y_fy2023_awards.parquet": b"PAR1",
    }
    files_df = make_df(
        spark,
        "year_files",
        [dict(file_name=name, content=content) for name, content in contents.items()],
    )
    with caplog.at_level("INFO", "fundtrail"):
        ledger_df = load_ledger(files_df, inventory_path=str(tmp_path / "inventory"))
    assert ledger_df.columns == [
        "file_name",
        "row_no",
        YEAR,
        AMOUNT,
        "Row_No_2",
        "tags",
    ]
    assert to_sorted_rows(ledger_df.select(YEAR, AMOUNT, "Row_No_2")) == [
        (2022, 1, None),
        (2022, 2, None),
        (2030, 0.5, "7"),
    ]
    inventory_df = spark.read.json(str(tmp_path / "inventory")).select(
        "file_name", "row_count"
    )
    assert [row_count for _, row_count in to_sorted_rows(inventory_df)] == [2, 1, None]
    assert (
        "FY2022: 2 rows in 1 files" in caplog.text
        and "FY2023: skipped 1 unreadable" in caplog.text
    )


def test_load_ledger_handles_unusual_column_types_and_preserves_cent_precision(
    spark, caplog
):
    columns = {
        "single_amount": pa.array([1234567.875, float("inf")], pa.float32()),
        "whole_amount": [2**53 + 1, 2**62],
        "fine_amount": pa.array([Decimal("-0.005"), None], pa.decimal128(38, 30)),
        "raw": [b"a\xff", None],
        "tags": [[{"name": "é"}], []],
        "listed_amount": [[1], None],
    }
    files_df = make_df(
        spark,
        "year_files",
        [dict(file_name="x_fy2022_awards.parquet", content=parquet_bytes(columns))],
    )
    assert list(
        map(tuple, load_ledger(files_df).orderBy("row_no").select(*columns).collect())
    ) == [
        (
            Decimal("1234567.88"),
            2**53 + 1,
            Decimal("-0.01"),
            "a\\xff",
            '[{"name": "é"}]',
            None,
        ),
        (None, None, None, None, "[]", None),
    ]
    assert "1 files have nested values in a date or amount column" in caplog.text
    assert to_sorted_rows(
        load_ledger(files_df, columns=[AWARD_ID]).drop("file_name")
    ) == [(1, 2022, None), (2, 2022, None)]


def test_import_years_preserves_file_and_row_order(spark, tmp_path):
    (tmp_path / "in").mkdir()
    timestamps_ns = pa.array([datetime(2022, 3, 1, 23, 59)], pa.timestamp("ns"))
    (tmp_path / "in/b_fy2022_awards.parquet").write_bytes(
        parquet_bytes({AMOUNT: [40_000], "due_date": timestamps_ns})
    )
    pq.write_table(
        pa.table({AMOUNT: range(40_000)}),
        tmp_path / "in/a %20_fy2022_awards.parquet",
        17_000,
    )
    # Simulate corruption in the last row group while leaving the footer valid.
    corrupt_path = tmp_path / "in/c_fy2022_awards.parquet"
    pq.write_table(pa.table({AMOUNT: [1, 2]}), corrupt_path, row_group_size=1)
    content = corrupt_path.read_bytes()
    offset = (
        pq.read_metadata(corrupt_path).row_group(1).column(0).dictionary_page_offset
    )
    corrupt_path.write_bytes(content[:offset] + b"\xff" * 20 + content[offset + 20 :])
    import_years(
        year_files.list_parquet_files(spark, str(tmp_path / "in")), str(tmp_path)
    )
    rows = (
        read_stored_years(spark, str(tmp_path / "awards")).orderBy(SEQUENCE).collect()
    )
    assert [row[AMOUNT] for row in rows] == list(range(40_001))
    assert rows[-1].due_date == date(2022, 3, 1)


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        *TEXTS,
        '"',
        '""',
        "\\",
        '\\"',
        "\r",
        "\n",
        "#hash",
        "\t",
        ",",
        "null",
        "long " * 5_000,
    ]
    df = spark.createDataFrame(
        [(a, b) for a in texts for b in texts], "a string, b string"
    )
    csv_files.write_csv(df, str(tmp_path / "csv"))
    assert_same_rows(csv_files.read_csv(spark, str(tmp_path / "csv"), df.schema), df)


def test_single_column_csv_writes_null_as_empty_field(spark, tmp_path):
    df = spark.createDataFrame([("a",), (None,), ("",)], "name string").coalesce(1)
    csv_files.write_csv(df, str(tmp_path / "csv"))
    (file,) = (tmp_path / "csv").glob("*.csv")
    assert file.read_text().splitlines()[1:] == ["a,", ",", '"",']
    assert_same_rows(csv_files.read_csv(spark, str(tmp_path / "csv"), df.schema), df)


def test_export_listing_selects_requested_columns(ledger, tmp_path):
    listing_df = exports.export_listing(
        rollup(ledger), str(tmp_path), ["unspent", AWARD_ID]
    )
    assert to_sorted_rows(listing_df) == [("$5", "C"), ("$50", "B"), ("$90", "A")]
    assert (
        to_sorted_rows(
            exports.export_listing(
                rollup(ledger), f"{tmp_path}/other", ["recipient_name"]
            )
        )
        == [(None,)] * 3
    )
    with pytest.raises(AnalysisException, match="already exists"):
        exports.export_listing(rollup(ledger), str(tmp_path))
    with pytest.raises(ValueError, match="Unknown listing columns"):
        exports.export_listing(rollup(ledger), str(tmp_path), ["colour"])


def test_csv_export_partitions_by_request_and_defaults_to_all_columns(
    spark, ledger, tmp_path
):
    requests = [
        request(1, 2022),
        request(2, 2023, start_date=date(2020, 1, 1)),
        request(3, 2022, "awards"),
    ]
    exported_df = exports.export_requested(
        ledger, make_df(spark, "download_requests", requests), str(tmp_path)
    )
    assert to_sorted_rows(exported_df.select("request_id", AWARD_ID)) == [
        (1, "A"),
        (2, "A"),
    ]
    (file,) = (tmp_path / "extracts/request_id=2").glob("*.csv")
    assert file.read_text().splitlines()[0] == ",".join(LEDGER_SCHEMA.names)
