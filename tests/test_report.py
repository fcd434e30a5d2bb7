import json
from pathlib import Path

import pytest

from fundtrail.jobs import report
from fundtrail.jobs.dashboard import awards_from_report, run_dashboard
from fundtrail.operators.awards import rollup
from fundtrail.plans.catalog import discover_queries, cast_output_types
from fundtrail.plans.settings import AS_OF, PROGRAMS
from fundtrail.schema import ACTION_DATE, AMOUNT, OUTLAY
from fundtrail.sources.report_files import (
    SECTIONS,
    read_section,
    get_section_schema,
    write_overview,
    write_section,
)
from fundtrail.sources.store import DataNotLoadedError, open_year_store
from fundtrail.sources.tables import read_ledger
from tests.builders import make_transaction, list_data_files, make_ledger_df
from tests.compare import assert_same_rows

SECTION_QUERIES = {
    "summary": "spending_summary",
    "monthly_data": "monthly_totals",
    "state_data": "state_totals",
    "top_recipients": "top_recipients",
    "year_comparison": "year_comparison",
    "cyclical_data": "fiscal_year_to_date",
    "outlay_by_obligation_year": "cohort_outlays",
    "money_expiration": "money_expiration",
    "deobligation_analysis": "deobligations_by_year",
    "outlay_progression": "outlay_progression",
    "transactions": "transaction_details",
}


def parse_strict_json_records(section_dir: Path) -> list[dict]:
    lines = [
        line
        for file in sorted(section_dir.glob("*.json"))
        for line in file.read_bytes().splitlines()
    ]
    return [json.loads(line, parse_constant=pytest.fail) for line in lines]


@pytest.fixture(scope="module")
def written(spark, awkward_folder, tmp_path_factory) -> Path:
    report_dir = tmp_path_factory.mktemp("report")
    report.write_report(
        read_ledger(spark, awkward_folder), str(report_dir), AS_OF, source="Test ledger"
    )
    return report_dir


@pytest.mark.parametrize("section, query", SECTION_QUERIES.items())
def test_written_section_matches_query_result(
    spark, awkward_folder, written, section, query
):
    expected_df = discover_queries()[query](spark, awkward_folder)
    actual_df = cast_output_types(read_section(spark, str(written), section))
    assert actual_df.columns == expected_df.columns
    assert_same_rows(
        actual_df.selectExpr(
            *(f"cast({name} AS {dtype})" for name, dtype in expected_df.dtypes)
        ),
        expected_df,
    )


def test_writes_strict_json_with_explicit_nulls_in_row_order(written):
    for name in SECTIONS:
        assert {
            tuple(record) for record in parse_strict_json_records(written / name)
        } == {tuple(get_section_schema(name).names)}
    transactions = parse_strict_json_records(written / "transactions")
    assert [record["position"] for record in transactions] == list(
        range(1, len(transactions) + 1)
    )
    assert {"Infinity Solar", None} <= {
        record["recipient_name"] for record in transactions
    }
    months = [
        record["month"]
        for record in parse_strict_json_records(written / "monthly_data")
    ]
    assert months == sorted(months)


def test_metadata(written):
    (metadata,) = parse_strict_json_records(written / "metadata")
    assert metadata["fiscal_years"] == [2019, 2021, 2022, 2023, 2024, 2025]
    assert metadata["fiscal_years_string"].startswith("FY2019, FY2021, ")
    assert (metadata["obligation_column"], metadata["outlay_column"]) == (
        AMOUNT,
        OUTLAY,
    )
    assert metadata["source"] == "Test ledger" and metadata["generated_at"]


def test_overview_combines_all_sections_except_transactions(spark, written):
    write_overview(spark, str(written))
    sections = {
        name: parse_strict_json_records(written / name)
        for name in SECTIONS
        if name != "transactions"
    }
    single_record_sections = {
        name: sections[name][0] for name in ("summary", "metadata")
    }
    assert parse_strict_json_records(written / "overview") == [
        sections | single_record_sections
    ]


def test_awards_from_report_matches_ledger_rollup(spark, awkward_folder, written):
    assert_same_rows(
        awards_from_report(spark, str(written)),
        rollup(read_ledger(spark, awkward_folder)),
    )


def test_non_finite_numbers_are_written_as_null(spark, tmp_path):
    rows = [
        (month, "NaN", rate, None)
        for month, rate in enumerate(map(float, ["nan", "inf", "-inf", "1.5"]))
    ]
    section = "outlay_progression"
    write_section(
        spark.createDataFrame(rows, get_section_schema(section)), str(tmp_path), section
    )
    records = parse_strict_json_records(tmp_path / section)
    assert [(record["month"], record["avg_outlay_rate"]) for record in records] == [
        ("NaN", None)
    ] * 3 + [("NaN", 1.5)]


def test_rerun_overwrites_report_and_empties_sections_with_missing_columns(
    spark, tmp_path
):
    rows = [
        make_transaction("A", year, 5, 1, "2022-01-01", "2030-01-01", "Name", "IA")
        for year in (2022, 2023)
    ]
    ledger_df = make_ledger_df(spark, *rows)
    report.write_report(ledger_df, str(tmp_path), AS_OF)
    assert {
        name for name in SECTIONS if not parse_strict_json_records(tmp_path / name)
    } == {"deobligation_analysis"}
    report.write_report(
        ledger_df.filter("fiscal_year = 2022").drop(ACTION_DATE, OUTLAY),
        str(tmp_path),
        AS_OF,
    )
    record_counts = {
        row.section: row.record_count
        for row in report.control_totals(spark, str(tmp_path)).collect()
    }
    expected_nonzero_counts = dict.fromkeys(
        ["summary", "state_data", "top_recipients", "transactions", "metadata"], 1
    )
    assert record_counts == dict.fromkeys(SECTIONS, 0) | expected_nonzero_counts


@pytest.mark.parametrize("path", ["", "absent"])
def test_build_report_raises_when_store_has_no_partitions(spark, tmp_path, path):
    with pytest.raises(DataNotLoadedError, match="No fiscal year is stored"):
        report.build_report(
            spark, str(tmp_path / path), str(tmp_path / "report"), AS_OF
        )


def test_build_report_raises_and_keeps_existing_report_when_all_partitions_are_empty(
    spark, written, tmp_path
):
    open_year_store(spark, str(tmp_path), "transactions").replace(
        make_ledger_df(spark), [2024]
    )
    summary_before = parse_strict_json_records(written / "summary")
    with pytest.raises(DataNotLoadedError, match="No fiscal year has any row"):
        report.build_report(spark, str(tmp_path / "transactions"), str(written), AS_OF)
    assert parse_strict_json_records(
        written / "summary"
    ) == summary_before and parse_strict_json_records(written / "metadata")


def test_readers_reject_incomplete_report_after_section_failure(
    spark, tmp_path, monkeypatch
):
    ledger_df = make_ledger_df(spark, make_transaction("A", 2022, 5))
    report.write_report(ledger_df, str(tmp_path), AS_OF)
    monkeypatch.setattr(report.spending, "by_state", lambda _: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        report.write_report(ledger_df, str(tmp_path), AS_OF)
    for reader in (report.control_totals, write_overview, awards_from_report):
        with pytest.raises(DataNotLoadedError, match="no complete report"):
            reader(spark, str(tmp_path))


def test_read_stored_years_skips_missing_years_and_raises_if_none_exist(
    spark, awkward_folder
):
    path = f"{awkward_folder}/award_transactions.parquet"
    assert_same_rows(
        report.read_stored_years(spark, path, [2000, 2023])
        .select("fiscal_year")
        .distinct(),
        [(2023,)],
    )
    with pytest.raises(DataNotLoadedError, match=r"out of \[2000\]"):
        report.read_stored_years(spark, path, [2000])


def test_downstream_stages_can_rerun_without_source_data(spark, data_root, tmp_path):
    run_dashboard(
        spark,
        f"{data_root}/sf0.001",
        str(tmp_path),
        AS_OF,
        programs=PROGRAMS,
        stages=["store"],
    )
    store_files = list_data_files(tmp_path / "store")
    for stage in ("report", "awards"):
        run_dashboard(spark, "no input", str(tmp_path), AS_OF, stages=[stage])
    awards_df = spark.read.parquet(str(tmp_path / "award_table"))
    stored_row_count = spark.read.parquet(str(tmp_path / "store/transactions")).count()
    assert (
        awards_df.groupBy().sum("transaction_count").first()[0] == stored_row_count > 0
    )
    assert list_data_files(tmp_path / "store") == store_files
