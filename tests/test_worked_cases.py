"""Test the named queries against small synthetic datasets with hand-calculated expected results."""

from datetime import date
from decimal import Decimal

import pytest

from fundtrail.plans.catalog import discover_queries
from fundtrail.schema import AWARD_ID, YEAR
from tests.builders import (
    make_transaction,
    make_download,
    with_sequence_numbers,
    write_tables,
)
from tests.compare import assert_same_rows


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name: str, *ledger: dict, **tables: list[dict]):
        return discover_queries()[query_name](
            spark,
            write_tables(
                tmp_path, award_transactions=with_sequence_numbers(ledger), **tables
            ),
        )

    return run_query


def test_deobligations_by_award_age(run):
    ledger = [
        make_transaction("A", 2021, -5),
        make_transaction("A", 2022, 100),
        make_transaction("A", 2024, -25),
        make_transaction("B", 2022, 100),
    ]
    ledger += [
        make_transaction("B", 2024, -10),
        make_transaction("B", 2024, -10),
        make_transaction("unfunded", 2022, -7),
        make_transaction(None, 2022, 9),
    ]
    expected = [
        (2022, -1, 0.0, -5.0, 1, 0.0),
        (2022, 0, 200.0, 0.0, 0, 2.5),
        (2022, 2, 0.0, -45.0, 2, 25.0),
    ]
    assert_same_rows(run("deobligations_by_award_age", *ledger), expected)


def test_liquidation_window_balances(run):
    end_dates = {
        "A": "2020-12-31",
        "B": "2021-01-01",
        "C": "2025-12-31",
        "D": "2026-01-01",
        "E": None,
    }
    ledger = [
        make_transaction(award_id, 2021, 100, 40, end=end_date)
        for award_id, end_date in end_dates.items()
    ]
    ledger += [
        make_transaction("overspent", 2021, 100, 900, end="2021-01-01"),
        make_transaction("unpaid", 2021, 5, end="2021-06-01"),
    ]
    assert_same_rows(
        run("liquidation_window_balances", *ledger),
        [
            (2021, 2025, "lapsed", 1, 60.0),
            (2021, 2026, "liquidating", 2, 65.0),
            (2021, 2030, "liquidating", 1, 60.0),
            (2021, 2031, "active", 1, 60.0),
            (2021, None, "no_end_date", 1, 60.0),
        ],
    )


def test_end_date_extensions(run):
    # The first row loaded sorts last in file order because it has a later fiscal year.
    ledger = [
        make_transaction("A", 2023, 0, 30, end="2024-01-11"),
        make_transaction("A", 2022, 100, end="2024-01-01"),
    ]
    ledger += [
        make_transaction("B", 2022, 10, end="2024-01-01"),
        make_transaction("B", 2022, 0, 50, end="2024-01-06"),
    ]
    ledger += [
        make_transaction("C", 2022, 1, end="2024-01-02"),
        make_transaction("C", 2022, 0, end="2024-01-01"),
        make_transaction("D", 2022, 1),
    ]
    ledger += [
        make_transaction("B", 2023, 0),
        make_transaction("E", 2023, 1, end="2024-01-01"),
    ]
    assert_same_rows(
        run("end_date_extensions", *ledger),
        [(2022, 3, 2, 1, 7.5, 30.0), (2023, 1, 0, 0, None, 0.0)],
    )


def test_expiring_awards_watchlist(run):
    ledger = [
        make_transaction(
            f"A{i:02}", 2022, 50, end="2026-12-31", name="Tied", state="IA"
        )
        for i in range(11)
    ]
    ledger += [
        make_transaction("Z", 2022, 100, 10, end="2025-01-01", name="Old", state="MN")
    ]
    ledger += [
        make_transaction("Z", 2023, 0, end="2026-01-01", name="New", state="IA"),
        make_transaction("Z", 2024, 0),
    ]
    ledger += [
        make_transaction("paid", 2022, 5, 5, end="2026-06-01", state="NE"),
        make_transaction("stateless", 2022, 5, end="2026-06-01"),
    ]
    ledger += [make_transaction("later", 2022, 500, end="2027-01-01", state="IA")]
    tied_rows = [
        ("IA", i + 2, f"A{i:02}", "Tied", date(2026, 12, 31), 50.0) for i in range(9)
    ]
    assert_same_rows(
        run("expiring_awards_watchlist", *ledger),
        [("IA", 1, "Z", "New", date(2026, 1, 1), 90.0), *tied_rows],
    )


def test_outlays_between_downloads(run):
    ledger = [
        make_transaction("A", 2024, 1, 10),
        make_transaction("A", 2024, 1, 20),
        make_transaction("same", 2024, 1, 5),
        make_transaction("A", 2023, 1, 99),
    ]
    refetched_rows = make_download(
        9, 1, make_transaction("A", 2024, 1, 15), make_transaction("new", 2024, 1, 8)
    )
    refetched_rows += make_download(
        2,
        5,
        make_transaction("A", 2024, 1),
        make_transaction("same", 2024, 1, 5),
        make_transaction("new", 2024, 1, 3),
    )
    result_df = run(
        "outlays_between_downloads", *ledger, refetched_transactions=refetched_rows
    )
    assert_same_rows(
        result_df,
        [(2024, "A", 2, 0, 20.0, 15.0, -5.0), (2024, "new", 2, 1, 3.0, 8.0, 5.0)],
    )


def test_refetch_changes(run):
    ledger = [
        make_transaction("A", 2024, 10),
        make_transaction("A", 2024, 10),
        make_transaction("B", 2024, 7),
        make_transaction(None, 2024, None),
    ]
    ledger += [make_transaction("untouched", 2023, 1)]
    refetched_rows = make_download(
        9, 1, make_transaction("A", 2024, 10, 999), make_transaction("B", 2024, 8)
    ) + make_download(2, 5, make_transaction("older", 2024, 1))
    assert_same_rows(
        run("refetch_changes", *ledger, refetched_transactions=refetched_rows),
        [
            (2024, "A", None, 10.0, 2, 1, -10.0),
            (2024, "B", None, 7.0, 1, 0, -7.0),
            (2024, "B", None, 8.0, 0, 1, 8.0),
            (2024, None, None, None, 1, 0, 0.0),
        ],
    )


def test_reconcile_summaries_with_ledger(run):
    def make_summary(award_id: str | None, year: int, **totals: int) -> dict:
        return {AWARD_ID: award_id, YEAR: year} | {
            name: Decimal(value) for name, value in totals.items()
        }

    ledger = [
        make_transaction("A", 2022, 60),
        make_transaction("A", 2023, 40),
        make_transaction("B", 2022, 5),
        make_transaction("C", 2022, None),
    ]
    summaries = [
        make_summary("A", 2022, award_amount=900),
        make_summary("A", 2024),
        make_summary("C", 2022),
    ]
    summaries += [
        make_summary("A", 2023, total_obligated_amount=value, award_amount=500)
        for value in (70, 100)
    ]
    summaries += [
        make_summary(award_id, 2022, award_amount=8) for award_id in ("B", "E", None)
    ]
    assert_same_rows(
        run(
            "reconcile_summaries_with_ledger",
            *ledger,
            make_transaction("D", 2022, 1),
            award_summaries=summaries,
        ),
        [
            ("A", 100.0, 100.0, 0.0, "match"),
            ("B", 5.0, 8.0, 3.0, "differs"),
            ("C", 0.0, None, None, "no_summary_total"),
            ("D", 1.0, None, None, "ledger_only"),
            ("E", None, 8.0, None, "summary_only"),
        ],
    )


def test_cohort_coverage_bridge(run):
    ledger = [
        make_transaction("A", 2022, -3),
        make_transaction("A", 2023, 10),
        make_transaction("A", 2023, 0, end="2030-01-01"),
    ]
    ledger += [
        make_transaction(None, 2022, 4),
        make_transaction("early", 2022, -1, end="2030-01-01"),
        make_transaction("endless", 2022, 6),
    ]
    assert_same_rows(
        run("cohort_coverage_bridge", *ledger),
        [
            (2022, "covered", 1, 1, -3.0),
            (2023, "covered", 2, 1, 10.0),
            (2022, "no_award_id", 1, 0, 4.0),
            (2022, "not_funded_in_data", 1, 1, -1.0),
            (2022, "no_end_date", 1, 1, 6.0),
        ],
    )


def test_recipient_spelling_variants(run):
    names = [
        "Hill Farm",
        "HILL-FARM",
        "Hill Farms",
        "Hall Farms",
        "Hill Fram",
        "Hill Farm",
        "...",
        "!",
    ]
    ledger = [make_transaction("A", 2022, 1, name=name, state="IA") for name in names]
    ledger += [
        make_transaction("A", 2022, 1, name=name, state="MN")
        for name in ("Hill Farm", "Café", "Cafe")
    ]
    assert_same_rows(
        run("recipient_spelling_variants", *ledger),
        [
            ("IA", "HILL-FARM", "Hill Farm", 0),
            ("IA", "HILL-FARM", "Hill Farms", 1),
            ("IA", "Hill Farm", "Hill Farms", 1),
            ("IA", "Hall Farms", "Hill Farms", 1),
            ("MN", "Cafe", "Café", 1),
        ],
    )


def test_spelling_variants_in_long_names_with_repeated_characters(run):
    names = ["A" * 3000, "A" * 3001, f"{'A' * 1000}B{'A' * 1999}"]
    pairs_df = run(
        "recipient_spelling_variants",
        *(make_transaction("A", 2022, 1, name=name, state="IA") for name in names),
    )
    assert_same_rows(pairs_df, [("IA", names[0], variant, 1) for variant in names[1:]])


def test_explorer_facets(run):
    ledger = [
        make_transaction("A", 2022, 1, day="2022-01-01", state="MN"),
        make_transaction("A", 2021, 1, day="2022-06-01", state="IA"),
    ]
    ledger += [
        make_transaction(award_id, 2022, 1, state=state)
        for award_id, state in zip("BCDE", (None, "", "null", "oh"))
    ]
    state_facets = [
        ("state", position, value)
        for position, value in enumerate(["", "IA", "null", None, "oh"], 1)
    ]
    assert_same_rows(
        run("explorer_facets", *ledger),
        [*state_facets, ("fiscal_year", 1, "2021"), ("fiscal_year", 2, "2022")],
    )


def test_duplicate_detection_compares_columns_omitted_from_output(run):
    name_state_pairs = [
        ("a,1:b", None),
        ("a", "b"),
        (None, ""),
        ("", None),
        (None, None),
        (None, None),
        (None, None),
    ]
    ledger = [
        make_transaction("A", 2022, 4, name=name, state=state)
        for name, state in name_state_pairs
    ]
    assert_same_rows(
        run("repeated_transactions", *ledger), [(5, 2022, "A", None, 4.0, 3, 8.0)]
    )


def test_approx_unique_awards_returns_grand_total_row_when_all_states_are_null(run):
    assert_same_rows(
        run("approx_unique_awards", make_transaction("A", 2022, 1)),
        [(None, None, 0, 0, 0)],
    )


def test_cohort_money_flows(run):
    snapshot_rows = make_download(
        1,
        1,
        make_transaction("A", 2022, 100, 10),
        make_transaction("absent", 2022, 50),
        make_transaction("moved", 2022, 7),
    )
    snapshot_rows += make_download(
        2,
        10,
        make_transaction("A", 2022, 100, 40),
        make_transaction("A", 2023, -20),
        make_transaction("moved", 2023, 7, 1),
    )
    snapshot_rows += make_download(
        3,
        20,
        make_transaction("A", 2022, 80, 35),
        make_transaction("absent", 2022, 50, 60),
    )
    assert_same_rows(
        run("cohort_money_flows", ledger_downloads=snapshot_rows),
        [
            (1, 2022, 0.0, 157.0, 0.0, 10.0, 0.0, 0.0, 147.0),
            (2, 2022, 147.0, 0.0, 20.0, 30.0, 0.0, 57.0, 40.0),
            (2, 2023, 0.0, 7.0, 0.0, 1.0, 0.0, 0.0, 6.0),
            (3, 2022, 40.0, 50.0, 0.0, 60.0, 5.0, 0.0, 35.0),
            (3, 2023, 6.0, 0.0, 0.0, 0.0, 0.0, 6.0, 0.0),
        ],
    )


def test_time_to_full_payout(run):
    def make_award(award_id: str, funding_date: str, outlay: int | None) -> dict:
        return make_transaction(
            award_id, 2022, 10, outlay, funding_date, cfda_number="p"
        )

    snapshot_rows = make_download(
        1, 1, make_award("quick", "2024-11-02", 10), make_award("open", "2024-11-02", 1)
    )
    snapshot_rows += make_download(
        2, 10, make_award("quick", "2024-11-02", 9), make_award("open", "2024-11-02", 2)
    )
    snapshot_rows += make_download(
        2,
        20,
        make_award("slow", "2023-01-01", 11),
        make_award("stuck", "2023-01-01", 0),
    )
    snapshot_rows += make_download(2, 30, make_award("unreported", "2023-01-01", None))
    expected = [
        ("p", 0, 4, 1, 0, 0.25),
        ("p", 1, 3, 0, 1, 0.25),
        ("p", 2, 2, 1, 1, 0.625),
    ]
    assert_same_rows(
        run("time_to_full_payout", ledger_downloads=snapshot_rows), expected
    )
