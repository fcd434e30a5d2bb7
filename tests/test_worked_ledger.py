"""Test null handling, ordering and sign rules using eleven synthetic transactions with hand-calculated results."""

from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql import DataFrame
from pytest import approx

from fundtrail.functions.money import is_deobligation, is_not_zero, is_obligation
from fundtrail.operators import (
    awards,
    cohorts,
    deobligations,
    pages,
    profiles,
    seasonality,
    spending,
    transactions,
)
from fundtrail.operators.status import (
    OutlayRule,
    award_status,
    aggregate_by_award,
    aggregate_funded_awards,
)
from fundtrail.operators.views import GRID_STYLE, View, build_sort_key
from fundtrail.plans.catalog import cast_output_types
from fundtrail.schema import AWARD_ID, COHORT, RECIPIENT, SEQUENCE, STATE, YEAR
from tests.builders import make_transaction, make_df, make_ledger_df

AS_OF = datetime(2025, 1, 1, 12)

ROWS = (
    make_transaction(
        "G1", 2022, 1000, 200, "2021-10-01", "2023-09-30", "Acme Farms", "IA"
    ),
    make_transaction(
        "G2", 2022, 500, None, "2022-09-30", "2026-03-31", "Infinity Solar", "MN"
    ),
    make_transaction(
        "G3", 2022, -300, 50, "2022-01-15", "2022-12-31", "Old Mill", "WI"
    ),
    make_transaction(
        "G4", 2022, 400, 600, "2022-01-20", "2024-03-31", "Acme Farms", "NE"
    ),
    make_transaction(
        "G1", 2023, -100, 700, "2022-10-15", "2024-09-30", "Acme Farms", "IA"
    ),
    make_transaction("G1", 2023, 0, 650, "2023-02-01", None, "Acme Farms LLC", "IA"),
    make_transaction("G5", 2023, 250, 0, "2022-11-01", "2025-01-01", "Zero Net", "VT"),
    make_transaction("G5", 2023, -250, 0, "2023-03-01", "2025-01-01", "Zero Net", "VT"),
    make_transaction("G6", 2023, 800, 100, None, None, "Hill Dairy", None),
    make_transaction(None, 2023, -40, None, "2023-03-05", None, None, "IA"),
    make_transaction(
        "G2", 2023, None, None, "2023-09-30", "2026-03-31", "Infinity Solar", "MN"
    ),
)


@pytest.fixture(scope="module")
def ledger(spark):
    return make_ledger_df(spark, *ROWS).repartition(5)


def collect_by_key(df: DataFrame, key_columns: str, value_columns: str) -> dict:
    """Collect a dict of `key_columns` to `value_columns` (both space-separated); single columns yield scalars, not tuples."""

    def get_values(row, column_names):
        values = tuple(row[name] for name in column_names.split())
        return values if len(values) > 1 else values[0]

    return {
        get_values(row, key_columns): get_values(row, value_columns)
        for row in cast_output_types(df).collect()
    }


def test_summary_counts_null_amounts_but_not_zeros(ledger):
    dates = (date(2021, 10, 1), date(2023, 9, 30))
    expected = (
        10,
        6,
        "2022, 2023",
        *dates,
        2950,
        -690,
        2260,
        2300,
        approx(101.77, abs=0.005),
    )
    assert tuple(spending.summary(ledger).first()) == expected


def test_sign_filters(ledger):
    assert [
        ledger.filter(predicate()).count()
        for predicate in (is_obligation, is_deobligation, is_not_zero)
    ] == [5, 4, 10]


def test_monthly_totals_group_null_dates_and_exclude_null_ids_from_count(ledger):
    totals_by_month = collect_by_key(
        spending.aggregate_by_month(ledger),
        "month",
        "net_obligations transaction_count",
    )
    assert (
        len(totals_by_month),
        totals_by_month["NaT"],
        totals_by_month["2023-03"],
    ) == (9, (800, 1), (-290, 1))


def test_excludes_states_with_zero_net_obligations(ledger):
    assert collect_by_key(spending.by_state(ledger), STATE, "net_obligations") == {
        "IA": 860,
        "MN": 500,
        "NE": 400,
        "WI": -300,
    }


def test_top_recipients_uses_first_state_per_recipient(ledger):
    columns = "recipient_name net_obligations state unique_awards outlays"
    top_recipients = collect_by_key(
        spending.top_recipients(ledger, 2), "position", columns
    )
    assert top_recipients == {
        1: ("Acme Farms", 1300, "IA", 2, 1500),
        2: ("Hill Dairy", 800, None, 1, 100),
    }


def test_year_comparison_requires_two_years(ledger):
    totals_by_year = collect_by_key(
        spending.year_comparison(ledger),
        YEAR,
        "unique_awards total_obligations total_outlays outlay_rate",
    )
    assert totals_by_year == {2022: (4, 1600, 850, 53.1), 2023: (4, 660, 1450, 219.7)}
    assert spending.year_comparison(ledger.filter("fiscal_year = 2022")).isEmpty()


def test_year_comparison_outlay_rate_with_negative_and_zero_net_obligations(ledger):
    rates = collect_by_key(
        spending.year_comparison(ledger.filter("award_id_fain IN ('G3', 'G5')")),
        YEAR,
        "outlay_rate",
    )
    assert rates == {2022: -16.7, 2023: None}


@pytest.mark.parametrize(
    "rule, outlay", [("last", 650), ("max", 700), ("oldest", 200), ("summed", 1550)]
)
def test_outlay_rules(ledger, rule, outlay):
    assert collect_by_key(
        aggregate_by_award(ledger, rule=rule), AWARD_ID, "outlays end_date"
    )["G1"] == (outlay, date(2024, 9, 30))


def test_last_outlay_falls_back_to_max_of_latest_year_without_sequence_column(ledger):
    assert (
        collect_by_key(aggregate_by_award(ledger.drop(SEQUENCE)), AWARD_ID, "outlays")[
            "G1"
        ]
        == 700
    )


def test_award_expires_after_start_of_end_date(ledger):
    statuses_at_noon = collect_by_key(award_status(ledger, AS_OF), AWARD_ID, "status")
    assert statuses_at_noon == {
        "G1": "expired",
        "G2": "active",
        "G4": "expired",
        "G5": "expired",
        "G6": None,
    }
    assert (
        collect_by_key(award_status(ledger, datetime(2025, 1, 1)), AWARD_ID, "status")[
            "G5"
        ]
        == "active"
    )


def test_cohort_outlays(ledger):
    result_df = cohorts.cohort_outlays(aggregate_funded_awards(ledger), AS_OF)
    total_columns = " ".join(
        f"{prefix}_awards {prefix}_obligations {prefix}_outlays"
        for prefix in ("total", "expired", "active")
    )
    assert collect_by_key(result_df, COHORT, total_columns) == {
        2022: (3, 1800, 1250, 2, 1300, 1250, 1, 500, 0),
        2023: (2, 800, 100, 1, 0, 0, 0, 0, 0),
    }
    percentages = collect_by_key(
        result_df,
        COHORT,
        "percent_outlayed percent_expired_unspent percent_active_unspent",
    )
    assert percentages == {
        2022: approx((69.44, 2.78, 27.78), abs=0.005),
        2023: (12.5, 0, 0),
    }


def test_unspent_amount_is_clamped_to_zero_after_aggregation(ledger):
    result_df = cohorts.money_expiration(
        aggregate_funded_awards(ledger, rule=OutlayRule.MAX)
    )
    unspent = collect_by_key(
        result_df, "obligation_fy expiration_year", "awards_count unspent_amount"
    )
    assert unspent == {
        (2022, 2024): (2, 0),
        (2022, 2026): (1, 500),
        (2023, 2025): (1, 0),
    }


def test_null_award_ids_count_as_one_deobligated_award(ledger):
    amount_columns = "total_deobligation_amount total_obligation_amount"
    count_columns = "deobligation_count awards_with_deobligations total_awards"
    totals_by_year = collect_by_key(
        deobligations.by_year(ledger), YEAR, f"{amount_columns} {count_columns}"
    )
    assert totals_by_year == {2022: (300, 1900, 1, 1, 4), 2023: (390, 1050, 3, 3, 5)}


def test_year_to_date_outlay_rates_and_monthly_averages(ledger):
    ytd_df = seasonality.compute_year_to_date(ledger)
    assert collect_by_key(ytd_df, "fiscal_year fiscal_month_name", "outlay_rate") == {
        **{(2022, "Oct"): 20.0, (2022, "Jan"): 77.3, (2022, "Sep"): 53.1},
        **{
            (2023, "Oct"): 0,
            (2023, "Nov"): 466.7,
            (2023, "Feb"): 900.0,
            (2023, "Mar"): 0,
            (2023, "Sep"): 0,
        },
    }
    progression = collect_by_key(
        seasonality.outlay_progression(ytd_df),
        "month",
        "avg_outlay_rate total_obligations",
    )
    assert (len(progression), progression["Oct"], progression["Sep"]) == (
        6,
        (10.0, 900),
        (26.55, 500),
    )


def test_rollup_uses_latest_name_and_oldest_outlay(ledger):
    awards_by_id = collect_by_key(
        awards.rollup(ledger), AWARD_ID, f"{RECIPIENT} unspent fiscal_years"
    )
    assert (len(awards_by_id), awards_by_id["G1"], awards_by_id[None]) == (
        7,
        ("Acme Farms LLC", 700, [2022, 2023]),
        (None, -40, [2023]),
    )


@pytest.mark.parametrize(
    "view, kept",
    [
        (View(spend_status="unspent"), {"G1", "G2", "G6"}),
        (View(spend_status="fullyspent", fiscal_years=[2023]), {"G5", None}),
        (View(search_text="ACME", states=["NE", "WI"]), {"G4"}),
        (View(search_text="farms acme"), set()),
        (View(page_style=GRID_STYLE, search_text="farms acme"), {"G1", "G4"}),
        (View(page_style=GRID_STYLE, search_text='-$200 "acme farms" 150.0%'), {"G4"}),
    ],
)
def test_views_filter_at_award_level(ledger, view, kept):
    assert {
        row[AWARD_ID] for row in view.filter(awards.rollup(ledger)).collect()
    } == kept


def test_paginates_sorted_awards(ledger):
    views = [
        View(view_id=page_number, page_number=page_number, page_size=3)
        for page_number in range(1, 5)
    ]
    paged_ids = collect_by_key(
        pages.pages(awards.rollup(ledger), views), "view_id position", AWARD_ID
    )
    assert paged_ids == {
        (1, 1): "G1",
        (1, 2): "G6",
        (1, 3): "G2",
        (2, 4): "G5",
        (2, 5): None,
        (2, 6): "G4",
        (3, 7): "G3",
    }


@pytest.mark.parametrize(
    "column, descending", [(STATE, False), (RECIPIENT, True), ("outlay_rate", False)]
)
def test_unlimited_page_size_returns_all_rows_sorted(ledger, column, descending):
    view = View(
        0, GRID_STYLE, sort_column=column, sort_descending=descending, page_size=-1
    )
    awards_df = awards.rollup(ledger)
    paged_df = (
        pages.pages(awards_df, [view]).orderBy("position").select(*awards_df.columns)
    )
    sort_key = build_sort_key(column).desc() if descending else build_sort_key(column)
    assert (
        paged_df.collect()
        == awards_df.orderBy(sort_key, awards_df[AWARD_ID].asc_nulls_last()).collect()
    )


def test_pagination_results_are_independent_of_strategy_and_pass_count(
    ledger, monkeypatch
):
    view_params = product(
        (STATE, "unspent"), (True, False), ((1, 3), (3, 3), (4, 3), (0, 3), (-1, -3))
    )
    views = [
        View(
            view_id,
            sort_column=column,
            sort_descending=descending,
            page_number=page_number,
            page_size=page_size,
        )
        for view_id, (column, descending, (page_number, page_size)) in enumerate(
            view_params
        )
    ]
    baseline_rows = pages.pages(awards.rollup(ledger), views).collect()
    monkeypatch.setattr(pages, "MAX_EARLY_POSITION", -1)
    monkeypatch.setattr(pages, "VIEWS_PER_PASS", 7)
    assert len(baseline_rows) == 16 and sorted(
        pages.pages(awards.rollup(ledger), iter(views)).collect()
    ) == sorted(baseline_rows)


def test_iter_saved_views_has_no_row_limit(spark):
    views_df = make_df(
        spark, "explorer_views", [{"view_id": view_id} for view_id in range(25_000)]
    )
    assert sorted(view.view_id for view in pages.iter_saved_views(views_df)) == list(
        range(25_000)
    )


def test_select_extract_date_range_is_inclusive(ledger):
    selected_df = transactions.select_extract(
        ledger, date(2021, 10, 1), date(2022, 9, 30)
    )
    assert sorted(row[SEQUENCE] for row in selected_df.collect()) == [1, 2, 3, 4]
    assert transactions.select_extract(
        ledger, date.min, date.max, programs=["10.868"]
    ).isEmpty()


def test_profile_and_rankings_without_grouping(ledger):
    expected = (11, 16, 2260, 6, "action_date", date(2021, 10, 1), date(2023, 9, 30))
    assert tuple(profiles.profile(ledger, by=()).first()) == expected
    top_entries = collect_by_key(
        profiles.rank_top_recipients_and_states(ledger, by=(), size=1),
        "list_name",
        "label total",
    )
    assert top_entries == {"recipient": ("Acme Farms", 1300), "state": ("IA", 860)}
