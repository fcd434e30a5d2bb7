import math
from collections import defaultdict
from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fundtrail.models.deobligation_risk import score_deobligation_risk
from fundtrail.models.payout_forecast import forecast_payouts
from fundtrail.models.payout_pace import estimate_expected_pace, find_slow_spenders
from fundtrail.plans import forecasts
from fundtrail.plans.catalog import render_sql
from fundtrail.plans.settings import AS_OF
from fundtrail.schema import (
    ACTION_DATE,
    AMOUNT,
    AWARD_ID,
    COHORT,
    FETCHED_AT,
    PROGRAM,
    YEAR,
)
from fundtrail.sources.tables import read_ledger, read_table
from tests.builders import (
    make_transaction,
    make_download,
    make_df,
    make_ledger_df,
    with_sequence_numbers,
    read_rows,
    write_tables,
)
from tests.compare import assert_same_rows, connect_duckdb, to_sorted_rows


def test_pace_model_beats_mean_baseline_on_holdout(spark, data_root):
    awards_pdf = forecasts.payout_pace_model(spark, f"{data_root}/sf0.01").toPandas()
    holdout_pdf = awards_pdf[awards_pdf.held_out]
    training_mean = awards_pdf[~awards_pdf.held_out].paid_share.mean()
    model_error, baseline_error = (
        np.linalg.norm(holdout_pdf.paid_share - prediction)
        for prediction in (holdout_pdf.expected_share, training_mean)
    )
    assert len(holdout_pdf) >= 400 and model_error <= 0.8 * baseline_error


def test_pace_model_scores_all_awards_with_paid_share(spark, awkward_folder):
    expected = (
        connect_duckdb(awkward_folder).sql(render_sql("_paid_shares")).select("*, true")
    )
    result_df = forecasts.payout_pace_model(spark, awkward_folder)
    assert_same_rows(
        result_df.withColumn("expected_share", col("expected_share").between(0, 1)),
        expected.fetchall(),
    )


def test_pace_model_excludes_holdout_from_training(spark):
    holdout = [make_transaction(f"H{n}", 2023, 100, 0, "2023-01-05") for n in range(20)]
    training = [
        make_transaction(f"T{n}", 2023, 100, 80, "2023-01-06") for n in range(3)
    ]
    assert to_sorted_rows(
        estimate_expected_pace(make_ledger_df(spark, *holdout), AS_OF)
        .select("expected_share")
        .distinct()
    ) == [(0.0,)]
    pace_df = estimate_expected_pace(make_ledger_df(spark, *holdout, *training), AS_OF)
    assert [row.expected_share for row in pace_df.collect()] == pytest.approx(
        [0.8] * 23, abs=0.01
    )
    slow_spenders_df = find_slow_spenders(pace_df, size=2).select(
        "position", AWARD_ID, F.round("shortfall")
    )
    assert to_sorted_rows(slow_spenders_df) == [(1, "H0", 80), (2, "H1", 80)]


def test_risk_model_meets_auc_threshold_on_first_holdout_cohort(spark, data_root):
    awards_pdf = (
        forecasts.deobligation_risk_model(spark, f"{data_root}/sf0.01")
        .where(col(COHORT) == 2023)
        .toPandas()
    )
    positive_count = awards_pdf.had_deobligation.sum()
    negative_count = (~awards_pdf.had_deobligation).sum()
    auc = (
        awards_pdf.risk.rank()[awards_pdf.had_deobligation].mean()
        - (positive_count + 1) / 2
    ) / negative_count
    assert len(awards_pdf) >= 500 and auc >= 0.66


def test_risk_model_scores_cohorts_after_training_cutoff(spark, awkward_folder):
    awards = (
        connect_duckdb(awkward_folder)
        .sql(render_sql("_funded_awards"))
        .filter("cohort >= 2023")
    )
    result_df = forecasts.deobligation_risk_model(spark, awkward_folder).withColumn(
        "risk", col("risk").between(0, 1)
    )
    assert_same_rows(
        result_df, awards.select("award_id_fain, cohort, net < gross, true").fetchall()
    )


def test_risk_score_depends_only_on_initial_funding(spark):
    training = [make_transaction(f"T{n}", 2022, 10**n) for n in range(6)] + [
        make_transaction("T4", 2023, -1),
        make_transaction("T5", 2023, -1),
    ]
    holdout = [
        make_transaction("quiet", 2023, 10),
        make_transaction("busy", 2023, 10, 7),
    ]
    holdout += [
        make_transaction("busy", 2024, 10**5),
        make_transaction("busy", 2024, -9),
    ]
    risk_scores = dict(
        score_deobligation_risk(make_ledger_df(spark, *training, *holdout), 2022)
        .select(AWARD_ID, "risk")
        .collect()
    )
    assert 0 < risk_scores["quiet"] == risk_scores["busy"] < 1


@pytest.mark.parametrize(
    "training, risk",
    [([], 0), ([("T", 2022, 5)], 0), ([("T", 2022, 5), ("T", 2022, -1)], 1)],
)
def test_risk_model_handles_empty_or_single_class_training_set(spark, training, risk):
    ledger_df = make_ledger_df(
        spark,
        make_transaction("new", 2023, 5),
        *(make_transaction(*row) for row in training),
    )
    assert score_deobligation_risk(ledger_df, 2022).first().risk == risk


def least_squares_forecast(folder: str) -> list[tuple]:
    monthly_totals = defaultdict(float)
    for row in read_rows(folder, "award_transactions"):
        if row[PROGRAM] is not None and row[ACTION_DATE] and (row[AMOUNT] or 0) > 0:
            monthly_totals[
                row[PROGRAM], row[YEAR], (row[ACTION_DATE].month - 10) % 12
            ] += float(row[AMOUNT])
    first_year = min(year for _, year, _ in monthly_totals)
    forecast_year = max(year for _, year, _ in monthly_totals) + 1
    periods = [
        (year, month)
        for year in range(first_year, forecast_year)
        for month in range(12)
    ]
    design_matrix = np.array(
        [[*np.eye(12)[month], year - first_year] for year, month in periods]
    )
    expected = []
    for program in {program for program, _, _ in monthly_totals}:
        *intercepts, slope = map(
            float,
            np.linalg.lstsq(
                design_matrix,
                [monthly_totals.get((program, *period), 0) for period in periods],
            )[0],
        )
        for month, intercept in enumerate(intercepts, 1):
            expected.append(
                (
                    program,
                    month,
                    forecast_year,
                    slope,
                    max(intercept + slope * (forecast_year - first_year), 0.0),
                )
            )
    return to_sorted_rows(expected)


def test_monthly_forecast_matches_least_squares(spark, folder):
    expected = {
        row[:3]: pytest.approx(row[3:], rel=1e-9, abs=1e-5)
        for row in least_squares_forecast(folder)
    }
    assert {
        row[:3]: row[3:]
        for row in forecasts.monthly_obligation_forecast(spark, folder).collect()
    } == expected


def test_monthly_forecast_repeats_single_year_of_history(spark, tmp_path):
    rows = with_sequence_numbers(
        [make_transaction("A", 2022, 7, day="2021-11-03", cfda_number="p")]
    )
    folder = write_tables(tmp_path, award_transactions=rows)
    expected = [
        ("p", month, 2023, 0.0, 7.0 if month == 2 else 0.0) for month in range(1, 13)
    ]
    assert_same_rows(forecasts.monthly_obligation_forecast(spark, folder), expected)


def test_payout_forecast_reconciles_with_unspent_balances(spark, folder):
    awards = (
        connect_duckdb(folder)
        .sql(render_sql("_refreshed_awards"))
        .filter("net > last_outlay")
    )
    balances = dict(
        awards.aggregate("cohort, sum(net - last_outlay)::DOUBLE").fetchall()
    )
    previous_years = dict.fromkeys(balances, AS_OF.year)
    undated_balances = {}
    for cohort, year, opening_balance, *components, undated_balance in sorted(
        forecasts.final_payout_forecast(spark, folder).collect()
    ):
        assert (
            opening_balance
            == pytest.approx(balances[cohort], abs=1e-4)
            == sum(components)
        )
        assert min(components) >= 0 and year == previous_years[cohort] + 1
        balances[cohort], previous_years[cohort], undated_balances[cohort] = (
            components[-1],
            year,
            undated_balance,
        )
    assert balances == pytest.approx(undated_balances, abs=1e-4)


def test_balances_lapse_in_expiration_year_unless_end_date_is_missing(spark):
    ledger_df = make_ledger_df(
        spark,
        make_transaction("A", 2025, 1000, end="2032-06-30"),
        make_transaction("endless", 2025, 30),
    )
    forecast_rows = to_sorted_rows(
        forecast_payouts(ledger_df, make_df(spark, "refetched_transactions", []), AS_OF)
    )
    assert forecast_rows[-2:] == [
        (2025, 2036, 1030, 0, 0, 0, 1030, 30),
        (2025, 2037, 1030, 0, 0, 1000, 30, 30),
    ]


def test_opening_balance_uses_latest_download_up_to_as_of_time(spark):
    ledger_df = make_ledger_df(
        spark,
        make_transaction("paid", 2024, 1000, 0),
        make_transaction("corrected", 2025, 50),
    )
    rows = make_download(
        1,
        1,
        make_transaction("paid", 2024, 1000, 1000),
        make_transaction("corrected", 2025, 70),
        make_transaction("new", 2025, 5),
    )
    downloads_df = make_df(
        spark,
        "refetched_transactions",
        rows + make_download(3, 9, make_transaction("too late", 2025, 900)),
    )
    forecast_df = forecast_payouts(
        ledger_df, downloads_df, datetime(2025, 11, 2), min_years=1
    )
    assert to_sorted_rows(forecast_df.select(COHORT, "opening_unspent")) == [(2025, 75)]


def test_payment_rate_deduplicates_awards_across_downloaded_years(spark):
    def run_forecast(*extra_years: int) -> list[tuple]:
        def make_rows(outlay: int) -> list[dict]:
            paying_rows = [
                make_transaction("paying", 2024, 100, outlay),
                *(make_transaction("paying", year, 0, outlay) for year in extra_years),
            ]
            return [*paying_rows, make_transaction("idle", 2024, 100, 0, "2024-11-01")]

        downloads_df = make_df(
            spark, "refetched_transactions", make_download(1, 1, *make_rows(50))
        )
        return to_sorted_rows(
            forecast_payouts(make_ledger_df(spark, *make_rows(0)), downloads_df, AS_OF)
        )

    assert_same_rows(run_forecast(2025), run_forecast())


def test_payout_forecast_backtest_predicts_payments_in_latest_download(
    spark, data_root
):
    folder = f"{data_root}/sf0.1"
    holdout = connect_duckdb(folder).sql(render_sql("_payments_before_last_download"))
    downloads_df = read_table(spark, folder, "refetched_transactions")
    earlier_downloads_df = downloads_df.where(
        col(FETCHED_AT) < downloads_df.agg(F.max(FETCHED_AT)).scalar()
    )
    requests_df = read_table(spark, folder, "download_requests")
    first_year_df = forecast_payouts(
        read_ledger(spark, folder), earlier_downloads_df, AS_OF, requests=requests_df
    )
    first_year_df = first_year_df.where(col("forecast_year") == AS_OF.year + 1)
    payment_rates = {
        cohort: -math.log(1 - (paid + cancelled) / opening_balance)
        * paid
        / (paid + cancelled)
        for cohort, _, opening_balance, paid, cancelled, *_ in first_year_df.collect()
    }
    actuals = holdout.fetchall()
    predicted = sum(
        -balance * math.expm1(-payment_rates[cohort] * years)
        for cohort, years, balance, _ in actuals
    )
    assert predicted == pytest.approx(sum(paid for *_, paid in actuals), rel=0.25)


def test_payout_forecast_recovers_known_rate_and_lapses_remaining_balance(spark):
    """The payout rate is 50% of the balance per year, observed over 0.1 years. Funds lapse at the end of 2027."""
    obligated = round(1_000_000 / 0.5**0.1)
    stored_row = make_transaction("A", 2021, obligated, 0, "2021-01-01", "2022-06-30")
    refetched_row = make_transaction(
        "A", 2021, obligated, obligated - 1_000_000, "2021-01-01", "2022-06-30"
    )
    refetched_row[FETCHED_AT] = datetime(2021, 2, 6, 12, 36, tzinfo=UTC)
    downloads_df = make_df(
        spark, "refetched_transactions", with_sequence_numbers([refetched_row])
    )
    forecast_rows = to_sorted_rows(
        forecast_payouts(
            make_ledger_df(spark, stored_row), downloads_df, AS_OF, min_years=3
        )
    )
    assert forecast_rows == [
        pytest.approx((2021, 2026, 1e6, 5e5, 0, 0, 5e5, 0), rel=1e-3),
        pytest.approx((2021, 2027, 5e5, 2.5e5, 0, 2.5e5, 0, 0), rel=1e-3),
        (2021, 2028, 0, 0, 0, 0, 0, 0),
    ]


def test_recent_cohort_uses_cancellation_rate_of_older_cohort(spark):
    ledger_df = make_ledger_df(
        spark,
        make_transaction("old", 2024, 100),
        make_transaction("old", 2025, -20),
        make_transaction("young", 2025, 100),
    )
    forecast_df = forecast_payouts(
        ledger_df, make_df(spark, "refetched_transactions", []), AS_OF, min_years=3
    )
    recent_cohort_rows = to_sorted_rows(
        forecast_df.where(col(COHORT) == 2025).select("forecast_year", "cancelled")
    )
    assert all(
        math.isclose(cancelled, expected)
        for (_, cancelled), expected in zip(
            recent_cohort_rows, [0, 20, 16], strict=True
        )
    )
