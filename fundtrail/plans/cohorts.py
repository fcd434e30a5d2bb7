"""Cohort queries that track awards by the fiscal year of their first obligation."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fundtrail.operators import cohorts, estimates, history
from fundtrail.operators.status import OutlayRule, award_status, aggregate_funded_awards
from fundtrail.plans.catalog import query
from fundtrail.plans.settings import AS_OF
from fundtrail.sources.tables import read_ledger, read_table


@query
def cohort_outlays(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each cohort's outlays and its unspent balances on active and expired awards."""
    return cohorts.cohort_outlays(
        aggregate_funded_awards(read_ledger(spark, folder)), as_of
    )


@query
def cohorts_for_every_program(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the cohort analysis for all programs in one pass, treating each as a separate download."""
    return cohorts.cohorts_by_program(read_ledger(spark, folder), as_of)


@query
def cohort_status_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Return status chart data: each cohort's obligations split into paid and unpaid amounts."""
    return cohorts.status_chart(aggregate_funded_awards(read_ledger(spark, folder)))


@query
def award_cohort_status(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each funded award's cohort, first funding date, balance and expiration status."""
    return award_status(read_ledger(spark, folder), as_of)


@query
def money_expiration(spark: SparkSession, folder: str) -> DataFrame:
    """Return unspent balances by cohort and award expiration year."""
    return cohorts.money_expiration(
        aggregate_funded_awards(read_ledger(spark, folder), rule=OutlayRule.MAX)
    )


@query
def liquidation_window_balances(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return unspent balances by the year their liquidation window closes, five years after the award ends."""
    return cohorts.liquidation_balances(
        aggregate_funded_awards(read_ledger(spark, folder)), as_of
    )


@query
def expiring_awards_watchlist(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each state's top ten awards expiring next year, ranked by unspent balance."""
    return cohorts.expiring_watchlist(read_ledger(spark, folder), as_of)


@query
def end_date_extensions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the frequency and size of end date changes per cohort, and the unspent balance on extended awards."""
    return cohorts.end_date_extensions(read_ledger(spark, folder))


@query
def approx_unspent_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate percentiles of award size and unspent balance per cohort."""
    return estimates.estimate_cohort_percentiles(
        aggregate_funded_awards(read_ledger(spark, folder))
    )


@query
def cohort_money_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Return cohort obligations, deobligations, outlays, corrections and withdrawals between yearly downloads."""
    return history.compute_balance_rollforward(
        read_table(spark, folder, "ledger_downloads")
    )


@query
def time_to_full_payout(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of awards fully spent by program and years elapsed, treating open awards as censored."""
    return history.time_to_full_payout(read_table(spark, folder, "ledger_downloads"))
