"""Queries that aggregate obligations, deobligations and outlays by period, state, recipient and program."""

from pyspark.sql import DataFrame, SparkSession

from fundtrail.operators import deobligations, estimates, seasonality, spending
from fundtrail.plans.catalog import query
from fundtrail.sources.tables import read_ledger


@query
def spending_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return a single row of summary metrics for the entire ledger."""
    return spending.summary(read_ledger(spark, folder))


@query
def monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate obligations, deobligations and outlays by calendar month."""
    return spending.aggregate_by_month(read_ledger(spark, folder))


@query
def monthly_chart_series(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate new obligations and deobligations by fiscal year and month for the monthly bar charts."""
    return spending.aggregate_by_year_and_month(read_ledger(spark, folder))


@query
def state_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate obligations, deobligations, outlays and award counts by recipient state."""
    return spending.by_state(read_ledger(spark, folder))


@query
def state_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each state's share of annual net obligations and its year-over-year change."""
    return spending.compute_state_year_over_year(read_ledger(spark, folder))


@query
def recipient_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate obligations, deobligations, outlays and award counts by recipient."""
    return spending.aggregate_by_recipient(read_ledger(spark, folder))


@query
def top_recipients(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 recipients by net obligations."""
    return spending.top_recipients(read_ledger(spark, folder))


@query
def year_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare award counts, net obligations, outlays and outlay rates across fiscal years."""
    return spending.year_comparison(read_ledger(spark, folder))


@query
def agency_program_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate obligations and exact award counts by agency, program and year, including all subtotals."""
    return spending.compute_agency_program_subtotals(read_ledger(spark, folder))


@query
def approx_unique_awards(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct award and recipient counts by state and year, including totals."""
    return estimates.estimate_distinct_counts(read_ledger(spark, folder))


@query
def fiscal_month_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate net obligations, outlays and transaction counts by fiscal year and month."""
    return seasonality.aggregate_by_fiscal_month(read_ledger(spark, folder))


@query
def fiscal_year_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly running totals of obligations and outlays within each fiscal year."""
    return seasonality.compute_year_to_date(read_ledger(spark, folder))


@query
def outlay_progression(spark: SparkSession, folder: str) -> DataFrame:
    """Average each month's year-to-date outlay rate across fiscal years."""
    return seasonality.outlay_progression(
        seasonality.compute_year_to_date(read_ledger(spark, folder))
    )


@query
def deobligations_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the deobligated amount and share of awards affected in each fiscal year."""
    return deobligations.by_year(read_ledger(spark, folder))


@query
def deobligations_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate deobligation amounts, transaction counts and award counts by fiscal year and calendar month."""
    return deobligations.by_month(read_ledger(spark, folder))


@query
def deobligations_by_award_age(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each cohort's obligations and deobligations by years since first funding."""
    return deobligations.by_award_age(read_ledger(spark, folder))
