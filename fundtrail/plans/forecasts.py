"""Queries for award-level predictions and spending forecasts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fundtrail.models import (
    deobligation_risk,
    obligation_forecast,
    payout_forecast,
    payout_pace,
)
from fundtrail.plans.catalog import query
from fundtrail.plans.settings import AS_OF, LAST_TRAINING_COHORT
from fundtrail.schema import AWARD_ID
from fundtrail.sources.tables import read_ledger, read_table


@query
def payout_pace_model(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare each award's paid share with the expected share for its age, program and type."""
    pace_df = payout_pace.estimate_expected_pace(read_ledger(spark, folder), as_of)
    return pace_df.select(
        AWARD_ID, "funded_on", "held_out", "paid_share", "expected_share"
    )


@query
def slow_spenders(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the 25 awards per cohort with the largest dollar shortfall against expected outlays."""
    return payout_pace.find_slow_spenders(
        payout_pace.estimate_expected_pace(read_ledger(spark, folder), as_of)
    )


@query
def deobligation_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the deobligation probability of each newer award using a model trained on older cohorts."""
    return deobligation_risk.score_deobligation_risk(
        read_ledger(spark, folder), LAST_TRAINING_COHORT
    )


@query
def monthly_obligation_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each program's monthly new obligations for the next fiscal year from trend and seasonality."""
    return obligation_forecast.monthly_obligations(read_ledger(spark, folder))


@query
def final_payout_forecast(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Forecast how much of each cohort's unspent balance will be outlaid, deobligated or left to lapse each year."""
    refetched_df = read_table(spark, folder, "refetched_transactions")
    requests_df = read_table(spark, folder, "download_requests")
    return payout_forecast.forecast_payouts(
        read_ledger(spark, folder), refetched_df, as_of, requests=requests_df
    )
