"""Queries that enrich, filter and export ledger transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fundtrail.functions.money import is_deobligation
from fundtrail.jobs.exports import export_requested
from fundtrail.operators import transactions
from fundtrail.plans.catalog import query
from fundtrail.schema import (
    ACTION_DATE,
    AGENCY,
    AMOUNT,
    AWARD_ID,
    AWARD_TYPE,
    PROGRAM,
    SEQUENCE,
    YEAR,
)
from fundtrail.sources.tables import read_ledger, read_table
from fundtrail.workspace import new_scratch_path


@query
def transaction_details(spark: SparkSession, folder: str) -> DataFrame:
    """Return each transaction with its display columns and type, numbered newest first."""
    return transactions.build_transaction_details(
        read_ledger(spark, folder)
    ).withColumn(ACTION_DATE, col(ACTION_DATE).cast("string"))


@query
def fiscal_calendar_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return each transaction's type and its calendar and fiscal date parts."""
    ledger_df = read_ledger(spark, folder).select(SEQUENCE, YEAR, ACTION_DATE, AMOUNT)
    return transactions.with_fiscal_calendar(ledger_df).drop(ACTION_DATE, AMOUNT)


@query
def funded_award_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full transaction history of awards funded within the dataset."""
    return transactions.filter_to_funded_awards(
        read_ledger(spark, folder).select(SEQUENCE, YEAR, AWARD_ID, ACTION_DATE, AMOUNT)
    )


@query
def deobligated_award_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the IDs of awards with at least one deobligation."""
    return transactions.select_award_ids(read_ledger(spark, folder), is_deobligation())


@query
def award_running_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each award's running net obligation and effective end date after each transaction."""
    return transactions.compute_running_balance(read_ledger(spark, folder))


@query
def select_requested_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Export one CSV extract from the ledger per download request and return the exported rows."""
    return export_requested(
        read_ledger(spark, folder),
        read_table(spark, folder, "download_requests"),
        new_scratch_path(spark, "requested"),
        columns=(SEQUENCE, AWARD_ID, ACTION_DATE, AMOUNT, PROGRAM, AWARD_TYPE, AGENCY),
    )
