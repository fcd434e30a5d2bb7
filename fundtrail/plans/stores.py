"""Queries that read, profile and refresh year-partitioned stores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, when

from fundtrail.jobs import refresh, year_files
from fundtrail.operators import downloads, profiles
from fundtrail.operators.status import aggregate_funded_awards
from fundtrail.plans.catalog import query
from fundtrail.schema import (
    ACTION_DATE,
    AMOUNT,
    AWARD_ID,
    END_DATE,
    FETCHED_AT,
    OUTLAY,
    RECIPIENT,
    SEQUENCE,
    STATE,
    YEAR,
)
from fundtrail.sources.tables import read_ledger, read_table, table_path
from fundtrail.workspace import new_scratch_path

_CORE_COLUMNS = (AWARD_ID, ACTION_DATE, AMOUNT, OUTLAY, END_DATE, RECIPIENT)


@query
def load_year_files(spark: SparkSession, folder: str) -> DataFrame:
    """Combine yearly Parquet files from earlier loads into one typed ledger, reconciling schema differences."""
    return year_files.load_ledger(
        read_table(spark, folder, "year_files"), columns=(*_CORE_COLUMNS, STATE)
    )


@query
def read_selected_years(
    spark: SparkSession, folder: str, years: Sequence[int] = (2019, 2023, 2025)
) -> DataFrame:
    """Write the ledger partitioned by year and profile the given years, reading only their partitions."""
    store = refresh.get_ledger_table(spark, new_scratch_path(spark, "store"))
    refresh.seed_years(store, read_ledger(spark, folder))
    return profiles.profile_fiscal_years(store.read(years))


@query
def replace_refetched_years(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ledger partitioned by year, overwrite the refetched partitions, and return the stored rows."""
    store = refresh.get_ledger_table(spark, new_scratch_path(spark, "store"))
    refresh.seed_years(store, read_ledger(spark, folder))
    refresh.apply_downloads(store, read_table(spark, folder, "refetched_transactions"))
    origin = when(isnull(FETCHED_AT), "kept").otherwise("refetched")
    return store.read().select(YEAR, SEQUENCE, origin.alias("origin"), *_CORE_COLUMNS)


@query
def upsert_award_status(spark: SparkSession, folder: str) -> DataFrame:
    """Write an award status table, upsert from the refetched years, and return the changes."""
    ledger_df = read_ledger(spark, folder)
    refetched_df = read_table(spark, folder, "refetched_transactions")
    status_table = refresh.get_status_table(spark, new_scratch_path(spark, "status"))
    status_table.merge(aggregate_funded_awards(ledger_df))
    return refresh.sync_award_status(
        status_table, downloads.apply_latest_downloads(ledger_df, refetched_df)
    )


@query
def refetch_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the transactions added or removed by each year's latest download."""
    refetched_df = read_table(spark, folder, "refetched_transactions")
    return downloads.diff_transactions(read_ledger(spark, folder), refetched_df)


@query
def outlays_between_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Infer payment timing from changes in each award's cumulative outlay between downloads of the same year."""
    refetched_df = read_table(spark, folder, "refetched_transactions")
    return downloads.outlays_between_downloads(read_ledger(spark, folder), refetched_df)


@query
def yearly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each stored year's row, column and award counts, net obligations and date range."""
    return profiles.profile(
        spark.read.parquet(table_path(folder, "award_transactions"))
    )


@query
def yearly_top_recipients_and_states(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 recipients and top 10 states by net obligations for each stored year."""
    return profiles.rank_top_recipients_and_states(read_ledger(spark, folder))


@query
def award_year_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute yearly totals and outlay rates from award summaries, whose obligation column varies by year."""
    return profiles.compute_closing_totals(read_table(spark, folder, "award_summaries"))
