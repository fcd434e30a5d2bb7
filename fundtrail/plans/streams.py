"""Queries that run each streaming job until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from fundtrail.jobs.ingest import IngestFilter
from fundtrail.plans.catalog import query
from fundtrail.plans.settings import PROGRAMS
from fundtrail.schema import YEAR
from fundtrail.sources.extract_store import ExtractStore
from fundtrail.sources.tables import read_ledger, stream_table
from fundtrail.streaming.awards import award_table, track_awards
from fundtrail.streaming.expiration import read_expiration, track_expiration
from fundtrail.streaming.extracts import ingest_as_ready
from fundtrail.streaming.monthly import read_monthly_totals, track_monthly_totals
from fundtrail.workspace import new_scratch_path


@query
def ingest_extracts_as_ready(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest transaction and award extracts as they arrive and summarize the store's contents by year."""
    store_folder = new_scratch_path(spark, "store")
    ingest_as_ready(spark, folder, store_folder, IngestFilter(PROGRAMS)).wait()
    contents_df = ExtractStore(spark, store_folder).contents()
    return contents_df.select(
        "kind",
        YEAR,
        "request_id",
        "files",
        "records_read",
        "rows_stored",
        "unique_awards",
    )


@query
def stream_monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain monthly totals from the transaction stream, including arbitrarily late data."""
    output_folder = new_scratch_path(spark, "monthly")
    track_monthly_totals(
        stream_table(spark, folder, "award_transactions"), output_folder
    ).wait()
    return read_monthly_totals(spark, output_folder)


@query
def stream_award_status(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain one current status row per award from transactions that may arrive out of order."""
    output_folder = new_scratch_path(spark, "awards")
    track_awards(
        stream_table(spark, folder, "award_transactions"), output_folder
    ).wait()
    return award_table(spark, output_folder).read()


@query
def stream_refresh_expiration(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite year partitions as downloads arrive and refresh the report of unspent balances by expiration year."""
    output_folder = new_scratch_path(spark, "expiration")
    downloads_stream = stream_table(spark, folder, "refetched_transactions")
    track_expiration(read_ledger(spark, folder), downloads_stream, output_folder).wait()
    return read_expiration(spark, output_folder).select(
        "obligation_fy",
        "expiration_year",
        "awards_count",
        "total_obligations",
        "total_outlays",
        "unspent_amount",
    )
