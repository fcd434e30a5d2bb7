"""Overwrite fiscal year partitions as new downloads arrive, and refresh the report of unspent funds by end year."""

from pyspark.sql import DataFrame, SparkSession

from fundtrail.jobs.refresh import apply_downloads, get_ledger_table, seed_years
from fundtrail.operators.cohorts import money_expiration
from fundtrail.operators.status import OutlayRule, aggregate_funded_awards
from fundtrail.sources.folders import list_entries
from fundtrail.streaming.runner import RunningStream, start_stream

_REPORT_NAME = "money_expiration"


def track_expiration(
    ledger_df: DataFrame, downloads_df: DataFrame, folder: str, every: str | None = None
) -> RunningStream:
    """Seed the store in `folder` from `ledger_df` and apply the `downloads_df` stream to it.

    Overwriting a year can move awards between cohorts or remove them, which incremental aggregates cannot retract. The
    report is therefore recomputed from the store after each change, reading six of its columns.
    """
    spark = ledger_df.sparkSession
    if _REPORT_NAME not in list_entries(spark, folder):
        seed_years(get_ledger_table(spark, folder), ledger_df)
    _write_report(spark, folder)

    def process_batch(batch_df: DataFrame) -> None:
        if apply_downloads(get_ledger_table(batch_df.sparkSession, folder), batch_df):
            _write_report(batch_df.sparkSession, folder)

    return start_stream(downloads_df, process_batch, folder, every=every)


def read_expiration(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{_REPORT_NAME}")


def _write_report(spark: SparkSession, folder: str) -> None:
    awards_df = aggregate_funded_awards(
        get_ledger_table(spark, folder).read(), rule=OutlayRule.MAX
    )
    money_expiration(awards_df).write.parquet(
        f"{folder}/{_REPORT_NAME}", mode="overwrite"
    )
