"""Queries that build the dashboard's JSON report."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fundtrail.jobs.dashboard import run_dashboard
from fundtrail.jobs.report import build_report, control_totals, write_report
from fundtrail.plans.catalog import query
from fundtrail.plans.settings import AS_OF, PROGRAMS
from fundtrail.schema import COHORT
from fundtrail.sources.report_files import read_section
from fundtrail.sources.store import DataNotLoadedError
from fundtrail.sources.tables import table_path
from fundtrail.workspace import new_scratch_path

logger = logging.getLogger(__name__)


def _compute_report_control_totals(
    spark: SparkSession, store_path: str, as_of: datetime
) -> DataFrame:
    report_folder = new_scratch_path(spark, "report")
    try:
        build_report(spark, store_path, report_folder, as_of)
    except DataNotLoadedError as error:
        # The folder is new, so writing an empty report cannot overwrite an existing one.
        logger.warning("%s; the report is empty", error)
        write_report(spark.read.parquet(store_path), report_folder, as_of)
    return control_totals(spark, report_folder)


@query
def build_dashboard_report(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write the full report from the ledger and return each section's record count and control total."""
    return _compute_report_control_totals(
        spark, table_path(folder, "award_transactions"), as_of
    )


@query
def build_report_from_award_summaries(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write the dashboard report from award summaries, leaving sections that require action dates empty."""
    return _compute_report_control_totals(
        spark, table_path(folder, "award_summaries"), as_of
    )


@query
def extracts_to_dashboard(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build the store, report and award table from downloaded extracts and return outlay metrics by cohort."""
    output_folder = new_scratch_path(spark, "dashboard")
    run_dashboard(spark, folder, output_folder, as_of, programs=PROGRAMS)
    return read_section(
        spark, f"{output_folder}/report", "outlay_by_obligation_year"
    ).select(
        COHORT,
        "total_awards",
        "total_obligations",
        "total_outlays",
        "percent_outlayed",
        "percent_expired_unspent",
        "percent_active_unspent",
    )
