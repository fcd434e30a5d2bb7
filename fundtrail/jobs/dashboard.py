"""Build the dashboard files from downloaded extracts. Each stage reads only the previous stage's persisted output."""

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fundtrail.jobs.ingest import IngestFilter, ingest
from fundtrail.jobs.report import read_stored_years, write_report
from fundtrail.operators.awards import rollup
from fundtrail.operators.cleaning import add_missing_columns
from fundtrail.schema import LEDGER_SCHEMA, TRANSACTIONS
from fundtrail.sources.report_files import read_section, require_complete

STAGES = ("store", "report", "awards")


def awards_from_report(spark: SparkSession, report_folder: str) -> DataFrame:
    """Aggregate the report's transactions into the same award table that the browser builds."""
    require_complete(spark, report_folder)
    return rollup(read_section(spark, report_folder, "transactions"))


def run_dashboard(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    as_of: datetime,
    *,
    programs: Sequence[str] = (),
    years: Sequence[int] = (),
    kind: str = TRANSACTIONS,
    stages: Collection[str] = STAGES,
) -> None:
    """Write `store`, `report` and `award_table` under `output_folder`. Pass `stages` to rerun a subset."""
    if unknown_stages := set(stages) - set(STAGES):
        raise ValueError(
            f"Unknown stages {sorted(unknown_stages)}; choose from {STAGES}"
        )
    store_folder = f"{output_folder}/store"
    report_folder = f"{output_folder}/report"
    if "store" in stages:
        ingest(spark, input_folder, store_folder, IngestFilter(programs, [kind], years))
    if "report" in stages:
        stored_df = read_stored_years(spark, f"{store_folder}/{kind}", years)
        # Transactions have a fixed schema. Add missing columns so similarly named ones are not matched instead.
        stored_df = (
            add_missing_columns(stored_df, LEDGER_SCHEMA)
            if kind == TRANSACTIONS
            else stored_df
        )
        source = f"Downloaded {kind} of {', '.join(programs) or 'all programs'}"
        write_report(stored_df, report_folder, as_of, source=source)
    if "awards" in stages:
        awards_from_report(spark, report_folder).write.parquet(
            f"{output_folder}/award_table", mode="overwrite"
        )
