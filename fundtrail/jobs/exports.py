"""CSV exports. Each fails if its output already exists, and returns the written data read back as a DataFrame."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fundtrail.operators.awards import listing
from fundtrail.operators.transactions import select_for_requests
from fundtrail.schema import TRANSACTIONS
from fundtrail.sources.csv_files import read_csv, write_csv


def export_listing(
    awards: DataFrame, output_folder: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Write the display-formatted award table to `<output_folder>/award_listing`. `columns` defaults to all."""
    export_df = listing(awards, columns)
    path = f"{output_folder}/award_listing"
    write_csv(export_df, path)
    return read_csv(awards.sparkSession, path, export_df.schema)


def export_requested(
    ledger: DataFrame,
    requests: DataFrame,
    output_folder: str,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Write the ledger rows matching each transaction request to `<output_folder>/extracts/request_id=<id>`.

    If `columns` is empty, all ledger columns are exported.
    """
    matched_df = select_for_requests(
        ledger, requests.filter(col("kind") == TRANSACTIONS)
    )
    export_df = matched_df.select("request_id", *(columns or ledger.columns))
    path = f"{output_folder}/extracts"
    write_csv(export_df, path, "request_id")
    return read_csv(ledger.sparkSession, path, export_df.schema, "request_id")
