"""Readers for the input tables, each a Parquet file or folder named `<name>.parquet` within one input folder."""

from pyspark.sql import DataFrame, SparkSession

from fundtrail import schema
from fundtrail.sources.folders import is_file

# Tables with a fixed schema. Other schemas vary by download and are inferred from the files.
SCHEMAS = {
    "award_transactions": schema.LEDGER_SCHEMA,
    "refetched_transactions": schema.REFETCHED_LEDGER_SCHEMA,
    "ledger_downloads": schema.LEDGER_DOWNLOADS_SCHEMA,
    "download_requests": schema.DOWNLOAD_REQUESTS_SCHEMA,
    "extract_files": schema.EXTRACT_FILES_SCHEMA,
    "year_files": schema.YEAR_FILES_SCHEMA,
    "explorer_views": schema.EXPLORER_VIEWS_SCHEMA,
}

FILE_STREAM_OPTIONS = {
    # Split a backlog into several micro-batches, so that an interruption requires reprocessing only one.
    "maxBytesPerTrigger": 2**40,
    # By default Spark ignores files over a week older than the newest, which could skip copied downloads.
    "maxFileAge": "36500d",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(folder, name))


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "award_transactions")


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table as a stream of incoming Parquet files."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(**FILE_STREAM_OPTIONS)
    # The file stream source requires a folder or a glob, so use a glob for single-file tables.
    path = table_path(folder, name)
    return reader.parquet(
        table_path(folder, f"{{{name}}}") if is_file(spark, path) else path
    )
