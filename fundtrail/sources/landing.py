"""Read extracts from a landing folder, without a requests table.

Each file holds one full year and is named like `anything_fy2024_transactions.zip` or `..._fy2024_awards.csv`. It is
treated as its own finished request. For a given year and kind, the most recently modified file takes precedence.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    isnotnull,
    lit,
    regexp_extract,
    unix_millis,
    xxhash64,
)

from fundtrail.schema import KINDS, YEAR
from fundtrail.sources.payloads import LISTING_SCHEMA, select_file_metadata
from fundtrail.sources.tables import FILE_STREAM_OPTIONS

_NAME_PATTERN = rf"fy(\d{{4}})_({'|'.join(KINDS)})(?:\.\w+)?\z"


def read_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the extracts in `folder` using the `schema.EXTRACT_FILES_SCHEMA` columns, with `path` replacing `content`."""
    return _to_extract_files(spark.read.load(folder, "binaryFile", LISTING_SCHEMA))


def stream_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming version of `read_landed_files`. Spark skips paths it has seen, so a corrected file needs a new name."""
    return _to_extract_files(
        spark.readStream.load(
            folder, "binaryFile", LISTING_SCHEMA, **FILE_STREAM_OPTIONS
        )
    )


def infer_requests(files: DataFrame) -> DataFrame:
    """Derive a finished download request for each landed file."""
    return (
        _with_year_and_kind(files)
        .select("request_id", "kind", YEAR, lit("finished").alias("status"))
        .distinct()
    )


def _with_year_and_kind(files: DataFrame) -> DataFrame:
    year, kind = (regexp_extract("file_name", _NAME_PATTERN, group) for group in (1, 2))
    return files.withColumns({YEAR: year.try_cast("int"), "kind": kind}).filter(
        isnotnull(YEAR)
    )


def _to_extract_files(listing_df: DataFrame) -> DataFrame:
    files = _with_year_and_kind(select_file_metadata(listing_df))
    # The ID encodes modification time, year and kind, so IDs are unique and increase over time.
    kind_digit = array_position(lit(list(KINDS)), col("kind"))
    request_id = unix_millis("modified_at") * 100_000 + col(YEAR) * 10 + kind_digit
    return files.select(
        xxhash64("file_name", "modified_at").alias("file_id"),
        request_id.alias("request_id"),
        "file_name",
        col("modified_at").alias("received_at"),
        "path",
    )
