"""Pre-load checks for downloaded files. `files` follows `schema.EXTRACT_FILES_SCHEMA`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    arrays_zip,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    nullif,
    size,
)

from fundtrail.functions import roles
from fundtrail.functions.money import coalesce_zero
from fundtrail.functions.parsing import parse_amount
from fundtrail.schema import AWARD_ID, YEAR
from fundtrail.sources.extracts import decode_records, inspect_files
from fundtrail.workspace import materialize


def audit_files(files: DataFrame) -> DataFrame:
    """Report each file's size, detected format, archive members, and record, column and delivery counts."""
    return inspect_files(files.withColumn("size_bytes", length("content"))).select(
        "file_id",
        "file_name",
        "deliveries",
        "size_bytes",
        "format",
        "csv_members",
        "other_members",
        "records",
        size("columns").alias("column_count"),
    )


def detect_column_roles(files: DataFrame) -> DataFrame:
    """Infer column roles by name for each file with a header. False positives are not filtered out."""
    single_column_roles = {
        "program_column": roles.PROGRAM,
        "obligation_column": roles.OBLIGATION,
        "outlay_column": roles.OUTLAY,
        "award_column": roles.AWARD,
        "recipient_column": roles.RECIPIENT,
        "state_column": roles.STATE,
    }
    multi_column_roles = {
        "date_columns": roles.DATE_LIKE,
        "amount_columns": roles.AMOUNT,
    }
    headers = inspect_files(files.select("file_id", "content")).filter(
        "size(columns) > 0"
    )
    return headers.select(
        "file_id",
        *(
            role.pick_in("columns").alias(name)
            for name, role in single_column_roles.items()
        ),
        *(
            nullif(array_join(role.all_in("columns"), ","), lit("")).alias(name)
            for name, role in multi_column_roles.items()
        ),
    )


def normalize_records(files: DataFrame) -> DataFrame:
    """Map records from all file layouts to a common schema. Source columns are resolved per file, not per record."""
    fields = {
        AWARD_ID: AWARD_ID,
        "program_code": roles.PROGRAM,
        "obligation": roles.COMMITMENT,
        "outlay": roles.TOTAL_OUTLAY,
    }
    records = decode_records(files.select("file_id", "content"), fields)
    amounts = (parse_amount(name).alias(name) for name in ("obligation", "outlay"))
    return records.select("file_id", "record_no", AWARD_ID, "program_code", *amounts)


def detect_schema_drift(files: DataFrame, requests: DataFrame) -> DataFrame:
    """Count the files that contain each column and the records that populate it, per download kind and year.

    A column seen in any year is reported for every year of that kind.
    """
    headers = inspect_files(
        files.select("file_id", "request_id", "content"), count_filled=True
    )
    # Explode each file into one row per column, plus a row with a null column name that feeds the yearly totals.
    column_entries = arrays_zip(
        array_append("columns", lit(None)).alias("column_name"), "filled"
    )
    counts = materialize(
        headers.filter("size(columns) > 0")
        .select("request_id", lit(1).alias("files"), "records", inline(column_entries))
        .transform(_sum_counts, "request_id", "column_name")
        .join(requests.select("request_id", "kind", YEAR), "request_id")
        .transform(_sum_counts, "kind", YEAR, "column_name")
    )
    yearly_totals = counts.filter(isnull("column_name")).select(
        "kind", YEAR, "files", "records"
    )
    column_counts = (
        counts.filter(isnotnull("column_name"))
        .drop("records")
        .withColumnRenamed("files", "carrying")
    )
    return (
        yearly_totals.join(
            column_counts.select("kind", "column_name").distinct(), "kind"
        )
        .join(column_counts, ["kind", YEAR, "column_name"], "left")
        .select(
            "kind",
            YEAR,
            "column_name",
            "files",
            coalesce_zero("carrying").alias("files_with_column"),
            "records",
            coalesce_zero("filled").alias("filled_records"),
        )
    )


def _sum_counts(tallies: DataFrame, *keys: str) -> DataFrame:
    return tallies.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("files", "records", "filled"))
    )
