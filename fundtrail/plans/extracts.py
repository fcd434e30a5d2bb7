"""Queries that validate, decode and ingest downloaded extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fundtrail.jobs.ingest import (
    IngestFilter,
    ingest,
    load_extracts,
    get_request_outcomes,
)
from fundtrail.jobs.load_log import explain_filter
from fundtrail.jobs.store_profile import profile_store
from fundtrail.operators import cleaning, extracts, profiles
from fundtrail.plans.catalog import query
from fundtrail.plans.settings import AGENCY_CODE_SUBSTRING, FIRST_RUN_CUTOFF, PROGRAMS
from fundtrail.schema import (
    ACTION_DATE,
    AMOUNT,
    AWARD_ID,
    AWARD_TYPE,
    AWARDS,
    DESCRIPTION,
    END_DATE,
    OUTLAY,
    PROGRAM,
    RECIPIENT,
    SEQUENCE,
    START_DATE,
    STATE,
    TRANSACTIONS,
    YEAR,
)
from fundtrail.sources.extract_store import ExtractStore
from fundtrail.sources.extracts import decode_records
from fundtrail.sources.tables import read_table
from fundtrail.workspace import new_scratch_path


@query
def extract_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report each downloaded file's detected format, archive members, records, columns and delivery count."""
    return extracts.audit_files(read_table(spark, folder, "extract_files"))


@query
def resolve_column_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the program, funding, award, recipient, state, date and amount columns in each file."""
    return extracts.detect_column_roles(read_table(spark, folder, "extract_files"))


@query
def extract_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report the columns present in each year's files and their fill rates."""
    requests_df = read_table(spark, folder, "download_requests")
    return extracts.detect_schema_drift(
        read_table(spark, folder, "extract_files"), requests_df
    )


@query
def decode_extract_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode all archives and plain CSV files into one table of strings, with records numbered per file."""
    columns = (
        AWARD_ID,
        ACTION_DATE,
        AMOUNT,
        "total_obligated_amount",
        PROGRAM,
        RECIPIENT,
        DESCRIPTION,
    )
    files_df = read_table(spark, folder, "extract_files").select("file_id", "content")
    return decode_records(files_df, {name: name for name in columns})


@query
def canonicalize_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize transaction and award extracts of any layout to canonical program, obligation and outlay columns."""
    return extracts.normalize_records(read_table(spark, folder, "extract_files"))


@query
def ingest_transaction_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the tracked program's transaction extracts into a year-partitioned store and return the stored rows."""
    store = ingest(
        spark,
        folder,
        new_scratch_path(spark, "store"),
        IngestFilter(PROGRAMS, [TRANSACTIONS]),
    )
    columns = (
        AWARD_ID,
        ACTION_DATE,
        AMOUNT,
        OUTLAY,
        END_DATE,
        RECIPIENT,
        STATE,
        DESCRIPTION,
    )
    return store.read_columns(TRANSACTIONS, columns).select(
        "file_id", "record_no", YEAR, *columns
    )


@query
def ingest_award_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest award summary extracts into a year-partitioned store and return each year's totals and outlay rate."""
    store = ingest(
        spark,
        folder,
        new_scratch_path(spark, "store"),
        IngestFilter(PROGRAMS, [AWARDS]),
    )
    return profiles.compute_closing_totals(store.read_as_delivered(AWARDS)).drop(
        "total_column"
    )


@query
def resume_interrupted_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest files received before the cutoff, resume in a second run, and return each request's outcome."""
    files_df = read_table(spark, folder, "extract_files")
    requests_df = read_table(spark, folder, "download_requests")
    store = ExtractStore(spark, new_scratch_path(spark, "store"))
    ingest_filter = IngestFilter(PROGRAMS)
    load_extracts(
        files_df.filter(col("received_at") < FIRST_RUN_CUTOFF),
        requests_df,
        store,
        ingest_filter,
    )
    second_run = load_extracts(files_df, requests_df, store, ingest_filter)
    outcomes_df = get_request_outcomes(store, requests_df, second_run)
    return outcomes_df.withColumnsRenamed(
        {"earlier_files": "first_run_files", "later_files": "second_run_files"}
    )


@query
def explain_load_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest both extract types and report program filter results by year, listing codes for years with no matches."""
    store = ingest(
        spark, folder, new_scratch_path(spark, "store"), IngestFilter(PROGRAMS)
    )
    return explain_filter(store, AGENCY_CODE_SUBSTRING)


@query
def profile_loaded_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest both extract types and profile each year's size, amounts, awards, dates, and top recipients and states."""
    return profile_store(
        ingest(spark, folder, new_scratch_path(spark, "store"), IngestFilter(PROGRAMS))
    )


@query
def clean_extract_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Cast dates and amounts in the tracked program's raw records, nulling invalid values without dropping rows."""
    cleaned_df = cleaning.clean(read_table(spark, folder, "extract_rows"), PROGRAMS)
    ledger_columns = (
        SEQUENCE,
        YEAR,
        AWARD_ID,
        ACTION_DATE,
        AMOUNT,
        OUTLAY,
        START_DATE,
        END_DATE,
        RECIPIENT,
        STATE,
    )
    return cleaned_df.select(
        *ledger_columns,
        AWARD_TYPE,
        "non_federal_funding_amount",
        "face_value_of_loan",
        "last_modified_date"
    )


@query
def conversion_loss_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the dates and amounts that casting would silently convert to null, by year and column."""
    return cleaning.profile_conversion_loss(read_table(spark, folder, "extract_rows"))


@query
def program_code_diagnostic(spark: SparkSession, folder: str) -> DataFrame:
    """List the tracked agency's codes among each year's most frequent, to debug a program filter with few matches."""
    return cleaning.get_top_programs(
        read_table(spark, folder, "extract_rows"), AGENCY_CODE_SUBSTRING
    )
