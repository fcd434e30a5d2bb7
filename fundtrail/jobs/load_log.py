"""Ingest diagnostics for skipped files, files that could not be filtered, and years left with no rows."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, min_by, sort_array, struct

from fundtrail.functions import roles
from fundtrail.functions.money import coalesce_zero
from fundtrail.operators.cleaning import get_top_codes
from fundtrail.scaling.bounded import collect_bounded
from fundtrail.schema import YEAR
from fundtrail.sources.extract_store import ExtractStore

logger = logging.getLogger(__name__)

MAX_LOGGED_EXAMPLES = 20


def log_unreadable(inspected: DataFrame, store: ExtractStore) -> None:
    """Log the number of unreadable files per year and the first few file names."""
    unreadable_files = inspected.filter("format = 'unreadable'")
    year_counts = sorted(
        collect_bounded(unreadable_files.groupBy("kind", YEAR).count(), "fiscal years")
    )
    for kind, year, count in year_counts:
        logger.warning(
            "FY%d %s: skipped %d unreadable files, all listed in %s",
            year,
            kind,
            count,
            store.journal.path,
        )
    for file in (
        unreadable_files.orderBy("file_name").take(MAX_LOGGED_EXAMPLES)
        if year_counts
        else ()
    ):
        logger.warning(
            "Skipped the unreadable file %s: %s", file.file_name, file.problem
        )


def log_unfiltered(inspected: DataFrame) -> None:
    """For each year, log the number of files without a program column and the first such file's header."""
    for summary in sorted(
        collect_bounded(_summarize_unfiltered_files(inspected), "requests")
    ):
        message = "FY%d %s: kept all records of %d files that have no program column; their columns begin with %s"
        logger.warning(
            message,
            summary[YEAR],
            summary.kind,
            summary.unfiltered_files,
            summary.first_columns,
        )


def log_empty_years(rejected_codes: DataFrame) -> None:
    """Log the most frequent `ExtractStore.rejected_codes` for years in which no record passed the program filter."""
    ranked_codes = sort_array(
        collect_list(struct("code_rank", "program_code", "record_count"))
    )
    for kind, year, top_codes in sorted(
        collect_bounded(
            _get_top_rejected_codes(rejected_codes)
            .groupBy("kind", YEAR)
            .agg(ranked_codes),
            "fiscal years",
        )
    ):
        formatted_codes = ", ".join(
            f"{code!r} ({count})" for _, code, count in top_codes
        )
        logger.warning(
            "FY%d %s: no record passed the program filter; the commonest codes are %s",
            year,
            kind,
            formatted_codes,
        )


def explain_filter(store: ExtractStore, code_substring: str = "") -> DataFrame:
    """Return record counts before and after filtering, plus unfiltered file and row counts, per kind and year.

    An empty year has one row for each of its most frequent program codes that contains `code_substring`.
    """
    join_keys = ["kind", YEAR, "request_id"]
    top_codes = _get_top_rejected_codes(store.rejected_codes.read()).filter(
        col("program_code").contains(code_substring)
    )
    year_stats = store.contents().join(
        _summarize_unfiltered_files(store.journal.read()), join_keys, "left"
    )
    return year_stats.join(
        top_codes.withColumn("rows_stored", lit(0)), [*join_keys, "rows_stored"], "left"
    ).select(
        "kind",
        YEAR,
        "program_code",
        "request_id",
        "records_read",
        "rows_stored",
        *(
            coalesce_zero(name).alias(name)
            for name in ("unfiltered_files", "unfiltered_rows")
        ),
        "record_count",
        "code_rank",
    )


def _summarize_unfiltered_files(journal: DataFrame) -> DataFrame:
    unfiltered_files = journal.filter(
        (col("records") > 0) & roles.PROGRAM.pick_in("columns").isNull()
    )
    return unfiltered_files.groupBy("kind", YEAR, "request_id").agg(
        F.count("*").alias("unfiltered_files"),
        F.sum("records").alias("unfiltered_rows"),
        min_by(F.slice("columns", 1, MAX_LOGGED_EXAMPLES), "file_id").alias(
            "first_columns"
        ),
    )


def _get_top_rejected_codes(rejected_codes: DataFrame) -> DataFrame:
    group_keys = ["kind", YEAR, "request_id"]
    # Deduplicate across runs: an interrupted run and its retry may both have counted the same file.
    grouped = (
        rejected_codes.drop("run_no").distinct().groupBy(*group_keys, "program_code")
    )
    return get_top_codes(
        grouped.agg(F.sum("records").alias("record_count")), group_keys, "program_code"
    )
